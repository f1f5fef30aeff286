"""Cleaning and audit jobs compared with their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from paths import data_dir
from frames import assert_same_rows, duck_rows
from sporecast.plans import encoding_jobs, quality_jobs

TABLES = ("specimens", "observations")

CASES = [
    ("dedupe_specimens", quality_jobs.dedupe_specimens, quality_jobs.CURRENT_SPECIMENS_WITH_COUNTS_SQL),
    ("specimen_corrections", quality_jobs.specimen_corrections, quality_jobs.SPECIMEN_CHANGES_SQL),
    ("observation_dedupe", quality_jobs.observation_dedupe, quality_jobs.NEWEST_OBSERVATIONS_SQL),
    ("late_arrival_report", quality_jobs.late_arrival_report, quality_jobs.DAILY_LATE_ARRIVALS_SQL),
    ("class_label_audit", quality_jobs.class_label_audit, quality_jobs.CLASS_SPELLINGS_SQL),
    ("label_distribution_by_site", quality_jobs.label_distribution_by_site, quality_jobs.SITE_LABEL_COUNTS_SQL),
    ("category_class_crosstab", quality_jobs.category_class_crosstab, quality_jobs.CATEGORY_CLASS_COUNTS_SQL),
    (
        "column_cardinality_guard",
        lambda spark, folder: quality_jobs.column_cardinality_guard(spark, folder, fail=False),
        quality_jobs.COLUMN_CARDINALITY_SQL,
    ),
    ("category_frequency", encoding_jobs.category_frequency, encoding_jobs.CATEGORY_FREQUENCY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    folder = f"{data_dir()}/{scale}"
    got = job(spark, folder)
    want = duck_rows(folder, sql, TABLES)
    assert_same_rows(got.collect(), want)
