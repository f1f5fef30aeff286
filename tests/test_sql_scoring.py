"""SQL scoring of current specimens: what it returns, and what its plan shuffles."""

from __future__ import annotations

from datetime import datetime

import pytest

from brute import margin, probability
from brute import stored_model as plain_model
from sporecast.columns import FEATURE_COLUMNS
from sporecast.plans import scoring_jobs
from sporecast.sources.tables import read_table


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(spark, tiny, tmp_path_factory) -> str:
    """The stored models beside specimens with repeated, corrected, empty and unlisted records, made up for the test."""
    path = str(tmp_path_factory.mktemp("scored"))
    for name in ("vocab_entries", "tree_nodes", "model_params"):
        read_table(spark, tiny, name).write.parquet(f"{path}/{name}.parquet")
    listed = {c: k for c, k in read_table(spark, tiny, "vocab_entries").where("model_id = 2").select("column_name", "key").collect()}
    first, second = datetime(2024, 1, 1), datetime(2024, 2, 1)
    rows = [
        (1, first, *[listed[c] for c in FEATURE_COLUMNS]),
        (1, second, *[None for _ in FEATURE_COLUMNS]),
        (2, second, *[listed[c] for c in FEATURE_COLUMNS]),
        (2, second, *[listed[c] for c in FEATURE_COLUMNS]),
        (2, first, *["" for _ in FEATURE_COLUMNS]),
        (3, first, *["no such key" for _ in FEATURE_COLUMNS]),
        (4, None, *[listed[c] for c in FEATURE_COLUMNS]),
        (4, first, *["" for _ in FEATURE_COLUMNS]),
        (None, first, *[listed[c] for c in FEATURE_COLUMNS]),
    ]
    schema = "specimen_id long, recorded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in FEATURE_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/specimens.parquet")
    return path


@pytest.fixture(scope="module")
def newest(spark, folder) -> dict:
    """Each specimen's latest record; one without a time counts as the oldest."""
    rows = [r.asDict() for r in read_table(spark, folder, "specimens").collect()]
    return {r["specimen_id"]: r for r in sorted(rows, key=lambda r: r["recorded_at"] or datetime.min)}


@pytest.mark.parametrize("scorer", ["inline", "batched"])
def test_sql_scores_the_latest_record_of_each_specimen(spark, tiny, folder, newest, scorer):
    found = scoring_jobs.score_specimens_sql(spark, folder, scorer=scorer).collect()
    model = plain_model(tiny, 2)
    assert len(found) == len(newest)
    want = {i: probability(margin(r, model)) for i, r in newest.items()}
    assert {r["specimen_id"]: r["prediction"] for r in found} == pytest.approx(want, abs=1e-6)


def test_sql_scoring_shuffles_predictions_and_no_categories(spark, folder):
    plan = executed_plan(scoring_jobs.score_specimens_sql(spark, folder))
    above, exchange, below = plan.partition("Exchange")
    assert exchange and "Exchange" not in below
    assert "<=>" not in above and "<=>" in below
    assert "struct(" not in plan
