"""Idempotent keyed merges, resumable training and sketch error bounds."""

from __future__ import annotations

import datetime as dt

from frames import duck_rows
from sporecast.operators.upsert import BUCKETS, read_current, upsert_latest
from sporecast.plans import sketch_jobs
from sporecast.session import  work_path
from sporecast.streaming.sinks import keyed_latest_sink, keyed_replace_sink

T0 = dt.datetime(2025, 1, 1)


def _batch(spark, rows):
    return spark.createDataFrame(rows, "obs_id bigint, sent_at timestamp_ntz, score double")


def test_upsert_keeps_newest_version_and_ignores_replays(spark):
    target = work_path(spark, "upsert-test")
    first = [(1, T0, 0.1), (2, T0, 0.2), (3, T0 + dt.timedelta(hours=2), 0.3)]
    assert upsert_latest(spark, _batch(spark, first), target, "obs_id", "sent_at")
    later = [(1, T0 + dt.timedelta(hours=1), 0.9), (3, T0, 0.0), (4, T0, 0.4)]
    assert upsert_latest(spark, _batch(spark, later), target, "obs_id", "sent_at")
    before = sorted(read_current(spark, target).collect())
    upsert_latest(spark, _batch(spark, later), target, "obs_id", "sent_at")
    after = sorted(read_current(spark, target).collect())
    assert before == after
    assert [(r["obs_id"], r["score"]) for r in after] == [(1, 0.9), (2, 0.2), (3, 0.3), (4, 0.4)]


def test_upsert_of_the_same_rows_twice_gives_the_same_table(spark):
    target = work_path(spark, "upsert-repeat")
    rows = [(1, T0, 0.5), (1, T0, 0.5), (2, T0, 0.7)]
    upsert_latest(spark, _batch(spark, rows), target, "obs_id", "sent_at")
    once = sorted(read_current(spark, target).collect())
    upsert_latest(spark, _batch(spark, rows), target, "obs_id", "sent_at")
    assert sorted(read_current(spark, target).collect()) == once
    assert len(once) == 2


def test_upsert_rewrites_only_touched_buckets(spark):
    target = work_path(spark, "upsert-buckets")
    many = upsert_latest(spark, _batch(spark, [(i, T0, 0.5) for i in range(500)]), target, "obs_id", "sent_at")
    files = {f for f in read_current(spark, target).inputFiles()}
    one = upsert_latest(spark, _batch(spark, [(7, T0 + dt.timedelta(hours=1), 0.9)]), target, "obs_id", "sent_at")
    assert len(one) == 1 and len(many) == BUCKETS
    assert len(files - set(read_current(spark, target).inputFiles())) == 1
    assert read_current(spark, target).where("score = 0.9").count() == 1
    assert read_current(spark, target).count() == 500


def test_a_restarted_stream_loses_no_batch(spark):
    """A new checkpoint numbers its batches from 0 again."""
    latest, replaced = work_path(spark, "sink-latest"), work_path(spark, "sink-replace")
    for rows in ([(1, T0, 0.1)], [(1, T0 + dt.timedelta(hours=1), 0.2), (2, T0, 0.3)]):
        keyed_latest_sink(latest, "obs_id", "sent_at")(_batch(spark, rows), 0)
        keyed_replace_sink(replaced, "obs_id")(_batch(spark, rows), 0)
    for target in (latest, replaced):
        assert sorted((r.obs_id, r.score) for r in read_current(spark, target).collect()) == [(1, 0.2), (2, 0.3)]


def test_distinct_estimates_stay_within_five_percent(spark, small):
    got = {r["site_id"]: r["devices_approx"] for r in sketch_jobs.approx_distinct_devices(spark, small).collect()}
    want = duck_rows(small, sketch_jobs.DEVICES_PER_SITE_SQL, ["observations"])
    assert len(got) == len(want)
    for site, _, exact in want:
        assert abs(got[site] - exact) <= max(1, 0.05 * exact)


def test_top_categories_are_the_most_frequent(spark, small):
    got = sketch_jobs.approx_top_categories(spark, small).collect()
    by_col = {}
    for r in got:
        by_col.setdefault(r["column_name"], []).append(r)
    assert by_col
    for col, rows in by_col.items():
        exact = duck_rows(
            small,
            f"SELECT {col}, COUNT(*) FROM observations WHERE {col} IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10",
            ["observations"],
        )
        assert sorted((r["value"], r["count_approx"]) for r in rows) == sorted(exact)
