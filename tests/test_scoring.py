"""Stored-model scoring checked against a plain tree walk over the same rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from brute import margin, probability, read, stored_model
from sporecast.functions import scoring
from sporecast.plans import common, scoring_jobs
from sporecast.sources.model_store import Node, TreeModel, Vocabulary


def _close(a: float, b: float, tol: float = 1e-5) -> bool:
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def _expected_by_key(folder, table, key, model_id):
    model = stored_model(folder, model_id)
    return {tuple(r[k] for k in key): probability(margin(r, model)) for r in read(folder, table)}


@pytest.mark.parametrize(
    "job, table, key, model_id, column",
    [
        (scoring_jobs.readme_predict_query, "specimens", ("specimen_id", "recorded_at"), 1, "predictions"),
        (scoring_jobs.predict_wide, "specimens", ("specimen_id", "recorded_at"), 2, "prediction"),
        (scoring_jobs.predict, "observations", ("obs_id", "sent_at"), 1, "prediction"),
        (scoring_jobs.predict_large_model, "observations", ("obs_id", "sent_at"), 3, "prediction"),
        (scoring_jobs.predict_legacy_vocabulary, "observations", ("obs_id", "sent_at"), 4, "prediction"),
    ],
)
def test_scores_match_tree_walk(spark, tiny, job, table, key, model_id, column):
    expected = _expected_by_key(tiny, table, key, model_id)
    got = job(spark, tiny).select(*key, column).collect()
    keys = {tuple(r[k] for k in key) for r in got}
    assert keys == set(expected)
    for r in got:
        assert _close(r[column], expected[tuple(r[k] for k in key)])


def test_inline_and_batched_scorers_agree(spark, tiny):
    obs = common.distinct_obs(spark, tiny)
    for model_id in (1, 2, 4):
        model = common.stored_model(spark, tiny, model_id)
        inline, batched = (scoring.margin(spark, model, scorer=s) for s in ("inline", "batched"))
        rows = obs.select(inline.alias("inline"), batched.alias("batched")).collect()
        assert rows
        for r in rows:
            assert _close(r["inline"], r["batched"], 1e-9)
    with pytest.raises(ValueError, match="unknown scorer"):
        scoring.margin(spark, model, scorer="other")


def test_lopsided_trees_are_shipped_by_their_stored_nodes(spark):
    """A chain of 60 splits has node numbers near 2**60 but only 121 nodes."""
    keys = tuple(f"k{i}" for i in range(60))
    nodes, n = {}, 0
    for i in range(60):
        nodes[n] = Node(i, None, 1.0)
        nodes[2 * n + 2] = Node(None, float(i))
        n = 2 * n + 1
    nodes[n] = Node(None, -1.0)
    model = TreeModel(Vocabulary(("c",), {"c": keys}), (nodes,), {"base_margin": 0.5})
    model.validate()
    df = spark.createDataFrame([(k,) for k in keys] + [(None,), ("other",)], "c string")
    found = {r["c"]: r["m"] for r in df.select("c", scoring.margin(spark, model).alias("m")).collect()}
    assert found == {k: i + 0.5 for i, k in enumerate(keys)} | {None: -0.5, "other": -0.5}


@pytest.mark.parametrize("model_id", [2, 3])
def test_sql_scores_models_of_any_size(spark, tiny, model_id):
    expected = _expected_by_key(tiny, "observations", ("obs_id", "sent_at"), model_id)
    found = scoring_jobs.predict_sql(spark, tiny, model_id, "batched").collect()
    assert {(r["obs_id"], r["sent_at"]) for r in found} == set(expected)
    for r in found:
        assert _close(r["prediction"], expected[(r["obs_id"], r["sent_at"])])


def test_sql_scoring_matches_column_scoring(spark, tiny):
    via_sql = {(r["obs_id"], r["sent_at"]): r["prediction"] for r in scoring_jobs.predict_sql(spark, tiny).collect()}
    expected = _expected_by_key(tiny, "observations", ("obs_id", "sent_at"), 2)
    assert set(via_sql) == set(expected)
    for k, v in via_sql.items():
        assert _close(v, expected[k])


def test_scores_do_not_depend_on_partitioning(spark, tiny):
    model = common.stored_model(spark, tiny, 2)
    base = common.table(spark, tiny, "specimens")
    one = base.coalesce(1).select("specimen_id", "recorded_at", common.prediction_col(spark, model).alias("p"))
    many = base.repartition(7).select("specimen_id", "recorded_at", common.prediction_col(spark, model).alias("p"))
    assert sorted(one.collect()) == sorted(many.collect())


def test_predict_limit_returns_five_real_scores(spark, tiny):
    rows = scoring_jobs.predict_limit(spark, tiny).collect()
    assert len(rows) == 5
    expected = _expected_by_key(tiny, "specimens", ("specimen_id", "recorded_at"), 2)
    for r in rows:
        assert _close(r["prediction"], expected[(r["specimen_id"], r["recorded_at"])])


def test_spot_checks_answer_each_request(spark, tiny):
    checks = read(tiny, "spot_checks")
    got = {r["check_id"]: r for r in scoring_jobs.spot_check_scores(spark, tiny).collect()}
    assert set(got) == {c["check_id"] for c in checks}
    current = {}
    for s in read(tiny, "specimens"):
        if s["specimen_id"] not in current or s["recorded_at"] > current[s["specimen_id"]]["recorded_at"]:
            current[s["specimen_id"]] = s
    models = {m["model_id"] for m in read(tiny, "model_params")}
    for c in checks:
        row = got[c["check_id"]]
        if c["specimen_id"] in current and c["model_id"] in models:
            want = probability(margin(current[c["specimen_id"]], stored_model(tiny, c["model_id"])))
            assert _close(row["prediction"], want)
        else:
            assert row["prediction"] is None


def test_probability_is_float(spark, tiny):
    model = common.stored_model(spark, tiny, 1)
    df = common.table(spark, tiny, "specimens").select(common.prediction_col(spark, model).alias("p"))
    assert dict(df.dtypes)["p"] == "float"
    assert df.where(F.col("p").isNull()).count() == 0


@pytest.mark.parametrize("scorer", ["inline", "batched"])
def test_a_leaf_without_a_value_adds_nothing(spark, scorer):
    tree = {0: Node(0, None), 1: Node(None, None), 2: Node(None, 0.5)}
    model = TreeModel(Vocabulary(("shape",), {"shape": ("bell",)}), (tree,), {"base_margin": 0.25})
    model.validate()
    rows = spark.createDataFrame([("bell",), ("flat",), (None,)], "shape string")
    assert [r[0] for r in rows.select(scoring.margin(spark, model, scorer=scorer)).collect()] == [0.75, 0.25, 0.25]
