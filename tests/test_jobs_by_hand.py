"""Named jobs against values computed row by row in plain Python."""

from __future__ import annotations

import duckdb
import pytest

from brute import margin, probability
from brute import stored_model as plain_model
from sporecast.columns import FEATURE_COLUMNS
from sporecast.functions.sql import sql_string
from sporecast.operators.metrics import confusion_table
from sporecast.operators.vocabulary import collect_vocabulary, fit_vocabulary
from sporecast.plans import encoding_jobs, scoring_jobs
from sporecast.session import work_path


def rows_of(folder: str, name: str) -> list[dict]:
    found = duckdb.connect().execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    names = [d[0] for d in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


@pytest.fixture(scope="module")
def current(tiny) -> dict[int, dict]:
    newest: dict[int, dict] = {}
    for row in rows_of(tiny, "specimens"):
        held = newest.get(row["specimen_id"])
        if held is None or row["recorded_at"] > held["recorded_at"]:
            newest[row["specimen_id"]] = row
    return newest


@pytest.fixture(scope="module")
def features(tiny) -> dict[int, list[tuple[str, str]]]:
    out: dict[int, list] = {}
    for entry in sorted(rows_of(tiny, "vocab_entries"), key=lambda e: (e["model_id"], e["feature"])):
        out.setdefault(entry["model_id"], []).append((entry["column_name"], entry["key"]))
    return out


def test_feature_matrix_has_a_one_where_the_value_is_the_key(spark, tiny, features):
    rows = {(r["specimen_id"], r["recorded_at"]): r for r in rows_of(tiny, "specimens")}
    found = encoding_jobs.feature_matrix(spark, tiny).collect()
    assert len(found) == len(rows_of(tiny, "specimens"))
    for r in found[:300]:
        row = rows[(r["specimen_id"], r["recorded_at"])]
        assert list(r["features"]) == [float(row[c] == k) for c, k in features[2]]


def test_matrices_are_scored_whatever_the_models_size(spark, tiny, current):
    found = scoring_jobs.predict_matrix_every_model(spark, tiny).collect()
    models = {m: plain_model(tiny, m) for m in {r["model_id"] for r in found}}
    assert 3 in models and len(found) == len(models) * len(current)
    for r in found[::37]:
        want = probability(margin(current[r["specimen_id"]], models[r["model_id"]]))
        assert r["prediction"] == pytest.approx(want, abs=1e-6)


def test_drift_counts_every_row(spark, tiny):
    specimens = rows_of(tiny, "specimens")
    for r in encoding_jobs.vocabulary_drift(spark, tiny).collect():
        assert r["specimen_rows"] == sum(s[r["column_name"]] == r["key"] for s in specimens)


def test_unseen_values_are_those_missing_from_a_vocabulary(spark, tiny, features):
    observations = rows_of(tiny, "observations")
    want = {}
    for model_id, pairs in features.items():
        known, columns = set(pairs), {c for c, _ in pairs}
        for o in observations:
            for c in columns:
                if o[c] is not None and (c, o[c]) not in known:
                    want[(model_id, c, o[c])] = want.get((model_id, c, o[c]), 0) + 1
    found = encoding_jobs.unseen_category_counts(spark, tiny).collect()
    assert {(r["model_id"], r["column_name"], r["value"]): r["rows"] for r in found} == want


def test_strict_encoding_fails_and_leaves_the_rejected_cells(spark, tiny):
    keys = {(v["column_name"], v["key"]) for v in rows_of(tiny, "vocab_entries") if v["model_id"] == 2}
    want = {
        (o["obs_id"], o["sent_at"], c, o[c], "null" if o[c] is None else "unseen")
        for o in rows_of(tiny, "observations")
        for c in FEATURE_COLUMNS
        if (c, o[c]) not in keys
    }
    rejects = work_path(spark, "rejects")
    with pytest.raises(encoding_jobs.InvalidCategories):
        encoding_jobs.strict_encode_observations(spark, tiny, rejects=rejects)
    for found in (spark.read.parquet(rejects), encoding_jobs.invalid_category_rows(spark, tiny)):
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(want) and set(rows) == want


def test_matrix_jobs_place_every_feature(spark, tiny, current):
    entries = sorted((v for v in rows_of(tiny, "vocab_entries") if v["model_id"] == 2), key=lambda v: v["feature"])
    vector = lambda row: [row[v["column_name"]] == v["key"] for v in entries]
    specimens = {(s["specimen_id"], s["recorded_at"]): s for s in rows_of(tiny, "specimens")}
    for job, column in ((encoding_jobs.feature_matrix, "features"), (encoding_jobs.assemble_dense, "dense")):
        found = job(spark, tiny).collect()
        assert len(found) == len(rows_of(tiny, "specimens"))
        assert all(r[column] == vector(specimens[(r["specimen_id"], r["recorded_at"])]) for r in found)
    labels = {"e": 1.0, "p": 0.0}
    found = {r["specimen_id"]: (r["features"], r["label"]) for r in encoding_jobs.labeled_matrix(spark, tiny).collect()}
    assert found == {i: (vector(s), labels[s["class"]]) for i, s in current.items() if s["class"] in labels}
    wanted = {c["specimen_id"] for c in rows_of(tiny, "spot_checks")} & set(current)
    found = {r["specimen_id"]: r["features"] for r in encoding_jobs.matrix_slice(spark, tiny).collect()}
    assert found == {i: vector(current[i]) for i in wanted}
    shapes = {(r["model_id"], r["rows"], r["width"]) for r in encoding_jobs.matrix_shape(spark, tiny).collect()}
    assert (2, len(rows_of(tiny, "specimens")), len(entries)) in shapes
    names = {(r["model_id"], r["feature"]): r["name"] for r in encoding_jobs.feature_names(spark, tiny).collect()}
    assert all(names[(2, v["feature"])] == f"{v['column_name']}={v['key']}" for v in entries)


def test_grouped_feature_rows_count_specimens(spark, tiny, current):
    number = {(v["column_name"], v["key"]): v["feature"] for v in rows_of(tiny, "vocab_entries") if v["model_id"] == 2}
    want: dict[tuple, list[int]] = {}
    for s in current.values():
        if s["class"] in ("e", "p"):
            active = tuple(number[(c, s[c])] for c in FEATURE_COLUMNS if (c, s[c]) in number)
            group = want.setdefault(active, [0, 0])
            group[0] += 1
            group[1] += s["class"] == "e"
    found = encoding_jobs.distinct_feature_rows(spark, tiny).collect()
    assert {tuple(r["active"]): [r["n"], r["positives"]] for r in found} == want and len(found) == len(want)


def test_vocabulary_diff_is_symmetric(spark, tiny):
    there, back = (encoding_jobs.model_vocabulary_diff(spark, tiny, *ids).collect() for ids in ((4, 2), (2, 4)))
    swap = {"added": "removed", "removed": "added", "recoded": "recoded"}
    assert there
    assert {(r[0], r[1], r[2], r[3], r[4]) for r in there} == {(r[0], r[1], swap[r[2]], r[4], r[3]) for r in back}
    assert encoding_jobs.model_vocabulary_diff(spark, tiny, 2, 2).count() == 0


def test_a_column_of_nulls_has_no_keys(spark):
    df = spark.createDataFrame([("x", None), ("y", None)], "a string, b string")
    vocab = collect_vocabulary(fit_vocabulary(df, ["b", "a"]), ["b", "a"])
    assert vocab.keys == {"b": (), "a": ("x", "y")} and vocab.columns == ("b", "a")


def test_thresholds_without_scores_count_zero(spark):
    scored = spark.createDataFrame([], "model_id bigint, label double, prediction float")
    found = confusion_table(scored, [1, 2]).collect()
    assert len(found) == 18 and {(r["tp"], r["fn"], r["precision"]) for r in found} == {(0, 0, None)}


def test_sql_literals_keep_dollar_braces(spark):
    text = "${spark.app.name} 'é\\ $"
    assert spark.sql(f"SELECT {sql_string(text)}").first()[0] == text
