"""Models published as a whole, numbering on many tasks, sparse vectors, and SQL on tables as they stand."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from brute import margin, probability, read, stored_model
from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression

from sporecast.functions.sql import register_onehot_text, register_table_scorer
from sporecast.operators.sparse_matrix import write_sparse_matrix
from sporecast.operators.vocabulary import fit_vocabulary, fit_vocabulary_first_seen, merge_new_categories
from sporecast.plans import encoding_jobs, feed_jobs, linear_jobs, scoring_jobs
from sporecast.sources import model_store
from sporecast.sources.model_store import ModelError, Node, TreeModel, Vocabulary

VOCABULARY = Vocabulary(("colour", "form"), {"colour": ("red", "it's"), "form": ("", "ring")})
MODEL = TreeModel(VOCABULARY, ({0: Node(1, None, 0.5), 1: Node(None, -1.0), 2: Node(3, None), 5: Node(None, 0.25), 6: Node(None, 2.0)},), {"base_margin": 0.5, "rounds": 1})


def test_an_interrupted_save_leaves_the_old_model(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "model")
    with pytest.raises(ModelError, match="no published model"):
        model_store.read_model_folder(spark, folder)
    model_store.save_model(spark, MODEL, folder)
    other = replace(MODEL, trees=({0: Node(None, 9.0)},))

    def stop(*_):
        raise OSError("stopped")

    for broken in ("nodes_df", "params_df"):
        with monkeypatch.context() as patch:
            patch.setattr(TreeModel, broken, stop)
            with pytest.raises(OSError):
                model_store.save_model(spark, other, folder)
    with monkeypatch.context() as patch:
        patch.setattr(model_store, "write_marker", stop)
        with pytest.raises(OSError):
            model_store.save_model(spark, other, folder)
    assert model_store.read_model_folder(spark, folder).trees == MODEL.trees
    model_store.save_model(spark, other, folder)
    assert model_store.read_model_folder(spark, folder).trees == other.trees


@pytest.mark.parametrize(
    ("trees", "message"),
    [
        (({0: Node(1, None), 1: Node(None, 1.0)},), "missing a child"),
        (({0: Node(4, None), 1: Node(None, 1.0), 2: Node(None, 1.0)},), "outside the vocabulary"),
        (({1: Node(None, 1.0)},), "no root"),
    ],
)
def test_inconsistent_trees_are_rejected(spark, tmp_path, trees, message):
    model_store.save_model(spark, replace(MODEL, trees=trees), str(tmp_path))
    with pytest.raises(ModelError, match=message):
        model_store.read_model_folder(spark, str(tmp_path))


def test_inconsistent_tables_are_rejected(spark, tmp_path):
    stored = model_store.save_stored_tables(spark, MODEL, 7, "made up", str(tmp_path))
    vocab, nodes, params = (spark.read.parquet(f"{stored}/{n}.parquet") for n in ("vocab_entries", "tree_nodes", "model_params"))
    assert model_store.load_model(vocab, nodes, params, 7).trees == MODEL.trees
    for tables, message in (
        ((vocab, nodes, params.limit(0)), "no parameter row"),
        ((vocab.limit(0), nodes, params), "no vocabulary"),
        ((vocab.where("key != 'red'"), nodes, params), "codes of column"),
        ((vocab, nodes.replace(0, 1, "tree"), params), "tree numbers"),
    ):
        with pytest.raises(ModelError, match=message):
            model_store.load_model(*tables, 7)


def test_codes_do_not_depend_on_the_ranges(spark):
    keys = [f"k{i % 997:04d}" for i in range(3000)] + [None]
    table = spark.createDataFrame([(k, k and k[:2] + k[-1], i) for i, k in enumerate(keys)], "a string, b string, at int").repartition(7)
    entries = [("a", 0, k) for k in sorted(set(keys) - {None})] + [("b", 1, f"k{i}{j}") for i in range(1) for j in range(10)]
    fitted = [tuple(r) for r in fit_vocabulary(table, ["a", "b"]).orderBy("feature").collect()]
    offset = {"a": 0, "b": 997}
    assert fitted == [(c, pos, k, f - offset[c], f) for f, (c, pos, k) in enumerate(entries)]
    seen = fit_vocabulary_first_seen(table, ["a"], ["at"]).orderBy("code").collect()
    assert [r.key for r in seen] == list(dict.fromkeys(k for k in keys if k))
    stored = spark.createDataFrame([("a", 0, "k0500", 0, 0), ("b", 1, "x", 0, 1)], "column_name string, column_pos int, key string, code int, feature int")
    merged = {(r.column_name, r.key): (r.code, r.feature, r.added) for r in merge_new_categories(stored, table).collect()}
    assert merged["a", "k0500"] == (0, 0, False) and merged["a", "k0000"] == (1, 1, True) and merged["a", "k0996"] == (996, 996, True)
    assert merged["b", "x"] == (0, 997, False) and len(merged) == 997 + 11


def test_sparse_vectors_train_a_classifier(spark, tmp_path):
    rows = [(f"id{i}", None if i % 9 == 0 else "ab"[i % 2], float(i % 2)) for i in range(400)]
    table = spark.createDataFrame(rows, "id string, kind string, label double").repartition(3)
    matrix = write_sparse_matrix(table, fit_vocabulary(table, ["id", "kind"]), ["id", "kind"], ["label", "id"], str(tmp_path / "matrix"))
    names = sorted(r[0] for r in rows)
    for r in matrix.collect():
        i = int(r.id[2:])
        assert r.features.size == 402 and set(r.features.values) == {1.0}
        assert r.features.indices.tolist() == [names.index(r.id)] + ([] if i % 9 == 0 else [400 + i % 2])
    assert LogisticRegression(regParam=0.01).fit(matrix).coefficients[401] > 0


def test_linear_model_is_at_its_minimum(spark, tmp_path):
    rows = [("x", "u", 1.0)] * 30 + [("x", "v", 0.0)] * 20 + [("y", None, 0.0)] * 25 + [("y", "v", 1.0)] * 5
    table = spark.createDataFrame(rows, "a string, b string, label double")
    found = linear_jobs.odds_ratios(table, ["a", "b"], 0.005, str(tmp_path / "both")).collect()
    weight = {(r.column_name, r.key): math.log(r.odds_ratio) for r in found}
    base = math.log(found[0].base_odds)
    errors = [(a, b, probability(base + weight["a", a] + weight.get(("b", b), 0)) - y) for a, b, y in rows]
    assert sum(e for *_, e in errors) / len(rows) == pytest.approx(0, abs=1e-6)
    for (column, key), w in weight.items():
        slope = sum(e for a, b, e in errors if (a if column == "a" else b) == key) / len(rows)
        assert slope + 0.01 * w == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError, match="both classes"):
        linear_jobs.odds_ratios(table.where("label = 1"), ["a", "b"], 0.005, str(tmp_path / "one"))


def test_plain_table_is_encoded_and_scored_in_one_statement(spark, tiny):
    scored = scoring_jobs.score_plain_table_sql(spark, tiny)
    expected = scoring_jobs.predict_wide(spark, tiny)
    found = scored.select("specimen_id", "recorded_at", "prediction")
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    classes = sorted({r["class"] for r in read(tiny, "specimens")} - {None}, key=lambda k: k.encode())
    own = {(r["specimen_id"], r["recorded_at"]): r["class"] for r in read(tiny, "specimens")}
    for r in scored.collect():
        assert [(e.key, e.value) for e in r["class"]] == [(k, k == own[r.specimen_id, r.recorded_at]) for k in classes]


def test_table_scorer_finds_columns_by_name(spark):
    register_table_scorer(spark, MODEL, "score_made_up", batch_rows=2)
    rows = [("ring", 1, "it's", None), ("", 2, "it's", "n"), (None, 3, "red", "n"), ("ring", 4, None, "n"), ("ring", 4, None, "n")]
    spark.createDataFrame(rows, "FORM string, id int, colour string, notes string").createOrReplaceTempView("plain")
    found = spark.sql("SELECT * FROM score_made_up(TABLE(plain), 'id', 'form')").collect()
    expected = {1: 2.5, 2: 0.75, 3: -0.5, 4: -0.5}
    assert sorted((r.id, r.form or "") for r in found) == sorted((i, f or "") for f, i, *_ in rows)
    assert all(r.prediction == pytest.approx(probability(expected[r.id]), rel=1e-6) for r in found)
    spark.sql("SELECT id, colour FROM plain").createOrReplaceTempView("narrow")
    with pytest.raises(AnalysisException, match="no column form"):
        spark.sql("SELECT * FROM score_made_up(TABLE(narrow), 'id')")


def test_onehot_of_a_text_column(spark):
    register_onehot_text(spark)
    row = spark.sql("SELECT onehot_text('b', array('a', 'b')) AS x, onehot_text(NULL, array('a')) AS y, onehot_text('b', CAST(array() AS ARRAY<STRING>)) AS z").first()
    assert [[tuple(e) for e in c] for c in row] == [[("a", False), ("b", True)], [("a", False)], []]


def test_live_model_predicts_the_feed_best(spark, tiny, tmp_path):
    newest, truth = {}, {}
    for table, latest, at in (("observations", newest, "sent_at"), ("confirmations", truth, "confirmed_at")):
        for r in read(tiny, table):
            if r["obs_id"] not in latest or r[at] > latest[r["obs_id"]][at]:
                latest[r["obs_id"]] = r
    labelled = [(o, 1 if truth[i]["class"] == "e" else -1) for i, o in newest.items() if truth.get(i, {"class": None})["class"] in ("e", "p")]
    losses = {}
    for m in {r["model_id"] for r in read(tiny, "model_params")}:
        model = stored_model(tiny, m)
        losses[m] = round(sum(math.log1p(math.exp(-sign * margin(o, model))) for o, sign in labelled) / len(labelled), 9)
    best = min(losses, key=lambda m: (losses[m], m))
    found = feed_jobs.promote_live_model(spark, tiny, str(tmp_path / "live")).collect()
    model = stored_model(tiny, best)
    assert {r.obs_id: (r.sent_at, r.model_id) for r in found} == {i: (o["sent_at"], best) for i, o in newest.items()}
    assert all(r.prediction == pytest.approx(probability(margin(newest[r.obs_id], model)), rel=1e-6) for r in found)


def test_projection_keeps_values_under_new_names(spark, tiny):
    names = {"specimen_id": "specimen_id", "cap_shape": "shape", "cap_surface": "surface", "cap_color": "color", "bruises": "bruises"}
    found = encoding_jobs.project_alias(spark, tiny)
    assert found.columns == list(names.values())
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr(tuple(r[c] for c in names)) for r in read(tiny, "specimens"))
