"""Encoding functions and vocabulary fitting on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brute import read
from sporecast.columns import FEATURE_COLUMNS
from sporecast.functions import onehot as enc
from sporecast.functions.sql import category_view, register_onehot
from sporecast.operators.vocabulary import collect_vocabulary, fit_vocabulary, fit_vocabulary_first_seen
from sporecast.plans import encoding_jobs
from sporecast.sources.model_store import Vocabulary

# Keys chosen to break naive quoting or splitting: quotes, commas, backslashes, accents, empty.
KEYS = ["a", "it's", 'say "x"', "a,b", "back\\slash", "é", "", "A"]
VALUES = KEYS + [None, "z", " a", "a "]


def test_onehot_marks_only_the_rows_key(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "id int, v string")
    rows = df.select("id", "v", enc.onehot("v", KEYS).alias("oh"), enc.dense("v", KEYS).alias("d")).collect()
    assert len(rows) == len(VALUES)
    for r in rows:
        assert [e["key"] for e in r["oh"]] == KEYS
        assert [e["value"] for e in r["oh"]] == [r["v"] == k for k in KEYS]
        assert r["d"] == [r["v"] == k for k in KEYS]


def test_sql_onehot_matches_column_onehot(spark):
    register_onehot(spark)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "id int, v string")
    category_view(df, Vocabulary(("v",), {"v": tuple(KEYS)}), "odd_values")
    via_sql = spark.sql("SELECT id, onehot(v) AS oh FROM odd_values").collect()
    via_col = df.select("id", enc.onehot("v", KEYS).alias("oh")).collect()
    assert sorted(via_sql) == sorted(via_col)


def test_sql_strict_onehot_rejects_null_and_unlisted(spark):
    register_onehot(spark)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "id int, v string")
    category_view(df, Vocabulary(("v",), {"v": tuple(KEYS)}), "odd_values")
    listed = spark.sql(f"SELECT onehot_strict(v) AS oh FROM odd_values WHERE id < {len(KEYS)}").collect()
    assert [[e["value"] for e in r["oh"]].index(True) for r in listed] == list(range(len(KEYS)))
    for i in range(len(KEYS), len(VALUES)):
        with pytest.raises(Exception, match="invalid category"):
            spark.sql(f"SELECT onehot_strict(v) FROM odd_values WHERE id = {i}").collect()


def test_strict_onehot_rejects_null_and_unlisted(spark):
    ok = spark.createDataFrame([("a",), ("é",)], "v string").select(enc.onehot_strict("v", KEYS)).collect()
    assert len(ok) == 2
    for bad in (None, "z"):
        df = spark.createDataFrame([(bad,)], "v string").select(enc.onehot_strict("v", KEYS))
        with pytest.raises(Exception):
            df.collect()


def test_codes_indicator_and_active_features(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    rows = df.select("v", enc.code_of("v", KEYS).alias("c"), enc.indicator("v", KEYS, 2).alias("i")).collect()
    for r in rows:
        assert r["c"] == (KEYS.index(r["v"]) if r["v"] in KEYS else None)
        assert r["i"] == (r["v"] == KEYS[2])
    with pytest.raises(IndexError):
        enc.indicator("v", KEYS, len(KEYS))


def test_fitted_vocabulary_is_sorted_distinct_per_column(spark, tiny):
    specimens = read(tiny, "specimens")
    fitted = fit_vocabulary(spark.read.parquet(f"{tiny}/specimens.parquet"), FEATURE_COLUMNS)
    vocab = collect_vocabulary(fitted)
    offset = 0
    for pos, c in enumerate(FEATURE_COLUMNS):
        want = sorted({r[c] for r in specimens if r[c] is not None}, key=lambda s: s.encode("utf-8"))
        assert list(vocab.keys[c]) == want
        assert vocab.offsets[c] == offset
        offset += len(want)
    assert vocab.width == fitted.count() == offset


def test_first_seen_vocabulary_follows_appearance_order(spark, tiny):
    specimens = sorted(read(tiny, "specimens"), key=lambda r: (r["recorded_at"], r["specimen_id"]))
    df = spark.read.parquet(f"{tiny}/specimens.parquet")
    vocab = collect_vocabulary(
        fit_vocabulary_first_seen(df, FEATURE_COLUMNS, ["recorded_at", "specimen_id"])
    )
    for c in FEATURE_COLUMNS:
        seen = []
        for r in specimens:
            if r[c] is not None and r[c] not in seen:
                seen.append(r[c])
        assert list(vocab.keys[c]) == seen


def test_dictionary_codes_round_trip_to_values(spark, tiny):
    coded = encoding_jobs.dictionary_encode(spark, tiny).collect()
    entries = [e for e in read(tiny, "vocab_entries") if e["model_id"] == 2]
    key_of = {(e["column_name"], e["code"]): e["key"] for e in entries}
    original = {(r["specimen_id"], r["recorded_at"]): r for r in read(tiny, "specimens")}
    assert len(coded) == len(read(tiny, "specimens"))
    for r in coded:
        src = original[(r["specimen_id"], r["recorded_at"])]
        for c in FEATURE_COLUMNS:
            if r[c] is None:
                assert src[c] not in {k for (cc, _), k in key_of.items() if cc == c}
            else:
                assert key_of[(c, r[c])] == src[c]


def test_feature_vectors_have_one_hot_per_known_column(spark, tiny):
    rows = encoding_jobs.feature_matrix(spark, tiny).select(F.col("features")).collect()
    width = len([e for e in read(tiny, "vocab_entries") if e["model_id"] == 2])
    for r in rows:
        assert len(r["features"]) == width
        assert set(r["features"]) <= {0.0, 1.0}
        assert sum(r["features"]) <= len(FEATURE_COLUMNS)
