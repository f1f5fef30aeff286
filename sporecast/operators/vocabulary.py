"""Fitting, merging and comparing category vocabularies.

A vocabulary is fitted over a whole table in one scan: the feature columns
are unpivoted to ``(column_name, value)`` pairs and reduced with a partial
(map-side) aggregation, so only the distinct categories are shuffled. The
result has one row per ``(column, key)`` and is the same for any partitioning
or row order, because codes come from an explicit ordering:

* ``code_point``: keys sorted by Spark's binary string order, which is
  Unicode code-point order;
* ``first_seen``: keys by the position of their first row under a given
  row ordering (the dictionary order of a streaming encoder).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporecast.session import work_path
from sporecast.sources.model_store import Vocabulary


def unpivot_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., column_pos, column_name, value)`` for every row and column."""
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(pos).alias("column_pos"),
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("value"),
                )
                for pos, c in enumerate(columns)
            ]
        )
    ).alias("cell")
    return df.select(*keep, cells).select(*keep, "cell.*")


def _ranked(keys: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, a row's position by ``column_pos`` and ``order``, and ``rank``, its position within its column.

    Both count from 0. Spark sorts the keys into ranges, one per task; a row's position is
    its place in its range plus the rows of earlier ranges. The sorted keys are written
    first, under the checkpoint folder, so that a range never changes between the steps.
    """
    path = work_path(keys.sparkSession, "vocabulary")
    keys.orderBy("column_pos", *order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    # The id holds the number of the range above its lowest 33 bits and the place in the range in them.
    in_range = keys.sparkSession.read.parquet(path).withColumns(
        {"_range": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND((1 << 33) - 1)}
    )
    earlier = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    before = in_range.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(earlier, F.lit(0)).alias("_before"))
    placed = in_range.join(F.broadcast(before), "_range").withColumn("place", F.col("_before") + F.col("_at"))
    first = placed.groupBy("column_pos").agg(F.min("place").alias("_first"))
    return placed.join(F.broadcast(first), "column_pos").withColumn("rank", F.col("place") - F.col("_first"))


def _entries(ranked: DataFrame) -> DataFrame:
    """Vocabulary rows of keys whose codes are their ranks; the features then are their places."""
    return ranked.select(
        "column_name",
        F.col("column_pos").cast("int").alias("column_pos"),
        F.col("value").alias("key"),
        F.col("rank").cast("int").alias("code"),
        F.col("place").cast("int").alias("feature"),
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null values per column, coded in code-point order.

    Columns: ``column_name, column_pos, key, code, feature``.
    """
    distinct = (
        unpivot_columns(df, columns)
        .where(F.col("value").isNotNull())
        .select("column_pos", "column_name", "value")
        .distinct()
    )
    return _entries(_ranked(distinct, ["value"]))


def fit_vocabulary_first_seen(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Distinct non-null values per column, coded by first appearance under ``order_by``.

    The first appearance of a value is the least ``order_by`` tuple among its
    rows. It is found one ordering column at a time, which lets Spark aggregate by
    hashing, where the minimum of a struct would sort every cell. Ordering
    columns hold no nulls, and rows tied on all of them are copies.
    """
    cells = unpivot_columns(df, columns, keep=order_by).where(F.col("value").isNotNull())
    known = ["column_pos", "column_name", "value"]
    first = cells.groupBy(*known).agg(F.min(order_by[0]).alias(order_by[0]))
    for earlier, column in zip(order_by, order_by[1:]):
        known.append(earlier)
        first = cells.join(first, known, "left_semi").groupBy(*known).agg(F.min(column).alias(column))
    return _entries(_ranked(first, [*order_by, "value"]))


def collect_vocabulary(vocab_df: DataFrame, columns: Sequence[str] | None = None) -> Vocabulary:
    """Bring a fitted vocabulary table to the driver, as part of a model.

    ``columns`` keeps fitted columns that held only nulls; they have no keys.
    """
    return Vocabulary.from_rows(vocab_df.toArrow().to_pylist(), columns)


def with_active_features(rows: DataFrame, vocab: Vocabulary, name: str = "active") -> DataFrame:
    """Add the ascending numbers of the features that are 1, looked up by joining each column's keys.

    The plan does not grow with the number of keys, and Spark picks each join by the keys' size.
    """
    entries = vocab.to_df(rows.sparkSession)
    found = [f"_feature{pos}" for pos in range(len(vocab.columns))]
    for c, feature in zip(vocab.columns, found):
        keys = entries.where(F.col("column_name") == c).select(F.col("key").alias("_key"), F.col("feature").alias(feature))
        rows = rows.join(keys, F.col(c) == F.col("_key"), "left").drop("_key")
    return rows.withColumn(name, F.array_compact(F.array(*found))).drop(*found)


def vocabulary_for_model(vocab_entries: DataFrame, model_id: int) -> DataFrame:
    return vocab_entries.where(F.col("model_id") == model_id).drop("model_id")


def merge_new_categories(stored: DataFrame, data: DataFrame) -> DataFrame:
    """Append categories seen in ``data`` but absent from ``stored``.

    Existing keys keep their codes; new keys follow in code-point order with
    codes continuing from the column's last code; features are renumbered
    column by column. Running it on its own output adds nothing.
    Columns: ``column_name, key, column_pos, code, feature, added``.
    """
    cols = stored.select("column_name", "column_pos").distinct()
    col_rows = cols.orderBy("column_pos").collect()
    names = [r["column_name"] for r in col_rows]
    seen = (
        unpivot_columns(data, names)
        .where(F.col("value").isNotNull())
        .select("column_name", F.col("value").alias("key"))
        .distinct()
    )
    existing = stored.select("column_name", "column_pos", "key", "code")
    new = seen.join(existing.select("column_name", "key"), ["column_name", "key"], "left_anti")
    last = existing.groupBy("column_name", "column_pos").agg(F.max("code").alias("_last"))
    appended = _ranked(new.join(F.broadcast(last), "column_name"), ["key"]).select(
        "column_name", "column_pos", "key", (F.col("_last") + 1 + F.col("rank")).cast("int").alias("code"), F.lit(True).alias("added")
    )
    merged = existing.withColumn("added", F.lit(False)).unionByName(appended)
    sizes = merged.groupBy("column_pos").agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("column_pos").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("column_pos", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    return merged.join(F.broadcast(offsets), "column_pos").select(
        "column_name",
        "key",
        F.col("column_pos").cast("int").alias("column_pos"),
        "code",
        (F.col("_offset") + F.col("code")).cast("int").alias("feature"),
        "added",
    )


def value_counts(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """``(column_name, key, <name>)``: rows holding each non-null value per column."""
    return (
        unpivot_columns(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias(name))
        .withColumnRenamed("value", "key")
    )


def vocabulary_drift(stored: DataFrame, specimens: DataFrame, observations: DataFrame) -> DataFrame:
    """Stored keys against values present in specimens and observations, per column."""
    names = [r["column_name"] for r in stored.select("column_name", "column_pos").distinct().orderBy("column_pos").collect()]
    model_keys = stored.select("column_name", "key").distinct().withColumn("in_model", F.lit(True))
    spec = value_counts(specimens, names, "specimen_rows")
    obs = value_counts(observations, names, "observation_rows")
    out = model_keys.join(spec, ["column_name", "key"], "full").join(obs, ["column_name", "key"], "full")
    return out.select(
        "column_name",
        "key",
        F.coalesce("in_model", F.lit(False)).alias("in_model"),
        F.col("specimen_rows").isNotNull().alias("in_specimens"),
        F.col("observation_rows").isNotNull().alias("in_observations"),
        F.coalesce("specimen_rows", F.lit(0)).cast("long").alias("specimen_rows"),
        F.coalesce("observation_rows", F.lit(0)).cast("long").alias("observation_rows"),
    )
