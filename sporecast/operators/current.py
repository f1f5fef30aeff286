"""Selecting current records from tables with copies and corrected versions.

``latest_per_key`` keeps one row per key, the one with the greatest ordering
value. It is a ``row_number() = 1`` window filter, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle: each map task already keeps
only its best row per key, so a key holding a third of all rows costs no more
shuffle than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporecast.columns import NEGATIVE_CLASS, POSITIVE_CLASS


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the latest ``order_col`` (ties are copies)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_latest_rank", F.row_number().over(w)).where(
        F.col("_latest_rank") == 1
    ).drop("_latest_rank")


def current_specimens(specimens: DataFrame) -> DataFrame:
    """Per ``specimen_id`` the row with the latest ``recorded_at``."""
    return latest_per_key(specimens, "specimen_id", "recorded_at")


def distinct_observations(observations: DataFrame) -> DataFrame:
    """One row per distinct ``(obs_id, sent_at)``: exact resends collapse.

    Rows equal in the key are copies in every column, so any one is kept; the
    key-only dedupe aggregates with a map-side partial step.
    """
    return observations.dropDuplicates(["obs_id", "sent_at"])


def label_column(class_col: str = "class") -> F.Column:
    """1.0 for the positive class, 0.0 for the negative one, null otherwise (exact match)."""
    c = F.col(class_col)
    return (
        F.when(c == F.lit(POSITIVE_CLASS), F.lit(1.0))
        .when(c == F.lit(NEGATIVE_CLASS), F.lit(0.0))
        .cast("float")
    )


def labelled(df: DataFrame, class_col: str = "class", label: str = "label") -> DataFrame:
    """Rows whose class is exactly the positive or negative class, with a float label."""
    return df.withColumn(label, label_column(class_col)).where(F.col(label).isNotNull())


def latest_with_counts(
    df: DataFrame, key: str, order_col: str, versions: str = "versions", copies: str = "copies"
) -> DataFrame:
    """Latest row per key plus its number of distinct ``order_col`` values and rows.

    The counts come from a two-step aggregation (per ``(key, order)`` then per
    key), both with map-side partial aggregation, so a hot key is reduced
    before it is shuffled; the result is joined to the latest rows on the key.
    """
    per_version = df.groupBy(key, order_col).agg(F.count(F.lit(1)).alias("_rows"))
    counts = per_version.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias(versions),
        F.sum("_rows").cast("int").alias(copies),
    )
    return latest_per_key(df, key, order_col).join(counts, key, "inner")


def confirmed_observations(observations: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Each observation's latest version with its latest confirmed class, where that class is a clean label."""
    truth = labelled(latest_per_key(confirmations, "obs_id", "confirmed_at")).select("obs_id", "confirmed_at", "label")
    return latest_per_key(observations, "obs_id", "sent_at").join(truth, "obs_id")
