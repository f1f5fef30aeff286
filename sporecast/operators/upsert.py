"""Keyed upserts into versioned Parquet tables.

A keyed table is split into buckets by a hash of its key. A merge reads and
rewrites only the buckets that the incoming rows touch, as a new version folder
``v=<n>``, and then moves the ``_current`` marker, which names the version that
holds each bucket. Per key the row with the greatest ordering value stays (an
existing row is replaced only by a strictly later one); without an ordering
column the incoming row always wins.

Merging the same rows again gives the same table, so a replayed streaming batch
needs no record of past runs, and a stream with a new checkpoint loses nothing.
A failed merge leaves the marker on the previous version, and readers never see
a half-written table. Version folders stay until their owner removes them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.session import list_names, read_marker, write_marker

BUCKETS = 16
_BUCKET = "_bucket"


def _current(spark: SparkSession, target: str) -> dict[int, int]:
    """The version that holds each bucket."""
    text = read_marker(spark, f"{target}/_current")
    return {int(b): v for b, v in json.loads(text).items()} if text else {}


def _read_buckets(spark: SparkSession, target: str, versions: dict[int, int]) -> DataFrame:
    paths = [f"{target}/v={v:08d}/{_BUCKET}={b}" for b, v in sorted(versions.items())]
    return spark.read.parquet(*paths)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    versions = _current(spark, target)
    if not versions:
        raise FileNotFoundError(f"no keyed table at {target}")
    return _read_buckets(spark, target, versions)


def upsert_latest(
    spark: SparkSession, rows: DataFrame, target: str, key: str | list[str], order_col: str | None = None
) -> list[int]:
    """Merge ``rows`` into the keyed table at ``target``; return the buckets that were rewritten."""
    keys = [key] if isinstance(key, str) else list(key)
    names = [int(n[2:]) for n in list_names(spark, target) if n.startswith("v=")]
    version, versions = max(names, default=0) + 1, _current(spark, target)
    folder = f"{target}/v={version:08d}"
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")

    staged = f"{target}/_incoming"
    rows.withColumn(_BUCKET, bucket).write.mode("overwrite").parquet(staged)
    incoming = spark.read.parquet(staged)
    touched = sorted(r[0] for r in incoming.select(_BUCKET).distinct().collect())
    if not touched and versions:
        return []
    both = incoming.withColumn("_new", F.lit(1))
    held = {b: versions[b] for b in touched if b in versions}
    if held:
        existing = _read_buckets(spark, target, held).withColumns({_BUCKET: bucket, "_new": F.lit(0)})
        both = existing.unionByName(both.select(*existing.columns))
    newest = [F.col(order_col).desc_nulls_last(), F.col("_new").asc()] if order_col else [F.col("_new").desc()]
    merged = (
        both.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(*newest)))
        .where("_r = 1")
        .drop("_r", "_new")
    )
    if not touched:  # an empty table still has its columns
        merged.drop(_BUCKET).write.mode("overwrite").parquet(f"{folder}/{_BUCKET}=0")
        touched = [0]
    else:
        merged.repartition(_BUCKET).write.mode("overwrite").partitionBy(_BUCKET).parquet(folder)
    write_marker(spark, f"{target}/_current", json.dumps(versions | dict.fromkeys(touched, version)))
    return touched
