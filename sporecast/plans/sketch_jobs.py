"""Approximate distinct counts and frequent values with bounded error.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) with 2^14
buckets: a sketch is a few kilobytes whatever the group's size, partial
sketches merge map-side, and the relative standard error is about 0.8%, so a
5% bound sits beyond six standard errors. For up to a few hundred distinct
values the sketch keeps the individual hashed values and its estimate is the
exact count.

Frequent values are counted exactly: the categorical columns have few
distinct values, so ``(column, value)`` counts pre-aggregate inside each map
task to a handful of rows and cost one small shuffle; exact counts meet any
error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.columns import FEATURE_COLUMNS
from sporecast.operators.vocabulary import unpivot_columns
from sporecast.plans.common import current, table

# log2 of the number of HyperLogLog buckets.
HLL_LG_K = 14


def approx_distinct(column: str) -> F.Column:
    """Estimated number of distinct non-null values of ``column`` in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), HLL_LG_K))


def approx_distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: observation rows and the estimated number of distinct devices."""
    o = table(spark, folder, "observations")
    return o.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct("device").alias("devices_approx"),
    )


def approx_distinct_collectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: current specimens and the estimated number of distinct collectors."""
    return current(spark, folder).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("specimens"),
        approx_distinct("collector").alias("collectors_approx"),
    )


def top_values(df: DataFrame, columns, k: int = 10) -> DataFrame:
    """Up to ``k`` most frequent non-null values per column: ``column_name, value, count, rank``.

    Ties in count are broken by value so the result is deterministic.
    """
    counts = (
        unpivot_columns(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count_approx"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("count_approx").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def approx_top_categories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of every feature column in the observation feed."""
    return top_values(table(spark, folder, "observations"), FEATURE_COLUMNS, k)


# Reference statements (DuckDB dialect): exact distinct counts the estimates approach.

DEVICES_PER_SITE_SQL = """
SELECT site_id, COUNT(*) AS rows, COUNT(DISTINCT device) AS devices_approx
FROM observations GROUP BY site_id
"""

COLLECTORS_PER_SITE_SQL = """
WITH current AS (
  SELECT * FROM specimens
  QUALIFY ROW_NUMBER() OVER (PARTITION BY specimen_id ORDER BY recorded_at DESC) = 1
)
SELECT site_id, COUNT(*) AS specimens, COUNT(DISTINCT collector) AS collectors_approx
FROM current GROUP BY site_id
"""
