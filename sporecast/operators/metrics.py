"""Model-quality metrics as Spark aggregations.

Scores are reduced before anything is ordered: exact AUC first collapses rows
to one row per distinct (rounded) margin with positive and negative counts,
then computes "negatives ranked below" with a two-level prefix sum (bucket
totals, then a running sum inside each bucket), so no task ever holds all of
a model's scores. The binned estimate works on a fixed number of bins, so its
cost after the scan does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sporecast.session import work_path

# Coarse buckets of the probability used to split the exact prefix sum.
PREFIX_BUCKETS = 4096
# Bins of the probability used by the binned AUC estimate.
AUC_BINS = 100_000
EPS = 1e-15


def _prob(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def logloss_table(scored: DataFrame, group: str = "model_id") -> DataFrame:
    """Rows, mean log loss (p clipped to [1e-15, 1-1e-15]) and error rate per group."""
    p = _prob(F.col("margin"))
    pc = F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS))
    y = F.col("label").cast("double")
    loss = -(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))
    wrong = ((p > 0.5).cast("double") != y).cast("double")
    return scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(loss).alias("logloss"),
        F.avg(wrong).alias("error_rate"),
    )


def _running_below(counts: DataFrame, group: str, order: str, value: str, bucket: Column) -> DataFrame:
    """Add ``<value>_below``: sum of ``value`` over rows of the group with smaller ``order``.

    Two levels: totals per (group, bucket) get a running sum over buckets,
    and rows get a running sum inside their bucket; ``bucket`` must be
    monotone in ``order``.
    """
    b = counts.withColumn("_bucket", bucket)
    totals = b.groupBy(group, "_bucket").agg(F.sum(value).alias("_bt"))
    totals = totals.withColumn(
        "_before",
        F.coalesce(
            F.sum("_bt").over(
                Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_bt")
    inside = F.coalesce(
        F.sum(value).over(
            Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    return (
        b.join(totals, [group, "_bucket"])
        .withColumn(f"{value}_below", F.col("_before") + inside)
        .drop("_bucket", "_before")
    )


def exact_auc(scored: DataFrame, group: str = "model_id") -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly; ties (9 decimals) count half."""
    counts = (
        scored.withColumn("_m", F.round("margin", 9))
        .groupBy(group, "_m")
        .agg(
            F.sum(F.col("label").cast("long")).alias("pos"),
            F.sum((F.lit(1) - F.col("label").cast("long"))).alias("neg"),
        )
    )
    # The counts feed both sides of the prefix-sum join; writing them (one
    # row per group and distinct margin) under the checkpoint folder scores
    # the input only once and cuts the lineage.
    spark = scored.sparkSession
    path = work_path(spark, "auc-counts")
    counts.write.mode("overwrite").parquet(path)
    counts = spark.read.parquet(path)
    bucket = F.floor(_prob(F.col("_m")) * PREFIX_BUCKETS)
    ranked = _running_below(counts, group, "_m", "neg", bucket)
    wins = F.col("pos").cast("double") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))
    agg = ranked.groupBy(group).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(wins).alias("_wins"),
    )
    return agg.select(
        group,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
    )


def binned_auc(scored: DataFrame, group: str = "model_id", bins: int = AUC_BINS) -> DataFrame:
    """AUC estimated from a histogram of probabilities; pairs in one bin count half."""
    p = _prob(F.col("margin"))
    counts = (
        scored.withColumn("_bin", F.least(F.floor(p * bins), F.lit(bins - 1)))
        .groupBy(group, "_bin")
        .agg(
            F.sum(F.col("label").cast("long")).alias("pos"),
            F.sum((F.lit(1) - F.col("label").cast("long"))).alias("neg"),
        )
    )
    below = F.coalesce(
        F.sum("neg").over(Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    wins = F.col("pos").cast("double") * (below + F.lit(0.5) * F.col("neg"))
    agg = counts.withColumn("_wins", wins).groupBy(group).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("_wins").alias("_w")
    )
    return agg.select(
        group,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_w") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc_approx"),
    )


THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def confusion_table(
    scored: DataFrame, groups: list[int] | None = None, group: str = "model_id", thresholds=THRESHOLDS
) -> DataFrame:
    """tp, fp, tn, fn, precision and recall per group and threshold, in one aggregation.

    Each of ``groups``, if given, gets its rows, with counts of 0 if nothing was scored.
    """
    p = F.col("prediction").cast("double")
    y = F.col("label") == 1
    aggs = []
    for i, t in enumerate(thresholds):
        hit = p >= F.lit(t)
        aggs += [
            F.sum((hit & y).cast("long")).alias(f"tp{i}"),
            F.sum((hit & ~y).cast("long")).alias(f"fp{i}"),
            F.sum((~hit & ~y).cast("long")).alias(f"tn{i}"),
            F.sum((~hit & y).cast("long")).alias(f"fn{i}"),
        ]
    wide = scored.groupBy(group).agg(*aggs)
    if groups is not None:
        every = scored.sparkSession.createDataFrame([(g,) for g in groups], f"{group} bigint")
        wide = every.join(wide, group, "left").na.fill(0)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("threshold"),
                    F.col(f"tp{i}").alias("tp"),
                    F.col(f"fp{i}").alias("fp"),
                    F.col(f"tn{i}").alias("tn"),
                    F.col(f"fn{i}").alias("fn"),
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    long = wide.select(group, rows.alias("_r")).select(group, "_r.*")
    return long.select(
        group,
        "threshold",
        "tp",
        "fp",
        "tn",
        "fn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )
