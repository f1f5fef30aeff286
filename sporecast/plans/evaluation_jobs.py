"""Evaluation jobs: how stored models score the labelled current specimens.

Every stored model scores the same rows in one scan (one margin column per
model, stacked), and each metric is an aggregation over the stacked scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.columns import NEGATIVE_CLASS, POSITIVE_CLASS
from sporecast.functions import scoring
from sporecast.operators import metrics
from sporecast.operators.current import labelled
from sporecast.plans.common import current, model_ids, scored_by_models, stored_model

QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _all_models(spark: SparkSession, folder: str):
    return [stored_model(spark, folder, m) for m in model_ids(spark, folder)]


def _labelled_scores(spark: SparkSession, folder: str, what: str = "margin") -> DataFrame:
    rows = labelled(current(spark, folder))
    return scored_by_models(spark, rows, _all_models(spark, folder), ["specimen_id", "label"], what)


def evaluate_model_logloss(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss and error rate of every stored model on labelled current specimens."""
    ids = spark.createDataFrame([(m,) for m in model_ids(spark, folder)], "model_id bigint")
    table_ = metrics.logloss_table(_labelled_scores(spark, folder))
    return ids.join(table_, "model_id", "left").select(
        "model_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "logloss", "error_rate"
    )


def evaluate_model_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of every stored model on labelled current specimens."""
    ids = spark.createDataFrame([(m,) for m in model_ids(spark, folder)], "model_id bigint")
    auc = metrics.exact_auc(_labelled_scores(spark, folder))
    return ids.join(auc, "model_id", "left").select(
        "model_id",
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        "auc",
    )


def approx_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area estimated from binned probabilities (fixed cost after the scan)."""
    ids = spark.createDataFrame([(m,) for m in model_ids(spark, folder)], "model_id bigint")
    auc = metrics.binned_auc(_labelled_scores(spark, folder))
    return ids.join(auc, "model_id", "left").select(
        "model_id",
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        "auc_approx",
    )


def threshold_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of every stored model at thresholds 0.1 to 0.9."""
    return metrics.confusion_table(_labelled_scores(spark, folder, "prediction"), model_ids(spark, folder))


def _model_scores(spark: SparkSession, folder: str, model_id: int) -> DataFrame:
    model = stored_model(spark, folder, model_id)
    return current(spark, folder).select(
        "site_id", "class", scoring.probability(scoring.margin(spark, model)).alias("prediction")
    )


def score_histogram(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Ten equal probability bins over current specimens, split by label."""
    s = _model_scores(spark, folder, model_id)
    p = F.col("prediction").cast("double")
    c = F.col("class")
    counts = s.groupBy(F.least(F.floor(p * 10), F.lit(9)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((c == POSITIVE_CLASS).cast("long")).alias("edible"),
        F.sum((c == NEGATIVE_CLASS).cast("long")).alias("poisonous"),
        F.sum(F.coalesce(~c.isin(POSITIVE_CLASS, NEGATIVE_CLASS), F.lit(True)).cast("long")).alias("other"),
    )
    bins = spark.range(10).select(F.col("id").cast("int").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin",
        (F.col("bin") / 10.0).alias("lower"),
        ((F.col("bin") + 1) / 10.0).alias("upper"),
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("rows", "edible", "poisonous", "other")],
    ).orderBy("bin")


def approx_score_quantiles(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Approximate probability percentiles per site and overall (site_id null).

    ``rollup`` computes the per-site groups and the grand total in one
    aggregation; ``percentile_approx`` is a mergeable sketch, so the large
    site is reduced map-side like any other.
    """
    s = _model_scores(spark, folder, model_id)
    levels = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    agg = s.rollup("site_id").agg(
        F.percentile_approx(F.col("prediction").cast("double"), levels, QUANTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).alias("n"),
        F.grouping("site_id").alias("_total"),
    )
    pairs = F.arrays_zip(levels.alias("q"), F.col("_v").alias("value"))
    return agg.select("site_id", "n", F.explode(pairs).alias("_p")).select(
        "site_id", F.col("_p.q").alias("q"), F.col("_p.value").cast("float").alias("value"), "n"
    )


def site_score_summary(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Per collecting site: score mean, max, share above one half and label shares."""
    s = _model_scores(spark, folder, model_id)
    c = F.col("class")
    is_labelled = c.isin(POSITIVE_CLASS, NEGATIVE_CLASS)
    agg = s.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("prediction").cast("double")).alias("mean_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.avg((F.col("prediction") > 0.5).cast("double")).alias("share_above_half"),
        F.sum(F.coalesce(is_labelled, F.lit(False)).cast("long")).alias("labelled"),
        F.sum((c == POSITIVE_CLASS).cast("long")).alias("_edible"),
    )
    return agg.select(
        "site_id",
        "rows",
        "mean_prediction",
        "max_prediction",
        "share_above_half",
        "labelled",
        F.when(F.col("labelled") > 0, F.col("_edible") / F.col("labelled")).alias("edible_share"),
    )
