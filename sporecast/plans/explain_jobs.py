"""Jobs that explain stored models: which features carry them, and why a specimen got its score."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.columns import FEATURE_COLUMNS
from sporecast.operators.current import labelled
from sporecast.operators.tree_traffic import column_contributions, split_cover
from sporecast.plans.common import current, model_ids, stored_model, table
from sporecast.session import work_path


def feature_importance_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and feature: splits, and the hessians of labelled specimens that reach them, ranked."""
    path = work_path(spark, "labelled")
    labelled(current(spark, folder)).select(*FEATURE_COLUMNS).write.parquet(path)
    rows = spark.read.parquet(path)
    covers = [
        split_cover(spark, rows, stored_model(spark, folder, m)).withColumn("model_id", F.lit(m).cast("long"))
        for m in model_ids(spark, folder)
    ]
    features = table(spark, folder, "vocab_entries").join(table(spark, folder, "model_params"), "model_id", "left_semi")
    out = features.join(reduce(DataFrame.unionByName, covers), ["model_id", "feature"], "left").select(
        "model_id",
        "feature",
        "column_name",
        "key",
        F.coalesce("splits", F.lit(0)).cast("long").alias("splits"),
        F.coalesce("total_cover", F.lit(0.0)).alias("total_cover"),
        (F.col("total_cover") / F.col("splits")).alias("mean_cover"),
    )
    best_first = Window.partitionBy("model_id").orderBy(F.round("total_cover", 6).desc(), "feature")
    return out.withColumn("rank", F.row_number().over(best_first))


def explain_spot_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Each spot-checked score, split into one contribution per column of the requested model.

    Positive contributions push towards edible. ``base`` is the model's mean margin
    over all current specimens; base and contributions add up to the specimen's margin.
    Checks that name no stored model or no specimen are left out.
    """
    path = work_path(spark, "current")
    current(spark, folder).select("specimen_id", *FEATURE_COLUMNS).write.parquet(path)
    specimens = spark.read.parquet(path)
    checks = table(spark, folder, "spot_checks").select("check_id", "specimen_id", "model_id")
    explained = []
    for m in model_ids(spark, folder):
        model = stored_model(spark, folder, m)
        columns = model.vocabulary.columns
        base, contributions = column_contributions(spark, model, specimens)
        rows = checks.where(F.col("model_id") == m).join(specimens, "specimen_id")
        parts = rows.withColumn("parts", contributions(F.struct(*columns)))
        cells = [
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.round(F.col("parts")[i], 9).alias("contribution"))
            for i, c in enumerate(columns)
        ]
        explained.append(
            parts.select("check_id", F.inline(F.array(*cells))).withColumn("base", F.lit(base))
        )
    return reduce(DataFrame.unionByName, explained)
