"""Shared building blocks of the named jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.functions import scoring
from sporecast.operators.current import current_specimens, distinct_observations
from sporecast.sources.model_store import TreeModel, load_model
from sporecast.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def stored_model(spark: SparkSession, folder: str, model_id: int, validate: bool = True) -> TreeModel:
    """Load stored model ``model_id`` from the folder's three model tables, once."""
    return load_model(
        table(spark, folder, "vocab_entries"),
        table(spark, folder, "tree_nodes"),
        table(spark, folder, "model_params"),
        model_id,
        validate,
    )


def model_ids(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the models that have a parameter row, ascending."""
    rows = table(spark, folder, "model_params").select("model_id").distinct().collect()
    return sorted(int(r["model_id"]) for r in rows)


def next_model_id(spark: SparkSession, folder: str) -> int:
    """An id above all that any of the three stored-model tables holds."""
    ids = [table(spark, folder, name).select("model_id") for name in ("vocab_entries", "tree_nodes", "model_params")]
    return int(reduce(DataFrame.union, ids).agg(F.max("model_id")).first()[0] or 0) + 1


def current(spark: SparkSession, folder: str) -> DataFrame:
    return current_specimens(table(spark, folder, "specimens"))


def distinct_obs(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_observations(table(spark, folder, "observations"))


def prediction_col(spark: SparkSession, model: TreeModel, scorer: str = "batched") -> Column:
    return scoring.probability(scoring.margin(spark, model, scorer=scorer))


def scored_by_models(
    spark: SparkSession, df: DataFrame, models: list[TreeModel], keep: list[str], what: str = "margin"
) -> DataFrame:
    """One row per input row and model: ``keep..., model_id, margin`` (or ``prediction``).

    All models are evaluated in the same scan, one column each, then stacked.
    """
    cols = []
    for m in models:
        mg = scoring.margin(spark, m)
        cols.append(F.struct(F.lit(m.model_id).cast("long").alias("model_id"), mg.alias("margin")))
    out = df.select(*keep, F.explode(F.array(*cols)).alias("_m")).select(*keep, "_m.*")
    if what == "prediction":
        out = out.withColumn("prediction", scoring.probability(F.col("margin")))
    return out
