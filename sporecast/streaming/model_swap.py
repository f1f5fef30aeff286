"""Streaming scoring that follows the newest published model.

A model registry is a folder holding the three model tables
(``vocab_entries``, ``tree_nodes``, ``model_params``) and a ``published``
table of ``model_id, published_at``. Publishing appends the model's rows
and a publication row; nothing is rewritten, so a scorer reading the
registry concurrently sees either the old or the new model, never a mix.

The scorer runs ``foreachBatch``: before each micro-batch it looks up the
newest publication (a one-row read) and loads that model only when it
changed, so a newly published model scores every later batch without the
query stopping. Each batch is written to its own ``batch=<id>`` folder in
overwrite mode with the model id that scored it, so a replayed batch
rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sporecast.functions import scoring
from sporecast.sources.model_store import load_model
from sporecast.streaming.sinks import batch_folder_sink

MODEL_TABLES = ("vocab_entries", "tree_nodes", "model_params")


def publish_model(
    spark: SparkSession,
    registry: str,
    model_id: int,
    vocab_entries: DataFrame,
    tree_nodes: DataFrame,
    model_params: DataFrame,
    published_at: dt.datetime | None = None,
) -> None:
    """Append model ``model_id``'s rows from the given tables to the registry and publish it."""
    for name, df in zip(MODEL_TABLES, (vocab_entries, tree_nodes, model_params)):
        df.where(F.col("model_id") == model_id).write.mode("append").parquet(f"{registry}/{name}")
    when = published_at or dt.datetime.now()
    spark.createDataFrame([(int(model_id), when)], "model_id bigint, published_at timestamp_ntz").write.mode(
        "append"
    ).parquet(f"{registry}/published")


def current_model_id(spark: SparkSession, registry: str) -> int:
    """The most recently published model id (ties go to the higher id)."""
    row = (
        spark.read.parquet(f"{registry}/published")
        .orderBy(F.col("published_at").desc(), F.col("model_id").desc())
        .limit(1)
        .collect()
    )
    if not row:
        raise LookupError(f"no model is published in {registry}")
    return int(row[0]["model_id"])


def score_with_current_model(
    stream: DataFrame, registry: str, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Score each distinct observation with the model current when its batch runs."""
    spark = stream.sparkSession
    loaded: dict = {}

    def model_for_batch():
        model_id = current_model_id(spark, registry)
        if loaded.get("id") != model_id:
            tables = [spark.read.parquet(f"{registry}/{n}") for n in MODEL_TABLES]
            loaded["model"] = load_model(*tables, model_id, True)
            loaded["id"] = model_id
        return loaded["id"], loaded["model"]

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        model_id, model = model_for_batch()
        return batch.select(
            "obs_id",
            "sent_at",
            "received_at",
            F.lit(model_id).cast("bigint").alias("model_id"),
            scoring.probability(scoring.margin(spark, model)).alias("prediction"),
        )

    return (
        stream.dropDuplicates(["obs_id", "sent_at"])
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_sink(output, prepare))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
