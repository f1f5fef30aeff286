"""Continuous jobs over the observation feed.

Every function takes a streaming DataFrame of observations, output and
checkpoint locations, and a trigger, starts one streaming query and returns
it. Progress lives in the checkpoint, so starting the same function again
with the same checkpoint resumes where the last run stopped; the sinks are
either Spark's exactly-once file sink or the batch-id keyed sinks of
``sporecast.streaming.sinks``.

Resends share ``(obs_id, sent_at)`` and are copies, so streaming
``dropDuplicates`` on that key drops them however late they come. That
state grows with the number of distinct observations; on a cluster the
RocksDB state store provider keeps it off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sporecast.functions import scoring
from sporecast.functions.onehot import is_listed
from sporecast.sources.model_store import TreeModel
from sporecast.streaming.sinks import keyed_latest_sink, keyed_replace_sink, read_keyed

OBSERVATION_KEY = ["obs_id", "sent_at"]
HIGH_SCORE = 0.9


def _start(writer, trigger: dict):
    return writer.trigger(**trigger).start()


def _prediction(stream: DataFrame, model: TreeModel):
    return scoring.probability(scoring.margin(stream.sparkSession, model))


def score_observations(
    stream: DataFrame, model: TreeModel, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append ``obs_id, sent_at, received_at, prediction`` once per distinct observation."""
    scored = stream.dropDuplicates(OBSERVATION_KEY).select(
        "obs_id", "sent_at", "received_at", _prediction(stream, model).alias("prediction")
    )
    writer = scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer.option("path", output), trigger or {"availableNow": True})


def daily_site_scores(
    stream: DataFrame, model: TreeModel, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running ``rows, mean_prediction, high`` per ``(day, site_id)``, kept in a keyed table.

    The aggregation runs in update mode: each batch emits only the groups it
    changed, with their full new values, and the sink replaces those keys.
    Late rows update their day whenever they come (no watermark), so the
    state holds one row per group plus the dedupe keys.
    """
    p = _prediction(stream, model)
    daily = (
        stream.dropDuplicates(OBSERVATION_KEY)
        .select(F.to_date("sent_at").alias("day"), "site_id", p.cast("double").alias("p"))
        .groupBy("day", "site_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("p").alias("mean_prediction"),
            F.sum((F.col("p") > HIGH_SCORE).cast("long")).alias("high"),
        )
    )
    writer = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keyed_replace_sink(target, ["day", "site_id"]))
    )
    return _start(writer, trigger or {"availableNow": True})


def unseen_category_alerts(
    stream: DataFrame, model: TreeModel, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per ``(day, column_name, value)`` with a value the model's vocabulary lacks:
    ``observations`` holding it and ``first_received``.

    Known values are dropped in the projection, before any shuffle, so only
    alert cells reach the aggregation state.
    """
    vocab = model.vocabulary
    cells = F.filter(
        F.array(
            *[
                F.when(
                    F.col(c).isNotNull() & ~is_listed(c, vocab.keys[c]),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
                )
                for c in vocab.columns
            ]
        ),
        lambda x: x.isNotNull(),
    )
    alerts = (
        stream.dropDuplicates(OBSERVATION_KEY)
        .select(F.to_date("sent_at").alias("day"), "received_at", F.explode(cells).alias("cell"))
        .select("day", "cell.column_name", "cell.value", "received_at")
        .groupBy("day", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("observations"), F.min("received_at").alias("first_received"))
    )
    writer = (
        alerts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keyed_replace_sink(target, ["day", "column_name", "value"]))
    )
    return _start(writer, trigger or {"availableNow": True})


def upsert_latest_scores(
    stream: DataFrame, model: TreeModel, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep per ``obs_id`` the score of its latest ``sent_at`` in a keyed table.

    No streaming state is needed: each batch is scored and merged, and an
    older version arriving later loses to the stored newer one.
    """
    scored = stream.select("obs_id", "sent_at", "site_id", _prediction(stream, model).alias("prediction"))
    writer = (
        scored.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(keyed_latest_sink(target, "obs_id", "sent_at"))
    )
    return _start(writer, trigger or {"availableNow": True})


def upsert_latest_confirmations(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep per ``obs_id`` its latest confirmed class in a keyed table."""
    writer = (
        stream.select("obs_id", "confirmed_at", "class")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(keyed_latest_sink(target, "obs_id", "confirmed_at"))
    )
    return _start(writer, trigger or {"availableNow": True})


def read_confirmed_scores(spark: SparkSession, scores: str, confirmations: str) -> DataFrame:
    """Each observation's newest score beside its newest confirmed class, as far as both have arrived.

    The arguments are the keyed tables of ``upsert_latest_scores`` and
    ``upsert_latest_confirmations``. A row waits in its table, for any time, until its
    partner arrives, and newer versions replace it there.
    """
    pairs = read_keyed(spark, scores).join(read_keyed(spark, confirmations), "obs_id")
    return pairs.select("obs_id", "sent_at", "prediction", "confirmed_at", "class")


def hourly_counts(
    stream: DataFrame, output: str, checkpoint: str, lateness: str = "1 hour", trigger: dict | None = None
) -> StreamingQuery:
    """Distinct observations per hour of ``sent_at``, final once the watermark passes the hour.

    Rows whose ``sent_at`` is more than ``lateness`` behind the latest
    ``sent_at`` seen are dropped; dedupe and counts keep state only inside the
    watermark, so the job runs in bounded memory for any feed length.
    """
    timed = stream.withColumn("event_time", F.col("sent_at").cast("timestamp")).withWatermark("event_time", lateness)
    counts = (
        timed.dropDuplicatesWithinWatermark(OBSERVATION_KEY)
        .groupBy(F.window("event_time", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("observations"))
        .select(
            F.col("hour.start").cast("timestamp_ntz").alias("hour_start"),
            F.col("hour.end").cast("timestamp_ntz").alias("hour_end"),
            "observations",
        )
    )
    writer = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer.option("path", output), trigger or {"availableNow": True})
