"""Jobs that learn from field observations whose class a laboratory has confirmed.

Observations arrive without a class; confirmations follow days later. These jobs
pair the latest version of each observation with its latest confirmation, and use
the pairs to watch stored models, to train one further and to calibrate its scores.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.functions import scoring
from sporecast.operators import boosting
from sporecast.operators.current import confirmed_observations, labelled, latest_per_key
from sporecast.operators.metrics import exact_auc
from sporecast.plans.common import model_ids, next_model_id, scored_by_models, stored_model, table
from sporecast.session import work_path
from sporecast.sources.model_store import NODE_SCHEMA, read_model_folder, save_model, save_stored_tables


def confirmed(spark: SparkSession, folder: str) -> DataFrame:
    return confirmed_observations(table(spark, folder, "observations"), table(spark, folder, "confirmations"))


def row_loss(label: Column, margin: Column) -> Column:
    """The log loss of one row: ln(1 + e^-m) for a positive row, ln(1 + e^m) for a negative one."""
    return F.log1p(F.exp(F.when(label == 1, -margin).otherwise(margin)))


def monitor_models_on_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored model and month of sending: rows, positives, mean probability, log loss and AUC.

    A falling AUC or a rising log loss shows that a model no longer fits the
    field. Rows are scored once, by all models in one pass, and written.
    """
    models = [stored_model(spark, folder, m) for m in model_ids(spark, folder)]
    rows = confirmed(spark, folder).withColumn("month", F.trunc("sent_at", "month"))
    path = work_path(spark, "monitor")
    scored_by_models(spark, rows, models, ["month", "label"]).write.parquet(path)
    scored = spark.read.parquet(path).select(F.struct("model_id", "month").alias("part"), "label", "margin")
    loss = row_loss(F.col("label"), F.col("margin"))
    measures = scored.groupBy("part").agg(
        F.count("*").alias("rows"), F.avg(scoring.sigmoid(F.col("margin"))).alias("mean_p"), F.avg(loss).alias("logloss")
    )
    return measures.join(exact_auc(scored, "part"), "part").select("part.*", "rows", "positives", "mean_p", "logloss", "auc")


def update_model_from_feed(
    spark: SparkSession, folder: str, model_id: int = 2, rounds: int = 2, output: str | None = None
) -> DataFrame:
    """Boost a stored model further on confirmed observations; return the nodes of the new trees.

    The vocabulary, the training parameters and the first margins are the stored
    model's. Old and new trees are written under ``output`` as stored-model tables
    with an unused model id; the stored tables are only read. Without a labelled
    observation the job fails with ``EmptyTrainingData``.
    """
    old = stored_model(spark, folder, model_id)
    names = ("max_depth", "eta", "reg_lambda", "gamma", "min_child_weight", "base_margin")
    params = boosting.BoostingParams(rounds=rounds, **{n: old.params[n] for n in names})
    output = output or work_path(spark, "updated-model")
    rows = confirmed(spark, folder).select(*old.vocabulary.columns, "label")
    rows.write.mode("overwrite").parquet(f"{output}/rows")
    rows = spark.read.parquet(f"{output}/rows")
    model = boosting.train(spark, rows, old.vocabulary, params, state_path=f"{output}/training", start=old)
    new_id = next_model_id(spark, folder)
    stored = save_stored_tables(spark, model, new_id, f"model {model_id} updated from the feed", f"{output}/model")
    nodes = spark.read.parquet(f"{stored}/tree_nodes.parquet").where(F.col("tree") >= len(old.trees))
    return nodes.select(*NODE_SCHEMA.names)


def calibrate_feed_scores(spark: SparkSession, folder: str, model_id: int = 3, output: str | None = None) -> DataFrame:
    """Every observation's score, raw and calibrated on the confirmed ones.

    The calibration is isotonic regression of the confirmed class on the margin
    (9 decimals). Rows with equal margins are merged first, so the fit handles one
    row per distinct margin. Its corner points are written under ``output`` as the
    table ``calibration``; between them it is linear, beyond them constant.
    ``calibrated`` is null if no observation has a confirmed class.
    """
    output = output or work_path(spark, "calibration")
    newest = latest_per_key(table(spark, folder, "observations"), "obs_id", "sent_at")
    margin = F.round(scoring.margin(spark, stored_model(spark, folder, model_id)), 9)
    newest.select("obs_id", "sent_at", margin.alias("x")).write.mode("overwrite").parquet(f"{output}/scores")
    scores = spark.read.parquet(f"{output}/scores")

    truth = labelled(latest_per_key(table(spark, folder, "confirmations"), "obs_id", "confirmed_at"))
    points = scores.join(truth.select("obs_id", "label"), "obs_id").groupBy("x").agg(
        F.avg(F.col("label").cast("double")).alias("share"), F.count("*").cast("double").alias("n")
    )
    points.write.mode("overwrite").parquet(f"{output}/points")
    points = spark.read.parquet(f"{output}/points")
    corners, calibrated = [], scores.withColumn("calibrated", F.lit(None).cast("double"))
    if not points.isEmpty():
        fitted = IsotonicRegression(featuresCol="x", labelCol="share", weightCol="n", predictionCol="calibrated").fit(points)
        corners = [(float(x), float(y)) for x, y in zip(fitted.boundaries, fitted.predictions)]
        calibrated = fitted.transform(scores)
    spark.createDataFrame(corners, "x double, calibrated double").write.mode("overwrite").parquet(f"{output}/calibration")
    return calibrated.select("obs_id", "sent_at", scoring.probability(F.col("x")).alias("prediction"), "calibrated")


def promote_live_model(spark: SparkSession, folder: str, live: str | None = None) -> DataFrame:
    """Publish the stored model that predicts confirmed observations best, and score the whole feed with it.

    The model with the lowest log loss wins, at 9 decimals, ties to the smaller id. Its
    vocabulary, nodes and parameters replace those in the folder ``live`` together, and the
    feed is scored with what is read back from there. Without a confirmed observation the
    job fails and the live model stays.
    """
    live = live or work_path(spark, "live-model")
    models = {m: stored_model(spark, folder, m) for m in model_ids(spark, folder)}
    scored = scored_by_models(spark, confirmed(spark, folder), list(models.values()), ["label"])
    losses = scored.groupBy("model_id").agg(F.avg(row_loss(F.col("label"), F.col("margin"))).alias("loss")).collect()
    if not losses:
        raise boosting.EmptyTrainingData("no observation has a confirmed class")
    best = min(losses, key=lambda r: (round(r["loss"], 9), r["model_id"]))["model_id"]
    save_model(spark, models[best], live)
    newest = latest_per_key(table(spark, folder, "observations"), "obs_id", "sent_at")
    prediction = scoring.probability(scoring.margin(spark, read_model_folder(spark, live)))
    return newest.select("obs_id", "sent_at", F.lit(best).cast("long").alias("model_id"), prediction.alias("prediction"))
