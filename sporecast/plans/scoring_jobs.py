"""Scoring jobs: stored models applied to specimens and observations.

Every job loads its model once, turns it into one scoring column and applies
it in a narrow projection: no shuffle is needed unless the job also selects
current records or distinct observations. Jobs whose usual model is small take
``scorer="inline"``; pass ``"batched"`` with a large one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.functions import scoring
from sporecast.functions.onehot import invalid_count
from sporecast.functions.sql import category_view, register_model_functions, register_table_scorer, sql_identifier
from sporecast.operators.current import current_specimens
from sporecast.plans.common import (
    current,
    distinct_obs,
    model_ids,
    prediction_col,
    stored_model,
    table,
)
from sporecast.session import work_path
from sporecast.sources.upload_csv import data_lines, lines_of_files, text_fields


def readme_predict_query(spark: SparkSession, folder: str, model_id: int = 1, scorer: str = "inline") -> DataFrame:
    """Score each specimen row from its four cap columns with the small cap model."""
    model = stored_model(spark, folder, model_id)
    s = table(spark, folder, "specimens")
    return s.select("specimen_id", "recorded_at", prediction_col(spark, model, scorer).alias("predictions"))


def predict_limit(
    spark: SparkSession, folder: str, n: int = 5, model_id: int = 2, scorer: str = "inline"
) -> DataFrame:
    """Any ``n`` scored specimen rows (the demo ``LIMIT``): the limit is the feature."""
    model = stored_model(spark, folder, model_id)
    s = table(spark, folder, "specimens")
    return s.select("specimen_id", "recorded_at", prediction_col(spark, model, scorer).alias("prediction")).limit(n)


def predict(spark: SparkSession, folder: str, model_id: int = 1, scorer: str = "inline") -> DataFrame:
    """Score every observation row (resends included) with the small cap model."""
    model = stored_model(spark, folder, model_id)
    o = table(spark, folder, "observations")
    return o.select("obs_id", "sent_at", prediction_col(spark, model, scorer).alias("prediction"))


def predict_wide(spark: SparkSession, folder: str, model_id: int = 2, scorer: str = "inline") -> DataFrame:
    """Score every specimen row from all 21 feature columns."""
    model = stored_model(spark, folder, model_id)
    s = table(spark, folder, "specimens")
    return s.select("specimen_id", "recorded_at", prediction_col(spark, model, scorer).alias("prediction"))


def predict_matrix(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Score the float feature vectors of current specimens (one probability per row)."""
    from sporecast.functions.onehot import feature_vector

    model = stored_model(spark, folder, model_id)
    vectors = current(spark, folder).select("specimen_id", feature_vector(model.vocabulary).alias("features"))
    m = scoring.vector_scorer(spark, model)("features")
    return vectors.select("specimen_id", scoring.probability(m).alias("prediction"))


def predict_matrix_every_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the specimens' feature vectors with every stored model, whatever its size."""
    scores = [
        predict_matrix(spark, folder, m).select(F.lit(m).cast("long").alias("model_id"), "specimen_id", "prediction")
        for m in model_ids(spark, folder)
    ]
    return reduce(DataFrame.unionByName, scores)


def predict_margin(spark: SparkSession, folder: str, model_id: int = 3) -> DataFrame:
    """Raw additive margin of a (large) model for each current specimen."""
    model = stored_model(spark, folder, model_id)
    return current(spark, folder).select(
        "specimen_id",
        scoring.margin(spark, model).alias("margin"),
        F.lit(len(model.trees)).cast("int").alias("trees_used"),
    )


def predict_large_model(spark: SparkSession, folder: str, model_id: int = 3) -> DataFrame:
    """Score every distinct observation with the 300-tree model."""
    model = stored_model(spark, folder, model_id)
    return distinct_obs(spark, folder).select(
        "obs_id", "sent_at", prediction_col(spark, model).alias("prediction")
    )


def predict_legacy_vocabulary(spark: SparkSession, folder: str, model_id: int = 4, scorer: str = "inline") -> DataFrame:
    """Score with an older vocabulary; unknown values encode as all-zero and are counted."""
    model = stored_model(spark, folder, model_id)
    return distinct_obs(spark, folder).select(
        "obs_id",
        "sent_at",
        prediction_col(spark, model, scorer).alias("prediction"),
        invalid_count(model.vocabulary).alias("zeroed"),
    )


def model_load_score(spark: SparkSession, folder: str, model_id: int = 3) -> DataFrame:
    """Validate a stored model, load it once and score all distinct observations."""
    model = stored_model(spark, folder, model_id, validate=True)
    return distinct_obs(spark, folder).select(
        "obs_id", "sent_at", prediction_col(spark, model).alias("prediction")
    )


def score_observations(spark: SparkSession, folder: str, model_id: int = 2, scorer: str = "inline") -> DataFrame:
    """Distinct observations with prediction and the count of null or unlisted cells."""
    model = stored_model(spark, folder, model_id)
    return distinct_obs(spark, folder).select(
        "obs_id",
        "sent_at",
        "site_id",
        prediction_col(spark, model, scorer).alias("prediction"),
        invalid_count(model.vocabulary).alias("n_invalid"),
    )


def score_observations_batch(
    spark: SparkSession, folder: str, model_id: int = 2, output: str | None = None, scorer: str = "inline"
) -> DataFrame:
    """Score each distinct observation and write the scores table; return it read back."""
    output = output or work_path(spark, "observation-scores")
    score_observations(spark, folder, model_id, scorer).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def spot_check_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each spot-check request answered with its model's probability for its specimen.

    Requests are few next to specimens, so the current specimens are first
    reduced to the requested ids with a semi-join; every stored model then
    scores those rows in one pass and the request picks its model's column.
    """
    from sporecast.plans.common import model_ids, scored_by_models

    checks = table(spark, folder, "spot_checks").select("check_id", "specimen_id", "model_id")
    wanted = checks.select("specimen_id").distinct()
    rows = current(spark, folder).join(wanted, "specimen_id", "left_semi")
    models = [stored_model(spark, folder, m) for m in model_ids(spark, folder)]
    scored = scored_by_models(spark, rows, models, ["specimen_id"], what="prediction").select(
        "specimen_id", "model_id", "prediction"
    )
    return checks.join(scored, ["specimen_id", "model_id"], "left").select(
        "check_id", "specimen_id", "model_id", "prediction"
    )


def compare_models_on_observations(
    spark: SparkSession, folder: str, first: int = 2, second: int = 4, scorer: str = "inline"
) -> DataFrame:
    """Per site: how far two models' probabilities differ on the same observations."""
    a = stored_model(spark, folder, first)
    b = stored_model(spark, folder, second)
    scored = distinct_obs(spark, folder).select(
        "site_id",
        prediction_col(spark, a, scorer).cast("double").alias("p_a"),
        prediction_col(spark, b, scorer).cast("double").alias("p_b"),
    )
    diff = F.abs(F.col("p_a") - F.col("p_b"))
    flipped = (F.col("p_a") > 0.5) != (F.col("p_b") > 0.5)
    return scored.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(diff).alias("mean_abs_diff"),
        F.max(diff).alias("max_abs_diff"),
        F.sum(flipped.cast("long")).alias("flipped"),
    )


def _sql_scoring_query(model, source: str, keep: list[str], pred: str) -> str:
    cols = model.vocabulary.columns
    inner = ", ".join(
        [sql_identifier(k) for k in keep]
        + [f"onehot({sql_identifier(c)}) AS {sql_identifier(c)}" for c in cols]
    )
    outer = ", ".join(
        [sql_identifier(k) for k in keep]
        + [f"predict({', '.join(sql_identifier(c) for c in cols)}) AS {sql_identifier(pred)}"]
    )
    return f"SELECT {outer} FROM (SELECT {inner} FROM {source}) t"


def score_specimens_sql(spark: SparkSession, folder: str, model_id: int = 2, scorer: str = "inline") -> DataFrame:
    """Score every current specimen through the SQL ``onehot`` and ``predict`` functions.

    A prediction depends on its own row only. All records are therefore scored where they
    are read, and choosing the current ones shuffles predictions instead of category texts.
    """
    model = stored_model(spark, folder, model_id)
    register_model_functions(spark, model, scorer=scorer, views_only=True)
    category_view(table(spark, folder, "specimens"), model.vocabulary, "specimen_records")
    keep = ["specimen_id", "recorded_at"]
    scored = spark.sql(_sql_scoring_query(model, "specimen_records", keep, "prediction"))
    return current_specimens(scored).select("specimen_id", "prediction")


def predict_sql(spark: SparkSession, folder: str, model_id: int = 2, scorer: str = "inline") -> DataFrame:
    """Score every observation row with a derived table of ``onehot`` columns feeding ``predict``."""
    model = stored_model(spark, folder, model_id)
    register_model_functions(spark, model, scorer=scorer)
    category_view(table(spark, folder, "observations"), model.vocabulary, "observations")
    return spark.sql(_sql_scoring_query(model, "observations", ["obs_id", "sent_at"], "prediction"))


def score_plain_table_sql(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Encode the class and score every row of the specimen table in one SQL statement, without preparing the table.

    ``class`` is encoded by its own distinct values, in code-point order.
    """
    table(spark, folder, "specimens").createOrReplaceTempView("specimens")
    register_table_scorer(spark, stored_model(spark, folder, model_id))
    return spark.sql(
        """SELECT specimen_id, recorded_at,
                  onehot_text(class, (SELECT array_sort(collect_set(class)) FROM specimens)) AS class,
                  prediction
           FROM score_table(TABLE(specimens), 'specimen_id', 'recorded_at', 'class')"""
    )


def score_csv_files_sql(
    spark: SparkSession, csv_path: str, model_folder: str, model_id: int = 3, output: str | None = None
) -> DataFrame:
    """Score CSV files in SQL with any stored model, and write the predictions as CSV files with a header.

    Columns are found by each file's own header. Every data line with as many fields
    as its header gives one row: ``file_name``, ``specimen_id`` as text, ``prediction``.
    """
    output = output or work_path(spark, "csv-predictions")
    model = stored_model(spark, model_folder, model_id)
    lines = data_lines(lines_of_files(spark, csv_path, work_path(spark, "csv-lines")), by_hash=True)
    names = ("specimen_id", *model.vocabulary.columns)
    category_view(text_fields(lines, names, ["file_name"]), model.vocabulary, "uploads")
    register_model_functions(spark, model)
    scored = spark.sql(_sql_scoring_query(model, "uploads", ["file_name", "specimen_id"], "prediction"))
    as_written = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    scored.write.mode("overwrite").options(**as_written).csv(output)
    return spark.read.options(**as_written).schema("file_name string, specimen_id string, prediction float").csv(output)


def scores_upsert_latest(
    spark: SparkSession, folder: str, model_id: int = 2, target: str | None = None, scorer: str = "inline"
) -> DataFrame:
    """Merge observation scores into a table keyed by ``obs_id``, newest ``sent_at`` winning.

    One run scores the whole feed and merges it with ``upsert_latest``; an
    existing row is replaced only by a strictly later ``sent_at``, so running
    the job again changes nothing.
    """
    from sporecast.operators.upsert import upsert_latest

    model = stored_model(spark, folder, model_id)
    target = target or work_path(spark, "latest-scores")
    scored = table(spark, folder, "observations").select(
        "obs_id", "sent_at", "site_id", prediction_col(spark, model, scorer).alias("prediction")
    )
    upsert_latest(spark, scored, target, key="obs_id", order_col="sent_at")
    return read_current(spark, target)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    from sporecast.operators.upsert import read_current as _read

    return _read(spark, target)
