"""A linear model of the specimens' classes, as a readable counterpart to the trees."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.columns import FEATURE_COLUMNS
from sporecast.operators.logistic import fit_logistic
from sporecast.operators.sparse_matrix import write_sparse_matrix
from sporecast.operators.vocabulary import fit_vocabulary
from sporecast.plans.common import table
from sporecast.plans.model_jobs import training_rows
from sporecast.session import work_path


def odds_ratios(rows: DataFrame, columns, penalty: float, path: str) -> DataFrame:
    """``column_name, key, odds_ratio, base_odds``: how each category multiplies the odds of the positive class.

    Logistic regression on 0/1 features with ``penalty`` times the sum of the squared
    weights. ``rows`` hold the columns and ``label``; intermediate tables go under
    ``path``. The column with most keys may have any number of them; the keys of all
    others together should stay in the thousands, as sums over their pairs reach the driver.
    """
    rows.select(*columns, "label").write.parquet(f"{path}/rows")
    rows = rows.sparkSession.read.parquet(f"{path}/rows")
    if rows.select("label").distinct().count() < 2:
        raise ValueError("the labelled rows must hold both classes")
    fit_vocabulary(rows, columns).write.parquet(f"{path}/vocabulary")
    vocabulary = rows.sparkSession.read.parquet(f"{path}/vocabulary")
    matrix = write_sparse_matrix(rows, vocabulary, columns, ["label"], f"{path}/matrix")
    firsts = vocabulary.groupBy("column_pos").agg(F.min("feature")).orderBy("column_pos").collect()
    starts = np.array([*(r[1] for r in firsts), vocabulary.count()])
    weights, intercept = fit_logistic(matrix, starts, penalty, f"{path}/blocks")
    return vocabulary.join(weights, "feature").select(
        "column_name", "key", F.exp("weight").alias("odds_ratio"), F.lit(float(np.exp(intercept))).alias("base_odds")
    )


def train_linear_model(spark: SparkSession, folder: str, penalty: float = 0.005) -> DataFrame:
    """Odds ratios of all categories and collectors of the current, cleanly labelled specimens."""
    rows = training_rows(table(spark, folder, "specimens"))
    return odds_ratios(rows, [*FEATURE_COLUMNS, "collector"], penalty, work_path(spark, "linear-model"))
