"""Reading the project's Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "specimens",
    "observations",
    "upload_lines",
    "spot_checks",
    "vocab_entries",
    "tree_nodes",
    "model_params",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, folder: str, names=TABLES) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
