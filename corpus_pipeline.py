"""From raw documents to token ids, in five stages.

Toxic documents go first, then all but one document of each near-duplicate
group, then passages that an earlier document holds. What is left is mixed to
the sources' target weights and encoded. Every stage takes and returns the
columns of ``documents``; mixing also numbers the copies of a document, so that
encoding segments each one anew, and encoding puts the token ids in their place. A stage's result is
written as Parquet before the next one starts, so a lost executor costs at most
part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sporecast.llm.mixing import mix_documents
from sporecast.llm.near_duplicates import drop_near_duplicates
from sporecast.llm.pieces import encode_texts, vocabulary_bytes
from sporecast.llm.repeated_passages import remove_repeated_passages
from sporecast.llm.toxicity import drop_toxic
from sporecast.session import work_path
from sporecast.sources.tables import read_table

COPY = "copy_number"


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(spark, docs, read_table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(spark, docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeated_passages(spark, docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs, copy_column=COPY)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_texts(spark, docs, vocabulary_bytes(), copy_column=COPY).drop(COPY)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder; intermediate tables lie under the checkpoint folder."""
    docs, path = read_table(spark, sf_dir, "documents"), work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
