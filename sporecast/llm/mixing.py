"""Mixing document sources to target weights by repeating or thinning documents.

The words of all sources together are shared out by weight. A source may not be
repeated more than ``max_repeats`` times: what it cannot use is shared again
among the others by weight. A source's target over its size is its repetition
rate; each document is taken floor(rate) times, and once more if a number drawn
from a hash of its id falls below the rate's fraction, so reruns agree.

A null text has no words. Documents without a source form a source of their
own. Rows that repeat a doc_id share one draw. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sporecast.session import work_path
from sporecast.sources.tables import read_table

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Weigh the sources in code-point order, nulls last, by repeating ``weights``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words to take, to rows of (source, source_size, weight).

    Sources reach their limit in order of limit per weight. One reaches it if the
    words left by those before it, shared by the weights left, would exceed it.
    """
    limit = F.col("source_size") * F.lit(max_repeats)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    share = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    level = sources.withColumn("_limit", limit).withColumn("_share", share)
    level = level.withColumn("_full", F.col("_share") * F.col("weight") >= F.col("_limit"))
    free = F.min(F.when(~F.col("_full"), F.struct(F.col("_limit") / F.col("weight"), F.col("_share")))).over(Window.partitionBy())
    return level.withColumn(
        "target", F.when(F.col("_full"), F.col("_limit")).otherwise(free.getField("_share") * F.col("weight"))
    ).drop("_limit", "_share", "_full")


def copies(rate: Column, key: Column, seed: int = SEED) -> Column:
    """floor(rate) copies, and one more with probability equal to the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(2**53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add to rows of (doc_id, source, size) the source's size and target and the document's copies.

    The targets are written first: Spark then knows their size, and sends a small
    table to the documents instead of moving documents by source.
    """
    spark = documents.sparkSession
    path = work_path(spark, "source-targets")
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_targets(cyclic_weights(sources, weights), max_repeats).withColumnRenamed("source", "_source").write.parquet(path)
    targets = spark.read.parquet(path)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    return (
        documents.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies(rate, F.col("doc_id")))
        .drop("_source", "weight")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    sized = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return plan_mix(sized).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix_documents(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    copy_column: str | None = None,
) -> DataFrame:
    """Emit every document as often as the mix takes it.

    The columns stay as they are; ``copy_column``, if given, is added and numbers
    each document's copies from 1.
    """
    names = [f"c{i}" for i in range(len(documents.columns))]
    place = {name.lower(): i for i, name in reversed(list(enumerate(documents.columns)))}
    rows = documents.toDF(*names).select(
        F.struct(*names).alias("row"),
        F.col(names[place["doc_id"]]).alias("doc_id"),
        F.col(names[place["source"]]).alias("source"),
        word_count(F.col(names[place["text"]])).alias("size"),
    )
    repeated = plan_mix(rows, weights, max_repeats).where("copies > 0")
    return (
        repeated.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .select("row.*", *(["copy"] if copy_column else []))
        .toDF(*documents.columns, *([copy_column] if copy_column else []))
    )
