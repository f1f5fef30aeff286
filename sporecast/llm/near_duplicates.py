"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

A document's set holds its distinct runs of ``words`` lower-cased words; a
shorter text is one run, a text without words has an empty set and no
duplicates. Documents are linked if their sets' Jaccard similarity reaches the
threshold, and every group of linked documents gets its smallest doc_id.

Two collections of ten band keys are made from 40 minhashes, and each pair of
keys, one from either collection, names one of 100 tables: as many tables as 400
minhashes would fill otherwise. Two documents at a similarity of 0.8 miss all
tables once in 14,000 times, at 0.85 once in 180,000.

Documents with equal sets are first reduced to one. Those that meet in a table,
directly or through others, form a candidate group, which is the only place
where sets are compared: every document searches those not yet reached for
links, so a group of close copies takes about one pass. Large groups are split
into blocks, and each pair of blocks is one task.

Rows that repeat a doc_id count as one document if their texts agree. A null
text has no words. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.llm.batches import lists, small_batches
from sporecast.llm.components import connected_components
from sporecast.llm.words import WordSlice, gram_hashes, mix, word_slices
from sporecast.session import work_path
from sporecast.sources.tables import read_table

BANDS = 10
BAND_SIZE = 2
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 2_000

_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, 2 * BANDS * BAND_SIZE), dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class Similarity:
    """Words per shingle, and the threshold as a percentage of the union."""

    words: int = 5
    percent: int = 80


def shingle_sets(words: WordSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, one row after the other, and the size of each row's set."""
    counts = words.counts()
    rows = words.rows()
    grams = gram_hashes(words.hashes, size)
    inside = rows[: len(grams)] == rows[size - 1 :]
    row, found = rows[: len(grams)][inside], grams[inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [mix(gram_hashes(words.hashes[words.word_from[i] : words.word_from[i + 1]], int(counts[i])) + np.uint64(counts[i])) for i in short]
        row, found = np.concatenate([row, short]), np.concatenate([found, *whole])
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.bincount(row[new], minlength=words.n_rows)


def _signatures(size: int):
    names = ["doc_id", "n_shingles", "set_a", "set_b", "left", "right"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            for words in word_slices(batch.column(1), lower=True):
                sets, counts = shingle_sets(words, size)
                filled = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[filled]
                sums = np.zeros((2, words.n_rows), np.uint64)
                keys = np.zeros((words.n_rows, 2 * BANDS), np.uint64)
                if len(filled):
                    sums[0, filled] = np.add.reduceat(sets, starts)
                    sums[1, filled] = np.add.reduceat(mix(sets + np.uint64(1)), starts)
                    for i in range(2 * BANDS * BAND_SIZE):
                        lowest = np.minimum.reduceat((sets ^ _SEEDS[0, i]) * _SEEDS[1, i], starts)
                        band = i // BAND_SIZE
                        keys[filled, band] = mix(keys[filled, band] + lowest + np.uint64(i + 1))
                signed = keys.view(np.int64)
                each = np.full(words.n_rows, BANDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first_row, words.n_rows),
                        pa.array(counts),
                        *(pa.array(s.view(np.int64)) for s in sums),
                        lists(signed[:, :BANDS].ravel(), each),
                        lists(signed[:, BANDS:].ravel(), each),
                    ],
                    names=names,
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            for words in word_slices(batch.column(1), lower=True):
                sets, counts = shingle_sets(words, size)
                part = batch.slice(words.first_row, words.n_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), part.column(3), lists(sets.view(np.int64), counts)],
                    names=["doc_id", "candidates", "blocks", "shingles"],
                )

    return run


def linked_groups(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its group; sets are linked from ``percent`` of their union."""
    _, codes = np.unique(shingles, return_inverse=True)
    group = np.full(len(counts), -1)
    waiting = np.arange(len(counts))
    waiting_codes, waiting_counts = codes, counts
    starts = np.cumsum(counts) - counts
    marked = np.zeros(codes.max(initial=0) + 1, np.int32)
    while len(waiting):
        reached = [int(waiting[0])]
        first = reached[0]
        group[first] = first
        drop = np.zeros(len(waiting), bool)
        drop[0] = True
        while True:
            if drop.any():
                kept = np.repeat(~drop, waiting_counts)
                waiting, waiting_codes, waiting_counts = waiting[~drop], waiting_codes[kept], waiting_counts[~drop]
            if not len(waiting) or not reached:
                break
            i = reached.pop()
            own = codes[starts[i] : starts[i] + counts[i]]
            marked[own] = 1
            common = np.add.reduceat(marked[waiting_codes], np.cumsum(waiting_counts) - waiting_counts)
            marked[own] = 0
            drop = 100 * common >= percent * (waiting_counts + counts[i] - common)
            group[waiting[drop]] = first
            reached.extend(waiting[drop].tolist())
    return group


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        table = table.take(pa.array(order))
        sets = table["shingles"].combine_chunks()
        counts = pc.list_value_length(sets).to_numpy()
        group = linked_groups(sets.flatten().to_numpy(), counts, percent)
        joined = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": ids[order][group[joined]], "b": ids[order][joined]})

    return run


def near_duplicates(spark: SparkSession, documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Give every doc_id the size of its shingle set and the smallest doc_id it is linked with, itself included."""
    path = work_path(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signature = "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"
    texts.mapInArrow(_signatures(similarity.words), signature).write.parquet(f"{path}/signatures")
    signatures = spark.read.parquet(f"{path}/signatures")

    same_set = ["n_shingles", "set_a", "set_b"]
    copies = (
        signatures.where("n_shingles > 0")
        .groupBy(same_set)
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    members = signatures.drop("left", "right").join(copies, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")
    )
    members.write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    firsts = signatures.where("n_shingles > 0").join(
        members.where("doc_id > first_id").select("doc_id"), "doc_id", "left_anti"
    )
    left = firsts.select("doc_id", F.posexplode("left").alias("table", "key"))
    met = left.groupBy("table", "key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    possible = left.join(met, ["table", "key"], "left_semi").select("doc_id").distinct()
    tables = F.flatten(F.transform("left", lambda a, i: F.transform("right", lambda b, j: F.xxhash64(i, j, a, b))))
    firsts.join(possible, "doc_id", "left_semi").select("doc_id", F.explode(tables).alias("key")).write.parquet(f"{path}/tables")
    entries = spark.read.parquet(f"{path}/tables")
    centres = entries.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("high")).where("a < high")
    meetings = entries.join(centres, "key").where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    candidates = connected_components(spark, meetings).select(
        F.col("node").alias("doc_id"), F.col("component").alias("candidates")
    )

    sized = candidates.join(members.select("doc_id", "n_shingles").distinct(), "doc_id")
    blocks = sized.groupBy("candidates").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks")
    )
    sets = (
        texts.join(candidates.join(blocks, "candidates"), "doc_id")
        .select("doc_id", "text", "candidates", "blocks")
        .mapInArrow(_sets(similarity.words), "doc_id long, candidates long, blocks int, shingles array<long>")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("sequence(0, greatest(blocks - 1, 0))"))
    paired = sets.withColumn("own", own).withColumn("other", other).where("blocks = 1 or own != other")
    links = (
        paired.groupBy("candidates", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .applyInArrow(_compare(similarity.percent), "a long, b long")
    )
    joined = connected_components(spark, links).withColumnRenamed("node", "first_id")
    return members.join(joined, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose three-word shingle sets agree in 85% of their union."""
    found = near_duplicates(spark, read_table(spark, folder, "documents"), Similarity(words=3, percent=85))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; rows without a doc_id stay."""
    found = near_duplicates(spark, documents.where("doc_id is not null"), similarity)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped, documents["doc_id"] == dropped["_dropped"], "left_anti")
