"""Removing passages that an earlier document already holds.

A word goes if some window of ``window`` consecutive words covers it whose
sequence also occurs in a document with a smaller doc_id. Windows are judged on
the texts as given.

Each window is represented by one anchor, the short word run in it with the
lowest hash, so equal windows have equal anchors. Anchors that occur in several
documents point to the first of these. The passages around a first document's
anchors are the references. They are spread over shards, and every shard gets a
suffix automaton that other documents' passages stream through: matching
statistics tell which of their windows occur in a reference of an earlier
document. A very long first document has a shard for each of its stretches. The references grow with the corpus, so an automaton is sent only to
the passages whose anchors point to it; a shard with many such passages is
copied to several tasks. Aggregates are written before they are joined back, so
that Spark can split the join of a very common anchor.

A window may have its first occurrence in a document that is not the first with
its anchor. The windows that no automaton settles are therefore compared by
128-bit hash in one aggregation.

A null text has no words and stays null. Rows that repeat a doc_id are never
earlier than each other; their texts may differ, so a hash of the text tells
them apart. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporecast.llm.automaton import SuffixAutomaton
from sporecast.llm.batches import lists, small_batches
from sporecast.llm.words import gram_hashes, mix, ranges, word_slices
from sporecast.session import work_path
from sporecast.sources.tables import read_table

WINDOW = 50
ANCHOR = 15
SHARD_WORDS = 50_000
TASK_WORDS = 500_000


def window_anchors(hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of the words: the place and the hash of its anchor run, the leftmost of the lowest."""
    grams = gram_hashes(hashes, anchor)
    choices = window - anchor + 1
    if len(grams) < choices:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    bits = np.uint64(int(len(grams)).bit_length())
    lowest = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= choices:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    rest = choices - span
    lowest = np.minimum(lowest[: len(lowest) - rest], lowest[rest:])
    place = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return place, grams[place]


def _anchor_runs(window: int, anchor: int):
    """Rows of (anchor, doc_id, text_key, from_window, to_window): consecutive windows with one anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            for words in word_slices(batch.column(1)):
                ids, keys = (batch.column(i).slice(words.first_row, words.n_rows).to_numpy() for i in (0, 2))
                place, found = window_anchors(words.hashes, window, anchor)
                row = words.rows()
                inside = np.flatnonzero(row[: len(place)] == row[window - 1 :][: len(place)])
                place, found, row = place[inside], found[inside], row[inside]
                new = np.ones(len(place), bool)
                new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
                begins = np.flatnonzero(new)
                ends = np.r_[begins[1:], len(place)] - 1 if len(begins) else begins
                at = inside - words.word_from[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found[begins].view(np.int64)),
                        pa.array(ids[row[begins]]),
                        pa.array(keys[row[begins]]),
                        pa.array(at[begins].astype(np.int32)),
                        pa.array(at[ends].astype(np.int32)),
                    ],
                    names=["anchor", "doc_id", "text_key", "from_window", "to_window"],
                )

    return run


def _passages(window: int):
    """Join each document's neighbouring runs that go to one shard, and cut out their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            for words in word_slices(batch.column(1)):
                part = batch.slice(words.first_row, words.n_rows)
                runs = part.column(3)
                counts = pc.list_value_length(runs).to_numpy()
                row = np.repeat(np.arange(words.n_rows), counts)
                start, end, shard, own = (c.to_numpy(zero_copy_only=False) for c in runs.flatten().flatten())
                order = np.lexsort((start, row))
                row, start, end, shard, own = (c[order] for c in (row, start, end, shard, own))
                new = np.ones(len(row), bool)
                new[1:] = (
                    (row[1:] != row[:-1]) | (start[1:] != end[:-1] + 1) | (shard[1:] != shard[:-1]) | (own[1:] != own[:-1])
                )
                begins = np.flatnonzero(new)
                ends = np.r_[begins[1:], len(row)] - 1 if len(begins) else begins
                length = end[ends].astype(np.int64) - start[begins] + window
                at = ranges(words.word_from[row[begins]] + start[begins], length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard[begins]),
                        pa.array(own[begins]),
                        part.column(0).take(pa.array(row[begins])),
                        part.column(2).take(pa.array(row[begins])),
                        pa.array(start[begins]),
                        lists(words.hashes[at].view(np.int64), length),
                    ],
                    names=["shard", "is_reference", "doc_id", "text_key", "from_window", "words"],
                )

    return run


def _match(window: int):
    """Stream one shard's passages through the automaton of its references.

    Matched windows come out as ranges, the others one by one with their hash.
    """

    def run(table: pa.Table) -> pa.Table:
        reference = table["is_reference"].to_numpy()
        ids, keys, starts = (table[name].to_numpy() for name in ("doc_id", "text_key", "from_window"))
        passages = table["words"]
        automaton = SuffixAutomaton()
        for i in np.flatnonzero(reference):
            automaton.add_passage(passages[i].values.to_numpy().view(np.uint64).tolist(), int(ids[i]))
        automaton.finish()
        parts: list[tuple[np.ndarray, ...]] = []
        for i in np.flatnonzero(~reference):
            words = passages[i].values.to_numpy().view(np.uint64)
            matched = np.array(automaton.matched_windows(words.tolist(), window, int(ids[i])), bool)
            edges = np.flatnonzero(np.diff(np.r_[False, matched, False].astype(np.int8)))
            begins, ends = edges[::2], edges[1::2] - 1
            open_ = np.flatnonzero(~matched)
            first, second = gram_hashes(words, window)[open_], gram_hashes(mix(words + np.uint64(1)), window)[open_]
            size = len(begins) + len(open_)
            parts.append(
                (
                    np.full(size, ids[i]),
                    np.full(size, keys[i]),
                    np.r_[begins, open_] + starts[i],
                    np.r_[ends, open_] + starts[i],
                    np.r_[np.ones(len(begins), bool), np.zeros(len(open_), bool)],
                    np.r_[np.zeros(len(begins), np.uint64), first].view(np.int64),
                    np.r_[np.zeros(len(begins), np.uint64), second].view(np.int64),
                )
            )
        kinds = (np.int64, np.int64, np.int32, np.int32, np.bool_, np.int64, np.int64)
        columns = [
            pa.array(np.concatenate([p[k] for p in parts] or [np.zeros(0)]).astype(kind)) for k, kind in enumerate(kinds)
        ]
        return pa.table(columns, names=["doc_id", "text_key", "from_window", "to_window", "matched", "hash_a", "hash_b"])

    return run


def _cut(window: int, text_at: int, schema: T.StructType):
    """Remove the words under each row's windows; the last column holds the windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, f"_{text_at}"):
            for words in word_slices(batch.column(text_at)):
                part = batch.slice(words.first_row, words.n_rows)
                windows = part.column(part.num_columns - 1)
                row = np.repeat(np.arange(words.n_rows), pc.list_value_length(windows).fill_null(0).to_numpy())
                start, end = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in windows.flatten().flatten())
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, words.word_from[row] + start, 1)
                np.add.at(change, words.word_from[row] + end + window, -1)
                removed = np.cumsum(change)[:-1] > 0
                total = np.r_[0, np.cumsum(removed)]
                n_removed = total[words.word_from[1:]] - total[words.word_from[:-1]]
                next_word = np.r_[words.start[1:], len(words.data)]
                last = words.word_from[1:][words.counts() > 0] - 1
                next_word[last] = words.row_from[1:][words.counts() > 0]
                gone = np.zeros(len(words.data), bool)
                gone[ranges(words.start[removed], (next_word - words.start)[removed])] = True
                sizes = np.diff(np.r_[0, np.cumsum(~gone)][words.row_from])
                offsets = np.r_[0, np.cumsum(sizes)].astype(np.int64)
                kept = pa.LargeStringArray.from_buffers(
                    words.n_rows, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(words.data[~gone]))
                )
                kept = pc.if_else(part.column(text_at).is_null(), pa.scalar(None, pa.large_string()), kept)
                columns = list(part.columns[:-1])
                columns[text_at] = kept.cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(words.counts()), pa.array(n_removed)], names=schema.names
                )

    return run


def repeated_windows(spark: SparkSession, documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Windows whose words also start in a document with a smaller id.

    Rows of (doc_id, text_key, from_window, to_window); ``text_key`` is the hash of the text that they lie in.
    """
    path = work_path(spark, "repeated-passages")
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key")
    )
    texts.mapInArrow(
        _anchor_runs(window, anchor), "anchor long, doc_id long, text_key long, from_window int, to_window int"
    ).write.parquet(f"{path}/anchors")
    anchors = spark.read.parquet(f"{path}/anchors")
    first = F.min(F.struct("doc_id", "from_window"))
    shared = anchors.groupBy("anchor").agg(first.alias("first"), F.max("doc_id").alias("last_id")).where("first.doc_id < last_id")
    stretch = F.floor(F.col("first.from_window") / SHARD_WORDS).cast("int")
    shared.select("anchor", F.col("first.doc_id").alias("first_id"), stretch.alias("stretch")).write.parquet(f"{path}/shared")
    anchors.join(spark.read.parquet(f"{path}/shared"), "anchor").drop("anchor").write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")

    size = F.col("to_window") - F.col("from_window") + 1
    references = runs.where("doc_id = first_id").agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    shard = F.pmod(F.xxhash64("first_id", "stretch"), F.lit(references // SHARD_WORDS + 1)).cast("int")
    runs = runs.withColumn("shard", shard)
    tasks = runs.where("doc_id > first_id").groupBy("shard").agg(F.ceil(F.sum(size) / TASK_WORDS).cast("int").alias("tasks"))
    per_document = runs.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("from_window", "to_window", "shard", (F.col("doc_id") == F.col("first_id")).alias("own"))).alias("runs")
    )
    passages = (
        texts.join(per_document, ["doc_id", "text_key"])
        .select("doc_id", "text", "text_key", "runs")
        .mapInArrow(
            _passages(window), "shard int, is_reference boolean, doc_id long, text_key long, from_window int, words array<long>"
        )
        .join(tasks, "shard")
    )
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int"))
    every = F.expr("sequence(0, tasks - 1)")
    (
        passages.withColumn("task", F.explode(F.when(F.col("is_reference"), every).otherwise(own)))
        .drop("tasks")
        .repartition("shard", "task")
        .groupBy("shard", "task")
        .applyInArrow(
            _match(window), "doc_id long, text_key long, from_window int, to_window int, matched boolean, hash_a long, hash_b long"
        )
        .write.parquet(f"{path}/matches")
    )
    matches = spark.read.parquet(f"{path}/matches")
    unsettled = matches.where("not matched").select("doc_id", "text_key", "from_window", "to_window", "hash_a", "hash_b")
    firsts = unsettled.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    firsts.where("first_id < last_id").drop("last_id").write.parquet(f"{path}/firsts")
    later = unsettled.join(spark.read.parquet(f"{path}/firsts"), ["hash_a", "hash_b"]).where("doc_id > first_id")
    found = ["doc_id", "text_key", "from_window", "to_window"]
    return matches.where("matched").select(found).union(later.select(found))


def remove_repeated_passages(
    spark: SparkSession, documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, counted: bool = False
) -> DataFrame:
    """The documents without repeated passages; ``counted`` adds the columns ``n_words`` (before) and ``n_removed``.

    A removed word takes the white space behind it along; all else stays as it is.
    """
    windows = (
        repeated_windows(spark, documents, window, anchor)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.collect_set(F.struct("from_window", "to_window")).alias("_windows"))
    )
    names = [name.lower() for name in documents.columns]
    plain = documents.toDF(*[f"_{i}" for i in range(len(names))])
    own = (F.col(f"_{names.index('doc_id')}") == F.col("_id")) & (F.xxhash64(f"_{names.index('text')}") == F.col("_key"))
    joined = plain.join(windows, own, "left").drop("_id", "_key")
    schema = T.StructType(
        [*plain.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )
    cut = joined.mapInArrow(_cut(window, names.index("text"), schema), schema)
    if counted:
        return cut.toDF(*documents.columns, "n_words", "n_removed")
    return cut.drop("n_words", "n_removed").toDF(*documents.columns)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document holds, and digest what each document keeps."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return remove_repeated_passages(spark, documents, counted=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")
    )
