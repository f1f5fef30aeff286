"""Exact similarity join of documents on word shingles, with signature trees.

Documents are linked if the Jaccard similarity of their shingle sets reaches a
threshold, and no link between different sets is missed. Two steps find them:

1. *Dealing.* Sets of about one size that reach the threshold differ in a limited
   number of shingles. A set is therefore cut, by hash, into one part more than
   that, so that two linked sets agree on at least one whole part. Documents that
   agree on a part, directly or through others, form a candidate group. A set with
   too many empty parts to rely on the others also offers its lowest-hashed
   shingles, of which two linked sets always share one.
2. *Joining.* A group's documents become the leaves of a signature tree. Every node
   holds an OR-combined bitmap of the shingles below it and the range of set sizes.
   The tree is traversed against itself, and a pair of nodes is dropped if its sizes
   or the largest possible overlap of its bitmaps rule every link out, or if all
   documents below it are already connected. Documents left at the bottom are
   compared on their full sets.

Large groups are cut into windows of neighbouring sizes, and these into blocks; each
pair of blocks is one task with a tree of its own.

A shorter text than a shingle is one shingle as a whole. A text without words, or a
null one, has an empty set and no links. Rows that repeat a doc_id with other texts
count as one document that has the links of all of them. A null doc_id is never
linked with anything but copies.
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
from sporecast.llm.near_duplicates import shingle_sets
from sporecast.llm.words import mix, ranges, word_slices
from sporecast.session import work_path
from sporecast.sources.tables import read_table

LEAF = 32
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 2_000
LARGEST_SET = 1 << 40


@dataclass(frozen=True)
class Threshold:
    """Sets are linked from ``percent`` of their union on."""

    percent: int

    def reached(self, common, total):
        """Whether ``common`` shared elements suffice for two sets with ``total`` elements between them."""
        return (100 + self.percent) * common >= self.percent * total

    def size_classes(self) -> tuple[np.ndarray, np.ndarray]:
        """The smallest size of each class, and in how many elements linked sets up to the next class differ at most.

        Linked sets are in one class or in neighbouring ones.
        """
        starts = [1]
        while starts[-1] < LARGEST_SET:
            starts.append(starts[-1] * 120 // self.percent + 1)
        starts = np.array(starts)
        return starts, 2 * (np.r_[starts[1:], starts[-1] * 2] - 1) * (100 - self.percent) // (100 + self.percent)


def part_keys(sets: np.ndarray, counts: np.ndarray, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two linked, different sets share at least one, and the number of keys of each set.

    ``sets`` holds the hashes of one set after the other.
    """
    class_start, differences = threshold.size_classes()
    own = np.searchsorted(class_start, counts, side="right") - 1
    filled = np.flatnonzero(counts)
    # Sets near the top of their class may be linked with sets of the next one, and are cut as those are, too.
    upper = filled[100 * counts[filled] >= threshold.percent * class_start[own[filled] + 1]]
    row, size_class = np.r_[filled, upper], np.r_[own[filled], own[upper] + 1]
    differing = differences[size_class] > 0
    row, size_class = row[differing], size_class[differing]
    if not len(row):
        return np.zeros(0, np.uint64), np.zeros(len(counts), np.int64)

    differ = differences[size_class]
    spare = differ // 500
    parts = differ + 1 + spare
    part_from = np.cumsum(parts) - parts
    starts = np.cumsum(counts) - counts
    element = mix(sets[ranges(starts[row], counts[row])] + np.uint64(1))
    view = np.repeat(np.arange(len(row)), counts[row])
    part = part_from[view] + (element % parts[view].astype(np.uint64)).astype(np.int64)
    element = mix(element)
    total = int(parts.sum())
    low = np.bincount(part, (element & np.uint64(0xFFFFFFFF)).astype(float), total).astype(np.uint64)
    high = np.bincount(part, (element >> np.uint64(32)).astype(float), total).astype(np.uint64)
    used = np.flatnonzero(np.bincount(part, minlength=total))
    part_view = np.searchsorted(part_from, used, side="right") - 1
    keys = mix(mix(low[used] + size_class[part_view].astype(np.uint64)) ^ high[used])

    empty = parts - np.bincount(part_view, minlength=len(row))
    unsure = np.unique(row[empty > spare])
    rows, found = [row[part_view]], [keys]
    for i in unsure:
        lowest = np.sort(mix(sets[starts[i] : starts[i] + counts[i]] + np.uint64(2)))
        lowest = lowest[: counts[i] - -(-counts[i] * threshold.percent // 100) + 1]
        rows.append(np.full(len(lowest), i))
        found.append(lowest)
    rows, found = np.concatenate(rows), np.concatenate(found)
    return found[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(counts))


class SignatureTree:
    """Sets of numbers below OR-combined bitmaps, joined by traversing the tree against itself.

    ``codes`` holds the elements of one set after the other, each set ascending.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, threshold: Threshold):
        self.threshold, self.counts = threshold, counts
        self.sets = np.split(codes, np.cumsum(counts)[:-1])
        bits = 1 << max(int(8 * counts.mean()).bit_length(), 8)
        marked = np.zeros((len(counts), bits), bool)
        marked[np.repeat(np.arange(len(counts)), counts), codes % bits] = True
        maps = np.packbits(marked, axis=1).view(np.uint64)
        # Elements that share a bit with others of their set are missing in its bitmap.
        hidden = counts - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.maps, self.hidden = maps, hidden
        starts = np.arange(0, len(counts), LEAF)
        self.levels = [
            (
                np.bitwise_or.reduceat(maps, starts, axis=0),
                np.minimum.reduceat(counts, starts),
                np.maximum.reduceat(counts, starts),
                np.maximum.reduceat(hidden, starts),
            )
        ]
        while len(self.levels[-1][0]) > 1:
            below = self.levels[-1]
            starts = np.arange(0, len(below[0]), 2)
            combine = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
            self.levels.append(tuple(f.reduceat(values, starts, axis=0) for f, values in zip(combine, below)))

    def may_link(self, level: int, i: int, j: int) -> bool:
        """Whether sizes and largest possible overlap leave room for a link between the sets below two nodes."""
        maps, least, most, hidden = self.levels[level]
        p = self.threshold.percent
        if 100 * most[i] < p * least[j] or 100 * most[j] < p * least[i]:
            return False
        overlap = int(np.bitwise_count(maps[i] & maps[j]).sum()) + min(hidden[i], hidden[j])
        return bool(self.threshold.reached(overlap, least[i] + least[j]))

    def join(self, label: np.ndarray) -> list[tuple[int, int]]:
        """Links that connect all linked sets; ``label`` says which sets are connected already, and is kept up to date."""
        links: list[tuple[int, int]] = []
        open_ = [(len(self.levels) - 1, 0, 0)]
        while open_:
            level, i, j = open_.pop()
            span = LEAF << level
            below_i, below_j = label[i * span : (i + 1) * span], label[j * span : (j + 1) * span]
            if (below_i == below_i[0]).all() and (below_j == below_i[0]).all():
                continue
            if i != j and not self.may_link(level, i, j):
                continue
            if level == 0:
                self._compare(i * LEAF, j * LEAF, label, links)
                continue
            n = len(self.levels[level - 1][0])
            pairs = {(min(a, b), max(a, b)) for a in (2 * i, 2 * i + 1) for b in (2 * j, 2 * j + 1) if a < n and b < n}
            # Nodes are joined with themselves first: connected ones then need fewer comparisons with others.
            open_.extend((level - 1, a, b) for a, b in sorted(pairs, key=lambda pair: pair[0] == pair[1]))
        return links

    def _compare(self, i: int, j: int, label: np.ndarray, links: list[tuple[int, int]]) -> None:
        left, right = slice(i, i + LEAF), slice(j, j + LEAF)
        overlap = np.bitwise_count(self.maps[left, None] & self.maps[None, right]).sum(axis=2, dtype=np.int64)
        overlap += np.minimum(self.hidden[left, None], self.hidden[None, right])
        a, b = np.nonzero(self.threshold.reached(overlap, self.counts[left, None] + self.counts[None, right]))
        a, b = a + i, b + j
        a, b = a[a < b], b[a < b]
        while True:
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
            if not len(a):
                return
            first, second = int(a[0]), int(b[0])
            small, large = sorted((self.sets[first], self.sets[second]), key=len)
            place = np.minimum(np.searchsorted(large, small), len(large) - 1)
            if self.threshold.reached(int((large[place] == small).sum()), len(small) + len(large)):
                links.append((first, second))
                label[label == label[second]] = label[first]
            a, b = a[1:], b[1:]


def _keys(words_per_shingle: int, threshold: Threshold):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            for words in word_slices(batch.column(1), lower=True):
                sets, counts = shingle_sets(words, words_per_shingle)
                keys, n_keys = part_keys(sets, counts, threshold)
                filled = np.flatnonzero(counts)
                sums = np.zeros((2, words.n_rows), np.uint64)
                if len(filled):
                    starts = (np.cumsum(counts) - counts)[filled]
                    sums[0, filled] = np.add.reduceat(sets, starts)
                    sums[1, filled] = np.add.reduceat(mix(sets + np.uint64(1)), starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first_row, words.n_rows),
                        pa.array(counts),
                        *(pa.array(s.view(np.int64)) for s in sums),
                        lists(keys.view(np.int64), n_keys),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return run


def _sets(words_per_shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            for words in word_slices(batch.column(1), lower=True):
                sets, counts = shingle_sets(words, words_per_shingle)
                part = batch.slice(words.first_row, words.n_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), part.column(3), pa.array(counts), lists(sets.view(np.int64), counts)],
                    names=["doc_id", "candidates", "blocks", "n_shingles", "shingles"],
                )

    return run


def _join_block(threshold: Threshold):
    def run(table: pa.Table) -> pa.Table:
        sets = table["shingles"].combine_chunks()
        counts = pc.list_value_length(sets).to_numpy().astype(np.int64)
        values, starts = sets.flatten().to_numpy(), np.cumsum(counts) - counts
        # Sets of like size and with the same lowest element tend to be alike: they share a branch.
        classes = np.searchsorted(threshold.size_classes()[0], counts, side="right")
        order = np.lexsort((counts, np.minimum.reduceat(values, starts), classes))
        _, codes = np.unique(values[ranges(starts[order], counts[order])], return_inverse=True)
        counts = counts[order]
        row = np.repeat(np.arange(len(counts)), counts)
        codes = codes[np.lexsort((codes, row))]
        ids = table["doc_id"].to_numpy()[order]
        label = np.unique(ids, return_inverse=True)[1]
        links = np.array(SignatureTree(codes, counts, threshold).join(label), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return run


def candidate_groups(spark: SparkSession, signatures: DataFrame) -> DataFrame:
    """Rows of (doc_id, candidates) for the documents that share a key with another one, directly or through others."""
    entries = signatures.select("doc_id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    meetings = entries.join(shared, "key").where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    return connected_components(spark, meetings).withColumnsRenamed({"node": "doc_id", "component": "candidates"})


def block_counts(groups: DataFrame, size_class) -> DataFrame:
    """Into how many blocks each candidate group's size classes are cut; 0 for a group that fits one task as a whole."""
    load = F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)
    classes = groups.groupBy("candidates", size_class.alias("size_class")).agg(load.alias("load"))
    cut = F.when(F.sum("load") > 1, F.ceil(2 * F.max("load"))).otherwise(0)
    return classes.groupBy("candidates").agg(cut.cast("int").alias("blocks"))


def link_documents(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of (doc_id, text): the size of its shingle set and the smallest doc_id it is linked with, itself included."""
    path, threshold = work_path(spark, "jaccard-join"), Threshold(percent)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signature = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
    texts.mapInArrow(_keys(words, threshold), signature).write.parquet(f"{path}/signatures")
    signatures = spark.read.parquet(f"{path}/signatures")

    same_set = ["n_shingles", "set_a", "set_b"]
    copies = signatures.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
    members = signatures.drop("keys").join(copies.where("rows > 1").drop("rows"), same_set, "left")
    members.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")).write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    later = members.where("doc_id > first_id").select("doc_id", "n_shingles")
    firsts = signatures.where("doc_id is not null and size(keys) > 0").join(later, ["doc_id", "n_shingles"], "left_anti")
    candidates = candidate_groups(spark, firsts)

    # One class more than needed apart: a pair at the very threshold stays within neighbouring classes.
    size_class = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(101 / percent))).cast("int")
    groups = candidates.join(members.select("doc_id", "n_shingles").distinct(), "doc_id")
    sets = (
        texts.join(candidates.join(block_counts(groups, size_class), "candidates"), "doc_id")
        .select("doc_id", "text", "candidates", "blocks")
        .mapInArrow(_sets(words), "doc_id long, candidates long, blocks int, n_shingles long, shingles array<long>")
        .where("n_shingles > 0")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.greatest("blocks", F.lit(1))).cast("int")
    windows = F.when(F.col("blocks") == 0, F.array(F.lit(0))).otherwise(F.array(size_class, size_class + 1))
    dealt = (
        sets.withColumn("own", own)
        .withColumn("window", F.explode(windows))
        .withColumn("other", F.explode(F.expr("sequence(0, greatest(blocks - 1, 0))")))
        .where("blocks < 2 or own != other")
    )
    task = ["candidates", "window", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    links = dealt.groupBy(*task).applyInArrow(_join_block(threshold), "a long, b long")
    joined = connected_components(spark, links).withColumnRenamed("node", "first_id")
    return members.join(joined, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose three-word shingle sets agree in 90% of their union."""
    return link_documents(spark, read_table(spark, folder, "documents"), words=3, percent=90)
