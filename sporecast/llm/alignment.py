"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers encode each text without special tokens. A byte offset where
tokens of both end is a cut; between neighbouring cuts lies a group, the smallest
stretch of text that both spell with whole tokens. Groups are found by divide and
conquer: an interval is searched outwards from its middle for the nearest common
end, each candidate by bisection in the other tokenizer's ends, and then splits
there in two; an interval without a common end is a group. All intervals of a
slice of texts take each step together.

Neither tokenizer has tokens that reach from a character into a space behind it.
Texts are therefore cut there, and each distinct segment of a slice of texts is
encoded and grouped once.

A token of one tokenizer is linked with every token of the other that shares a
byte with it. Over the whole corpus, a pair of ids counts the texts that link it, and
the pair with the highest count is an id's best translation. Counts of the most
widespread pairs, at most ``WIDESPREAD`` of them, are sent to the texts; rarer pairs
are joined with theirs, so no pair makes a hot key.

The piece tokenizer puts a space before a text, so the byte tokenizer is given one
too. A text that is null, empty or not reproduced byte for byte by both has no
tokens. Repeated rows count as texts of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporecast.llm.batches import append_columns, lists
from sporecast.llm.words import ranges, row_slices, text_buffers
from sporecast.session import work_path
from sporecast.sources.tables import read_table

WIDESPREAD = 1 << 18
BATCH_TOKENS = 1 << 18
TEXT_ROWS = 1000
TOKEN_ROWS = 250
SPACE = "▁"
#: How byte-level BPE vocabularies of this kind split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of a byte-level BPE file and of a SentencePiece file with byte pieces."""

    byte_level: str
    pieces: bytes


class Spelling:
    """The bytes of every token id, one after the other."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.start[ids], self.size[ids])]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and its byte.

    Printable Latin-1 characters stand for themselves; the other bytes take characters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Both tokenizers with the bytes that their ids stand for."""

    def __init__(self, files: TokenizerFiles):
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        byte_of = byte_characters()
        described = json.loads(files.byte_level)
        special = {token["id"] for token in described["added_tokens"]}
        entries = {i: bytes(byte_of[c] for c in t) for t, i in described["model"]["vocab"].items() if i not in special}
        self.first_bytes = Spelling([entries.get(i, b"") for i in range(max(entries) + 1)])
        # Ids are numbered in merge order, which makes them the ranks that the encoder asks for.
        ranks = {entry: i for i, entry in entries.items()}
        self.first = tiktoken.Encoding("byte_level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        pieces = range(self.second.get_piece_size())
        self.second_bytes = Spelling([self._piece_bytes(i) for i in pieces])
        self.cut_at_spaces = not any(SPACE in self.second.id_to_piece(i).lstrip(SPACE) for i in pieces)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.second.is_control(i) or self.second.is_unknown(i) else piece.replace(SPACE, " ").encode()


@cache
def token_pair(files: TokenizerFiles) -> TokenPair:
    return TokenPair(files)


def _flat(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(encoded), np.int64, int(counts.sum())), counts


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes)


def _same_bytes(joined: np.ndarray, ids: np.ndarray, counts: np.ndarray, spelling: Spelling, text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which texts are equal to their joined tokens."""
    token_from = np.r_[0, np.cumsum(counts)]
    made = np.diff(np.r_[0, np.cumsum(spelling.size[ids])][token_from])
    right = made == lengths
    whole = np.flatnonzero(right & (lengths > 0))
    made_from, text_from = np.cumsum(made) - made, np.cumsum(lengths) - lengths
    equal = joined[ranges(made_from[whole], lengths[whole])] == text[ranges(text_from[whole], lengths[whole])]
    if len(whole):
        right[whole] = np.logical_and.reduceat(equal, np.cumsum(lengths[whole]) - lengths[whole])
    return right


def common_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``a`` of all values that ``b`` holds too; both are sorted.

    ``a[first[i]:last[i]]`` are the intervals to search. Each is looked at in widening
    stretches around its middle until a common value splits it or it is exhausted.
    """
    found = []
    while True:
        filled = first < last
        first, last = first[filled], last[filled]
        if not len(first):
            break
        middle, reach = (first + last) // 2, 1
        cut = np.full(len(first), -1)
        open_ = np.arange(len(first))
        while len(open_):
            low = np.maximum(middle[open_] - reach, first[open_])
            high = np.minimum(middle[open_] + reach, last[open_])
            sizes = high - low
            place = ranges(low, sizes)
            at = np.searchsorted(b, a[place])
            shared = b[np.minimum(at, len(b) - 1)] == a[place]
            away = place - np.repeat(middle[open_], sizes)
            distance = np.where(shared, np.abs(away) * 2 + (away < 0), 2**62)
            nearest = np.minimum.reduceat(distance, np.cumsum(sizes) - sizes)
            hit = nearest < 2**62
            cut[open_[hit]] = middle[open_[hit]] + np.where(nearest[hit] % 2, -1, 1) * (nearest[hit] // 2)
            open_ = open_[~hit & ((low > first[open_]) | (high < last[open_]))]
            reach *= 4
        split = np.flatnonzero(cut >= 0)
        found.append(cut[split])
        first, last = np.r_[first[split], cut[split] + 1], np.r_[cut[split], last[split]]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def group_sizes(a_sizes: np.ndarray, a_counts: np.ndarray, b_sizes: np.ndarray, b_counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens of either side in each group, and the groups of each text, from the byte sizes of all tokens."""
    a, b = _ends(a_sizes), _ends(b_sizes)
    until = np.cumsum(a_counts)
    first = until - a_counts
    filled = a_counts > 0
    # A text's last tokens end together, so the search is for the cuts before them.
    inner = common_ends(a, b, first[filled], until[filled] - 1) if filled.any() else np.zeros(0, np.int64)
    a_last = np.sort(np.r_[inner, until[filled] - 1])
    b_last = np.searchsorted(b, a[a_last])
    groups = np.searchsorted(a_last, until - 1, side="right") - np.searchsorted(a_last, first)
    return np.diff(np.r_[-1, a_last]), np.diff(np.r_[-1, b_last]), np.where(filled, groups, 0)


TOKEN_COLUMNS = ("a_ids", "b_ids", "a_per_group", "b_per_group")


def segment_starts(data: np.ndarray, row_from: np.ndarray) -> np.ndarray:
    """Where the segments of texts begin: at each text, and at each space right behind a character that is no white space.

    ``row_from`` holds the bounds of the texts in ``data``. A text's last byte begins no
    segment, as the piece tokenizer has no tokens for a space alone.
    """
    space = np.flatnonzero(data == 0x20)
    last, second, third = data[space - 1], data[space - 2], data[space - 3]
    # Wide white space begins with these bytes; other characters that do are not told apart from it.
    wide = (third == 0xE1) & (second == 0x9A) | (third == 0xE2) & (second <= 0x81) | (third == 0xE3) & (second == 0x80)
    begins = np.zeros(len(data), bool)
    begins[space] = (last > 0x20) & ((last < 0x80) | ~((second == 0xC2) | wide))
    begins[row_from[1:] - 1] = False
    begins[row_from[:-1]] = True
    return np.flatnonzero(begins)


def align_segments(segments: pa.Array, pair: TokenPair) -> tuple[list[pa.Array], np.ndarray]:
    """The columns ``TOKEN_COLUMNS`` of texts that begin with a space, and which texts both tokenizers reproduce."""
    texts = segments.to_pylist()
    at, raw = text_buffers(segments)
    lengths, raw = np.diff(at), raw[at[0] : at[-1]]
    a, a_counts = _flat([pair.first.encode_ordinary(t) for t in texts])
    b, b_counts = _flat(pair.second.encode([t[1:] for t in texts], num_threads=1) if texts else [])
    good = _same_bytes(pair.first_bytes.join(a), a, a_counts, pair.first_bytes, raw, lengths)
    good &= _same_bytes(pair.second_bytes.join(b), b, b_counts, pair.second_bytes, raw, lengths)
    a, b = a[np.repeat(good, a_counts)], b[np.repeat(good, b_counts)]
    a_counts, b_counts = a_counts * good, b_counts * good
    a_group, b_group, groups = group_sizes(pair.first_bytes.size[a], a_counts, pair.second_bytes.size[b], b_counts)
    columns = (a, a_counts), (b, b_counts), (a_group, groups), (b_group, groups)
    return [lists(values.astype(np.int32), n) for values, n in columns], good


def align_texts(lengths: np.ndarray, raw: np.ndarray, pair: TokenPair) -> list[pa.Array]:
    """The columns ``TOKEN_COLUMNS`` of texts whose UTF-8 bytes are ``raw``, of the given lengths."""
    filled = np.flatnonzero(lengths > 0)
    spaced = np.insert(raw, (np.cumsum(lengths) - lengths)[filled], 0x20)
    row_from = np.r_[0, np.cumsum(lengths[filled] + 1)]
    starts = segment_starts(spaced, row_from) if pair.cut_at_spaces else row_from[:-1]
    offsets = np.r_[starts, len(spaced)].astype(np.int64)
    segments = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(spaced)).dictionary_encode()
    columns, good = align_segments(segments.dictionary, pair)
    distinct = segments.indices.to_numpy()
    row_segments = np.searchsorted(starts, row_from)
    counts = np.diff(row_segments)
    whole = np.logical_and.reduceat(good[distinct], row_segments[:-1]) if len(filled) else np.zeros(0, bool)
    chosen = pa.array(distinct[np.repeat(whole, counts)])
    per_text = np.zeros(len(lengths) + 1, np.int64)
    per_text[filled + 1] = counts * whole
    until = pa.array(np.cumsum(per_text))
    taken = [column.take(chosen) for column in columns]
    return [pa.ListArray.from_arrays(column.offsets.take(until), column.values) for column in taken]


def align_documents(documents: DataFrame, files: TokenizerFiles) -> DataFrame:
    """Replace ``text`` by the token ids of both tokenizers and the number of either's tokens in each group."""
    shared = documents.sparkSession.sparkContext.broadcast(files)

    def make(column: pa.Array) -> dict[str, pa.Array]:
        pair = token_pair(shared.value)
        at, raw = text_buffers(column)
        parts = [
            align_texts(np.diff(at[i : j + 1]), raw[at[i] : at[j]], pair)
            for i, j in row_slices(at)
        ]
        return {name: pa.concat_arrays(found) for name, found in zip(TOKEN_COLUMNS, zip(*parts))}

    added = T.StructType([T.StructField(name, T.ArrayType(T.IntegerType())) for name in TOKEN_COLUMNS])
    return append_columns(documents, "text", added, make, keep_text=False)


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``BATCH_TOKENS`` tokens (or one longer text)."""
    for batch in batches:
        at = batch.column("a_ids").offsets.to_numpy().astype(np.int64)
        for first, last in row_slices(at, BATCH_TOKENS):
            yield batch.slice(first, last - first)


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and the length of each list."""
    return column.flatten().to_numpy().astype(np.int64), np.diff(column.offsets.to_numpy())


def linked_tokens(a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray, pair: TokenPair) -> tuple[np.ndarray, np.ndarray]:
    """Every link of two tokens as a pair of ids (first << 32 | second), and the links of each text.

    Each stretch between neighbouring ends, of either tokenizer, is what two linked tokens share.
    """
    a_ends, b_ends = _ends(pair.first_bytes.size[a]), _ends(pair.second_bytes.size[b])
    ending = np.zeros(int(a_ends[-1]) + 1 if len(a) else 0, np.uint8)
    ending[a_ends] = 1
    ending[b_ends] |= 2
    ends = np.flatnonzero(ending)
    a_done, b_done = ending[ends] & 1, ending[ends] >> 1
    pairs = a[np.cumsum(a_done, dtype=np.int64) - a_done] << 32 | b[np.cumsum(b_done, dtype=np.int64) - b_done]
    text_ends = np.r_[0, a_ends][np.cumsum(a_counts)]
    return pairs, np.diff(np.r_[0, np.searchsorted(ends, text_ends, side="right")])


def _distinct_links(batch: pa.RecordBatch, pair: TokenPair) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct links of each text: text, pair, how often; and the number of links of each text."""
    (a, a_counts), (b, b_counts) = _values(batch.column("a_ids")), _values(batch.column("b_ids"))
    pairs, n_links = linked_tokens(a, a_counts, b, b_counts, pair)
    # Text and both ids share one number, which sorts much faster than several columns.
    b_bits = len(pair.second_bytes.size).bit_length()
    bits = len(pair.first_bytes.size).bit_length() + b_bits
    links = np.sort(np.repeat(np.arange(len(batch)) << bits, n_links) | pairs >> 32 << b_bits | pairs & 0xFFFFFFFF)
    new = np.flatnonzero(np.r_[True, links[1:] != links[:-1]][: len(links)])
    found = links[new]
    ids = found & (1 << bits) - 1
    return found >> bits, ids >> b_bits << 32 | ids & (1 << b_bits) - 1, np.diff(np.r_[new, len(links)]), n_links


def pair_counts(aligned: DataFrame, files: TokenizerFiles) -> DataFrame:
    """Per linked pair of ids: the texts that link it, and whether no pair of the same first id has more."""
    shared = aligned.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _token_batches(batches):
            _, pairs, _, _ = _distinct_links(batch, token_pair(shared.value))
            found, texts = np.unique(pairs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(texts)], names=["pair", "texts"])

    counted = aligned.select("a_ids", "b_ids").mapInArrow(run, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts"))
    highest = F.max("texts").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counted.withColumn("best", F.col("texts") == highest)


def widespread_pairs(counts: DataFrame, limit: int = WIDESPREAD) -> DataFrame:
    """The pairs with the highest counts, at most ``limit`` of them: all those from some power of two on."""
    doublings = F.floor(F.log2("texts")).cast("int")
    sizes = counts.groupBy(doublings.alias("doublings")).count().collect()
    least, total = 63, 0
    for size in sorted(sizes, key=lambda r: -r["doublings"]):
        total += size["count"]
        if total > limit:
            break
        least = size["doublings"]
    return counts.where(doublings >= least)


@cache
def _decimals(bits: int) -> pa.Array:
    """The numbers below ``2**bits`` in digits, with a comma behind each; then all with a bar, and all with a semicolon."""
    return pa.array([f"{i}{separator}" for separator in ",|;" for i in range(1 << bits)], pa.large_string())


def group_digests(batch: pa.RecordBatch) -> list[str]:
    """Per text, the SHA-256 of its groups written as ``a1,a2|b1;a3|b2,b3``; an empty string without tokens."""
    (a, a_counts), (b, b_counts) = _values(batch.column("a_ids")), _values(batch.column("b_ids"))
    (a_group, _), (b_group, _) = _values(batch.column("a_per_group")), _values(batch.column("b_per_group"))
    bits = int(max(a.max(initial=0), b.max(initial=0))).bit_length()
    a_until, b_until = np.cumsum(a_group), np.cumsum(b_group)
    token = np.zeros(len(a) + len(b), np.int64)
    # A group's first tokens stand behind the second tokens of earlier groups, its second tokens behind its first ones.
    a_place = np.arange(len(a)) + np.repeat(b_until - b_group, a_group)
    b_place = np.arange(len(b)) + np.repeat(a_until, b_group)
    token[a_place], token[b_place] = a, b
    token[a_place[a_until - 1]] += 1 << bits
    token[b_place[b_until - 1]] += 2 << bits
    at, text = text_buffers(_decimals(bits).take(pa.array(token)))
    until = at[np.r_[0, np.cumsum(a_counts + b_counts)]].tolist()
    return [hashlib.sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(until, until[1:])]


def describe_links(aligned: DataFrame, widespread: DataFrame, files: TokenizerFiles) -> DataFrame:
    """Per text: its numbers of tokens, groups and links, what widespread pairs add, and its other pairs."""
    spark = aligned.sparkSession
    table = widespread.orderBy("pair").toArrow()
    known = tuple(table[name].to_numpy() for name in ("pair", "texts", "best"))
    shared = spark.sparkContext.broadcast((files, known))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_files, (pairs_known, texts_known, best_known) = shared.value
        for batch in _token_batches(batches):
            text, pairs, times, n_links = _distinct_links(batch, token_pair(own_files))
            at = np.searchsorted(pairs_known, pairs)
            listed = np.zeros(len(pairs), bool)
            inside = at < len(pairs_known)
            listed[inside] = pairs_known[at[inside]] == pairs[inside]
            row, n, at = text[listed], times[listed], at[listed]
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], row, n * best_known[at])
            np.add.at(sums[1], row, n * texts_known[at])
            others = np.bincount(text[~listed], minlength=len(batch))
            counts = [np.diff(batch.column(c).offsets.to_numpy()) for c in ("a_ids", "b_ids", "a_per_group")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row"),
                    *(pa.array(c.astype(np.int64)) for c in (*counts, n_links, *sums)),
                    pa.array(group_digests(batch)),
                    lists(pairs[~listed], others),
                    lists(times[~listed], others),
                ],
                names=["doc_id", "row", *numbers, "groups_sha256", "pairs", "times"],
            )

    schema = f"doc_id long, row long, {', '.join(f'{n} long' for n in numbers)}, groups_sha256 string, pairs array<long>, times array<long>"
    return aligned.select("doc_id", "row", *TOKEN_COLUMNS).mapInArrow(run, schema)


@contextmanager
def short_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Read ``TOKEN_ROWS`` rows at a time from Parquet and send ``rows`` to Python in the jobs run inside.

    Token lists take several times a text's memory, and Spark's batches hold thousands of rows.
    """
    wanted = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": rows,
        "spark.sql.parquet.columnarReaderBatchSize": TOKEN_ROWS,
    }
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def link_report(spark: SparkSession, documents: DataFrame, files: TokenizerFiles, widespread: int = WIDESPREAD) -> DataFrame:
    """Per row of (doc_id, text): how its tokens align, and how common its links are in the whole table."""
    path = work_path(spark, "alignment")
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with short_batches(spark, TEXT_ROWS):
        align_documents(ids, files).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/aligned")
    with short_batches(spark, TOKEN_ROWS):
        aligned = spark.read.parquet(f"{path}/aligned")
        pair_counts(aligned, files).write.parquet(f"{path}/pairs")
        counts = spark.read.parquet(f"{path}/pairs")
        describe_links(aligned, widespread_pairs(counts, widespread), files).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    rare = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    times = F.col("times")
    added = (
        rare.join(counts, rare["pairs"] == counts["pair"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), times).otherwise(0)).alias("more_best"), F.sum(times * F.col("texts")).alias("more_sum"))
    )
    return texts.join(added, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def tokenizer_files(folder: str | None = None) -> TokenizerFiles:
    """The two vocabularies of the folder, which defaults to the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return TokenizerFiles(first.read(), second.read())


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the piece tokenizer over all documents."""
    return link_report(spark, read_table(spark, folder, "documents"), tokenizer_files())
