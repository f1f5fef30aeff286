"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A vocabulary file gives the pieces and their merge order. Texts are cut into
segments that no piece reaches across: runs of spaces with the characters that
follow, and line feeds. Each segment works through an agenda of neighbouring
pairs that form a piece, best score first and leftmost among equals. With
dropout, a candidate is skipped if a hash of the seed, the text, its copy number,
the segment's position, the place and both pieces falls below the dropout rate.
Every occurrence of a word is therefore segmented anew, also in repeated copies
of a document; reruns agree, and each segmentation decodes to the text. All
segments of a slice are merged side by side; long ones use a heap. Without
dropout, equal segments are merged once per slice.

Characters outside the vocabulary are spelled in bytes, as is a literal U+2581,
which stands for a space inside pieces. A null text encodes to null, an empty
one to no ids.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sporecast.llm.batches import append_columns, lists
from sporecast.llm.words import byte_hashes, mix, ranges, row_slices, text_buffers
from sporecast.sources.tables import read_table

SPACE = "▁"
DROPOUT = 0.1
SEED = 17
HEAP_LENGTH = 64
NO_PAIR = np.int64(2**62)


class PieceCoder:
    """Encoder and decoder over one SentencePiece vocabulary file of the BPE kind with byte pieces."""

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = SEED):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.dropout = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        self.seed = np.uint64(seed)
        size = processor.get_piece_size()
        ids, scores, spelled = {}, {}, [b""] * size
        self.byte_id = np.zeros(256, np.int32)
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                spelled[i] = bytes([int(piece[3:5], 16)])
            elif not processor.is_control(i) and not processor.is_unknown(i):
                ids[piece], scores[piece] = i, processor.get_score(i)
                spelled[i] = piece.replace(SPACE, " ").encode()
        self.char_id = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_id[ord(piece)] = i
        self.char_id[0x20] = ids[SPACE]
        self.char_id[0x2581] = -1
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_size = np.array([len(s) for s in spelled])
        self.spelled_from = np.cumsum(self.spelled_size) - self.spelled_size
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted(
            (ids[piece[:cut]] << 32 | ids[piece[cut:]], order[scores[piece]], i)
            for piece, i in ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in ids and piece[cut:] in ids
        )
        self._index_pairs(*(np.array(column, np.int64) for column in zip(*pairs)))

    def _index_pairs(self, keys: np.ndarray, ranks: np.ndarray, merged: np.ndarray) -> None:
        """Place the pairs in an open-addressing table, so that lookups take few array reads."""
        self.mask = (1 << int(len(keys) * 8).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.entry = np.zeros(self.mask + 1, np.int32)
        self.ranks, self.merged = ranks, merged
        waiting, slot, self.probes = np.arange(len(keys)), self._slot(keys), 0
        while len(waiting):
            free = self.keys[slot[waiting]] == -1
            self.entry[slot[waiting[free]]] = waiting[free]
            placed = free & (self.entry[slot[waiting]] == waiting)
            self.keys[slot[waiting[placed]]] = keys[waiting[placed]]
            waiting = waiting[~placed]
            slot[waiting] = (slot[waiting] + 1) & self.mask
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) & np.uint64(self.mask)).astype(np.int64)

    def candidates(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Rank and merged piece (rank << 32 | piece) of each pair; NO_PAIR if none, or if skipped by dropout."""
        keys = left.astype(np.int64) << 32 | right
        slot, found = self._slot(keys), np.full(len(keys), NO_PAIR)
        open_ = np.arange(len(keys))
        for _ in range(self.probes):
            held = self.keys[slot[open_]]
            hit = open_[held == keys[open_]]
            entry = self.entry[slot[hit]]
            found[hit] = self.ranks[entry] << 32 | self.merged[entry]
            open_ = open_[(held != -1) & (held != keys[open_])]
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & self.mask
        if self.dropout:
            draw = mix(mix(keys.astype(np.uint64) ^ salt) + place.astype(np.uint64))
            found[draw < self.dropout] = NO_PAIR
        return found

    def merge_long(self, symbols: np.ndarray, salt: np.uint64) -> np.ndarray:
        """Merge one segment with a heap of candidates."""
        parts, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.candidates(symbols[:-1], symbols[1:], np.arange(n - 1), np.full(n - 1, salt))
        agenda = [(c >> 32, i, parts[i], parts[i + 1], c & 0xFFFFFFFF) for i, c in enumerate(first.tolist()) if c != NO_PAIR]
        heapq.heapify(agenda)
        while agenda:
            _, i, left, right, piece = heapq.heappop(agenda)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = piece, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n:
                    a, b = parts[k], parts[after[k]]
                    c = int(self.candidates(np.array([a]), np.array([b]), np.array([k]), np.array([salt]))[0])
                    if c != NO_PAIR:
                        heapq.heappush(agenda, (c >> 32, k, a, b, c & 0xFFFFFFFF))
        return np.array([p for p in parts if p >= 0], np.int32)

    def merge(self, symbols: np.ndarray, counts: np.ndarray, salts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all segments side by side, one merge each per step; give their pieces and new counts."""
        segment = np.repeat(np.arange(len(counts)), counts)
        place = ranges(np.zeros(len(counts), np.int64), counts)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        long = np.flatnonzero(counts > HEAP_LENGTH)
        starts = np.cumsum(counts) - counts
        for s in long:
            pieces = self.merge_long(symbols[starts[s] : starts[s] + counts[s]], salts[s])
            done.append((np.full(len(pieces), s), pieces))
        active = counts[segment] <= HEAP_LENGTH
        symbols, segment, place = symbols[active], segment[active], place[active]
        best = self._pair_costs(symbols, segment, place, salts, np.arange(len(symbols)))
        while len(symbols):
            begins = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            sizes = np.diff(np.r_[begins, len(segment)])
            lowest = np.repeat(np.minimum.reduceat(best >> 32, begins), sizes)
            finished = lowest == NO_PAIR >> 32
            chosen = np.flatnonzero(((best >> 32) == lowest) & ~finished)
            chosen = chosen[np.r_[True, segment[chosen[1:]] != segment[chosen[:-1]]]] if len(chosen) else chosen
            symbols[chosen] = best[chosen] & 0xFFFFFFFF
            done.append((segment[finished], symbols[finished]))
            stay = ~finished
            stay[chosen + 1] = False
            moved = np.cumsum(stay) - 1
            symbols, segment, place, best = symbols[stay], segment[stay], place[stay], best[stay]
            at = moved[chosen]
            left = at[at > 0] - 1
            changed = np.concatenate([at, left[segment[left] == segment[left + 1]]])
            best[changed] = self._pair_costs(symbols, segment, place, salts, changed)
        owner = np.concatenate([d[0] for d in done]) if done else np.zeros(0, np.int64)
        pieces = np.concatenate([d[1] for d in done]) if done else np.zeros(0, np.int32)
        order = np.argsort(owner, kind="stable")
        return pieces[order], np.bincount(owner, minlength=len(counts))

    def _pair_costs(self, symbols, segment, place, salts, at: np.ndarray) -> np.ndarray:
        costs = np.full(len(at), NO_PAIR)
        inner = np.flatnonzero(at < len(symbols) - 1)
        inner = inner[segment[at[inner]] == segment[at[inner] + 1]]
        i = at[inner]
        costs[inner] = self.candidates(symbols[i], symbols[i + 1], place[i], salts[segment[i]])
        return costs

    def symbols(self, data: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Single-character pieces, or byte pieces, of segments of UTF-8 bytes."""
        wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32)
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        b0, b1, b2, b3 = (wide[lead + i] & 0x3F for i in range(4))
        head = data[lead]
        code = np.where(head < 0x80, head, (b0 & 0x1F) << 6 | b1)
        code = np.where(head >= 0xE0, (b0 & 0x0F) << 12 | b1 << 6 | b2, code)
        code = np.where(head >= 0xF0, (b0 & 0x07) << 18 | b1 << 12 | b2 << 6 | b3, code)
        piece = self.char_id[code]
        spelled = np.repeat(piece < 0, np.diff(np.r_[lead, len(data)]))
        out = self.byte_id[data]
        out[lead[piece >= 0]] = piece[piece >= 0]
        kept = spelled.copy()
        kept[lead] = True
        segment = np.repeat(np.arange(len(counts)), counts)
        return out[kept], np.bincount(segment[kept], minlength=len(counts))

    def encode(self, column: pa.Array, copies: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each text has; ``copies`` numbers repeated texts."""
        at, raw = text_buffers(column)
        copies = np.zeros(len(column), np.uint64) if copies is None else copies.astype(np.uint64)
        found = [self._encode_rows(raw[at[a] : at[b]], np.diff(at[a : b + 1]), copies[a:b]) for a, b in row_slices(at)]
        if not found:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _encode_rows(self, text: np.ndarray, sizes: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode rows of ``sizes`` bytes, each behind one added space."""
        filled = sizes > 0
        if not filled.any():
            return np.zeros(0, np.int32), np.zeros(len(sizes), np.int64)
        sizes = sizes[filled]
        row = np.repeat(np.arange(len(sizes)), sizes)
        data = np.full(len(text) + len(sizes), 0x20, np.uint8)
        data[np.arange(len(text)) + row + 1] = text
        row_from = np.cumsum(sizes + 1) - (sizes + 1)
        begins = data == 0x20
        begins[1:] &= data[:-1] != 0x20
        begins |= data == 0x0A
        begins[1:] |= data[:-1] == 0x0A
        begins[row_from] = True
        start = np.flatnonzero(begins)
        length = np.diff(np.r_[start, len(data)])
        row_segment = np.searchsorted(start, row_from)
        per_row = np.diff(np.r_[row_segment, len(start)])
        hashes = byte_hashes(data, start, length)
        if self.dropout:
            position = ranges(np.zeros(len(per_row), np.int64), per_row).astype(np.uint64)
            salt = mix(hashes + mix(position + self.seed))
            text_salt = mix(np.add.reduceat(salt, row_segment) + mix(copies[filled] + self.seed))
            salt = mix(salt ^ np.repeat(text_salt, per_row))
            first = same = np.arange(len(start))
        else:
            salt = hashes
            _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        symbols, counts = self.symbols(data[ranges(start[first], length[first])], length[first])
        pieces, counts = self.merge(symbols, counts, salt[first])
        piece_from = np.cumsum(counts) - counts
        ids = pieces[ranges(piece_from[same], counts[same])].astype(np.int32)
        totals = np.zeros(len(filled), np.int64)
        totals[filled] = np.add.reduceat(counts[same], row_segment)
        return ids, totals

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all rows of ids, one after the other, and each row's size."""
        sizes = self.spelled_size[ids]
        data = self.spelled[ranges(self.spelled_from[ids], sizes)]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.cumsum(counts)
        row_sizes = total[ends] - total[ends - counts]
        filled = row_sizes > 0
        added_space = (np.cumsum(row_sizes) - row_sizes)[filled]
        return np.delete(data, added_space), row_sizes - filled


def string_array(data: np.ndarray, sizes: np.ndarray, null: pa.Array | None = None) -> pa.Array:
    """A text array over UTF-8 bytes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return (pc.if_else(null, pa.scalar(None, pa.large_string()), text) if null is not None else text).cast(pa.string())


_coders: dict[tuple, PieceCoder] = {}


def worker_coder(model: bytes, dropout: float, seed: int) -> PieceCoder:
    """One coder per worker process and setting."""
    key = (hash(model), dropout, seed)
    if key not in _coders:
        _coders[key] = PieceCoder(model, dropout, seed)
    return _coders[key]


def vocabulary_bytes(path: str | None = None) -> bytes:
    """Read a vocabulary file; by default the 32,000-piece one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(
    spark: SparkSession,
    documents: DataFrame,
    model: bytes,
    dropout: float = DROPOUT,
    seed: int = SEED,
    keep_text: bool = True,
    copy_column: str | None = None,
) -> DataFrame:
    """Add ``token_ids`` and ``round_trip`` (whether the ids decode to the text; null for a null text).

    ``copy_column`` names the column that numbers the copies of a repeated document.
    """
    shared = spark.sparkContext.broadcast(model)

    def make(text: pa.Array, copies: pa.Array | None = None) -> dict[str, pa.Array]:
        coder = worker_coder(shared.value, dropout, seed)
        ids, counts = coder.encode(text, None if copies is None else copies.to_numpy(zero_copy_only=False))
        data, sizes = coder.decode(ids, counts)
        null = text.is_null()
        tokens = lists(ids, counts)
        if text.null_count:
            tokens = pa.ListArray.from_arrays(tokens.offsets, tokens.values, mask=null)
        return {"token_ids": tokens, "round_trip": pc.equal(string_array(data, sizes), text.cast(pa.string()))}

    added = T.StructType(
        [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())]
    )
    return append_columns(documents, "text", added, make, keep_text, (copy_column,) if copy_column else ())


def decode_texts(spark: SparkSession, encoded: DataFrame, model: bytes) -> DataFrame:
    """Turn ``token_ids`` back into ``text``; the other columns stay."""
    shared = spark.sparkContext.broadcast(model)
    others = [f for f in encoded.schema if f.name not in ("token_ids", "text")]

    def run(batches):
        coder = worker_coder(shared.value, 0.0, 0)
        for batch in batches:
            tokens = batch.column(0)
            counts = pc.list_value_length(tokens).fill_null(0).to_numpy(zero_copy_only=False)
            data, sizes = coder.decode(tokens.flatten().to_numpy(zero_copy_only=False), counts)
            text = string_array(data, sizes, tokens.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], text], names=[*batch.schema.names[1:], "text"])

    schema = T.StructType([*others, T.StructField("text", T.StringType())])
    return encoded.select("token_ids", *[f"`{f.name}`" for f in others]).mapInArrow(run, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with merge dropout; report its ids and whether they decode to the text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(spark, documents, vocabulary_bytes(), keep_text=False)
