"""Chat transcripts as single strings with loss masks aligned to tokens.

A turn of the assistant is written ``<s>text</s>``, any other turn
``[INST]role[TEXT]text[/INST]``. A control string inside a role or text gets a
backslash behind its first character, and a backslash is doubled, so the
transcript can be read back exactly. Each conversation is rendered whole and
encoded once, control strings being tokens of their own. The token spans that
overlap the assistant's texts, found by binary search, form the loss mask.

Turns are ordered by turn number, then role and text; repeated rows are repeated
turns. A null role or text is empty. A conversation is held in one task, as its
tokens depend on each other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

CONTROLS = ("<s>", "</s>", "[INST]", "[TEXT]", "[/INST]")
LEARNED_ROLE = "assistant"

_ANY = "|".join(map(re.escape, CONTROLS))
_ESCAPED = re.compile(rf"\\|{_ANY}")
_CONTROL = re.compile(f"({_ANY})")


def escape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The transcript of (role, text) turns, and the spans of the texts to learn, in order."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        learned = role == LEARNED_ROLE
        head = "<s>" if learned else f"[INST]{escape(role)}[TEXT]"
        body, tail = escape(text), "</s>" if learned else "[/INST]"
        if learned and body:
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += (head, body, tail)
        size += len(head) + len(body) + len(tail)
    return "".join(parts), spans


def parse(transcript: str) -> list[tuple[str, str]]:
    """Read the (role, text) turns back from a transcript."""
    pieces, turns, at = _CONTROL.split(transcript), [], 1
    while at < len(pieces):
        if pieces[at] == "<s>":
            turns.append((LEARNED_ROLE, unescape(pieces[at + 1])))
            at += 4
        else:
            turns.append((unescape(pieces[at + 1]), unescape(pieces[at + 3])))
            at += 6
    return turns


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given their sorted (start, end) offsets, overlap a span."""
    mask = np.zeros(len(offsets), bool)
    if len(spans) and len(offsets):
        first = np.searchsorted(offsets[:, 1], [s for s, _ in spans], side="right")
        last = np.searchsorted(offsets[:, 0], [e for _, e in spans], side="left")
        for a, b in zip(first, last):
            mask[a:b] = True
    return mask


def masked_text(transcript: str, offsets: np.ndarray, mask: np.ndarray) -> str:
    """All text under the mask, unescaped; characters that several tokens share count once."""
    parts, done = [], 0
    for start, end in offsets[mask].tolist():
        if end > done:
            parts.append(transcript[max(start, done) : end])
            done = end
    return unescape("".join(parts))


_tokenizers: dict[str, Tokenizer] = {}


def transcript_tokenizer(vocabulary: str) -> Tokenizer:
    """Tokenizer of a vocabulary's JSON text, with the control strings as tokens of their own; one per worker."""
    if vocabulary not in _tokenizers:
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.add_special_tokens([AddedToken(c, normalized=False, special=True) for c in CONTROLS])
        _tokenizers[vocabulary] = tokenizer
    return _tokenizers[vocabulary]


def tokenizer_json(path: str | None = None) -> str:
    """Read a tokenizer file; by default the byte-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def format_conversations(spark: SparkSession, conversations: DataFrame, vocabulary: str) -> DataFrame:
    """One row per conversation: conv_id, transcript, token_ids, loss_mask, and loss_text, the text under the mask."""
    shared = spark.sparkContext.broadcast(vocabulary)
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = transcript_tokenizer(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part, rows = batch.slice(first, 64), []
                for conv_id, turns in zip(*(column.to_pylist() for column in part.columns)):
                    transcript, spans = render([(t["role"], t["text"]) for t in turns])
                    encoded = tokenizer.encode(transcript, add_special_tokens=False)
                    offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
                    mask = loss_mask(offsets, spans)
                    rows.append((conv_id, transcript, encoded.ids, mask.tolist(), masked_text(transcript, offsets, mask)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), _KINDS)], names=_NAMES
                )

    return whole.select(F.col("conv_id").cast("long"), "turns").mapInArrow(
        run, "conv_id long, transcript string, token_ids array<int>, loss_mask array<boolean>, loss_text string"
    )


_NAMES = ["conv_id", "transcript", "token_ids", "loss_mask", "loss_text"]
_KINDS = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.string()]


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Digest what each transcript says when read back: its turns, and the text under its loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse(transcript.as_py()) for transcript in batch.column(1)]
            digests = [hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest() for own in turns]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(own) for own in turns], pa.int64()), pa.array(digests, pa.string()), *batch.columns[2:]],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    size = lambda name: F.length(name).cast("long")
    return formatted.select(
        "conv_id", "transcript", size("loss_text"), F.sha2(F.col("loss_text").cast("binary"), 256), size("transcript")
    ).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
