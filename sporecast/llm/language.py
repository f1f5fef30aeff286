"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary classifier over
hashed three-character sequences separates the languages whose codewords have
the bit set from the others. A text's language is the one whose codeword has the
smallest total loss over the classifiers' margins, each weighed by how well that
classifier separates the training languages, so that some wrong bits do no harm.

Upper and lower case ASCII letters are alike; digits, punctuation and separators
count as one gap. A null text or one without a letter is ``und`` with score 0.
Rows without a language are not learned from. If there is nothing to learn from,
every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporecast.llm.batches import append_columns, id_remainder, small_batches
from sporecast.llm.words import row_slices, text_buffers
from sporecast.sources.tables import read_table

FEATURES = 1 << 13
BITS = 15
MAX_LABELLED = 20_000
EVIDENCE = 12.0
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"

_SYMBOL = np.arange(256, dtype=np.int64)
_SYMBOL[:128] = 0
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(97, 123)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def letter_sequences(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of rows: the first row, each byte's sequence feature, and where the rows begin."""
    at, raw = text_buffers(column)
    for first, last in row_slices(at):
        data = _SYMBOL[raw[at[first] : at[last]]]
        before = np.r_[0, data[:-1]] if len(data) else data
        earlier = np.r_[0, before[:-1]] if len(data) else data
        # A text starts afresh: its first letters have none before them.
        starts = (at[first:last] - at[first])[np.diff(at[first : last + 1]) > 0]
        before[starts] = earlier[starts] = 0
        earlier[starts[starts + 1 < len(data)] + 1] = 0
        features = ((data * 31 + before) * 251 + earlier * 8191 + (earlier * data >> 3)) % FEATURES
        features[(data == 0) & (before == 0)] = -1
        yield first, features, at[first : last + 1] - at[first]


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in small_batches(batches, "text"):
        langs = batch.column(1).to_pylist()
        for first, features, begins in letter_sequences(batch.column(0)):
            for i in range(len(begins) - 1):
                own = features[begins[i] : begins[i + 1]]
                total = counts.setdefault(langs[first + i], np.zeros(FEATURES, np.int64))
                total += np.bincount(own[own >= 0], minlength=FEATURES)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
            names=["lang", "feature", "n"],
        )


def make_codewords(n_languages: int, bits: int = BITS) -> np.ndarray:
    """Codewords of +1 and -1, far apart; no bit is the same for all languages."""
    bits = max(bits, 4 * int(n_languages).bit_length())
    rng = np.random.default_rng(5)
    best, best_distance = None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (n_languages, bits))
        for column in np.flatnonzero(np.abs(code.sum(axis=0)) == n_languages):
            code[rng.integers(n_languages), column] *= -1
        distance = min(
            (int((code[i] != code[j]).sum()) for i in range(min(n_languages, 50)) for j in range(i)), default=bits
        )
        if distance > best_distance:
            best, best_distance = code, distance
    return best


def fit(documents: DataFrame, max_labelled: int = MAX_LABELLED) -> LanguageModel:
    """Fit the classifiers on at most ``max_labelled`` documents with a language, those whose ids hash lowest."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_labelled).distinct()
    counted = (
        labelled.join(F.broadcast(chosen), "doc_id")
        .select("text", "lang")
        .mapInArrow(_language_counts, "lang string, feature int, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(counted["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((0, BITS)), np.zeros((BITS, FEATURES), np.float32), np.ones(BITS))
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.full((len(languages), FEATURES), 0.5)
    counts[[place[lang] for lang in counted["lang"].to_pylist()], counted["feature"].to_numpy()] += counted["n"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    code = make_codewords(len(languages))
    weights = np.zeros((code.shape[1], FEATURES), np.float32)
    trust = np.ones(code.shape[1])
    if len(languages) > 1:
        for bit in range(code.shape[1]):
            ones = code[:, bit] > 0
            weights[bit] = np.log(shares[ones].mean(axis=0) / shares[~ones].mean(axis=0))
            trust[bit] = max(float((code[:, bit] * (shares @ weights[bit])).min()), 0.05)
    return LanguageModel(languages, code, weights, trust / trust.sum())


def identify(column: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and ambiguity of every text."""
    n = len(column)
    margins, letters = np.zeros((n, len(model.trust))), np.zeros(n, bool)
    for first, features, begins in letter_sequences(column):
        kept = np.flatnonzero(features >= 0)
        row_from = np.searchsorted(kept, begins)
        filled = np.flatnonzero(np.diff(row_from))
        if not len(filled):
            continue
        features = features[kept]
        sizes = np.diff(row_from)[filled]
        for bit in range(margins.shape[1]):
            total = np.add.reduceat(model.weights[bit][features], row_from[filled], dtype=np.float64)
            margins[first + filled, bit] = total / sizes
    at, raw = text_buffers(column)
    plain = np.r_[0, np.cumsum((_SYMBOL[raw[at[0] : at[-1]]] > 0) & (raw[at[0] : at[-1]] < 128))]
    letters = np.diff(plain[at - at[0]]) > 0
    for i in np.flatnonzero(~letters & (np.diff(at) > 0)):
        letters[i] = any(c.isalpha() for c in column[i].as_py())
    if not model.languages:
        return [UNKNOWN] * n, np.zeros(n), np.ones(n, bool)
    scaled = EVIDENCE * margins
    loss = np.stack([np.logaddexp(0, -scaled * code) @ model.trust for code in model.codewords], axis=1)
    nearness = np.exp(-EVIDENCE * (loss - loss.min(axis=1, keepdims=True)))
    share = nearness.max(axis=1) / nearness.sum(axis=1)
    best = loss.argmin(axis=1)
    found = [model.languages[b] if known else UNKNOWN for b, known in zip(best, letters)]
    return found, np.where(letters, share, 0.0), ~letters | (share < AMBIGUOUS_BELOW)


def identify_languages(spark: SparkSession, documents: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (two codewords are about as near)."""
    shared = spark.sparkContext.broadcast(model)

    def make(text: pa.Array) -> dict[str, pa.Array]:
        found, score, ambiguous = identify(text, shared.value)
        return {"lang_pred": pa.array(found, pa.string()), "score": pa.array(score), "ambiguous": pa.array(ambiguous)}

    added = T.StructType(
        [
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("ambiguous", T.BooleanType()),
        ]
    )
    return append_columns(documents, "text", added, make, keep_text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; one document in four, by the crc32 of its id, is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = fit(documents.where(~held_out))
    return identify_languages(spark, documents.select("doc_id", "text"), model, keep_text=False).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
