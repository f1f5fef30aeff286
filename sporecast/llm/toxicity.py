"""Toxicity scores from two Kneser-Ney language models, one of each class.

The models' units are words, in pieces of up to four bytes so that inflected forms
share a beginning; a piece also says whether it continues a word. A class gives a
piece its own count less a discount, which takes nearly all of a small count and at
most ten of a large one. What the discounts leave over is spread by backoff counts
that both classes share: in how many texts a piece occurs, whatever
their class. Rare expressions thus look alike to both models.

A text is judged by the difference of its log-likelihoods under the two models, per
piece. Each language has its own share of toxic texts, which shifts all its pieces
alike, so a piece's difference is taken from the text's median piece. It counts
against toxicity only up to a limit, as most of a toxic text is ordinary language. A
logistic curve turns the mean into a score. The text is the only input of a score.

Letters are compared in lower case within a-z, all other letters as they are;
ASCII digits, punctuation and separators only end words. The number of different
pieces levels off as text grows.

A null or empty text has no evidence. Labels that are null are ignored; without
labels of both classes every score is the share of toxic labels.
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

UNIT_BYTES = 4
LARGEST_DISCOUNT = 10.0
MOST_AGAINST = 0.25
PRIOR_LENGTH = 200
MAX_LABELLED = 20_000
FOLDS = 3

_LETTER = np.zeros(256, np.int64)
_LETTER[65:91] = _LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class ClassModels:
    """Known units, ascending, and the log ratio of their probabilities in the two classes; others say nothing."""

    units: np.ndarray
    ratios: np.ndarray

    def ratio(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.units):
            return np.zeros(len(codes))
        at = np.minimum(np.searchsorted(self.units, codes), len(self.units) - 1)
        return np.where(self.units[at] == codes, self.ratios[at], 0)


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, and the logistic curve over the evidence."""

    models: ClassModels
    slope: float
    intercept: float

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * evidence)))


def text_units(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of rows: the code of every unit, and the row it is in.

    A code holds the unit's bytes, and in its lowest bit whether it continues a word.
    """
    at, raw = text_buffers(column)
    for first, last in row_slices(at):
        data = _LETTER[raw[at[first] : at[last]]]
        row_from = at[first : last + 1] - at[first]
        begins = data > 0
        begins[1:] &= data[:-1] == 0
        edges = row_from[:-1][row_from[:-1] < len(data)]
        begins[edges] = data[edges] > 0
        letters = np.flatnonzero(data)
        word = np.searchsorted(letters, np.flatnonzero(begins))
        place = np.arange(len(letters)) - np.repeat(word, np.diff(np.r_[word, len(letters)]))
        start = np.flatnonzero(place % UNIT_BYTES == 0)
        size = np.diff(np.r_[start, len(letters)])
        codes = np.zeros(len(start), np.int64)
        for i in range(UNIT_BYTES):
            longer = np.flatnonzero(size > i)
            codes[longer] = codes[longer] << 8 | data[letters[start[longer]] + i]
        rows = first + np.searchsorted(row_from, letters[start], side="right") - 1
        yield codes << 1 | (place[start] > 0), rows


def evidence(column: pa.Array, models: ClassModels) -> np.ndarray:
    """Log-likelihood ratio of each text over its length, to which a fixed number of neutral units is added."""
    total, length = np.zeros(len(column)), np.zeros(len(column), np.int64)
    for codes, rows in text_units(column):
        if not len(codes):
            continue
        ratio = models.ratio(codes)
        own = np.bincount(rows, minlength=len(column))
        filled, by_size = np.flatnonzero(own), np.lexsort((ratio, rows))
        median = np.zeros(len(column))
        median[filled] = ratio[by_size[(np.cumsum(own) - own + own // 2)[filled]]]
        total += np.bincount(rows, np.maximum(ratio - median[rows], -MOST_AGAINST), len(column))
        length += own
    return total / (length + PRIOR_LENGTH)


def _unit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        part = batch.column(1).to_numpy(zero_copy_only=False)
        for codes, rows in text_units(batch.column(0)):
            for p in np.unique(part[rows]):
                own = part[rows] == p
                units, unit, n = np.unique(codes[own], return_inverse=True, return_counts=True)
                pairs = np.unique(unit.astype(np.int64) * len(batch) + rows[own])
                texts = np.bincount(pairs // len(batch), minlength=len(units))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(units), p, np.int32)), pa.array(units), pa.array(n), pa.array(texts)],
                    names=["part", "unit", "n", "texts"],
                )


def class_models(part: np.ndarray, unit: np.ndarray, n: np.ndarray, texts: np.ndarray) -> ClassModels:
    """Estimate both models from counts by part, whose lowest bit is the class; without both classes they are alike."""
    units, at = np.unique(unit, return_inverse=True)
    counts = np.bincount(part % 2 * len(units) + at, n, 2 * len(units)).reshape(2, -1)
    size = counts.sum(axis=1, keepdims=True)
    if not size.all():
        return ClassModels(np.zeros(0, np.int64), np.zeros(0))
    backoff = np.bincount(at, texts) / texts.sum()
    discount = counts * LARGEST_DISCOUNT / (counts + LARGEST_DISCOUNT)
    left_over = discount.sum(axis=1, keepdims=True) / size
    ordinary, toxic = np.log((counts - discount) / size + left_over * backoff)
    return ClassModels(units, toxic - ordinary)


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (never negative) and intercept of a lightly regularised logistic regression on one input."""
    base = (y.sum() + 0.5) / (len(y) + 10)
    flat = (0.0, float(np.log(base / (1 - base))))
    if len(set(y.tolist())) < 2:
        return flat
    centre, spread = x.mean(), x.std() or 1.0
    design = np.stack([np.ones(len(x)), (x - centre) / spread], axis=1)
    weights, penalty = np.array([flat[1], 0.0]), np.diag([1e-6, 1e-2])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty
        step = np.linalg.solve(hessian, design.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    slope = weights[1] / spread
    return (float(slope), float(weights[0] - slope * centre)) if slope > 0 else flat


def fit(spark: SparkSession, documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the class models and the score curve.

    The models count every labelled document. The curve, which has two parameters,
    is fitted on at most ``max_labelled`` of them, those whose ids hash lowest, and
    on evidence from models that have not counted the document (three folds).
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    )
    chosen = usable.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_labelled)
    texts = documents.select("doc_id", "text")
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).cast("int")
    part = (fold * 2 + F.col("toxic")).alias("part")
    # One kind of join at every size: labels grow with the documents, so they are never sent to all tasks.
    counted = (
        texts.join(usable.hint("shuffle_hash"), "doc_id")
        .select("text", part)
        .mapInArrow(_unit_counts, "part int, unit long, n long, texts long")
        .groupBy("part", "unit")
        .agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
        .toArrow()
    )
    columns = [counted[name].to_numpy() for name in ("part", "unit", "n", "texts")]
    unseen = spark.sparkContext.broadcast(
        [class_models(*(c[columns[0] // 2 != fold_] for c in columns)) for fold_ in range(FOLDS)]
    )

    def held_out_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            own = batch.column(1).to_numpy(zero_copy_only=False) // 2
            found = np.stack([evidence(batch.column(0), models) for models in unseen.value])
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(found[own, np.arange(len(own))])], names=["part", "evidence"]
            )

    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", part)
    found = sample.mapInArrow(held_out_evidence, "part int, evidence double").toArrow()
    slope, intercept = fit_curve(found["evidence"].to_numpy(), (found["part"].to_numpy() % 2).astype(float))
    return ToxicityModel(class_models(*columns), slope, intercept)


def score_documents(
    spark: SparkSession, documents: DataFrame, model: ToxicityModel, keep_text: bool = True
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5)."""
    shared = spark.sparkContext.broadcast(model)

    def make(text: pa.Array) -> dict[str, pa.Array]:
        score = shared.value.score(evidence(text, shared.value.models))
        return {"score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32))}

    added = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return append_columns(documents, "text", added, make, keep_text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one label in five, by the crc32 of its id, is held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 5) == 0
    model = fit(spark, documents, read_table(spark, folder, "labels").where(~held_out))
    return score_documents(spark, documents, model, keep_text=False).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Remove the documents that a model fitted on ``labels`` predicts to be toxic."""
    model = fit(spark, documents, labels)
    text = next(i for i, name in enumerate(documents.columns) if name.lower() == "text")
    numbered = documents.toDF(*["text" if i == text else f"c{i}" for i in range(len(documents.columns))])
    scored = score_documents(spark, numbered, model)
    return scored.where("predicted = 0").drop("score", "predicted").toDF(*documents.columns)
