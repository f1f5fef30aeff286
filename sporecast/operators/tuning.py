"""Cross-validated comparison of boosting settings, with all trainings advanced together.

Every pair of setting and fold is one run. A run trains on the rows of the other
folds and is measured on its own fold. All runs grow their trees level by level in
the same aggregations, so the number of passes over the data is that of a single
training, however many settings there are. Tasks walk each row through the trees that
the runs have so far and add up its gradients in numpy, run by run, so that no row is
repeated for each run; neither margins nor node numbers are stored.

Nodes are numbered across runs: ``run * span + node``. Features that a run's
training rows lack are never active there, so one vocabulary serves all runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.operators.boosting import TASK_SUMS, BoostingParams, best_splits, write_groups
from sporecast.operators.gradient_sums import PARTIAL_SUMS, active_lines, merged, partial_sums, total_sums
from sporecast.operators.vocabulary import with_active_features
from sporecast.sources.model_store import Vocabulary

MEASURES = "run int, n long, loss double, wrong long"


class _Tree:
    """A tree over nodes 0 to ``span - 1``: the feature tested at each node (``width`` at unsplit ones) and leaf values."""

    def __init__(self, span: int, width: int):
        self.feature = np.full(span, width)
        self.leaf = np.zeros(span)

    def reached(self, x: np.ndarray) -> np.ndarray:
        rows, node = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
        while True:
            feature = self.feature[node]
            split = feature < x.shape[1] - 1
            if not split.any():
                return node
            node = np.where(split, 2 * node + 1 + x[rows, feature], node)


def _margins(trees: list[_Tree], x: np.ndarray, base_margin: float) -> np.ndarray:
    margin = np.full(len(x), base_margin)
    for tree in trees:
        margin += tree.leaf[tree.reached(x)]
    return margin


def _columns(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Active features as lines and as 0/1 rows with one more column that is all false, then fold, rows and positives."""
    lines = active_lines(batch)
    x = np.zeros((len(lines), width + 1), dtype=bool)
    x[np.arange(len(lines))[:, None], np.where(lines < 0, width, lines)] = True
    x[:, width] = False
    return lines, x, *(batch.column(name).to_numpy() for name in ("fold", "n", "positives"))


def cross_validate(
    spark: SparkSession, rows: DataFrame, vocab: Vocabulary, settings: Sequence[BoostingParams], fold: Column, folds: int, path: str
) -> list[dict]:
    """Held-out ``rows``, ``logloss`` and ``error_rate`` of each setting, in the settings' order.

    ``rows`` hold the vocabulary's columns and ``label``; ``fold`` numbers them from
    0 to ``folds - 1``. The settings may differ in depth and eta only. Rows with equal
    features and fold are grouped, and the groups written under ``path``.
    """
    keep = rows.select(*vocab.columns, fold.cast("int").alias("fold"), F.col("label").cast("double").alias("_y"))
    grouped = with_active_features(keep, vocab).groupBy("active", "fold")
    write_groups(grouped.agg(F.count("*").alias("n"), F.sum("_y").cast("long").alias("positives")), f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    first = settings[0]
    params = [s for s in settings for _ in range(folds)]
    width, base_margin = vocab.width, first.base_margin
    span = 2 ** (max(s.max_depth for s in settings) + 1)
    runs: list[list[_Tree]] = [[] for _ in params]

    def level_sums(growing: dict[int, set[int]], may_split: set[int]) -> DataFrame:
        shipped = spark.sparkContext.broadcast(runs)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for batch in batches:
                lines, x, fold, n, positives = _columns(batch, width)
                for run, nodes in growing.items():
                    trees = shipped.value[run]
                    rows = np.flatnonzero(fold != run % folds)
                    node = trees[-1].reached(x[rows])
                    counted = np.isin(node, list(nodes))
                    rows, node = rows[counted], node[counted]
                    p = 1.0 / (1.0 + np.exp(-_margins(trees[:-1], x[rows], base_margin)))
                    features = lines[rows] if run in may_split else lines[rows, :1]
                    yield partial_sums(run * span + node, features, n[rows] * p - positives[rows], n[rows] * p * (1.0 - p))

        tasks = 1 + sum(map(len, growing.values())) * width // TASK_SUMS
        return total_sums(groups.mapInArrow(lambda batches: merged(sums(batches)), PARTIAL_SUMS).repartition(tasks, "node"))

    for _ in range(first.rounds):
        for trees in runs:
            trees.append(_Tree(span, width))
        growing = {run: {0} for run in range(len(runs))}
        for depth in range(span.bit_length() - 1):
            growing = {run: nodes for run, nodes in growing.items() if nodes}
            if not growing:
                break
            level = level_sums(growing, {run for run, s in enumerate(params) if depth < s.max_depth})
            growing = {run: set() for run in growing}
            for r in best_splits(level, first).collect():
                run, node = divmod(r["node"], span)
                if r["feature"] is None:
                    runs[run][-1].leaf[node] = -params[run].eta * r["G"] / (r["H"] + first.reg_lambda)
                else:
                    runs[run][-1].feature[node] = r["feature"]
                    growing[run] |= {2 * node + 1, 2 * node + 2}

    trained = spark.sparkContext.broadcast(runs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x, fold, n, positives = _columns(batch, width)
            found = []
            for run, trees in enumerate(trained.value):
                own = fold == run % folds
                m, yes, no = _margins(trees, x[own], base_margin), positives[own], (n - positives)[own]
                loss = yes * np.log1p(np.exp(-m)) + no * np.log1p(np.exp(m))
                found.append((run, int(n[own].sum()), float(loss.sum()), int(np.where(m > 0, no, yes).sum())))
            run, rows, loss, wrong = zip(*found)
            yield pa.record_batch([pa.array(run, pa.int32()), pa.array(rows), pa.array(loss), pa.array(wrong)], names=["run", "n", "loss", "wrong"])

    measured = groups.mapInArrow(measure, MEASURES).groupBy(F.floor(F.col("run") / folds).alias("setting")).agg(
        F.sum("n").alias("rows"), (F.sum("loss") / F.sum("n")).alias("logloss"), (F.sum("wrong") / F.sum("n")).alias("error_rate")
    )
    return [r.asDict() for r in sorted(measured.collect(), key=lambda r: r["setting"])]
