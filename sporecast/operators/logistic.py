"""Logistic regression on sparse 0/1 features, of which one column may have any number of keys.

A row has at most one key of that wide column. So once all other weights are given, the
best weight of each of its keys follows from the rows with that key, and tasks find it
where these rows lie. What remains is a smooth convex function of the other, shared
weights, which Newton's method minimises in a few passes. Only sums over the shared
features, a square matrix, reach Spark's driver. Keys of the wide column that very many
rows have count as shared too, so that the rows of a key never fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 14
# A key of the wide column is shared if at least one row in so many has it.
SHARED_SHARE = 500


@dataclass
class Layout:
    """Where features stand: column by column, each with an entry for rows that have none of its shared keys."""

    starts: np.ndarray  # the first feature of each column, and the number of all features
    wide: int  # the place of the wide column
    frequent: np.ndarray  # the wide column's shared features, ascending

    @property
    def sizes(self) -> np.ndarray:
        sizes = np.diff(self.starts) + 1
        sizes[self.wide] = len(self.frequent) + 1
        return sizes

    @property
    def offsets(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def features(self) -> np.ndarray:
        """The feature of each entry, -1 for the entries that stand for none."""
        found = [np.r_[-1, np.arange(first, last)] for first, last in zip(self.starts, self.starts[1:])]
        found[self.wide] = np.r_[-1, self.frequent]
        return np.concatenate(found)


def write_blocks(matrix: DataFrame, layout: Layout, n_rows: int, path: str) -> DataFrame:
    """Write the rows of ``matrix`` in blocks that hold all rows of their wide keys, and return the table read back.

    A record has the ``codes`` of its rows by column (0 for none), their ``labels``, and
    the features ``keys`` of its wide keys with the numbers ``key`` of those that its rows have, -1 for none.
    """
    first, last = layout.starts[layout.wide : layout.wide + 2].tolist()
    active = F.unwrap_udt("features")["indices"]
    rows = matrix.select("label", active.alias("active")).withColumn(
        "own", F.get(F.filter("active", lambda f: (f >= first) & (f < last) & ~f.isin(layout.frequent.tolist())), F.lit(0))
    )
    dealt = F.when(F.col("own").isNull(), F.xxhash64(F.monotonically_increasing_id())).otherwise(F.xxhash64("own"))
    rows = rows.withColumn("block", F.pmod(dealt, F.lit(-(-n_rows // BLOCK_ROWS))))

    def packed(tables: list[pa.Table]) -> pa.RecordBatch:
        rows = pa.concat_tables(tables).sort_by("own").combine_chunks()
        own = rows["own"].fill_null(-1).to_numpy()
        active = rows["active"].combine_chunks()
        row = np.repeat(np.arange(len(active)), active.value_lengths().to_numpy(zero_copy_only=False))
        feature = active.flatten().to_numpy(zero_copy_only=False)
        column = np.searchsorted(layout.starts, feature, side="right") - 1
        code = feature - layout.starts[column] + 1
        in_wide = column == layout.wide
        code[in_wide] = np.where(feature[in_wide] == own[row[in_wide]], 0, np.searchsorted(layout.frequent, feature[in_wide]) + 1)
        codes = np.zeros((len(layout.starts) - 1, len(active)), np.int32)
        codes[column, row] = code
        keys, key = np.unique(own[own >= 0], return_inverse=True)
        numbers = np.full(len(own), -1, np.int32)
        numbers[own >= 0] = key
        labels = rows["label"].to_numpy().astype(np.float64)
        values = (codes, labels, keys.astype(np.int32), numbers)
        return pa.record_batch([pa.array([v.tobytes()], pa.binary()) for v in values], names=["codes", "labels", "keys", "key"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            block = batch.column("block").to_numpy()
            cuts = np.flatnonzero(np.diff(block)) + 1
            for begin, end in zip(np.r_[0, cuts], np.r_[cuts, len(block)]):
                if end > begin:
                    if held and block[begin] != current:
                        yield packed(held)
                        held = []
                    current = block[begin]
                    held.append(pa.Table.from_batches([batch.slice(begin, end - begin)]))
        if held:
            yield packed(held)

    dealt_rows = rows.repartition("block").sortWithinPartitions("block")
    dealt_rows.mapInArrow(pack, "codes binary, labels binary, keys binary, key binary").write.parquet(path)
    return matrix.sparkSession.read.parquet(path)


def _own_weights(margin: np.ndarray, labels: np.ndarray, key: np.ndarray, n: int, ridge: float) -> np.ndarray:
    """The best weight of each key for rows that have one, by Newton steps that stay between known bounds."""
    weight, high = np.zeros(n), np.bincount(key, minlength=n) / ridge
    low = -high
    while n:
        p = 1.0 / (1.0 + np.exp(-(margin + weight[key])))
        slope = np.bincount(key, p - labels, n) + ridge * weight
        low, high = np.where(slope <= 0, weight, low), np.where(slope >= 0, weight, high)
        moved = weight - slope / (np.bincount(key, p * (1.0 - p), n) + ridge)
        moved = np.where((moved < low) | (moved > high), (low + high) / 2, moved)
        change, weight = np.abs(moved - weight), moved
        if (change <= 1e-12 * (1.0 + np.abs(weight))).all():
            break
    return weight


def _solved(block: dict[str, bytes], layout: Layout, shared: np.ndarray, ridge: float) -> tuple[np.ndarray, ...]:
    """A block's codes, labels, numbers of wide keys, their best weights, and its rows' margins."""
    codes = np.frombuffer(block["codes"], np.int32).reshape(len(layout.sizes), -1)
    labels, key = np.frombuffer(block["labels"]), np.frombuffer(block["key"], np.int32)
    margin = shared[-1] + shared[codes + layout.offsets[:, None]].sum(axis=0)
    has = key >= 0
    own = _own_weights(margin[has], labels[has], key[has], len(block["keys"]) // 4, ridge)
    margin[has] += own[key[has]]
    return codes, labels, key, own, margin


def _sums(blocks, layout: Layout, shared: np.ndarray, ridge: float) -> Iterator[tuple[int, np.ndarray]]:
    """By entry: its second derivatives and its slope; the last line is the intercept's, and -1 has the loss."""
    sizes, offsets = layout.sizes, layout.offsets
    n = len(shared)
    total, loss = np.zeros((n, n + 1)), 0.0
    for block in blocks:
        codes, labels, key, own, margin = _solved(block, layout, shared, ridge)
        p = 1.0 / (1.0 + np.exp(-margin))
        slope, curve = p - labels, p * (1.0 - p)
        loss += (np.logaddexp(0.0, margin) - labels * margin).sum() + ridge / 2 * (own**2).sum()
        has = key >= 0
        number, weighed = key[has].astype(np.int64), curve[has]
        by_key = np.empty((len(own), n))
        by_key[:, -1] = np.bincount(number, weighed, len(own))
        total[-1, -2:] += curve.sum(), slope.sum()
        for i, (size, at, code) in enumerate(zip(sizes, offsets, codes)):
            here = slice(at, at + size)
            by_code = np.bincount(code, curve, size)
            total[here, -1] += np.bincount(code, slope, size)
            total[here, -2] += by_code
            total[-1, here] += by_code
            total[range(at, at + size), range(at, at + size)] += by_code
            by_key[:, here] = np.bincount(number * size + code[has], weighed, len(own) * size).reshape(-1, size)
            for other, start, beside in zip(sizes[:i], offsets[:i], codes[:i]):
                both = np.bincount(code * other + beside, curve, size * other).reshape(size, other)
                total[here, start : start + other] += both
                total[start : start + other, here] += both.T
        total[:, :-1] -= (by_key / (by_key[:, -1:] + ridge)).T @ by_key
    yield -1, np.array([loss])
    yield from enumerate(total)


def _measured(blocks: RDD, layout: Layout, shared: np.ndarray, ridge: float) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalised loss at ``shared``, with the wide keys at their best weights, its slope and its second derivatives."""
    sums = blocks.mapPartitions(lambda part: _sums(part, layout, shared, ridge))
    found = dict(sums.reduceByKey(np.add, min(blocks.getNumPartitions(), 32)).collect())
    lines = np.array([found[i] for i in range(len(shared))])
    penalty = np.r_[np.full(len(shared) - 1, ridge), 0.0]
    return float(found[-1][0] + (penalty * shared**2).sum() / 2), lines[:, -1] + penalty * shared, lines[:, :-1] + np.diag(penalty)


def fit_logistic(matrix: DataFrame, starts: np.ndarray, penalty: float, path: str) -> tuple[DataFrame, float]:
    """``feature, weight`` for all features, and the intercept, that minimise the mean log loss plus ``penalty`` times the sum of squared weights.

    ``matrix`` has ``label`` and 0/1 vectors ``features``. ``starts`` holds the first feature of
    each column and the number of all features; the column with most keys may be of any
    size. ``penalty`` is above 0. Blocks of rows are written to the new folder ``path``.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be above 0")
    wide, n_rows = int(np.diff(starts).argmax()), matrix.count()
    first, last = starts[wide : wide + 2].tolist()
    features = matrix.select(F.explode(F.unwrap_udt("features")["indices"]).alias("feature"))
    counts = features.where(F.col("feature").between(first, last - 1)).groupBy("feature").count()
    frequent = counts.where(F.col("count") * SHARED_SHARE >= n_rows).select("feature").collect()
    layout = Layout(starts, wide, np.array(sorted(r[0] for r in frequent), np.int64))
    table = write_blocks(matrix, layout, n_rows, path)
    blocks, ridge = table.rdd.map(lambda row: row.asDict()), 2 * penalty * n_rows

    entries = np.r_[layout.features(), 0]
    free = np.flatnonzero(entries >= 0)
    shared, step, least = np.zeros(len(entries)), np.zeros(len(entries)), np.inf
    while True:
        loss, slope, curve = _measured(blocks, layout, shared + step, ridge)
        if loss > least * (1 + 1e-12) and np.abs(step).max() > 1e-7:
            step = step / 2
            continue
        shared, least, step = shared + step, loss, np.zeros(len(entries))
        step[free] = -np.linalg.solve(curve[np.ix_(free, free)], slope[free])
        if np.abs(step).max() < 1e-7:
            break
    shared = shared + step

    def own_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                own = _solved(block, layout, shared, ridge)[3]
                yield pa.record_batch([pa.array(np.frombuffer(block["keys"], np.int32)), pa.array(own)], names=["feature", "weight"])

    known = [(int(entries[i]), float(shared[i])) for i in free[:-1]]
    weights = matrix.sparkSession.createDataFrame(known, "feature int, weight double")
    return weights.union(table.mapInArrow(own_weights, "feature int, weight double")), float(shared[-1])
