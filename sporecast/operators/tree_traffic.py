"""What passes through the nodes of a tree ensemble, and what that says about its columns.

``node_traffic`` counts the rows that reach each node and sums their hessians
``p(1-p)``. Tasks add up whole partitions in numpy and hand on one row per
reached leaf; what arrives at the driver is bounded by the size of the model,
which is there already. ``column_contributions`` splits a row's margin into one
part per column, by how the mean leaf changes along the row's paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.functions.leaf_masks import BLOCK_ROWS, BLOCK_TREES, LeafMasks, active_places, leaf_nodes
from sporecast.functions.scoring import feature_rows, shippable, step
from sporecast.sources.model_store import TreeModel


@dataclass(frozen=True)
class NodeTraffic:
    """One entry per node, in the order of the model's ``nodes_rows``."""

    rows: np.ndarray
    hessian: np.ndarray
    leaf_sum: np.ndarray


def _leaf_totals(spark: SparkSession, rows: DataFrame, model: TreeModel) -> DataFrame:
    """``tree, leaf, n, h``: rows and hessians per reached leaf, leaves counted from the tree's false side."""
    shipped = spark.sparkContext.broadcast(LeafMasks(model))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shipped.value
        count = [np.zeros(block.values.shape, dtype=np.int64) for block in m.blocks]
        hessian = [np.zeros(block.values.shape) for block in m.blocks]
        for values in batches:
            active = active_places(values, m.lookups)
            for first in range(0, len(active), BLOCK_ROWS):
                part = active[first : first + BLOCK_ROWS]
                margin = np.full(len(part), m.base)
                for block, n, h in zip(m.blocks, count, hessian):
                    for tree, leaf in enumerate(np.ascontiguousarray(block.leaves(part).T).astype(np.int64)):
                        p = 1.0 / (1.0 + np.exp(-margin))
                        n[tree] += np.bincount(leaf, minlength=n.shape[1])
                        h[tree] += np.bincount(leaf, weights=p * (1.0 - p), minlength=n.shape[1])
                        margin += block.values[tree, leaf]
        for i, (n, h) in enumerate(zip(count, hessian)):
            tree, leaf = np.nonzero(n)
            yield pd.DataFrame({"tree": i * BLOCK_TREES + tree, "leaf": leaf, "n": n[tree, leaf], "h": h[tree, leaf]})

    parts = rows.select(*model.vocabulary.columns).mapInPandas(add_up, "tree long, leaf long, n long, h double")
    return parts.groupBy("tree", "leaf").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))


def node_traffic(spark: SparkSession, rows: DataFrame, model: TreeModel) -> NodeTraffic:
    """Rows, hessians and final leaf values summed over the rows that reach each node."""
    nodes = model.nodes_rows()
    place = {(tree, node): i for i, (tree, node, *_) in enumerate(nodes)}
    sums = np.zeros((len(nodes), 3))
    leaves = [leaf_nodes(tree) for tree in model.trees]
    for r in _leaf_totals(spark, rows, model).collect():
        tree, node = r["tree"], leaves[r["tree"]][r["leaf"]]
        sums[place[tree, node]] = r["n"], r["h"], r["n"] * model.trees[tree][node].score
    for (tree, node), i in sorted(place.items(), reverse=True):
        if node:
            sums[place[tree, (node - 1) // 2]] += sums[i]
    return NodeTraffic(*sums.T)


def split_cover(spark: SparkSession, rows: DataFrame, model: TreeModel) -> DataFrame:
    """``feature, splits, total_cover``: the hessians that reach each feature's splits."""
    totals: dict[int, list] = {}
    for (_, _, feature, *_), h in zip(model.nodes_rows(), node_traffic(spark, rows, model).hessian):
        if feature is not None:
            held = totals.setdefault(feature, [0, 0.0])
            held[0] += 1
            held[1] += float(h)
    return spark.createDataFrame([(f, n, h) for f, (n, h) in totals.items()], "feature int, splits long, total_cover double")


def column_contributions(spark: SparkSession, model: TreeModel, background: DataFrame):
    """``(base, function)``: the function takes the model's columns and gives one contribution per column.

    A step from a split to its child adds the change in the mean leaf of the
    ``background`` rows to the split's column. ``base`` is the mean margin of those
    rows, so that base and contributions add up to a row's own margin. Rows to
    explain must be among the background rows.
    """
    traffic = node_traffic(spark, background, model)
    mean = traffic.leaf_sum / np.maximum(traffic.rows, 1)
    arrays = shippable(model)
    column = np.array([pos for _, pos, *_ in model.vocabulary.entries()])
    shipped = spark.sparkContext.broadcast(arrays | {"mean": mean, "column": np.r_[column[arrays["tested"]], 0]})

    @F.pandas_udf("array<double>")
    def contributions(values: pd.DataFrame) -> pd.Series:
        m = shipped.value
        x, at = feature_rows(values, m), np.arange(len(values))
        total = np.zeros((len(values), len(m["lookups"])))
        for root, depth in m["trees"]:
            node = np.full(len(x), root)
            for _ in range(depth):
                child = step(x, m, node)
                total[at, m["column"][m["feature"][node]]] += m["mean"][child] - m["mean"][node]
                node = child
        return pd.Series(list(total))

    base = model.base_margin + float(sum(mean[root] for root, _ in arrays["trees"]))
    return base, contributions
