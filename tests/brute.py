"""Plain-Python versions of what the jobs compute, for checking them on small inputs."""

from __future__ import annotations

import math

import pyarrow.parquet as pq


def read(folder: str, name: str):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def stored_model(folder: str, model_id: int):
    """``(features, trees, base_margin)``: feature number -> (column, key), tree -> node -> row."""
    features = {
        r["feature"]: (r["column_name"], r["key"])
        for r in read(folder, "vocab_entries")
        if r["model_id"] == model_id
    }
    trees: dict[int, dict[int, dict]] = {}
    for r in read(folder, "tree_nodes"):
        if r["model_id"] == model_id:
            trees.setdefault(r["tree"], {})[r["node"]] = r
    base = [r["base_margin"] for r in read(folder, "model_params") if r["model_id"] == model_id][0]
    return features, trees, base


def margin(row: dict, model) -> float:
    features, trees, base = model
    total = base
    for t in sorted(trees):
        nodes, n = trees[t], 0
        while nodes[n]["feature"] is not None:
            column, key = features[nodes[n]["feature"]]
            n = 2 * n + 2 if row.get(column) == key else 2 * n + 1
        total += nodes[n]["leaf"]
    return total


def probability(m: float) -> float:
    return 1.0 / (1.0 + math.exp(-m))


def pairwise_auc(pairs) -> float:
    """Share of (positive, negative) pairs with the positive scored higher; ties count half."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))
