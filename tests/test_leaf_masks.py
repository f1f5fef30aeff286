"""Scoring with leaf masks against a walk through each tree, on random ensembles."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from sporecast.functions.leaf_masks import LeafMasks, active_places, leaf_nodes
from sporecast.sources.model_store import Node, TreeModel, Vocabulary


def random_tree(rng: random.Random, depth: int, features: list[int], n: int = 0) -> dict[int, Node]:
    if depth == 0 or rng.random() < 0.15:
        return {n: Node(None, rng.choice([None, rng.uniform(-1, 1)]))}
    below = random_tree(rng, depth - 1, features, 2 * n + 1) | random_tree(rng, depth - 1, features, 2 * n + 2)
    return {n: Node(rng.choice(features), None)} | below


@pytest.mark.parametrize(("trees", "depth"), [(0, 0), (1, 0), (3, 2), (70, 6), (5, 9)])
def test_margins_equal_a_walk(trees, depth):
    rng = random.Random(trees)
    vocab = Vocabulary(("a", "b", "c"), {c: tuple(f"{c}{i}" for i in range(30)) for c in "abc"})
    # Only some keys are ever tested, and none of column c.
    model = TreeModel(vocab, tuple(random_tree(rng, depth, list(range(5, 50))) for _ in range(trees)), {"base_margin": 0.25})
    masks = LeafMasks(model)
    rows = pd.DataFrame([[rng.choice([None, "", f"{c}{rng.randrange(40)}"]) for c in "abc"] for _ in range(5000)])
    names, expected = vocab.feature_of(), []
    for values in rows.itertuples(index=False):
        own, margin = set(zip("abc", values)), 0.25
        for nodes in model.trees:
            n = 0
            while nodes[n].feature is not None:
                n = 2 * n + 1 + (names[nodes[n].feature] in own)
            margin += nodes[n].score
        expected.append(margin)
    assert masks.margins(active_places(rows, masks.lookups)).tolist() == expected


def test_memory_follows_the_model_and_not_the_vocabulary():
    wide = Vocabulary(("a",), {"a": tuple(map(str, range(200_000)))})
    masks = LeafMasks(TreeModel(wide, ({0: Node(150_000, None), 1: Node(None, 1.0), 2: Node(None, 2.0)},)))
    assert sum(b.masks.nbytes + b.row_of.nbytes for b in masks.blocks) < 100
    assert masks.margins(masks.places(np.array([0, 0, 2]), np.array([3, 150_000, 7]), 3)).tolist() == [2.0, 1.0, 1.0]


def test_leaf_numbers_name_the_reached_nodes():
    rng = random.Random(5)
    model = TreeModel(Vocabulary(("a",), {"a": ("x", "y")}), tuple(random_tree(rng, 5, [0, 1]) for _ in range(9)), {})
    (block,) = LeafMasks(model).blocks
    for place, leaves in zip((-1, 0, 1), block.leaves(np.array([[-1], [0], [1]]))):
        for nodes, leaf in zip(model.trees, leaves):
            n = 0
            while nodes[n].feature is not None:
                n = 2 * n + 1 + (nodes[n].feature == place)
            assert leaf_nodes(nodes)[int(leaf)] == n
