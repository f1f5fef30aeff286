"""Finding the leaves that rows reach, with one bit mask per tested feature.

The leaves of a tree are numbered from its false side to its true side. A split
whose feature is 1 rules out all leaves on its false side, so a row starts with all
leaves and takes away those that its active features rule out; the first leaf left is
the one it reaches. A row thus costs one mask per category column, however deep the
trees and however wide the vocabulary. Trees are handled in blocks with masks for the
features that the block tests, so the memory grows with the model only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from sporecast.sources.model_store import Node, TreeModel

BLOCK_TREES = 64
BLOCK_ROWS = 4096


def tested_features(model: TreeModel) -> np.ndarray:
    """The features that some split tests, ascending. Arrays over these, not over the whole vocabulary, follow the model's size."""
    return np.array(sorted({nd.feature for nodes in model.trees for nd in nodes.values() if nd.feature is not None}), np.int64)


def category_lookups(model: TreeModel, tested: np.ndarray) -> list[tuple[np.ndarray, pd.Index]]:
    """Per model column: places in ``tested`` and the keys they stand for."""
    names, found = model.vocabulary.feature_of(), {c: ([], []) for c in model.vocabulary.columns}
    for place, feature in enumerate(tested.tolist()):
        column, key = names[feature]
        found[column][0].append(place)
        found[column][1].append(key)
    return [(np.array(places, np.int64), pd.Index(keys, dtype=object)) for places, keys in found.values()]


def active_places(values: pd.DataFrame, lookups: list[tuple[np.ndarray, pd.Index]]) -> np.ndarray:
    """Per row and category column, the place of the tested feature that is 1, or -1."""
    active = np.full((len(values), len(lookups)), -1)
    for j, (places, keys) in enumerate(lookups):
        if len(keys):
            code = keys.get_indexer(values.iloc[:, j].astype(object))
            active[:, j] = np.where(code >= 0, places[code], -1)
    return active


def _leaves(nodes: dict[int, Node], ruled_out: list[tuple[int, int, int]], found: list[float], n: int = 0) -> None:
    """List the leaf values below node ``n``, and for every split its feature and the range of leaves on its false side."""
    node = nodes[n]
    if node.feature is None:
        found.append(node.score)
        return
    first = len(found)
    _leaves(nodes, ruled_out, found, 2 * n + 1)
    ruled_out.append((node.feature, first, len(found)))
    _leaves(nodes, ruled_out, found, 2 * n + 2)


def leaf_nodes(nodes: dict[int, Node], n: int = 0) -> list[int]:
    """The leaves below node ``n``, from the false side to the true side."""
    if nodes[n].feature is None:
        return [n]
    return leaf_nodes(nodes, 2 * n + 1) + leaf_nodes(nodes, 2 * n + 2)


class _Block:
    """Masks of some trees: ``masks[row_of[place]]`` holds the leaves that a tested feature leaves over, tree by tree."""

    def __init__(self, trees: list[dict[int, Node]], place_of: dict[int, int]):
        ranges, values = [], []
        for nodes in trees:
            ranges.append([])
            values.append([])
            _leaves(nodes, ranges[-1], values[-1])
        width = max(len(v) for v in values)
        self.values = np.zeros((len(trees), width))
        for t, leaves in enumerate(values):
            self.values[t, : len(leaves)] = leaves
        own = sorted({place_of[f] for found in ranges for f, _, _ in found})
        # The last entry and the last row stand for features that these trees do not test.
        self.row_of = np.full(len(place_of) + 1, len(own))
        self.row_of[own] = np.arange(len(own))
        left = np.ones((len(own) + 1, len(trees), -(-width // 64) * 64), bool)
        for t, found in enumerate(ranges):
            for f, first, last in found:
                left[self.row_of[place_of[f]], t, first:last] = False
        self.masks = np.packbits(left, axis=2, bitorder="little").view("<u8")

    def leaves(self, active: np.ndarray) -> np.ndarray:
        """The number of the leaf that each row reaches in each tree, counted from the tree's false side."""
        rows = self.row_of[active]
        left = self.masks[rows[:, 0]]
        for j in range(1, rows.shape[1]):
            left &= self.masks[rows[:, j]]
        word = (left != 0).argmax(axis=2)
        bits = np.take_along_axis(left, word[:, :, None], axis=2)[:, :, 0]
        return 64 * word + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))

    def reached(self, active: np.ndarray) -> np.ndarray:
        """The value of the leaf that each row reaches in each tree."""
        return self.values[np.arange(len(self.values)), self.leaves(active)]


class LeafMasks:
    """A tree ensemble ready to score rows given as places of active tested features, -1 standing for none."""

    def __init__(self, model: TreeModel):
        self.tested, self.base = tested_features(model), model.base_margin
        self.lookups = category_lookups(model, self.tested)
        place_of = {f: i for i, f in enumerate(self.tested.tolist())}
        trees = list(model.trees)
        self.blocks = [_Block(trees[i : i + BLOCK_TREES], place_of) for i in range(0, len(trees), BLOCK_TREES)]

    def places(self, row: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        """Active features, given with their ascending row numbers, as one line of places per row."""
        at = np.searchsorted(self.tested, feature)
        known = at < len(self.tested)
        known[known] = self.tested[at[known]] == feature[known]
        row, at = row[known], at[known]
        count = np.bincount(row, minlength=n)
        active = np.full((n, max(int(count.max(initial=0)), 1)), -1)
        active[row, np.arange(len(row)) - (np.cumsum(count) - count)[row]] = at
        return active

    def margins(self, active: np.ndarray) -> np.ndarray:
        """The base margin plus the reached leaves, added tree by tree."""
        margin = np.full(len(active), self.base, dtype=np.float64)
        for first in range(0, len(active), BLOCK_ROWS):
            part = slice(first, first + BLOCK_ROWS)
            for block in self.blocks:
                for leaf in block.reached(active[part]).T:
                    margin[part] += leaf
        return margin
