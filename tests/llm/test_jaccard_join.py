"""The similarity join against all pairs of small made-up texts, and its pruning rules on random sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from sporecast.llm import jaccard_join
from sporecast.llm.jaccard_join import SignatureTree, Threshold, link_documents, part_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))) if words else frozenset()


def classes(sets: list[frozenset], percent: int) -> list[int]:
    """For each set the first set that links lead to, by comparing all pairs."""
    first = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    return first


def edited_copies(seed: int, n: int) -> list[str]:
    """Made up for the test: texts of 1 to 400 words, each followed by copies with more and more words changed."""
    rng = random.Random(seed)
    texts = []
    while len(texts) < n:
        words = [rng.choice("abcdefgh") + str(rng.randint(0, 50)) for _ in range(rng.choice([1, 2, 4, 12, 13, 40, 90, 400]))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"new{len(texts)}"
            words += ["more"] * rng.randint(0, 1)
    return texts[:n]


@pytest.mark.parametrize(("percent", "blocks"), [(90, None), (80, 10)])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, percent, blocks):
    if blocks:
        monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", blocks)
    close = " ".join(f"w{i}" for i in range(150))
    texts = [*edited_copies(percent, 250), None, "", " \t\n", "One two", "one  TWO", "long " * 5000]
    texts += [f"{close} end{i}" for i in range(40)]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, keys string, candidates int").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(spark, documents, 3, percent).collect()}
    sets = [shingles(t, 3) for t in texts]
    assert found == {i: (len(s), first) for i, (s, first) in enumerate(zip(sets, classes(sets, percent)))}


def test_rows_without_a_doc_id_or_without_rows(spark):
    schema = "doc_id long, text string"
    assert link_documents(spark, spark.createDataFrame([], schema)).count() == 0
    found = link_documents(spark, spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "d"), (5, "d")], schema)).collect()
    assert sorted((r.n_shingles, r.component_id) for r in found) == [(1, 3)] * 4


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        for size in [*range(2, 60), 300, 2500]:
            a = rng.integers(1, 2**63, size, dtype=np.uint64)
            largest = size * 100 // percent
            for other in {size, largest}:
                common = -(-percent * (size + other) // (100 + percent))
                b = np.r_[a[:common], rng.integers(1, 2**63, other - common, dtype=np.uint64)] if common <= size else a
                if not 100 * common >= percent * (size + other - common) or common == size == other:
                    continue
                keys, counts = part_keys(np.r_[a, b], np.array([size, len(b)]), Threshold(percent))
                assert set(keys[: counts[0]]) & set(keys[counts[0] :]), (percent, size, other)


def test_tree_join_connects_exactly_the_linked_sets():
    rng = np.random.default_rng(2)
    base = [rng.choice(5000, rng.integers(3, 200), replace=False) for _ in range(60)]
    sets = [np.unique(np.r_[b[rng.random(len(b)) > 0.04], rng.integers(0, 5000, 1)]) for b in base for _ in range(5)]
    counts = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    links = SignatureTree(np.concatenate(sets), counts, Threshold(80)).join(label)
    expected = classes([frozenset(s.tolist()) for s in sets], 80)
    assert len(set(zip(label.tolist(), expected))) == len(set(expected)) == len(set(label.tolist()))
    assert len(links) == len(sets) - len(set(expected))
