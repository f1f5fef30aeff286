"""The linear model's weights against the conditions that hold at the minimum, with a column of very many keys."""

from __future__ import annotations

import numpy as np
import pytest

from sporecast.operators.logistic import fit_logistic
from sporecast.operators.sparse_matrix import write_sparse_matrix
from sporecast.operators.vocabulary import fit_vocabulary


def test_weights_of_rare_and_frequent_keys_are_at_the_minimum(spark, tmp_path):
    rnd = np.random.default_rng(5)
    who = [None if i % 20 == 0 else f"k{i % 3}" if i % 4 == 0 else f"k{3 + i // 3}" for i in range(3000)]
    rows = [(w, "uvw"[int(c)], float(y)) for w, c, y in zip(who, rnd.integers(0, 3, 3000), rnd.integers(0, 2, 3000))]
    table = spark.createDataFrame(rows, "who string, cap string, label double")
    fit_vocabulary(table, ["who", "cap"]).write.parquet(str(tmp_path / "vocabulary"))
    vocabulary = spark.read.parquet(str(tmp_path / "vocabulary"))
    matrix = write_sparse_matrix(table, vocabulary, ["who", "cap"], ["label"], str(tmp_path / "matrix"))
    size = vocabulary.count()
    weights, intercept = fit_logistic(matrix, np.array([0, size - 3, size]), 1e-4, str(tmp_path / "blocks"))
    weight = {(r.column_name, r.key): r.weight for r in vocabulary.join(weights, "feature").collect()}
    assert len(weight) == size > 1000
    slope = dict.fromkeys(weight, 0.0)
    total = 0.0
    for w, cap, y in rows:
        error = 1 / (1 + np.exp(-(intercept + weight.get(("who", w), 0.0) + weight["cap", cap]))) - y
        total += error
        for feature in (("who", w), ("cap", cap)):
            if feature in slope:
                slope[feature] += error
    assert total == pytest.approx(0, abs=1e-6)
    assert all(s + 2e-4 * len(rows) * weight[f] == pytest.approx(0, abs=1e-6) for f, s in slope.items())
