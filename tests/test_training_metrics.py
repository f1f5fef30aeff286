"""Distributed boosting and evaluation metrics checked against plain-Python versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from brute import pairwise_auc
from sporecast.operators import  metrics
from sporecast.sources.model_store import Vocabulary, read_model_folder, save_model

COLUMNS = ("shape", "tone", "smell")
KEYS = {"shape": ("bell", "flat", "knob"), "tone": ("brown", "red"), "smell": ("none", "foul", "sweet", "musty")}


def _rows(n: int = 400, seed: int = 7):
    """Labelled rows whose label leans on two of the columns; some values are null or unlisted."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        shape = rnd.choice(KEYS["shape"] + (None,))
        tone = rnd.choice(KEYS["tone"])
        smell = rnd.choice(KEYS["smell"] + ("odd",))
        p = 0.85 if smell in ("none", "sweet") else 0.2
        if shape == "knob":
            p = 1 - p
        out.append((i, shape, tone, smell, 1.0 if rnd.random() < p else 0.0))
    return out


def _sigmoid(x):
    return 1.0 / (1.0 + math.exp(-x))


@pytest.fixture(scope="module")
def training(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, shape string, tone string, smell string, label double")
    return rows, df, Vocabulary(COLUMNS, KEYS)


def _scored(spark):
    """Scores with ties across labels, for two groups."""
    rnd = random.Random(3)
    rows = []
    for model_id in (1, 2):
        for _ in range(300):
            y = rnd.random() < 0.4
            margin = round(rnd.gauss(0.8 if y else -0.3, 1.0), 1)
            rows.append((model_id, margin, 1.0 if y else 0.0))
    return rows, spark.createDataFrame(rows, "model_id int, margin double, label double")


def test_exact_auc_counts_pairs(spark):
    rows, df = _scored(spark)
    got = {r["model_id"]: r for r in metrics.exact_auc(df).collect()}
    for model_id in (1, 2):
        pairs = [(m, int(y)) for g, m, y in rows if g == model_id]
        assert math.isclose(got[model_id]["auc"], pairwise_auc(pairs), rel_tol=1e-12)
        approx = metrics.binned_auc(df.where(f"model_id = {model_id}")).collect()[0]["auc_approx"]
        assert abs(approx - pairwise_auc(pairs)) < 1e-3


def test_logloss_and_confusion(spark):
    rows, df = _scored(spark)
    loss = {r["model_id"]: r for r in metrics.logloss_table(df).collect()}
    scored = df.selectExpr("model_id", "label", "CAST(1 / (1 + exp(-margin)) AS FLOAT) AS prediction")
    confusion = {(r["model_id"], r["threshold"]): r for r in metrics.confusion_table(scored).collect()}
    for model_id in (1, 2):
        mine = [(m, y) for g, m, y in rows if g == model_id]
        p = [_sigmoid(m) for m, _ in mine]
        want = -sum(y * math.log(q) + (1 - y) * math.log(1 - q) for q, (_, y) in zip(p, mine)) / len(mine)
        assert math.isclose(loss[model_id]["logloss"], want, rel_tol=1e-9)
        for t in metrics.THRESHOLDS:
            c = confusion[(model_id, t)]
            hits = [(q >= t, y == 1) for q, (_, y) in zip([float(_f32(x)) for x in p], mine)]
            assert c["tp"] == sum(1 for h, y in hits if h and y)
            assert c["fp"] == sum(1 for h, y in hits if h and not y)
            assert c["tn"] == sum(1 for h, y in hits if not h and not y)
            assert c["fn"] == sum(1 for h, y in hits if not h and y)


def _f32(x: float) -> float:
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]
