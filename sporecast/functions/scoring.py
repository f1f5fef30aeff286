"""Scoring tree ensembles inside Spark queries.

Two scorers compute the same margin, ``base_margin`` plus the leaf each tree
reaches (start at node 0; at a split go to ``2n+2`` when its feature is 1,
else ``2n+1``), summed tree by tree in tree order:

* ``"batched"``, the default, works for models of any size: numpy looks up the
  categories that splits test and finds the leaves with bit masks over Arrow
  batches, with the model shipped once as a broadcast value.
* ``"inline"`` writes every tree as nested ``CASE WHEN`` over null-safe
  category tests. No Python worker runs and the plan stays one narrow,
  code-generated stage. It suits models of up to a few hundred split nodes.

``margin`` takes the scorer as an argument; ``probability`` applies the
logistic link and returns a float like the stored models' predictions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sporecast.functions.leaf_masks import LeafMasks, active_places, category_lookups, tested_features
from sporecast.functions.onehot import is_key
from sporecast.sources.model_store import TreeModel


def _tree_expression(nodes, indicator: Callable[[int], Column], n: int = 0) -> Column:
    node = nodes[n]
    if node.feature is None:
        return F.lit(node.score)
    return F.when(indicator(node.feature), _tree_expression(nodes, indicator, 2 * n + 2)).otherwise(
        _tree_expression(nodes, indicator, 2 * n + 1)
    )


def raw_indicator(model: TreeModel, columns: dict[str, str] | None = None) -> Callable[[int], Column]:
    """Feature ``f`` is 1 when its column equals its key exactly."""
    columns = columns or {}
    names = model.vocabulary.feature_of()

    def ind(f: int) -> Column:
        c, k = names[f]
        return is_key(columns.get(c, c), k)

    return ind


def expression_margin(model: TreeModel, indicator: Callable[[int], Column] | None = None) -> Column:
    """The margin as one inline Spark expression."""
    indicator = indicator or raw_indicator(model)
    total = F.lit(model.base_margin)
    for nodes in model.trees:
        total = total + _tree_expression(nodes, indicator)
    return total


def shippable(model: TreeModel) -> dict:
    """The trees as flat arrays with one entry per stored node, in the order of ``nodes_rows``, and the category lookups.

    Features are places in ``tested``. A leaf tests one more, which is always 0, and leads to itself.
    """
    tested = tested_features(model)
    place_of = {f: i for i, f in enumerate(tested.tolist())}
    feature, leaf, when_0, when_1, roots, depths = [], [], [], [], [], []
    for nodes in model.trees:
        place = {n: len(feature) + i for i, n in enumerate(sorted(nodes))}
        for n, nd in sorted(nodes.items()):
            split = nd.feature is not None
            feature.append(place_of[nd.feature] if split else len(tested))
            leaf.append(0.0 if split else nd.score)
            when_0.append(place[2 * n + 1] if split else place[n])
            when_1.append(place[2 * n + 2] if split else place[n])
        roots.append(place[0])
        depths.append((max(nodes) + 1).bit_length() - 1)
    return {
        "lookups": category_lookups(model, tested),
        "feature": np.array(feature, dtype=np.int64),
        "leaf": np.array(leaf, dtype=np.float64),
        "when_0": np.array(when_0, dtype=np.int64),
        "when_1": np.array(when_1, dtype=np.int64),
        "trees": list(zip(roots, depths)),
        "tested": tested,
        "base": model.base_margin,
    }


def step(x: np.ndarray, model: dict, node: np.ndarray) -> np.ndarray:
    """Each row's next node; rows at a leaf stay there."""
    return np.where(x[np.arange(len(x)), model["feature"][node]], model["when_1"][node], model["when_0"][node])


def feature_rows(values: pd.DataFrame, model: dict) -> np.ndarray:
    """0/1 rows over the tested features for category columns in the model's order, with the extra column that is all false."""
    x = np.zeros((len(values), len(model["tested"]) + 1), dtype=bool)
    active = active_places(values, model["lookups"])
    row, column = np.nonzero(active >= 0)
    x[row, active[row, column]] = True
    return x


def active_scorer(spark: SparkSession, model: TreeModel):
    """A function from a column of active feature lists to the margin."""
    shipped = spark.sparkContext.broadcast(LeafMasks(model))

    @F.pandas_udf("double")
    def tree_margin(active: pd.Series) -> pd.Series:
        row = np.repeat(np.arange(len(active)), active.map(len))
        features = np.concatenate([np.zeros(0, np.int64), *active.to_numpy()]).astype(np.int64)
        return pd.Series(shipped.value.margins(shipped.value.places(row, features, len(active))))

    return tree_margin


def vector_scorer(spark: SparkSession, model: TreeModel):
    """A function from a 0/1 vector column to its margin, for models of any size."""
    shipped = spark.sparkContext.broadcast(LeafMasks(model))

    @F.pandas_udf("double")
    def tree_margin(vectors: pd.Series) -> pd.Series:
        features = [np.flatnonzero(v == 1) for v in vectors]
        row = np.repeat(np.arange(len(vectors)), [len(f) for f in features])
        active = np.concatenate([np.zeros(0, np.int64), *features])
        return pd.Series(shipped.value.margins(shipped.value.places(row, active, len(vectors))))

    return tree_margin


def batched_margin(spark: SparkSession, model: TreeModel, columns: dict[str, str] | None = None) -> Column:
    """The margin of raw category columns from the numpy scorer, for models and vocabularies of any size."""
    columns = columns or {}
    shipped = spark.sparkContext.broadcast(LeafMasks(model))

    @F.pandas_udf("double")
    def tree_margin(values: pd.DataFrame) -> pd.Series:
        return pd.Series(shipped.value.margins(active_places(values, shipped.value.lookups)))

    names = model.vocabulary.columns
    return tree_margin(F.struct(*[F.col(columns.get(c, c)).alias(f"c{j}") for j, c in enumerate(names)]))


def margin(
    spark: SparkSession, model: TreeModel, columns: dict[str, str] | None = None, scorer: str = "batched"
) -> Column:
    """The model's margin over raw category columns, by the named scorer."""
    if scorer == "batched":
        return batched_margin(spark, model, columns)
    if scorer == "inline":
        return expression_margin(model, raw_indicator(model, columns))
    raise ValueError(f"unknown scorer {scorer!r}: use 'batched' or 'inline'")


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def probability(m: Column) -> Column:
    """Positive-class probability as a float."""
    return sigmoid(m).cast("float")
