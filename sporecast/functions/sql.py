"""``onehot`` and ``predict`` as SQL functions.

SQL passes a function the value of a column but not its name, so a table is
first registered with ``category_view``: there, every category column carries
its OneHot list beside its value (``habitat.value`` is the raw text).

* ``onehot(habitat)`` returns the column's OneHot list
  (``array<struct<key:string,value:boolean>>``); a null or unlisted value gives
  all entries false. ``onehot_strict(habitat)`` raises for such values.
* ``predict(c1, ..., cN)`` takes one OneHot list per model column, in model
  order, and returns the positive-class probability as a float. Arity comes
  from the model; lists whose keys or key order differ from the model's
  vocabulary, or null lists, raise an error.

The functions have SQL bodies, which the analyzer inlines. With the ``"inline"``
scorer a query that uses them runs entirely in generated code; the default,
``"batched"``, scores in numpy and takes models of any size.

Two more functions work on any table as it stands:

* ``onehot_text(class, keys)`` encodes a text column by an array of keys, such as
  ``(SELECT array_sort(collect_set(class)) FROM specimens)``.
* ``score_table(TABLE(specimens), 'specimen_id', ...)`` returns the named columns and
  ``prediction``. It finds the model's columns by name, and Spark reads no others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, SelectedColumn

from sporecast.functions.leaf_masks import LeafMasks, active_places
from sporecast.functions.onehot import onehot
from sporecast.functions.scoring import vector_scorer
from sporecast.sources.model_store import TreeModel, Vocabulary

ONEHOT_TYPE = "ARRAY<STRUCT<key: STRING, value: BOOLEAN>>"
CATEGORY_TYPE = f"STRUCT<value: STRING, onehot: {ONEHOT_TYPE}>"
# The same as category views hold them. Functions that take these types need no casts, which
# would keep Spark from reducing the lists to the category tests that a query uses.
VIEW_ONEHOT_TYPE = "ARRAY<STRUCT<key: STRING NOT NULL, value: BOOLEAN NOT NULL>>"
VIEW_CATEGORY_TYPE = f"STRUCT<value: STRING, onehot: {VIEW_ONEHOT_TYPE} NOT NULL>"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` byte for byte.

    Dollar signs are written as escapes, which keeps Spark from substituting ``${...}``.
    """
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024") + "'"


def sql_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def category_view(df: DataFrame, vocab: Vocabulary, name: str) -> None:
    """Register ``df`` as a view whose category columns carry their OneHot lists."""
    lists = {
        c: F.struct(F.col(c).alias("value"), onehot(c, vocab.keys[c]).cast(VIEW_ONEHOT_TYPE).alias("onehot"))
        for c in vocab.columns
        if c in df.columns
    }
    df.withColumns(lists).createOrReplaceTempView(name)


def register_onehot(spark: SparkSession, views_only: bool = False) -> None:
    """Register ``onehot`` and ``onehot_strict`` for the columns of category views.

    With ``views_only``, ``onehot`` does not take such columns once they have been stored in a table.
    """
    category, returned = (VIEW_CATEGORY_TYPE, VIEW_ONEHOT_TYPE) if views_only else (CATEGORY_TYPE, ONEHOT_TYPE)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION onehot(category {category})
        RETURNS {returned}
        RETURN category.onehot"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION onehot_strict(category {CATEGORY_TYPE})
        RETURNS {ONEHOT_TYPE}
        RETURN CASE WHEN array_contains(category.onehot.value, true) THEN category.onehot
                    ELSE raise_error(concat('invalid category: ', coalesce(category.value, 'NULL'))) END"""
    )


def _keys_array(keys) -> str:
    return "array(" + ", ".join(sql_string(k) for k in keys) + ")" if keys else "CAST(array() AS ARRAY<STRING>)"


def _tree_sql(nodes, arg_of, n: int = 0) -> str:
    node = nodes[n]
    if node.feature is None:
        return f"CAST({node.score!r} AS DOUBLE)"
    return (
        f"CASE WHEN {arg_of(node.feature)} THEN {_tree_sql(nodes, arg_of, 2 * n + 2)} "
        f"ELSE {_tree_sql(nodes, arg_of, 2 * n + 1)} END"
    )


def register_model_functions(
    spark: SparkSession, model: TreeModel, name: str = "predict", scorer: str = "batched", views_only: bool = False
) -> None:
    """Register ``onehot``, ``onehot_strict`` and, under ``name``, the scoring function of one loaded model.

    With ``views_only`` they take columns of category views and no lists stored in tables. Spark
    then builds no lists: it tests the categories themselves and reads only the columns that the trees test.
    """
    register_onehot(spark, views_only)
    vocab = model.vocabulary
    params = [sql_identifier(f"a{i}") for i in range(len(vocab.columns))]
    if scorer == "inline":
        features = vocab.entries()

        def arg_of(f: int) -> str:
            _, pos, _, code, _ = features[f]
            return f"{params[pos]}[{code}].value"

        margin = " + ".join([f"CAST({model.base_margin!r} AS DOUBLE)"] + [_tree_sql(t, arg_of) for t in model.trees])
    elif scorer == "batched":
        spark.udf.register(f"{name}_margin", vector_scorer(spark, model))
        margin = f"{sql_identifier(f'{name}_margin')}(concat({', '.join(f'{p}.value' for p in params)}))"
    else:
        raise ValueError(f"unknown scorer {scorer!r}: use 'batched' or 'inline'")
    checks = " AND ".join(
        f"coalesce({p}.key = {_keys_array(vocab.keys[c])}, false)" for p, c in zip(params, vocab.columns)
    )
    signature = ", ".join(f"{p} {VIEW_ONEHOT_TYPE if views_only else ONEHOT_TYPE}" for p in params)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {sql_identifier(name)}({signature})
        RETURNS FLOAT
        RETURN CASE WHEN {checks}
                    THEN CAST(1.0D / (1.0D + exp(-({margin}))) AS FLOAT)
                    ELSE raise_error('predict: arguments do not match the model vocabulary') END"""
    )


def register_onehot_text(spark: SparkSession) -> None:
    """Register ``onehot_text(value, keys)`` for plain text columns; a null or unlisted value gives all entries false."""
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION onehot_text(value STRING, keys ARRAY<STRING>)
        RETURNS {ONEHOT_TYPE}
        RETURN transform(keys, k -> named_struct('key', k, 'value', k <=> value))"""
    )


def register_table_scorer(spark: SparkSession, model: TreeModel, name: str = "score_table", batch_rows: int = 4096) -> None:
    """Register the table function that scores a table by column names, with ``onehot_text``.

    The names of columns to return follow the table as texts. Spark evaluates the
    selection that ``analyze`` asks for, so a missing column is an error before any
    row is read. Rows are scored in numpy, ``batch_rows`` at a time.
    """
    register_onehot_text(spark)
    masks, columns = LeafMasks(model), model.vocabulary.columns

    class ScoreTable:
        def __init__(self):
            self.rows = []

        @staticmethod
        def analyze(table: AnalyzeArgument, *kept: AnalyzeArgument) -> AnalyzeResult:
            fields = {f.name.lower(): f for f in table.dataType.fields}
            names = [k.value for k in kept]
            missing = [c for c in (*names, *columns) if c.lower() not in fields]
            if missing:
                raise ValueError(f"{name}: the table has no column {', '.join(missing)}")
            chosen = [SelectedColumn(sql_identifier(n), f"kept{i}") for i, n in enumerate(names)]
            chosen += [SelectedColumn(f"CAST({sql_identifier(c)} AS STRING)", f"category{i}") for i, c in enumerate(columns)]
            returned = [T.StructField(n, fields[n.lower()].dataType) for n in names]
            return AnalyzeResult(T.StructType([*returned, T.StructField("prediction", T.FloatType())]), select=chosen)

        def eval(self, row, *kept):
            self.rows.append(tuple(row))
            if len(self.rows) == batch_rows:
                yield from self.terminate()

        def terminate(self):
            rows, self.rows = self.rows, []
            if rows:
                values = pd.DataFrame([r[len(r) - len(columns) :] for r in rows])
                scores = 1.0 / (1.0 + np.exp(-masks.margins(active_places(values, masks.lookups))))
                for r, score in zip(rows, scores.astype(np.float32).tolist()):
                    yield (*r[: len(r) - len(columns)], score)

    spark.udtf.register(name, F.udtf(ScoreTable))
