"""Stored models: a vocabulary table, a tree-node table and a parameter row.

A model is small next to the data it scores (a few hundred vocabulary entries
and at most tens of thousands of nodes), so it is read once per job into a
``TreeModel`` on the driver and shipped to executors either inlined in a Spark
expression or as one broadcast value. Spark's own bound on collected bytes,
``spark.driver.maxResultSize``, applies: a larger model fails to load.

Layouts:

* vocabulary: ``column_name, column_pos, key, code, feature``; ``feature`` is
  the column's offset (keys in earlier columns) plus ``code``.
* nodes: ``tree, node, feature, gain, leaf``; node 0 is the root, the false
  child of ``n`` is ``2n+1`` and the true child ``2n+2``; ``feature`` and
  ``gain`` are null on leaves and ``leaf`` is null on splits.
* parameters: one row with the training parameters.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sporecast.session import read_marker, write_marker

#: The file that names the current version of published tables.
CURRENT = "current"

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("column_pos", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
    ]
)

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("leaf", T.DoubleType()),
    ]
)

PARAM_FIELDS = (
    ("objective", T.StringType()),
    ("base_margin", T.DoubleType()),
    ("eta", T.DoubleType()),
    ("max_depth", T.IntegerType()),
    ("rounds", T.IntegerType()),
    ("reg_lambda", T.DoubleType()),
    ("gamma", T.DoubleType()),
    ("min_child_weight", T.DoubleType()),
)


class ModelError(ValueError):
    """Raised when model tables are missing or inconsistent."""


@dataclass(frozen=True)
class Vocabulary:
    """Per-column category keys, in code order, with global feature numbers."""

    columns: tuple[str, ...]
    keys: dict[str, tuple[str, ...]]

    @property
    def offsets(self) -> dict[str, int]:
        out, total = {}, 0
        for c in self.columns:
            out[c] = total
            total += len(self.keys[c])
        return out

    @property
    def width(self) -> int:
        return sum(len(self.keys[c]) for c in self.columns)

    def entries(self) -> list[tuple[str, int, str, int, int]]:
        """Rows ``(column_name, column_pos, key, code, feature)`` in feature order."""
        rows, feature = [], 0
        for pos, c in enumerate(self.columns):
            for code, k in enumerate(self.keys[c]):
                rows.append((c, pos, k, code, feature))
                feature += 1
        return rows

    def feature_of(self) -> list[tuple[str, str]]:
        """``(column_name, key)`` for each feature number."""
        return [(c, k) for c, _, k, _, _ in self.entries()]

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [dict(zip(VOCABULARY_SCHEMA.names, entry)) for entry in self.entries()]
        return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(VOCABULARY_SCHEMA)))

    @staticmethod
    def from_rows(rows, columns=None) -> "Vocabulary":
        """Build from collected vocabulary rows; validates codes and features.

        ``columns`` names all columns in order if some may have no keys.
        """
        by_col: dict[str, list] = {}
        pos_of: dict[str, int] = {}
        for r in rows:
            by_col.setdefault(r["column_name"], []).append((r["code"], r["key"], r["feature"]))
            if pos_of.setdefault(r["column_name"], r["column_pos"]) != r["column_pos"]:
                raise ModelError(f"column {r['column_name']!r} has two positions")
        if columns is not None:
            pos_of |= {c: i for i, c in enumerate(columns) if c not in pos_of}
        columns = tuple(sorted(pos_of, key=lambda c: pos_of[c]))
        if [pos_of[c] for c in columns] != list(range(len(columns))):
            raise ModelError("column positions are not 0, 1, 2, ...")
        keys, offset = {}, 0
        for c in columns:
            entries = sorted(by_col.get(c, []))
            if [e[0] for e in entries] != list(range(len(entries))):
                raise ModelError(f"codes of column {c!r} are not 0, 1, 2, ...")
            if [e[2] for e in entries] != [offset + e[0] for e in entries]:
                raise ModelError(f"features of column {c!r} are not offset plus code")
            keys[c] = tuple(e[1] for e in entries)
            offset += len(entries)
        return Vocabulary(columns, keys)


@dataclass(frozen=True)
class Node:
    """A split on ``feature``, or a leaf if there is none."""

    feature: int | None
    leaf: float | None
    gain: float | None = None

    @property
    def score(self) -> float:
        """What a row that ends here adds to its margin; a leaf without a value adds 0."""
        return float(self.leaf or 0.0)


@dataclass(frozen=True)
class TreeModel:
    """A binary-logistic tree ensemble with its vocabulary and parameters."""

    vocabulary: Vocabulary
    trees: tuple[dict[int, Node], ...]
    params: dict = field(default_factory=dict)
    model_id: int | None = None

    @property
    def base_margin(self) -> float:
        return float(self.params.get("base_margin", 0.0) or 0.0)

    @property
    def node_count(self) -> int:
        return sum(len(t) for t in self.trees)

    def validate(self) -> None:
        """Raise ``ModelError`` unless every tree is a complete binary layout."""
        width = self.vocabulary.width
        for t, nodes in enumerate(self.trees):
            if 0 not in nodes:
                raise ModelError(f"tree {t} has no root node")
            for n, node in nodes.items():
                if node.feature is not None:
                    if not 0 <= node.feature < width:
                        raise ModelError(f"tree {t} node {n} splits on feature {node.feature} outside the vocabulary")
                    if 2 * n + 1 not in nodes or 2 * n + 2 not in nodes:
                        raise ModelError(f"tree {t} node {n} is missing a child")

    def nodes_rows(self) -> list[tuple]:
        return [
            (t, n, node.feature, node.gain, node.leaf)
            for t, nodes in enumerate(self.trees)
            for n, node in sorted(nodes.items())
        ]

    def nodes_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes_rows(), NODE_SCHEMA)

    def params_df(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField(n, t) for n, t in PARAM_FIELDS])
        row = tuple(self.params.get(n) for n, _ in PARAM_FIELDS)
        return spark.createDataFrame([row], schema)


def _collect(df: DataFrame) -> list[dict]:
    """All rows as dicts, moved to the driver as Arrow batches."""
    return df.toArrow().to_pylist()


def load_model(
    vocab_entries: DataFrame,
    tree_nodes: DataFrame,
    model_params: DataFrame,
    model_id: int,
    validate: bool = True,
) -> TreeModel:
    """Load one stored model by id from the three model tables, once."""
    params_rows = model_params.where(F.col("model_id") == model_id).limit(2).collect()
    if not params_rows:
        raise ModelError(f"model {model_id} has no parameter row")
    params = params_rows[0].asDict()
    vocab_rows = _collect(vocab_entries.where(F.col("model_id") == model_id).select(*VOCABULARY_SCHEMA.names))
    if not vocab_rows:
        raise ModelError(f"model {model_id} has no vocabulary")
    node_rows = _collect(tree_nodes.where(F.col("model_id") == model_id).select(*NODE_SCHEMA.names))
    return _assemble(Vocabulary.from_rows(vocab_rows), node_rows, params, model_id, validate)


def _assemble(vocabulary, node_rows, params, model_id, validate) -> TreeModel:
    trees: dict[int, dict[int, Node]] = {}
    for r in node_rows:
        trees.setdefault(r["tree"], {})[r["node"]] = Node(r["feature"], r["leaf"], r["gain"])
    if trees and sorted(trees) != list(range(len(trees))):
        raise ModelError("tree numbers are not 0, 1, 2, ...")
    model = TreeModel(vocabulary, tuple(trees[t] for t in sorted(trees)), params, model_id)
    if validate:
        model.validate()
    return model


def publish_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    """Write the tables to a new version folder and, once all are complete, make it the current one.

    Readers find the current version by one marker file, which is replaced in a single
    step. They see all tables of the old version or all of the new one, and a writer that
    stops halfway changes nothing for them. Older versions stay. Returns the new folder.
    """
    folder, version = folder.rstrip("/"), f"version-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{version}/{name}")
    write_marker(spark, f"{folder}/{CURRENT}", version)
    return f"{folder}/{version}"


def published_folder(spark: SparkSession, folder: str) -> str:
    """The folder that holds the tables of the current version."""
    version = read_marker(spark, f"{folder.rstrip('/')}/{CURRENT}")
    if not version:
        raise ModelError(f"{folder} holds no published model")
    return f"{folder.rstrip('/')}/{version}"


def save_model(spark: SparkSession, model: TreeModel, folder: str) -> str:
    """Publish ``vocabulary``, ``nodes`` and ``parameters`` tables in place of an older model; return their folder."""
    return write_model_tables(folder, model.vocabulary.to_df(spark), model.nodes_df(spark), model.params_df(spark))


def write_model_tables(folder: str, vocabulary: DataFrame, nodes: DataFrame, parameters: DataFrame) -> str:
    """Publish three model tables given as DataFrames; return their folder."""
    tables = {"vocabulary": vocabulary, "nodes": nodes, "parameters": parameters}
    return publish_tables(vocabulary.sparkSession, folder, tables)


def read_model_folder(spark: SparkSession, folder: str, validate: bool = True) -> TreeModel:
    """Read the current version of a model written by ``save_model`` in one fresh read."""
    folder = published_folder(spark, folder)
    vocab_rows = _collect(spark.read.parquet(f"{folder}/vocabulary"))
    node_rows = _collect(spark.read.parquet(f"{folder}/nodes"))
    params_rows = spark.read.parquet(f"{folder}/parameters").limit(2).collect()
    if len(params_rows) != 1:
        raise ModelError(f"{folder} must hold exactly one parameter row")
    return _assemble(
        Vocabulary.from_rows(vocab_rows), node_rows, params_rows[0].asDict(), None, validate
    )


def save_stored_tables(
    spark: SparkSession,
    model: TreeModel,
    model_id: int,
    name: str,
    folder: str,
    positive_class: str = "e",
    label_column: str = "class",
) -> str:
    """Publish the model as ``vocab_entries``, ``tree_nodes`` and ``model_params``; return their folder.

    The tables use the stored-model layout (each row carries ``model_id``), so
    they can be appended to or read alongside the shared model tables.
    """
    mid = F.lit(model_id).cast("long").alias("model_id")
    vocab = model.vocabulary.to_df(spark).select(mid, *VOCABULARY_SCHEMA.names)
    nodes = model.nodes_df(spark).select(mid, *NODE_SCHEMA.names)
    params = model.params_df(spark).select(
        mid,
        F.lit(name).alias("name"),
        *[n for n, _ in PARAM_FIELDS],
        F.lit(positive_class).alias("positive_class"),
        F.lit(label_column).alias("label_column"),
        F.localtimestamp().alias("created_at"),
    )
    tables = {"vocab_entries": vocab, "tree_nodes": nodes, "model_params": params}
    return publish_tables(spark, folder, {f"{table_name}.parquet": df for table_name, df in tables.items()})
