"""The feature matrix as sparse vectors for MLlib.

A row holds only the numbers of its active features, at most one per column, so a
column with millions of keys makes rows no wider. Keys are looked up by joins with the
vocabulary table, which stays on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_sparse_matrix(rows: DataFrame, vocabulary: DataFrame, columns: Sequence[str], keep: Sequence[str], path: str) -> DataFrame:
    """Write the columns ``keep`` with ``features``, a sparse 0/1 vector, and return the table read back.

    ``columns`` are the vocabulary's columns in its order. Null and unlisted values have
    no active feature. The vectors are written in the layout in which Spark stores them.
    """
    found = [f"_feature{pos}" for pos in range(len(columns))]
    matrix = rows.select(*keep, *[F.col(c).alias(f"_value{pos}") for pos, c in enumerate(columns)])
    for pos, (c, feature) in enumerate(zip(columns, found)):
        keys = vocabulary.where(F.col("column_name") == c).select(F.col("key").alias("_key"), F.col("feature").alias(feature))
        matrix = matrix.join(keys, F.col(f"_value{pos}") == F.col("_key"), "left").drop("_key", f"_value{pos}")
    indices = F.array_compact(F.array(*found))
    vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(vocabulary.count()).cast("int").alias("size"),
        indices.alias("indices"),
        F.array_repeat(F.lit(1.0), F.size(indices)).alias("values"),
    )
    matrix.select(*keep, vector.alias("features")).write.parquet(path)
    schema = T.StructType([*(rows.schema[c] for c in keep), T.StructField("features", VectorUDT())])
    return rows.sparkSession.read.schema(schema).parquet(path)
