"""Categorical encoding and boosted-tree scoring as Spark DataFrame and SQL jobs.

The package fits category vocabularies over whole tables, one-hot and
dictionary-encodes columns, trains binary boosted-tree classifiers as
distributed aggregations, stores models as three Parquet tables and scores
rows with plain Spark expressions (or an Arrow-batched scorer for models too
large for code generation).
"""

from sporecast.columns import CAP_COLUMNS, FEATURE_COLUMNS

__all__ = ["CAP_COLUMNS", "FEATURE_COLUMNS"]
