"""Column expressions for categorical encoding.

Every function here returns a plain Spark ``Column`` built from literals and
null-safe comparisons, so Catalyst keeps it inside whole-stage code
generation and a row's encoding depends only on that row. A category test is
``value <=> key``: exact binary string equality, false for a null value.

*OneHot* is ``array<struct<key:string,value:boolean>>``: one entry per key of
the column's vocabulary, in code order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sporecast.sources.model_store import Vocabulary


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_key(value, key: str) -> Column:
    """True when ``value`` equals ``key`` exactly; false for null."""
    return _col(value).eqNullSafe(F.lit(key))


def onehot(value, keys: Sequence[str]) -> Column:
    """One ``{key, value}`` entry per key, ``value`` true only at the row's own key.

    A null or unlisted value gives all entries false.
    """
    v = _col(value)
    return F.array(
        *[F.struct(F.lit(k).alias("key"), is_key(v, k).alias("value")) for k in keys]
    )


def onehot_strict(value, keys: Sequence[str], column_name: str = "value") -> Column:
    """Like ``onehot`` but raises for a null or unlisted value."""
    v = _col(value)
    return F.when(v.isin(list(keys)), onehot(v, keys)).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid category in {column_name}: "), F.coalesce(v, F.lit("NULL"))))
    )


def dense(value, keys: Sequence[str]) -> Column:
    """Booleans in key order: the OneHot list without its keys."""
    v = _col(value)
    return F.array(*[is_key(v, k) for k in keys])


def indicator(value, keys: Sequence[str], position: int) -> Column:
    """The indicator at one 0-based category position; a bad position is an error."""
    if not 0 <= position < len(keys):
        raise IndexError(f"position {position} is outside 0..{len(keys) - 1}")
    return is_key(value, keys[position])


def code_of(value, keys: Sequence[str]) -> Column:
    """The 0-based code of ``value`` among ``keys``; null when null or unlisted."""
    v = _col(value)
    expr = None
    for code, k in enumerate(keys):
        cond = v == F.lit(k)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(None).cast("int")) if expr is not None else F.lit(None).cast("int")


def is_listed(value, keys: Sequence[str]) -> Column:
    """True when the value is one of the keys (false for null)."""
    return F.coalesce(_col(value).isin(list(keys)), F.lit(False))


def feature_vector(vocab: Vocabulary, columns: dict[str, str] | None = None, dtype: str = "float") -> Column:
    """One 0/1 number per feature, in feature order (column by column, then code)."""
    columns = columns or {}
    return F.array(
        *[
            is_key(columns.get(c, c), k).cast(dtype)
            for c in vocab.columns
            for k in vocab.keys[c]
        ]
    )


def dense_vector(vocab: Vocabulary) -> Column:
    """One boolean per feature, in feature order."""
    return F.array(*[is_key(c, k) for c in vocab.columns for k in vocab.keys[c]])


def active_features(vocab: Vocabulary) -> Column:
    """Ascending feature numbers whose indicator is 1 (at most one per column)."""
    offsets = vocab.offsets
    per_column = [code_of(c, vocab.keys[c]) + F.lit(offsets[c]) for c in vocab.columns]
    return F.filter(F.array(*per_column), lambda x: x.isNotNull())


def invalid_count(vocab: Vocabulary) -> Column:
    """How many of the vocabulary's columns hold a null or unlisted value."""
    terms = [F.when(is_listed(c, vocab.keys[c]), 0).otherwise(1) for c in vocab.columns]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")
