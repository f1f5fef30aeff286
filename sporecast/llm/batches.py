"""Arrow batches of bounded text size, and small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporecast.llm.words import row_slices, text_buffers

BATCH_BYTES = 4 << 20


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about four megabytes of ``column`` (or one longer text)."""
    for batch in batches:
        at, _ = text_buffers(batch.column(batch.schema.get_field_index(column)))
        for first, last in row_slices(at, BATCH_BYTES):
            yield batch.slice(first, last - first)


def append_columns(
    df: DataFrame,
    column: str,
    added: T.StructType,
    make: Callable[..., dict[str, pa.Array]],
    keep_text: bool = True,
    beside: tuple[str, ...] = (),
) -> DataFrame:
    """Add the columns that ``make`` derives from each text of ``column`` and the values ``beside`` it.

    Rows stay in their partition. An existing column that has the name of an
    added one (in any case) is replaced; the text itself goes if ``keep_text``
    is false.
    """
    text = next(i for i, f in enumerate(df.schema) if f.name.lower() == column.lower())
    others = [next(i for i, f in enumerate(df.schema) if f.name.lower() == name.lower()) for name in beside]
    taken = {f.name.lower() for f in added}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken and (keep_text or i != text)]
    plain = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    inner = T.StructType(
        [T.StructField(f"_{i}", df.schema[i].dataType) for i in kept]
        + [T.StructField(f"_new{i}", f.dataType) for i, f in enumerate(added)]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, f"_{text}"):
            new = make(batch.column(text), *(batch.column(i) for i in others))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), *(new[f.name] for f in added)], names=inner.names
            )

    return plain.mapInArrow(run, inner).toDF(*[df.columns[i] for i in kept], *added.names)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a stable way to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list array whose rows take ``counts`` consecutive ``values`` each."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
