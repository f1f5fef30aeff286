"""Fault-tolerant micro-batch sinks built on ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure with the same
batch id, so each sink here can take a batch twice:

* ``keyed_latest_sink`` merges a batch into a keyed table with
  ``upsert_latest``; a replayed batch merges to the same result.
* ``keyed_replace_sink`` is for aggregations in ``update`` mode: each batch
  carries the full new value of every key it touches, so its rows replace
  the table's.
* ``batch_folder_sink`` writes each batch to its own ``batch=<id>`` folder in
  overwrite mode, so a replay rewrites the same files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sporecast.operators.upsert import read_current, upsert_latest

def keyed_latest_sink(target: str, key: str | list[str], order_col: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, batch, target, key, order_col)

    return write


def keyed_replace_sink(target: str, key: str | list[str]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, batch, target, key)

    return write


def read_keyed(spark, target: str) -> DataFrame:
    """The current rows of a keyed table."""
    return read_current(spark, target)


def batch_folder_sink(target: str, prepare: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch, batch_id).write.mode("overwrite").parquet(f"{target}/batch={batch_id:012d}")

    return write
