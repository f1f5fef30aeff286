"""Reading CSV files whose quoted fields run over several lines, each file in many pieces at once.

Whether a line break ends a record depends on all quotes before it in the file:
it does if their number is even. Large files are read in pieces, whose lines are
kept together as stretches of text with their numbers of quotes. The counts of the
earlier stretches tell how a stretch begins, so it is cut into records where it lies.
Only records that run over the end of a stretch are put together afterwards.

* Doubled quotes and both line breaks and blank lines inside quotes belong to the
  value; a backslash is an ordinary character.
* An empty field, quoted or not, is null. Blank lines between records are skipped.
* A byte-order mark before the header, and a carriage return that ends a record, are removed.
* A field that a record lacks is null, as is one that its file's header does not name.
* A quote that is never closed reaches to the end of its file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.sources.upload_csv import named_values, split_fields, unquote, with_places

# A stretch ends with the line that brings it to so many bytes.
STRETCH_BYTES = 1 << 18
BATCH_ROWS = 10000


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``file, piece, place, quotes, text`` from the lines of pieces, in order; every line ends with a line feed."""

    def joined() -> pa.RecordBatch:
        text = b"".join(held)
        return pa.RecordBatch.from_pylist([{"file": at[0], "piece": at[1], "place": place, "quotes": text.count(b'"'), "text": text}])

    held, size, at, place = [], 0, None, 0
    for batch in batches:
        pieces, files, lines = (batch.column(name) for name in ("piece", "file", "line"))
        if not len(lines):
            continue
        new = pc.or_(pc.not_equal(pieces[1:], pieces[:-1]), pc.not_equal(files[1:], files[:-1]))
        ends = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + len(lines) + 1]
        grown = np.flatnonzero(np.diff((ends[:-1] - ends[0]) // STRETCH_BYTES)) + 1
        cuts = np.unique(np.r_[0, np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1, grown, len(lines)]).tolist()
        for begin, end in zip(cuts, cuts[1:]):
            found = (files[begin].as_py(), pieces[begin].as_py())
            if held and (found != at or size >= STRETCH_BYTES):
                yield joined()
                held, size, place = [], 0, place + 1
            if found != at:
                at, place = found, 0
            group = pa.ListArray.from_arrays(pa.array([0, end - begin], pa.int32()), lines.slice(begin, end - begin))
            held.append(pc.binary_join(group, b"\n")[0].as_py() + b"\n")
            size += len(held[-1])
    if held:
        yield joined()


def _texts(stretches: DataFrame, divided: bool) -> DataFrame:
    """The whole records of stretches, or else the parts of divided ones: ``file, piece, place, number, continues, first, text``.

    Stretches are cut at the line feeds outside quotes. ``continues`` marks a part whose
    record began in an earlier stretch, and ``first`` the beginning of a file.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            data, opened = np.frombuffer(stretch["text"], np.uint8), stretch["before"] % 2 == 1
            feeds = np.flatnonzero(data == 10)
            quotes = stretch["before"] + np.searchsorted(np.flatnonzero(data == 34), feeds)
            ends = feeds[quotes % 2 == 0] + 1
            cuts = np.unique(np.r_[0, ends, len(data)])
            number = np.arange(len(cuts) - 1)
            part = (number == len(ends)) | ((number == 0) & opened)
            first = (number == 0) & (stretch["piece"] == 0) & (stretch["place"] == 0)
            text = pa.Array.from_buffers(pa.binary(), len(number), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(stretch["text"])])
            same = [pa.repeat(stretch[name], len(number)) for name in names[:3]]
            table = pa.table([*same, pa.array(number), pa.array((number == 0) & opened), pa.array(first), text], names=names)
            yield from table.filter(pa.array(part == divided)).to_batches(max_chunksize=BATCH_ROWS)

    names = ["file", "piece", "place", "number", "continues", "first", "text"]
    schema = "file string, piece long, place long, number long, continues boolean, first boolean, text binary"
    return stretches.mapInArrow(cut, schema).withColumn("text", F.col("text").cast("string"))


def _mended(stretches: DataFrame) -> DataFrame:
    """``file, first, text`` of the records that run over the end of a stretch."""
    order = ["piece", "place", "number"]
    so_far = Window.partitionBy("file").orderBy(*order)
    parts = _texts(stretches, divided=True).withColumn("record", F.sum((~F.col("continues")).cast("long")).over(so_far))
    in_order = F.array_sort(F.collect_list(F.struct(*order, "text")))
    text = F.array_join(F.transform(in_order, lambda part: part["text"]), "")
    return parts.groupBy("file", "record").agg(F.max("first").alias("first"), text.alias("text")).drop("record")


def _fields(records: DataFrame) -> DataFrame:
    """``file, first, fields`` of all records but blank ones; a file's first record stays."""
    text = F.regexp_replace("text", "\r?\n\\z", "")
    text = F.when(F.col("first"), F.regexp_replace(text, "\\A\ufeff", "")).otherwise(text)
    whole = records.select("file", "first", text.alias("text")).where("first or text <> ''")
    return whole.select("file", "first", F.transform(split_fields(F.col("text")), unquote).alias("fields"))


def read_multiline_csv(spark: SparkSession, path: str, columns: Sequence[str], staged: str) -> DataFrame:
    """The named columns of all records of the CSV files under ``path``, as text.

    The stretches are first written to the new folder ``staged``, so that they are
    the same whenever an executor is lost and its work is done again.
    """
    spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.col("value").cast("binary").alias("line"),
    ).mapInArrow(_stretches, "file string, piece long, place long, quotes long, text binary").write.parquet(staged)
    stretches = spark.read.parquet(staged)
    earlier = Window.partitionBy("file").orderBy("piece", "place").rowsBetween(Window.unboundedPreceding, -1)
    begins = stretches.select("file", "piece", "place", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"))
    stretches = stretches.join(F.broadcast(begins), ["file", "piece", "place"])

    kept, mended = ["file", "first", "text"], _mended(stretches)
    starts = _texts(stretches.where("piece = 0 and place = 0"), divided=False).select(*kept).union(mended)
    headers = _fields(starts.where("first")).select("file", F.col("fields").alias("header"))
    data = _fields(_texts(stretches, divided=False).select(*kept).union(mended)).where("not first")
    found = with_places(data.join(F.broadcast(headers), "file"), columns)
    return found.select(*[value.alias(name) for name, value in named_values(columns).items()])
