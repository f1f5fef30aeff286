"""CSV records over several lines, compared with Python's csv module; all texts are made up for the test."""

from __future__ import annotations

import csv
import random

import pyarrow as pa
import pytest

from sporecast.sources import multiline_csv
from sporecast.sources.multiline_csv import read_multiline_csv

NAMES = ["id", "note", "place"]
NOTES = ["", "plain", 'says "old"', "two\nlines", "\n\nblank\n\n", "a,b\r\nc", " outer ", "back\\slash", '"', '""\n"', "é\n" * 40, "\ufeff"]


@pytest.fixture
def small_pieces(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    yield lambda size: [spark.conf.set(name, value) for name, value in zip(names, (size, 1))]
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(path, names, rows, end):
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator=end)
        writer.writerow(names)
        writer.writerows(rows)


@pytest.mark.parametrize("size", [300, 10**6])
def test_records_equal_the_csv_module_however_files_are_cut(spark, tmp_path, small_pieces, size):
    rnd = random.Random(4)
    rows = [[str(i), rnd.choice(NOTES), rnd.choice(NOTES)] for i in range(60)]
    (tmp_path / "in").mkdir()
    _write(tmp_path / "in" / "a.csv", NAMES, rows[:40], "\n")
    _write(tmp_path / "in" / "b.csv", NAMES[::-1], [r[::-1] for r in rows[40:]], "\r\n")
    (tmp_path / "in" / "empty.csv").write_text("")
    small_pieces(size)
    found = read_multiline_csv(spark, str(tmp_path / "in"), [*NAMES, "absent"], str(tmp_path / "lines")).collect()
    want = [tuple(value or None for value in row) + (None,) for row in rows]
    assert sorted(map(tuple, found), key=lambda r: int(r[0])) == want


def test_lines_are_kept_together_in_stretches(spark, tmp_path, small_pieces):
    rnd = random.Random(5)
    rows = [[str(i), rnd.choice(NOTES), "x\n" * rnd.choice([0, 1, 90])] for i in range(80)]
    (tmp_path / "in").mkdir()
    _write(tmp_path / "in" / "a.csv", NAMES, rows, "\n")
    small_pieces(900)
    found = read_multiline_csv(spark, str(tmp_path / "in"), NAMES, str(tmp_path / "lines"))
    assert sorted(map(tuple, found.collect()), key=lambda r: int(r[0])) == [tuple(value or None for value in row) for row in rows]
    stretches = spark.read.parquet(str(tmp_path / "lines"))
    assert 1 < stretches.count() < (tmp_path / "in" / "a.csv").read_text().count("\n") / 5


def test_stretches_end_at_lines_and_lose_nothing(monkeypatch):
    monkeypatch.setattr(multiline_csv, "STRETCH_BYTES", 100)
    lines = [b'a "b"' * (i % 7) for i in range(300)]
    batch = pa.table({"file": ["f"] * 300, "piece": [0] * 200 + [900] * 100, "line": pa.array(lines, pa.binary())})
    found = [row for part in multiline_csv._stretches(iter(batch.to_batches(max_chunksize=64))) for row in part.to_pylist()]
    assert b"".join(row["text"] for row in found) == b"".join(line + b"\n" for line in lines)
    assert [row["place"] for row in found if row["piece"] == 900] == list(range(sum(row["piece"] == 900 for row in found)))
    assert all(row["quotes"] == row["text"].count(b'"') and len(row["text"]) < 300 for row in found)
