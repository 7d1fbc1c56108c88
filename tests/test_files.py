"""Reading raw feed files and listing their digests. All contents are made up for the tests."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from barsentry.plans.commits import files_mark
from barsentry.sources import files

SCHEMA = StructType([
    StructField("symbol", StringType()), StructField("open", DoubleType()), StructField("close", DoubleType()),
    StructField("src_file", StringType()), StructField("line_no", LongType()),
])


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)


def test_each_file_orders_its_own_columns(spark, scratch_dir):
    _write(scratch_dir, "a.csv", 'symbol,open,close\n"A,1",1.5,2.5\nB,3,4\n')
    _write(scratch_dir, "b.csv", "close,extra,symbol,open\n6,x,C,5\n")
    got = files.read_csv_feed(spark, scratch_dir, SCHEMA, src_parts=1)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A,1", 1.5, 2.5, "a.csv", 2), ("B", 3.0, 4.0, "a.csv", 3), ("C", 5.0, 6.0, "b.csv", 2),
    ]


def test_a_missing_column_is_an_error(spark, scratch_dir):
    _write(scratch_dir, "a.csv", "symbol,open\nA,1\n")
    with pytest.raises(Exception, match="no such column"):
        files.read_csv_feed(spark, scratch_dir, SCHEMA).collect()


def test_large_files_are_read_in_pieces(spark, scratch_dir):
    contents = {"small.bin": "abc", "large.bin": "0123456789" * 500}
    for name, text in contents.items():
        _write(scratch_dir, name, text)
    got = {r["file"]: r["sha256"] for r in files.file_manifest(spark, scratch_dir, whole_file_bytes=100).collect()}
    assert got == {name: hashlib.sha256(text.encode()).hexdigest() for name, text in contents.items()}


def test_state_follows_changes(spark, scratch_dir):
    _write(scratch_dir, "a.csv", "x")
    before = files_mark(spark, [scratch_dir])
    assert before == files_mark(spark, [scratch_dir])
    _write(scratch_dir, "b.csv", "y")
    assert files_mark(spark, [scratch_dir]) != before
