"""Landed CSV files: record framing, numbering and loads against a plain
Python reading of the same bytes."""

import calendar
import codecs
import csv
import datetime as dt
import gzip
import io
import os
import tempfile

import duckdb
import pytest


codecs.register_error("each_byte", lambda e: ("\ufffd", e.start + 1))


def py_records(raw: bytes, path: str):
    """Plain reading: decompress by name, replace bad bytes, csv module."""
    if path.endswith(".gz"):
        raw = gzip.decompress(raw)
    text = raw.decode("utf-8", errors="each_byte")
    return list(csv.reader(io.StringIO(text, newline="")))


def write_stage(files, root=None):
    root = root or tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    for path, mtime, content in files:
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(content)
        t = calendar.timegm(mtime.utctimetuple())
        os.utime(target, (t, t))
    return root


T0 = dt.datetime(2023, 5, 1, 12, 0, 0)

# Small files made up for the tests, covering the odd cases of landed CSV.
ODD_FILES = [
    ("emp/a.csv", T0, b'id,NAME,dept\n1,"Smith, J",ops\n2,"He said ""hi""",\n3,"two\nlines",fin\n'),
    ("emp/b.csv", T0, b'Dept,ID\r\nops,4\r\n"x\r\ny",5\r\n'),
    ("emp/c.csv.gz", T0, gzip.compress(b'name,id\nbad\xff\xfebyte,6\nnull,7\n,8\nshort\n9,x,extra\n')),
    ("emp/d.csv", T0, b'id,name\n'),
    ("emp/e.csv", T0, b''),
    ("other/f.csv", T0, b'id\n10\n'),
]

# Made-up records with quotes and bytes where they don't belong.
ROUGH_FILES = [
    ("a.csv", T0, b'id,note\n1,5" pipe\n2,6" and 7" pipes\n3,"closed" then "more"\n4,"a,b" tail,"c\nd",x"y\n5,""\n'),
    ("b.csv", T0, b'id,note\n1,"' + b'""' * 20_000 + b'"\n2,"' + b'x""\n,' * 3_000 + b'"\n3,end\n'),
    ("c.csv", T0, b'id,note\n1,cut \xe2\x82 short\n2,\xf0\x9f\x98\xed\xa0\x80\xc0\xaf\n3,\xe2\x82\xac \xf0\x9f\x98\x80\n4,\xef\xbf\xbd\xff\n'),
    ("d.csv", T0, b'id,note\r\n1,"two\r\n\r\nlines"\r\n2,"""quoted"""\r\n3,"never closed\r\n4,x\r\n'),
]


@pytest.fixture(scope="module")
def odd_stage():
    return write_stage(ODD_FILES)


@pytest.fixture(scope="module")
def real_stage(sf):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT path, modification_time, content FROM '{sf}/landed_files.parquet'"
    ).fetchall()
    return write_stage([(p, m, bytes(c)) for p, m, c in rows]), rows


def expected_records(files):
    out = {}
    for path, _, content in files:
        for i, rec in enumerate(py_records(content, path)):
            out[(path, i)] = rec
    return out


def _got_records(spark, stage):
    from tideline.sources import csv as csv_src

    recs = csv_src.records(spark, stage).select("path", "record_no", "fields").collect()
    return {(r["path"], r["record_no"]): list(r["fields"]) for r in recs}


def test_odd_records_match_python_csv(spark, odd_stage):
    assert _got_records(spark, odd_stage) == expected_records(ODD_FILES)


def test_real_records_match_python_csv(spark, real_stage):
    stage, rows = real_stage
    assert _got_records(spark, stage) == expected_records(rows)


def test_records_exact_when_files_split(spark, real_stage):
    stage, rows = real_stage
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = _got_records(spark, stage)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected_records(rows)


@pytest.mark.parametrize("block", [2_000, 1 << 27])
def test_rough_records_match_python_csv(spark, block):
    stage = write_stage(ROUGH_FILES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        got = _got_records(spark, stage)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = expected_records(ROUGH_FILES)
    # Only the last line end of a file may differ in a field that never closes.
    assert {k: [f.rstrip("\r\n") for f in v] for k, v in got.items()} == {k: [f.rstrip("\r\n") for f in v] for k, v in want.items()}


def test_other_delimiter_and_plain_quotes(spark):
    stage = write_stage([("a.txt", T0, b'id|note\n1|"a|b"\n2|x, y\n'), ("b.log", T0, b"skipped\n")])
    from tideline.sources import csv as csv_src

    def fields(**options):
        recs = csv_src.records(spark, stage, delimiter="|", glob="*.txt", **options)
        return [r.fields for r in recs.orderBy("record_no").collect()]

    assert fields() == [["id", "note"], ["1", "a|b"], ["2", "x, y"]]
    assert fields(quoted=False) == [["id", "note"], ["1", '"a', 'b"'], ["2", "x, y"]]
