"""Jobs whose results are approximate or not stated in SQL, checked against a
brute-force reading of the same tables."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tideline import workspace
from tideline.functions import parse
from tideline.operators import ledger
from tideline.plans import sales
from tideline.sources import json_docs


def test_approx_quantiles_within_rank_tolerance(spark, sf):
    got = {r.country: (r.p50, r.p90, r.p99) for r in sales.approx_order_amount_quantiles(spark, sf).collect()}
    rows = duck(sf).sql(
        "WITH " + sales.SALES_CTE + " SELECT country, us_total_order_amount::DOUBLE FROM final_tbl"
        " WHERE us_total_order_amount IS NOT NULL").fetchall()
    by = {}
    for c, v in rows:
        by.setdefault(c, []).append(v)
    assert set(got) == set(by)
    for c, values in by.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.9, 0.99), got[c]):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_json_scans_match_python(spark, sf):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, doc_index, doc FROM '{sf}/us_order_docs.parquet'").fetchall()

    def obj(text):
        try:
            v = json.loads(text)
        except ValueError:
            return None
        return v if isinstance(v, dict) else None

    exp = {(f, i + 1): obj(d) for f, i, d in rows if obj(d) is not None}
    got = {(r.file_name, r.element_no): json.loads(r.doc.toJson()) for r in sales.json_array_scan(spark, sf).collect()}
    assert got == exp
    files = {}
    for f, i, d in rows:
        files.setdefault(f, []).append((i, d))
    whole = {f: [json.loads(d) for _, d in sorted(v)] for f, v in files.items() if all(obj(d) is not None for _, d in v)}
    got_files = {r.file_name: (json.loads(r.raw_file.toJson()), r.elements) for r in sales.json_variant_scan(spark, sf).collect()}
    assert got_files == {f: (v, len(v)) for f, v in whole.items()}


def test_a_broken_load_can_run_again(spark, sf, tmp_path, monkeypatch):
    places = sales.FeedTables.under(workspace.new_run_dir(spark, "retry"), "orders")

    def fail(*_):
        raise OSError("made up: the ledger can't be written")

    with monkeypatch.context() as broken:
        broken.setattr(ledger, "record", fail)
        with pytest.raises(OSError):
            sales.load_india(spark, sf, places)
    load = sales.load_india(spark, sf, places)
    assert load.table.count() == load.loaded > 0
    assert load.table.select("sales_order_key").distinct().count() == load.loaded


def test_strict_numbers_and_exact_percentages(spark):
    row = spark.createDataFrame([("5\n", '\n{"n": 1e7, "s": "3"}')], "t string, j string")
    doc = json_docs.parse_object(F.col("j"))
    got = row.select(parse.plain_integer("t"), parse.plain_decimal("t", 9, 2), json_docs.number_text(doc, "n"), json_docs.number_text(doc, "s")).first()
    assert tuple(got) == (None, None, "10000000", "3")
    pairs = [("1123449.996", "1000000"), ("87.5", "100"), ("1", "0"), ("100.005", "100"), ("99.995", "100"), ("-50", "-100"), ("-150", "-100")]
    money = spark.createDataFrame(pairs, "now string, old string").select(F.col("now").cast("decimal(38,4)"), F.col("old").cast("decimal(38,4)"))
    got = [r[0] for r in money.select(parse.percent_change(F.col("now"), F.col("old"))).collect()]
    assert got == ["12.34%", "-12.50%", None, "0.01%", "-0.01%", "-50.00%", "50.00%"]
