"""Operators on small rows built here, with hand-worked results and odd rows."""

import datetime as dt
import decimal
import random
import tempfile

from pyspark.sql import functions as F

from tideline.functions import parse
from tideline.operators import dedupe, hierarchy, keys, ranking
from tideline.plans import analytics, org, sales
from tideline.sources import json_docs

D = dt.date


def test_missed_rows_and_streaks(spark):
    missed = {21: [3, 4, 5], 22: [3, 5, 7], 23: [8, 9], 24: [11, 11, 12], 25: [28, 29, 30, 31]}
    rows = [(user, D(2023, 5, day), 0) for user, days in missed.items() for day in days]
    rows += [(21, D(2023, 5, 6), 1), (23, D(2023, 5, 10), 2), (23, D(2023, 5, 11), None), (25, None, 0), (26, D(2023, 5, 1), 1)]
    s = spark.createDataFrame(rows, "userid bigint, sessiondate date, iscompleted bigint")
    assert sorted(r.userid for r in analytics.users_with_missed_rows(s).collect()) == [21, 22, 24, 25]
    assert sorted(r.userid for r in analytics.users_with_missed_streak(s).collect()) == [21, 25]


def test_best_sellers_keep_ties(spark):
    sales_per_quarter = {31: (4, 0, 2), 32: (4, 1, 0), 33: (1, 1, 3)}
    rows = [(i, D(2023, 3 * q + 2, 10 + k)) for i, counts in sales_per_quarter.items() for q, n in enumerate(counts) for k in range(n)]
    s = spark.createDataFrame([*rows, (39, None)], "id bigint, sales_date date")
    got = [(r.qtr, r.id, r.numberofsales) for r in analytics.best_sellers(s, by_year=False).collect()]
    assert sorted(got, key=str) == [(1, 31, 4), (1, 32, 4), (2, 32, 1), (2, 33, 1), (3, 33, 3), (None, 39, 1)]


def test_largest_rise_and_previous_or_own(spark):
    rows = [(71, D(2023, 6, 2), 10), (71, D(2023, 6, 9), 15), (71, D(2023, 7, 1), 90), (72, D(2023, 6, 5), 7),
            (72, D(2023, 8, 5), 80), (73, D(2023, 6, 1), None), (73, D(2023, 7, 1), 900)]
    v = spark.createDataFrame(rows, "pageid bigint, visitdate date, visits bigint")
    rises = analytics.monthly_rises(v, by_year=False)
    by = {(r.pageid, r.mon): r.inc for r in rises.collect()}
    assert by == {(71, 6): 0, (71, 7): 65, (72, 6): 0, (72, 8): 73, (73, 6): None, (73, 7): None}
    assert [r.pageid for r in ranking.top_ties(rises, [], "inc").collect()] == [72]


def _hier(spark, rows):
    df = spark.createDataFrame(rows, "employee_id bigint, employee_name string, manager_id bigint")
    work = tempfile.mkdtemp(dir="/tmp")
    st = hierarchy.resolve(df, "employee_id", "manager_id", work)
    reached = st.where(F.col("status") == hierarchy.REACHED)
    labels = df.select(F.col("employee_id").alias("node"), F.col("employee_name").alias("label"))
    paths = hierarchy.root_paths(reached, labels, work)
    sizes = hierarchy.subtree_sizes(reached, work)
    return st, paths, sizes


def test_hierarchy_paths_cycles_orphans(spark):
    rows = [(1, "root", None), (2, "left", 1), (3, "right", 1), (4, "leaf", 2), (6, "deep", 3), (7, None, 6),
            (8, "under", 7), (9, "a>b", 1), (10, "x", 11), (11, "y", 12), (12, "z", 10),
            (13, "o", 99), (14, "p", 13), (15, "", None), (16, "q", 15)]
    rows += [(100 + i, f"c{i}", 100 + i - 1 if i else None) for i in range(40)]
    st, paths, sizes = _hier(spark, rows)
    status = {r.node: (r.status, r.level) for r in st.collect()}
    assert status[10][0] == status[11][0] == status[12][0] == "cycle"
    assert status[13][0] == status[14][0] == "orphan"
    assert status[8] == ("reached", 5) and status[139] == ("reached", 40)
    p = {r.node: r.path for r in paths.collect()}
    assert p[4] == "root>left>leaf" and p[9] == "root>a>b" and p[16] == ">q"
    assert p[7] is None and p[8] is None
    assert p[139] == ">".join(f"c{i}" for i in range(40))
    z = {r.node: (r.descendants, r.depth) for r in sizes.collect()}
    assert z[1] == (7, 4) and z[3] == (3, 3) and z[100] == (39, 39) and z[139] == (0, 0)


def test_sequence_keys_do_not_depend_on_partitioning(spark):
    values = [f"P-{random.Random(7).randint(0, 10**6):07d}-{i}" for i in range(300)] + ["", "ä", "Z"]
    df = spark.createDataFrame([(v,) for v in values], "product_id string")
    expected = {v: i + 1 for i, v in enumerate(sorted(values, key=lambda s: s.encode()))}
    for parts in (1, 3, 8):
        got = keys.sequence_keys(df.repartition(parts), [F.col("product_id").asc()], "k", partitions=parts)
        assert {r.product_id: r.k for r in got.collect()} == expected


def test_keep_latest_picks_one_row_per_key(spark):
    rows = [("a", 1, "f1", 1, "x"), ("a", 3, "f1", 2, "y"), ("a", 3, "f2", 1, "z"), (None, 1, "f", 1, "n1"),
            (None, 2, "f", 1, "n2"), ("b", 1, "f", 1, "only")]
    df = spark.createDataFrame(rows, "order_id string, t int, file_name string, line_no int, v string")
    got = {r.order_id: r.v for r in dedupe.keep_latest(df, ["order_id"], ["t", "file_name", "line_no"]).collect()}
    assert got == {"a": "z", None: "n2", "b": "only"}


def test_strict_parsing(spark):
    vals = ["1.5", "2.5", "-2.5", "0.005", "12O.50", "1e3", " 3", "3.0", "99999999.995", ".5", "5.", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select(
        "v", parse.rounded_long("v").alias("l"), parse.plain_decimal("v", 10, 2).alias("d"),
        parse.truncated_int("v").alias("i"),
    ).collect()
    by = {r.v: (r.l, r.d, r.i) for r in got}
    assert by["1.5"] == (2, decimal.Decimal("1.50"), 1)
    assert by["-2.5"] == (-3, decimal.Decimal("-2.50"), -2)
    assert by["0.005"][1] == decimal.Decimal("0.01")
    assert by["12O.50"] == (None, None, None) and by["1e3"] == (None, None, None) and by[" 3"] == (None, None, None)
    assert by["99999999.995"][1] is None and by[".5"] == (1, decimal.Decimal("0.50"), 0)
    dates = spark.createDataFrame([("1/7/2021",), ("01-07-2021",), ("1-7-2021",), ("2/29/2021",), (None,)], "t string")
    assert [r.d for r in dates.select(parse.mixed_layout_date("t").alias("d")).collect()] == [
        D(2021, 1, 7), D(2021, 1, 7), None, None, None]


def test_usd_rounding_is_exact(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        a = rng.randint(0, 9_999_999_999)
        r = rng.randint(1, 9_999_999_999)
        rows.append((decimal.Decimal(a).scaleb(-2), decimal.Decimal(r).scaleb(-7)))
    rows.append((decimal.Decimal("1.00"), decimal.Decimal("0")))
    df = spark.createDataFrame(rows, "a decimal(10,2), r decimal(10,7)")
    got = df.select("a", "r", sales.usd(F.col("a"), F.col("r")).alias("u")).collect()
    for row in got:
        a, r = int(row.a.scaleb(2)), int(row.r.scaleb(7))
        if r == 0:
            assert row.u is None
            continue
        q = (2 * a * 10**13 + r) // (2 * r)
        exp = decimal.Decimal(q).scaleb(-8) if q < 10**23 else None
        assert row.u == exp


def test_org_flatten_and_tokens(spark):
    # A document made up for the test, with wrongly shaped parts and null tokens.
    doc = ('{"location": {"country": "X", "state": "\\\\n", "city": "Z"},'
           ' "organizations": [{"name": "A", "type": "lab", "departments": ["d1", "d2"]},'
           ' {"name": "B", "type": "null", "departments": ["d1"]},'
           ' {"name": "C", "type": "shop", "departments": []}, {"name": "D", "departments": "d9"}],'
           ' "projects": {"open": ["p1", "p2"], "done": ["p3", ""], "held": [], "odd": "p9"}}')
    bad = '{"location": {"country": "Y"}, "organizations": {"name": "E"}, "projects": ["p1"]}'
    docs = spark.createDataFrame(
        [("f.json", dt.datetime(2024, 1, 1), 0, doc), ("f.json", dt.datetime(2024, 1, 1), 1, bad),
         ("f.json", dt.datetime(2024, 1, 1), 2, '[1, 2]'), ("f.json", dt.datetime(2024, 1, 1), 3, '{"a": ')],
        "file_name string, file_modified timestamp_ntz, doc_index bigint, doc string")
    raw = org.raw_rows(org.elements_of_table(docs))
    assert raw.count() == 2
    clean = org.flatten(raw).collect()
    assert len(clean) == 3 * 4
    assert {r.state for r in clean} == {None}
    assert {(r.name, r.type) for r in clean} == {("A", "lab"), ("B", None)}
    assert sorted({r.projects for r in clean}, key=str) == [None, "p1", "p2", "p3"]
    text = spark.createDataFrame([('{"a": "", "b": ["null", "x"], "null": "\\\\n", "c": "n"}',)], "t string")
    out = text.select(json_docs.null_token_leaves(F.col("t")).alias("t")).first().t
    assert out == '{"a": null, "b": [null, "x"], "null": null, "c": "n"}'


def test_tables_replace_only_inside_own_run_folders(spark):
    import os

    import pytest

    from tideline import workspace
    from tideline.operators import tables

    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, v string")
    foreign = os.path.join(tempfile.mkdtemp(prefix="foreign-", dir="/tmp"), "t")
    df.write.parquet(foreign)
    with pytest.raises(ValueError):
        tables.overwrite(df, foreign)
    with pytest.raises(ValueError):
        tables.truncate(spark, foreign)
    assert spark.read.parquet(foreign).count() == 2
    own = workspace.table_path(workspace.new_run_dir(spark, "tables-test"), "t")
    tables.create_table(spark, own, df.schema)
    tables.append(df, own)
    assert tables.overwrite(tables.read_table(spark, own).where("v IS NULL"), own).count() == 1
    assert tables.truncate(spark, own).count() == 0
    assert not workspace.made_in_this_run(spark, foreign)
