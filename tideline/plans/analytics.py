"""Analytical questions over activity logs and a staff hierarchy.

* missed sessions and missed-day streaks over ``session_log``;
* best sellers per quarter over ``seller_sales``;
* largest month-over-month rise in visits over ``page_visits``;
* reporting paths, unreachable staff and subtree sizes over ``staff``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import workspace
from tideline.operators import hierarchy, ranking, tables
from tideline.sources.tables import read_source

# Rows appended by ``insert_values`` unless others are given:
# (userid, sessiondate, iscompleted).
EXTRA_SESSIONS = [
    (5, dt.date(2022, 3, 1), 0),
    (5, dt.date(2022, 3, 2), 0),
    (5, dt.date(2022, 3, 3), 0),
    (6, dt.date(2022, 3, 1), 0),
    (6, dt.date(2022, 3, 3), 0),
    (6, dt.date(2022, 3, 5), 0),
]


def users_with_missed_rows(sessions: DataFrame, at_least: int = 3) -> DataFrame:
    """Users with at least ``at_least`` incomplete rows (iscompleted = 0), any dates."""
    return (
        sessions.where(F.col("iscompleted") == 0)
        .groupBy("userid")
        .count()
        .where(F.col("count") >= at_least)
        .select("userid")
    )


def users_with_missed_streak(sessions: DataFrame, days: int = 3) -> DataFrame:
    """Users who missed ``days`` consecutive calendar days.

    A day is missed when the user has an incomplete row that day.  The run is
    found with semi-joins on (user, day + i), which hash-partition on both
    columns, so a user with a very large share of the rows is still spread
    over many tasks.
    """
    missed = (
        sessions.where((F.col("iscompleted") == 0) & F.col("sessiondate").isNotNull())
        .select("userid", F.col("sessiondate").alias("day"))
        .distinct()
    )
    starts = missed
    for i in range(1, days):
        later = missed.select(
            F.col("userid").alias("u"), F.date_sub(F.col("day"), i).alias("d")
        )
        starts = starts.join(
            later, (starts.userid == later.u) & (starts.day == later.d), "left_semi"
        )
    return starts.select("userid").distinct()


def missed_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with at least three incomplete session rows, on any dates."""
    return users_with_missed_rows(read_source(spark, source_dir, "session_log"))


def missed_streak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who missed sessions on at least three consecutive calendar days."""
    return users_with_missed_streak(read_source(spark, source_dir, "session_log"))


def insert_values(spark: SparkSession, source_dir: str, rows=None) -> DataFrame:
    """Copy the session log into a session table, append literal rows to it and
    return the table's rows."""
    run = workspace.new_run_dir(spark, "insert_values")
    path = workspace.table_path(run, "session")
    sessions = read_source(spark, source_dir, "session_log").select(
        "userid", "sessiondate", "iscompleted"
    )
    tables.overwrite(sessions, path)
    extra = spark.createDataFrame(
        rows if rows is not None else EXTRA_SESSIONS,
        "userid bigint, sessiondate date, iscompleted bigint",
    )
    tables.append(extra, path)
    return tables.read_table(spark, path, sessions.schema)


def best_sellers(sales: DataFrame, by_year: bool) -> DataFrame:
    """Sellers with the most sales rows per quarter, all ties kept.

    Quarters merge years unless ``by_year``; then rows without a date are
    ignored and the period is (year, quarter).
    """
    if by_year:
        sales = sales.where(F.col("sales_date").isNotNull()).withColumn(
            "yr", F.year("sales_date").cast("int")
        )
    sales = sales.withColumn("qtr", F.quarter("sales_date").cast("int"))
    period = ["yr", "qtr"] if by_year else ["qtr"]
    counts = sales.groupBy(*period, "id").agg(F.count(F.lit(1)).alias("numberofsales"))
    return ranking.top_ties(counts, period, "numberofsales").select(*period, "id", "numberofsales")


def top_per_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers with the most sales rows in each quarter, years merged, ties kept."""
    return best_sellers(read_source(spark, source_dir, "seller_sales"), by_year=False)


def top_per_year_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers with the most sales rows in each year and quarter, ties kept."""
    return best_sellers(read_source(spark, source_dir, "seller_sales"), by_year=True)


def monthly_rises(visits: DataFrame, by_year: bool) -> DataFrame:
    """Per page and month, summed visits and the rise from the page's previous
    month present; a page's first month rises 0."""
    if by_year:
        visits = visits.where(F.col("visitdate").isNotNull()).withColumn(
            "yr", F.year("visitdate").cast("int")
        )
    visits = visits.withColumn("mon", F.month("visitdate").cast("int"))
    period = ["yr", "mon"] if by_year else ["mon"]
    monthly = visits.groupBy("pageid", *period).agg(F.sum("visits").alias("visits"))
    prev = ranking.previous_or_own("visits", ["pageid"], period)
    return monthly.withColumn("inc", F.col("visits") - prev)


def largest_increase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages with the largest month-over-month rise in visits, months of all
    years merged; one row per winning (page, month)."""
    rises = monthly_rises(read_source(spark, source_dir, "page_visits"), by_year=False)
    return ranking.top_ties(rises, [], "inc").select("pageid")


def largest_increase_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages with the largest rise from one calendar month to the page's previous
    month present, years kept apart."""
    rises = monthly_rises(read_source(spark, source_dir, "page_visits"), by_year=True)
    return ranking.top_ties(rises, [], "inc").select(
        "pageid", "yr", "mon", F.col("inc").cast("bigint").alias("inc")
    )


def _staff_status(staff: DataFrame, run: str) -> DataFrame:
    return hierarchy.resolve(staff, "employee_id", "manager_id", run)


def hierarchy_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee reachable from a top manager, with the '>'-joined chain
    of names from the top and the level from 1."""
    run = workspace.new_run_dir(spark, "hierarchy_paths")
    staff = read_source(spark, source_dir, "staff")
    status = _staff_status(staff, run)
    reached = status.where(F.col("status") == hierarchy.REACHED)
    labels = staff.select(F.col("employee_id").alias("node"), F.col("employee_name").alias("label"))
    paths = hierarchy.root_paths(reached, labels, run)
    return (
        staff.join(reached.select(F.col("node").alias("employee_id"), "level"), "employee_id")
        .join(paths.select(F.col("node").alias("employee_id"), "path"), "employee_id")
        .select("employee_id", "employee_name", "manager_id", "path", "level")
    )


def hierarchy_unreachable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees no top manager reaches, with the reason 'orphan' (the chain
    ends at a missing manager) or 'cycle' (the chain loops)."""
    run = workspace.new_run_dir(spark, "hierarchy_unreachable")
    staff = read_source(spark, source_dir, "staff")
    status = _staff_status(staff, run)
    return status.where(F.col("status") != hierarchy.REACHED).select(
        F.col("node").alias("employee_id"),
        F.col("parent").alias("manager_id"),
        F.col("status").alias("reason"),
    )


def staff_subtree_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every reachable employee, the number of reachable employees below
    them at any depth and the depth of their subtree."""
    run = workspace.new_run_dir(spark, "staff_subtree_sizes")
    staff = read_source(spark, source_dir, "staff")
    reached = _staff_status(staff, run).where(F.col("status") == hierarchy.REACHED)
    sizes = hierarchy.subtree_sizes(reached, run)
    return sizes.select(F.col("node").alias("employee_id"), "descendants", "depth")


# Expected results as SQL (DuckDB over the raw tables registered as views);
# the tests compare the Spark jobs with it.

MISSED_SESSIONS_SQL = """
SELECT userid FROM session_log WHERE iscompleted = 0
GROUP BY userid HAVING count(*) >= 3
"""

MISSED_STREAK_SQL = """
WITH m AS (SELECT DISTINCT userid, sessiondate AS d FROM session_log
           WHERE iscompleted = 0 AND sessiondate IS NOT NULL)
SELECT DISTINCT a.userid FROM m a
JOIN m b ON a.userid = b.userid AND b.d = a.d + 1
JOIN m c ON a.userid = c.userid AND c.d = a.d + 2
"""

INSERT_VALUES_SQL = """
SELECT userid, sessiondate, iscompleted FROM session_log
UNION ALL
SELECT * FROM (VALUES
  (5::BIGINT, DATE '2022-03-01', 0::BIGINT), (5, DATE '2022-03-02', 0), (5, DATE '2022-03-03', 0),
  (6, DATE '2022-03-01', 0), (6, DATE '2022-03-03', 0), (6, DATE '2022-03-05', 0)
) AS t(userid, sessiondate, iscompleted)
"""

TOP_PER_QUARTER_SQL = """
WITH c AS (SELECT quarter(sales_date)::INT AS qtr, id, count(*) AS n
           FROM seller_sales GROUP BY 1, 2),
     m AS (SELECT qtr, max(n) AS mx FROM c GROUP BY qtr)
SELECT c.qtr, c.id, c.n::BIGINT AS numberofsales
FROM c JOIN m ON c.qtr IS NOT DISTINCT FROM m.qtr AND c.n = m.mx
"""

TOP_PER_YEAR_QUARTER_SQL = """
WITH c AS (SELECT year(sales_date)::INT AS yr, quarter(sales_date)::INT AS qtr, id,
                  count(*) AS n
           FROM seller_sales WHERE sales_date IS NOT NULL GROUP BY 1, 2, 3),
     m AS (SELECT yr, qtr, max(n) AS mx FROM c GROUP BY 1, 2)
SELECT c.yr, c.qtr, c.id, c.n::BIGINT AS numberofsales
FROM c JOIN m ON c.yr = m.yr AND c.qtr = m.qtr AND c.n = m.mx
"""

LARGEST_INCREASE_SQL = """
WITH c AS (SELECT pageid, month(visitdate) AS mon, sum(visits) AS v
           FROM page_visits GROUP BY 1, 2),
     d AS (SELECT pageid, v - CASE WHEN row_number() OVER w = 1 THEN v
                                   ELSE lag(v) OVER w END AS inc
           FROM c WINDOW w AS (PARTITION BY pageid ORDER BY mon))
SELECT pageid FROM d WHERE inc = (SELECT max(inc) FROM d)
"""

LARGEST_INCREASE_BY_YEAR_SQL = """
WITH c AS (SELECT pageid, year(visitdate)::INT AS yr, month(visitdate)::INT AS mon,
                  sum(visits) AS v
           FROM page_visits WHERE visitdate IS NOT NULL GROUP BY 1, 2, 3),
     d AS (SELECT pageid, yr, mon, v - CASE WHEN row_number() OVER w = 1 THEN v
                                            ELSE lag(v) OVER w END AS inc
           FROM c WINDOW w AS (PARTITION BY pageid ORDER BY yr, mon))
SELECT pageid, yr, mon, inc::BIGINT AS inc FROM d WHERE inc = (SELECT max(inc) FROM d)
"""

HIERARCHY_PATHS_SQL = """
WITH RECURSIVE r AS (
  SELECT employee_id, employee_name, manager_id, employee_name AS path, 1 AS level
  FROM staff WHERE manager_id IS NULL
  UNION ALL
  SELECT s.employee_id, s.employee_name, s.manager_id, r.path || '>' || s.employee_name,
         r.level + 1
  FROM staff s JOIN r ON s.manager_id = r.employee_id)
SELECT employee_id, employee_name, manager_id, path, level::INT AS level FROM r
"""

HIERARCHY_UNREACHABLE_SQL = """
WITH RECURSIVE reach AS (
  SELECT employee_id FROM staff WHERE manager_id IS NULL
  UNION ALL
  SELECT s.employee_id FROM staff s JOIN reach r ON s.manager_id = r.employee_id),
orph AS (
  SELECT employee_id FROM staff
  WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM staff)
  UNION ALL
  SELECT s.employee_id FROM staff s JOIN orph o ON s.manager_id = o.employee_id)
SELECT employee_id, manager_id,
       CASE WHEN employee_id IN (SELECT employee_id FROM orph) THEN 'orphan'
            ELSE 'cycle' END AS reason
FROM staff WHERE employee_id NOT IN (SELECT employee_id FROM reach)
"""

STAFF_SUBTREE_SIZES_SQL = """
WITH RECURSIVE r AS (
  SELECT employee_id AS node, [employee_id] AS anc, 1 AS lvl FROM staff
  WHERE manager_id IS NULL
  UNION ALL
  SELECT s.employee_id, list_append(r.anc, s.employee_id), r.lvl + 1
  FROM staff s JOIN r ON s.manager_id = r.node),
credits AS (SELECT unnest(anc[1:len(anc) - 1]) AS a, lvl FROM r)
SELECT r.node AS employee_id, count(c.a)::BIGINT AS descendants,
       coalesce(max(c.lvl) - r.lvl, 0)::INT AS depth
FROM r LEFT JOIN credits c ON c.a = r.node GROUP BY r.node, r.lvl
"""
