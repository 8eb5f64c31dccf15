"""Repairing sales facts that were left without USD amounts.

An order whose date had no usable exchange rate (a holiday, a bad line in the rate
file) enters the fact with its local amounts only.  The backfill gives it the
latest earlier rate of its country and computes its USD amounts from that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline import workspace
from tideline.operators import tables
from tideline.plans import sales

REPAIRED = {"us_total_order_amt": "local_total_order_amt", "usd_tax_amt": "local_tax_amt"}


def latest_rates(days: DataFrame, rates: DataFrame) -> DataFrame:
    """For each (``country``, ``order_dt``) the latest ``rate_date`` on or before it
    that has a usable rate, and the lowest ``rate`` of that date.

    Rates and days meet in one window per country, which holds no more rows than
    there are dates.
    """
    known = [
        rates.where(F.col(feed["rate"]) != 0).groupBy(F.lit(feed["country"]).alias("country"), F.col("date").alias("day"))
        .agg(F.min(feed["rate"]).alias("rate"))
        for feed in sales.FEEDS.values()
    ]
    known = reduce(DataFrame.unionByName, known).where("day is not null").withColumn("wanted", F.lit(False))
    wanted = days.where("order_dt is not null").select("country", F.col("order_dt").alias("day"), F.lit(True).alias("wanted")).distinct()
    so_far = Window.partitionBy("country").orderBy("day")
    latest = F.max(F.when(~F.col("wanted"), F.struct("day", "rate"))).over(so_far)
    found = known.unionByName(wanted, allowMissingColumns=True).withColumn("latest", latest).where(F.col("wanted") & F.col("latest").isNotNull())
    return found.select("country", F.col("day").alias("order_dt"), F.col("latest.day").alias("rate_date"), F.col("latest.rate").alias("rate"))


def backfill_usd(spark: SparkSession, path: str, rates: DataFrame, report_path: str) -> DataFrame:
    """Repair the fact table at ``path``, which also holds ``country`` and ``order_dt``.

    Rows whose rate is null or zero take the latest earlier one; rows without such a
    rate, and all others, stay as they are, so a second run changes nothing.  Returns
    what was done per country and order date, written to ``report_path``.
    """
    fact = tables.read_table(spark, path)
    columns = fact.columns
    is_open = F.coalesce(F.col("exchange_rate") == 0, F.lit(True))
    found = latest_rates(fact.where(is_open).select("country", "order_dt"), rates)
    joined = fact.withColumn("open", is_open).join(found.withColumn("open", F.lit(True)), ["country", "order_dt", "open"], "left")
    takes = F.col("rate").isNotNull()
    fixed = joined.withColumns({
        "exchange_rate": F.when(takes, F.col("rate").cast(fact.schema["exchange_rate"].dataType)).otherwise(F.col("exchange_rate")),
        **{usd: F.when(takes, sales.usd(F.col(local), F.col("rate"))).otherwise(F.col(usd)) for usd, local in REPAIRED.items()},
    })
    report = fixed.where("open").groupBy("country", "order_dt").agg(
        F.count(F.lit(1)).alias("orders"), F.first("rate_date").alias("rate_date"),
        F.first("rate").cast("decimal(15,7)").alias("exchange_rate"), F.sum("us_total_order_amt").cast("decimal(38,8)").alias("usd_total"),
    )
    report = tables.overwrite(report, report_path)
    tables.overwrite(fixed.select(*columns), path)
    return report


def sales_usd_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact from both feeds, then repair its rows without USD amounts."""
    run = workspace.new_run_dir(spark, "sales_usd_backfill")
    loaded = sales.load_sources(spark, source_dir, run)
    curated = sales.curate(loaded.india.table, loaded.us.table, loaded.rates.table)
    curated = tables.overwrite(curated, workspace.table_path(run, "final_tbl"))
    sales.write_star(curated, run, ["country", "order_dt"])
    return backfill_usd(spark, workspace.table_path(run, "sales_fact"), loaded.rates.table, workspace.table_path(run, "backfilled"))


# Expected result as SQL (DuckDB over the raw tables).
SALES_USD_BACKFILL_SQL = "WITH " + sales.SALES_CTE + """,
rates AS (
  SELECT 'IND' AS country, date, min(usd2inr) AS rate FROM exchange_rate WHERE usd2inr <> 0 GROUP BY date
  UNION ALL SELECT 'US', date, min(usd2usd) FROM exchange_rate WHERE usd2usd <> 0 GROUP BY date),
unconverted AS (
  SELECT f.country, f.order_dt, r.date AS rate_date, r.rate, local_final_order_amount AS amount
  FROM final_tbl f LEFT JOIN rates r ON r.country = f.country
    AND r.date = (SELECT max(date) FROM rates x WHERE x.country = f.country AND x.date <= f.order_dt)
  WHERE coalesce(exchange_rate, 0) = 0)
SELECT country, order_dt, count(*) AS orders, any_value(rate_date) AS rate_date, any_value(rate)::DECIMAL(15,7) AS exchange_rate,
  sum((sign(amount) * sign(rate) * ((2 * abs((amount * 100)::HUGEINT) * 10000000000000 + abs((rate * 10000000)::HUGEINT))
       // (2 * abs((rate * 10000000)::HUGEINT))))::DECIMAL(38,0) * 0.00000001::DECIMAL(38,8))::DECIMAL(38,8) AS usd_total
FROM unconverted GROUP BY country, order_dt
"""
