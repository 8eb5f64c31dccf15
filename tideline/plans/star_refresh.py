"""Keeping the sales star current instead of rebuilding it.

A refresh takes the loads of the two order tables that the star hasn't seen.  The
dimensions gain only the values they lack, with keys after their largest, so no
key ever changes, and every new fact row finds its keys among old and new values.
The new rows go to folders named for the refresh and count once its ledger names
the loads that they come from.  A refresh that broke can run again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import workspace
from tideline.operators import ledger, loading
from tideline.plans import sales
from tideline.sources.tables import read_source

DIMENSIONS = {
    "region_dim": sales.dim_region, "product_dim": sales.dim_product,
    "customer_dim": sales.dim_customer, "payment_dim": sales.dim_payment,
}
TABLES = [*DIMENSIONS, "sales_fact"]


@dataclass(frozen=True)
class Feed:
    """The table that a feed loads into and the ledger of its loads."""

    table: str
    ledger: str


@dataclass(frozen=True)
class StarTables:
    """Folders of the star's tables and of the loads that it has taken."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def taken(self, spark: SparkSession) -> DataFrame:
        """The loads behind the star (``feed``, ``source_load``) by refresh."""
        path, schema = f"{self.root}/refreshes", "feed string, source_load string, load_id string"
        return spark.read.schema(schema).parquet(path) if workspace.exists(spark, path) else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        """The rows of a star table; None before the first refresh."""
        return ledger.committed(spark, self.table(name), self.taken(spark))


def refresh_star(spark: SparkSession, feeds: dict[str, Feed], rates: DataFrame, star: StarTables) -> bool:
    """Bring the loads of ``feeds`` (``india`` and ``us``) that are new into the star.

    False, and nothing is written, if there are none.
    """
    taken, curated, loads = star.taken(spark), [], []
    for name, feed in feeds.items():
        seen = taken.filter(F.col("feed") == name).select(F.col("source_load").alias("load_id"))
        new = ledger.read_ledger(spark, feed.ledger).select("load_id").distinct().join(seen, "load_id", "left_anti")
        # Listed once: loads that are recorded from now on wait for the next refresh.
        ids = [r.load_id for r in new.toLocalIterator()]
        if ids:
            loads += [(name, i) for i in ids]
            rows = ledger.committed(spark, feed.table, spark.createDataFrame([(i,) for i in ids], "load_id string"))
            curated.append(sales.curate_feed(rows, rates, name))
    if not loads:
        return False
    refresh = ledger.new_load()
    path = f"{star.table('curated')}/load_id={refresh}"
    reduce(DataFrame.unionByName, curated).write.parquet(path)
    rows, dims = spark.read.parquet(path), []
    for name, build in DIMENSIONS.items():
        held, added = star.read(spark, name), f"{star.table(name)}/load_id={refresh}"
        build(rows, held).write.parquet(added)
        new = spark.read.parquet(added)
        dims.append(new if held is None else held.unionByName(new))
    region, product, customer, payment = dims
    sales.fact_sales(rows, region, product, customer, payment).write.parquet(f"{star.table('sales_fact')}/load_id={refresh}")
    ledger.commit(spark.createDataFrame(loads, "feed string, source_load string"), f"{star.root}/refreshes", refresh)
    return True


def compare_star(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows per table before and after refreshes, and how many rows of before
    aren't there any more as they were: their keys, or others, have changed."""
    parts = []
    for name in TABLES:
        old, new = before[name], after[name]
        for place, rows in enumerate((old, new, old.exceptAll(new))):
            parts.append(rows.select(F.lit(name).alias("table_name"), F.lit(place).alias("place")))
    count = [F.count_if(F.col("place") == i) for i in range(3)]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        count[0].alias("rows_before"), (count[1] - count[0]).alias("rows_added"), count[1].alias("rows_after"), count[2].alias("keys_changed")
    )


def sales_star_refresh(spark: SparkSession, source_dir: str, landed_before: str = "2024-01-01") -> DataFrame:
    """Build the star from the files landed before a day, then refresh it with the others."""
    run = workspace.new_run_dir(spark, "sales_star_refresh")
    rates = loading.good(loading.typed_rows(read_source(spark, source_dir, "fx_rates"), sales.RATE_FIELDS))
    places = {"india": sales.FeedTables.under(run, "in_sales_order"), "us": sales.FeedTables.under(run, "us_sales_order")}
    feeds = {name: Feed(p.target, p.ledger) for name, p in places.items()}
    star = StarTables(f"{run}/star")
    india = sales.stage_india(read_source(spark, source_dir, "india_orders"))
    us = sales.stage_us(read_source(spark, source_dir, "us_order_docs"))
    early = F.col("file_last_modified") < F.lit(landed_before).cast("timestamp_ntz")
    states = []
    for landed in (early, F.lit(True)):
        sales.load_feed(spark, india.filter(landed), sales.typed_india, places["india"])
        sales.load_feed(spark, us.filter(landed), sales.typed_us, places["us"])
        refresh_star(spark, feeds, rates, star)
        states.append({name: star.read(spark, name) for name in TABLES})
    return compare_star(*states)


# Expected result as SQL (DuckDB over the raw tables): the star of the early files
# and that of all files, each counted as if it were built at once.
SALES_STAR_REFRESH_SQL = "WITH " + sales.SALES_CTE + """,
sold AS (
  SELECT country, region, mobile_key, customer_name, contact_num, shipping_address, payment_method, payment_provider,
         file_last_modified < TIMESTAMP '2024-01-01' AS early FROM conv
  UNION ALL
  SELECT country, region, mobile_key, customer_name, contact_num, shipping_address, payment_method, payment_provider,
         file_last_modified < TIMESTAMP '2024-01-01' AS early FROM convu),
held AS (
  SELECT 'region_dim' AS table_name, bool_or(early) AS early FROM sold GROUP BY country, region
  UNION ALL SELECT 'product_dim', bool_or(early) FROM sold GROUP BY mobile_key
  UNION ALL SELECT 'customer_dim', bool_or(early) FROM sold GROUP BY customer_name, contact_num, shipping_address, country, region
  UNION ALL SELECT 'payment_dim', bool_or(early) FROM sold GROUP BY payment_method, payment_provider, country, region
  UNION ALL SELECT 'sales_fact', early FROM sold)
SELECT table_name, count(*) FILTER (early) AS rows_before, count(*) FILTER (NOT early) AS rows_added,
       count(*) AS rows_after, 0::BIGINT AS keys_changed
FROM held GROUP BY table_name
"""
