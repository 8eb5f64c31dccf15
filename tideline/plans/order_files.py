"""Landed order files of both feeds, loaded by a manifest of their formats.

A manifest entry names a prefix of the stage, the table that its files load into
and their format.  Every file loads once:

1.  files that the ledger doesn't name are read, each in its entry's format;
2.  their rows, and the records that don't fit, go to folders named for the load;
3.  one ledger entry for all files of the load commits it;
4.  files whose load has committed are purged if that was asked for.

A run may stop between any two steps.  The next one then loads what isn't
committed and purges what is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from tideline import workspace
from tideline.operators import ledger, loading, tables
from tideline.plans import sales
from tideline.plans.manifest import format_options
from tideline.sources import csv as csv_src
from tideline.sources import json_docs, json_files
from tideline.sources.lines import file_columns, landed_files, many_files

FEEDS = {"in_sales_order": sales.INDIA_FIELDS, "us_sales_order": sales.US_FIELDS}
REPORT = StructType([
    StructField("table_name", StringType()), StructField("run", LongType()), StructField("status", StringType()),
    StructField("order_total", DecimalType(38, 2)), StructField("bad_records", LongType()),
    StructField("first_bad", LongType()), StructField("bad_column", StringType()),
])


@dataclass(frozen=True)
class OrderTables:
    """Folders of the two order tables, of rejected records and of the ledger."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def rejected(self, name: str) -> str:
        return f"{self.root}/{name}_rejected"

    @property
    def ledger(self) -> str:
        return f"{self.root}/loaded_files"

    @property
    def failures(self) -> str:
        return f"{self.root}/failed_files"

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        """The committed rows of an order table; None before its first load."""
        return ledger.committed(spark, self.table(name), ledger.read_ledger(spark, self.ledger, REPORT))

    def loaded_files(self, spark: SparkSession) -> DataFrame:
        """One row per loaded file with what it brought."""
        return ledger.read_ledger(spark, self.ledger, REPORT)


def _lineage(row: str) -> list:
    return [F.col("path").alias("file_name"), F.col(row).alias("file_row_number"), F.col("modified").alias("file_last_modified"), F.col("size").alias("file_size")]


def csv_orders(spark: SparkSession, stage: str, files: list[str], options: dict) -> DataFrame:
    """Typed India orders of CSV files; a record with another number of fields is bad."""
    quoted = options.get("field_optionally_enclosed_by", "none").lower() != "none"
    skip = int(options.get("skip_header", 0))
    records = csv_src.records(spark, stage, options.get("field_delimiter", ","), quoted, files=files)
    records = records.filter(F.col("record_no") >= skip).withColumn("record_no", F.col("record_no") - (skip - 1))
    columns = [F.get("fields", i).alias(f.source) for i, f in enumerate(sales.INDIA_FIELDS)]
    misfit = (F.size("fields") != len(columns), "record", F.col("text"))
    staged = records.select(*columns, *_lineage("record_no"), F.lit(True).alias("closed"), "fields", "text")
    return sales.typed_india(staged, ["closed"], [misfit])


def json_orders(spark: SparkSession, stage: str, files: list[str]) -> DataFrame:
    """Typed US orders of JSON array files; ``closed`` is false where one is cut short.
    A file without elements has one row without a number."""
    base = workspace.qualified(spark, stage).rstrip("/") + "/"
    with many_files(spark):
        texts = spark.read.text([f"{stage.rstrip('/')}/{f}" for f in files], wholetext=True)
    found = json_files.elements(texts.select(*file_columns(base, spark), "value"))
    doc = json_docs.parse_object(F.col("element")).alias("doc")
    return sales.typed_us(found.select(doc, F.col("element").alias("doc_text"), *_lineage("element_no"), "closed"), ["closed"])


def _new_files(spark: SparkSession, stage: str, entries: list[dict], done: DataFrame, force: bool) -> DataFrame:
    """Files to load, each with the number and table of the entry that its name begins with."""
    formats = spark.createDataFrame([(i, e["file_path"], e["table_name"]) for i, e in enumerate(entries)], "entry int, prefix string, table_name string")
    todo = ledger.pending(landed_files(spark, stage), done, force)
    return todo.join(formats, F.col("file_name").startswith(F.col("prefix"))).drop("prefix")


def _typed_by_table(spark: SparkSession, stage: str, entries: list[dict], todo: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    names: dict[int, list[str]] = {}
    for row in todo.select("entry", "file_name").toLocalIterator():
        names.setdefault(row.entry, []).append(row.file_name)
    found: dict[str, list[DataFrame]] = {}
    for i, files in names.items():
        options = format_options(entries[i]["file_format"])
        is_json = options.get("type", "csv").lower() == "json"
        rows = json_orders(spark, stage, files) if is_json else csv_orders(spark, stage, files, options)
        found.setdefault(entries[i]["table_name"], []).append(rows)
    for table, parts in found.items():
        yield table, reduce(DataFrame.unionByName, parts)


def _per_file(typed: DataFrame, names: dict[str, str]) -> DataFrame:
    """What each file holds; ``bad_column`` is the first column that fails in its first bad record."""
    record = F.col("file_row_number").isNotNull()
    bad = record & F.col(loading.BAD_FIELD).isNotNull()
    column = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("first.field"))
    return typed.groupBy(*ledger.IDENTITY).agg(
        F.count_if(record & ~bad).alias("good"), F.count_if(bad).alias("bad_records"), F.every("closed").alias("whole"),
        F.sum(F.when(~bad, F.col("final_order_amount"))).alias("order_total"),
        F.min(F.when(bad, F.struct("file_row_number", F.col(loading.BAD_FIELD).alias("field")))).alias("first"),
    ).select("*", F.col("first.file_row_number").alias("first_bad"), column.alias("bad_column")).drop("first")


def load_order_files(
    spark: SparkSession, stage: str, manifest: DataFrame, places: OrderTables,
    force: bool = False, strict: bool = False, purge: bool = False,
) -> int:
    """Load the files below ``stage`` that aren't loaded yet; returns their number.

    ``manifest`` has one row per entry: ``file_path`` (a prefix), ``table_name`` and
    ``file_format``.  Records that don't fit are set aside with the first column
    that fails, and a JSON file that was cut short counts as damaged.  With
    ``strict``, a file with such faults adds no rows, isn't counted as loaded and is
    listed in ``places.failures``.  ``force`` loads all files again.  ``purge``
    removes files whose load has committed; the stage must then lie in a run folder
    made by this process.
    """
    if purge and not workspace.made_in_this_run(spark, stage):
        raise ValueError(f"purge needs a stage made in this run, not {stage}")
    entries = [e.asDict() for e in manifest.toLocalIterator()]
    done = ledger.read_ledger(spark, places.ledger, REPORT)
    todo = _new_files(spark, stage, entries, done, force)
    # Listed once: files that land from now on wait for the next run.
    todo = spark.createDataFrame(todo.collect(), todo.schema)
    count, load_id, found = todo.count(), ledger.new_load(), []
    for table, typed in _typed_by_table(spark, stage, entries, todo):
        # Parsed once: good rows, bad ones and the counts all come from this table.
        typed.write.parquet(f"{places.root}/typed/{load_id}/{table}")
        typed = spark.read.parquet(f"{places.root}/typed/{load_id}/{table}")
        fields = FEEDS[table]
        per_file = _per_file(typed, {f.label or f.source: f.name for f in fields})
        good = loading.good(typed.filter("file_row_number is not null"))
        if strict:
            faulty = per_file.filter((F.col("bad_records") > 0) | ~F.col("whole")).select(F.col("file_name").alias("faulty"))
            good = good.join(faulty, good.file_name == faulty.faulty, "left_anti")
        keyed = sales.with_row_keys(spark, good, todo.filter(F.col("table_name") == table), places.read(spark, table))
        keyed.select("sales_order_key", *[f.name for f in fields], *sales.LINEAGE).write.parquet(f"{places.table(table)}/load_id={load_id}")
        bad = loading.bad(typed.filter("file_row_number is not null")).select("file_name", "file_row_number", loading.BAD_FIELD, loading.BAD_VALUE)
        bad.write.parquet(f"{places.rejected(table)}/load_id={load_id}")
        per_file.write.parquet(f"{places.rejected(table)}_files/load_id={load_id}")
        found.append(spark.read.parquet(f"{places.rejected(table)}_files/load_id={load_id}"))
    if count:
        held = reduce(DataFrame.unionByName, found)
        run = (done.agg(F.max("run")).first()[0] or 0) + 1
        files = todo.join(held, [todo[c].eqNullSafe(held[c]) for c in ledger.IDENTITY], "left").select(
            *[todo[c] for c in ledger.IDENTITY], "table_name", F.lit(run).alias("run"), "order_total", "first_bad", "bad_column",
            F.coalesce("good", F.lit(0)).alias("rows_loaded"), F.coalesce("bad_records", F.lit(0)).alias("rows_rejected"),
            F.coalesce("bad_records", F.lit(0)).alias("bad_records"), F.when(F.coalesce("whole", F.lit(True)), "loaded").otherwise("damaged").alias("status"),
        )
        if strict:
            failed = (F.col("bad_records") > 0) | (F.col("status") == "damaged")
            report = files.filter(failed).withColumn("status", F.lit("failed")).withColumn("rows_loaded", F.lit(0))
            ledger.record(report, places.failures, load_id, REPORT)
            files = files.filter(~failed)
        ledger.record(files, places.ledger, load_id, REPORT)
    if purge:
        purge_loaded(spark, stage, places)
    return count


def purge_loaded(spark: SparkSession, stage: str, places: OrderTables) -> int:
    """Remove the files below ``stage`` whose load has committed; returns their number."""
    there, loaded = landed_files(spark, stage), places.loaded_files(spark)
    loaded = there.join(loaded, [there[c].eqNullSafe(loaded[c]) for c in ledger.IDENTITY], "left_semi")
    return sum(workspace.delete_file(spark, f"{stage.rstrip('/')}/{r.file_name}") for r in loaded.toLocalIterator())


def file_report(spark: SparkSession, places: OrderTables) -> DataFrame:
    """What each loaded file brought, with the amount of its orders."""
    return places.loaded_files(spark).select(
        F.col("file_name").alias("path"), "table_name", "file_size", "run", "status", "rows_loaded", "rows_rejected", "order_total"
    )


def strict_report(spark: SparkSession, places: OrderTables) -> DataFrame:
    """For each file loaded strictly whether it loaded, and its faults if not."""
    tried = places.loaded_files(spark).unionByName(ledger.read_ledger(spark, places.failures, REPORT))
    return tried.select(
        F.col("file_name").alias("path"), "table_name", "status", F.col("rows_loaded").alias("rows_added"), "bad_records", "first_bad", "bad_column"
    )


def sell_loaded(spark: SparkSession, places: OrderTables, rates: DataFrame, run: str) -> DataFrame:
    """Curate all loaded orders, build their star in ``run`` and account for every file.

    Each record of a file was rejected, is unsold (not both paid and delivered) or
    sold; a sold one has a fact row for every rate of its date.
    """
    orders = {feed: places.read(spark, name) for feed, name in (("india", "in_sales_order"), ("us", "us_sales_order"))}
    orders = {feed: rows for feed, rows in orders.items() if rows is not None}
    files = places.loaded_files(spark).groupBy("file_name").agg(F.sum("rows_loaded").alias("loaded"), F.sum("rows_rejected").alias("rejected"))
    counts = ["records", "rejected", "unsold", "sold", "fact_rows", "unconverted"]
    if not orders:
        return spark.createDataFrame([], f"path string, {', '.join(f'{c} bigint' for c in counts)}, usd_total decimal(38,8)")
    curated = reduce(DataFrame.unionByName, [sales.curate_feed(rows, rates, feed, ["file_name"]) for feed, rows in orders.items()])
    curated = tables.overwrite(curated, workspace.table_path(run, "final_tbl"))
    fact = sales.write_star(curated, run, ["file_name"]).fact
    is_sold = (F.col("payment_status") == "Paid") & (F.col("shipping_status") == "Delivered")
    sold = reduce(DataFrame.unionByName, [rows.select("file_name", is_sold.alias("is_sold")) for rows in orders.values()])
    sold = sold.groupBy("file_name").agg(F.count_if("is_sold").alias("sold"))
    usd = F.col("us_total_order_amt")
    made = fact.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(usd.isNull()).alias("unconverted"), F.sum(usd).cast("decimal(38,8)").alias("usd_total")
    )
    found = files.join(sold, "file_name", "left").join(made, "file_name", "left").na.fill(0, ["sold", "fact_rows", "unconverted"])
    found = found.withColumns({"records": F.col("loaded") + F.col("rejected"), "unsold": F.col("loaded") - F.col("sold")})
    return found.select(F.col("file_name").alias("path"), *counts, "usd_total")
