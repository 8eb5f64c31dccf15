"""Sales workload: two order feeds and daily exchange rates to a star schema.

* the India feed is CSV lines, the US feed JSON documents with spaced keys;
  both load into typed source tables with a key per row, file lineage, bad
  rows quarantined and files loaded once unless forced;
* the rates load from day-first CSV lines;
* the curated table keeps paid, delivered orders of both feeds in one schema
  with amounts converted to USD at the rate of the exact order date;
* four dimensions and a fact are built from it, and audited.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import workspace
from tideline.operators import audit, dedupe, keys, ledger, loading, tables
from tideline.operators.loading import Field
from tideline.sources import json_docs
from tideline.sources.tables import read_source

LINEAGE = ["file_name", "file_row_number", "file_last_modified"]

# India CSV fields in file order: (target column, raw field, kind).
INDIA_FIELDS = [
    Field("order_id", "order_id"),
    Field("customer_name", "customer_name"),
    Field("mobile_key", "mobile_key"),
    Field("order_quantity", "quantity", "bigint"),
    Field("unit_price", "unit_price", "decimal(38,0)"),
    Field("order_value", "total_price", "decimal(38,0)"),
    Field("promotion_code", "promotion_code"),
    Field("final_order_amount", "order_amount", "decimal(10,2)"),
    Field("tax_amount", "tax", "decimal(10,2)"),
    Field("order_dt", "order_date", "date:yyyy-MM-dd"),
    Field("payment_status", "payment_status"),
    Field("shipping_status", "shipping_status"),
    Field("payment_method", "payment_method"),
    Field("payment_provider", "payment_provider"),
    Field("mobile", "mobile"),
    Field("shipping_address", "delivery_address"),
]

# US JSON keys, matched exactly, mapped to (target column, kind).
US_KEYS = [
    ("Order ID", "order_id", "text"),
    ("Customer Name", "customer_name", "text"),
    ("Mobile Model", "mobile_key", "text"),
    ("Quantity", "order_quantity", "bigint"),
    ("Price per Unit", "unit_price", "decimal(38,0)"),
    ("Total Price", "order_value", "decimal(38,0)"),
    ("Promotion Code", "promotion_code", "text"),
    ("Order Amount", "final_order_amount", "decimal(10,2)"),
    ("Tax", "tax_amount", "decimal(10,2)"),
    ("Order Date", "order_dt", "date:yyyy-MM-dd"),
    ("Payment Status", "payment_status", "text"),
    ("Shipping Status", "shipping_status", "text"),
    ("Payment Method", "payment_method", "text"),
    ("Payment Provider", "payment_provider", "text"),
    ("Phone", "phone", "text"),
    ("Delivery Address", "shipping_address", "text"),
]

RATE_COLUMNS = ["usd2usd", "usd2eu", "usd2can", "usd2uk", "usd2inr", "usd2jp"]
RATE_FIELDS = [Field("date", "rate_date", "date:dd-MM-yyyy")] + [
    Field(c, c, "decimal(10,7)") for c in RATE_COLUMNS
]

# Per-feed settings of the curated table: constants, rate and contact columns.
FEEDS = {
    "india": {"country": "IND", "region": "APAC", "currency": "INR", "rate": "usd2inr", "contact": "mobile"},
    "us": {"country": "US", "region": "NA", "currency": "USD", "rate": "usd2usd", "contact": "phone"},
}

CURATED_COLUMNS = [
    "sales_order_key", "order_id", "order_dt", "customer_name", "mobile_key", "country",
    "region", "order_quantity", "local_currency", "local_unit_price", "promotion_code",
    "local_final_order_amount", "local_tax_amount", "exchange_rate", "us_total_order_amount",
    "usd_tax_amount", "payment_status", "shipping_status", "payment_method",
    "payment_provider", "contact_num", "shipping_address",
]


# ---------------------------------------------------------------- staging


def stage_india(raw: DataFrame) -> DataFrame:
    """India lines as staged rows: the 16 text fields plus file lineage."""
    return raw.select(
        *[F.col(f.source) for f in INDIA_FIELDS],
        F.col("file_name"),
        F.col("line_no").alias("file_row_number"),
        F.col("file_modified").alias("file_last_modified"),
        F.lit(None).cast("bigint").alias("file_size"),
    )


def stage_us(raw: DataFrame) -> DataFrame:
    """US array elements as staged rows: the parsed document plus file lineage."""
    return raw.select(
        json_docs.parse_object(F.col("doc")).alias("doc"),
        F.col("doc").alias("doc_text"),
        F.col("file_name"),
        (F.col("doc_index") + 1).alias("file_row_number"),
        F.col("file_modified").alias("file_last_modified"),
        F.lit(None).cast("bigint").alias("file_size"),
    )


def _us_text_columns(staged: DataFrame, keep: list[str]) -> DataFrame:
    read = {True: json_docs.number_text, False: json_docs.field}
    cols = [read[kind.startswith(("bigint", "decimal"))](F.col("doc"), key).alias(name) for key, name, kind in US_KEYS]
    return staged.select(*cols, "doc", "doc_text", *keep)


US_FIELDS = [Field(name, name, kind, key) for key, name, kind in US_KEYS]


def typed_india(staged: DataFrame, more: Sequence[str] = (), prechecks: Sequence[tuple[Column, str, Column]] = ()) -> DataFrame:
    return loading.typed_rows(staged, INDIA_FIELDS, keep=[*LINEAGE, "file_size", *more], prechecks=prechecks)


def typed_us(staged: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    keep = [*LINEAGE, "file_size", *more]
    not_object = (F.col("doc").isNull(), "doc", F.col("doc_text"))
    return loading.typed_rows(_us_text_columns(staged, keep), US_FIELDS, keep=keep, null_tokens=(), prechecks=[not_object])


# ---------------------------------------------------------------- loads


@dataclass
class Load:
    """Outcome of one load into a source table."""

    table: DataFrame
    loaded: int
    rejected: int
    files: int


@dataclass
class FeedTables:
    """Where one feed's tables live."""

    target: str
    quarantine: str
    ledger: str

    @classmethod
    def under(cls, run: str, name: str) -> "FeedTables":
        return cls(
            workspace.table_path(run, name),
            workspace.table_path(run, f"{name}_rejected"),
            workspace.table_path(run, f"{name}_loaded_files"),
        )


ROW_BITS = 32


def with_row_keys(spark: SparkSession, good: DataFrame, todo: DataFrame, target: DataFrame | None) -> DataFrame:
    """Add ``sales_order_key`` = file index * 2^32 + row number within the file.

    Files of the load are numbered in (file time, file name) order, continuing
    after the files behind the target's largest key; the numbering runs on the
    small one-row-per-file table, so the rows themselves are never sorted or
    written twice.  Keys are unique and positive, and stable for a given load.
    """
    start: Column | int = 1
    if target is not None:
        top = target.agg(F.max("sales_order_key")).first()[0]
        start = (int(top) >> ROW_BITS) + 1 if top is not None else 1
    files = todo.select("file_name", "file_last_modified").distinct()
    indexed = keys.sequence_keys(
        files, [F.col("file_last_modified"), F.col("file_name")], "_file_index", start=start
    )
    key = F.shiftleft(F.col("_file_index"), ROW_BITS) + F.col("file_row_number")
    return good.join(indexed, ["file_name", "file_last_modified"]).withColumn(
        "sales_order_key", key.cast("bigint")
    )


def load_feed(
    spark: SparkSession,
    staged: DataFrame,
    typer,
    places: FeedTables,
    with_key: bool = True,
    with_lineage: bool = True,
    force: bool = False,
) -> Load:
    """Load staged rows of files not loaded before into a typed source table.

    Good rows get ``sales_order_key`` values from ``with_row_keys``, after the
    target's largest key.  Bad rows go to the
    quarantine table with their first failing field.  Each load writes folders
    of its own, and its rows count once the ledger has recorded its files; what
    a load left behind that broke before that is never read.
    """
    load_id = ledger.new_load()
    load = f"load_id={load_id}"
    done = ledger.read_ledger(spark, places.ledger)
    todo = ledger.pending(staged, done, force)
    # Parsed once and kept for the good rows, the quarantine and the per-file
    # counts; the filters then apply to the kept rows instead of being pushed
    # into (and repeating) the document parsing.
    typed = typer(tables.spread(todo)).persist()
    try:
        fields = [c for c in typed.columns if c not in LINEAGE + ["file_size", loading.BAD_FIELD, loading.BAD_VALUE]]
        good = loading.good(typed)
        out_cols = fields + (LINEAGE if with_lineage else [])
        if with_key:
            good = with_row_keys(spark, good, todo, ledger.committed(spark, places.target, done))
            out_cols = ["sales_order_key"] + out_cols
        good.select(*out_cols).write.parquet(f"{places.target}/{load}")
        loading.bad(typed).select(
            "file_name", "file_row_number", loading.BAD_FIELD, loading.BAD_VALUE
        ).write.parquet(f"{places.quarantine}/{load}")
        per_file = typed.groupBy(*ledger.IDENTITY).agg(
            F.count_if(F.col(loading.BAD_FIELD).isNull()).alias("rows_loaded"),
            F.count_if(F.col(loading.BAD_FIELD).isNotNull()).alias("rows_rejected"),
        )
        ledger.record(per_file, places.ledger, load_id)
        totals = per_file.agg(
            F.sum("rows_loaded"), F.sum("rows_rejected"), F.count(F.lit(1))
        ).first()
    finally:
        typed.unpersist()  # a kept result would hide files that change before a retry
    return Load(
        ledger.committed(spark, places.target, ledger.read_ledger(spark, places.ledger)),
        int(totals[0] or 0),
        int(totals[1] or 0),
        int(totals[2] or 0),
    )


def load_india(spark: SparkSession, source_dir: str, places: FeedTables, force: bool = False) -> Load:
    staged = stage_india(read_source(spark, source_dir, "india_orders"))
    return load_feed(spark, staged, typed_india, places, force=force)


def load_us(spark: SparkSession, source_dir: str, places: FeedTables, force: bool = False) -> Load:
    staged = stage_us(read_source(spark, source_dir, "us_order_docs"))
    return load_feed(spark, staged, typed_us, places, force=force)


def load_rates(spark: SparkSession, source_dir: str, path: str) -> Load:
    """Load the day-first rate lines into the rate table, skipping bad rows."""
    raw = read_source(spark, source_dir, "fx_rates")
    typed = loading.typed_rows(raw, RATE_FIELDS)
    tables.append(loading.good(typed), path)
    table = tables.read_table(spark, path)
    rejected = loading.bad(typed).count()
    return Load(table, table.count(), rejected, 1)


def india_orders_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the India CSV order feed into the typed source table."""
    run = workspace.new_run_dir(spark, "india_orders_load")
    return load_india(spark, source_dir, FeedTables.under(run, "in_sales_order")).table


def us_orders_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the US JSON order feed into the typed source table."""
    run = workspace.new_run_dir(spark, "us_orders_load")
    return load_us(spark, source_dir, FeedTables.under(run, "us_sales_order")).table


def fx_rates_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the daily exchange-rate lines into the typed rate table."""
    run = workspace.new_run_dir(spark, "fx_rates_load")
    return load_rates(spark, source_dir, workspace.table_path(run, "exchange_rate")).table


def load_positional(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append India lines to a typed table by position, without keys or lineage."""
    run = workspace.new_run_dir(spark, "load_positional")
    staged = stage_india(read_source(spark, source_dir, "india_orders"))
    positional = staged.select(
        *[F.col(f.source).alias(f"_f{i}") for i, f in enumerate(INDIA_FIELDS)], *LINEAGE, "file_size"
    )
    names = [f.name if f.name != "shipping_address" else "delivery_address" for f in INDIA_FIELDS]
    fields = [Field(n, f"_f{i}", f.kind, f.source) for i, (n, f) in enumerate(zip(names, INDIA_FIELDS))]
    places = FeedTables.under(run, "in_sales_order")

    def typer(df: DataFrame) -> DataFrame:
        return loading.typed_rows(df, fields, keep=LINEAGE + ["file_size"])

    return load_feed(spark, positional, typer, places, with_key=False, with_lineage=False).table


def load_skip_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The India lines that fail to parse or cast, with the first failing field."""
    run = workspace.new_run_dir(spark, "load_skip_bad_rows")
    places = FeedTables.under(run, "in_sales_order")
    load_india(spark, source_dir, places)
    return ledger.committed(spark, places.quarantine, ledger.read_ledger(spark, places.ledger)).select(
        "file_name",
        F.col("file_row_number").alias("line_no"),
        F.col(loading.BAD_FIELD).alias("bad_field"),
        F.col(loading.BAD_VALUE).alias("bad_value"),
    )


def _audit_by_file(spark: SparkSession, places: FeedTables, seen: str) -> DataFrame:
    files = ledger.read_ledger(spark, places.ledger)
    return files.select(
        "file_name",
        F.col("file_last_modified").alias("file_modified"),
        (F.col("rows_loaded") + F.col("rows_rejected")).alias(seen),
        F.col("rows_loaded").alias("loaded"),
        F.col("rows_rejected").alias("rejected"),
    )


def load_audit_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per India file: lines seen, loaded and rejected."""
    run = workspace.new_run_dir(spark, "load_audit_by_file")
    places = FeedTables.under(run, "in_sales_order")
    load_india(spark, source_dir, places)
    return _audit_by_file(spark, places, "lines")


def us_load_audit_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per US file: documents seen, loaded and rejected."""
    run = workspace.new_run_dir(spark, "us_load_audit_by_file")
    places = FeedTables.under(run, "us_sales_order")
    load_us(spark, source_dir, places)
    return _audit_by_file(spark, places, "docs")


def load_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the India feed three times (plain, plain, forced) into one target
    and report each file's rows in the target: twice its good lines."""
    run = workspace.new_run_dir(spark, "load_once")
    places = FeedTables.under(run, "in_sales_order")
    load_india(spark, source_dir, places)
    second = load_india(spark, source_dir, places)
    if second.files != 0:
        raise RuntimeError("a repeated plain load loaded files again")
    final = load_india(spark, source_dir, places, force=True)
    return final.table.groupBy("file_name").agg(F.count(F.lit(1)).alias("target_rows"))


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One India row per order id, from the most recently landed file."""
    raw = read_source(spark, source_dir, "india_orders")
    return dedupe.keep_latest(raw, ["order_id"], ["file_modified", "file_name", "line_no"])


# ---------------------------------------------------------------- JSON scans


def array_elements(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The elements that are JSON objects, and per file how many are and aren't."""
    found = staged.where(F.col("doc").isNotNull()).select("file_name", F.col("file_row_number").alias("element_no"), "doc")
    counts = staged.groupBy("file_name").agg(F.count("doc").alias("objects"), F.count_if(F.col("doc").isNull()).alias("rejected"))
    return found, counts


def json_array_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per US array element that is a JSON object, as a variant.  The
    elements that aren't are counted per file, in a table beside the result."""
    run = workspace.new_run_dir(spark, "json_array_scan")
    found, counts = array_elements(stage_us(read_source(spark, source_dir, "us_order_docs")))
    tables.overwrite(counts, workspace.table_path(run, "elements_per_file"))
    return found


def whole_arrays(docs: DataFrame) -> DataFrame:
    """Each file's elements as one array; ``raw_file`` is null if any isn't valid JSON.

    Every element is tested by itself: damaged ones could read as valid together.
    """
    ordered = F.array_sort(F.collect_list(F.struct("doc_index", "doc")))
    per_file = docs.groupBy("file_name").agg(
        F.array_join(F.transform(ordered, lambda x: x["doc"]), ",").alias("body"),
        F.every(F.try_parse_json("doc").isNotNull()).alias("valid"),
        F.count(F.lit(1)).alias("elements"),
    )
    whole = F.when(F.col("valid"), F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]"))))
    return per_file.select("file_name", whole.alias("raw_file"), "elements")


def json_variant_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per US file whose elements are all valid JSON: the whole array as one
    variant and its length.  The other files are listed in a table beside the result."""
    run = workspace.new_run_dir(spark, "json_variant_scan")
    files = tables.overwrite(whole_arrays(read_source(spark, source_dir, "us_order_docs")), workspace.table_path(run, "us_files"))
    tables.overwrite(files.where(F.col("raw_file").isNull()).select("file_name"), workspace.table_path(run, "failed_files"))
    return files.where(F.col("raw_file").isNotNull())


# ---------------------------------------------------------------- curated


def usd(amount: Column, rate: Column) -> Column:
    """``amount`` / ``rate`` rounded half away from zero to 8 decimals; NULL for
    a zero or NULL rate.

    The amount is widened to 8 decimals first, so the quotient is carried to 19
    decimals: closer than any quotient of these scales comes to a rounding tie,
    which makes the single final rounding exact.
    """
    q = F.try_divide(amount.cast("decimal(16,8)"), rate)
    return F.when(rate != 0, q).try_cast("decimal(23,8)")


def curate_feed(orders: DataFrame, rates: DataFrame, feed: str, more: Sequence[str] = ()) -> DataFrame:
    """Paid, delivered orders of one feed with the rate of the exact order date, and
    ``more`` of their columns."""
    cfg = FEEDS[feed]
    kept = orders.where((F.col("payment_status") == "Paid") & (F.col("shipping_status") == "Delivered"))
    rate = rates.select(F.col("date").alias("_rate_date"), F.col(cfg["rate"]).alias("_rate"))
    joined = kept.join(rate, kept.order_dt == rate._rate_date, "left")
    return joined.select(
        "sales_order_key",
        "order_id",
        "order_dt",
        "customer_name",
        "mobile_key",
        F.lit(cfg["country"]).alias("country"),
        F.lit(cfg["region"]).alias("region"),
        "order_quantity",
        F.lit(cfg["currency"]).alias("local_currency"),
        F.col("unit_price").alias("local_unit_price"),
        "promotion_code",
        F.col("final_order_amount").alias("local_final_order_amount"),
        F.col("tax_amount").alias("local_tax_amount"),
        F.col("_rate").cast("decimal(15,7)").alias("exchange_rate"),
        usd(F.col("final_order_amount"), F.col("_rate")).alias("us_total_order_amount"),
        usd(F.col("tax_amount"), F.col("_rate")).alias("usd_tax_amount"),
        "payment_status",
        "shipping_status",
        "payment_method",
        "payment_provider",
        F.col(cfg["contact"]).alias("contact_num"),
        "shipping_address",
        *more,
    )


def curate(india: DataFrame, us: DataFrame, rates: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """The curated table: both feeds under one schema, in USD, nothing de-duplicated."""
    return curate_feed(india, rates, "india", more).unionByName(curate_feed(us, rates, "us", more))


def latest_per_order(loaded: DataFrame) -> DataFrame:
    """One row per order id (NULL as one id), from the most recently landed file."""
    return dedupe.keep_latest(
        loaded, ["order_id"], ["file_last_modified", "file_name", "file_row_number"]
    )


@dataclass
class Sources:
    india: Load
    us: Load
    rates: Load


def load_sources(spark: SparkSession, source_dir: str, run: str) -> Sources:
    return Sources(
        load_india(spark, source_dir, FeedTables.under(run, "in_sales_order")),
        load_us(spark, source_dir, FeedTables.under(run, "us_sales_order")),
        load_rates(spark, source_dir, workspace.table_path(run, "exchange_rate")),
    )


def _curated_into(spark: SparkSession, source_dir: str, run: str, deduped: bool = False) -> DataFrame:
    src = load_sources(spark, source_dir, run)
    india, us = src.india.table, src.us.table
    if deduped:
        india, us = latest_per_order(india), latest_per_order(us)
    name = "final_tbl_deduped" if deduped else "final_tbl"
    return tables.overwrite(curate(india, us, src.rates.table), workspace.table_path(run, name))


def curated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid and delivered orders of both feeds in USD, written as the curated table."""
    return _curated_into(spark, source_dir, workspace.new_run_dir(spark, "curated_sales"))


def curated_sales_deduped(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated table with each order of each feed once, from its latest file."""
    run = workspace.new_run_dir(spark, "curated_sales_deduped")
    return _curated_into(spark, source_dir, run, deduped=True)


# ---------------------------------------------------------------- star

REGION_KEY = ["country", "region"]
PRODUCT_KEY = ["mobile_key"]
CUSTOMER_KEY = ["customer_name", "contact_no", "shipping_address", "country", "region"]
PAYMENT_KEY = ["payment_method", "payment_provider", "country", "region"]


def _dimension(
    values: DataFrame, natural: list[str], pk: str, extra: list[Column] = (), held: DataFrame | None = None
) -> DataFrame:
    """The distinct values with keys; those that ``held`` lacks, keyed after it, if given."""
    distinct, start = values.select(*natural).distinct(), 1
    if held is not None:
        distinct = distinct.join(held.select(*natural), [distinct[c].eqNullSafe(held[c]) for c in natural], "left_anti")
        start = keys.next_key_after(held, pk)
    keyed = keys.sequence_keys(distinct, keys.natural_order(natural), pk, start=start)
    return keyed.select(pk, *natural, *extra, F.lit("Y").alias("isactive"))


def dim_region(curated: DataFrame, held: DataFrame | None = None) -> DataFrame:
    return _dimension(curated, REGION_KEY, "region_id_pk", held=held)


def dim_product(curated: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """One row per mobile_key, cut at '/' into brand, model, color, ram, storage."""
    parts = F.split(F.col("mobile_key"), "/")
    names = ["brand", "model", "color", "ram", "storage"]
    return _dimension(
        curated, PRODUCT_KEY, "product_id_pk", [F.get(parts, i).alias(n) for i, n in enumerate(names)], held
    )


def dim_customer(curated: DataFrame, held: DataFrame | None = None) -> DataFrame:
    return _dimension(curated.withColumnRenamed("contact_num", "contact_no"), CUSTOMER_KEY, "customer_id_pk", held=held)


def dim_payment(curated: DataFrame, held: DataFrame | None = None) -> DataFrame:
    return _dimension(curated, PAYMENT_KEY, "payment_id_pk", held=held)


def _lookup(fact: DataFrame, dim: DataFrame, fact_cols: list[str], dim_cols: list[str], pk: str, fk: str) -> DataFrame:
    d = dim.select(F.col(pk).alias(fk), *[F.col(c).alias(f"_d_{c}") for c in dim_cols])
    cond = [fact[f].eqNullSafe(d[f"_d_{c}"]) for f, c in zip(fact_cols, dim_cols)]
    return fact.join(d, cond, "left").drop(*[f"_d_{c}" for c in dim_cols])


def fact_sales(
    curated: DataFrame, region: DataFrame, product: DataFrame, customer: DataFrame, payment: DataFrame, more: Sequence[str] = ()
) -> DataFrame:
    """One row per curated row with the keys of its four dimension rows
    (natural keys matched with NULL equal to NULL), six measures and ``more`` of its columns."""
    f = curated
    f = _lookup(f, region, REGION_KEY, REGION_KEY, "region_id_pk", "region_id_fk")
    cust_fact = ["customer_name", "contact_num", "shipping_address", "country", "region"]
    f = _lookup(f, customer, cust_fact, CUSTOMER_KEY, "customer_id_pk", "customer_id_fk")
    f = _lookup(f, payment, PAYMENT_KEY, PAYMENT_KEY, "payment_id_pk", "payment_id_fk")
    f = _lookup(f, product, PRODUCT_KEY, PRODUCT_KEY, "product_id_pk", "product_id_fk")
    return f.select(
        F.col("order_id").alias("order_code"),
        "region_id_fk",
        "customer_id_fk",
        "payment_id_fk",
        "product_id_fk",
        "order_quantity",
        F.col("local_final_order_amount").alias("local_total_order_amt"),
        F.col("local_tax_amount").alias("local_tax_amt"),
        "exchange_rate",
        F.col("us_total_order_amount").alias("us_total_order_amt"),
        F.col("usd_tax_amount").alias("usd_tax_amt"),
        *more,
    )


@dataclass
class Star:
    region: DataFrame
    product: DataFrame
    customer: DataFrame
    payment: DataFrame
    fact: DataFrame


def write_star(curated: DataFrame, run: str, more: Sequence[str] = ()) -> Star:
    """Write the four dimensions and the fact of a curated table into ``run``; the fact
    keeps ``more`` of its columns."""

    def p(name: str) -> str:
        return workspace.table_path(run, name)

    region = tables.overwrite(dim_region(curated), p("region_dim"))
    product = tables.overwrite(dim_product(curated), p("product_dim"))
    customer = tables.overwrite(dim_customer(curated), p("customer_dim"))
    payment = tables.overwrite(dim_payment(curated), p("payment_dim"))
    fact = tables.overwrite(fact_sales(curated, region, product, customer, payment, more), p("sales_fact"))
    return Star(region, product, customer, payment, fact)


def _dimension_job(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    run = workspace.new_run_dir(spark, name)
    curated = _curated_into(spark, source_dir, run)
    return tables.overwrite(build(curated), workspace.table_path(run, name))


def sales_dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (country, region) of the curated sales, keyed and active."""
    return _dimension_job(spark, source_dir, "region_dim", dim_region)


def sales_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per mobile_key, split into its five parts, keyed and active."""
    return _dimension_job(spark, source_dir, "product_dim", dim_product)


def sales_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct customer name, contact, address, country and region."""
    return _dimension_job(spark, source_dir, "customer_dim", dim_customer)


def sales_dim_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct payment method, provider, country and region."""
    return _dimension_job(spark, source_dir, "payment_dim", dim_payment)


def _star_job(spark: SparkSession, source_dir: str, name: str) -> tuple[DataFrame, Star]:
    run = workspace.new_run_dir(spark, name)
    curated = _curated_into(spark, source_dir, run)
    return curated, write_star(curated, run)


def sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact: one row per curated row with four dimension keys."""
    return _star_job(spark, source_dir, "sales_fact")[1].fact


def star_audit(star: Star) -> DataFrame:
    """Violations of the star's declared primary, not-null and foreign keys."""
    rules = []
    for df, name, pk in [
        (star.region, "region_dim", "region_id_pk"),
        (star.product, "product_dim", "product_id_pk"),
        (star.customer, "customer_dim", "customer_id_pk"),
        (star.payment, "payment_dim", "payment_id_pk"),
    ]:
        rules += [audit.pk_not_null(df, name, pk), audit.pk_unique(df, name, pk)]
    rules += [
        audit.fk_present(star.fact, "sales_fact", "fk_region", "region_id_fk", star.region, "region_id_pk"),
        audit.fk_present(star.fact, "sales_fact", "fk_customer", "customer_id_fk", star.customer, "customer_id_pk"),
        audit.fk_present(star.fact, "sales_fact", "fk_payment", "payment_id_fk", star.payment, "payment_id_pk"),
        audit.fk_present(star.fact, "sales_fact", "fk_product", "product_id_fk", star.product, "product_id_pk"),
    ]
    return audit.combine(rules)


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of the sales star's declared keys."""
    return star_audit(_star_job(spark, source_dir, "constraint_audit")[1])


def _curated(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return _curated_into(spark, source_dir, workspace.new_run_dir(spark, name))


def sales_missing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid, delivered orders without an exchange rate, per country and date."""
    curated = _curated(spark, source_dir, "sales_missing_rates")
    return (
        curated.where(F.col("exchange_rate").isNull())
        .groupBy("country", "order_dt")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def sales_usd_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly order count, USD revenue and tax per country."""
    curated = _curated(spark, source_dir, "sales_usd_monthly")
    return (
        curated.where(F.col("order_dt").isNotNull())
        .groupBy("country", F.trunc("order_dt", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("us_total_order_amount").cast("decimal(38,8)").alias("usd_total"),
            F.sum("usd_tax_amount").cast("decimal(38,8)").alias("usd_tax"),
            F.count_if(F.col("us_total_order_amount").isNull()).alias("unconverted"),
        )
    )


def sales_by_payment_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and USD revenue per payment method and calendar quarter.

    The sales fact has one row per curated row, and its payment dimension row the
    same method, so the curated rows are grouped without building the star.
    """
    curated = _curated(spark, source_dir, "sales_by_payment_quarter")
    amount = F.col("us_total_order_amount")
    return curated.groupBy(F.trunc("order_dt", "quarter").alias("quarter"), "payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(amount).cast("decimal(38,8)").alias("usd_total"),
        F.count_if(amount.isNull()).alias("unconverted"),
    )


def approx_order_amount_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of USD order amounts per country."""
    curated = _curated(spark, source_dir, "approx_order_amount_quantiles")
    amounts = curated.where(F.col("us_total_order_amount").isNotNull()).select(
        "country", F.col("us_total_order_amount").cast("double").alias("amount")
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("country").agg(q.alias("_q")).select(
        "country",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def sales_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole sales workload on empty targets; rows written per table."""
    run = workspace.new_run_dir(spark, "sales_batch_job")
    src = load_sources(spark, source_dir, run)
    curated = tables.overwrite(
        curate(src.india.table, src.us.table, src.rates.table), workspace.table_path(run, "final_tbl")
    )
    star = write_star(curated, run)
    written = [
        ("in_sales_order", src.india.table, src.india.rejected),
        ("us_sales_order", src.us.table, src.us.rejected),
        ("exchange_rate", src.rates.table, src.rates.rejected),
        ("final_tbl", curated, 0),
        ("region_dim", star.region, 0),
        ("product_dim", star.product, 0),
        ("customer_dim", star.customer, 0),
        ("payment_dim", star.payment, 0),
        ("sales_fact", star.fact, 0),
    ]
    rows = [(name, df.count(), rejected) for name, df, rejected in written]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, rows_rejected bigint")


# Expected results as SQL (DuckDB over the raw tables) for the sales jobs.  Keys are
# numbered in the same orders the jobs use, so whole rows compare.  USD values
# use exact integer arithmetic: with cents A and R = rate x 10^7 the result in
# units of 10^-8 is (2*A*10^13 + R) // (2*R), signs applied afterwards.

SALES_CTE = r"""
itok AS (
  SELECT file_name, line_no, file_modified,
    nullif(nullif(order_id, ''), 'null') AS order_id, nullif(nullif(customer_name, ''), 'null') AS customer_name,
    nullif(nullif(mobile_key, ''), 'null') AS mobile_key, nullif(nullif(quantity, ''), 'null') AS quantity,
    nullif(nullif(unit_price, ''), 'null') AS unit_price, nullif(nullif(total_price, ''), 'null') AS total_price,
    nullif(nullif(promotion_code, ''), 'null') AS promotion_code, nullif(nullif(order_amount, ''), 'null') AS order_amount,
    nullif(nullif(tax, ''), 'null') AS tax, nullif(nullif(order_date, ''), 'null') AS order_date,
    nullif(nullif(payment_status, ''), 'null') AS payment_status, nullif(nullif(shipping_status, ''), 'null') AS shipping_status,
    nullif(nullif(payment_method, ''), 'null') AS payment_method, nullif(nullif(payment_provider, ''), 'null') AS payment_provider,
    nullif(nullif(mobile, ''), 'null') AS mobile, nullif(nullif(delivery_address, ''), 'null') AS delivery_address
  FROM india_orders),
inum AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(quantity AS DECIMAL(38,0)) AS BIGINT) END AS n_quantity,
    CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(unit_price AS DECIMAL(38,0)) END AS n_unit_price,
    CASE WHEN regexp_full_match(total_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(total_price AS DECIMAL(38,0)) END AS n_total_price,
    CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END AS n_order_amount,
    CASE WHEN regexp_full_match(tax, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(tax AS DECIMAL(10,2)) END AS n_tax,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS n_order_date
  FROM itok),
ichk AS (
  SELECT *,
    CASE WHEN quantity IS NOT NULL AND n_quantity IS NULL THEN 'quantity'
         WHEN unit_price IS NOT NULL AND n_unit_price IS NULL THEN 'unit_price'
         WHEN total_price IS NOT NULL AND n_total_price IS NULL THEN 'total_price'
         WHEN order_amount IS NOT NULL AND n_order_amount IS NULL THEN 'order_amount'
         WHEN tax IS NOT NULL AND n_tax IS NULL THEN 'tax'
         WHEN order_date IS NOT NULL AND n_order_date IS NULL THEN 'order_date' END AS bad_field
  FROM inum),
ifiles AS (
  SELECT file_name, file_modified, row_number() OVER (ORDER BY file_modified, file_name) AS file_index
  FROM (SELECT DISTINCT file_name, file_modified FROM india_orders)),
in_sales_order AS (
  SELECT (f.file_index * 4294967296 + ichk.line_no)::BIGINT AS sales_order_key,
    order_id, customer_name, mobile_key, n_quantity AS order_quantity, n_unit_price AS unit_price,
    n_total_price AS order_value, promotion_code, n_order_amount AS final_order_amount, n_tax AS tax_amount,
    n_order_date AS order_dt, payment_status, shipping_status, payment_method, payment_provider, mobile,
    delivery_address AS shipping_address, ichk.file_name, line_no AS file_row_number,
    ichk.file_modified AS file_last_modified
  FROM ichk JOIN ifiles f ON ichk.file_name = f.file_name AND ichk.file_modified = f.file_modified
  WHERE bad_field IS NULL),
ujson AS (
  SELECT file_name, doc_index, file_modified, doc,
    CASE WHEN json_valid(doc) AND ltrim(doc) LIKE '{%' THEN doc::JSON END AS j FROM us_order_docs),
utxt AS (
  SELECT file_name, doc_index, file_modified, doc, j,
    json_extract_string(j, '$."Order ID"') AS order_id, json_extract_string(j, '$."Customer Name"') AS customer_name,
    json_extract_string(j, '$."Mobile Model"') AS mobile_key, json_extract_string(j, '$."Quantity"') AS quantity,
    json_extract_string(j, '$."Price per Unit"') AS unit_price, json_extract_string(j, '$."Total Price"') AS total_price,
    json_extract_string(j, '$."Promotion Code"') AS promotion_code, json_extract_string(j, '$."Order Amount"') AS order_amount,
    json_extract_string(j, '$."Tax"') AS tax, json_extract_string(j, '$."Order Date"') AS order_date,
    json_extract_string(j, '$."Payment Status"') AS payment_status, json_extract_string(j, '$."Shipping Status"') AS shipping_status,
    json_extract_string(j, '$."Payment Method"') AS payment_method, json_extract_string(j, '$."Payment Provider"') AS payment_provider,
    json_extract_string(j, '$."Phone"') AS phone, json_extract_string(j, '$."Delivery Address"') AS shipping_address
  FROM ujson),
unum AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(quantity AS DECIMAL(38,0)) AS BIGINT) END AS n_quantity,
    CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(unit_price AS DECIMAL(38,0)) END AS n_unit_price,
    CASE WHEN regexp_full_match(total_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(total_price AS DECIMAL(38,0)) END AS n_total_price,
    CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(order_amount AS DECIMAL(10,2)) END AS n_order_amount,
    CASE WHEN regexp_full_match(tax, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(tax AS DECIMAL(10,2)) END AS n_tax,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS n_order_date
  FROM utxt),
uchk AS (
  SELECT *, j IS NULL
    OR (quantity IS NOT NULL AND n_quantity IS NULL) OR (unit_price IS NOT NULL AND n_unit_price IS NULL)
    OR (total_price IS NOT NULL AND n_total_price IS NULL) OR (order_amount IS NOT NULL AND n_order_amount IS NULL)
    OR (tax IS NOT NULL AND n_tax IS NULL) OR (order_date IS NOT NULL AND n_order_date IS NULL) AS is_bad
  FROM unum),
ufiles AS (
  SELECT file_name, file_modified, row_number() OVER (ORDER BY file_modified, file_name) AS file_index
  FROM (SELECT DISTINCT file_name, file_modified FROM us_order_docs)),
us_sales_order AS (
  SELECT (f.file_index * 4294967296 + uchk.doc_index + 1)::BIGINT AS sales_order_key,
    order_id, customer_name, mobile_key, n_quantity AS order_quantity, n_unit_price AS unit_price,
    n_total_price AS order_value, promotion_code, n_order_amount AS final_order_amount, n_tax AS tax_amount,
    n_order_date AS order_dt, payment_status, shipping_status, payment_method, payment_provider, phone,
    shipping_address, uchk.file_name, (doc_index + 1)::BIGINT AS file_row_number,
    uchk.file_modified AS file_last_modified
  FROM uchk JOIN ufiles f ON uchk.file_name = f.file_name AND uchk.file_modified = f.file_modified
  WHERE NOT is_bad),
rtok AS (
  SELECT nullif(nullif(rate_date, ''), 'null') AS rate_date,
    nullif(nullif(usd2usd, ''), 'null') AS usd2usd, nullif(nullif(usd2eu, ''), 'null') AS usd2eu,
    nullif(nullif(usd2can, ''), 'null') AS usd2can, nullif(nullif(usd2uk, ''), 'null') AS usd2uk,
    nullif(nullif(usd2inr, ''), 'null') AS usd2inr, nullif(nullif(usd2jp, ''), 'null') AS usd2jp
  FROM fx_rates),
rnum AS (
  SELECT *,
    CASE WHEN regexp_full_match(rate_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(rate_date, '%d-%m-%Y')::DATE END AS n_date,
    CASE WHEN regexp_full_match(usd2usd, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(usd2usd AS DECIMAL(10,7)) END AS n_usd2usd,
    CASE WHEN regexp_full_match(usd2eu, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(usd2eu AS DECIMAL(10,7)) END AS n_usd2eu,
    CASE WHEN regexp_full_match(usd2can, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(usd2can AS DECIMAL(10,7)) END AS n_usd2can,
    CASE WHEN regexp_full_match(usd2uk, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(usd2uk AS DECIMAL(10,7)) END AS n_usd2uk,
    CASE WHEN regexp_full_match(usd2inr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(usd2inr AS DECIMAL(10,7)) END AS n_usd2inr,
    CASE WHEN regexp_full_match(usd2jp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(usd2jp AS DECIMAL(10,7)) END AS n_usd2jp
  FROM rtok),
exchange_rate AS (
  SELECT n_date AS date, n_usd2usd AS usd2usd, n_usd2eu AS usd2eu, n_usd2can AS usd2can,
         n_usd2uk AS usd2uk, n_usd2inr AS usd2inr, n_usd2jp AS usd2jp
  FROM rnum
  WHERE (rate_date IS NULL OR n_date IS NOT NULL) AND (usd2usd IS NULL OR n_usd2usd IS NOT NULL)
    AND (usd2eu IS NULL OR n_usd2eu IS NOT NULL) AND (usd2can IS NULL OR n_usd2can IS NOT NULL)
    AND (usd2uk IS NULL OR n_usd2uk IS NOT NULL) AND (usd2inr IS NULL OR n_usd2inr IS NOT NULL)
    AND (usd2jp IS NULL OR n_usd2jp IS NOT NULL)),
conv AS (
  SELECT o.*, 'IND' AS country, 'APAC' AS region, 'INR' AS local_currency, r.usd2inr AS rate, o.mobile AS contact_num
  FROM in_sales_order o LEFT JOIN exchange_rate r ON o.order_dt = r.date
  WHERE o.payment_status = 'Paid' AND o.shipping_status = 'Delivered'),
convu AS (
  SELECT o.*, 'US' AS country, 'NA' AS region, 'USD' AS local_currency, r.usd2usd AS rate, o.phone AS contact_num
  FROM us_sales_order o LEFT JOIN exchange_rate r ON o.order_dt = r.date
  WHERE o.payment_status = 'Paid' AND o.shipping_status = 'Delivered'),
both_feeds AS (
  SELECT sales_order_key, order_id, order_dt, customer_name, mobile_key, country, region, order_quantity,
         local_currency, unit_price, promotion_code, final_order_amount, tax_amount, rate, payment_status,
         shipping_status, payment_method, payment_provider, contact_num, shipping_address FROM conv
  UNION ALL
  SELECT sales_order_key, order_id, order_dt, customer_name, mobile_key, country, region, order_quantity,
         local_currency, unit_price, promotion_code, final_order_amount, tax_amount, rate, payment_status,
         shipping_status, payment_method, payment_provider, contact_num, shipping_address FROM convu),
final_tbl AS (
  SELECT sales_order_key, order_id, order_dt, customer_name, mobile_key, country, region, order_quantity,
    local_currency, unit_price AS local_unit_price, promotion_code,
    final_order_amount AS local_final_order_amount, tax_amount AS local_tax_amount,
    rate::DECIMAL(15,7) AS exchange_rate,
    CASE WHEN rate <> 0 THEN TRY_CAST(
      (sign(final_order_amount) * sign(rate) *
       ((2 * abs((final_order_amount * 100)::HUGEINT) * 10000000000000 + abs((rate * 10000000)::HUGEINT))
        // (2 * abs((rate * 10000000)::HUGEINT))))::DECIMAL(38,0) * 0.00000001::DECIMAL(38,8)
      AS DECIMAL(23,8)) END AS us_total_order_amount,
    CASE WHEN rate <> 0 THEN TRY_CAST(
      (sign(tax_amount) * sign(rate) *
       ((2 * abs((tax_amount * 100)::HUGEINT) * 10000000000000 + abs((rate * 10000000)::HUGEINT))
        // (2 * abs((rate * 10000000)::HUGEINT))))::DECIMAL(38,0) * 0.00000001::DECIMAL(38,8)
      AS DECIMAL(23,8)) END AS usd_tax_amount,
    payment_status, shipping_status, payment_method, payment_provider, contact_num, shipping_address
  FROM both_feeds),
region_dim AS (
  SELECT row_number() OVER (ORDER BY country ASC NULLS LAST, region ASC NULLS LAST)::BIGINT AS region_id_pk,
         country, region, 'Y' AS isactive
  FROM (SELECT DISTINCT country, region FROM final_tbl)),
product_dim AS (
  SELECT row_number() OVER (ORDER BY mobile_key ASC NULLS LAST)::BIGINT AS product_id_pk, mobile_key,
    string_split(mobile_key, '/')[1] AS brand, string_split(mobile_key, '/')[2] AS model,
    string_split(mobile_key, '/')[3] AS color, string_split(mobile_key, '/')[4] AS ram,
    string_split(mobile_key, '/')[5] AS storage, 'Y' AS isactive
  FROM (SELECT DISTINCT mobile_key FROM final_tbl)),
customer_dim AS (
  SELECT row_number() OVER (ORDER BY customer_name ASC NULLS LAST, contact_no ASC NULLS LAST,
           shipping_address ASC NULLS LAST, country ASC NULLS LAST, region ASC NULLS LAST)::BIGINT AS customer_id_pk,
         customer_name, contact_no, shipping_address, country, region, 'Y' AS isactive
  FROM (SELECT DISTINCT customer_name, contact_num AS contact_no, shipping_address, country, region FROM final_tbl)),
payment_dim AS (
  SELECT row_number() OVER (ORDER BY payment_method ASC NULLS LAST, payment_provider ASC NULLS LAST,
           country ASC NULLS LAST, region ASC NULLS LAST)::BIGINT AS payment_id_pk,
         payment_method, payment_provider, country, region, 'Y' AS isactive
  FROM (SELECT DISTINCT payment_method, payment_provider, country, region FROM final_tbl)),
sales_fact AS (
  SELECT f.order_id AS order_code, r.region_id_pk AS region_id_fk, c.customer_id_pk AS customer_id_fk,
         p.payment_id_pk AS payment_id_fk, d.product_id_pk AS product_id_fk, f.order_quantity,
         f.local_final_order_amount AS local_total_order_amt, f.local_tax_amount AS local_tax_amt,
         f.exchange_rate, f.us_total_order_amount AS us_total_order_amt, f.usd_tax_amount AS usd_tax_amt
  FROM final_tbl f
  LEFT JOIN region_dim r ON f.country IS NOT DISTINCT FROM r.country AND f.region IS NOT DISTINCT FROM r.region
  LEFT JOIN customer_dim c ON f.customer_name IS NOT DISTINCT FROM c.customer_name
    AND f.contact_num IS NOT DISTINCT FROM c.contact_no AND f.shipping_address IS NOT DISTINCT FROM c.shipping_address
    AND f.country IS NOT DISTINCT FROM c.country AND f.region IS NOT DISTINCT FROM c.region
  LEFT JOIN payment_dim p ON f.payment_method IS NOT DISTINCT FROM p.payment_method
    AND f.payment_provider IS NOT DISTINCT FROM p.payment_provider
    AND f.country IS NOT DISTINCT FROM p.country AND f.region IS NOT DISTINCT FROM p.region
  LEFT JOIN product_dim d ON f.mobile_key IS NOT DISTINCT FROM d.mobile_key)
"""

INDIA_ORDERS_LOAD_SQL = "WITH " + SALES_CTE + " SELECT * FROM in_sales_order"
US_ORDERS_LOAD_SQL = "WITH " + SALES_CTE + " SELECT * FROM us_sales_order"
FX_RATES_LOAD_SQL = "WITH " + SALES_CTE + " SELECT * FROM exchange_rate"
CURATED_SALES_SQL = "WITH " + SALES_CTE + " SELECT * FROM final_tbl"
SALES_DIM_REGION_SQL = "WITH " + SALES_CTE + " SELECT * FROM region_dim"
SALES_DIM_PRODUCT_SQL = "WITH " + SALES_CTE + " SELECT * FROM product_dim"
SALES_DIM_CUSTOMER_SQL = "WITH " + SALES_CTE + " SELECT * FROM customer_dim"
SALES_DIM_PAYMENT_SQL = "WITH " + SALES_CTE + " SELECT * FROM payment_dim"
SALES_FACT_SQL = "WITH " + SALES_CTE + " SELECT * FROM sales_fact"

LOAD_SKIP_BAD_ROWS_SQL = (
    "WITH " + SALES_CTE + """
SELECT file_name, line_no, bad_field,
  CASE bad_field WHEN 'quantity' THEN quantity WHEN 'unit_price' THEN unit_price
    WHEN 'total_price' THEN total_price WHEN 'order_amount' THEN order_amount
    WHEN 'tax' THEN tax WHEN 'order_date' THEN order_date END AS bad_value
FROM ichk WHERE bad_field IS NOT NULL"""
)

LOAD_AUDIT_BY_FILE_SQL = (
    "WITH " + SALES_CTE + """
SELECT file_name, file_modified, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE bad_field IS NULL)::BIGINT AS loaded,
  count(*) FILTER (WHERE bad_field IS NOT NULL)::BIGINT AS rejected
FROM ichk GROUP BY file_name, file_modified"""
)

US_LOAD_AUDIT_BY_FILE_SQL = (
    "WITH " + SALES_CTE + """
SELECT file_name, file_modified, count(*)::BIGINT AS docs,
  count(*) FILTER (WHERE NOT is_bad)::BIGINT AS loaded,
  count(*) FILTER (WHERE is_bad)::BIGINT AS rejected
FROM uchk GROUP BY file_name, file_modified"""
)

LOAD_POSITIONAL_SQL = (
    "WITH " + SALES_CTE + """
SELECT order_id, customer_name, mobile_key, order_quantity, unit_price, order_value, promotion_code,
  final_order_amount, tax_amount, order_dt, payment_status, shipping_status, payment_method,
  payment_provider, mobile, shipping_address AS delivery_address
FROM in_sales_order"""
)

LOAD_ONCE_SQL = (
    "WITH " + SALES_CTE + """
SELECT file_name, (2 * count(*))::BIGINT AS target_rows FROM in_sales_order GROUP BY file_name"""
)

DEDUPE_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
    ORDER BY file_modified DESC, file_name DESC, line_no DESC) AS rn FROM india_orders)
WHERE rn = 1
"""

SALES_MISSING_RATES_SQL = (
    "WITH " + SALES_CTE + """
SELECT country, order_dt, count(*)::BIGINT AS orders FROM final_tbl
WHERE exchange_rate IS NULL GROUP BY country, order_dt"""
)

SALES_USD_MONTHLY_SQL = (
    "WITH " + SALES_CTE + """
SELECT country, date_trunc('month', order_dt)::DATE AS month, count(*)::BIGINT AS orders,
  sum(us_total_order_amount)::DECIMAL(38,8) AS usd_total, sum(usd_tax_amount)::DECIMAL(38,8) AS usd_tax,
  count(*) FILTER (WHERE us_total_order_amount IS NULL)::BIGINT AS unconverted
FROM final_tbl WHERE order_dt IS NOT NULL GROUP BY 1, 2"""
)

CONSTRAINT_AUDIT_SQL = (
    "WITH " + SALES_CTE + """
SELECT 'region_dim' AS table_name, 'pk_not_null' AS rule, count(*) FILTER (WHERE region_id_pk IS NULL)::BIGINT AS violations FROM region_dim
UNION ALL SELECT 'region_dim', 'pk_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM region_dim WHERE region_id_pk IS NOT NULL GROUP BY region_id_pk)
UNION ALL SELECT 'product_dim', 'pk_not_null', count(*) FILTER (WHERE product_id_pk IS NULL) FROM product_dim
UNION ALL SELECT 'product_dim', 'pk_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM product_dim WHERE product_id_pk IS NOT NULL GROUP BY product_id_pk)
UNION ALL SELECT 'customer_dim', 'pk_not_null', count(*) FILTER (WHERE customer_id_pk IS NULL) FROM customer_dim
UNION ALL SELECT 'customer_dim', 'pk_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM customer_dim WHERE customer_id_pk IS NOT NULL GROUP BY customer_id_pk)
UNION ALL SELECT 'payment_dim', 'pk_not_null', count(*) FILTER (WHERE payment_id_pk IS NULL) FROM payment_dim
UNION ALL SELECT 'payment_dim', 'pk_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM payment_dim WHERE payment_id_pk IS NOT NULL GROUP BY payment_id_pk)
UNION ALL SELECT 'sales_fact', 'fk_region', count(*) FROM sales_fact WHERE region_id_fk IS NULL OR region_id_fk NOT IN (SELECT region_id_pk FROM region_dim)
UNION ALL SELECT 'sales_fact', 'fk_customer', count(*) FROM sales_fact WHERE customer_id_fk IS NULL OR customer_id_fk NOT IN (SELECT customer_id_pk FROM customer_dim)
UNION ALL SELECT 'sales_fact', 'fk_payment', count(*) FROM sales_fact WHERE payment_id_fk IS NULL OR payment_id_fk NOT IN (SELECT payment_id_pk FROM payment_dim)
UNION ALL SELECT 'sales_fact', 'fk_product', count(*) FROM sales_fact WHERE product_id_fk IS NULL OR product_id_fk NOT IN (SELECT product_id_pk FROM product_dim)"""
)

# The de-duplicated curated table: each feed keeps one row per order id (NULL
# as one id), the latest by file time, file name and row; otherwise as above.
CURATED_SALES_DEDUPED_SQL = (
    "WITH "
    + SALES_CTE.replace("FROM in_sales_order o LEFT JOIN", "FROM in_latest o LEFT JOIN")
    .replace("FROM us_sales_order o LEFT JOIN", "FROM us_latest o LEFT JOIN")
    .replace(
        "rtok AS (",
        """in_latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
    ORDER BY file_last_modified DESC, file_name DESC, file_row_number DESC) AS rn FROM in_sales_order)
  WHERE rn = 1),
us_latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
    ORDER BY file_last_modified DESC, file_name DESC, file_row_number DESC) AS rn FROM us_sales_order)
  WHERE rn = 1),
rtok AS (""",
    )
    + " SELECT * FROM final_tbl"
)

SALES_BY_PAYMENT_QUARTER_SQL = (
    "WITH " + SALES_CTE + """
SELECT date_trunc('quarter', order_dt)::DATE AS quarter, payment_method, count(*) AS orders,
  sum(us_total_order_amount) AS usd_total, count(*) FILTER (WHERE us_total_order_amount IS NULL) AS unconverted
FROM final_tbl GROUP BY ALL"""
)
