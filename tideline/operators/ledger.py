"""Load ledgers: which files a table has already loaded.

A file is identified by (file_name, file_size, file_last_modified).  A load
skips files already in the ledger unless forced.  It writes its rows to folders
named for the load, and recording its files is what commits it: their ledger rows
appear together, by the rename of a folder.  Rows of a load that the ledger doesn't
name are never read, so a load that broke at any point can run again and neither
loses nor doubles a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tideline import workspace
from tideline.operators import tables

IDENTITY = ["file_name", "file_size", "file_last_modified"]

LEDGER_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("file_size", LongType()),
        StructField("file_last_modified", TimestampNTZType()),
        StructField("rows_loaded", LongType()),
        StructField("rows_rejected", LongType()),
        StructField("load_id", StringType()),
    ]
)


def new_load() -> str:
    """The id of a new load."""
    return f"load-{uuid.uuid4().hex}"


def read_ledger(spark: SparkSession, path: str, more: StructType | None = None) -> DataFrame:
    """The ledger at ``path``, with its ``more`` columns; empty when no load has
    recorded files yet."""
    schema = StructType([*LEDGER_SCHEMA.fields, *(more.fields if more else [])])
    if not workspace.exists(spark, path):
        return spark.createDataFrame([], schema)
    return tables.read_table(spark, path, schema).select(*schema.names)


def _same_file(a: DataFrame, b: DataFrame):
    return [a[c].eqNullSafe(b[c]) for c in IDENTITY]


def pending(staged: DataFrame, ledger: DataFrame, force: bool) -> DataFrame:
    """Rows of ``staged`` whose file is not yet in ``ledger`` (all rows if forced)."""
    if force or ledger.isEmpty():
        return staged
    seen = ledger.select(*IDENTITY).distinct()
    return staged.join(seen, _same_file(staged, seen), "left_anti")


def committed(spark: SparkSession, path: str, ledger: DataFrame) -> DataFrame | None:
    """The rows at ``path`` of loads that the ledger has recorded; None before the first load.

    The ids, one per load, become a partition filter.  Only these folders are read,
    and a table read before and after a load stays two tables within one query.
    """
    if not workspace.exists(spark, path):
        return None
    loads = sorted(r.load_id for r in ledger.select("load_id").distinct().toLocalIterator())
    return spark.read.parquet(path).filter(F.col("load_id").isin(loads)).drop("load_id")


def commit(rows: DataFrame, path: str, load_id: str) -> None:
    """Add ``rows`` to the ledger at ``path`` under ``load_id``: all of them or none."""
    incoming = f"{path}/_incoming-{load_id}"
    rows.write.parquet(incoming)
    if not workspace.rename(rows.sparkSession, incoming, f"{path}/load_id={load_id}"):
        raise RuntimeError(f"could not record {load_id}")


def record(per_file: DataFrame, path: str, load_id: str, more: StructType | None = None) -> None:
    """Commit a load of files, with one ledger row for each."""
    fields = [f for f in LEDGER_SCHEMA if f.name != "load_id"] + (more.fields if more else [])
    commit(per_file.select(*[F.col(f.name).cast(f.dataType) for f in fields]), path, load_id)
