"""Landed files, and the file that a row comes from."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import workspace


@contextmanager
def many_files(spark: SparkSession) -> Iterator[None]:
    """Readers of small files take many of them in a task, both to look them up and to
    read them.  By default every file is looked up by a task of its own, and opening
    one counts like reading 4 MB."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "64k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def utc_wall_clock(ts: Column, spark: SparkSession) -> Column:
    """A TIMESTAMP as the UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts.cast("timestamp_ntz"))


def file_columns(base: str, spark: SparkSession) -> list[Column]:
    """``path`` (relative to ``base``), ``modified`` (UTC) and ``size`` (bytes on
    storage) of the file that a row with ``_metadata`` comes from."""
    path = F.col("_metadata.file_path")
    return [
        F.when(path.startswith(base), F.substring(path, len(base) + 1, 1 << 30)).otherwise(path).alias("path"),
        utc_wall_clock(F.col("_metadata.file_modification_time"), spark).alias("modified"),
        F.col("_metadata.file_size").alias("size"),
    ]


def landed_files(spark: SparkSession, stage: str) -> DataFrame:
    """Name below the stage, size and time of every file in it; contents aren't read."""
    base = workspace.qualified(spark, stage).rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(stage)
    path, modified, size = file_columns(base, spark)
    found = files.select(path.alias("file_name"), size.alias("file_size"), modified.alias("file_last_modified"))
    # Readers leave out files without a byte.
    empty = spark.createDataFrame(list(workspace.empty_files(spark, stage)), "file_name string, millis bigint")
    time = utc_wall_clock(F.timestamp_millis("millis"), spark)
    return found.unionByName(empty.select("file_name", F.lit(0).cast("bigint").alias("file_size"), time.alias("file_last_modified")))
