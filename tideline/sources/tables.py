"""Reading the raw feed tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
