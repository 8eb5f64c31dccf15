"""Path tables stored as Parquet.

A table is a folder of Parquet files.  Appends add files.  New content for a whole
table is written beside it and takes its place when it is complete, so a write that
breaks leaves the old table as it was, and a query may rewrite a table it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideline import workspace


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a path table; ``schema`` lets an empty table be read back."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _check_replaceable(spark: SparkSession, path: str) -> None:
    """Replacing a table removes its files, so an existing table may be
    replaced only inside a run folder made by this process."""
    if workspace.exists(spark, path) and not workspace.made_in_this_run(spark, path):
        raise ValueError(f"refusing to replace {path}: not inside a run folder made by this process")


def create_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create (or empty) the table at ``path`` with ``schema`` and no rows."""
    return overwrite(spark.createDataFrame([], schema), path)


def append(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` to the table at ``path``."""
    df.write.mode("append").parquet(path)


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Write ``df``, which may read the same table, as the whole content of the
    table at ``path`` and read it back."""
    spark = df.sparkSession
    _check_replaceable(spark, path)
    incoming, old = (f"{path.rstrip('/')}__{name}_{uuid.uuid4().hex[:8]}" for name in ("new", "old"))
    df.write.parquet(incoming)
    replaced = workspace.exists(spark, path)
    if replaced and not workspace.rename(spark, path, old):
        raise RuntimeError(f"could not move {path} aside")
    if not workspace.rename(spark, incoming, path):
        if replaced:
            workspace.rename(spark, old, path)
        raise RuntimeError(f"could not put the new content of {path} in place")
    if replaced:
        workspace.delete_dir(spark, old)
    return read_table(spark, path, df.schema)


def truncate(spark: SparkSession, path: str) -> DataFrame:
    """Remove every row of the table at ``path`` and keep its schema."""
    schema = read_table(spark, path).schema
    return create_table(spark, path, schema)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read in fewer partitions than the cluster has cores.

    Parsing text is CPU-bound; a small file read as one partition would be
    parsed by one task.  Inputs that already have enough partitions are
    returned unchanged, so large inputs are never shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
