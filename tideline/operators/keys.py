"""Surrogate keys.

``sequence_keys`` numbers rows 1..n (or from ``start``) in a fixed total order
without pulling the data into one task: the rows are range-partitioned on the
order, sorted within each range, numbered locally, and each range is shifted
by the row counts of the ranges before it.  The numbered ranges are written
once as a table in the shared work folder, so the counts and the rows agree
even if a task is recomputed.  The per-range counts have one row
per partition, a size known in advance, so they are broadcast.  The numbering
equals ``row_number() OVER (ORDER BY ...)`` however the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline import workspace

_PART = "_key_part"
_MONO = "_key_mono"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sequence_keys(
    df: DataFrame,
    order: Sequence[Column],
    key: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering the rows of ``df`` from ``start`` in ``order``.

    ``order`` must be a total order of the rows (for example every natural key
    column of a distinct set) for the keys to be reproducible.  ``start`` may be
    a literal or a column computed from an earlier table, such as its max key + 1.
    """
    n = _partitions(df, partitions)
    spark = df.sparkSession
    ranged_path = workspace.new_run_dir(spark, "keys") + "/ranged"
    (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
        .write.parquet(ranged_path)
    )
    ranged = spark.read.parquet(ranged_path)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(key, (start_col + F.col("_offset") + local).cast("bigint"))
        .drop(_PART, _MONO, "_offset")
    )


def natural_order(columns: Sequence[str]) -> list[Column]:
    """Ascending order on ``columns`` with NULLs last: a total order of distinct rows."""
    return [F.col(c).asc_nulls_last() for c in columns]


def next_key_after(existing: DataFrame, key: str) -> Column:
    """Scalar column: one more than the largest ``key`` of ``existing`` (1 if empty)."""
    return F.lit(1) + F.coalesce(
        F.lit(existing.agg(F.max(key)).first()[0]), F.lit(0)
    )
