"""Audits of declared keys that Parquet tables do not enforce.

Each rule is one aggregate or anti-join over the tables; the result is a small
``(table_name, rule, violations)`` DataFrame with a row for every rule, zeros
included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rule(df: DataFrame, table: str, rule: str, count_col) -> DataFrame:
    return df.agg(count_col.alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
    )


def pk_not_null(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows with a NULL key."""
    return _rule(df, table, "pk_not_null", F.count_if(F.col(key).isNull()))


def pk_unique(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose non-null key occurs more than once."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return _rule(counts, table, "pk_unique", F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)))


def fk_present(fact: DataFrame, table: str, rule: str, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    """Fact rows whose key is NULL or absent from the dimension."""
    keys = dim.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    missing = fact.select(fk).join(keys, F.col(fk) == F.col("_pk"), "left_anti")
    return _rule(missing, table, rule, F.count(F.lit(1)))


def combine(rules: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, rules)
