"""Ranking building blocks: ties at the top of each group, the top k rows,
and the previous value of an ordered series that defaults to the row's own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_ties(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the greatest non-null ``value`` of
    their group; all tied rows are kept.  With no groups the maximum is global.

    The maxima come from a two-phase aggregate and are joined back on
    (groups, value), so no group is ever sorted or gathered in one task.
    """
    best = df.groupBy(*groups).agg(F.max(value).alias("_best"))
    cond = [df[g].eqNullSafe(best[g]) for g in groups] + [df[value] == best["_best"]]
    return df.join(best, cond, "left_semi")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-task top-k and one merge."""
    return df.orderBy(*order).limit(k)


def previous_or_own(value: str, partition: Sequence[str], order: Sequence[str]) -> Column:
    """Previous row's ``value`` in the window; the first row gets its own value.

    Unlike ``coalesce(lag(x), x)`` a previous row whose value is NULL gives NULL.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return F.when(F.row_number().over(w) == 1, F.col(value)).otherwise(
        F.lag(value, 1).over(w)
    )
