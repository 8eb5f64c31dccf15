"""Keep one row per key.

``keep_latest`` picks, per key, the row that is greatest in a list of order
columns.  It is a ``max`` over a struct led by the order columns, an aggregate
that combines partially before the shuffle, so a key holding a large share of
the rows is reduced on every task instead of being gathered into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (NULL as one value): the greatest in ``order``.

    ``order`` should identify a row within its key, as lineage columns do.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(
        *[(F.col(c) if c in keys else F.col(f"_best.{c}")).alias(c) for c in df.columns]
    )
