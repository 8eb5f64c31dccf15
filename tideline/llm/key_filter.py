"""Leaving out rows that a join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the filter: its size is fixed, whatever the number of keys.
BITS = 1 << 24


def with_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """``rows`` without most of those whose ``on`` isn't in ``keys``.

    A bit per hash value says whether a key may be there, so no row with a key is
    lost, and a join must still drop the few others that remain.  With more keys
    than bits the filter lets everything through.  It is 262,144 words long at
    most, and so it is broadcast.  Null keys are left out.
    """

    def spot(column):
        return F.xxhash64(column).bitwiseAND(F.lit(BITS - 1))

    at = spot(F.col(on))
    words = keys.filter(F.col(on).isNotNull()).groupBy(F.shiftright(at, 6).alias("_word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(xxhash64(`{on}`) & 63 as int))")).alias("_bits")
    )
    hit = F.expr(f"shiftleft(1L, cast(xxhash64(`{on}`) & 63 as int)) & _bits") != 0
    return (
        rows.filter(F.col(on).isNotNull()).withColumn("_word", F.shiftright(at, 6))
        .join(F.broadcast(words), "_word").filter(hit).drop("_word", "_bits")
    )
