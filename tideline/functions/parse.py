"""Strict, never-failing parsers for text fields.

Raw feeds hold every value as text.  A load types them with these expressions,
which give NULL instead of raising for text that does not read, so that a job
can tell a bad value (non-null text that parses to NULL) from a missing one.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that loads treat as a missing value: the empty field and the word null.
DEFAULT_NULL_TOKENS = ("", "null")

# A plain decimal number: optional sign, digits and at most one decimal point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> Column:
    """NULL when the text equals one of ``tokens`` exactly, else the text."""
    c = _col(c)
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens) | c.isNull(), c)


def plain_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal(precision, scale) of plain decimal text, rounded half away from
    zero; NULL for other text or a value that does not fit."""
    c = _col(c)
    return F.when(
        c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})")
    )


def rounded_long(c: Column | str) -> Column:
    """Bigint of plain decimal text, rounded half away from zero."""
    return plain_decimal(c, 38, 0).try_cast("bigint")


def plain_integer(c: Column | str) -> Column:
    """Bigint of an optional sign and digits; NULL for anything else or overflow."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("bigint"))


def truncated_int(c: Column | str) -> Column:
    """Int of plain decimal text with any fraction dropped toward zero."""
    c = _col(c)
    whole = F.regexp_replace(c, r"(?s)\..*", "")
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(c.rlike(PLAIN_DECIMAL), whole.try_cast("int"))


def strict_date(c: Column | str, layout: str) -> Column:
    """Date of text in exactly ``layout``; NULL for other text or impossible dates."""
    return F.try_to_date(_col(c), layout)


def mixed_layout_date(c: Column | str) -> Column:
    """Date of text in either of two layouts: ``M/d/yyyy`` when the text holds a
    slash, otherwise ``MM-dd-yyyy``."""
    c = _col(c)
    return F.when(c.contains("/"), strict_date(c, "M/d/yyyy")).otherwise(
        strict_date(c, "MM-dd-yyyy")
    )


def fails(raw: Column | str, parsed: Column) -> Column:
    """True when a non-null input gave a NULL parse: the value is bad."""
    return _col(raw).isNotNull() & parsed.isNull()


def percent_change(now: Column, before: Column) -> Column:
    """The change from ``before`` to ``now`` as text such as '-12.50%'; NULL if
    ``before`` is zero.

    Both have four decimals, so the quotient of whole numbers and its remainder
    settle the second decimal exactly, half away from zero.
    """
    change = ((now - before) * 10000).cast("decimal(38,0)")
    base = F.abs(before * 10000).cast("decimal(38,0)")
    twice = F.call_function("div", F.abs(change) * 20000 + base, F.when(base != 0, base * 2))
    sign = F.when((change < 0) != (before < 0), -1).otherwise(1)
    fixed = (twice * sign).cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    return F.concat(fixed.cast("decimal(38,2)").cast("string"), F.lit("%"))
