"""Typed loads of text rows with bad-row quarantine.

A load spec lists target columns with the raw text they come from and a kind.
``typed_rows`` parses every field at once and marks a row bad when a non-null
value does not read as its kind; the first failing field, in spec order, is
kept with its text so rejected rows can be quarantined and explained.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import parse

BAD_FIELD = "_bad_field"
BAD_VALUE = "_bad_value"


@dataclass(frozen=True)
class Field:
    """One target column: its name, the raw text and the kind to read it as.

    Kinds: ``text``, ``bigint`` (plain decimal rounded half away from zero),
    ``integer`` (sign and digits only), ``decimal(p,s)`` and ``date:<layout>``.
    ``label`` names the field in quarantine rows (defaults to the raw column).
    """

    name: str
    source: str
    kind: str = "text"
    label: str | None = None


def parse_kind(raw: Column, kind: str) -> Column:
    """Parse text ``raw`` as ``kind``; NULL when it does not read."""
    if kind == "text":
        return raw
    if kind == "bigint":
        return parse.rounded_long(raw)
    if kind == "integer":
        return parse.plain_integer(raw)
    if kind.startswith("decimal("):
        p, s = kind[len("decimal("):-1].split(",")
        return parse.plain_decimal(raw, int(p), int(s))
    if kind.startswith("date:"):
        return parse.strict_date(raw, kind[len("date:"):])
    raise ValueError(f"unknown field kind {kind!r}")


def typed_rows(
    df: DataFrame,
    fields: Sequence[Field],
    keep: Iterable[str] = (),
    null_tokens: Iterable[str] = parse.DEFAULT_NULL_TOKENS,
    prechecks: Sequence[tuple[Column, str, Column]] = (),
) -> DataFrame:
    """Typed columns of ``fields`` plus ``keep`` columns, ``_bad_field`` and
    ``_bad_value`` (both NULL for a good row).

    ``prechecks`` are (condition, label, value) triples tested before the
    fields, for whole-row failures such as a document that does not parse.
    """
    tokens = list(null_tokens)
    keep = list(keep)
    checked = [f for f in fields if f.kind != "text"]
    # Step 1 parses every field once; step 2 tests the parsed columns by name,
    # so the failure tests never parse again.
    first = df.select(
        *keep,
        *[parse_kind(parse.null_if_token(F.col(f.source), tokens), f.kind).alias(f.name) for f in fields],
        *[parse.null_if_token(F.col(f.source), tokens).alias(f"_raw_{i}") for i, f in enumerate(checked)],
        *[cond.alias(f"_pre_{i}") for i, (cond, _, _) in enumerate(prechecks)],
        *[value.alias(f"_prev_{i}") for i, (_, _, value) in enumerate(prechecks)],
    )
    checks = [(F.col(f"_pre_{i}"), label, F.col(f"_prev_{i}")) for i, (_, label, _) in enumerate(prechecks)]
    checks += [
        (parse.fails(F.col(f"_raw_{i}"), F.col(f.name)), f.label or f.source, F.col(f"_raw_{i}"))
        for i, f in enumerate(checked)
    ]
    bad_field = F.lit(None).cast("string")
    bad_value = F.lit(None).cast("string")
    for cond, label, raw in reversed(checks):
        bad_field = F.when(cond, F.lit(label)).otherwise(bad_field)
        bad_value = F.when(cond, raw).otherwise(bad_value)
    return first.select(
        *[F.col(k) for k in keep],
        *[F.col(f.name) for f in fields],
        bad_field.alias(BAD_FIELD),
        bad_value.alias(BAD_VALUE),
    )


def good(typed: DataFrame) -> DataFrame:
    """Rows that parsed, without the quarantine columns."""
    return typed.where(F.col(BAD_FIELD).isNull()).drop(BAD_FIELD, BAD_VALUE)


def bad(typed: DataFrame) -> DataFrame:
    """Rows that failed, with the first failing field and its text."""
    return typed.where(F.col(BAD_FIELD).isNotNull())
