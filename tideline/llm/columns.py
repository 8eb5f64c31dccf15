"""Operators that work on tables with any other columns."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def own_columns(*names: str) -> Callable:
    """For an operator that keeps all columns of its table and uses columns called
    ``names`` on the way: those of the table that have such a name get another one
    until the operator is done."""

    def wrapped(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **more) -> DataFrame:
            aside = {c: f"{c}__{i}_kept" for i, c in enumerate(docs.columns) if c.lower() in names}
            args = [aside.get(a, a) if isinstance(a, str) else a for a in args]
            more = {k: aside.get(v, v) if isinstance(v, str) else v for k, v in more.items()}
            return operator(docs.withColumnsRenamed(aside), *args, **more).withColumnsRenamed({new: c for c, new in aside.items()})

        return run

    return wrapped
