"""Helpers for building SQL expressions from Python values."""

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `agg` or `select`, e.g. `aliased_columns(n="count(*)")`."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def literal(value: str | date | datetime) -> str:
    """Render a value as an escaped SQL literal that is independent of the session time zone."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{as_utc(value).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def evaluate_once(expression: str) -> str:
    """Evaluate an expensive expression exactly once per row. Use at most one per `select`.

    Predicate pushdown inlines a projected expression into each pushed filter, but never does so across a generator.
    """
    return f"explode(array({expression}))"
