"""Helpers for converting Python values to SQL expressions, and SQL expressions to columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape the dollar sign to prevent Spark's ${variable} substitution.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: str | float | bool) -> str:
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return f"double('{value!r}')" if isinstance(value, float) else str(value)


def comma_join(items: Iterable[str]) -> str:
    return ", ".join(items)


def struct_of(fields: Mapping[str, str]) -> str:
    pairs = comma_join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select`, `groupBy` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def columns(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for `withColumns`."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Explode each input row into one row per mapping of column names to expressions. For use in `select`."""
    return F.expr(f"inline(array({comma_join(map(struct_of, rows))}))")
