"""Helpers for building SQL expressions and using them with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def array_of(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def aliased_exprs(**expressions: str) -> list[str]:
    """Return SQL expressions aliased to their keyword names, for use with ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def aliased_columns(**expressions: str) -> list[Column]:
    """Return Columns aliased to their keyword names, for use with ``agg`` or ``groupBy``."""
    return [expr(expression) for expression in aliased_exprs(**expressions)]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace a column for each keyword. All expressions resolve against the input columns."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )
