"""Expressions over a row's twelve monthly radiation readings."""

from collections.abc import Sequence

from heliovine.functions.numbers import INFINITY
from heliovine.schemas import MONTH_COLUMNS

# Vines grow from April to October in the north and from October to April in the south.
NORTHERN_SEASON = MONTH_COLUMNS[3:10]
SOUTHERN_SEASON = (*MONTH_COLUMNS[9:], *MONTH_COLUMNS[:4])


def row_mean(columns: Sequence[str]) -> str:
    """The unweighted mean of some columns of one row; null if any of them is."""
    return f"(({' + '.join(columns)}) / {len(columns)})"


def annual_mean() -> str:
    """The mean of the twelve months; null if one is missing, negative or not finite.

    Zero is a true reading in the polar night. NaN fails the upper test, as it sorts last.
    """
    months = ", ".join(MONTH_COLUMNS)
    plausible = f"least({months}) >= 0 AND greatest({months}) < {INFINITY}"
    return f"if({plausible}, {row_mean(MONTH_COLUMNS)}, NULL)"
