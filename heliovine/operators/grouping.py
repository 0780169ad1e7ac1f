"""Grouped statistics and related filters."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from heliovine.functions.numbers import round_decimal
from heliovine.operators.columns import with_columns, aliased_columns
from heliovine.operators.joins import join_null_safe


def stats_aggregates(measures: Sequence[str]) -> dict[str, str]:
    """Build SQL aggregates named ``<measure>_mean``, ``_stddev``, ``_min`` and ``_max``.

    Nulls are ignored. ``_stddev`` is the sample standard deviation, which is null for fewer than
    two values.
    """
    statistics = {"mean": "avg", "stddev": "stddev_samp", "min": "min", "max": "max"}
    return {
        f"{measure}_{name}": f"{function}({measure})"
        for measure in measures
        for name, function in statistics.items()
    }


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute a column for each SQL aggregate. Null keys form their own group."""
    return rows.groupBy(*keys).agg(*aliased_columns(**aggregates))


def group_stats(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    count_col: str = "n_rows",
) -> DataFrame:
    """Compute the row count and the :func:`stats_aggregates` statistics for each group."""
    return aggregate_by(
        rows, keys, **{count_col: "count(*)"}, **stats_aggregates(measures)
    )


def round_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round the given columns to decimals with two places."""
    return with_columns(rows, **{name: round_decimal(name) for name in columns})


def filter_by_support(groups: DataFrame, count_col: str, threshold: int) -> DataFrame:
    """Keep the groups whose ``count_col`` is strictly greater than ``threshold``."""
    return groups.filter(f"{count_col} > {threshold:d}")


def filter_extreme_rows(
    rows: DataFrame, column: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Keep the rows where a column equals its global ``F.min`` or ``F.max``."""
    return rows.filter(col(column) == rows.agg(agg_func(column)).scalar())


def with_overall_group(rows: DataFrame, key: str) -> DataFrame:
    """Emit each row under its own key, if non-null, and once under a null key for the grand total."""
    return rows.withColumn(key, expr(f"explode(array_distinct(array({key}, NULL)))"))


def compute_moments(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute :func:`group_stats` plus the ``<measure>_count`` that :func:`merge_moments` needs."""
    counts = {f"{measure}_count": f"count({measure})" for measure in measures}
    return aggregate_by(
        rows, keys, n_rows="count(*)", **counts, **stats_aggregates(measures)
    )


def merge_moments(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Merge the batch and stored :func:`compute_moments` results for each group in ``batch``."""
    joined = join_null_safe(
        batch, stored.selectExpr(*keys, "struct(*) AS old"), keys, "left"
    )
    merge_exprs = {"n_rows": "n_rows + zeroifnull(old.n_rows)"}
    for measure in measures:
        merge_exprs |= _pooled_stats(measure)
    return with_columns(joined, **merge_exprs).drop("old")


def _pooled_stats(measure: str) -> dict[str, str]:
    """Build SQL expressions that merge a measure's statistics with those in the ``old`` struct.

    Uses the parallel variance algorithm (Chan, Golub and LeVeque), which avoids the catastrophic
    cancellation of a running sum of squares.
    """
    names = [f"{measure}_{statistic}" for statistic in ("count", "mean", "stddev")]
    n_new, mean_new, sd_new = (f"zeroifnull({name})" for name in names)
    n_old, mean_old, sd_old = (f"zeroifnull(old.{name})" for name in names)
    n = f"({n_new} + {n_old})"
    delta = f"({mean_new} - {mean_old})"
    ss_within = f"({n_new} - 1) * pow({sd_new}, 2) + ({n_old} - 1) * pow({sd_old}, 2)"
    ss_between = f"{n_new} / {n} * {n_old} * pow({delta}, 2)"
    return {
        f"{measure}_count": n,
        f"{measure}_mean": f"if({n} > 0, {mean_old} + {n_new} / {n} * {delta}, NULL)",
        f"{measure}_stddev": f"if({n} > 1, sqrt(({ss_within} + {ss_between}) / ({n} - 1)), NULL)",
        f"{measure}_min": f"least({measure}_min, old.{measure}_min)",
        f"{measure}_max": f"greatest({measure}_max, old.{measure}_max)",
    }
