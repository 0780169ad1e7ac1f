"""Cardinality estimates and frequent values for review columns."""

from pyspark.sql import DataFrame

from heliovine.functions.keys import tuple_hash
from heliovine.operators.columns import with_columns
from heliovine.operators.grouping import aggregate_by, with_overall_group
from heliovine.schemas import REGION_LEVELS
from heliovine.sources.scratch import checkpoint_and_aggregate

# HyperLogLog sketches with 2 ** 14 buckets have a standard error of about 0.8%.
SKETCH_BITS = 14

FREQUENT_VALUE_DENOMINATOR = 1000


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate distinct varieties, wineries and regions, per country and overall (null country).

    Duplicates do not affect a sketch, so rows need no deduplication and only sketches are shuffled.
    """
    value_exprs = {
        "n_varieties": "variety",
        "n_wineries": "winery",
        "n_regions": tuple_hash(REGION_LEVELS),
    }
    sketches = {
        name: f"hll_sketch_agg({expr}, {SKETCH_BITS})"
        for name, expr in value_exprs.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in value_exprs
    }
    per_country = aggregate_by(df, ["country"], **sketches)
    return aggregate_by(
        with_overall_group(per_country, "country"), ["country"], **estimates
    )


def frequent_values(
    df: DataFrame, column: str, denominator: int = FREQUENT_VALUE_DENOMINATOR
) -> DataFrame:
    """Return the values that occur in at least ``1 / denominator`` of a column's non-null rows.

    Counts are exact, and are partially aggregated within each task before the shuffle.
    """
    counts = aggregate_by(
        df.filter(f"{column} IS NOT NULL"), [column], n_estimate="count(*)"
    )
    counts, metrics = checkpoint_and_aggregate(
        counts, total="coalesce(sum(n_estimate), 0)"
    )
    return with_columns(counts, n_total=f"{metrics['total']}L").filter(
        f"n_estimate * {denominator:d} >= n_total"
    )
