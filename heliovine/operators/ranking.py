"""Sorting and ranking operators that avoid moving a whole table into a single partition.

An ``order`` is a list of SQL sort keys, such as ``["points DESC", "variety"]``. Ascending keys
put nulls first, and strings sort by code point.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from heliovine.operators.columns import aliased_exprs, with_columns, aliased_columns
from heliovine.operators.joins import join_null_safe
from heliovine.sources.scratch import checkpoint, checkpoint_and_aggregate

# monotonically_increasing_id() is documented to store the partition ID in the upper bits and the
# row's position within the partition in the lower 33 bits.
POSITION_BITS = 33
PARTITION = f"int(shiftright(_slot, {POSITION_BITS}))"
POSITION_IN_PARTITION = f"_slot % {1 << POSITION_BITS}"


def sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort all rows by ``order``."""
    return df.orderBy(*map(_sort_key, order))


def with_row_number(
    df: DataFrame, name: str, order: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Add consecutive row numbers, following ``order`` if given. The output is in row number order.

    Each partition numbers its own rows, offset by the sizes of the preceding partitions. Rows are
    checkpointed with their positions, so the numbering is stable across task retries.
    """
    ordered = sort(df, order) if order else df
    indexed, stats = checkpoint_and_aggregate(
        _with_monotonic_id(ordered), last=f"max({PARTITION})"
    )
    sizes = _partition_sizes(indexed) if stats["last"] else []
    return indexed.withColumn(name, expr(_row_number_expr(sizes, start))).drop("_slot")


def with_file_row_number(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`with_row_number` without sorting or checkpointing, for direct file scans.

    A scan that reads no columns counts the rows per partition. If a later scan splits the files
    differently, some partition exceeds its count and the job fails instead of duplicating a number.
    """
    indexed = _with_monotonic_id(df)
    sizes = _partition_sizes(indexed)
    in_bounds = f"{POSITION_IN_PARTITION} < {_partition_value_expr(sizes or [0])}"
    error_expr = "raise_error('the files changed while being numbered')"
    row_number = f"if({in_bounds}, {_row_number_expr(sizes, 1)}, {error_expr})"
    return indexed.withColumn(name, expr(row_number)).drop("_slot")


def top_k(
    df: DataFrame, order: Sequence[str], k: int, name: str | None = None
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 if ``name`` is given. Each task emits at most k."""
    top_rows = sort(df, order).limit(k)
    return top_rows if name is None else with_row_number(top_rows, name, order)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    k: int,
    name: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 if ``name`` is given.

    Spark also applies the limit before the shuffle, so a skewed group costs k rows per input task.
    """
    ranked = df.withColumn(
        "_position", expr(f"row_number() {over_clause(group, order)}")
    )
    rank_exprs = [f"bigint(_position) AS {name}"] if name else []
    return ranked.filter(f"_position <= {k}").selectExpr(
        "* EXCEPT (_position)", *rank_exprs
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``precedence`` column values."""
    return top_k_per_group(df, key, [f"{column} DESC" for column in precedence], 1)


def filter_top_keys(
    df: DataFrame, ranking: DataFrame, key: str, order: Sequence[str], k: int
) -> DataFrame:
    """Keep the rows whose key is in the top ``k`` of ``ranking``.

    A null key can count towards the top k but matches no rows. Only the k keys are broadcast.
    """
    return df.join(broadcast(top_k(ranking, order, k).select(key)), key, "left_semi")


def with_running_totals(
    df: DataFrame, group: Sequence[str], order: str, amounts: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total ``<amount>_so_far`` and a group total ``<amount>_total``.

    The ``order`` column must be unique within a group. Groups are range-partitioned and each range
    is summed separately, so only one subtotal per range is combined in a single task, however large
    the group is.
    """
    ranges = df.repartitionByRange(*group, order)
    ranges = checkpoint(ranges.withColumn("_range", spark_partition_id()))
    range_key = [*group, "_range"]
    subtotals = ranges.groupBy(*range_key).agg(
        *aliased_columns(**{c: f"sum({c})" for c in amounts})
    )
    offsets = subtotals.selectExpr(
        *range_key,
        *aliased_exprs(
            **{
                f"{c}_so_far": f"sum({c}) {over_clause(group, ['_range'])} - {c}"
                for c in amounts
            }
        ),
        *aliased_exprs(
            **{f"{c}_total": f"sum({c}) {over_clause(group)}" for c in amounts}
        ),
    )
    totals = {
        f"{c}_so_far": f"{c}_so_far + sum({c}) {over_clause(range_key, [order])}"
        for c in amounts
    }
    return with_columns(join_null_safe(ranges, offsets, range_key), **totals).drop(
        "_range"
    )


def over_clause(
    group: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the SQL ``OVER`` clause for a window function."""
    partitioning = f"PARTITION BY {', '.join(group)}" if group else ""
    ordering = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partitioning} {ordering} {frame})"


def _with_monotonic_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_slot", monotonically_increasing_id())


def _partition_sizes(indexed: DataFrame) -> list[int]:
    sizes = dict(indexed.groupBy(expr(PARTITION)).count().collect())
    return [sizes.get(index, 0) for index in range(max(sizes, default=-1) + 1)]


def _partition_value_expr(values: Iterable[int]) -> str:
    return f"get(cast(split('{','.join(map(str, values))}', ',') AS array<bigint>), {PARTITION})"


def _row_number_expr(sizes: Sequence[int], start: int) -> str:
    return f"{_partition_value_expr(accumulate(sizes, initial=start))} + {POSITION_IN_PARTITION}"


def _sort_key(key: str) -> Column:
    value = expr(key.removesuffix(" DESC"))
    return value.desc() if key.endswith(" DESC") else value
