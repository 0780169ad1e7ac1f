"""Null-safe equi-joins with skew handling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from heliovine.session import shuffle_partitions
from heliovine.sources.scratch import checkpoint, checkpoint_and_aggregate, store

BROADCAST_LIMIT_SETTING = "spark.heliovine.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

WORD_BYTES = 8

# Hot keys are salted across all partitions, up to a limit. Salts are hash-partitioned, so several
# are needed per partition to balance the load.
MAX_SALT_FACTOR = 1024
SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class Sized:
    """A DataFrame that is cheap to re-read, with an upper bound on its in-memory size."""

    rows: DataFrame
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the rows stay within ``spark.heliovine.broadcastLimitBytes``."""
        limit = self.rows.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        return self.n_bytes <= int(limit or DEFAULT_BROADCAST_LIMIT)

    def select(self, *columns: str) -> "Sized":
        """Select columns, optionally aliased with ``AS``, keeping the same size bound."""
        return Sized(self.rows.selectExpr(*columns), self.n_bytes)


def total_bytes_expr(rows: DataFrame) -> str:
    """Build a SQL aggregate for an upper bound on a DataFrame's in-memory size in bytes."""
    return f"coalesce(sum({_row_bytes(rows.schema)}), 0)"


def sized(rows: DataFrame) -> Sized:
    """Checkpoint a DataFrame and measure its size in the same pass."""
    checkpointed, stats = checkpoint_and_aggregate(rows, n_bytes=total_bytes_expr(rows))
    return Sized(checkpointed, stats["n_bytes"])


def materialize_to_parquet(rows: DataFrame) -> Sized:
    """Like :func:`sized`, but write to Parquet so that the query planner knows the actual size."""
    observation = Observation()
    materialized = store(
        rows.observe(observation, expr(f"{total_bytes_expr(rows)} AS n_bytes"))
    )
    return Sized(materialized, observation.get["n_bytes"])


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi, anti) join on columns with the same names."""
    right_keys = [f"_right_{name}" for name in on]
    aliased_keys = [f"{name} AS {right_key}" for name, right_key in zip(on, right_keys)]
    condition = " AND ".join(
        f"{name} <=> {right_key}" for name, right_key in zip(on, right_keys)
    )
    right = right.selectExpr(*aliased_keys, f"* EXCEPT ({', '.join(on)})")
    return left.join(right, expr(condition), how).drop(*right_keys)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame | Sized,
    on: Sequence[str],
    how: str = "inner",
    unshuffled: bool = False,
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a dimension with few rows per key.

    If the dimension is small enough, it is broadcast and the facts are not shuffled. Otherwise a
    salted join shuffles both sides, distributing each hot key's facts across many tasks and
    replicating its dimension rows to each. Join keys are compared null-safely.

    Salting reads the facts twice and needs a deterministic row order across task retries, so they
    are checkpointed first. Set ``unshuffled`` to skip this if they come from files or a checkpoint
    with no shuffle in between.
    """
    if not isinstance(dimension, Sized):
        dimension = sized(dimension)
    if dimension.fits_broadcast:
        return join_null_safe(facts, broadcast(dimension.rows), on, how)
    return _salted_join(
        facts if unshuffled else checkpoint(facts), dimension.rows, on, how
    )


def lookup_join_by_distinct(
    facts: DataFrame, dimension: Sized, on: Sequence[str]
) -> DataFrame:
    """Perform an inner :func:`lookup_join` on narrow, highly duplicated facts without a full shuffle.

    If the dimension is too large to broadcast, only each partition's distinct rows and their counts
    are shuffled. The joined rows are regrouped by source partition and the duplicates restored.
    """
    if dimension.fits_broadcast:
        return lookup_join(facts, dimension, on)
    with_partition_id = facts.withColumn("_home", spark_partition_id())
    joined = lookup_join(
        with_partition_id.groupBy(*with_partition_id.columns).count(), dimension, on
    )
    repartitioned = joined.repartition(shuffle_partitions(facts.sparkSession), "_home")
    exploded = repartitioned.withColumn("count", expr("explode(sequence(1, count))"))
    return exploded.drop("_home", "count")


def find_new_rows(batch: DataFrame, stored: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in the stored table. Keys must be unique on each side.

    The stored table is usually far larger. If the batch keys are small enough to broadcast, it is
    scanned without being shuffled.
    """
    batch, stats = checkpoint_and_aggregate(
        batch, n_bytes=total_bytes_expr(batch.select(*on))
    )
    batch_keys = Sized(batch.select(*on), stats["n_bytes"])
    existing_keys = stored.select(*on)
    if batch_keys.fits_broadcast:
        existing_keys = broadcast(
            join_null_safe(existing_keys, broadcast(batch_keys.rows), on, "left_semi")
        )
    return join_null_safe(batch, existing_keys, on, "left_anti")


def hot_key_condition(facts: DataFrame, on: Sequence[str]) -> Column:
    """Build a predicate matching all keys that could overload a task. False positives are possible."""
    # freqItems finds every key above half an even share of rows, and returns at most
    # 2 * salt factor keys.
    key_hash = xxhash64(*on)
    support = 0.5 / _salt_factor(facts)
    return key_hash.isin(
        facts.select(key_hash.alias("key")).freqItems(["key"], support).first()[0]
    )


def _salt_factor(facts: DataFrame) -> int:
    return min(shuffle_partitions(facts.sparkSession), MAX_SALT_FACTOR)


def _salted_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    n_salts = _salt_factor(facts) * SALTS_PER_PARTITION
    is_hot = hot_key_condition(facts, on)

    # Salt by row position so that even identical rows are distributed across partitions.
    fact_salt = pmod(xxhash64(monotonically_increasing_id()), n_salts)
    dimension_salts = sequence(
        lit(0).cast("bigint"), when(is_hot, n_salts - 1).otherwise(0)
    )
    return join_null_safe(
        facts.withColumn("_salt", when(is_hot, fact_salt).otherwise(0)),
        dimension.withColumn("_salt", explode(dimension_salts)).hint("merge"),
        [*on, "_salt"],
        how,
    ).drop("_salt")


def _value_bytes(name: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{2 * WORD_BYTES} + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, (AtomicType, NullType)):
        return f"{WORD_BYTES}"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{3 * WORD_BYTES} + {WORD_BYTES + 1} * coalesce(array_size({name}), 0)"
    if isinstance(data_type, ArrayType):
        add_element = (
            f"(n, element) -> n + 1 + {_value_bytes('element', data_type.elementType)}"
        )
        return f"{3 * WORD_BYTES} + coalesce(aggregate({name}, 0L, {add_element}), 0)"
    if isinstance(data_type, StructType):
        return f"{WORD_BYTES} + {_row_bytes(data_type, f'{name}.')}"
    raise TypeError(f"cannot measure {name} of type {data_type.simpleString()}")


def _row_bytes(schema: StructType, prefix: str = "") -> str:
    field_sizes = [
        _value_bytes(f"{prefix}`{field.name}`", field.dataType) for field in schema
    ]
    return f"{WORD_BYTES}L + {' + '.join(field_sizes)}"
