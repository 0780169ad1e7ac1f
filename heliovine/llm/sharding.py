"""Size-balanced sharding using the Karmarkar-Karp largest differencing method.

Rows in the same group are never split across shards. Groups are hashed into task-sized buckets, and
differencing partitions each bucket into one bundle per shard. The bundles become the items of the
next level, until few enough remain to be partitioned into the final shards. A group that is too
large for its bucket gets its own bundle, so it is balanced against the whole corpus. Each level
also reserves a few buckets of items for the final level, where these smaller items correct the
imbalance that whole bundles cannot.

A null size is treated as zero. Null is treated as a regular group, and duplicate rows share a
group. With fewer groups than shards, the last shards stay empty. The result does not depend on
partitioning.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from heliovine.llm.rows import unpack_rows, pack_rows
from heliovine.operators.columns import with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import lookup_join
from heliovine.operators.ranking import with_row_number
from heliovine.sources.scratch import checkpoint_and_aggregate, store

ITEMS_PER_BUCKET = 4096
CHANGE_BUCKETS = 2


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    bucket_items: int = ITEMS_PER_BUCKET,
) -> DataFrame:
    """Append a zero-based ``shard`` column that balances the total ``size`` across shards.

    Rows with the same ``group_key`` share a shard; only the key's SHA-256 digest is shuffled. Each
    task processes about ``bucket_items`` items at a time, and the final task a few times as many.
    """
    if n_shards < 1:
        raise ValueError("need at least one shard")
    digest = unhex(sha2(group_key.cast("string"), 256))
    packed_df = pack_rows(
        df, item=coalesce(digest, lit(b"")), size=coalesce(size.cast("long"), lit(0))
    )
    group_sizes = aggregate_by(packed_df, ["item"], size="sum(size)")
    assignments = _assign_item_shards(
        group_sizes, n_shards, max(bucket_items, 4 * n_shards)
    )
    return unpack_rows(lookup_join(packed_df, assignments, ["item"]), "shard")


def assign_slots(sharded_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Append ``slot``, each row's zero-based position in its shard when sorted by ``order_by``.

    Avoids processing a whole shard in a single task. Nulls sort first, and ties break arbitrarily.
    """
    sort_keys = {f"key_{index}": col(name) for index, name in enumerate(order_by)}
    packed_df = store(
        pack_rows(
            sharded_df,
            shard=col("shard"),
            **sort_keys,
            tie=monotonically_increasing_id(),
        )
    )
    row_counts = dict(packed_df.groupBy("shard").count().collect())
    shard_offsets = accumulate(
        (row_counts.get(shard, 0) for shard in range(max(row_counts, default=0))),
        initial=0,
    )
    numbered_df = with_row_number(
        packed_df, "position", ["shard", *sort_keys, "tie"], start=0
    )
    return unpack_rows(
        numbered_df, slot=col("position") - lit(list(shard_offsets))[col("shard")]
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard (``shard=<number>``) to a path that does not exist yet."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def largest_differencing(sizes: Sequence[int], n_parts: int) -> np.ndarray:
    """Return each item's part index, where part 0 has the largest total size.

    Every item starts as its own partial partition. The two partitions with the greatest difference
    between their largest and smallest part are merged, pairing largest with smallest, until one
    remains. A partition lists its non-empty parts, largest first, as (total size, root item).
    """
    parent = np.arange(len(sizes))
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, parts), (_, _, other_parts) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        for index in range(n_parts - len(other_parts), len(parts)):
            (total, item), (other_total, other_item) = parts[index], other_parts.pop()
            parts[index] = (total + other_total, item)
            parent[other_item] = item
        parts = sorted(parts + other_parts, reverse=True)
        min_total = parts[-1][0] if len(parts) == n_parts else 0
        heapq.heappush(heap, (min_total - parts[0][0], partition_id, parts))

    while (parent[parent] != parent).any():
        parent = parent[parent]
    part_by_root = np.zeros(len(sizes), np.int32)
    for _, _, parts in heap:
        part_by_root[[item for _, item in parts]] = np.arange(len(parts))
    return part_by_root[parent]


def _assign_item_shards(
    items: DataFrame, n_shards: int, bucket_items: int
) -> DataFrame:
    """Return the ``shard`` assigned to each ``item``."""
    reserved_items, levels = items.limit(0), []
    while True:
        items, metrics = checkpoint_and_aggregate(items, n="count(*)")
        n_buckets = math.ceil(metrics["n"] / bucket_items)
        if n_buckets <= CHANGE_BUCKETS:
            break
        bucketed_df = with_columns(items, bucket=f"pmod(xxhash64(item), {n_buckets})")
        reserved_items = reserved_items.unionByName(
            bucketed_df.filter(f"bucket < {CHANGE_BUCKETS}").drop("bucket")
        )
        parts = _partition_buckets(
            bucketed_df.filter(f"bucket >= {CHANGE_BUCKETS}"), n_shards
        )
        bundle_id = f"binary(concat_ws('/', {len(levels)}, bucket, part))"
        levels.append(store(parts.selectExpr("item", "size", f"{bundle_id} AS bundle")))
        items = aggregate_by(levels[-1], ["bundle"], size="sum(size)").toDF(
            "item", "size"
        )

    final_parts = _partition_buckets(
        with_columns(items.unionByName(reserved_items), bucket="0L"), n_shards
    )
    assignments = top_level_assignments = store(
        final_parts.selectExpr("item", "part AS shard")
    )
    for level in reversed(levels):
        bundle_members = lookup_join(
            level, assignments.toDF("bundle", "shard"), ["bundle"], unshuffled=True
        )
        assignments = top_level_assignments.unionByName(
            bundle_members.select("item", "shard")
        )
    return assignments


def _partition_buckets(items: DataFrame, n_parts: int) -> DataFrame:
    def partition_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("item")
        parts = largest_differencing(bucket["size"].to_pylist(), n_parts)
        return bucket.append_column("part", pa.array(parts))

    schema = "item binary, size long, bucket long, part int"
    return items.groupBy("bucket").applyInArrow(partition_bucket, schema)
