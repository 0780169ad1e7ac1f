"""Tests for sharding: the largest differencing method, shard balance and slot assignment."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from heliovine.llm import queries
from heliovine.llm.sharding import (
    assign_shards,
    largest_differencing,
    assign_slots,
    write_shards,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    to_multiset,
    make_df_with_extra_columns,
    make_edge_case_documents,
    read_rows,
)


def reference_partition_sums(sizes, n_parts):
    partitions = [[size] + [0] * (n_parts - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda sums: sums[0] - sums[-1]
        )
        partitions.append(sorted(map(sum, zip(left, reversed(right))), reverse=True))
    return partitions[0]


def compute_shard_sizes(rows, size_col):
    return np.bincount([row.shard for row in rows], [row[size_col] for row in rows])


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert to_multiset(rows, "shard", "slot") == Counter(
        (s, i) for s in sizes for i in range(sizes[s])
    )


@pytest.mark.parametrize("n_parts", [1, 2, 5, 16])
@pytest.mark.parametrize("n_items", [1, 3, 200])
def test_largest_differencing_matches_reference_sums(n_parts, n_items):
    sizes = random.Random(n_items).sample(range(10**12), n_items)
    sums = np.bincount(largest_differencing(sizes, n_parts), sizes, n_parts)
    assert sums.tolist() == reference_partition_sums(sizes, n_parts)


def test_largest_differencing_beats_greedy_partitioning():
    sizes = [8, 7, 6, 5, 4]
    assert np.bincount(largest_differencing(sizes, 2), sizes).tolist() == [16, 14]


def test_multilevel_sharding_stays_balanced_with_hot_key(spark, spread_out):
    rng = random.Random(0)
    rows = [(f"group {i}", rng.randrange(1, 2000)) for i in range(6000)] + [
        ("hot", 600)
    ] * 3000
    results = [
        assign_shards(df, 4, col("weight"), col("name"), bucket_items=40).collect()
        for df in (
            make_df_with_extra_columns(spark, rows, "name string, weight int"),
            make_df_with_extra_columns(
                spread_out, rows[::-1], "name string, weight int"
            ).repartition(5),
        )
    ]
    assert np.ptp(compute_shard_sizes(results[0], "weight")) < 50
    assert len(to_multiset(results[0], "name", "shard")) == 6001
    assert to_multiset(results[0], "name", "shard") == to_multiset(
        results[1], "name", "shard"
    )


def test_edge_case_documents_are_sharded_assigned_slots_and_written(spark, tmp_path):
    sharded_df = assign_shards(
        make_df_with_extra_columns(spark, make_edge_case_documents()),
        3,
        length("text"),
        col("text"),
    )
    write_shards(assign_slots(sharded_df, ["doc_id"]), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert to_multiset(rows, "doc_id", "text") == Counter(make_edge_case_documents())
    assert len(to_multiset(rows, "text", "shard")) == len(to_multiset(rows, "text"))
    assert [len(row.text) > 100_000 for row in rows if row.shard == 0] == [True]
    assert_contiguous_slots(rows)
    assert_extra_columns_preserved(rows)


def test_balanced_shards_query_on_generated_corpus(spark, sample_dir):
    texts = {
        i: (t or "").encode()
        for i, t in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    rows = queries.balanced_shards(spark, sample_dir).collect()
    expected = ((i, len(text) + 1, zlib.crc32(text)) for i, text in texts.items())
    assert to_multiset(rows, "doc_id", "size", "text_crc32") == Counter(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert (
        len(compute_shard_sizes(rows, "size")) == 16
        and np.ptp(compute_shard_sizes(rows, "size")) < 20
    )
    assert_contiguous_slots(rows)
