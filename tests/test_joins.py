"""Tests for null-safe lookup joins, covering the broadcast and salted strategies."""

import pytest
from pyspark.sql.functions import spark_partition_id

from heliovine.operators.joins import lookup_join, find_new_rows, sized
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows

JOIN_KEY_SCHEMA = "a string, b string"


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_null_safe_and_does_not_drop_or_duplicate_rows(either_way, how):
    name_by_key = {
        ("x", None): "first",
        (None, "x"): "second",
        (None, None): "third",
        ("", ""): "fourth",
    }
    fact_rows = [("x", None)] * 40 + [
        (None, "x"),
        (None, None),
        ("", ""),
        ("x", ""),
        ("x", "x"),
    ]
    dimension_rows = [(*key, name) for key, name in name_by_key.items()]
    joined_df = lookup_join(
        either_way.createDataFrame(fact_rows, JOIN_KEY_SCHEMA),
        either_way.createDataFrame(dimension_rows, f"{JOIN_KEY_SCHEMA}, name string"),
        ["a", "b"],
        how,
    )
    expected = [
        (*key, name_by_key.get(key))
        for key in fact_rows
        if key in name_by_key or how == "left"
    ]
    assert_same_rows(collect_rows(joined_df), expected)


@pytest.mark.parametrize("unshuffled", [False, True])
def test_salting_spreads_identical_rows_of_skewed_key_across_partitions(
    spread_out, unshuffled
):
    fact_df = spread_out.range(40_000).selectExpr("if(id % 4 = 0, id, -1) AS key")
    joined_df = lookup_join(
        fact_df,
        spread_out.range(-1, 40_000).toDF("key"),
        ["key"],
        unshuffled=unshuffled,
    )
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 10_000


def test_dimension_is_broadcast_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.heliovine.broadcastLimitBytes", "2000")

    def get_join_plan(text_length: int) -> str:
        dimension_df = session.range(10).selectExpr(
            "id", f"repeat('x', {text_length}) AS text"
        )
        return get_physical_plan(lookup_join(session.range(100), dimension_df, ["id"]))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(300)


def test_lookup_join_handles_empty_inputs(either_way):
    non_empty_df = either_way.range(3)
    empty_df = either_way.range(0)
    assert lookup_join(empty_df, non_empty_df, ["id"]).count() == 0
    assert lookup_join(non_empty_df, empty_df, ["id"], "left").count() == 3


def test_size_estimation_rejects_unsupported_column_type(spark):
    with pytest.raises(TypeError, match="cannot measure"):
        sized(spark.range(1).selectExpr("map(id, id) AS nested"))


def test_find_new_rows_is_null_safe(either_way):
    existing_df = either_way.createDataFrame(
        [("x", None), (None, None)], JOIN_KEY_SCHEMA
    )
    batch_df = either_way.createDataFrame(
        [("x", None), (None, "x"), ("x", "")], JOIN_KEY_SCHEMA
    )
    assert_same_rows(
        collect_rows(find_new_rows(batch_df, existing_df, ["a", "b"])),
        [(None, "x"), ("x", "")],
    )
