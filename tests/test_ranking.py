"""Tests for row numbering, top-k and running totals on single and multiple partitions."""

import random
from itertools import accumulate

from heliovine.operators.grouping import (
    merge_moments,
    compute_moments,
    with_overall_group,
)
from heliovine.operators.ranking import (
    filter_top_keys,
    with_row_number,
    with_running_totals,
    top_k_per_group,
)
from tests.helpers import assert_same_rows, collect_rows


def test_row_numbers_are_consecutive_with_empty_partitions(either_way):
    df = either_way.range(0, 1000, 1, 10).filter("id between 230 and 410 or id > 777")
    numbered_rows = collect_rows(with_row_number(df, "n", start=5))
    assert [n for _, n in numbered_rows] == list(range(5, 5 + df.count()))


def test_row_numbers_sort_nulls_first_and_strings_by_code_point(either_way):
    ordered = [(2, text) for text in (None, "Z", "a", "Ｚ", "𝒵")]
    ordered += [(1, f"{number:03}") for number in range(99)]
    shuffled = random.Random(1).sample(ordered, len(ordered))
    df = either_way.createDataFrame(shuffled, "a int, b string")
    expected = [(*row, n) for n, row in enumerate(ordered, 1)]
    assert collect_rows(with_row_number(df, "n", ["a DESC", "b"])) == expected


def test_row_numbers_are_stable_across_actions_and_filters(spread_out):
    numbered_df = with_row_number(spread_out.range(500).repartition(7), "n")
    assert collect_rows(numbered_df.filter("id % 3 = 0")) == [
        r for r in collect_rows(numbered_df) if r[0] % 3 == 0
    ]


def test_top_k_ranks_each_group_independently(spark):
    df = spark.range(10).selectExpr("if(id < 7, NULL, 'g') AS key", "id")
    top_df = top_k_per_group(df, ["key"], ["id DESC"], 2, "n")
    assert_same_rows(
        collect_rows(top_df), [(None, 6, 1), (None, 5, 2), ("g", 9, 1), ("g", 8, 2)]
    )


def test_null_key_counts_toward_top_k_but_matches_no_rows(spark):
    ranking_df = spark.createDataFrame(
        [(None, 3), ("a", 2), ("b", 1)], "key string, score int"
    )
    assert collect_rows(
        filter_top_keys(ranking_df, ranking_df, "key", ["score DESC"], 2)
    ) == [("a", 2)]


def test_running_totals_accumulate_across_range_partitions(either_way):
    groups = {None: range(300), "small": range(300, 305)}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = either_way.createDataFrame(rows, "key string, v int")
    expected = [
        (key, value, running_total, sum(values))
        for key, values in groups.items()
        for value, running_total in zip(values, accumulate(values))
    ]
    assert_same_rows(
        collect_rows(with_running_totals(df, ["key"], "v", ["v"])), expected
    )


def test_overall_group_includes_null_key_row_once(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "key string, v int")
    assert_same_rows(
        collect_rows(with_overall_group(df, "key")), [("a", 1), (None, 1), (None, 2)]
    )


def test_merged_moments_match_full_recompute(spark):
    existing = [
        ("far", 1e7 + 1),
        ("far", 1e7 + 2),
        (None, 1.0),
        ("late", None),
        ("never", None),
    ]
    batch = [
        ("far", 1e7 + 4),
        (None, None),
        ("late", 2.0),
        ("never", None),
        ("new", 3.0),
    ]

    def make_moments(rows):
        return compute_moments(
            spark.createDataFrame(rows, "key string, v double"), ["key"], ["v"]
        )

    merged_df = merge_moments(
        make_moments(batch),
        make_moments([*existing, ("untouched", 1.0)]),
        ["key"],
        ["v"],
    )
    assert_same_rows(
        collect_rows(merged_df), collect_rows(make_moments(existing + batch))
    )
