"""Tests for report sort order, thresholds and tie-breaking."""

import pytest

from heliovine.plans import radiation_reports, rankings, sunshine
from heliovine.queries.catalog import QUERIES
from tests.helpers import make_review, collect_rows, write_tables


def make_score_stats(spark, *groups: tuple) -> rankings.ScoreStats:
    """Build score statistics from (country, variety, points, review count) tuples."""
    rows = [(*values, None) for *values, n_reviews in groups for _ in range(n_reviews)]
    schema = "country string, variety string, points int, price double"
    return rankings.all_score_stats(spark.createDataFrame(rows, schema))


def test_best_varieties_require_over_twenty_reviews_and_rank_by_rounded_mean(spark):
    slightly_higher_mean = [("A", "b", 90, 999), ("A", "b", 91, 1)]
    stats = make_score_stats(
        spark, *slightly_higher_mean, ("A", "a", 90, 21), ("A", "few", 99, 20)
    )
    ranking_df = rankings.best_varieties(stats.by_variety).select(
        "variety", "row_number"
    )
    assert collect_rows(ranking_df) == [("a", 1), ("b", 2)]


def test_country_below_min_reviews_leaves_rank_gap_and_is_excluded_from_top_n(spark):
    countries = [
        ("A", "v", 95, 21),
        ("B", "v", 94, 5),
        ("C", "v", 93, 21),
        ("D", "v", 92, 21),
    ]
    stats = make_score_stats(spark, *countries)
    ranking_df = rankings.best_countries(stats.by_country)
    assert collect_rows(ranking_df.select("country", "row_number")) == [
        ("A", 1),
        ("C", 3),
        ("D", 4),
    ]
    top_varieties_df = rankings.best_varieties_in_top_countries(stats, n_countries=2)
    assert collect_rows(top_varieties_df.select("country", "row_number")) == [
        ("A", 1),
        ("C", 2),
    ]


def test_variety_filter_uses_exact_match(spark):
    stats = make_score_stats(
        spark, ("A", "L'Or", 88, 21), ("B", "L'Or", 92, 21), ("C", "l'or", 99, 50)
    )
    ranking_df = rankings.best_countries_for_variety(stats, "L'Or")
    assert collect_rows(ranking_df.select("country", "row_number")) == [
        ("B", 1),
        ("A", 2),
    ]


def test_top_score_with_null_price_does_not_fall_back_to_next_best(spark):
    schema = "country string, province string, points int, price double, radiation_avg double"
    enriched_df = spark.createDataFrame(
        [("A", "P", 100, None, 1.0), ("A", "P", 99, 5.0, 1.0)], schema
    )
    assert radiation_reports.TOP_SCORE_ROWS.run(enriched_df).isEmpty()


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(300).selectExpr(
        "id", "0.1D AS flat", "if(id < 9, -id, NULL) AS few"
    )
    correlations_df = sunshine.compute_correlations(
        df, "id", {"flat": "flat", "few": "few"}
    )
    assert collect_rows(correlations_df) == [
        ("flat", 300, None),
        ("few", 9, pytest.approx(-1)),
    ]


@pytest.mark.parametrize(
    "name, column, descending",
    [
        ("best_varieties", "row_number", False),
        ("country_variety_profile", "points_mean", True),
        ("coverage_gaps", "n_reviews", True),
        ("price_by_points", "points", False),
        ("radiation_by_country", "radiation", True),
        ("sort_rows", "points", True),
    ],
)
def test_report_rows_are_sorted(spread_out, awkward_dir, name, column, descending):
    values = [row[column] for row in QUERIES[name](spread_out, awkward_dir).collect()]
    assert len(set(values)) > 1 and values == sorted(values, reverse=descending)


def test_sort_rows_breaks_score_ties_by_price_with_nulls_last(spread_out, awkward_dir):
    rows = QUERIES["sort_rows"](spread_out, awkward_dir).collect()
    sort_keys = [(-row.points, row.price is None, row.price) for row in rows]
    assert len({key[1:] for key in sort_keys}) > 2 and sort_keys == sorted(sort_keys)


def test_top_k_excludes_null_prices_and_min_support_excludes_null_wineries(
    spark, tmp_path
):
    rows = [make_review(description=str(number)) for number in range(30)] + [
        make_review(price="9")
    ]
    data_dir = write_tables(tmp_path, reviews_base=rows)
    assert [row.price for row in QUERIES["top_k"](spark, data_dir).collect()] == [9.0]
    assert QUERIES["filter_min_support"](spark, data_dir).isEmpty()
