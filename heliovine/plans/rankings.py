"""Ranking reports for varieties, countries and wineries.

Reports are built from per-group statistics (:func:`score_stats`), so several can share one pass
over the reviews. They rank by the rounded mean shown in the output and break ties by name.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heliovine.operators.columns import aliased_columns
from heliovine.operators.grouping import (
    stats_aggregates,
    group_stats,
    filter_by_support,
    round_columns,
    aggregate_by,
)
from heliovine.operators.ranking import (
    filter_top_keys,
    with_row_number,
    sort,
    top_k_per_group,
)
from heliovine.sources.scratch import checkpoint

# A group needs more reviews than this for its mean to be considered reliable.
MIN_SUPPORT = 20
TOP_COUNTRIES = 10
TOP_VARIETIES = 20

MEASURES = ("points", "price")
INPUT_COLUMNS = ("country", "variety", *MEASURES)
COUNTRY_VARIETY_KEY = ("country", "variety")

POINTS_STAT_COLUMNS = ("points_mean", "points_stddev")
PRICE_STAT_COLUMNS = ("price_mean", "price_min", "price_max", "price_stddev")
ROUNDED_COLUMNS = ("points_mean", "points_stddev", "price_mean", "price_stddev")


@dataclass(frozen=True)
class ScoreStats:
    """Rounded review statistics grouped by country, by variety and by (country, variety)."""

    by_country: DataFrame
    by_variety: DataFrame
    by_pair: DataFrame


def score_stats(
    reviews: DataFrame,
    keys: Sequence[str],
    columns_to_round: Sequence[str] = ROUNDED_COLUMNS,
) -> DataFrame:
    """Compute the review count (``number_tested``) and points and price statistics per group."""
    return round_columns(
        group_stats(reviews, keys, MEASURES, "number_tested"), columns_to_round
    )


def all_score_stats(reviews: DataFrame) -> ScoreStats:
    """Compute all three grouping sets in a single pass over the reviews."""
    grouping_flags = {
        f"has_{key}": f"grouping({key}) = 0" for key in COUNTRY_VARIETY_KEY
    }
    aggregates = aliased_columns(
        **grouping_flags, number_tested="count(*)", **stats_aggregates(MEASURES)
    )
    grouped = reviews.groupingSets(
        [["country"], ["variety"], COUNTRY_VARIETY_KEY], *COUNTRY_VARIETY_KEY
    ).agg(*aggregates)
    stats = checkpoint(round_columns(grouped, ROUNDED_COLUMNS))
    return ScoreStats(
        by_country=stats.filter("NOT has_variety"),
        by_variety=stats.filter("NOT has_country"),
        by_pair=stats.filter("has_country AND has_variety"),
    )


def order_by_score_desc(*keys: str) -> list[str]:
    """Return sort expressions for descending mean score, with ``keys`` as tie-breakers."""
    return ["points_mean DESC", *keys]


def best_varieties(by_variety: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Rank varieties with more than ``min_support`` reviews by mean score."""
    return _rank_with_min_support(by_variety, ["variety"], min_support)


def country_ranking(by_country: DataFrame) -> DataFrame:
    """Rank all countries by mean score, regardless of review count."""
    return _rank_with_min_support(by_country, ["country"], 0)


def best_countries(by_country: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Rank all countries, then filter by ``min_support``, so ranks can have gaps."""
    filtered = filter_by_support(
        country_ranking(by_country), "number_tested", min_support
    )
    return filtered.select(
        "country",
        "number_tested",
        *POINTS_STAT_COLUMNS,
        *PRICE_STAT_COLUMNS,
        "row_number",
    )


def country_variety_counts(stats: ScoreStats) -> DataFrame:
    """Rank countries by their number of distinct varieties."""
    counts = aggregate_by(stats.by_pair, ["country"], count_variety="count(variety)")
    report = stats.by_country.join(counts, "country").select(
        "country",
        "number_tested",
        "count_variety",
        *POINTS_STAT_COLUMNS,
        *PRICE_STAT_COLUMNS,
    )
    return with_row_number(report, "row_number", ["count_variety DESC", "country"])


def most_tested_varieties(by_pair: DataFrame) -> DataFrame:
    """Rank (country, variety) pairs by review count."""
    report = by_pair.select(*COUNTRY_VARIETY_KEY, "number_tested", *PRICE_STAT_COLUMNS)
    return with_row_number(
        report, "row_number", ["number_tested DESC", *COUNTRY_VARIETY_KEY]
    )


def best_varieties_in_top_countries(
    stats: ScoreStats, n_countries: int = TOP_COUNTRIES, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Rank (country, variety) pairs by mean score across the top-scoring countries."""
    pairs = filter_top_scoring(
        stats.by_pair, stats.by_country, "country", n_countries, min_support
    )
    ranked = _rank_with_min_support(pairs, COUNTRY_VARIETY_KEY, min_support)
    return ranked.select(
        *COUNTRY_VARIETY_KEY,
        *POINTS_STAT_COLUMNS,
        *PRICE_STAT_COLUMNS[:-1],
        "number_tested",
        PRICE_STAT_COLUMNS[-1],
        "row_number",
    )


def countries_for_top_varieties(
    stats: ScoreStats, n_varieties: int = TOP_VARIETIES, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Rank (country, variety) pairs by mean score across the top-scoring varieties."""
    pairs = filter_top_scoring(
        stats.by_pair, stats.by_variety, "variety", n_varieties, min_support
    )
    return _rank_with_min_support(pairs, COUNTRY_VARIETY_KEY, min_support)


def best_countries_for_variety(
    stats: ScoreStats, variety: str | None = None, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Rank countries by mean score for one variety, by default the most reviewed one."""
    if variety is None:
        varieties = stats.by_variety.filter("variety IS NOT NULL")
        order_by = ["number_tested DESC", "variety"]
        pairs = filter_top_keys(stats.by_pair, varieties, "variety", order_by, 1)
    else:
        pairs = stats.by_pair.filter(col("variety") == variety)
    return _rank_with_min_support(pairs, COUNTRY_VARIETY_KEY, min_support)


def country_variety_profile(reviews: DataFrame) -> DataFrame:
    """Compute statistics per (country, variety) pair, sorted by unrounded mean score."""
    stats = score_stats(
        reviews,
        COUNTRY_VARIETY_KEY,
        [name for name in ROUNDED_COLUMNS if name != "points_mean"],
    )
    return sort(
        stats.select(
            *COUNTRY_VARIETY_KEY,
            *POINTS_STAT_COLUMNS,
            *PRICE_STAT_COLUMNS,
            "number_tested",
        ),
        order_by_score_desc(*COUNTRY_VARIETY_KEY),
    )


def top_wineries_per_province(
    reviews: DataFrame, k: int = 3, min_reviews: int = 5
) -> DataFrame:
    """Return the top ``k`` wineries per province, among those with at least ``min_reviews``."""
    keys = ("country", "province", "winery")
    wineries = (
        score_stats(reviews.dropna(subset=["province", "winery"]), keys)
        .filter(col("number_tested") >= min_reviews)
        .select(*keys, "number_tested", "points_mean", "price_mean")
    )
    order_by = ["points_mean DESC", "number_tested DESC", "winery"]
    return top_k_per_group(wineries, ["country", "province"], order_by, k, "row_number")


def filter_top_scoring(
    df: DataFrame,
    stats_by_key: DataFrame,
    key: str,
    n: int,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Keep rows for the ``n`` top-scoring keys that have more than ``min_support`` reviews."""
    candidates = filter_by_support(stats_by_key, "number_tested", min_support)
    return filter_top_keys(df, candidates, key, order_by_score_desc(key), n)


def _rank_with_min_support(
    stats: DataFrame, keys: Sequence[str], min_support: int
) -> DataFrame:
    filtered = filter_by_support(stats, "number_tested", min_support)
    report = filtered.select(
        *keys, *POINTS_STAT_COLUMNS, *PRICE_STAT_COLUMNS, "number_tested"
    )
    return with_row_number(report, "row_number", order_by_score_desc(*keys))


# Reports produced by the study, keyed by name.
REPORTS: dict[str, Callable[[ScoreStats], DataFrame]] = {
    "best_varieties": lambda stats: best_varieties(stats.by_variety),
    "country_variety_counts": country_variety_counts,
    "best_countries": lambda stats: best_countries(stats.by_country),
    "best_varieties_in_top_countries": best_varieties_in_top_countries,
    "most_tested_varieties": lambda stats: most_tested_varieties(stats.by_pair),
    "countries_for_top_varieties": countries_for_top_varieties,
}
