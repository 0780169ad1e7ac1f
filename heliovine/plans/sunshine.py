"""Analyse the relationship between scores and solar radiation, weighting all reviews equally."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from heliovine.functions.numbers import pearson, round_decimal, settled
from heliovine.functions.radiation import NORTHERN_SEASON, SOUTHERN_SEASON, row_mean
from heliovine.functions.text import literal
from heliovine.operators.columns import aliased_exprs, array_of, with_columns
from heliovine.operators.grouping import (
    group_stats,
    filter_by_support,
    aggregate_by,
    with_overall_group,
)
from heliovine.operators.joins import lookup_join
from heliovine.operators.ranking import over_clause, top_k_per_group
from heliovine.plans.enrichment import join_by_place, place_stations
from heliovine.plans.rankings import MIN_SUPPORT
from heliovine.schemas import REGION_LEVELS

# Radiation differences below this are floating-point error from summing twelve monthly values.
RADIATION_EPSILON = 1e-8

# Split gains that are equal to this many decimal places are treated as ties.
GAIN_DECIMALS = 6


def compute_correlations(
    df: DataFrame, target: str, measures: Mapping[str, str]
) -> DataFrame:
    """Compute Pearson's r between ``target`` and each column in ``measures`` in a single pass.

    Returns one row per label. Each pair uses only the rows where both values are non-null, and r
    is null if either column is constant over those rows.
    """

    def correlation_expr(label: str, column: str) -> str:
        x = f"nvl2({target}, {column}, NULL)"
        y = f"nvl2({column}, {target}, NULL)"
        r = f"if({_is_non_constant(x)} AND {_is_non_constant(y)}, {_pearson_r(x, y)}, NULL)"
        return f"struct({literal(label)} AS measure, count({x}) AS n_pairs, {r} AS pearson_r)"

    results = array_of(
        correlation_expr(label, column) for label, column in measures.items()
    )
    return aggregate_by(df, [], results=results).selectExpr("inline(results)")


def stats_by_radiation_band(enriched: DataFrame) -> DataFrame:
    """Compute score and price statistics per one-unit radiation band."""
    banded = with_columns(
        enriched, band=f"try_cast(floor({settled('radiation_avg')}) AS bigint)"
    )
    stats = group_stats(banded, ["band"], ["points", "price"], "nb_tested")
    return stats.select(
        "band", "nb_tested", "points_mean", "points_stddev", "price_mean"
    )


def find_radiation_thresholds(
    enriched: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Find the radiation threshold above which scores drop, per variety and overall (null variety).

    Picks the split that explains the most variance, among those with more than ``min_support``
    reviews on each side and a lower mean score above the threshold. Reviews are pre-aggregated,
    so each window partition has only one row per 0.01 of radiation.
    """
    partial_sums = aggregate_by(
        enriched, ["variety", "radiation_avg"], n="count(*)", points="sum(points)"
    )
    rounded = with_overall_group(
        with_columns(partial_sums, threshold=round_decimal("radiation_avg")), "variety"
    )
    bins = aggregate_by(
        rounded, ["variety", "threshold"], n="sum(n)", points="sum(points)"
    )

    def sum_at_or_below(column: str) -> str:
        return f"sum({column}) {over_clause(['variety'], ['threshold NULLS LAST'])}"

    def sum_above(column: str) -> str:
        return f"(sum({column}) {over_clause(['variety'])} - {sum_at_or_below(column)})"

    split_exprs = aliased_exprs(
        n_low=sum_at_or_below("n"),
        n_high=sum_above("n"),
        mean_low=f"{sum_at_or_below('points')} / {sum_at_or_below('n')}",
        mean_high=f"try_divide({sum_above('points')}, {sum_above('n')})",
    )
    splits = bins.selectExpr("variety", "threshold", *split_exprs)
    candidates = splits.filter(
        f"least(n_low, n_high) > {min_support:d} AND mean_high < mean_low"
    )
    gain = "double(n_low) * n_high / (n_low + n_high) * pow(mean_low - mean_high, 2)"
    order_by = [f"round({gain}, {GAIN_DECIMALS}) DESC", "threshold"]
    return top_k_per_group(candidates, ["variety"], order_by, 1)


def regress_by_variety(
    enriched: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute the least-squares slope of points on radiation, and Pearson's r, per variety."""
    radiation_varies = f"max(radiation_avg) - min(radiation_avg) >= {RADIATION_EPSILON}"
    slope = "covar_pop(radiation_avg, points) / var_pop(radiation_avg)"
    r = _pearson_r("radiation_avg", "points")
    variety_stats = aggregate_by(
        enriched.filter("variety IS NOT NULL"),
        ["variety"],
        nb_tested="count(*)",
        radiation_mean="avg(radiation_avg)",
        points_mean="avg(points)",
        slope=f"if({radiation_varies}, if({_is_non_constant('points')}, {slope}, 0), NULL)",
        pearson_r=f"if({radiation_varies} AND {_is_non_constant('points')}, {r}, NULL)",
    )
    return filter_by_support(variety_stats, "nb_tested", min_support)


def growing_season_scores(
    reviews: DataFrame, places: DataFrame, stations: DataFrame
) -> DataFrame:
    """Join each region's mean score with the growing-season radiation at its nearest station."""
    season_means = {
        "north": row_mean(NORTHERN_SEASON),
        "south": row_mean(SOUTHERN_SEASON),
    }
    by_place = place_stations(
        places, with_columns(stations, **season_means), list(season_means)
    )
    scores = aggregate_by(
        reviews, REGION_LEVELS, nb_tested="count(*)", points_mean="avg(points)"
    )
    season_exprs = aliased_exprs(
        hemisphere="if(lat >= 0, 'north', 'south')",
        season_radiation="if(lat >= 0, north, south)",
    )
    matched = join_by_place(scores, by_place)
    return matched.selectExpr(
        *REGION_LEVELS, *season_exprs, "radiation_avg", "nb_tested", "points_mean"
    )


def vintage_radiation(
    vintages: DataFrame,
    places: DataFrame,
    stations: DataFrame,
    station_years: DataFrame,
) -> DataFrame:
    """Compute mean score, vintage-year radiation and baseline radiation per country and vintage.

    A review is included only if its nearest station has a measurement for its vintage year.
    """
    station_keys = {"station_country": "country_code", "station_name": "place"}
    by_place = place_stations(
        places, with_columns(stations, **station_keys), list(station_keys)
    )
    yearly_radiation = station_years.filter("radiation_avg IS NOT NULL").selectExpr(
        *aliased_exprs(**station_keys, vintage="obs_year", that_year="radiation_avg")
    )
    vintage_reviews = vintages.filter("vintage IS NOT NULL")
    partial_sums = aggregate_by(
        vintage_reviews, [*REGION_LEVELS, "vintage"], n="count(*)", points="sum(points)"
    )
    return aggregate_by(
        lookup_join(
            join_by_place(partial_sums, by_place),
            yearly_radiation,
            [*station_keys, "vintage"],
        ),
        ["country", "vintage"],
        nb_tested="sum(n)",
        points_mean="sum(points) / sum(n)",
        year_radiation="sum(n * that_year) / sum(n)",
        usual_radiation="sum(n * radiation_avg) / sum(n)",
    )


def _is_non_constant(expr: str) -> str:
    """Compare min and max, since floating-point error can give a constant a nonzero variance."""
    return f"min({expr}) < max({expr})"


def _pearson_r(x: str, y: str) -> str:
    return pearson(f"covar_pop({x}, {y})", f"var_pop({x})", f"var_pop({y})")
