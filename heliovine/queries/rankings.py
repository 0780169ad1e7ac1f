"""Queries ranking varieties, countries and wineries by score and review count."""

from pyspark.sql import DataFrame, SparkSession

from heliovine.plans import rankings
from heliovine.queries.inputs import Inputs


def best_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank varieties with more than 20 reviews by mean score."""
    return rankings.best_varieties(_load_score_stats(spark, data_dir, "variety"))


def country_variety_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their number of distinct varieties."""
    return rankings.country_variety_counts(_load_all_score_stats(spark, data_dir))


def best_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by mean score, then keep those with more than 20 reviews."""
    return rankings.best_countries(_load_score_stats(spark, data_dir, "country"))


def best_varieties_in_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the varieties grown in the top 10 countries."""
    return rankings.best_varieties_in_top_countries(
        _load_all_score_stats(spark, data_dir)
    )


def most_tested_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (country, variety) pairs by review count."""
    return rankings.most_tested_varieties(
        _load_score_stats(spark, data_dir, *rankings.COUNTRY_VARIETY_KEY)
    )


def countries_for_top_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries that grow the top 20 varieties."""
    return rankings.countries_for_top_varieties(_load_all_score_stats(spark, data_dir))


def country_ranking_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by mean score, with no minimum review count."""
    return rankings.country_ranking(_load_score_stats(spark, data_dir, "country"))


def country_variety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score and price statistics for each (country, variety) pair."""
    reviews_df = Inputs(spark, data_dir).reviews(*rankings.INPUT_COLUMNS)
    return rankings.country_variety_profile(reviews_df)


def best_country_for_variety(
    spark: SparkSession, data_dir: str, variety: str | None = None
) -> DataFrame:
    """Rank countries for the given variety, defaulting to the most reviewed one."""
    return rankings.best_countries_for_variety(
        _load_all_score_stats(spark, data_dir), variety
    )


def top_wineries_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 3 wineries per province, among those with at least 5 reviews."""
    reviews_df = Inputs(spark, data_dir).reviews(
        "country", "province", "winery", *rankings.MEASURES
    )
    return rankings.top_wineries_per_province(reviews_df)


def _load_score_stats(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return rankings.score_stats(
        Inputs(spark, data_dir).reviews(*keys, *rankings.MEASURES), keys
    )


def _load_all_score_stats(spark: SparkSession, data_dir: str) -> rankings.ScoreStats:
    return rankings.all_score_stats(
        Inputs(spark, data_dir).reviews(*rankings.INPUT_COLUMNS)
    )
