"""Queries relating solar radiation to review scores and prices."""

from pyspark.sql import DataFrame, SparkSession

from heliovine.plans import radiation_reports as reports
from heliovine.plans import stations, sunshine
from heliovine.queries.inputs import Inputs
from heliovine.schemas import REGION_LEVELS


def price_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price and radiation by score."""
    return reports.PRICE_BY_POINTS.run(
        Inputs(spark, data_dir).enriched("points", "price")
    )


def radiation_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and spread of radiation for each score."""
    return reports.RADIATION_BY_POINTS.run(Inputs(spark, data_dir).enriched("points"))


def variety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 30 most reviewed varieties by radiation, score and price."""
    enriched_df = Inputs(spark, data_dir).enriched("variety", "points", "price")
    return reports.VARIETY_PROFILE.run(enriched_df)


def winery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 20 most reviewed combinations of region, variety and winery."""
    enriched_df = Inputs(spark, data_dir).enriched(
        *REGION_LEVELS, "variety", "winery", "points", "price"
    )
    return reports.WINERY_PROFILE.run(enriched_df)


def lowest_score_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 (region, variety) groups with the most priced reviews at the minimum score."""
    enriched_df = Inputs(spark, data_dir).enriched(
        *REGION_LEVELS, "variety", "points", "price"
    )
    return reports.LOWEST_SCORE_GROUPS.run(enriched_df)


def top_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 cheapest wines with the maximum score."""
    enriched_df = Inputs(spark, data_dir).enriched(
        "country", "province", "points", "price"
    )
    return reports.TOP_SCORE_ROWS.run(enriched_df)


def radiation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by the solar radiation associated with their reviewed wines."""
    return reports.RADIATION_BY_COUNTRY.run(Inputs(spark, data_dir).enriched("country"))


def score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of score with radiation and with price."""
    enriched_df = Inputs(spark, data_dir).enriched("points", "price")
    measure_columns = {"radiation": "radiation_avg", "price": "price"}
    return sunshine.compute_correlations(enriched_df, "points", measure_columns)


def radiation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate score and price by radiation band, using bins of width 1."""
    return sunshine.stats_by_radiation_band(
        Inputs(spark, data_dir).enriched("points", "price")
    )


def radiation_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the radiation threshold with the clearest score drop, overall and per variety."""
    return sunshine.find_radiation_thresholds(
        Inputs(spark, data_dir).enriched("variety", "points")
    )


def variety_radiation_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress score on radiation for each variety."""
    return sunshine.regress_by_variety(
        Inputs(spark, data_dir).enriched("variety", "points")
    )


def growing_season_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each region's scores with the radiation during its hemisphere's growing season."""
    inputs = Inputs(spark, data_dir)
    reviews_df = inputs.reviews(*REGION_LEVELS, "points")
    return sunshine.growing_season_scores(
        reviews_df, inputs.places(), inputs.stations()
    )


def vintage_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each country's vintages with the radiation measured in the same year."""
    inputs = Inputs(spark, data_dir)
    yearly_df = stations.latest_yearly_reports(inputs.table("station_years"))
    return sunshine.vintage_radiation(
        inputs.vintages(), inputs.places(), inputs.stations(), yearly_df
    )
