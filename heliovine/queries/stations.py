"""Queries on weather stations and alternative region-to-station matching strategies."""

import logging

from pyspark.sql import DataFrame, SparkSession

from heliovine.operators.nearest import Tolerance
from heliovine.plans import enrichment, stations
from heliovine.queries.inputs import Inputs
from heliovine.schemas import REGION_LEVELS
from heliovine.sources.scratch import checkpoint_and_aggregate
from heliovine.sources.tables import read_table

log = logging.getLogger(__name__)

APPROX_TOLERANCE = Tolerance(factor=1.1, extra_km=1.0)


def country_station_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual and monthly mean radiation across each country's stations."""
    return stations.country_means(Inputs(spark, data_dir).stations())


def station_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inconsistent lines in the combined station files."""
    return stations.find_inconsistent_lines(read_table(spark, data_dir, "stations"))


def station_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate station matching by predicting each station from its nearest neighbour."""
    comparison_df, metrics = checkpoint_and_aggregate(
        stations.compare_with_nearest_station(Inputs(spark, data_dir).stations()),
        error="avg(abs(radiation_avg - neighbour_radiation))",
    )
    log.info(
        "mean absolute difference from the neighbour's radiation: %s", metrics["error"]
    )
    return comparison_df


def nearest_stations_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median radiation of the three stations nearest to each geocoded region."""
    inputs = Inputs(spark, data_dir)
    medians_df = enrichment.median_radiation_by_place(
        inputs.places(), inputs.stations()
    )
    return enrichment.join_by_place(inputs.regions(), medians_df).drop("place")


def approx_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each geocoded region to a station at most 10% plus 1 km farther than the nearest."""
    inputs = Inputs(spark, data_dir)
    place_stations_df = enrichment.place_stations(
        inputs.places(), inputs.stations(), tolerance=APPROX_TOLERANCE
    )
    matched_df = enrichment.join_by_place(inputs.regions(), place_stations_df)
    return matched_df.select(
        *REGION_LEVELS, "station_id", "distance_km", "radiation_avg"
    )
