"""Queries on wine origins: place names, geocoding and growing areas."""

from pyspark.sql import DataFrame, SparkSession

from heliovine.plans import geocoding, regions, reviews
from heliovine.queries.inputs import Inputs
from heliovine.schemas import REGION_LEVELS
from heliovine.sources.tables import read_table


def place_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geocoder search text for each region, including those of invalid reviews."""
    reviews_df = reviews.union_all(Inputs(spark, data_dir).raw_reviews())
    return regions.with_place(regions.distinct_regions(reviews_df))


def extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first candidate's coordinates from every stored geocoder page."""
    coordinates_df = geocoding.extract_coordinates(
        read_table(spark, data_dir, "geocoder_pages")
    )
    return coordinates_df.select("page_id", "search_text", "lat", "lon", "hit")


def region_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct regions whose hyphen-separated composite keys collide."""
    return regions.find_region_key_collisions(
        Inputs(spark, data_dir).reviews(*REGION_LEVELS)
    )


def place_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of place names that split one region into several."""
    return regions.find_spelling_variants(
        Inputs(spark, data_dir).reviews(*REGION_LEVELS)
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up score and price aggregates at every region level, including the grand total."""
    return regions.rollup(
        Inputs(spark, data_dir).reviews(*REGION_LEVELS, "variety", "points", "price")
    )


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List places without coordinates, with the reason and the number of affected reviews."""
    inputs = Inputs(spark, data_dir)
    return geocoding.find_unresolved_places(
        inputs.region_counts(), inputs.table("geocoder_pages")
    )


def geocode_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode regions, falling back to broader levels when the most specific one has no match."""
    inputs = Inputs(spark, data_dir)
    return geocoding.geocode_with_fallback(inputs.regions(), inputs.places())


def suggest_place_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a geocoded place within an edit distance of 2 for each unresolved place."""
    inputs = Inputs(spark, data_dir)
    return geocoding.suggest_matches(inputs.regions(), inputs.places())


def geocode_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag regions geocoded more than 2,000 km from the centre of their country."""
    return geocoding.find_outliers(Inputs(spark, data_dir).located_regions())


def growing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places into growing areas: connected components with edges of at most 5 km."""
    inputs = Inputs(spark, data_dir)
    return geocoding.growing_areas(inputs.region_counts(), inputs.places())
