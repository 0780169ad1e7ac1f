"""Individual pipeline steps, exposed as queries for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from heliovine.functions.places import fold_name
from heliovine.functions.radiation import annual_mean
from heliovine.operators import grouping, joins, ranking
from heliovine.plans import audits, enrichment, geocoding, rankings, regions, reviews
from heliovine.plans.rankings import MEASURES, MIN_SUPPORT
from heliovine.queries.inputs import Inputs
from heliovine.schemas import REGION_LEVELS
from heliovine.sources.datasets import Dataset
from heliovine.sources.scratch import new_scratch_path
from heliovine.sources.tables import read_table

OUTSTANDING_SCORES = (95, 96, 97, 98, 99, 100)

# Columns that identify a wine, followed by its score and price.
WINE_COLUMNS = ("country", "province", "variety", "winery", "points", "price")


def project_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the extended review file to the ten review columns and cast the numeric ones."""
    return reviews.convert_columns(
        read_table(spark, data_dir, "reviews_extended"), keep=["row_no"]
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the converted rows of both review files, keeping duplicates and invalid rows."""
    return reviews.union_all(Inputs(spark, data_dir).raw_reviews())


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows with a plausible country and a positive score, keeping duplicates."""
    return Inputs(spark, data_dir).valid_rows()


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows across both review files without validating them."""
    return reviews.deduplicate_reviews(union_all(spark, data_dir))


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to reviews with an outstanding score (95 to 100)."""
    return (
        Inputs(spark, data_dir)
        .reviews(*WINE_COLUMNS)
        .filter(col("points").isin(*OUTSTANDING_SCORES))
    )


def filter_extreme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to reviews with the overall maximum score, then drop those without a price."""
    max_score_df = grouping.filter_extreme_rows(
        Inputs(spark, data_dir).reviews(*WINE_COLUMNS), "points", F.max
    )
    return max_score_df.filter(col("price").isNotNull())


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded count, mean, stddev and range of points and price per province."""
    group_keys = ["country", "province"]
    reviews_df = Inputs(spark, data_dir).reviews(*group_keys, *MEASURES)
    return grouping.group_stats(reviews_df, group_keys, MEASURES, "number_tested")


def round_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute province statistics with means and standard deviations rounded as in the reports."""
    return grouping.round_columns(
        group_stats(spark, data_dir), rankings.ROUNDED_COLUMNS
    )


def filter_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wineries with more than 20 reviews."""
    reviews_df = Inputs(spark, data_dir).reviews("winery").filter("winery IS NOT NULL")
    counts_df = grouping.group_stats(reviews_df, ["winery"], [], "number_tested")
    return grouping.filter_by_support(counts_df, "number_tested", MIN_SUPPORT)


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct varieties per country."""
    valid_df = Inputs(spark, data_dir).valid_rows()
    return valid_df.groupBy("country").agg(
        F.count_distinct("variety").alias("count_variety")
    )


def rank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all regions by review count."""
    counts_df = Inputs(spark, data_dir).region_counts()
    return ranking.with_row_number(
        counts_df, "row_number", ["n_reviews DESC", *REGION_LEVELS]
    )


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review a surrogate key from 1 to N, in arbitrary order and without a sort."""
    return ranking.with_row_number(Inputs(spark, data_dir).reviews(), "id")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all reviews by score descending, then by price ascending with nulls last."""
    deduplicated_df = reviews.select_with_dedup_key(
        Inputs(spark, data_dir).valid_rows(), WINE_COLUMNS
    ).distinct()
    # The digest is a tiebreaker, so many rows with equal sort values can be split across tasks.
    sort_keys = ["points DESC", "isnull(price)", "price", "text_digest"]
    return ranking.sort(deduplicated_df, sort_keys).drop("text_digest")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 most expensive wines."""
    priced_df = (
        Inputs(spark, data_dir).reviews(*WINE_COLUMNS).filter("price IS NOT NULL")
    )
    return ranking.top_k(priced_df, ["price DESC", *WINE_COLUMNS[:5]], 100)


def semi_join_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to reviews from the 10 highest-scoring countries."""
    inputs = Inputs(spark, data_dir)
    country_stats_df = rankings.score_stats(
        inputs.reviews("country", *MEASURES), ["country"]
    )
    filtered_df = rankings.filter_top_scoring(
        inputs.valid_rows(), country_stats_df, "country", rankings.TOP_COUNTRIES
    )
    return reviews.deduplicate_reviews(filtered_df, WINE_COLUMNS)


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a composite key for each region by concatenating its levels with hyphens."""
    return regions.with_region_key(Inputs(spark, data_dir).regions())


def fold_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct place name, at any region level, with its normalised search form."""
    names_df = (
        Inputs(spark, data_dir)
        .valid_rows()
        .select(explode(array(*REGION_LEVELS)).alias("name"))
    )
    return (
        names_df.dropna()
        .distinct()
        .selectExpr("name", f"{fold_name('name')} AS folded")
    )


def geocode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode all regions in a single batch, without assigning ids or persisting results."""
    inputs = Inputs(spark, data_dir)
    return geocoding.geocode(inputs.regions(), inputs.places())


def station_annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the twelve monthly radiation values for each line of the station files."""
    stations_df = read_table(spark, data_dir, "stations")
    return stations_df.selectExpr(
        "line_id", "source_file", f"{annual_mean()} AS radiation_avg"
    )


def join_region_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the region id to each review using a null-safe join on the region levels."""
    inputs = Inputs(spark, data_dir)
    reviews_df = inputs.reviews(*REGION_LEVELS, "variety", "winery", *MEASURES)
    return joins.lookup_join(
        reviews_df, regions.region_dimension(inputs.valid_rows()), REGION_LEVELS
    )


def join_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the region dimension to regions that have coordinates."""
    return enrichment.filter_located(*_regions_and_coordinates(Inputs(spark, data_dir)))


def join_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join radiation to the region dimension, dropping regions without a match."""
    inputs = Inputs(spark, data_dir)
    regions_df, coordinates_df = _regions_and_coordinates(inputs)
    radiation_df = enrichment.region_radiation(coordinates_df, inputs.stations())
    return enrichment.attach_radiation(regions_df, radiation_df)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each pipeline step, without writing any dataset."""
    inputs = Inputs(spark, data_dir)
    raw_df = reviews.union_all(inputs.raw_reviews())
    return audits.funnel_counts(raw_df, inputs.region_counts(), inputs.place_stations())


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned extended reviews to a CSV dataset and read them back with their schema."""
    dataset = Dataset(new_scratch_path(spark), "csv")
    dataset.replace(Inputs(spark, data_dir).vintages())
    return dataset.read()


def _regions_and_coordinates(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    regions_df = regions.region_dimension(inputs.valid_rows())
    return regions_df, geocoding.geocode(regions_df, inputs.places())
