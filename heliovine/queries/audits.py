"""Queries that audit data quality and data loss across the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from heliovine.plans import audits, origins, reviews
from heliovine.queries.inputs import Inputs
from heliovine.schemas import REVIEW_TABLES
from heliovine.sources.tables import read_table


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each column in the two raw review files."""
    tables = {name: read_table(spark, data_dir, name) for name in REVIEW_TABLES}
    return audits.profile_columns(tables)


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each review file's contribution and the number of duplicate rows per country."""
    return audits.source_overlap(*Inputs(spark, data_dir).raw_reviews())


def conflicting_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasting notes that still repeat after deduplication because other columns conflict."""
    return audits.find_conflicts(Inputs(spark, data_dir).valid_rows())


def recover_missing_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the origin of reviews without a country from other reviews of the same winery."""
    return origins.impute_origins(
        reviews.union_all(Inputs(spark, data_dir).raw_reviews())
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews for each country that has no station data."""
    inputs = Inputs(spark, data_dir)
    return audits.coverage_gaps(
        inputs.reviews("country"), _load_covered_countries(inputs)
    )


def data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of distinct rows with no country, or no station data for their country."""
    inputs = Inputs(spark, data_dir)
    deduplicated = reviews.deduplicate_reviews(
        reviews.union_all(inputs.raw_reviews()), ["country"]
    )
    return audits.data_loss(deduplicated, _load_covered_countries(inputs))


def enrichment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report radiation coverage, station distance and cross-border matches per country."""
    inputs = Inputs(spark, data_dir)
    by_place = inputs.place_stations("country_code")
    return audits.enrichment_coverage(
        inputs.region_counts(), by_place, inputs.table("countries")
    )


def _load_covered_countries(inputs: Inputs) -> DataFrame:
    return audits.covered_countries(inputs.table("countries"), inputs.table("stations"))
