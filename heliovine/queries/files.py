"""Queries that read, clean and export review files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heliovine.jobs import files
from heliovine.plans import deliveries, reviews
from heliovine.queries.inputs import Inputs
from heliovine.schemas import REVIEW_TABLES
from heliovine.sources.scratch import new_scratch_path
from heliovine.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered CSV files with differing headers into one raw table."""
    review_files = read_table(spark, data_dir, "review_files")
    return files.ingest_csv_files(review_files, new_scratch_path(spark)).read()


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's columns and types to detect schema drift."""
    return deliveries.infer_schemas(read_table(spark, data_dir, "review_files"))


def load_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published radiation files as numbered station lines, using each file's header."""
    station_files = read_table(spark, data_dir, "station_files")
    return files.load_station_files(station_files, new_scratch_path(spark)).read()


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the review files, dropping only duplicates and rows without a country."""
    all_reviews = reviews.union_all(Inputs(spark, data_dir).raw_reviews())
    return reviews.deduplicate_reviews(all_reviews.filter(col("country").isNotNull()))


def review_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extended review file, keeping the taster and parsing the vintage from the title."""
    return Inputs(spark, data_dir).vintages()


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that fail validation, each with its rejection reason."""
    tables = {name: read_table(spark, data_dir, name) for name in REVIEW_TABLES}
    quarantine = files.quarantine_rejected(tables, new_scratch_path(spark))
    return quarantine.read().select(
        "source_table", "row_no", "reason", "country", "points"
    )


def sorted_review_export(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Export all reviews as CSV in a deterministic order, with sequential row numbers."""
    merged = Inputs(spark, data_dir).reviews()
    return files.export_sorted(merged, new_scratch_path(spark), single_file).read()
