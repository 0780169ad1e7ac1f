"""Queries that replay a stored table through a streaming job in batches and read its output."""

from pyspark.sql import DataFrame, SparkSession

from heliovine.queries.inputs import Inputs
from heliovine.sources.scratch import new_scratch_path
from heliovine.streaming.deliveries import FileIngestionJob
from heliovine.streaming.feed import (
    VarietyRankingJob,
    ReviewEnrichmentJob,
    ReviewMergeJob,
    MonthlyScoresJob,
)
from heliovine.streaming.places import PlaceCoordinatesJob


def stream_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review CSV files as they arrive and return the per-file ingestion log."""
    job = FileIngestionJob(new_scratch_path(spark))
    job.replay(data_dir, "review_files")
    return job.ledger.read()


def stream_merge_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate reviews as they arrive."""
    job = ReviewMergeJob(new_scratch_path(spark))
    job.replay(data_dir, "review_feed")
    return job.reviews.read()


def stream_enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming messages with radiation, quarantining those that cannot be geocoded."""
    job = ReviewEnrichmentJob(
        new_scratch_path(spark), Inputs(spark, data_dir).place_stations()
    )
    job.replay(data_dir, "review_feed")
    review_columns = ("message_id", "country", "variety", "points", "price")
    return job.enriched.read().select(
        *review_columns, "place", "station_id", "radiation_avg"
    )


def stream_best_varieties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the ranking of the best varieties as reviews arrive."""
    job = VarietyRankingJob(new_scratch_path(spark))
    job.replay(data_dir, "review_feed")
    return job.ranking.read()


def stream_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, score and price by country and publication month, including late data."""
    job = MonthlyScoresJob(new_scratch_path(spark))
    job.replay(data_dir, "review_feed")
    return job.months.read()


def stream_place_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest coordinates of each place as geocoder responses arrive."""
    job = PlaceCoordinatesJob(new_scratch_path(spark))
    job.replay(data_dir, "geocoder_pages")
    return job.places.read().withColumnRenamed("place", "search_text")
