"""Queries that update stored tables incrementally, batch by batch, and read them back."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from heliovine.functions.periods import utc_period_start
from heliovine.jobs.incremental import (
    RegionRadiation,
    RegionTable,
    ReviewTable,
    StationYears,
    VarietyStats,
)
from heliovine.operators.joins import lookup_join
from heliovine.operators.ranking import with_row_number
from heliovine.queries.inputs import Inputs
from heliovine.schemas import REGION_LEVELS
from heliovine.sources.scratch import checkpoint, new_scratch_path
from heliovine.sources.tables import read_table


def append_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's reviews into the stored review table, skipping those that already exist."""
    return _read_with_new_flag(
        Inputs(spark, data_dir), ReviewTable(new_scratch_path(spark))
    )


def extend_region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's new regions to the region dimension, preserving existing ids."""
    return _read_with_new_flag(
        Inputs(spark, data_dir), RegionTable(new_scratch_path(spark))
    )


def refresh_variety_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the statistics per country and variety, applying the feed in quarterly batches."""
    inputs = Inputs(spark, data_dir)
    stats = VarietyStats(new_scratch_path(spark))
    stats.apply("files", inputs.raw_reviews())
    for quarter, messages in _split_by_quarter(
        inputs.table("review_feed"), "received_at"
    ).items():
        stats.apply(f"feed-{quarter}", [messages])
    return stats.read()


def upsert_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reports in two batches, keeping the latest per station and year."""
    reports = read_table(spark, data_dir, "station_years")
    station_years = StationYears(new_scratch_path(spark))
    median_id = reports.agg(percentile_approx("report_id", 0.5, 100)).first()[0]
    station_years.apply("earlier", reports.filter(col("report_id") <= median_id))
    station_years.apply("later", reports.filter(col("report_id") > median_id))
    return station_years.read()


def refresh_region_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station files in two batches and return the regions changed by the second."""
    inputs = Inputs(spark, data_dir)
    radiation = RegionRadiation(new_scratch_path(spark))
    located_regions = checkpoint(inputs.located_regions())
    load_batches = _assign_load_batches(inputs.table("stations")).withColumnRenamed(
        "line_id", "station_id"
    )
    stations = checkpoint(inputs.stations().join(load_batches, "station_id"))
    radiation.apply("first-half", located_regions, stations.filter("is_first_load"))
    return radiation.apply(
        "second-half", located_regions, stations.filter("NOT is_first_load")
    ).select(
        *REGION_LEVELS,
        "old_station_id",
        col("station_id").alias("new_station_id"),
        "old_radiation_avg",
        col("radiation_avg").alias("new_radiation_avg"),
    )


def _read_with_new_flag(inputs: Inputs, table: ReviewTable | RegionTable) -> DataFrame:
    table.apply("files", inputs.raw_reviews())
    table.apply("feed", [inputs.table("review_feed")])
    return table.read().withColumn("is_new", col("batch") == "feed").drop("batch")


def _split_by_quarter(rows: DataFrame, column: str) -> dict[str, DataFrame]:
    """Split rows by UTC quarter, using timestamp range predicates that allow file skipping."""
    quarters = rows.selectExpr(utc_period_start(column, "quarter")).distinct()
    start_dates = sorted(start for (start,) in quarters.collect())
    on_or_after = [
        col(column) >= datetime.combine(start, time(), UTC) for start in start_dates
    ] + [lit(False)]
    return {
        str(start): rows.filter(on_or_after[i] & ~on_or_after[i + 1])
        for i, start in enumerate(start_dates)
    }


def _assign_load_batches(lines: DataFrame) -> DataFrame:
    """Set ``is_first_load`` for lines from the first half of the files, ordered by file name."""
    files = with_row_number(
        lines.select("source_file").distinct(), "number", ["source_file"]
    )
    file_batches = files.withColumn(
        "is_first_load", col("number") <= files.count() // 2
    )
    return lookup_join(
        lines.select("line_id", "source_file"), file_batches, ["source_file"]
    )
