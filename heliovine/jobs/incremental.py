"""Tables that are updated incrementally in named batches, without a full rebuild.

Each write contains only the changes from its batch. Applying a batch is idempotent, so a job can
safely retry it after a failure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from heliovine.functions.sphere import round_distance_km
from heliovine.operators.grouping import merge_moments, compute_moments, round_columns
from heliovine.operators.joins import join_null_safe, find_new_rows
from heliovine.plans import enrichment, regions, reviews, stations
from heliovine.plans.enrichment import MATCH_COLUMNS
from heliovine.plans.rankings import (
    INPUT_COLUMNS,
    MEASURES,
    COUNTRY_VARIETY_KEY,
    POINTS_STAT_COLUMNS,
    PRICE_STAT_COLUMNS,
    ROUNDED_COLUMNS,
)
from heliovine.schemas import REGION_LEVELS, REVIEW_COLUMNS
from heliovine.sources.datasets import AppendOnlyTable, KeyedTable
from heliovine.sources.folders import Location


class ReviewTable:
    """Append-only table of valid, deduplicated reviews. Each batch inserts only new reviews."""

    def __init__(self, folder: Location, columns: Sequence[str] = REVIEW_COLUMNS):
        self.table = AppendOnlyTable(folder)
        self.columns = columns

    def apply(self, batch: str, raw_dfs: Sequence[DataFrame]) -> DataFrame:
        """Validate raw tables, insert the new reviews and return the rows this batch inserted.

        Reviews are stored with their digest, so deduplication never reads stored tasting notes.
        """
        if not self.table.has(batch):
            incoming_df = reviews.select_with_dedup_key(
                reviews.valid_rows(raw_dfs), self.columns
            ).distinct()
            if self.table.exists():
                incoming_df = find_new_rows(
                    incoming_df, self.table.read(), reviews.DEDUP_KEY
                )
            self.table.append(batch, incoming_df.withColumn("batch", lit(batch)))
        return self.table.read(batch).select(*self.columns)

    def read(self) -> DataFrame:
        """Return all reviews, each with the ``batch`` that inserted it."""
        return self.table.read().select(*self.columns, "batch")


class RegionTable:
    """Region dimension table. New regions get sequential ids, and existing ids never change."""

    def __init__(self, folder: Location):
        self.table = AppendOnlyTable(folder)

    def apply(self, batch: str, raw_dfs: Sequence[DataFrame]) -> None:
        """Insert the new regions found in the valid rows of the raw tables."""
        if self.table.has(batch):
            return
        incoming_df = regions.distinct_regions(reviews.valid_rows(raw_dfs))
        last_id = 0
        if self.table.exists():
            incoming_df = find_new_rows(incoming_df, self.table.read(), REGION_LEVELS)
            last_id = self.table.count()
        numbered_df = regions.assign_region_ids(incoming_df, start=last_id + 1)
        self.table.append(batch, numbered_df.withColumn("batch", lit(batch)))

    def read(self) -> DataFrame:
        """Return all regions, each with the ``batch`` that inserted it."""
        return self.table.read()


class VarietyStats:
    """Score and price statistics per country and variety, counting each review exactly once."""

    def __init__(self, folder: Location):
        self.counted = ReviewTable(folder / "counted_reviews", INPUT_COLUMNS)
        self.table = KeyedTable(folder / "statistics", COUNTRY_VARIETY_KEY)

    def apply(self, batch: str, raw_dfs: Sequence[DataFrame]) -> None:
        """Aggregate the new reviews and upsert the statistics of the affected groups.

        The batch's new reviews are written first, so a retry can recover them if the job fails
        between the two writes.
        """
        if self.table.has(batch):
            return
        updates_df = compute_moments(
            self.counted.apply(batch, raw_dfs), COUNTRY_VARIETY_KEY, MEASURES
        )
        if self.table.exists():
            updates_df = merge_moments(
                updates_df, self.table.read(), COUNTRY_VARIETY_KEY, MEASURES
            )
        self.table.upsert(batch, updates_df)

    def read(self) -> DataFrame:
        """Return the current statistics, rounded as in the ranked reports."""
        stats_df = round_columns(self.table.read(), ROUNDED_COLUMNS)
        return stats_df.select(
            *COUNTRY_VARIETY_KEY,
            col("n_rows").alias("number_tested"),
            *POINTS_STAT_COLUMNS,
            *PRICE_STAT_COLUMNS,
        )


class StationYears:
    """The latest radiation report for each station and year."""

    def __init__(self, folder: Location):
        self.table = KeyedTable(
            folder, stations.STATION_YEAR_KEY, stations.REPORT_PRECEDENCE
        )

    def apply(self, batch: str, reports_df: DataFrame) -> None:
        """Upsert reports, ignoring any that are older than the stored report."""
        self.table.upsert(batch, stations.latest_yearly_reports(reports_df))

    def read(self) -> DataFrame:
        """Return one row per station and year."""
        return self.table.read()


class RegionRadiation:
    """The nearest station for each region, updated incrementally as stations are loaded."""

    def __init__(self, folder: Location):
        self.table = KeyedTable(folder / "radiation", REGION_LEVELS)
        self.changes = AppendOnlyTable(folder / "changes")

    def apply(
        self, batch: str, geocoded_df: DataFrame, new_stations_df: DataFrame
    ) -> DataFrame:
        """Load new stations and return the regions whose nearest station changed.

        The previous match is returned in the ``old_`` columns. Only the new stations are searched.
        The nearest one replaces the stored match if it is closer, or tied with a lower station id.
        """
        if not self.changes.has(batch):
            self.changes.append(batch, self._improvements(geocoded_df, new_stations_df))
        changes_df = self.changes.read(batch)
        self.table.upsert(batch, changes_df.select(*REGION_LEVELS, *MATCH_COLUMNS))
        return changes_df

    def read(self) -> DataFrame:
        """Return one row per region with a matched station."""
        return self.table.read()

    def _improvements(
        self, geocoded_df: DataFrame, new_stations_df: DataFrame
    ) -> DataFrame:
        candidates_df = enrichment.attach_station(geocoded_df, new_stations_df).select(
            *REGION_LEVELS, *MATCH_COLUMNS
        )
        existing_df = (
            self.table.read() if self.table.exists() else candidates_df.limit(0)
        )
        old_df = existing_df.withColumnsRenamed(
            {name: f"old_{name}" for name in MATCH_COLUMNS}
        )
        km = round_distance_km("distance_km")
        old_km = round_distance_km("old_distance_km")
        is_better = (
            f"{km} < {old_km} OR ({km} = {old_km} AND station_id < old_station_id)"
        )
        joined_df = join_null_safe(candidates_df, old_df, REGION_LEVELS, "left")
        return joined_df.filter(f"old_station_id IS NULL OR {is_better}")
