"""Common query inputs, derived from the tables in one data directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heliovine.jobs.study import Study
from heliovine.operators.joins import Sized, lookup_join, lookup_join_by_distinct
from heliovine.plans import enrichment, geocoding, regions, reviews, stations
from heliovine.schemas import REGION_LEVELS, REVIEW_COLUMNS, REVIEW_TABLES
from heliovine.session import map_concurrently
from heliovine.sources.scratch import new_scratch_path
from heliovine.sources.tables import export_as_csv, read_table


@dataclass(frozen=True)
class Inputs:
    """The tables in ``data_dir`` at each cleaning stage. Nothing is cached between calls."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def raw_reviews(self) -> list[DataFrame]:
        """Read the two raw review tables."""
        return [self.table(name) for name in REVIEW_TABLES]

    def valid_rows(self) -> DataFrame:
        """Return the valid rows of both review tables, including duplicates."""
        return reviews.valid_rows(self.raw_reviews())

    def reviews(self, *columns: str) -> DataFrame:
        """Return the distinct valid reviews. Pass ``columns`` to reduce the shuffle size."""
        return reviews.merge(self.raw_reviews(), columns or REVIEW_COLUMNS)

    def vintages(self) -> DataFrame:
        """Return the reviews in the extended table, with row number, taster and vintage."""
        return reviews.with_vintages(self.table("reviews_extended"))

    def regions(self) -> DataFrame:
        """Return the distinct regions of the valid reviews."""
        return regions.distinct_regions(self.valid_rows())

    def region_counts(self) -> DataFrame:
        """Return the review count per region as ``n_reviews``."""
        return regions.review_counts(self.reviews(*REGION_LEVELS))

    def places(self) -> DataFrame:
        """Return the successfully geocoded places."""
        return geocoding.found_places(self.table("geocoder_pages"))

    def located_regions(self) -> DataFrame:
        """Return the successfully geocoded regions with their coordinates."""
        return geocoding.geocode(self.regions(), self.places()).filter("matched")

    def stations(self) -> DataFrame:
        """Return the deduplicated stations."""
        return stations.build_stations(self.table("stations"))

    def place_stations(self, *station_columns: str) -> Sized:
        """Return the nearest station for each geocoded place."""
        return enrichment.place_stations(
            self.places(), self.stations(), station_columns
        )

    def enriched(self, *columns: str) -> DataFrame:
        """Return ``radiation_avg`` and ``columns`` for the reviews that have radiation data."""
        keyed_df = reviews.select_with_dedup_key(
            regions.with_place(self.valid_rows()), ["place", *columns]
        )
        radiation = self.place_stations().select("place", "radiation_avg")
        if radiation.fits_broadcast:
            # Join before deduplicating: replacing the place string with a number shuffles less.
            matched = (
                lookup_join(keyed_df, radiation, ["place"]).drop("place").distinct()
            )
        else:
            matched = lookup_join_by_distinct(
                keyed_df.distinct().select("place", *columns), radiation, ["place"]
            )
        return matched.select("radiation_avg", *columns)

    def study(self, file_format: str = "parquet") -> Study:
        """Create a study of these tables with a new output directory, without running it."""
        return Study(
            self.spark, self.data_dir, new_scratch_path(self.spark).path, file_format
        )

    def as_csv(self, table_names: Sequence[str]) -> "Inputs":
        """Export the tables row for row as CSV to a new directory and return its ``Inputs``."""
        spark = self.spark
        csv_dir = new_scratch_path(self.spark).path
        export = partial(export_as_csv, spark, self.data_dir, target_dir=csv_dir)
        map_concurrently(spark, export, table_names)
        return Inputs(spark, csv_dir)
