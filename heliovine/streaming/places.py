"""A streaming job that extracts place coordinates from geocoder responses."""

from pyspark.sql import DataFrame

from heliovine.plans import geocoding
from heliovine.sources.datasets import KeyedTable
from heliovine.sources.folders import Location
from heliovine.streaming.job import StreamJob


class PlaceCoordinatesJob(StreamJob):
    """Upserts the latest geocoder match for each search query into ``places``.

    The table resolves key conflicts in favour of the latest match, so the stream is stateless.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.places = KeyedTable(
            folder / "places", ["place"], geocoding.PAGE_PRECEDENCE
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return geocoding.extract_coordinates(stream).drop("html")

    def save(self, batch_name: str, df: DataFrame) -> None:
        self.places.upsert(batch_name, geocoding.latest_hits(df))
