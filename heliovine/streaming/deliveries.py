"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame

from heliovine.plans import deliveries, reviews
from heliovine.sources.datasets import AppendOnlyTable
from heliovine.sources.folders import Location
from heliovine.sources.scratch import cached
from heliovine.streaming.job import StreamJob

FILE_COLUMNS = ("file_id", "file_name")


class FileIngestionJob(StreamJob):
    """Routes each file's records to ``valid`` or ``quarantine`` and logs counts in ``ledger``.

    The ledger is written last, so any file listed in it has been fully ingested.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.valid = AppendOnlyTable(folder / "valid")
        self.quarantine = AppendOnlyTable(folder / "quarantine")
        self.ledger = AppendOnlyTable(folder / "ledger")

    def transform(self, stream: DataFrame) -> DataFrame:
        files_df = stream.select(*FILE_COLUMNS, "csv_text")
        return deliveries.with_rejection_reason(
            deliveries.parse_review_records(files_df)
        )

    def save(self, batch_name: str, df: DataFrame) -> None:
        with cached(df):
            valid_df = df.filter("NOT malformed AND reason IS NULL")
            rejected_df = df.filter("reason IS NOT NULL")
            self.valid.append(
                batch_name, reviews.convert_columns(valid_df, keep=["file_id"])
            )
            self.quarantine.append(
                batch_name, rejected_df.select(*FILE_COLUMNS, "reason", "record")
            )
            self.ledger.append(batch_name, deliveries.ledger(df))
