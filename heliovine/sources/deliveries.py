"""Read a folder of delivered CSV files as a table with one row per file, like ``review_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, xxhash64

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
CSV_DISCOVERY_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``*.csv`` files in a folder. Each must be UTF-8 and under 2 GiB.

    ``file_id`` is a hash of the path, so it remains stable as more files arrive.
    """
    return _as_review_files(
        spark.read.load(folder, "binaryFile", FILE_SCHEMA, **CSV_DISCOVERY_OPTIONS)
    )


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Like :func:`read_deliveries`, but stream the files as they arrive."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _as_review_files(
        reader.load(folder, "binaryFile", FILE_SCHEMA, **CSV_DISCOVERY_OPTIONS)
    )


def _as_review_files(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("received_at"),
        col("content").cast("string").alias("csv_text"),
    )
