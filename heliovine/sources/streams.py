"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from heliovine.schemas import TABLE_SCHEMAS, to_ddl
from heliovine.sources.scratch import new_scratch_path
from heliovine.sources.tables import find_table, read_table

# Minimum target file size when splitting a micro-batch across cores, to avoid small files.
MIN_FILE_BYTES = 1024 * 1024


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``n_batches`` micro-batches, as in a backfill.

    A file cannot be split across batches, so a table with too few files is first rewritten as more.
    """
    df = read_table(spark, data_dir, name)
    folder = find_table(spark, data_dir, name)
    n_files = len(df.inputFiles())
    if n_files < n_batches or not folder.path.endswith(".parquet"):
        max_files_per_batch = 1 + folder.n_bytes() // (n_batches * MIN_FILE_BYTES)
        files_per_batch = min(
            max_files_per_batch, spark.sparkContext.defaultParallelism
        )
        rows_per_file = math.ceil(df.count() / (n_batches * files_per_batch))
        folder = new_scratch_path(spark) / name
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder.path)
        n_files = len(folder.glob("*.parquet"))
    return read_table_stream(spark, folder.path, name, max(1, n_files // n_batches))
