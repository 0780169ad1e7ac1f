"""Base class for streaming jobs, with checkpointing, disk-backed state and exactly-once writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliovine.session import changed_settings, partitions_for
from heliovine.sources.folders import Location
from heliovine.sources.streams import replay_table
from heliovine.sources.tables import find_table

# Duplicates must be detected however late they arrive, so state is never evicted by a watermark.
# RocksDB keeps this unbounded state off the heap. The session config overrides these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that updates stored tables and checkpoints alongside them in ``folder``.

    On restart, Spark replays the uncommitted micro-batch with the same ID. The tables skip batches
    they have already committed, so no data is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""

    @abstractmethod
    def save(self, batch_name: str, df: DataFrame) -> None:
        """Write the output of :meth:`transform` for one micro-batch."""

    def is_saved(self, batch_name: str) -> bool:
        """Return whether :meth:`save` would skip the batch without reading it.

        Stateful jobs that can skip a batch must override this.
        """
        return False

    def start(
        self, stream: DataFrame, every: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), or until caught up.

        ``partitions`` sets the number of state partitions, which is fixed on the first start. It
        defaults to the session's shuffle partition count.
        """
        spark = stream.sparkSession
        settings = {
            key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(**trigger)
            .foreachBatch(self._process)
        )
        with changed_settings(spark, settings):
            return writer.start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, partitions=partitions).awaitTermination()

    def replay(self, data_dir: str, table_name: str) -> None:
        """Replay a whole input table in micro-batches, sizing the state partition count to it."""
        spark = self.folder.spark
        partitions = partitions_for(
            spark, find_table(spark, data_dir, table_name).n_bytes()
        )
        self.catch_up(replay_table(spark, data_dir, table_name), partitions)

    def _process(self, df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if self.is_saved(batch_name):
            # State is only updated when the batch is consumed, so write it to the noop sink.
            df.write.format("noop").mode("append").save()
        else:
            self.save(batch_name, df)
