"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from heliovine.operators.columns import aliased_columns
from heliovine.session import changed_settings
from heliovine.sources.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_folders_lock = threading.Lock()
_app_folders: WeakKeyDictionary = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    Only a session on a single machine falls back to its temporary folder when none is named.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return folder or tempfile.gettempdir()


def get_app_folder(spark: SparkSession) -> Location:
    """Return the application's subfolder of the shared folder, which also holds its checkpoints.

    It is created on first use and deleted on application exit.
    """
    sc = spark.sparkContext
    with _app_folders_lock:
        if sc not in _app_folders:
            folder = (
                Location(spark, get_shared_folder(spark))
                / f"heliovine-{uuid.uuid4().hex}"
            )
            folder.create_temporary_folder()
            sc.setCheckpointDir(folder.path)
            _app_folders[sc] = folder.path
    return Location(spark, _app_folders[sc])


def new_scratch_path(spark: SparkSession) -> Location:
    """Return a unique path in the application folder."""
    return get_app_folder(spark) / uuid.uuid4().hex


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning and ordering."""
    get_app_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch folder and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning. Its shuffle files
    are cleaned up immediately, so a chain of such steps needs shuffle disk space for only one.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark).path
    with changed_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_and_aggregate(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *aliased_columns(**aggregates))
    )
    return checkpointed_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
