"""Versioned, crash-safe datasets that support overwrite, append and upsert.

Every write goes to a new numbered subfolder and is committed only once its marker file exists. A
job that fails midway therefore leaves the dataset unchanged. Nothing is ever deleted: cleanup of
superseded subfolders is left to the owner's retention policy. Concurrent writers are unsupported.
"""

import hashlib
import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from heliovine.operators.ranking import latest_per_key
from heliovine.sources.csv_files import read_csv, write_csv
from heliovine.sources.folders import Location

FILE_FORMATS = ("parquet", "csv")
COMMIT_MARKER = "_FINISHED.json"
CLAIMS_DIR = "_claims"
SUBFOLDER_PATTERN = re.compile(r"([0-9]{6,})-([\w.-]+)")

# Datasets are mostly free text and every version is retained, so use stronger compression.
PARQUET_CODEC = "zstd"


class NoCommittedWriteError(FileNotFoundError):
    """Raised when reading a dataset that has no committed write."""

    def __init__(self, folder: Location):
        super().__init__(f"nothing finished is stored in {folder.path}")


@dataclass
class Write:
    """A single write to a dataset, stored in its own numbered subfolder."""

    number: int
    label: str
    folder: Location
    known_finished: bool = field(default=False, compare=False)

    @cached_property
    def facts(self) -> dict:
        """The commit metadata: ``n_rows``, ``format`` and any fields the writer added."""
        return json.loads((self.folder / COMMIT_MARKER).read_text())

    def finish(self, metadata: dict) -> None:
        """Commit the write by creating its marker file."""
        (self.folder / COMMIT_MARKER).create_text(json.dumps(metadata))
        self.known_finished = True


@dataclass
class CommitLog:
    """A writer's cached state: the latest write and the labels of earlier committed writes."""

    newest: Write | None
    labels: set[str]

    @property
    def next_number(self) -> int:
        """The sequence number that the next write will claim."""
        return self.newest.number + 1 if self.newest else 1


class VersionedStore:
    """Base class for datasets stored as a folder of numbered writes."""

    def __init__(self, folder: Location, file_format: str = "parquet"):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        self.folder = folder
        self.file_format = file_format
        self._remembered = CommitLog(None, set())

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._ledger().labels)

    def _begun(self) -> list[Write]:
        """List all writes, committed or not, newest first."""
        return self._as_writes(self.folder.glob("*"))

    def _finished(self) -> list[Write]:
        """List the committed writes, newest first."""
        return self._as_writes(
            [path.split("/")[0] for path in self.folder.glob(f"*/{COMMIT_MARKER}")]
        )

    def _as_writes(self, subfolders: list[str]) -> list[Write]:
        matches = filter(None, map(SUBFOLDER_PATTERN.fullmatch, subfolders))
        writes = [
            Write(int(match[1]), match[2], self.folder / match[0]) for match in matches
        ]
        return sorted(writes, key=lambda write: write.number, reverse=True)

    def _ledger(self) -> CommitLog:
        """Return the commit log, cached because listing on every micro-batch is too expensive.

        Every write claims its sequence number first, so the cache is valid as long as the next
        number is unclaimed and the latest write is committed.
        """
        log = self._remembered
        if log.newest and log.newest.known_finished and not self._claim(log).exists():
            log.labels.add(log.newest.label)
            return log
        writes = self._begun()
        committed = self._finished() if writes else []
        if writes:
            writes[0].known_finished = writes[0] in committed[:1]
        self._remembered = CommitLog(
            next(iter(writes), None), {write.label for write in committed}
        )
        return self._remembered

    def _claim(self, log: CommitLog) -> Location:
        return self.folder / CLAIMS_DIR / str(log.next_number)

    def _begin(self, label: str) -> Write:
        log = self._ledger()
        name = f"{log.next_number:06d}-{label}"
        if not SUBFOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"use only letters, digits, '_', '.' and '-' in a label: {label!r}"
            )
        self._claim(log).touch()
        log.newest = Write(log.next_number, label, self.folder / name)
        return log.newest

    def _fill(self, write: Write, df: DataFrame, single_file: bool = False) -> dict:
        """Write the data files and return the metadata for the commit marker."""
        observation = Observation()
        observed_df = df.observe(observation, expr("count(*) AS n_rows"))
        if self.file_format == "csv":
            write_csv(observed_df, write.folder.path, single_file)
        else:
            writer = (observed_df.coalesce(1) if single_file else observed_df).write
            writer.parquet(write.folder.path, compression=PARQUET_CODEC)
        return {
            **observation.get,
            "format": self.file_format,
            "schema": df.schema.jsonValue(),
        }

    def _load(self, writes: Sequence[Write]) -> DataFrame:
        if not writes:
            raise NoCommittedWriteError(self.folder)
        schema = StructType.fromJson(writes[0].facts["schema"])
        paths = [write.folder.path for write in writes]
        if writes[0].facts["format"] == "csv":
            return read_csv(self.folder.spark, paths, schema)
        return self.folder.spark.read.schema(schema).parquet(*paths)


class Dataset(VersionedStore):
    """A dataset that each run fully overwrites. Readers see the latest committed write."""

    def current(self) -> Write:
        """Return the latest committed write."""
        committed = self._finished()
        if not committed:
            raise NoCommittedWriteError(self.folder)
        return committed[0]

    def facts(self) -> dict:
        """Return the current version's commit metadata, such as the row count ``n_rows``."""
        return self.current().facts

    def stems_from(self, sources: Mapping[str, str]) -> bool:
        """Return whether a current version exists and matches ``sources`` and the file format."""
        metadata = self.facts() if self.exists() else {}
        return (
            metadata.get("sources") == sources
            and metadata["format"] == self.file_format
        )

    def read(self) -> DataFrame:
        """Read the current version with the schema it was written with."""
        current = self.current()
        if current.facts.get("in_batches"):
            return AppendOnlyTable(current.folder).read()
        return self._load([current])

    def replace(
        self,
        df: DataFrame,
        sources: Mapping[str, str] | None = None,
        single_file: bool = False,
        observation: Observation | None = None,
        **extra_metrics: int,
    ) -> None:
        """Write ``df`` as the new current version.

        The commit marker records ``sources`` (fingerprints of the inputs), the metrics of any
        ``observation`` that the caller attached to ``df``, and ``extra_metrics``.
        """
        write = self._begin("version")
        metadata = self._fill(write, df, single_file) | extra_metrics
        write.finish(
            {**metadata, **(observation.get if observation else {}), "sources": sources}
        )

    def replace_in_batches(
        self, batches: Mapping[str, Callable[[], DataFrame]], sources: Mapping[str, str]
    ) -> None:
        """Like :meth:`replace`, but save each named batch as soon as it completes.

        After a failure, a retry with the same batch names and ``sources`` skips the saved batches.
        """
        plan_json = json.dumps(
            [sorted(batches), sources, self.file_format], sort_keys=True
        )
        label = f"version-{hashlib.sha256(plan_json.encode()).hexdigest()[:16]}"
        write = next(iter(self._begun()), None)
        if write is None or write.label != label or write in self._finished():
            write = self._begin(label)
        table = AppendOnlyTable(write.folder, self.file_format)
        for batch_name, build_batch in batches.items():
            if not table.has(batch_name):
                table.append(batch_name, build_batch())
        metadata = {
            "n_rows": table.count(),
            "format": self.file_format,
            "in_batches": True,
        }
        write.finish({**metadata, "sources": sources})


class IdempotentBatchStore(VersionedStore):
    """A table written in named batches. Rewriting an already committed batch is a no-op."""

    def has(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        return batch_name in self._ledger().labels


class AppendOnlyTable(IdempotentBatchStore):
    """A table that supports only idempotent batch appends."""

    def append(self, batch_name: str, df: DataFrame) -> None:
        """Append a batch exactly once."""
        if not self.has(batch_name):
            write = self._begin(batch_name)
            write.finish(self._fill(write, df))

    def read(self, batch_name: str | None = None) -> DataFrame:
        """Read all rows, or only those of the given batch."""
        return self._load(
            [write for write in self._finished() if batch_name in (None, write.label)]
        )

    def count(self) -> int:
        """Return the row count from commit metadata, without scanning the data."""
        return sum(write.facts["n_rows"] for write in self._finished())


class KeyedTable(IdempotentBatchStore):
    """A merge-on-read table with one current row per key.

    An upsert writes only its own rows, so its cost does not grow with the table. Reads select the
    row with the highest ``precedence`` column values for each key, breaking ties by latest write.
    After ``compact_after`` upserts the table is compacted into a single write, so a read never
    has to merge more than that many writes.
    """

    COMPACTED = "_compacted"
    WRITE_NUMBER = "_write_number"

    def __init__(
        self,
        folder: Location,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        compact_after: int = 16,
    ):
        super().__init__(folder)
        self.key = key
        self.precedence = precedence
        self.compact_after = compact_after
        self._oldest_piece = 1

    def upsert(self, batch_name: str, df: DataFrame) -> None:
        """Upsert a batch exactly once. The batch must have at most one row per key."""
        if not self.has(batch_name):
            self._add(batch_name, df)
        if self._ledger().next_number - self._oldest_piece <= self.compact_after:
            return
        active_writes = self._pieces()
        self._oldest_piece = active_writes[-1].number
        if len(active_writes) > self.compact_after:
            self._oldest_piece = self._ledger().next_number
            self._add(self.COMPACTED, self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        active_writes = self._pieces()
        df = self._load(active_writes)
        if len(active_writes) > 1:
            df = latest_per_key(df, self.key, [*self.precedence, self.WRITE_NUMBER])
        return df.drop(self.WRITE_NUMBER)

    def _add(self, label: str, df: DataFrame) -> None:
        write = self._begin(label)
        write.finish(
            self._fill(write, df.withColumn(self.WRITE_NUMBER, lit(write.number)))
        )

    def _pieces(self) -> list[Write]:
        """List the committed writes back to and including the last compaction, newest first."""
        active_writes = []
        for write in self._finished():
            active_writes.append(write)
            if write.label == self.COMPACTED:
                break
        return active_writes
