"""Publish results for other tools as CSV with headers, at a fixed path with only current rows."""

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from heliovine.sources.csv_files import read_csv, write_csv
from heliovine.sources.folders import Location

SCHEMA_FILE = "_SCHEMA.json"
STAGING_DIR = "_drafts"
SUPERSEDED_DIR = "_superseded"


class Publication:
    """A CSV export to the folder ``name`` in ``output``, published atomically by a single writer.

    Previous versions are archived under ``_superseded`` in the output folder and never deleted.
    """

    def __init__(self, output: Location, name: str):
        self.output = output
        self.name = name
        self.folder = output / name

    def replace(self, df: DataFrame, single_file: bool = False) -> None:
        """Publish ``df``. With ``single_file``, a single task writes it to ``<name>.csv``."""
        self.release(self.draft(df, single_file))

    def draft(self, df: DataFrame, single_file: bool = False) -> Location:
        """Write ``df`` to a staging folder that is not yet visible to readers."""
        if self.folder.exists() and not (self.folder / SCHEMA_FILE).exists():
            raise FileExistsError(f"{self.folder.path} is there but is no publication")
        staging_dir = self.output / STAGING_DIR / f"{self.name}-{uuid.uuid4().hex}"
        write_csv(df, staging_dir.path, single_file)
        if single_file:
            (part_file,) = staging_dir.glob("part-*.csv")
            (staging_dir / part_file).move_to(
                staging_dir / f"{self.name.removesuffix('.csv')}.csv"
            )
        (staging_dir / SCHEMA_FILE).create_text(df.schema.json())
        return staging_dir

    def release(self, staging_dir: Location) -> None:
        """Archive the current version, if any, and move ``staging_dir`` to the published path."""
        if self.folder.exists():
            timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")
            self.folder.move_to(self.output / SUPERSEDED_DIR / self.name / timestamp)
        staging_dir.move_to(self.folder)

    def read(self) -> DataFrame:
        """Read all data at the published path, using the schema it was written with."""
        schema = StructType.fromJson(
            json.loads((self.folder / SCHEMA_FILE).read_text())
        )
        return read_csv(self.folder.spark, self.folder.path, schema)

    def superseded(self) -> list[Location]:
        """List the archived versions, oldest first, so the owner can clean them up."""
        archive_dir = self.output / SUPERSEDED_DIR / self.name
        return [archive_dir / timestamp for timestamp in sorted(archive_dir.glob("*"))]
