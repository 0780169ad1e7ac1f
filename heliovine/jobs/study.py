"""Run the full pipeline, from raw inputs to thirteen reports, as one restartable job."""

import dataclasses
import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from heliovine.jobs.stages import REPORT_NAMES, STAGES, TuningOptions, Workspace
from heliovine.session import map_concurrently
from heliovine.sources.csv_files import read_csv
from heliovine.sources.folders import Location
from heliovine.sources.publications import Publication
from heliovine.sources.tables import find_table

log = logging.getLogger(__name__)

PUBLISHED_DATASETS = (
    "reviews",
    "regions",
    "region_coordinates",
    "region_radiation",
    "enriched_reviews",
)


class StaleInputError(RuntimeError):
    """Raised when a stage is run while its upstream stages are incomplete or stale."""


class Study:
    """Runs stages on the tables in ``input_dir`` and writes their datasets to ``output_dir``.

    Every dataset records the fingerprints of its source tables. A stage is done if all its datasets
    are complete and their fingerprints match the current tables. A rerun after an interruption or
    an input change therefore recomputes only what is needed, and ids stay consistent across datasets.

    ``table_dirs`` overrides the input directory per table, so tables need not be copied to one place.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        file_format: str = "parquet",
        tuning: TuningOptions = TuningOptions(),
        table_dirs: Mapping[str, str] | None = None,
    ):
        self.space = Workspace(
            spark,
            input_dir,
            output_dir,
            file_format,
            tuning,
            table_dirs=table_dirs or {},
        )

    def run(self, *targets: str) -> "Study":
        """Run the target stages (default: all) and their upstream stages, skipping those done.

        Each stage starts as soon as its dependencies have finished.
        """
        futures = {name: Future() for name in _with_upstream_stages(targets or STAGES)}
        fingerprints = self._stamp_tables(futures)

        def run_when_ready(name: str) -> None:
            stage = STAGES[name]
            try:
                soft_dependencies = (
                    stage.helped_by if self.space.any_is_csv(stage.tables) else ()
                )
                for dependency in futures.keys() & {*stage.after, *soft_dependencies}:
                    futures[dependency].result()
                if not self._is_done(name, fingerprints):
                    self._execute(name, fingerprints)
            except BaseException as error:
                futures[name].set_exception(error)
                raise
            futures[name].set_result(None)

        map_concurrently(self.space.spark, run_when_ready, futures)
        return self

    def run_stage(self, name: str) -> "Study":
        """Run one stage, even if it is done, using the stored output of its upstream stages."""
        fingerprints = self._stamp_tables([name])
        upstream = [stage for stage in _with_upstream_stages([name]) if stage != name]
        if missing := [
            stage for stage in upstream if not self._is_done(stage, fingerprints)
        ]:
            raise StaleInputError(f"run {', '.join(missing)} before {name}")
        self._execute(name, fingerprints)
        return self

    def is_done(self, name: str) -> bool:
        """Return whether a stage's datasets are complete and up to date with the input tables."""
        return self._is_done(name, self._stamp_tables([name]))

    def space_of(self, name: str) -> Workspace:
        """Return a stage's workspace, which tags datasets with the current input fingerprints."""
        return dataclasses.replace(self.space, sources=self._stamp_tables([name]))

    def read(self, name: str) -> DataFrame:
        """Read a stored dataset or report."""
        return self.space.read(name)

    def sql(self, statement: str, views: Mapping[str, str] | None = None) -> DataFrame:
        """Run SQL with each stored dataset, such as ``reviews`` or ``regions``, as a temp view.

        ``views`` maps extra view names to CSV files with headers. Types are inferred from all rows.
        """
        for name in _output_datasets(STAGES):
            if name not in REPORT_NAMES and self.space.dataset(name).exists():
                self.read(name).createOrReplaceTempView(name)
        for name, path in (views or {}).items():
            read_csv(self.space.spark, path, infer_types=True).createOrReplaceTempView(
                name
            )
        return self.space.spark.sql(statement)

    def publish(
        self, publish_dir: str, single_files: bool = False
    ) -> dict[str, Publication]:
        """Bring the five main datasets up to date and publish each as CSV under its name.

        All five are staged before any replaces its previously published version.
        """
        spark = self.run("enrich_reviews").space.spark
        publications = {
            name: Publication(Location(spark, publish_dir), name)
            for name in PUBLISHED_DATASETS
        }

        def write_staged(name: str) -> Location:
            return publications[name].draft(self.read(name), single_files)

        for name, staged in zip(
            publications, map_concurrently(spark, write_staged, publications)
        ):
            publications[name].release(staged)
        return publications

    def row_counts(self) -> dict[str, int]:
        """Return the row count at each step from the raw files to the enriched reviews."""
        return {
            "raw_rows": self._facts("reviews")["raw_rows"],
            "reviews": self._facts("reviews")["n_rows"],
            "regions": self._facts("regions")["n_rows"],
            "located_regions": self.read("region_coordinates")
            .filter("matched")
            .count(),
            "stations": self._facts("stations")["n_rows"],
            "usable_stations": self.read("stations").filter("usable").count(),
            "regions_with_radiation": self._facts("region_radiation")["n_rows"],
            "enriched_reviews": self._facts("enriched_reviews")["n_rows"],
        }

    def _facts(self, name: str) -> dict:
        return self.space.dataset(name).facts()

    def _stamp_tables(self, stages: Iterable[str]) -> dict[str, str]:
        spark = self.space.spark
        tables = _required_tables(stages)
        return {
            name: find_table(spark, self.space.dir_of(name), name).stamp()
            for name in tables
        }

    def _is_done(self, name: str, fingerprints: Mapping[str, str]) -> bool:
        sources = {table: fingerprints[table] for table in _required_tables([name])}
        return all(
            self.space.dataset(output).stems_from(sources)
            for output in STAGES[name].makes
        )

    def _execute(self, name: str, fingerprints: Mapping[str, str]) -> None:
        stage = STAGES[name]
        sources = {table: fingerprints[table] for table in _required_tables([name])}
        stage.run(dataclasses.replace(self.space, sources=sources))
        datasets = [*_output_datasets(stage.after), *stage.makes]
        log.info(
            "%s is done; rows in %s", name, ", ".join(map(self._describe, datasets))
        )

    def _describe(self, name: str) -> str:
        metadata = self._facts(name)
        suffix = (
            f" of {metadata['raw_rows']} before cleaning"
            if "raw_rows" in metadata
            else ""
        )
        return f"{name}: {metadata['n_rows']}{suffix}"


def _with_upstream_stages(names: Iterable[str]) -> list[str]:
    """Return the named stages and their transitive dependencies, in execution order."""
    required = set()
    for name in names:
        if name not in STAGES:
            raise ValueError(
                f"unknown stage {name!r}; the stages are {', '.join(STAGES)}"
            )
        required |= {name, *_with_upstream_stages(STAGES[name].after)}
    return [name for name in STAGES if name in required]


def _required_tables(stages: Iterable[str]) -> set[str]:
    return {
        table for name in _with_upstream_stages(stages) for table in STAGES[name].tables
    }


def _output_datasets(stages: Iterable[str]) -> list[str]:
    return [dataset for name in stages for dataset in STAGES[name].makes]
