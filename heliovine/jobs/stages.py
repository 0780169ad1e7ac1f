"""Pipeline stages. Each reads input tables or upstream datasets and overwrites its own outputs."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import DataFrame, Observation, SparkSession

from heliovine.operators.joins import sized
from heliovine.plans import (
    enrichment,
    geocoding,
    radiation_reports,
    rankings,
    regions,
    reviews,
    stations,
)
from heliovine.schemas import REVIEW_TABLES
from heliovine.session import fixed_file_splits, map_concurrently
from heliovine.sources.datasets import Dataset
from heliovine.sources.folders import Location
from heliovine.sources.scratch import checkpoint, store
from heliovine.sources.tables import find_table, read_table

REPORT_NAMES = (*rankings.REPORTS, *radiation_reports.REPORTS)


@dataclass(frozen=True)
class TuningOptions:
    """Performance options that do not affect a study's results.

    Set ``record_per_line`` only if the review CSV files have no multiline fields; it lets Spark
    split each file across tasks. A failure during geocoding loses progress on at most
    ``regions_per_batch`` regions.
    """

    record_per_line: bool = False
    regions_per_batch: int = 10_000_000


@dataclass(frozen=True)
class Workspace:
    """Input and output locations for a stage.

    ``sources`` describes the state of the input tables and is recorded with every dataset written.
    ``table_dirs`` overrides ``input_dir`` for individual tables.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    file_format: str
    tuning: TuningOptions = TuningOptions()
    sources: Mapping[str, str] = field(default_factory=dict)
    table_dirs: Mapping[str, str] = field(default_factory=dict)

    def dir_of(self, name: str) -> str:
        """Return the directory that contains an input table."""
        return self.table_dirs.get(name, self.input_dir)

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(
            self.spark, self.dir_of(name), name, self.tuning.record_per_line
        )

    def any_is_csv(self, table_names: Iterable[str]) -> bool:
        """Check whether any input table is CSV, where reading any column requires a full parse."""
        paths = (
            find_table(self.spark, self.dir_of(name), name).path for name in table_names
        )
        return any(path.endswith(".csv") for path in paths)

    def dataset(self, name: str) -> Dataset:
        """Return the named dataset, in its own directory. Reports are always CSV for readability."""
        output = Location(self.spark, self.output_dir)
        if name in REPORT_NAMES:
            return Dataset(output / "reports" / name, "csv")
        return Dataset(output / name, self.file_format)

    def read(self, name: str) -> DataFrame:
        """Read a stored dataset."""
        return self.dataset(name).read()

    def store(
        self, name: str, rows: DataFrame, observation: Observation | None = None
    ) -> None:
        """Overwrite a dataset."""
        self.dataset(name).replace(rows, self.sources, observation=observation)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage with its output datasets, input tables and upstream dependencies.

    ``helped_by`` lists optional dependencies. The stage waits for them only if that avoids parsing
    its input tables a second time.
    """

    run: Callable[[Workspace], None]
    makes: tuple[str, ...]
    tables: tuple[str, ...] = ()
    after: tuple[str, ...] = ()
    helped_by: tuple[str, ...] = ()


def merge_reviews(space: Workspace) -> None:
    """Write the valid, deduplicated reviews and record the raw input row count."""
    raw_dfs = [space.table(name) for name in REVIEW_TABLES]
    if space.any_is_csv(REVIEW_TABLES):
        observation = Observation()
        space.store(
            "reviews", reviews.merge_with_input_count(raw_dfs, observation), observation
        )
    else:
        n_raw = sum(df.count() for df in raw_dfs)
        space.dataset("reviews").replace(
            reviews.merge_files(raw_dfs), space.sources, raw_rows=n_raw
        )


def number_regions(space: Workspace) -> None:
    """Write the region dimension. Raw CSV files are parsed only if they have not been merged yet."""
    if space.any_is_csv(REVIEW_TABLES) and space.dataset("reviews").stems_from(
        space.sources
    ):
        valid_df = space.read("reviews")
    else:
        valid_df = reviews.valid_rows([space.table(name) for name in REVIEW_TABLES])
    space.store("regions", regions.region_dimension(valid_df))


def read_geocoder_pages(space: Workspace) -> None:
    """Write one coordinate pair per geocoded place, so the pages are parsed only once."""
    space.store("places", geocoding.found_places(space.table("geocoder_pages")))


def combine_stations(space: Workspace) -> None:
    """Write one validated row per station."""
    space.store("stations", stations.build_stations(space.table("stations")))


def geocode_regions(space: Workspace) -> None:
    """Write region coordinates in batches by id range. A resumed run skips completed batches."""
    n_regions = space.dataset("regions").facts()["n_rows"]
    batch_size = space.tuning.regions_per_batch
    start_ids = range(1, max(n_regions, 1) + 1, batch_size)
    load_places = cache(
        lambda: sized(space.read("places").select("place", "lat", "lon"))
    )

    @cache
    def load_regions() -> DataFrame:
        # Parquet can skip ids outside a batch via predicate pushdown; CSV needs a full scan each time.
        should_materialize = len(start_ids) > 1 and space.file_format == "csv"
        return (
            store(space.read("regions"))
            if should_materialize
            else space.read("regions")
        )

    def geocode_batch(start_id: int) -> DataFrame:
        batch_df = load_regions().filter(
            f"id_region BETWEEN {start_id} AND {start_id + batch_size - 1}"
        )
        return geocoding.geocode(batch_df, load_places())

    batches = {
        f"ids-{start_id}-to-{start_id + batch_size - 1}": partial(
            geocode_batch, start_id
        )
        for start_id in start_ids
    }
    space.dataset("region_coordinates").replace_in_batches(batches, space.sources)


def match_stations(space: Workspace) -> None:
    """Write the nearest station and its radiation for each geocoded region."""
    matched_df = enrichment.region_radiation(
        space.read("region_coordinates"), space.read("stations")
    )
    space.store("region_radiation", matched_df)


def enrich_reviews(space: Workspace) -> None:
    """Write the reviews with their id, region id and radiation, ordered by id."""
    input_dfs = map(
        space.read, ("reviews", "regions", "region_coordinates", "region_radiation")
    )
    with fixed_file_splits(space.spark):
        space.store("enriched_reviews", enrichment.enrich(*input_dfs))


def deliver_rankings(space: Workspace) -> None:
    """Write the six ranked reports from a single pass over the stored reviews."""
    stats = rankings.all_score_stats(space.read("reviews"))

    def write_report(name: str) -> None:
        space.store(name, rankings.REPORTS[name](stats))

    map_concurrently(space.spark, write_report, rankings.REPORTS)


def deliver_radiation_reports(space: Workspace) -> None:
    """Write the seven SQL reports and register ``enriched_reviews`` as a view for later queries."""
    enriched_df = space.read("enriched_reviews")
    enriched_df.createOrReplaceTempView("enriched_reviews")
    if space.dataset("enriched_reviews").facts()["format"] == "csv":
        # A CSV scan cannot skip the tasting notes, so checkpoint to avoid one scan per report.
        enriched_df = checkpoint(enriched_df.drop("description", "designation"))

    def write_report(name: str) -> None:
        space.store(name, radiation_reports.REPORTS[name].run(enriched_df, "position"))

    map_concurrently(space.spark, write_report, radiation_reports.REPORTS)


# Stages in topological order: each is listed after its dependencies.
STAGES = {
    "merge_reviews": Stage(merge_reviews, ("reviews",), REVIEW_TABLES),
    "region_dimension": Stage(
        number_regions, ("regions",), REVIEW_TABLES, helped_by=("merge_reviews",)
    ),
    "found_places": Stage(read_geocoder_pages, ("places",), ("geocoder_pages",)),
    "station_scan": Stage(combine_stations, ("stations",), ("stations",)),
    "geocode_regions": Stage(
        geocode_regions,
        ("region_coordinates",),
        after=("region_dimension", "found_places"),
    ),
    "nearest_station": Stage(
        match_stations, ("region_radiation",), after=("geocode_regions", "station_scan")
    ),
    "ranked_reports": Stage(
        deliver_rankings, (*rankings.REPORTS,), after=("merge_reviews",)
    ),
    "enrich_reviews": Stage(
        enrich_reviews,
        ("enriched_reviews",),
        after=(
            "merge_reviews",
            "region_dimension",
            "geocode_regions",
            "nearest_station",
        ),
    ),
    "radiation_reports": Stage(
        deliver_radiation_reports,
        (*radiation_reports.REPORTS,),
        after=("enrich_reviews",),
    ),
}
