"""Jobs for ingesting source files, quarantining invalid rows and exporting reviews."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from heliovine.operators.grouping import aggregate_by
from heliovine.operators.ranking import with_row_number
from heliovine.plans import deliveries, reviews, station_files
from heliovine.schemas import EXTENDED_COLUMNS, REGION_LEVELS, REVIEW_COLUMNS
from heliovine.sources.csv_lines import read_lines, require_well_formed
from heliovine.sources.datasets import Dataset
from heliovine.sources.deliveries import read_deliveries
from heliovine.sources.folders import Location
from heliovine.sources.publications import Publication
from heliovine.sources.scratch import cached

FILE_COLUMNS = ("file_id", "file_name", "csv_text")
EXPORT_ORDER = (
    *REGION_LEVELS,
    *(name for name in REVIEW_COLUMNS if name not in REGION_LEVELS),
)


def ingest_csv_files(
    files: DataFrame | str, output: Location, repartition: bool = False
) -> Dataset:
    """Ingest CSV files, given as a DataFrame or a directory path, into ``raw_reviews``.

    Malformed records are written to ``malformed_records`` with their file id and name. Set
    ``repartition`` to increase parallelism when there are too few files to saturate the cluster.
    """
    if isinstance(files, str):
        files = read_deliveries(output.spark, files)
    raw_dataset = Dataset(output / "raw_reviews")
    with cached(
        deliveries.parse_review_records(files.select(*FILE_COLUMNS), repartition)
    ) as parsed_df:
        Dataset(output / "malformed_records").replace(deliveries.malformed(parsed_df))
        raw_dataset.replace(
            deliveries.filter_well_formed(parsed_df).select(
                "file_id", *EXTENDED_COLUMNS
            )
        )
    return raw_dataset


def ingest_csv_lines(
    paths: Mapping[str, str], output: Location, strict: bool = False
) -> Dataset:
    """Ingest review files with one record per line into ``raw_reviews``, reading each in parallel.

    Malformed lines are written to ``broken_lines`` with their source file, or fail the job if
    ``strict`` is set. The job always fails if a file lacks the header shared by the other files
    under the same path.
    """
    source_dfs = (
        read_lines(output.spark, path).select(lit(name).alias("source_table"), "*")
        for name, path in paths.items()
    )
    lines_df = reduce(DataFrame.unionByName, source_dfs)
    raw_dataset = Dataset(output / "raw_reviews")
    quarantine = Dataset(output / "broken_lines")
    quarantine_cols = ["source_table", "file", "broken_line"]
    if strict:
        raw_dataset.replace(require_well_formed(lines_df))
        quarantine.replace(lines_df.select(quarantine_cols).limit(0))
        return raw_dataset
    with cached(lines_df):
        unparsed_df = lines_df.filter("row_no IS NULL")
        files_df = aggregate_by(lines_df, ["file"], headed="bool_or(is_header)")
        if missing_header := files_df.filter("NOT headed").first():
            raise ValueError(
                f"{missing_header.file} lacks the header of the files beside it"
            )
        # A file's first header line is valid; any duplicates of it are quarantined.
        header_counts_df = aggregate_by(
            unparsed_df.filter("is_header"), quarantine_cols, n="count(*)"
        ).filter("n > 1")
        duplicate_headers_df = header_counts_df.selectExpr(
            *quarantine_cols, "explode(sequence(2, n))"
        ).select(quarantine_cols)
        quarantine.replace(
            unparsed_df.filter("NOT is_header")
            .select(quarantine_cols)
            .union(duplicate_headers_df)
        )
        raw_dataset.replace(
            lines_df.filter("row_no IS NOT NULL").drop(
                "file", "broken_line", "is_header"
            )
        )
    return raw_dataset


def load_station_files(files: DataFrame | str, output: Location) -> Publication:
    """Parse radiation files, given as a DataFrame or a directory path, into numbered station rows.

    The rows are published as ``stations.csv``, so ``output`` can be used as an input directory for
    the study. Malformed records are written to ``malformed_station_records`` with their file id
    and name.
    """
    if isinstance(files, str):
        files = read_deliveries(output.spark, files)
    publication = Publication(output, "stations.csv")
    with cached(
        station_files.parse_station_records(files.select(*FILE_COLUMNS))
    ) as parsed_df:
        malformed_df = parsed_df.filter("malformed").select(
            "file_id", "file_name", "record"
        )
        Dataset(output / "malformed_station_records").replace(malformed_df)
        publication.replace(station_files.assign_line_numbers(parsed_df))
    return publication


def quarantine_rejected(tables: Mapping[str, DataFrame], output: Location) -> Dataset:
    """Write invalid raw rows to ``quarantine`` with all their columns and a rejection reason."""
    rejected_dfs = (
        reviews.get_rejected_rows(df).select(lit(name).alias("source_table"), "*")
        for name, df in tables.items()
    )
    quarantine = Dataset(output / "quarantine")
    quarantine.replace(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rejected_dfs)
    )
    return quarantine


def export_sorted(
    reviews_df: DataFrame, output: Location, single_file: bool = False
) -> Publication:
    """Sort deduplicated reviews, assign ids and publish them as CSV to ``review_export``.

    Reading the files in name order yields rows in ``id`` order. Ids are deterministic for a given
    set of reviews. Rows are written by a single task only if ``single_file`` is set.
    """
    numbered_df = with_row_number(reviews_df, "id", EXPORT_ORDER).select(
        "id", *REVIEW_COLUMNS
    )
    if single_file:
        numbered_df = numbered_df.repartition(1).sortWithinPartitions("id")
    export = Publication(output, "review_export")
    export.replace(numbered_df, single_file=single_file)
    return export
