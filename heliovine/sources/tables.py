"""Read and export the input tables in a data folder.

A table called ``name`` resolves to the file or folder ``name.parquet``, falling back to
``name.csv``. Both formats are read with the schema declared in :mod:`heliovine.schemas`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heliovine.operators.columns import with_columns
from heliovine.plans import station_files
from heliovine.schemas import REVIEW_TABLES, STATION_FIELDS, TABLE_SCHEMAS, to_ddl
from heliovine.sources.csv_files import UNNAMED_FIRST_COLUMN, read_csv, write_csv
from heliovine.sources.csv_lines import read_lines, require_well_formed
from heliovine.sources.deliveries import read_deliveries
from heliovine.sources.folders import Location


def find_table(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of a table, preferring Parquet over CSV."""
    for suffix in ("parquet", "csv"):
        location = Location(spark, data_dir) / f"{name}.{suffix}"
        if location.exists():
            return location
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_table(
    spark: SparkSession, data_dir: str, name: str, record_per_line: bool = False
) -> DataFrame:
    """Read one input table.

    Set ``record_per_line`` if the review CSV files have no multiline fields. Each file can then be
    split across tasks instead of being read by one, and a multiline record fails the job.
    """
    path = find_table(spark, data_dir, name).path
    if path.endswith(".parquet"):
        return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)
    if name == "stations":
        return read_station_files(spark, path)
    if record_per_line and name in REVIEW_TABLES:
        return require_well_formed(read_lines(spark, path)).select(*TABLE_SCHEMAS[name])
    return _select_declared_columns(read_csv(spark, path), TABLE_SCHEMAS[name])


def read_station_files(spark: SparkSession, path: str) -> DataFrame:
    """Read per-country station files. Either all of them have line numbers or none do.

    Files written by this library start with ``line_id`` and ``source_file``, which are preserved.
    Other files are each parsed by their own header and assigned line numbers here. A sixteen-column
    header without the published names is mapped by position: country code, place, latitude,
    longitude and twelve months. Any other header, or a malformed record, fails the job with an
    error that names the file.
    """
    header = spark.read.text(path, recursiveFileLookup=True).first()
    if header is None or header.value.startswith("line_id,"):
        return read_csv(
            spark, path, to_ddl(TABLE_SCHEMAS["stations"]), check_header=True
        )
    positions_expr = f"""CASE
        WHEN header IS NULL OR array_contains(header, 'Lattitude')
            THEN {station_files.PUBLISHED_FIELD_POSITIONS}
        WHEN size(header) = {len(STATION_FIELDS)} THEN sequence(0, size(header) - 1)
        ELSE raise_error('the header of ' || file_name || ' does not fit the other station files')
    END"""
    parsed_df = station_files.parse_station_records(
        read_deliveries(spark, path), positions_expr
    )
    malformed_check = (
        "if(malformed, raise_error('malformed record in ' || file_name), malformed)"
    )
    return station_files.assign_line_numbers(
        with_columns(parsed_df, malformed=malformed_check)
    )


def export_as_csv(
    spark: SparkSession, data_dir: str, name: str, target_dir: str
) -> None:
    """Export a table to another data folder as CSV, partitioning stations by source file."""
    df = read_table(spark, data_dir, name)
    target_path = (Location(spark, target_dir) / f"{name}.csv").path
    if name == "stations":
        write_csv(
            df.withColumn("file", col("source_file")), target_path, split_by="file"
        )
    else:
        write_csv(df, target_path)


def _select_declared_columns(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Select and cast the declared columns. Only ``row_no`` may be unnamed or missing.

    If it is missing, rows are numbered from 0 in read order, with gaps between partitions.
    """
    if "row_no" in fields and "row_no" not in df.columns:
        has_index_column = UNNAMED_FIRST_COLUMN in df.columns
        row_no_expr = (
            UNNAMED_FIRST_COLUMN
            if has_index_column
            else "monotonically_increasing_id()"
        )
        df = with_columns(df, row_no=row_no_expr)
    return df.select(
        *[col(name).try_cast(dtype).alias(name) for name, dtype in fields.items()]
    )
