"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from importlib import import_module
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from heliovine.functions.sphere import EARTH_RADIUS_KM
from heliovine.queries import sql
from heliovine.schemas import MONTH_COLUMNS, TABLE_SCHEMAS, to_ddl
from heliovine.sources.datasets import Write
from heliovine.sources.folders import Location

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow. Ids default to the row index, other omitted fields to null."""
    fields = TABLE_SCHEMAS[table_name]
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in fields.items()}
    )
    rows_with_ids = [{schema.names[0]: index, **row} for index, row in enumerate(rows)]
    return pa.Table.from_pylist(rows_with_ids, schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def table(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame from ``rows`` with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLE_SCHEMAS[table_name])
    )


def make_positions_df(spark, positions, id_column: str):
    """Create a DataFrame from (lat, lon) pairs, using the list index as the id."""
    lat, lon = np.array(positions, float).reshape(-1, 2).T
    return spark.createDataFrame(
        pa.table({id_column: np.arange(len(lat)), "lat": lat, "lon": lon})
    )


def make_review(**fields) -> dict:
    """Build a raw review from valid defaults, overridden by ``fields``."""
    return {"country": "Aria", "description": "Dry.", "points": "88", **fields}


def make_station(lat, lon, radiation=10.0, **fields) -> dict:
    """Build a raw station record with the same radiation in every month."""
    monthly_radiation = dict.fromkeys(MONTH_COLUMNS, radiation)
    source_fields = {"source_file": "a.csv", "country_code": "AA"}
    return {**source_fields, "lat": lat, "lon": lon, **monthly_radiation, **fields}


def make_geocoder_html(lat, lon) -> str:
    """Build a synthetic geocoder page whose first candidate has the given coordinates."""
    start = '{"lat": "20.0", "lon": "0.0"}'
    candidates = f'{{"lon": "{lon}", "lat": "{lat}"}}, {{"lat": "1.0", "lon": "1.0"}}'
    return f"<script>var start = {start};\nvar nominatim_results = [{candidates}];</script>"


def collect_rows(df) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df) -> str:
    """Return the formatted ``explain`` output of a DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def recorded_plans(spark) -> Iterator[list[str]]:
    """Capture the physical plan of every checkpoint and Parquet write within the block."""
    plans, dummy_df = [], spark.range(0)
    original_checkpoint = type(dummy_df).checkpoint
    original_parquet = type(dummy_df.write).parquet

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    with (
        patch.object(type(dummy_df), "checkpoint", checkpoint_spy),
        patch.object(type(dummy_df.write), "parquet", parquet_spy),
    ):
        yield plans


def count_shuffles_with_column(column: str, plans: list[str]) -> int:
    """Count the shuffles in ``plans`` whose input includes ``column``."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "\n".join(plans)))


def read_csv_records(folder: Location) -> Iterator[dict]:
    """Read a CSV directory as an external consumer would: file by file, in name order."""
    for path in sorted(Path(folder.path).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            yield from csv.DictReader(file)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_before_marker(folder_pattern: str) -> Iterator[None]:
    """Crash writes to matching directories after the data files but before the commit marker."""
    original_finish = Write.finish

    def finish_or_crash(write: Write, metadata: dict) -> None:
        if re.search(folder_pattern, write.folder.path):
            raise SimulatedCrash(write.folder.path)
        original_finish(write, metadata)

    with patch.object(Write, "finish", finish_or_crash):
        yield


def run_duckdb_query(query_name: str, data_dir: str):
    """Run one of the library's SQL statements in DuckDB and return the resulting relation."""
    # Import locally: streaming callbacks keep this module alive at exit, when DuckDB
    # would report a global as a leak.
    connection = import_module("duckdb").connect()
    for view in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
    return connection.sql(sql.statement(query_name))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates, within floating-point tolerance."""
    actual = sorted(map(_normalize_row, actual), key=_sort_key)
    expected = sorted(map(_normalize_row, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def pairwise_distances_km(points, sites) -> np.ndarray:
    """Compute the great-circle distance matrix between two lists of (lat, lon), without Spark."""
    lat, lon = np.radians(np.array(points, float)).T[:, :, None]
    site_lat, site_lon = np.radians(np.array(sites, float)).T[:, None, :]
    lon_term = np.cos(lat) * np.cos(site_lat) * np.sin((site_lon - lon) / 2) ** 2
    half_chord = np.sqrt(np.sin((site_lat - lat) / 2) ** 2 + lon_term)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half_chord, 1))


def _normalize_row(row) -> tuple:
    return tuple(
        round(v.timestamp() * 1e6) if isinstance(v, datetime) else v for v in row
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other
