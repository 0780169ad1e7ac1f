"""Tests for CSV file ingestion, using Python's csv module as the reference."""

import csv
import io
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from heliovine.jobs.files import load_station_files, ingest_csv_files
from heliovine.plans import deliveries
from heliovine.queries import files as queries
from heliovine.queries.files import csv_scan, infer_file_schemas
from heliovine.queries.streams import stream_review_files
from heliovine.schemas import EXTENDED_COLUMNS, PUBLISHED_STATION_HEADERS
from heliovine.sources.datasets import Dataset
from heliovine.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_rows, table

NUMBER_PATTERN = re.compile(r" *([+-]?[0-9]+)(\.[0-9]+)? *")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def parse_files(data_dir: str, table_name: str = "review_files"):
    """Yield each file's ID, header, well-formed records and malformed record count."""
    for file in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist():
        text = file["csv_text"].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        header, *records = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        valid_records = [record for record in records if len(record) == len(header)]
        yield file["file_id"], header, valid_records, len(records) - len(valid_records)


def test_fields_are_mapped_by_per_file_header(spark, data_dir):
    expected = [
        (
            file_id,
            *[dict(zip(header, record)).get(name) or None for name in EXTENDED_COLUMNS],
        )
        for file_id, header, records, _ in parse_files(data_dir)
        for record in records
    ]
    assert_same_rows(collect_rows(csv_scan(spark, data_dir)), expected)


def test_schema_inference_uses_all_values(spark, data_dir):
    def infer_type_and_count(values: list[str]) -> tuple[str, int]:
        if not values or not all(map(NUMBER_PATTERN.fullmatch, values)):
            return "string", len(values)
        return "double" if "." in "".join(values) else "integer", len(values)

    expected = [
        (
            file_id,
            index + 1,
            name or None,
            *infer_type_and_count([r[index] for r in records if r[index]]),
        )
        for file_id, header, records, _ in parse_files(data_dir)
        for index, name in enumerate(header)
    ]
    assert_same_rows(collect_rows(infer_file_schemas(spark, data_dir)), expected)


def test_per_file_ingestion_counts_cover_all_records(spark, data_dir):
    def is_valid(fields: dict) -> bool:
        points_match = NUMBER_PATTERN.fullmatch(fields.get("points", ""))
        return (
            0 < len(fields["country"]) < 30
            and bool(points_match)
            and 0 < int(points_match[1]) < 2**31
        )

    expected = []
    for file_id, header, records, n_malformed in parse_files(data_dir):
        n_parsed = len(records)
        n_valid = sum(is_valid(dict(zip(header, r))) for r in records)
        expected.append(
            (file_id, n_parsed + n_malformed, n_malformed, n_parsed - n_valid, n_valid)
        )
    assert_same_rows(collect_rows(stream_review_files(spark, data_dir)), expected)


def test_ingests_directory_and_quarantines_malformed_records_with_file_name(
    folder, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(
        b'\xef\xbb\xbfpoints,country\r\n88,"A\r\nB"\r\n1,2,3'
    )
    (tmp_path / "in" / "b.csv").write_bytes(b"country,points\nC,90\n")
    (tmp_path / "in" / "notes.txt").write_bytes(b"country\nnot a delivery\n")
    for _ in range(2):
        raw_df = ingest_csv_files(str(tmp_path / "in"), folder).read()
        assert_same_rows(
            collect_rows(raw_df.select("country", "points")),
            [("A\r\nB", "88"), ("C", "90")],
        )
        malformed_df = Dataset(folder / "malformed_records").read()
        assert collect_rows(malformed_df.select("file_name", "record")) == [
            ("a.csv", "1,2,3")
        ]


def test_large_fields_are_not_truncated_and_corrupt_files_are_isolated(spark, folder):
    description = 'a ""quoted"", \n note ' * 100_000
    # The second and third files are intentionally malformed.
    texts = [
        f'country,description\nA,"{description}"',
        'country,points\n"B,1\nC"x",2"',
        "a,a\n1,2",
    ]
    files_df = table(spark, "review_files", [{"csv_text": text} for text in texts])
    first_file_df = ingest_csv_files(files_df, folder).read().filter("file_id = 0")
    assert collect_rows(first_file_df.select("country", "description")) == [
        ("A", description.replace('""', '"'))
    ]


def test_large_file_records_are_distributed_across_partitions(spread_out):
    text = "country,description\n" + "".join(f"{n},{'x' * 999}\n" for n in range(5000))
    parsed_df = deliveries.parse_review_records(
        table(spread_out, "review_files", [{"csv_text": text}]), spread=True
    )
    countries, partition_ids = zip(
        *collect_rows(parsed_df.selectExpr("int(country)", "spark_partition_id()"))
    )
    assert sorted(countries) == list(range(5000))
    assert max(Counter(partition_ids).values()) < 1000


def test_station_records_are_mapped_by_header_and_numbered_in_file_name_order(
    spark, sample_dir
):
    station_files = pq.read_table(f"{sample_dir}/station_files.parquet").to_pydict()
    file_names = dict(zip(station_files["file_id"], station_files["file_name"]))
    expected = []
    files = sorted(
        parse_files(sample_dir, "station_files"), key=lambda f: (file_names[f[0]], f[0])
    )
    for file_id, header, records, _ in files:
        for record in records:
            raw_values = [
                dict(zip(header, record)).get(name) or None
                for name in PUBLISHED_STATION_HEADERS
            ]
            numeric_values = [
                float(value) if NUMBER_PATTERN.fullmatch(value or "") else None
                for value in raw_values[2:]
            ]
            expected.append(
                (
                    len(expected) + 1,
                    file_names[file_id],
                    *raw_values[:2],
                    *numeric_values,
                )
            )
    assert_same_rows(
        collect_rows(queries.load_station_files(spark, sample_dir)), expected
    )


def test_loaded_station_files_are_readable_as_input_table(spark, folder, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("Lattitude,Place\n4.5,Mast\n1,2,3\n")
    for _ in range(2):
        load_station_files(str(tmp_path / "in"), folder)
    stations_df = read_table(spark, folder.path, "stations")
    assert collect_rows(stations_df.select("line_id", "place", "lat", "lon")) == [
        (1, "Mast", 4.5, None)
    ]
    malformed_df = Dataset(folder / "malformed_station_records").read()
    assert collect_rows(malformed_df.select("file_name", "record")) == [
        ("a.csv", "1,2,3")
    ]
