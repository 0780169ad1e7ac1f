"""Tests for CSV I/O, input table readers and the shared scratch directory."""

import random
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from heliovine.schemas import PUBLISHED_STATION_HEADERS, REVIEW_COLUMNS, TABLE_SCHEMAS
from heliovine.sources.csv_files import read_csv, write_csv
from heliovine.sources.scratch import (
    get_app_folder,
    new_scratch_path,
    get_shared_folder,
)
from heliovine.sources.streams import replay_table
from heliovine.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_rows


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Fuzz with synthetic strings built from characters and tokens that can break CSV parsing.
    rng = random.Random(1)
    tokens = [*" \"\\,\n\r\t#\0'aé🍷\x85\u2028\ufeff", "\r\n", '""', "null", "NaN"]

    def random_text() -> str | None:
        return "".join(rng.choices(tokens, k=rng.randint(0, 5))) or None

    rows = [
        (random_text(), n, rng.random() * 10.0 ** (n % 30), random_text())
        for n in range(5000)
    ]
    df = spark.createDataFrame(rows, "first string, n int, x double, last string")
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path / "out"), df.schema)), rows
    )


def test_read_csv_infers_types_only_when_enabled(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"name,points,price\r\nx,88,9.5\r\n")
    assert collect_rows(read_csv(spark, str(tmp_path))) == [("x", "88", "9.5")]
    assert collect_rows(read_csv(spark, str(tmp_path), infer_types=True)) == [
        ("x", 88, 9.5)
    ]


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_review_csv_maps_columns_by_name_and_uses_unnamed_column_as_row_number(
    spark, tmp_path
):
    header = ["", *reversed(REVIEW_COLUMNS), "extra"]
    (tmp_path / "reviews_base.csv").write_text(
        f"{','.join(header)}\n7{','.join(header)}\n"
    )
    assert collect_rows(read_table(spark, str(tmp_path), "reviews_base")) == [
        (7, *REVIEW_COLUMNS)
    ]


def test_assigns_line_ids_to_published_station_files(spark, tmp_path):
    header = '"Country (code)",Name,North,East' + ",Month" * 12
    monthly_values = ",1.5" * 12
    (tmp_path / "stations.csv").mkdir()
    second_csv = f"{header}\nBB,Z,1,2{monthly_values}\nBB,A,3,?{monthly_values}"
    (tmp_path / "stations.csv" / "b.csv").write_text(second_csv)
    (tmp_path / "stations.csv" / "a.csv").write_text(
        f'{header}\nAA,"X, Y",5,6{monthly_values}\n'
    )
    stations_df = read_table(spark, str(tmp_path), "stations")
    assert collect_rows(
        stations_df.select("line_id", "source_file", "place", "lon", "m12")
    ) == [
        (1, "a.csv", "X, Y", 6.0, 1.5),
        (2, "b.csv", "Z", 2.0, 1.5),
        (3, "b.csv", "A", None, 1.5),
    ]


def test_missing_table_error_lists_expected_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stations.parquet nor stations.csv"):
        read_table(spark, str(tmp_path), "stations")


def test_replay_emits_each_row_once_across_micro_batches(spark, awkward_dir, tmp_path):
    batches = []
    stream = replay_table(spark, awkward_dir, "geocoder_pages").select("page_id")
    writer = stream.writeStream.foreachBatch(
        lambda df, _: batches.append(collect_rows(df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert len(batches) == 3
    pages_df = read_table(spark, awkward_dir, "geocoder_pages").select("page_id")
    assert_same_rows(
        [row for batch in batches for row in batch], collect_rows(pages_df)
    )


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))
    assert Path(get_shared_folder(make_fake_session("local[2]", {}))).is_dir()


def test_scratch_paths_are_unique_and_under_app_folder(spark):
    paths = {new_scratch_path(spark).path for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(get_app_folder(spark).path) for path in paths)


def test_checkpoints_and_scratch_tables_are_deleted_on_app_exit(tmp_path):
    script = f"""
from heliovine.session import build_session
from heliovine.sources.scratch import checkpoint, store
spark = build_session({{"spark.master": "local[1]", "spark.checkpoint.dir": "{tmp_path}"}})
kept = checkpoint(spark.range(3))
paths = [*store(kept).inputFiles(), spark.sparkContext.getCheckpointDir()]
assert len(paths) > 1 and all("{tmp_path}/" in path for path in paths)
"""
    (tmp_path / "precious.txt").write_text("keep")
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, capture_output=True
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "precious.txt"
    ]


def test_generates_row_numbers_when_missing(spark, tmp_path):
    (tmp_path / "reviews_base.csv").write_text(f"{','.join(REVIEW_COLUMNS)}\n" * 4)
    reviews_df = read_table(spark, str(tmp_path), "reviews_base")
    assert collect_rows(reviews_df.select("row_no")) == [(0,), (1,), (2,)]


def test_maps_published_station_columns_by_each_file_header(spark, tmp_path):
    fields = list(zip(PUBLISHED_STATION_HEADERS, ["AA", "X", *map(str, range(14))]))
    (tmp_path / "stations.csv").mkdir()
    for name, file_fields in {"a.csv": fields, "b.csv": fields[::-1]}.items():
        (tmp_path / "stations.csv" / name).write_text(
            "\n".join(map(",".join, zip(*file_fields)))
        )
    stations_df = read_table(spark, str(tmp_path), "stations").drop(
        "line_id", "source_file"
    )
    assert collect_rows(stations_df) == [("AA", "X", *range(14))] * 2


@pytest.mark.parametrize("n_numbered", [1, 50])
def test_rejects_mix_of_numbered_and_published_station_files(
    spark, tmp_path, n_numbered
):
    record = "AA,X" + ",1.5" * 14
    folder = tmp_path / "stations.csv"
    folder.mkdir()
    (folder / "a.csv").write_text(
        ",".join(TABLE_SCHEMAS["stations"]) + f"\n1,a.csv,{record}" * n_numbered
    )
    (folder / "b.csv").write_text(f"{','.join(PUBLISHED_STATION_HEADERS)}\n{record}")
    with pytest.raises((PySparkException, Py4JJavaError), match="[ab].csv"):
        read_table(spark, str(tmp_path), "stations").collect()
