"""Tests for idempotency and crash recovery of dataset writes."""

from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from heliovine.sources.datasets import (
    AppendOnlyTable,
    Dataset,
    KeyedTable,
    NoCommittedWriteError,
)
from heliovine.sources.folders import Location
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    collect_rows,
    stopping_before_marker,
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replace_preserves_other_datasets_and_unmanaged_files(
    spark, folder, file_format
):
    dataset = Dataset(folder / "one", file_format)
    other_dataset = Dataset(folder / "other")
    dataset.replace(spark.range(5))
    other_dataset.replace(spark.range(2))
    unmanaged_file = Path(dataset.folder.path) / "notes.txt"
    unmanaged_file.write_text("keep")
    dataset.replace(spark.range(7, 9))
    assert (ids(dataset.read()), dataset.facts()["n_rows"]) == ([7, 8], 2)
    assert (ids(other_dataset.read()), unmanaged_file.read_text()) == ([0, 1], "keep")


def test_failed_or_uncommitted_write_preserves_previous_version(spark, folder):
    dataset = Dataset(folder)
    with pytest.raises(NoCommittedWriteError):
        dataset.read()
    dataset.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        dataset.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    with stopping_before_marker("version"), pytest.raises(SimulatedCrash):
        dataset.replace(spark.range(9))
    assert ids(dataset.read()) == [0, 1]


def test_replace_can_read_from_same_dataset(spark, folder):
    dataset = Dataset(folder)
    dataset.replace(spark.range(3))
    dataset.replace(dataset.read().filter("id > 0"))
    assert ids(dataset.read()) == [1, 2]


@pytest.mark.parametrize(
    "state, redone", [("same", ["b", "c"]), ("changed", ["a", "b", "c"])]
)
def test_committed_batches_are_reused_only_if_sources_are_unchanged(
    spark, folder, state, redone
):
    computed_batches = []

    def make_batch_builder(name: str, row_id: int):
        return lambda: computed_batches.append(name) or spark.range(row_id, row_id + 1)

    dataset = Dataset(folder, "csv")
    batches = {
        name: make_batch_builder(name, row_id) for row_id, name in enumerate("abc")
    }
    with stopping_before_marker("-b$"), pytest.raises(SimulatedCrash):
        dataset.replace_in_batches(batches, {"table": "same"})
    assert not dataset.exists()
    computed_batches.clear()
    dataset.replace_in_batches(batches, {"table": state})
    assert (computed_batches, ids(dataset.read())) == (redone, [0, 1, 2])


def test_batch_is_appended_exactly_once(spark, folder):
    table = AppendOnlyTable(folder)
    table.append("first", spark.range(2))
    with stopping_before_marker("second"), pytest.raises(SimulatedCrash):
        table.append("second", spark.range(2, 4))
    assert ids(table.read()) == [0, 1]
    for _ in range(2):
        table.append("second", spark.range(2, 4))
    assert (ids(table.read()), table.count()) == ([0, 1, 2, 3], 4)
    assert ids(table.read("second")) == [2, 3]


def test_rejects_path_traversal_in_batch_name(spark, folder):
    with pytest.raises(ValueError, match="label"):
        AppendOnlyTable(folder).append("x/../../elsewhere", spark.range(1))


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upsert_keeps_highest_version_then_latest_batch(spark, folder, compact_after):
    table = KeyedTable(folder, ["key"], ["version"], compact_after)
    batches = [
        ("one", [("a", 5, "kept"), ("b", 1, "old"), (None, 1, "old")]),
        ("two", [("a", 4, "stale"), ("b", 2, "newer")]),
        ("three", [(None, 1, "later")]),
        ("four", [("c", 1, "new")]),
        ("one", [(None, 1, "repeated")]),
    ]
    for name, rows in batches:
        table.upsert(
            name, spark.createDataFrame(rows, "key string, version int, note string")
        )
    expected = [
        ("a", 5, "kept"),
        ("b", 2, "newer"),
        (None, 1, "later"),
        ("c", 1, "new"),
    ]
    assert_same_rows(collect_rows(table.read()), expected)
    assert (
        len({Path(file).parent for file in table.read().inputFiles()}) <= compact_after
    )


def test_writer_relists_batches_only_after_another_writer_commits(spark, folder):
    append_table = AppendOnlyTable(folder / "plain")
    keyed_table = KeyedTable(folder / "keyed", ["id"])
    append_table.append("a", spark.range(1))
    keyed_table.upsert("a", spark.range(1))
    with patch.object(Location, "glob", side_effect=AssertionError):
        for batch in "bab":
            append_table.append(batch, spark.range(1, 2))
            keyed_table.upsert(batch, spark.range(1, 2))
    AppendOnlyTable(append_table.folder).append("c", spark.range(2, 3))
    for batch in "cd":
        append_table.append(batch, spark.range(3, 4))
    assert (ids(append_table.read()), ids(keyed_table.read())) == ([0, 1, 2, 3], [0, 1])
