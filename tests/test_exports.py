"""Tests for the sorted export and the quarantine of rejected records."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from heliovine.jobs.files import export_sorted, quarantine_rejected
from heliovine.queries.inputs import Inputs
from heliovine.queries.steps import surrogate_id
from heliovine.sources.csv_files import read_csv
from heliovine.sources.publications import Publication
from tests.helpers import (
    assert_same_rows,
    read_csv_records,
    run_duckdb_query,
    make_review,
    collect_rows,
    table,
)


@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_globally_sorted_by_id_across_files(
    spread_out, awkward_dir, folder, single_file
):
    export = export_sorted(
        Inputs(spread_out, awkward_dir).reviews(), folder, single_file
    )
    expected = run_duckdb_query("sorted_review_export", awkward_dir).fetchall()
    assert_same_rows(collect_rows(export.read()), expected)
    assert [int(row["id"]) for row in read_csv_records(export.folder)] == sorted(
        r[0] for r in expected
    )
    n_files = len(list(Path(export.folder.path).glob("*.csv")))
    assert (n_files == 1) == single_file


def test_surrogate_ids_are_consecutive_from_one(spread_out, awkward_dir):
    ids = [row.id for row in surrogate_id(spread_out, awkward_dir).collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_quarantine_preserves_raw_columns(spark, folder):
    base_df = table(
        spark,
        "reviews_base",
        [make_review(price="n/a"), make_review(country="", points="x")],
    )
    extended_df = table(
        spark, "reviews_extended", [make_review(points="0.9", title="Kept")]
    )
    quarantine_df = quarantine_rejected(
        {"older": base_df, "newer": extended_df}, folder
    ).read()
    assert set(quarantine_df.columns) == {
        "source_table",
        "reason",
        *extended_df.columns,
    }
    assert_same_rows(
        collect_rows(
            quarantine_df.select("source_table", "reason", "country", "points", "title")
        ),
        [
            ("older", "no_country", "", "x", None),
            ("newer", "points_not_positive", "Aria", "0.9", "Kept"),
        ],
    )


def test_reexport_supersedes_previous_export_without_duplicates(
    spark, awkward_dir, folder
):
    reviews_df = Inputs(spark, awkward_dir).reviews()
    export_sorted(reviews_df.filter("points > 90"), folder)
    export = export_sorted(reviews_df, folder)
    assert read_csv(spark, export.folder.path).count() == reviews_df.count()
    (previous_export,) = export.superseded()
    assert (
        read_csv(spark, previous_export.path).count()
        == reviews_df.filter("points > 90").count()
    )


def test_publication_keeps_previous_version_on_failure_and_rejects_unmanaged_directory(
    spark, folder
):
    publication = Publication(folder, "numbers")
    publication.replace(spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        publication.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert collect_rows(publication.read()) == [(0,)]
    Path(folder.path, "mine").mkdir()
    with pytest.raises(FileExistsError):
        Publication(folder, "mine").replace(spark.range(1))
