"""Tests for the command-line interface."""

import pytest

from heliovine.cli import main
from heliovine.queries.catalog import QUERIES
from heliovine.sources.csv_files import read_csv
from tests.helpers import assert_same_rows, run_duckdb_query, collect_rows


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_saves_full_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "coverage_gaps",
            "--input",
            awkward_dir,
            "--save",
            output_path,
            "--format",
            "csv",
        ]
    )
    saved_rows = collect_rows(read_csv(spark, output_path, infer_types=True))
    assert_same_rows(
        saved_rows, run_duckdb_query("coverage_gaps", awkward_dir).fetchall()
    )


@pytest.mark.usefixtures("spark")
def test_single_stage_can_be_run_and_queried(awkward_dir, tmp_path, capsys):
    path_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    with pytest.raises(SystemExit):
        main(["study", *path_args, "--stage", "ranked_reports"])
    assert "run merge_reviews before ranked_reports" in capsys.readouterr().err
    main(["study", *path_args, "--stage", "station_scan"])
    main(
        [
            "sql",
            *path_args,
            "SELECT max(lat) AS northernmost FROM stations WHERE usable",
        ]
    )
    assert "|90.0 " in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_sql_registers_user_file_as_view_with_inferred_schema(tmp_path, capsys):
    (tmp_path / "cellar.csv").write_text("wine,bottles\nred,9\nwhite,10\n")
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path)]
    view = f"cellar={tmp_path}/cellar.csv"
    main(["sql", *path_args, "--view", view, "SELECT max(bottles) FROM cellar"])
    assert "|10 " in capsys.readouterr().out
