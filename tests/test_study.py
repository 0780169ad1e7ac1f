"""Tests for the study pipeline's persisted outputs and restart behavior."""

import os
import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from heliovine.jobs import stages
from heliovine.jobs.stages import STAGES, TuningOptions
from heliovine.jobs.study import StaleInputError, Study
from heliovine.queries.inputs import Inputs
from heliovine.schemas import REGION_LEVELS, REVIEW_TABLES
from heliovine.sources.folders import Location
from tests.helpers import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    read_csv_records,
    make_review,
    collect_rows,
    stopping_before_marker,
)


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory) -> Study:
    return Study(spark, awkward_dir, str(tmp_path_factory.mktemp("study")), "csv").run()


def read_stored_records(study: Study, name: str):
    return read_csv_records(study.space.dataset(name).current().folder)


def markers(study: Study) -> set[Path]:
    return set(Path(study.space.output_dir).rglob("_FINISHED.json"))


def test_rerun_skips_completed_stages(finished):
    markers_before = markers(finished)
    assert markers(finished.run()) == markers_before


def test_region_ids_are_consistent_across_datasets(finished):
    regions = set(collect_rows(finished.read("regions")))
    for name in ("region_coordinates", "region_radiation", "enriched_reviews"):
        assert (
            set(collect_rows(finished.read(name).select("id_region", *REGION_LEVELS)))
            <= regions
        )


def test_enriched_review_ids_are_sorted_and_assigned_before_filtering(finished):
    ids = [int(row["id"]) for row in read_stored_records(finished, "enriched_reviews")]
    assert ids == sorted(set(ids))
    assert 1 <= ids[0] and len(ids) < ids[-1] <= finished.read("reviews").count()


def test_stored_datasets_are_queryable_as_sql_views(finished):
    query = "SELECT count(*) FROM enriched_reviews JOIN regions USING (id_region)"
    assert collect_rows(finished.sql(query)) == [
        (finished.read("enriched_reviews").count(),)
    ]


def test_resumes_after_two_crashes_without_repeating_committed_writes(
    spark, finished, tmp_path
):
    options = TuningOptions(regions_per_batch=finished.row_counts()["regions"] // 3 + 1)
    study = Study(spark, finished.space.input_dir, str(tmp_path), "csv", options)
    for crash_pattern in ("region_coordinates/.*/000002", "reports/variety_profile"):
        with stopping_before_marker(crash_pattern), pytest.raises(SimulatedCrash):
            study.run()
        assert study.is_done("merge_reviews") and not study.is_done("radiation_reports")
    assert study.run().row_counts() == finished.row_counts()

    committed_writes = [
        marker.relative_to(tmp_path).parts[0] for marker in markers(study)
    ]
    assert (
        committed_writes.count("reviews")
        == committed_writes.count("enriched_reviews")
        == 1
    )
    assert committed_writes.count("region_coordinates") == 3 + 1
    coordinates = (
        collect_rows(run.read("region_coordinates")) for run in (study, finished)
    )
    assert_same_rows(*coordinates)


def test_changed_input_invalidates_only_downstream_stages(spark, awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "in")
    study = Study(spark, str(data_dir), str(tmp_path / "out")).run("geocode_regions")
    pq.write_table(
        make_arrow_table("reviews_base", [make_review()]),
        data_dir / "reviews_base.parquet",
    )
    assert [name for name in STAGES if study.is_done(name)] == ["found_places"]
    with pytest.raises(
        StaleInputError, match="run region_dimension before geocode_regions"
    ):
        study.run_stage("geocode_regions")
    assert not study.run_stage("region_dimension").is_done("geocode_regions")
    assert study.run_stage("geocode_regions").is_done("geocode_regions")


def test_stage_logs_input_and_output_row_counts(finished, caplog):
    counts = finished.row_counts()
    with caplog.at_level("INFO", "heliovine"):
        finished.run_stage("enrich_reviews")
    assert (
        f" reviews: {counts['reviews']} of {counts['raw_rows']} before cleaning"
        in caplog.text
    )
    for name in ("regions", "enriched_reviews"):
        assert f" {name}: {counts[name]}" in caplog.text


def test_rejects_unknown_stage(finished):
    with pytest.raises(ValueError, match="the stages are merge_reviews"):
        finished.run("bottling")


@pytest.mark.parametrize("edited", "abc")
def test_same_size_edit_to_any_file_changes_fingerprint(spark, tmp_path, edited):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text("points\n87\n")
        os.utime(tmp_path / f"{name}.csv", (1, 1))
    location = Location(spark, str(tmp_path))
    original_fingerprint = location.stamp()
    (tmp_path / f"{edited}.csv").read_text()
    assert location.stamp() == original_fingerprint
    (tmp_path / f"{edited}.csv").write_text("points\n99\n")
    assert location.stamp() != original_fingerprint


def test_raw_files_are_parsed_once_for_reviews_and_regions(spark, finished):
    study = Inputs(spark, finished.space.input_dir).as_csv(REVIEW_TABLES).study()
    with patch.object(stages, "read_table", wraps=stages.read_table) as read_table_spy:
        study.run("merge_reviews", "region_dimension")
    assert (
        tuple(call.args[2] for call in read_table_spy.call_args_list) == REVIEW_TABLES
    )
    assert_same_rows(
        collect_rows(study.read("regions")), collect_rows(finished.read("regions"))
    )


def test_republishing_replaces_previous_output(finished, tmp_path):
    finished.publish(str(tmp_path))
    for name, publication in finished.publish(str(tmp_path), single_files=True).items():
        assert [path.name for path in (tmp_path / name).rglob("*.csv")] == [
            f"{name}.csv"
        ]
        assert_same_rows(
            collect_rows(publication.read()), collect_rows(finished.read(name))
        )


def test_stored_reviews_are_under_a_quarter_of_published_size(
    spark, sample_dir, tmp_path
):
    def get_size_bytes(folder: Location) -> int:
        return sum(path.stat().st_size for path in Path(folder.path).glob("part-*"))

    study = Study(spark, sample_dir, str(tmp_path / "study"))
    published = study.publish(str(tmp_path / "public"))["reviews"]
    stored = study.space.dataset("reviews").current()
    assert 0 < get_size_bytes(stored.folder) < 0.25 * get_size_bytes(published.folder)
