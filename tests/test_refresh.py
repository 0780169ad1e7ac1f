"""Test incremental study refreshes against a full recompute."""

import pytest
from pyspark.sql.functions import length
from heliovine.jobs.study import Study
from heliovine.operators.joins import BROADCAST_LIMIT_SETTING
from heliovine.plans import regions as region_plans
from heliovine.plans import reviews
from heliovine.plans.enrichment import enrich
from heliovine.queries.inputs import Inputs
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    recorded_plans,
    run_duckdb_query,
    collect_rows,
    count_shuffles_with_column,
    table,
)


def test_deduplication_does_not_shuffle_descriptions(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    study = Study(spark, awkward_dir, str(tmp_path))
    with recorded_plans(spark) as plans:
        study.run("merge_reviews")
    assert plans and count_shuffles_with_column("description", plans) == 0

    feed_df = inputs.table("review_feed")
    with recorded_plans(spark) as plans:
        new_reviews_df = reviews.merge_files([feed_df], known=study.read("reviews"))
    assert (
        count_shuffles_with_column(
            "description", [*plans, get_physical_plan(new_reviews_df)]
        )
        == 0
    )
    expected_df = reviews.merge([feed_df]).subtract(inputs.reviews())
    assert_same_rows(collect_rows(new_reviews_df), collect_rows(expected_df))


def test_merge_files_deduplicates_reviews(either_way, sample_dir):
    merged_df = reviews.merge_files(Inputs(either_way, sample_dir).raw_reviews())
    assert_same_rows(
        collect_rows(merged_df),
        run_duckdb_query("merge_reviews", sample_dir).fetchall(),
    )


def test_table_dirs_overrides_input_location(spark, awkward_dir, empty_dir, tmp_path):
    study = Study(spark, empty_dir, str(tmp_path), table_dirs={"stations": awkward_dir})
    expected = run_duckdb_query("station_scan", awkward_dir).fetchall()
    assert study.run("station_scan").read("stations").count() == len(expected) > 0
    assert not Study(spark, empty_dir, str(tmp_path)).is_done("station_scan")


def test_regions_too_wide_to_broadcast_use_collision_safe_hash_key(
    spark, sample_dir, monkeypatch
):
    session = spark.newSession()
    study = Inputs(session, sample_dir).study().run("enrich_reviews")
    input_dfs = list(
        map(
            study.read, ("reviews", "regions", "region_coordinates", "region_radiation")
        )
    )
    expected = collect_rows(study.read("enriched_reviews").drop("id"))
    session.conf.set(
        BROADCAST_LIMIT_SETTING, 40 * study.read("region_radiation").count()
    )

    enriched_df = enrich(*input_dfs)
    assert (
        count_shuffles_with_column("description", [get_physical_plan(enriched_df)]) == 0
    )
    assert_same_rows(collect_rows(enriched_df.drop("id")), expected)

    colliding_hash = {"region_hash": length("country")}
    monkeypatch.setattr(
        region_plans, "with_hash", lambda df: df.withColumns(colliding_hash)
    )
    assert_same_rows(collect_rows(enrich(*input_dfs).drop("id")), expected)
