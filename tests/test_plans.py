"""Tests for the physical plan properties that determine whether a query scales."""

import re
from unittest.mock import patch

import pytest

from heliovine.plans.enrichment import enrich
from heliovine.queries.catalog import QUERIES
from heliovine.queries.inputs import Inputs
from heliovine.streaming.feed import ReviewMergeJob
from tests.helpers import get_physical_plan


def collect_query_plans(spark, name: str, data_dir: str) -> str:
    """Return the physical plans of a query's intermediate checkpoints and its final result."""
    plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with patch.object(dataframe_cls, "checkpoint", checkpoint_spy):
        plans.append(get_physical_plan(QUERIES[name](spark, data_dir)))
    return "\n".join(plans)


@pytest.mark.parametrize(
    "name",
    [
        "most_tested_varieties",
        "radiation_by_points",
        "growing_areas",
        "suggest_place_matches",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, awkward_dir, name
):
    forbidden = "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython"
    assert not re.search(forbidden, collect_query_plans(spark, name, awkward_dir))


@pytest.mark.parametrize("name", ["best_varieties", "variety_profile", "taster_bias"])
def test_reports_do_not_shuffle_descriptions(spark, awkward_dir, name):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", collect_query_plans(spark, name, awkward_dir)
    )
    assert shuffle_inputs and not any(
        "description" in columns for columns in shuffle_inputs
    )


def test_scans_prune_columns_and_push_down_null_filters(spark, awkward_dir):
    plan = collect_query_plans(spark, "count_distinct", awkward_dir)
    assert (
        plan.count("ReadSchema: struct<country:string,points:string,variety:string>")
        == 2
    )
    assert len(re.findall(r"PushedFilters: .*IsNotNull\(country\)", plan)) == 2


def test_reviews_are_partially_deduplicated_before_shuffle(spark, awkward_dir):
    assert "row_number(), 1, Partial" in collect_query_plans(
        spark, "review_vintages", awkward_dir
    )


def test_no_broadcast_above_size_limit(spread_out, awkward_dir):
    assert "Broadcast" not in collect_query_plans(
        spread_out, "radiation_by_country", awkward_dir
    )


def test_schema_inference_scans_csv_text_once(spark, awkward_dir):
    plan = collect_query_plans(spark, "infer_file_schemas", awkward_dir)
    assert len(re.findall("ReadSchema: .*csv_text", plan)) == 1


def test_descriptions_are_shuffled_only_for_conflicting_reviews(spark, awkward_dir):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)",
        collect_query_plans(spark, "conflicting_reviews", awkward_dir),
    )
    assert [
        "n_versions" in columns
        for columns in shuffle_inputs
        if "description" in columns
    ] == [True]


def test_report_shuffles_reviews_once_even_without_broadcast(spread_out, awkward_dir):
    plans = collect_query_plans(spread_out, "radiation_by_points", awkward_dir)
    assert len(re.findall(r"\) Exchange\nInput .*text_digest", plans)) == 1


def test_enrichment_scans_stored_reviews_directly_without_shuffle(spark, awkward_dir):
    study = Inputs(spark, awkward_dir).study().run("merge_reviews", "nearest_station")
    input_dfs = map(
        study.read, ("reviews", "regions", "region_coordinates", "region_radiation")
    )
    plan = get_physical_plan(enrich(*input_dfs))
    assert re.search("ReadSchema: .*description", plan) and ") Exchange" not in plan


def test_streaming_job_does_not_send_descriptions_to_python_workers(
    spark, awkward_dir, folder
):
    plan = get_physical_plan(
        ReviewMergeJob(folder).transform(
            Inputs(spark, awkward_dir).table("review_feed")
        )
    )
    (arguments,) = re.findall(
        r"\) \w*(?:Python|Arrow|Pandas)\w*\nInput .*\nArguments: (.*)", plan
    )
    assert "text_digest" in arguments and "description" not in arguments
