"""Tests for streaming jobs, including recovery from mid-batch failures."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from heliovine.queries.inputs import Inputs
from heliovine.sources.deliveries import stream_deliveries
from heliovine.sources.streams import replay_table, read_table_stream
from heliovine.streaming.deliveries import FileIngestionJob
from heliovine.streaming.feed import (
    VarietyRankingJob,
    ReviewEnrichmentJob,
    ReviewMergeJob,
)
from heliovine.streaming.job import STATE_SETTINGS, StreamJob
from tests.helpers import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    run_duckdb_query,
    make_review,
    collect_rows,
    stopping_before_marker,
)


def crash_before_second_batch_commit(job: StreamJob, stream) -> None:
    """Simulate a worst-case crash: the second batch is written but not yet committed by Spark."""
    original_save = job.save

    def save_and_crash(batch_name, batch_df):
        original_save(batch_name, batch_df)
        if batch_name == "batch-1":
            raise SimulatedCrash

    with patch.object(job, "save", save_and_crash), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(stream)


def test_routes_each_valid_message_to_enriched_or_unlocated(spark, awkward_dir, folder):
    job = ReviewEnrichmentJob(folder, Inputs(spark, awkward_dir).place_stations())
    stream = replay_table(spark, awkward_dir, "review_feed")
    with stopping_before_marker("unlocated/.*batch-1"), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up(stream)
    job.catch_up(stream)
    enriched_ids = collect_rows(job.enriched.read().select("message_id"))
    unlocated_ids = collect_rows(job.unlocated.read().select("message_id"))
    assert enriched_ids and unlocated_ids
    valid_ids = (
        run_duckdb_query("feed_messages", awkward_dir).select("message_id").fetchall()
    )
    assert_same_rows(enriched_ids + unlocated_ids, valid_ids)


def test_ranking_updates_after_each_new_file(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = VarietyRankingJob(folder)
    stream = read_table_stream(spark, str(input_dir), "review_feed", 1)
    for n_reviews, expected in [(20, []), (21, [(None, 21)])]:
        messages = [make_review(price=str(i)) for i in range(n_reviews)]
        pq.write_table(
            make_arrow_table("review_feed", messages),
            input_dir / f"{n_reviews}.parquet",
        )
        job.catch_up(stream)
        assert (
            collect_rows(job.ranking.read().select("variety", "number_tested"))
            == expected
        )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_running_job_deduplicates_within_and_across_batches(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = ReviewMergeJob(folder)
    query = job.start(
        read_table_stream(spark, str(input_dir), "review_feed", 1), every="1 second"
    )
    try:
        for i, messages in enumerate(
            [[make_review()], [make_review(), make_review(price="9")] * 15_000]
        ):
            pq.write_table(
                make_arrow_table("review_feed", messages), tmp_path / "draft"
            )
            (tmp_path / "draft").rename(input_dir / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        collect_rows(job.reviews.read().select("price")), [(None,), (9.0,)]
    )


def test_file_ingestion_quarantines_invalid_rows_and_records_counts(
    spark, folder, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = FileIngestionJob(folder)
    stream = stream_deliveries(spark, str(input_dir))
    (input_dir / "a.csv").write_text("country,points\nAria,87.5\nAria,n/a\nAria\n")
    with stopping_before_marker("ledger"), pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    (input_dir / "b.csv").write_text("country,points\n")
    job.catch_up(stream)
    assert collect_rows(job.valid.read().select("country", "points")) == [("Aria", 87)]
    assert_same_rows(
        collect_rows(job.quarantine.read().drop("file_id")),
        [("a.csv", "no_points", "Aria,n/a"), ("a.csv", "malformed", "Aria")],
    )
    assert_same_rows(
        collect_rows(job.ledger.read().drop("file_id")), [(3, 1, 1, 1), (0, 0, 0, 0)]
    )
