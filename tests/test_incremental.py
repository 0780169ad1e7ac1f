"""Tests for incremental tables: idempotent batch replay and recovery from partial writes."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from heliovine.jobs.incremental import (
    RegionRadiation,
    RegionTable,
    ReviewTable,
    StationYears,
    VarietyStats,
)
from heliovine.plans.stations import build_stations
from heliovine.schemas import REGION_LEVELS
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    make_review,
    collect_rows,
    make_station,
    stopping_before_marker,
    table,
)


def make_raw_reviews(spark, *rows: dict) -> list:
    return [table(spark, "reviews_base", list(rows))]


def test_inserts_only_new_reviews_regardless_of_batch_name(either_way, folder):
    review_table = ReviewTable(folder)
    review_table.apply(
        "first", make_raw_reviews(either_way, make_review(price="25"), make_review())
    )
    later_batch = make_raw_reviews(
        either_way,
        make_review(price="25.0"),
        make_review(price="n/a"),
        *[make_review(price="26")] * 2,
    )
    assert collect_rows(review_table.apply("later", later_batch).select("price")) == [
        (26.0,)
    ]
    assert review_table.apply("renamed", later_batch).isEmpty()
    expected = [(25.0, "first"), (None, "first"), (26.0, "later")]
    assert_same_rows(
        collect_rows(review_table.read().select("price", "batch")), expected
    )


def test_region_ids_are_stable_and_unique(spark, folder):
    region_table = RegionTable(folder)
    region_table.apply(
        "first", make_raw_reviews(spark, make_review(province="M"), make_review())
    )
    later_batch = make_raw_reviews(
        spark,
        make_review(province="A"),
        make_review(province=""),
        make_review(province="X", points="0"),
    )
    with stopping_before_marker("later"), pytest.raises(SimulatedCrash):
        region_table.apply("later", later_batch)
    for batch_name in ("later", "later", "renamed"):
        region_table.apply(batch_name, later_batch)
    actual = collect_rows(region_table.read().select("id_region", "province"))
    assert_same_rows(actual, [(1, None), (2, "M"), (3, "A")])


def test_reviews_are_counted_exactly_once_after_crash_before_stats_commit(
    spark, folder
):
    stats = VarietyStats(folder)
    stats.apply(
        "first",
        make_raw_reviews(
            spark, make_review(points="80"), make_review(variety="Untouched")
        ),
    )
    later_batch = make_raw_reviews(
        spark, make_review(points="80"), make_review(points="90", price="10")
    )
    with stopping_before_marker("statistics/.*later"), pytest.raises(SimulatedCrash):
        stats.apply("later", later_batch)
    for batch_name in ("later", "later", "renamed"):
        stats.apply(batch_name, later_batch)
    actual_df = stats.read().select(
        "variety", "number_tested", "points_stddev", "price_mean"
    )
    expected = [
        (None, 2, Decimal("7.07"), Decimal("10.00")),
        ("Untouched", 1, None, None),
    ]
    assert_same_rows(collect_rows(actual_df), expected)
    assert spark.read.parquet(f"{folder.path}/statistics/000003-later").count() == 1


@pytest.mark.parametrize("arrival", [(0, 1, 2), (2, 1, 0)])
def test_upsert_keeps_latest_report_in_any_arrival_order_even_with_missing_values(
    spark, folder, arrival
):
    def make_report(day: int, radiation: float) -> dict:
        reported_at = datetime(2018, 1, day, tzinfo=UTC)
        return make_station(
            0, 0, radiation, place="Mast", obs_year=2010, reported_at=reported_at
        )

    reports_df = table(
        spark,
        "station_years",
        [make_report(5, 1.0), make_report(5, -999.0), make_report(4, 3.0)],
    )
    station_years = StationYears(folder)
    for report_id in arrival:
        station_years.apply(
            f"report-{report_id}", reports_df.filter(f"report_id = {report_id}")
        )
    assert collect_rows(station_years.read().select("report_id", "radiation_avg")) == [
        (1, None)
    ]


def test_region_is_reassigned_only_to_nearer_station_or_lower_id_on_tie(spark, folder):
    longitudes = {"tie": 0.0, "nearer": 50.0, "stays": 100.0}
    schema = ", ".join(
        [*(f"{level} string" for level in REGION_LEVELS), "lat double", "lon double"]
    )
    region_rows = [
        (name, None, None, None, 0.0, lon) for name, lon in longitudes.items()
    ]
    regions_df = spark.createDataFrame(region_rows, schema)
    station_rows = [
        make_station(0.0, lon) for lon in (-1.0, 1.0, 53.0, 101.0, 51.0, 99.0)
    ]
    stations_df = build_stations(table(spark, "stations", station_rows))
    first_batch, second_batch = (
        stations_df.filter(f"{negation} station_id IN (1, 2, 3)")
        for negation in ("", "NOT")
    )

    radiation = RegionRadiation(folder)
    radiation.apply("first", regions_df, first_batch)
    with stopping_before_marker("radiation/.*second"), pytest.raises(SimulatedCrash):
        radiation.apply("second", regions_df, second_batch)
    changes_df = radiation.apply("second", regions_df, second_batch)
    reassigned_df = changes_df.select("country", "old_station_id", "station_id")
    assert_same_rows(collect_rows(reassigned_df), [("tie", 1, 0), ("nearer", 2, 4)])
    assert radiation.apply("renamed", regions_df, second_batch).isEmpty()
    assignments = collect_rows(radiation.read().select("country", "station_id"))
    assert_same_rows(assignments, [("tie", 0), ("nearer", 4), ("stays", 3)])
