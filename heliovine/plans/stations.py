"""Weather stations and their solar radiation."""

from pyspark.sql import DataFrame

from heliovine.functions.radiation import annual_mean
from heliovine.functions.sphere import is_valid_coordinate
from heliovine.functions.text import empty_to_null
from heliovine.operators.columns import aliased_exprs, array_of, with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import lookup_join
from heliovine.operators.nearest import find_nearest_sites
from heliovine.operators.ranking import latest_per_key, top_k_per_group
from heliovine.schemas import MONTH_COLUMNS, STATION_FIELDS
from heliovine.sources.scratch import checkpoint

STATION_YEAR_KEY = ("country_code", "place", "obs_year")

# When a station and year has several reports, keep the one that sorts last on these columns.
REPORT_PRECEDENCE = ("reported_at", "report_id")


def build_stations(lines: DataFrame) -> DataFrame:
    """Build one row per station, with its annual ``radiation_avg`` and the monthly columns last.

    Lines are deduplicated on all station fields, and the lowest ``line_id`` becomes the station id.
    A station is ``usable`` if it has valid coordinates and twelve plausible monthly values.
    """
    stations = aggregate_by(
        _empty_names_to_null(lines),
        STATION_FIELDS,
        station_id="min(line_id)",
        n_lines="count(*)",
    )
    usable_expr = f"radiation_avg IS NOT NULL AND {is_valid_coordinate()} AS usable"
    base_columns = (
        "station_id",
        "country_code",
        "place",
        "lat",
        "lon",
        "radiation_avg",
        "n_lines",
    )
    return with_columns(stations, radiation_avg=annual_mean()).selectExpr(
        *base_columns, usable_expr, *MONTH_COLUMNS
    )


def country_means(stations: DataFrame) -> DataFrame:
    """Aggregate station radiation by country and ``month_no`` (1 to 12, or 0 for the year)."""
    explode_expr = f"posexplode({array_of(['radiation_avg', *MONTH_COLUMNS])}) AS (month_no, radiation)"
    return aggregate_by(
        stations.filter("radiation_avg IS NOT NULL").selectExpr(
            "country_code", explode_expr
        ),
        ["country_code", "month_no"],
        n_stations="count(*)",
        radiation_mean="avg(radiation)",
        radiation_min="min(radiation)",
        radiation_max="max(radiation)",
    )


def find_inconsistent_lines(lines: DataFrame) -> DataFrame:
    """Find lines that are duplicates, share another station's coordinates or have invalid data."""
    stations = checkpoint(build_stations(lines))
    duplicates = stations.filter("n_lines > 1").selectExpr(
        *STATION_FIELDS, "station_id"
    )
    coordinate_counts = aggregate_by(
        stations.filter(is_valid_coordinate()), ["lat", "lon"], n_stations="count(*)"
    )

    joined = lookup_join(
        _empty_names_to_null(lines), duplicates, list(STATION_FIELDS), "left"
    )
    joined = lookup_join(
        joined, coordinate_counts.filter("n_stations > 1"), ["lat", "lon"], "left"
    )
    flags = {
        "repeated": "coalesce(line_id > station_id, false)",
        "bad_coordinates": f"NOT {is_valid_coordinate()}",
        "shared_coordinates": "n_stations IS NOT NULL",
        "bad_months": f"{annual_mean()} IS NULL",
    }
    return joined.selectExpr("line_id", "source_file", *aliased_exprs(**flags)).filter(
        " OR ".join(flags)
    )


def compare_with_nearest_station(stations: DataFrame) -> DataFrame:
    """Pair each usable station with its nearest neighbour and compute their monthly RMSE."""
    usable = checkpoint(
        with_columns(stations.filter("usable"), months=array_of(MONTH_COLUMNS))
    )
    query_points = usable.select("station_id", "lat", "lon", "months")
    neighbour_columns = aliased_exprs(
        neighbour_id="station_id", neighbour_radiation="radiation_avg"
    )
    candidates = usable.selectExpr("lat", "lon", "months AS theirs", *neighbour_columns)
    # Use k=2 because each station also matches itself, unless two others share its coordinates.
    nearest = find_nearest_sites(
        query_points, candidates, ["station_id"], "neighbour_id", k=2
    )
    neighbours = nearest.filter("station_id <> neighbour_id")
    pairs = top_k_per_group(neighbours, ["station_id"], ["nearness"], 1)
    sum_of_squares = " + ".join(
        f"pow(months[{i}] - theirs[{i}], 2)" for i in range(len(MONTH_COLUMNS))
    )
    comparisons = pairs.selectExpr(
        "station_id",
        "neighbour_id",
        "neighbour_radiation",
        "distance_km",
        f"sqrt(({sum_of_squares}) / {len(MONTH_COLUMNS)}) AS month_rmse",
    )
    return usable.select("station_id", "radiation_avg").join(
        comparisons, "station_id", "left"
    )


def latest_yearly_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each named station and year, with its annual mean radiation."""
    yearly = reports.dropna(subset=["country_code", "place"]).selectExpr(
        *STATION_YEAR_KEY,
        "report_id",
        "reported_at",
        f"{annual_mean()} AS radiation_avg",
    )
    return latest_per_key(yearly, STATION_YEAR_KEY, REPORT_PRECEDENCE)


def _empty_names_to_null(lines: DataFrame) -> DataFrame:
    return with_columns(
        lines, country_code=empty_to_null("country_code"), place=empty_to_null("place")
    )
