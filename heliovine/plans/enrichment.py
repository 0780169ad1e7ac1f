"""Enrich regions and reviews with the solar radiation of the nearest station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import Sized, lookup_join, sized
from heliovine.operators.nearest import Tolerance, find_nearest_sites
from heliovine.operators.ranking import with_row_number, with_file_row_number
from heliovine.plans.regions import prepare_region_lookup, with_hash, with_place
from heliovine.schemas import REGION_LEVELS, REVIEW_COLUMNS

MATCH_COLUMNS = ("station_id", "distance_km", "radiation_avg")


def find_nearest_stations(
    locations: DataFrame,
    stations: DataFrame,
    key_columns: Sequence[str],
    station_columns: Sequence[str] = (),
    k: int = 1,
    tolerance: Tolerance | None = None,
) -> DataFrame:
    """Match rows that have ``lat``, ``lon`` and a unique key to their k nearest usable stations.

    Matches may cross borders and have no distance limit. Each match gets ``station_id``,
    ``radiation_avg``, ``distance_km``, ``nearness`` and any additional ``station_columns``.
    """
    sites = stations.filter("usable").select(
        "station_id", "lat", "lon", "radiation_avg", *station_columns
    )
    return find_nearest_sites(locations, sites, key_columns, "station_id", k, tolerance)


def place_stations(
    places: DataFrame,
    stations: DataFrame,
    station_columns: Sequence[str] = (),
    tolerance: Tolerance | None = None,
) -> Sized:
    """Build a lookup table of the nearest station for each geocoded place.

    A region's station depends only on its place, so the table can be reused for any set of
    reviews, including those from previously unseen regions.
    """
    locations = places.select("place", "lat", "lon")
    return sized(
        find_nearest_stations(
            locations, stations, ["place"], station_columns, 1, tolerance
        )
    )


def median_radiation_by_place(
    places: DataFrame, stations: DataFrame, k: int = 3
) -> DataFrame:
    """Return each geocoded place's k nearest ``station_ids`` and their median radiation."""
    return aggregate_by(
        find_nearest_stations(
            places.select("place", "lat", "lon"), stations, ["place"], k=k
        ),
        ["place"],
        station_ids="sort_array(collect_list(struct(nearness, station_id))).station_id",
        radiation_median="median(radiation_avg)",
        farthest_km="max_by(distance_km, nearness)",
    )


def attach_station(locations: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the nearest station to rows with ``lat`` and ``lon``, searching once per position."""
    position_key = ["lat", "lon"]
    nearest = find_nearest_stations(
        locations.select(*position_key).distinct(), stations, position_key
    )
    return lookup_join(
        locations, nearest.select(*position_key, *MATCH_COLUMNS), position_key
    )


def join_by_place(
    df: DataFrame, place_lookup: DataFrame | Sized, how: str = "inner"
) -> DataFrame:
    """Join reviews or regions to a lookup table that has one row per ``place``."""
    return lookup_join(with_place(df), place_lookup, ["place"], how)


def filter_located(regions: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Keep the regions whose ``id_region`` has a matched row in ``coordinates``.

    Duplicates in ``coordinates`` do not multiply rows.
    """
    return regions.join(coordinates.filter("matched"), "id_region", "left_semi")


def attach_radiation(regions: DataFrame, radiation: DataFrame) -> DataFrame:
    """Add ``radiation_avg`` to regions by ``id_region``, dropping those without a match."""
    return regions.join(radiation.select("id_region", "radiation_avg"), "id_region")


def region_radiation(coordinates: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each matched region with its id, its nearest station and that station's radiation."""
    matched = attach_station(coordinates.filter("matched"), stations)
    return matched.select("id_region", *REGION_LEVELS, *MATCH_COLUMNS)


def enrich(
    stored_reviews: DataFrame,
    regions: DataFrame,
    coordinates: DataFrame,
    radiation: DataFrame,
) -> DataFrame:
    """Assign an ``id`` to every review, then keep those whose region has radiation, in id order.

    The reviews must be read directly from storage. The three region tables are joined first, so
    the reviews go through only one join. If it is a broadcast join, the reviews are numbered,
    joined and emitted in one pass. Otherwise they are numbered after the join, in whatever order
    it produces.
    """
    regions_with_radiation = attach_radiation(
        filter_located(regions, coordinates), radiation
    )
    region_lookup, join_key = prepare_region_lookup(regions_with_radiation, regions)
    if region_lookup.fits_broadcast:
        enriched = lookup_join(
            with_hash(with_file_row_number(stored_reviews, "id")),
            region_lookup,
            join_key,
        )
    else:
        joined = lookup_join(
            stored_reviews, region_lookup, join_key, "left", unshuffled=True
        )
        enriched = with_row_number(joined, "id").filter("id_region IS NOT NULL")
    return enriched.select("id", "id_region", "radiation_avg", *REVIEW_COLUMNS)
