"""Geocode regions from stored place search responses, without network access."""

from pyspark.sql import DataFrame

from heliovine.functions.numbers import parse_double
from heliovine.functions.places import search_text
from heliovine.functions.sphere import (
    AXES,
    great_circle_km,
    is_valid_coordinate,
    unit_vector,
    vector_length,
)
from heliovine.functions.text import literal
from heliovine.operators.columns import aliased_exprs, array_of, with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import Sized, lookup_join
from heliovine.operators.proximity import single_linkage_clusters
from heliovine.operators.ranking import top_k_per_group
from heliovine.operators.similar_text import find_closest_texts
from heliovine.plans.regions import with_place
from heliovine.schemas import REGION_LEVELS
from heliovine.sources.scratch import checkpoint

# Page format: candidates follow this marker, best first, each with a quoted lat and lon.
RESULTS_MARKER = "nominatim_results"
COORDINATE_PATTERNS = {"lat": '"lat": "([^"]*)"', "lon": '"lon": "([^"]*)"'}

# When a place has several hits, the one with the highest values in these columns is kept.
PAGE_PRECEDENCE = ("fetched_at", "page_id")

AREA_LINK_KM = 5.0
OUTLIER_KM = 2000.0

# A country's centroid requires this many geocoded regions, whose unit vectors must not cancel out.
CENTRE_MIN_REGIONS = 3
CENTRE_MIN_VECTOR_LENGTH = 1e-9


def extract_coordinates(pages: DataFrame) -> DataFrame:
    """Add the ``lat`` and ``lon`` of each page's first candidate, and a ``hit`` flag.

    A page without a valid first candidate is a miss, and gets placeholder zeros as coordinates.
    """
    after_marker = f"get(split(html, {literal(RESULTS_MARKER)}, 2), 1)"
    extract_exprs = {
        name: f"regexp_extract({after_marker}, {literal(pattern)})"
        for name, pattern in COORDINATE_PATTERNS.items()
    }
    parsed = with_columns(
        with_columns(pages, **extract_exprs),
        lat=parse_double("lat"),
        lon=parse_double("lon"),
    )
    is_hit = is_valid_coordinate()
    return with_columns(
        parsed, lat=f"if({is_hit}, lat, 0)", lon=f"if({is_hit}, lon, 0)", hit=is_hit
    )


def found_places(pages: DataFrame) -> DataFrame:
    """Return page_id, fetched_at, lat and lon of the latest hit for each ``place`` that has one."""
    return latest_hits(extract_coordinates(pages))


def latest_hits(parsed_pages: DataFrame) -> DataFrame:
    """Like :func:`found_places`, but for pages whose coordinates are already extracted."""
    # Skip misses inside the aggregate, because a filter would parse each page a second time.
    hit_struct = f"if(hit, struct({', '.join(PAGE_PRECEDENCE)}, lat, lon), NULL)"
    latest = aggregate_by(
        parsed_pages, ["search_text"], hit=f"max({hit_struct})"
    ).filter("hit IS NOT NULL")
    output_columns = ("hit.page_id", "hit.fetched_at", "hit.lat", "hit.lon")
    return latest.selectExpr("search_text AS place", *output_columns)


def geocode(regions: DataFrame, places: DataFrame | Sized) -> DataFrame:
    """Add ``place``, ``lat``, ``lon`` and ``matched`` to every region.

    Unmatched regions are kept with placeholder zeros, which must not be used as coordinates.
    """
    joined = lookup_join(
        with_place(regions), places.select("place", "lat", "lon"), ["place"], "left"
    )
    return with_columns(
        joined, lat="zeroifnull(lat)", lon="zeroifnull(lon)", matched="lat IS NOT NULL"
    )


def geocode_with_fallback(regions: DataFrame, places: DataFrame) -> DataFrame:
    """Geocode each region by its most specific matching level, with nulls if no level matches."""
    search_exprs = {
        level: search_text(*dict.fromkeys([level, "country"]))
        for level in REGION_LEVELS
    }
    candidates_expr = array_of(
        f"({depth}, '{level}', if({level} IS NULL, NULL, {search_expr}))"
        for depth, (level, search_expr) in enumerate(search_exprs.items())
    )
    candidates = regions.selectExpr(
        *REGION_LEVELS, f"inline({candidates_expr}) AS (depth, level_name, place)"
    )
    joined = lookup_join(
        candidates.filter("place IS NOT NULL"),
        places.select("place", "lat", "lon"),
        ["place"],
        "left",
    )
    best_matches = top_k_per_group(
        joined, REGION_LEVELS, ["isnull(lat)", "depth DESC"], 1
    )
    match_exprs = {
        name: f"if(lat IS NULL, NULL, {name})" for name in ("level_name", "place")
    }
    return best_matches.selectExpr(
        *REGION_LEVELS, *aliased_exprs(**match_exprs), "lat", "lon"
    )


def find_unresolved_places(region_counts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the places without a hit, with the reason and affected region and review counts."""
    place_counts = aggregate_by(
        with_place(region_counts),
        ["place"],
        n_regions="count(*)",
        n_reviews="sum(n_reviews)",
    )
    request_stats = aggregate_by(
        extract_coordinates(pages).withColumnRenamed("search_text", "place"),
        ["place"],
        n_pages="count(*)",
        last_fetched_at="max(fetched_at)",
        found="bool_or(hit)",
        answered=f"bool_or(contains(html, {literal(RESULTS_MARKER)}))",
    )
    reason = """CASE
        WHEN n_pages IS NULL THEN 'never_asked'
        WHEN answered THEN 'not_found'
        ELSE 'request_failed'
    END"""
    unresolved = place_counts.join(request_stats, "place", "left").filter(
        "found IS NOT TRUE"
    )
    return with_columns(unresolved, n_pages="zeroifnull(n_pages)", reason=reason).drop(
        "found", "answered"
    )


def suggest_matches(
    regions: DataFrame, places: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest geocoded place by edit distance for each unresolved place."""
    resolved = checkpoint(places.select("place"))
    # Checkpoint so that Spark does not compute search text for every row upstream of the regions.
    region_places = with_place(checkpoint(regions)).select("place").distinct()
    unresolved = region_places.join(resolved, "place", "left_anti")
    return find_closest_texts(unresolved, resolved, max_edits).toDF(
        "place", "suggestion", "edits"
    )


def find_outliers(
    geocoded_regions: DataFrame, threshold_km: float = OUTLIER_KM
) -> DataFrame:
    """Return the regions over ``threshold_km`` from the spherical centroid of their country's regions."""
    geocoded_regions = checkpoint(geocoded_regions.select(*REGION_LEVELS, "lat", "lon"))
    vector_sums = {
        axis: f"sum({component})" for axis, component in unit_vector().items()
    }
    centroid_exprs = aliased_exprs(
        centre_lat="degrees(atan2(z, hypot(x, y)))", centre_lon="degrees(atan2(y, x))"
    )
    centroids = (
        aggregate_by(geocoded_regions, ["country"], n_regions="count(*)", **vector_sums)
        .filter(
            f"n_regions >= {CENTRE_MIN_REGIONS} AND {vector_length(AXES)} >= {CENTRE_MIN_VECTOR_LENGTH}"
        )
        .selectExpr("country", *centroid_exprs)
    )
    distance = great_circle_km("lat", "lon", "centre_lat", "centre_lon")
    return (
        lookup_join(geocoded_regions, centroids, ["country"])
        .selectExpr(*geocoded_regions.columns, f"{distance} AS distance_km")
        .filter(f"distance_km > {threshold_km}D")
    )


def growing_areas(
    region_counts: DataFrame, places: DataFrame, link_km: float = AREA_LINK_KM
) -> DataFrame:
    """Group geocoded places into areas by single-linkage clustering at a distance of ``link_km``.

    Each area is named after the place that sorts first within it.
    """
    place_counts = aggregate_by(
        with_place(region_counts), ["place"], n_reviews="sum(n_reviews)"
    )
    geocoded_places = place_counts.join(places.select("place", "lat", "lon"), "place")
    clustered = single_linkage_clusters(geocoded_places, link_km)
    areas = aggregate_by(
        clustered,
        ["cluster"],
        area="min(place)",
        area_places="count(*)",
        area_reviews="sum(n_reviews)",
    )
    return lookup_join(clustered.select("place", "cluster"), areas, ["cluster"]).drop(
        "cluster"
    )
