"""Geospatial k-nearest-neighbour join between two large tables of points and sites.

Sites are indexed in a hierarchy of cells, which all points traverse together with one equi-join
per level. Each cell's representative site gives an upper bound on the search distance, and cells
whose bounding box lies beyond that bound are pruned. A point therefore visits only a few cells per
level, whether it is inside a dense network or far from any site, and the number of levels grows
logarithmically with density. Pruning never discards a site that could be among the nearest.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from heliovine.functions.keys import tuple_hash
from heliovine.functions.sphere import (
    AXES,
    CHORD_MARGIN,
    chord_to_km,
    round_distance_km,
    great_circle_km,
    km_to_chord,
    unit_vector,
    vector_length,
)
from heliovine.operators.columns import aliased_exprs, with_columns
from heliovine.operators.joins import Sized, lookup_join, sized
from heliovine.operators.ranking import over_clause, top_k_per_group
from heliovine.operators.site_cells import (
    LEAF_SITES,
    SiteIndex,
    cell_id_expr,
    group_into_cells,
    root_cells_expr,
)
from heliovine.session import map_concurrently, partitions_for

MAX_CHORD_LENGTH = 2.0

# Estimated number of cells or sites that a point is compared with in one step.
ROWS_PER_POINT = 32

# Approximate search stops at the first level with a representative site within tolerance. Deeper
# levels are therefore cheap, and save the remaining points from being compared with many sites.
APPROX_LEAF_SITES = 32

# Chord distance from a point to a site or representative, and its minimum and maximum chord
# distance to a cell's bounding box.
DISTANCE_TO_SITE = vector_length(f"{x} - _site_{x}" for x in AXES)
MIN_DISTANCE_TO_BOX = vector_length(
    f"greatest(_low_{x} - {x}, {x} - _high_{x}, 0)" for x in AXES
)
MAX_DISTANCE_TO_BOX = vector_length(
    f"greatest({x} - _low_{x}, _high_{x} - {x})" for x in AXES
)

# _bound is an upper bound on the chord distance from a point to its k-th nearest site.
SEARCH_RADIUS = f"_bound + {CHORD_MARGIN}"


@dataclass(frozen=True)
class Tolerance:
    """Accept a site at up to ``factor`` times the true nearest distance, plus ``extra_km``."""

    factor: float
    extra_km: float


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    point_key: Sequence[str],
    site_id: str,
    k: int = 1,
    tolerance: Tolerance | None = None,
) -> DataFrame:
    """Join each point to its ``k`` nearest sites, or to all sites if there are fewer.

    Both tables need valid ``lat`` and ``lon`` in degrees and a unique key. The result has the
    point's columns, the site's other columns, ``distance_km`` and the 1-based rank ``nearness``.
    Distances are compared at millimetre precision, and ties go to the lower ``site_id``.
    """
    if k < 1 or (tolerance and k > 1):
        raise ValueError("k must be at least 1, and exactly 1 with a tolerance")
    site_columns = [name for name in sites.columns if name not in ("lat", "lon")]
    distance = great_circle_km("lat", "lon", "_site_lat", "_site_lon")
    pairs = (
        find_candidate_sites(points, sites, point_key, site_id, k, tolerance)
        .filter(f"{DISTANCE_TO_SITE} <= {SEARCH_RADIUS}")
        .selectExpr(
            "_lot", *points.columns, *site_columns, f"{distance} AS distance_km"
        )
    )
    order = [round_distance_km("distance_km"), site_id]
    return top_k_per_group(pairs, ["_lot", *point_key], order, k, "nearness").drop(
        "_lot"
    )


def find_candidate_sites(
    points: DataFrame,
    sites: DataFrame,
    point_key: Sequence[str],
    site_id: str,
    k: int = 1,
    tolerance: Tolerance | None = None,
) -> DataFrame:
    """Return one row per point and candidate site that remains after pruning."""
    leaf_sites = APPROX_LEAF_SITES if tolerance else LEAF_SITES
    steps = [
        partial(group_into_cells, sites, site_id, k, leaf_sites),
        partial(sized, points),
    ]
    index, points = map_concurrently(points.sparkSession, lambda step: step(), steps)

    # Points are small but expensive to process, so their partitions must not be coalesced by size.
    # Spark only honours the partition count if no earlier shuffle used the same column.
    window_key = ["_lot", *point_key]
    partitioned = with_columns(points.rows, _lot=tuple_hash(point_key), **unit_vector())
    n_partitions = partitions_for(
        partitioned.sparkSession, ROWS_PER_POINT * points.n_bytes
    )
    partitioned = partitioned.repartition(n_partitions, "_lot")

    if tolerance:
        return _descend_approx(partitioned, index, window_key, tolerance)
    bounded = _with_initial_bound(partitioned, index.levels, k)
    frontier = _descend(bounded, index.levels, _kth_smallest("_to_site", k, window_key))
    return lookup_join(frontier, index.sites, ["_parent"])


def _with_initial_bound(points: DataFrame, levels: list[Sized], k: int) -> DataFrame:
    """Initialise ``_bound`` from the leaf cell that contains each point.

    For most points that cell holds enough sites, so the traversal of the upper levels visits
    little more than its ancestors.
    """
    with_leaf = lookup_join(
        with_columns(points, _cell=cell_id_expr(len(levels))),
        levels[-1],
        ["_cell"],
        "left",
    )
    bound = f"if(_n_sites >= {k}, {MAX_DISTANCE_TO_BOX}, {MAX_CHORD_LENGTH})"
    return with_leaf.selectExpr(*points.columns, f"{bound} AS _bound")


def _descend(points: DataFrame, levels: list[Sized], kth_distance: str) -> DataFrame:
    """Traverse the index and return one row per point and leaf cell (``_parent``) to search."""
    point_columns = [name for name in points.columns if name != "_bound"]
    updated_bound = f"least(_bound, {kth_distance}) AS _bound"
    within_radius = f"_to_box <= {SEARCH_RADIUS}"
    frontier = with_columns(points, _parent=f"explode({root_cells_expr()})")
    for level in levels:
        frontier = (
            lookup_join(frontier, level, ["_parent"])
            .selectExpr(
                *point_columns,
                "_bound",
                "_cell",
                *aliased_exprs(_to_box=MIN_DISTANCE_TO_BOX, _to_site=DISTANCE_TO_SITE),
            )
            .filter(within_radius)
            .selectExpr(
                *point_columns, updated_bound, "_to_box", "_to_site", "_cell AS _parent"
            )
            .filter(within_radius)
        )
    return frontier


def _kth_smallest(value: str, k: int, group: Sequence[str]) -> str:
    """Build a window expression for a group's k-th smallest value, or null if it has fewer rows."""
    if k == 1:
        return f"min({value}) {over_clause(group)}"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"nth_value({value}, {k}) {over_clause(group, [value], unbounded_frame)}"


def _descend_approx(
    points: DataFrame, index: SiteIndex, window_key: Sequence[str], tolerance: Tolerance
) -> DataFrame:
    """Approximate :func:`_descend`, pruning cells that cannot beat the best site by the tolerance.

    Each point keeps a sentinel row with a null cell, which tracks the best representative site so
    far and retrieves it in the final join.
    """
    position_hash = f"xxhash64({', '.join(f'_site_{x}' for x in AXES)})"
    representative = f"struct(coalesce({DISTANCE_TO_SITE}, {2 * MAX_CHORD_LENGTH}D) AS chord, {position_hash} AS site)"
    best_km = chord_to_km(f"least(_best.chord, {MAX_CHORD_LENGTH}D)")
    prune_radius = km_to_chord(
        f"({best_km} - {tolerance.extra_km}) / {tolerance.factor}"
    )

    with_leaf = with_columns(points, _cell=cell_id_expr(len(index.levels)))
    frontier = lookup_join(with_leaf, index.levels[-1], ["_cell"], "left").selectExpr(
        *points.columns, f"{representative} AS _best"
    )
    initial_cells = (
        f"if({prune_radius} >= 0, array_append({root_cells_expr()}, NULL), array(NULL))"
    )
    frontier = with_columns(frontier, _parent=f"explode({initial_cells})")
    updated_best = f"min(least(_best, {representative})) {over_clause(window_key)}"
    keep_condition = f"_cell IS NULL OR _to_box <= {prune_radius} + {CHORD_MARGIN}"
    for level in index.levels:
        children = with_columns(
            lookup_join(frontier, level, ["_parent"], "left"),
            _to_box=MIN_DISTANCE_TO_BOX,
        )
        children = children.filter("_cell IS NOT NULL OR _parent IS NULL").filter(
            keep_condition
        )
        children = children.selectExpr(
            *points.columns, "_cell", "_to_box", f"{updated_best} AS _best"
        )
        frontier = children.filter(keep_condition).selectExpr(
            *points.columns, "_best", "_cell AS _parent"
        )

    sites_by_position = with_columns(index.sites.rows, _parent=position_hash)
    sites = Sized(
        index.sites.rows.unionByName(sites_by_position), 2 * index.sites.n_bytes
    )
    frontier = with_columns(
        frontier, _parent="coalesce(_parent, _best.site)", _bound="_best.chord"
    )
    return lookup_join(frontier, sites, ["_parent"])
