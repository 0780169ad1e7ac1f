"""Single-linkage clustering of geographic points with a distance threshold.

Enumerating every linked pair would be quadratic in dense areas. Instead, points are binned into
cubic grid cells small enough that all points in a cell are linked, so it is enough to test whether
any link exists between two neighbouring cells. Usually one sample point per cell confirms a link,
or the cells' bounding boxes rule it out. Otherwise, small cells are compared point by point, and
dense cells are subdivided into octants and tested again.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame

from heliovine.functions.sphere import (
    AXES,
    CHORD_MARGIN,
    EARTH_RADIUS_KM,
    round_distance_km,
    great_circle_km,
    unit_vector,
    vector_length,
)
from heliovine.operators.columns import aliased_exprs, array_of, with_columns
from heliovine.operators.components import connected_components
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import lookup_join
from heliovine.sources.scratch import checkpoint, checkpoint_and_aggregate

# A link spans at most two cells per axis, so a cell's neighbours lie in two four-cell blocks.
SEARCH_RADIUS_CELLS = 2
BLOCK_CELLS = 4

# Compare two cells point by point if that takes at most this many distance computations.
MAX_DIRECT_COMPARISONS = 1024

# After this many subdivisions, the cell width is far below the precision of the coordinates.
MAX_SUBDIVISIONS = 30

CELLS_PER_AXIS = 1 << 21
MIN_LINK_KM, MAX_LINK_KM = 0.02, 10_000.0

BOX_DISTANCE = vector_length(
    f"greatest(a_low_{axis} - b_high_{axis}, b_low_{axis} - a_high_{axis}, 0)"
    for axis in AXES
)


def single_linkage_clusters(points: DataFrame, link_km: float) -> DataFrame:
    """Add a ``cluster`` id to each row. Rows must have a valid ``lat`` and ``lon``.

    Two rows share an id if and only if they are connected by a path of links no longer than
    ``link_km``, compared at millimetre precision.
    """
    if not MIN_LINK_KM <= link_km <= MAX_LINK_KM:
        raise ValueError(f"link_km must lie from {MIN_LINK_KM} to {MAX_LINK_KM}")
    chord = 2 * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    cell_width = (chord - CHORD_MARGIN) / math.sqrt(3)

    # From here on, x, y and z are in cell widths from a corner of the globe's bounding cube.
    grid_coords = {
        axis: f"({coord} + 1) / {cell_width}D" for axis, coord in unit_vector().items()
    }
    node = f"(floor(x) * {CELLS_PER_AXIS} + floor(y)) * {CELLS_PER_AXIS} + floor(z)"
    binned = checkpoint(with_columns(with_columns(points, **grid_coords), node=node))

    positions = checkpoint(
        binned.select("node", "lat", "lon", *AXES).dropDuplicates(list(AXES))
    )
    edges = _find_cell_edges(
        positions, link_km, reach=(chord + CHORD_MARGIN) / cell_width
    )
    labelled = lookup_join(binned, connected_components(edges), ["node"], "left")
    return labelled.selectExpr(*points.columns, "coalesce(component, node) AS cluster")


def _find_cell_edges(positions: DataFrame, link_km: float, reach: float) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) that have at least one link between their points."""
    is_linked = f"{round_distance_km(great_circle_km('a_lat', 'a_lon', 'b_lat', 'b_lon'))} <= {link_km}D"

    edges = []
    pairs = _pair_neighbouring_cells(_aggregate_cells(positions, 0))
    for depth in range(MAX_SUBDIVISIONS + 1):
        should_split = f"double(a_size) * b_size > {MAX_DIRECT_COMPARISONS} AND {depth < MAX_SUBDIVISIONS}"
        status = f"CASE WHEN {is_linked} THEN 'linked' WHEN {should_split} THEN 'halve' ELSE 'compare' END"
        classified, stats = checkpoint_and_aggregate(
            pairs.filter(f"{BOX_DISTANCE} <= {reach}D").selectExpr(
                "a_cell",
                "b_cell",
                *aliased_exprs(a="a_node", b="b_node", verdict=status),
            ),
            verdicts="collect_set(verdict)",
        )
        confirmed = classified.filter("verdict = 'linked'").select("a", "b")
        edges.append(confirmed)
        if "compare" in stats["verdicts"]:
            cell_points = positions.selectExpr(
                f"{_cell_key_expr(depth)} AS parent", "lat", "lon"
            )
            point_pairs = _expand_cell_pairs(
                classified.filter("verdict = 'compare'"), cell_points
            )
            edges.append(point_pairs.filter(is_linked).select("a", "b").distinct())
        if "halve" not in stats["verdicts"]:
            break
        unresolved = classified.filter("verdict = 'halve'").join(
            confirmed, ["a", "b"], "left_anti"
        )
        pairs = _expand_cell_pairs(
            unresolved, checkpoint(_aggregate_cells(positions, depth + 1))
        )
    return reduce(DataFrame.unionByName, edges)


def _cell_key_expr(depth: int) -> str:
    return f"struct({', '.join(f'floor({x} * {2.0**depth}D) AS {x}' for x in AXES)})"


def _aggregate_cells(positions: DataFrame, depth: int) -> DataFrame:
    """Return each non-empty cell with its point count, bounding box and one sample point."""
    cells = aggregate_by(
        with_columns(
            positions, cell=_cell_key_expr(depth), parent=_cell_key_expr(depth - 1)
        ),
        ["node", "cell", "parent"],
        size="count(*)",
        sample="min(struct(lat, lon))",
        **{f"low_{axis}": f"min({axis})" for axis in AXES},
        **{f"high_{axis}": f"max({axis})" for axis in AXES},
    )
    return cells.selectExpr("* EXCEPT (sample)", "sample.*")


def _pair_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell once with the cells in its eight surrounding blocks, at most 64 per block."""

    def block_key_expr(offsets: tuple[int, ...]) -> str:
        fields = (
            f"floor((cell.{x} + {offset}) / {BLOCK_CELLS}) AS {x}"
            for x, offset in zip(AXES, offsets)
        )
        return f"struct({', '.join(fields)})"

    nearby_blocks = array_of(
        map(
            block_key_expr,
            product((-SEARCH_RADIUS_CELLS, SEARCH_RADIUS_CELLS), repeat=len(AXES)),
        )
    )
    left = cells.selectExpr(*_prefix_columns(cells, "a"), f"inline({nearby_blocks})")
    right = cells.selectExpr(
        *_prefix_columns(cells, "b"), f"inline(array({block_key_expr((0, 0, 0))}))"
    )
    return left.join(right, list(AXES)).filter("a_node < b_node")


def _expand_cell_pairs(cell_pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each cell pair into all pairs of the points or child cells they contain."""
    pairs = cell_pairs.selectExpr("a", "b", "a_cell AS a_parent", "b_cell AS b_parent")
    for side in "ab":
        pairs = lookup_join(
            children.selectExpr(*_prefix_columns(children, side)),
            pairs,
            [f"{side}_parent"],
        )
    return pairs


def _prefix_columns(df: DataFrame, prefix: str) -> list[str]:
    return [f"{name} AS {prefix}_{name}" for name in df.columns]
