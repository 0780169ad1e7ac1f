"""Hierarchical spatial index that groups sites into nested cubic cells by their unit vectors.

Depth 0 has the eight octants. Cells are 3,200 km wide at depth 1 and a quarter as wide at each
further depth. Each cell stores the bounding box of its sites and one representative site.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from heliovine.functions.sphere import AXES, unit_vector
from heliovine.operators.columns import array_of, with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import WORD_BYTES, Sized, sized
from heliovine.operators.ranking import top_k_per_group
from heliovine.sources.scratch import checkpoint_and_aggregate

# Cells are subdivided until none holds more sites than this, or they are millimetres wide.
LEAF_SITES = 256
MAX_DEPTH = 16

# Number of levels built per pass over the sites. One pass is enough for all but dense networks.
LEVELS_PER_PASS = 4


@dataclass(frozen=True)
class SiteIndex:
    """A spatial index: one table of cells per depth from 1, and the sites in the leaf cells.

    A cell has ``_cell``, ``_n_sites``, and a bounding box in ``_low_x`` to ``_high_z``. Both cells
    and sites reference their enclosing cell in ``_parent``, and have a position in ``_site_x`` to
    ``_site_z``. Sites also have ``_site_lat`` and ``_site_lon`` in place of ``lat`` and ``lon``.
    """

    levels: list[Sized]
    sites: Sized


def group_into_cells(
    sites: DataFrame, site_id: str, per_position: int, leaf_sites: int = LEAF_SITES
) -> SiteIndex:
    """Build the index, keeping at most ``per_position`` sites per position, lowest ids first."""
    position_key = ["lat", "if(abs(lat) < 90, lon, 0)"]
    retained_sites = sized(
        with_columns(
            top_k_per_group(sites, position_key, [site_id], per_position),
            **unit_vector(),
        )
    )
    levels, needs_split = [], True
    while needs_split and len(levels) < MAX_DEPTH:
        next_levels, needs_split = _build_next_levels(
            retained_sites.rows, site_id, len(levels) + 1, leaf_sites
        )
        levels += next_levels
    geometry_columns = ("lat", "lon", *AXES)
    indexed_sites = retained_sites.select(
        f"* EXCEPT ({', '.join(geometry_columns)})",
        *[f"{name} AS _site_{name}" for name in geometry_columns],
        f"{cell_id_expr(len(levels))} AS _parent",
    )
    return SiteIndex(levels, indexed_sites)


def cell_id_expr(depth: int, vector: tuple[str, ...] = AXES) -> str:
    """Return a SQL expression for the id of the cell that contains a vector.

    The id is a hash. A collision is harmless, as it only makes a search scan more sites.
    """
    cells_per_unit = 2 * 4 ** (depth - 1) if depth else 1
    # Scale the sphere down slightly to keep the poles within the octants.
    return f"xxhash64({', '.join(f'floor({component} * 0.99D * {cells_per_unit})' for component in vector)})"


def root_cells_expr() -> str:
    """Return a SQL expression for the array of cell ids at depth 0."""
    return array_of(
        cell_id_expr(0, corner) for corner in product(("-1", "1"), repeat=len(AXES))
    )


def _build_next_levels(
    sites: DataFrame, site_id: str, first_depth: int, leaf_sites: int
) -> tuple[list[Sized], bool]:
    """Build one pass of levels, stopping at the first where no cell exceeds ``leaf_sites``.

    Return the levels and whether the deepest one still needs to be split.
    """
    depths = range(first_depth, first_depth + LEVELS_PER_PASS)
    enclosing_cells = array_of(
        f"({depth}, {cell_id_expr(depth)}, {cell_id_expr(depth - 1)})"
        for depth in depths
    )
    cells = aggregate_by(
        sites.selectExpr(
            site_id, *AXES, f"inline({enclosing_cells}) AS (_depth, _cell, _parent)"
        ),
        ["_depth", "_cell", "_parent"],
        _n_sites="count(*)",
        **{f"_low_{axis}": f"min({axis})" for axis in AXES},
        **{f"_high_{axis}": f"max({axis})" for axis in AXES},
        **{f"_site_{axis}": f"min_by({axis}, {site_id})" for axis in AXES},
    )
    cells, metrics = checkpoint_and_aggregate(
        cells,
        needed=f"greatest(max(if(_n_sites > {leaf_sites}, _depth + 1, 0)), {first_depth})",
        n_cells=array_of(f"count(if(_depth = {depth}, 1, NULL))" for depth in depths),
    )
    cell_bytes = WORD_BYTES * (1 + len(cells.columns))
    levels = [
        Sized(cells.filter(f"_depth = {depth}"), n_cells * cell_bytes)
        for depth, n_cells in zip(depths, metrics["n_cells"])
        if depth <= metrics["needed"]
    ]
    return levels, metrics["needed"] > depths[-1]
