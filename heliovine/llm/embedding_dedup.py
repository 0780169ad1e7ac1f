"""Exact near-duplicate search over embeddings by cosine similarity, with an int8 prefilter.

The distinct vectors are partitioned into blocks, and each pair of blocks forms a tile. In the first
pass, tiles receive only int8 codes. A unit vector ``u`` is ``scale * codes`` plus a residual with
norm ``error``, so by the Cauchy-Schwarz inequality

    cos(u, v) <= scale_u * scale_v * (codes_u . codes_v) + error_u + error_v + error_u * error_v.

A full-precision vector is shuffled only to the tiles where this upper bound reaches the threshold,
and only those candidate pairs are recomputed. Each tile returns counts and a spanning forest rather
than its pairs. There are no false negatives, but the number of dot products is quadratic in the
number of distinct vectors.

A vector that is null, empty or zero, or has a null or non-finite component, matches nothing.
Vectors of different dimensions never match. Each row counts separately, including duplicate rows. A
row with a null id still connects its component, but its id is not chosen as the component id.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from heliovine.llm.batches import (
    binary_array,
    get_binary_buffers,
    list_lengths,
    lengths_to_offsets,
)
from heliovine.llm.links import UnionFind, smallest_reachable
from heliovine.llm.rows import unpack_rows, pack_rows
from heliovine.operators.columns import with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import lookup_join
from heliovine.operators.ranking import with_row_number
from heliovine.sources.scratch import store

DEFAULT_MIN_COSINE = 0.9
BLOCK_SIZE = 4096

MAX_CODE = 127
CHUNK_ROWS = 256
MAX_COMPONENTS_PER_CHUNK = 1 << 20

# Safety margin that exceeds the floating-point rounding error in the upper bound.
ROUNDING_MARGIN = 1e-5

IS_VALID_VECTOR = """
    exists(vector, x -> x <> 0) AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""
TILE_KEYS = ["low_block", "high_block", "n_dimensions"]


class QuantisedVectors(NamedTuple):
    """Quantised unit vectors: int8 codes, scale factors, and norms of the quantisation error."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def find_near_duplicate_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = DEFAULT_MIN_COSINE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Appends ``n_links``, the number of other rows linked directly; ``component_id``, the smallest id
    in the row's connected component; and ``kept``, whether that is the row's own id. ``block_size``
    bounds memory per task and does not affect the result.
    """
    if min_cosine > 1 or block_size < 1:
        raise ValueError("need a cosine of at most 1 and a positive block size")
    vectors = pack_rows(
        df, id=col(id_column), vector=col(vector_column).cast("array<double>")
    )
    digest = "named_struct('a', xxhash64(vector), 'b', xxhash64(size(vector), vector))"
    vectors = with_columns(vectors, digest=f"if({IS_VALID_VECTOR}, {digest}, NULL)")
    distinct_vectors = aggregate_by(
        vectors.filter(IS_VALID_VECTOR),
        ["digest", "vector"],
        id="min(id)",
        n="count(*)",
    )
    nodes = with_row_number(distinct_vectors, "node", start=0)

    matches = store(_search_tiles(nodes, min_cosine, block_size))
    edges = matches.filter("node <> root").selectExpr("node AS a", "root AS b")
    components = smallest_reachable(nodes.drop("vector"), edges)
    results = components.join(
        aggregate_by(matches, ["node"], n_near="sum(n_near)"), "node", "left"
    )
    results = results.selectExpr(
        "digest", "component_id", "coalesce(n_near, 0) + n - 1 AS n_links"
    )
    component_id = coalesce("component_id", "id")
    return unpack_rows(
        lookup_join(vectors, results, ["digest"], "left"),
        n_links=coalesce("n_links", lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("id")),
    )


def quantise(values: np.ndarray, lengths: np.ndarray) -> QuantisedVectors:
    """Quantise concatenated non-zero vectors to int8, scaling each to a peak magnitude of 127."""
    starts = lengths_to_offsets(lengths)[:-1]
    scaled = (
        values
        / np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
        * MAX_CODE
    )
    codes = np.rint(scaled)
    scale = 1 / np.sqrt(np.add.reduceat(scaled**2, starts))
    error = scale * np.sqrt(np.add.reduceat((scaled - codes) ** 2, starts))
    return QuantisedVectors(codes.astype(np.int8), scale, error)


def find_candidate_pairs(
    vectors: QuantisedVectors,
    low_mask: np.ndarray,
    high_mask: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the row pairs of a tile whose upper bound reaches ``min_cosine``.

    The masks select the rows of the tile's two blocks, which may be the same block.
    """
    if not (low_mask.any() and high_mask.any()):
        return
    codes = vectors.codes.reshape(len(low_mask), -1)
    scale = vectors.scale
    error = vectors.error
    # BLAS has no integer matmul, but floats sum integers exactly as long as they stay this small.
    codes = codes.astype(
        np.float32 if codes.shape[1] * MAX_CODE**2 < 2**24 else np.float64
    )
    low = np.flatnonzero(low_mask)
    high = np.flatnonzero(high_mask)
    is_diagonal = low[0] == high[0]
    high_codes = codes[high]
    high_scale = scale[high].astype(codes.dtype)
    threshold = min_cosine - ROUNDING_MARGIN
    max_error = error[high].max()
    min_products = ((threshold - error - max_error - error * max_error) / scale).astype(
        codes.dtype
    )
    for start in range(0, len(low), CHUNK_ROWS):
        chunk = low[start : start + CHUNK_ROWS]
        column_offset = start if is_diagonal else 0
        products = codes[chunk] @ high_codes[column_offset:].T
        products *= high_scale[column_offset:]
        row, column = np.divmod(
            np.flatnonzero(products >= min_products[chunk, None]), products.shape[1]
        )
        left = chunk[row]
        right = high[column_offset + column]
        error_bound = error[left] + error[right] + error[left] * error[right]
        is_candidate = scale[left] * products[row, column] + error_bound >= threshold
        if is_diagonal:
            is_candidate &= left < right
        yield left[is_candidate], right[is_candidate]


def _search_tiles(nodes: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Return each linked ``node`` per tile, with match count ``n_near`` and union-find ``root``."""

    @arrow_udf("codes binary, scale double, error double")
    def quantise_udf(vectors: pa.Array) -> pa.Array:
        lengths = list_lengths(vectors)
        codes, scale, error = quantise(vectors.flatten().to_numpy(), lengths)
        fields = [binary_array(codes, lengths_to_offsets(lengths)), scale, error]
        return pa.StructArray.from_arrays(fields, QuantisedVectors._fields)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        codes, _ = get_binary_buffers(tile["codes"].combine_chunks())
        vectors = QuantisedVectors(
            codes.view(np.int8), tile["scale"].to_numpy(), tile["error"].to_numpy()
        )
        is_candidate = np.zeros(len(tile), bool)
        for pairs in find_candidate_pairs(
            vectors, *_block_masks(tile, block_size), min_cosine
        ):
            is_candidate[np.concatenate(pairs)] = True
        return tile.select([*TILE_KEYS, "node"]).filter(is_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _verify_tile_pairs(tile, min_cosine, block_size)

    last_block = max(nodes.count() - 1, 0) // block_size
    block_expr = f"node DIV {block_size}"
    tiles = (
        nodes.select("node", quantise_udf("vector").alias("quantised"))
        .selectExpr(
            "node", "quantised.*", f"explode(sequence(0L, {last_block}L)) AS other"
        )
        .selectExpr(
            "* EXCEPT (other)",
            f"least({block_expr}, other) AS low_block",
            f"greatest({block_expr}, other) AS high_block",
            "length(codes) AS n_dimensions",
        )
    )
    candidates = tiles.groupBy(*TILE_KEYS).applyInArrow(
        filter_candidates, tiles.select(*TILE_KEYS, "node").schema
    )
    candidate_vectors = candidates.join(nodes.select("node", "vector", "n"), "node")
    return candidate_vectors.groupBy(*TILE_KEYS).applyInArrow(
        verify_candidates, "node long, n_near long, root long"
    )


def _block_masks(tile: pa.Table, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    block = tile["node"].to_numpy() // block_size
    return block == tile["low_block"].to_numpy(), block == tile["high_block"].to_numpy()


def _verify_tile_pairs(tile: pa.Table, min_cosine: float, block_size: int) -> pa.Table:
    node = tile["node"].to_numpy()
    n_copies = tile["n"].to_numpy()
    vectors = (
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    quantised = quantise(vectors.ravel(), np.full(len(tile), vectors.shape[1]))
    # Scaling by a power of two keeps the squared norms finite and leaves cosines exactly unchanged.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)

    union_find = UnionFind(len(tile))
    n_near = np.zeros(len(tile), np.int64)
    chunk_size = max(MAX_COMPONENTS_PER_CHUNK // vectors.shape[1], 1)
    for left_rows, right_rows in find_candidate_pairs(
        quantised, *_block_masks(tile, block_size), min_cosine
    ):
        for start in range(0, len(left_rows), chunk_size):
            left = left_rows[start : start + chunk_size]
            right = right_rows[start : start + chunk_size]
            products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_match = (
                products / np.sqrt(squared_norms[left] * squared_norms[right])
                >= min_cosine
            )
            left, right = left[is_match], right[is_match]
            np.add.at(n_near, left, n_copies[right])
            np.add.at(n_near, right, n_copies[left])
            union_find.link(left, right)
    return pa.table(
        {"node": node, "n_near": n_near, "root": node[union_find.roots]}
    ).filter(n_near > 0)
