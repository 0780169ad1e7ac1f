"""Hamming distance search over 64-bit values by pairwise traversal of binary tries."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from heliovine.llm.batches import lengths_to_offsets, concat_ranges

# Maximum number of node pairs expanded at once. The rest go on a stack, for depth-first traversal.
MAX_FRONTIER = 1 << 16


class Tries(NamedTuple):
    """Path-compressed tries stored as arrays indexed by node. Roots come first, in input order.

    ``varying`` is a mask of the bits that differ among the values in a node's subtree, and is zero
    for a leaf. The children of an internal node are ``child`` and ``child + 1``.
    """

    values: np.ndarray
    first_row: np.ndarray
    varying: np.ndarray
    child: np.ndarray
    root: np.ndarray


def build_tries(values: np.ndarray, run_starts: np.ndarray) -> Tries:
    """Build one trie per run of distinct, sorted int64 ``values``, delimited by ``run_starts``."""
    values = values.view(np.uint64)
    start = run_starts
    size = np.diff(run_starts, append=len(values))
    root = np.arange(len(run_starts))
    levels, n_nodes = [], 0
    while len(start):
        offsets = lengths_to_offsets(size)[:-1]
        differences = values[concat_ranges(start, size)] ^ np.repeat(
            values[start], size
        )
        varying = np.bitwise_or.reduceat(differences, offsets)
        # A value matches the first on the top varying bit if flipping the varying bits raises their XOR.
        is_left = differences < differences ^ np.repeat(varying, size)
        n_left = np.add.reduceat(is_left, offsets, dtype=np.int64)
        is_internal = varying != 0
        n_nodes += len(start)
        levels.append(
            (start, varying, n_nodes + 2 * (np.cumsum(is_internal) - 1), root)
        )
        start = np.column_stack([start, start + n_left])[is_internal].ravel()
        size = np.column_stack([n_left, size - n_left])[is_internal].ravel()
        root = np.repeat(root[is_internal], 2)
    return Tries(values, *map(np.concatenate, zip(*levels)))


def find_pairs_within_distance(
    tries: Tries, left_roots: np.ndarray, right_roots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs within Hamming distance ``max_distance``, for each given pair of tries.

    A trie may be paired with itself. A node pair is pruned once its distance over the bits that are
    constant in both subtrees exceeds ``max_distance``.
    """
    is_self_pair = left_roots == right_roots
    first_children = tries.child[
        np.isin(tries.root, left_roots[is_self_pair]) & (tries.varying != 0)
    ]
    stack = [
        (first_children, first_children + 1),
        (left_roots[~is_self_pair], right_roots[~is_self_pair]),
    ]
    first_values = tries.values[tries.first_row]
    while stack:
        left, right = stack.pop()
        if len(left) > MAX_FRONTIER:
            stack.append((left[MAX_FRONTIER:], right[MAX_FRONTIER:]))
            left = left[:MAX_FRONTIER]
            right = right[:MAX_FRONTIER]
        varying = tries.varying[left] | tries.varying[right]
        in_range = (
            np.bitwise_count((first_values[left] ^ first_values[right]) & ~varying)
            <= max_distance
        )
        is_match = in_range & (varying == 0)
        should_expand = in_range & (varying != 0)
        yield tries.first_row[left[is_match]], tries.first_row[right[is_match]]

        left = left[should_expand]
        right = right[should_expand]
        if len(left):
            expand_left = tries.varying[left] >= tries.varying[right]
            children = tries.child[np.where(expand_left, left, right)]
            unexpanded = np.where(expand_left, right, left)
            stack.append(
                (np.concatenate([children, children + 1]), np.tile(unexpanded, 2))
            )
