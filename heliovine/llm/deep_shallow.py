"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across buckets.

Multikey quicksort separates most suffixes within their first bytes. Those still tied at a shallow
depth probably share a long prefix, so each such group is sorted with a blind trie, which needs one
full comparison per suffix. All groups advance in lockstep, so each step is one array operation.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from heliovine.llm.batches import run_start_mask, unaligned_view

KEY_BYTES = 8
SHALLOW_DEPTH = 16

# Building a trie takes one step per suffix, so quicksort keeps partitioning larger groups.
MAX_TRIE_SUFFIXES = 32

LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's zero-based rank, ordered by bucket and then its first ``depth`` bytes.

    Suffixes share the lowest rank of their group if and only if both sort keys are equal, and
    sorting by rank gives the suffix array. Every suffix must be at least ``depth`` bytes long, and
    ``depth`` must be at least ``KEY_BYTES``.
    """
    bucket_sizes = np.bincount(buckets)
    ranks = (np.cumsum(bucket_sizes) - bucket_sizes)[buckets]
    deep = _multikey_quicksort(data, starts, ranks, depth)
    if len(deep):
        deep = deep[np.argsort(ranks[deep], kind="stable")]
        tries = _BlindTries(data, starts[deep] + SHALLOW_DEPTH, depth - SHALLOW_DEPTH)
        ranks[deep] += tries.rank_within(ranks[deep])
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Refine ``ranks`` in place by three-way partitioning and return the suffixes to trie-sort."""
    keys, n = unaligned_view(data, ">u8"), len(ranks)
    pivots = np.zeros(n, np.uint64)
    tied = np.flatnonzero(np.bincount(ranks, minlength=n)[ranks] > 1)
    # The last member of a group is its pivot, so shuffling randomises the pivots.
    active = np.random.default_rng(0).permutation(tied)
    n_matched = np.zeros(len(active), np.int64)
    deep = [active[:0]]
    while len(active):
        group = ranks[active]
        key = keys[starts[active] + np.minimum(n_matched, depth - KEY_BYTES)].astype(
            np.uint64
        )
        pivots[group] = key
        less = key < pivots[group]
        greater = key > pivots[group]
        equal = ~(less | greater)
        n_less = np.bincount(group[less], minlength=n)[group]
        n_equal = np.bincount(group[equal], minlength=n)[group]
        ranks[active] = group = group + ~less * n_less + greater * n_equal
        n_matched += KEY_BYTES * equal

        group_size = np.bincount(group, minlength=n)[group]
        unsorted = (group_size > 1) & (n_matched < depth)
        use_trie = (n_matched >= SHALLOW_DEPTH) & (group_size <= MAX_TRIE_SUFFIXES)
        deep.append(active[unsorted & use_trie])
        active = active[unsorted & ~use_trie]
        n_matched = n_matched[unsorted & ~use_trie]
    return np.concatenate(deep)


class _BlindTries:
    """Binary tries whose nodes store only the bit position at which they branch.

    Node ``i`` is the leaf for string ``i``, and node ``n + i`` is the internal node created by
    inserting it. A node's children are in slots ``2 * node`` and ``2 * node + 1``. Leaves have no
    children, so the slot of a trie's first leaf is reused as its root pointer.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, length: int):
        self.data = data
        self.starts = starts
        self.n = len(starts)
        self.strings = sliding_window_view(data, length)
        self.end = 8 * length
        self.branch_bit = np.full(2 * self.n, self.end)
        self.n_below = np.ones(2 * self.n, np.int64)
        self.slots = np.arange(4 * self.n) // 2
        self.leaf = np.arange(self.n)

    def rank_within(self, groups: np.ndarray) -> np.ndarray:
        """Return, for each string, the number of smaller strings in its run of equal ``groups``."""
        group_starts = np.flatnonzero(run_start_mask(groups))
        group_sizes = np.diff(group_starts, append=self.n)
        for offset in range(1, group_sizes.max()):
            active_starts = group_starts[group_sizes > offset]
            self._insert(active_starts + offset, 2 * active_starts)
        return self._walk_in_order(self.slots[2 * group_starts])[self.leaf]

    def _insert(self, strings: np.ndarray, roots: np.ndarray) -> None:
        leaf_slots = self._descend(
            strings, roots, np.full(len(strings), self.end), added=0
        )
        split_bit = self._first_difference(strings, self.slots[leaf_slots])
        slots = self._descend(strings, roots, split_bit, added=1)
        subtrees = self.slots[slots]

        equal = split_bit == self.end
        self.leaf[strings[equal]] = subtrees[equal]
        self.n_below[subtrees[equal]] += 1

        strings, split_bit, slots, subtrees = (
            array[~equal] for array in (strings, split_bit, slots, subtrees)
        )
        parents = self.n + strings
        side = self._bit(strings, split_bit)
        self.branch_bit[parents] = split_bit
        self.n_below[parents] = self.n_below[subtrees] + 1
        self.slots[2 * parents + side] = strings
        self.slots[2 * parents + 1 - side] = subtrees
        self.slots[slots] = parents

    def _descend(
        self, strings: np.ndarray, roots: np.ndarray, stop_bit: np.ndarray, added: int
    ) -> np.ndarray:
        """Return the first slot on each string's path that branches at or after ``stop_bit``."""
        slots = roots.copy()
        active = np.arange(len(strings))
        while len(active):
            nodes = self.slots[slots[active]]
            should_descend = self.branch_bit[nodes] < stop_bit[active]
            active = active[should_descend]
            nodes = nodes[should_descend]
            self.n_below[nodes] += added
            slots[active] = 2 * nodes + self._bit(
                strings[active], self.branch_bit[nodes]
            )
        return slots

    def _bit(self, strings: np.ndarray, position: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[strings] + (position >> 3)] >> (7 - (position & 7))
            & 1
        )

    def _first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        differences = self.strings[self.starts[left]] ^ self.strings[self.starts[right]]
        byte_index = (differences != 0).argmax(axis=1)
        diff_bits = differences[np.arange(len(left)), byte_index]
        return np.where(
            diff_bits == 0, self.end, 8 * byte_index + LEADING_ZEROS[diff_bits]
        )

    def _walk_in_order(self, nodes: np.ndarray) -> np.ndarray:
        """Return, for each node, the number of strings to its left in its trie."""
        n_before = np.zeros(2 * self.n, np.int64)
        while len(nodes := nodes[nodes >= self.n]):
            left = self.slots[2 * nodes]
            right = self.slots[2 * nodes + 1]
            n_before[left] = n_before[nodes]
            n_before[right] = n_before[nodes] + self.n_below[left]
            nodes = np.concatenate([left, right])
        return n_before
