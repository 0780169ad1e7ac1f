"""Word clustering with the exchange algorithm (Kneser and Ney, 1993) on a distributed bigram table.

The items to cluster are units with integer ids. Unit 0 marks text boundaries and is the only member
of class 0. Each table row holds a block of units with the counts of all their neighbours. In each
step, tasks find for every unit the class that most increases the likelihood of the class bigram
model. As in Uszkoreit and Brants (2008), only a fraction of those moves is applied, since each
assumes that all other units stay fixed. A step that lowers the likelihood is retried with half as
many moves.

The number of blocks grows with the number of units. Every task receives the current class of every
unit, which takes one byte per unit for up to 255 classes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliovine.llm.batches import run_start_mask
from heliovine.operators.columns import with_columns
from heliovine.session import shuffle_partitions
from heliovine.sources.scratch import store

UNIT_BITS = 31
UNIT_MASK = (1 << UNIT_BITS) - 1
MIN_BLOCKS = 512
BLOCK_UNITS = 1024

TOKENS_PER_FLUSH = 1 << 21
MOVE_FRACTION = 0.75
MAX_RETRIES = 4
MIN_GAIN_PER_TOKEN = 1e-4

# A key packs the unit, a direction bit (set if the neighbour precedes it), and the neighbour. Each
# row stores its delta-encoded keys and their counts as compressed int64 arrays.
BIGRAMS_SCHEMA = "block long, n_keys long, keys binary, counts binary"
CODEC = "zstd"

Batches = Iterator[pa.RecordBatch]


class Clustering(NamedTuple):
    """The class assignment of each unit and the matrix of class-to-class transition counts."""

    classes: np.ndarray
    transitions: np.ndarray

    @property
    def log_likelihood(self) -> float:
        """The training log-likelihood in nats, up to a constant independent of the clustering."""
        return float(
            _n_log_n(self.transitions).sum()
            - 2 * _n_log_n(self.transitions.sum(0)).sum()
        )


def count_bigrams(sequences: Iterable[np.ndarray], n_units: int) -> Batches:
    """Count the bigrams in a task's unit sequences, yielding rows of ``BIGRAMS_SCHEMA``."""
    buffer, n_buffered = [], 0
    for units in sequences:
        buffer.append(_encode_bigram_keys(units[:-1], units[1:]))
        n_buffered += len(units)
        if n_buffered >= TOKENS_PER_FLUSH:
            yield from _serialize_bigrams(np.concatenate(buffer), n_units)
            buffer, n_buffered = [], 0
    if buffer:
        yield from _serialize_bigrams(np.concatenate(buffer), n_units)


def replace_bigrams(old: np.ndarray, new: np.ndarray, n_units: int) -> Batches:
    """Yield count deltas that replace ``old`` bigrams with ``new``, each as (first, second) units."""
    yield from _serialize_bigrams(_encode_bigram_keys(*old), n_units, sign=-1)
    yield from _serialize_bigrams(_encode_bigram_keys(*new), n_units)


def cluster(
    bigram_counts: DataFrame, n_units: int, n_classes: int, max_steps: int
) -> Clustering:
    """Cluster units into classes 1 to ``n_classes``, using the bigram counts from all tasks.

    Stops after ``max_steps``, or once a step's gain is negligible. Any clustering gives a valid
    model; further steps only improve it.
    """
    if n_units > UNIT_MASK:
        raise ValueError(f"{n_units} units cannot be numbered in {UNIT_BITS} bits")
    bigram_table = store(_aggregate_blocks(bigram_counts, _n_blocks(n_units)))
    rng = np.random.default_rng(0)
    classes = np.zeros(n_units, np.min_scalar_type(n_classes))
    classes[1:] = rng.integers(n_classes, size=n_units - 1) + 1
    current = _evaluate_clustering(bigram_table, classes, n_classes + 1)
    for _ in range(max_steps):
        best_classes = _find_best_classes(bigram_table, current)
        units_to_move = rng.permutation(np.flatnonzero(best_classes != current.classes))
        previous = current
        current = _apply_moves(bigram_table, current, units_to_move, best_classes)
        gain = current.log_likelihood - previous.log_likelihood
        if gain <= MIN_GAIN_PER_TOKEN * current.transitions.sum():
            break
    return current


def exchange_gains(
    transitions: np.ndarray,
    unit_classes: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood of assigning each unit to each class, up to a per-unit constant.

    ``unit_classes`` holds each unit's current class. ``successors`` and ``predecessors`` count its
    neighbours by class, excluding itself, and ``self_loops`` counts how often it follows itself.
    """
    is_current = np.arange(len(transitions)) == unit_classes[:, None]
    row_gains = _row_gains(transitions, is_current, successors, predecessors)
    column_gains = _row_gains(transitions.T, is_current, predecessors, successors)
    intra_class = successors + predecessors + self_loops[:, None]
    diagonal_gains = _n_log_n_delta(
        np.diag(transitions) - intra_class * is_current, intra_class
    )
    unit_counts = (successors.sum(axis=1) + self_loops)[:, None]
    class_counts = transitions.sum(axis=1) - unit_counts * is_current
    return (
        row_gains
        + column_gains
        + diagonal_gains
        - 2 * _n_log_n_delta(class_counts, unit_counts)
    )


def _row_gains(
    transitions: np.ndarray,
    is_current: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
) -> np.ndarray:
    """Return, per unit and class, the gain in that class's transition row, excluding the diagonal.

    Outside the row and column of the unit's current class, a cell's gain depends only on the count
    added to it, so it is computed once for all units with the same count.
    """
    unit_classes = is_current.argmax(axis=1)
    inter_class = successors * ~is_current
    gains = _n_log_n_delta(
        transitions.T[unit_classes] - predecessors, successors[is_current][:, None]
    )

    unit, neighbour_class = np.nonzero(inter_class)
    keys = (
        inter_class[unit, neighbour_class].astype(np.int64) * len(transitions)
        + neighbour_class
    )
    keys, inverse = np.unique(keys, return_inverse=True)
    count, column = np.divmod(keys, len(transitions))
    cell_gains = _n_log_n_delta(transitions[:, column], count)
    cell_gains[column, np.arange(len(keys))] = 0
    run_starts = np.flatnonzero(run_start_mask(unit))
    gains[unit[run_starts]] += np.add.reduceat(
        cell_gains.take(inverse, axis=1), run_starts, axis=1
    ).T

    gains[is_current] = _n_log_n_delta(
        transitions[unit_classes] - inter_class, inter_class
    ).sum(axis=1)
    return gains


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _n_blocks(n_units: int) -> int:
    return max(MIN_BLOCKS, math.ceil(n_units / BLOCK_UNITS))


def _encode_bigram_keys(units: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    return units.astype(np.int64) << (UNIT_BITS + 1) | neighbours


def _serialize_block(block: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    return {
        "block": block,
        "n_keys": len(keys),
        "keys": pa.compress(np.diff(keys, prepend=0).tobytes(), CODEC, asbytes=True),
        "counts": pa.compress(counts.tobytes(), CODEC, asbytes=True),
    }


def _deserialize_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row in batch.to_pylist():
        key_deltas, counts = (
            np.frombuffer(pa.decompress(row[name], 8 * row["n_keys"], CODEC), np.int64)
            for name in ("keys", "counts")
        )
        yield row["block"], np.cumsum(key_deltas), counts


def _serialize_bigrams(bigrams: np.ndarray, n_units: int, sign: int = 1) -> Batches:
    forward, counts = np.unique(bigrams, return_counts=True)
    backward = (
        _encode_bigram_keys(forward & UNIT_MASK, forward >> (UNIT_BITS + 1))
        | 1 << UNIT_BITS
    )
    n_blocks = _n_blocks(n_units)
    for keys in (forward, backward):
        block = ((keys >> (UNIT_BITS + 1)) % n_blocks).astype(
            np.min_scalar_type(n_blocks)
        )
        order = np.argsort(block, kind="stable")
        parts = np.split(order, np.flatnonzero(run_start_mask(block[order])))[1:]
        if rows := [
            _serialize_block(int(block[part[0]]), keys[part], sign * counts[part])
            for part in parts
        ]:
            yield pa.RecordBatch.from_pylist(rows)


def _aggregate_blocks(bigram_counts: DataFrame, n_blocks: int) -> DataFrame:
    """Sum counts into one row per block, salting first if shuffle partitions outnumber blocks."""

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            blocks, batch_keys, batch_counts = zip(*_deserialize_blocks(batch))
            keys, counts = map(
                np.concatenate, ([keys, *batch_keys], [counts, *batch_counts])
            )
            order = np.argsort(keys, kind="stable")
            run_starts = np.flatnonzero(run_start_mask(keys[order]))
            keys = keys[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
        yield pa.RecordBatch.from_pylist(
            [_serialize_block(blocks[0], keys[counts != 0], counts[counts != 0])]
        )

    n_salts = math.ceil(shuffle_partitions(bigram_counts.sparkSession) / n_blocks)
    if n_salts > 1:
        salted = with_columns(
            bigram_counts, lane=f"pmod(xxhash64(keys, counts), {n_salts})"
        )
        bigram_counts = salted.groupBy("block", "lane").applyInArrow(
            merge_counts, BIGRAMS_SCHEMA
        )
    return bigram_counts.groupBy("block").applyInArrow(merge_counts, BIGRAMS_SCHEMA)


def _iter_block_contexts(batches: Batches, classes: np.ndarray, n_classes: int):
    """Yield (block, observed units, successors by class, predecessors by class, self-loops)."""
    n_blocks = _n_blocks(len(classes))
    for batch in batches:
        for block, keys, counts in _deserialize_blocks(batch):
            unit = keys >> (UNIT_BITS + 1)
            neighbour = keys & UNIT_MASK
            row = unit // n_blocks * 2 + (keys >> UNIT_BITS & 1)
            column = np.where(
                unit == neighbour, np.int64(n_classes), classes[neighbour]
            )
            cell = row * (n_classes + 1) + column
            shape = len(classes[block::n_blocks]), 2, n_classes + 1
            sums = np.bincount(cell, counts, math.prod(shape)).reshape(shape)
            observed = np.flatnonzero(sums.any(axis=(1, 2)))
            units = observed * n_blocks + block
            yield block, units, sums[observed, 0, :-1], sums[observed, 1, :-1], sums[
                observed, 0, -1
            ]


def _count_transitions(
    classes: np.ndarray, n_classes: int, batches: Batches
) -> Batches:
    transitions = np.zeros((n_classes, n_classes))
    for _, units, successors, _, self_loops in _iter_block_contexts(
        batches, classes, n_classes
    ):
        np.add.at(transitions, classes[units], successors)
        np.add.at(transitions, (classes[units], classes[units]), self_loops)
    cells = np.flatnonzero(transitions)
    yield pa.record_batch(
        {"cell": cells, "n": transitions.ravel()[cells].astype(np.int64)}
    )


def _evaluate_clustering(
    bigram_table: DataFrame, classes: np.ndarray, n_classes: int
) -> Clustering:
    partial_counts = bigram_table.mapInArrow(
        partial(_count_transitions, classes, n_classes), "cell long, n long"
    )
    cells, counts = partial_counts.groupBy("cell").sum("n").toArrow().columns
    transitions = np.zeros(n_classes**2, np.int64)
    transitions[cells.to_numpy()] = counts.to_numpy()
    return Clustering(classes, transitions.reshape(n_classes, n_classes))


def _find_best_classes_per_block(current: Clustering, batches: Batches) -> Batches:
    classes, transitions = current
    n_blocks = _n_blocks(len(classes))
    for block, units, *neighbour_counts in _iter_block_contexts(
        batches, classes, len(transitions)
    ):
        gains = exchange_gains(transitions, classes[units], *neighbour_counts)
        best_classes = classes[block::n_blocks].copy()
        best_classes[units // n_blocks] = np.where(
            units == 0, 0, gains[:, 1:].argmax(axis=1) + 1
        )
        yield pa.record_batch({"block": [block], "best": [best_classes.tobytes()]})


def _find_best_classes(bigram_table: DataFrame, current: Clustering) -> np.ndarray:
    """Return the best class for each unit, holding all other units fixed."""
    best_by_block = bigram_table.mapInArrow(
        partial(_find_best_classes_per_block, current), "block long, best binary"
    )
    best_classes = current.classes.copy()
    n_blocks = _n_blocks(len(current.classes))
    for row in best_by_block.toArrow().to_pylist():
        best_classes[row["block"] :: n_blocks] = np.frombuffer(
            row["best"], best_classes.dtype
        )
    return best_classes


def _apply_moves(
    bigram_table: DataFrame,
    current: Clustering,
    units_to_move: np.ndarray,
    best_classes: np.ndarray,
) -> Clustering:
    """Apply a prefix of the moves, halving it until the likelihood improves or retries run out."""
    n_moves = math.ceil(MOVE_FRACTION * len(units_to_move))
    for attempt in range(min(MAX_RETRIES, n_moves.bit_length())):
        classes = current.classes.copy()
        moved_units = units_to_move[: n_moves >> attempt]
        classes[moved_units] = best_classes[moved_units]
        candidate = _evaluate_clustering(
            bigram_table, classes, len(current.transitions)
        )
        if candidate.log_likelihood > current.log_likelihood:
            return candidate
    return current
