"""Split texts into segments by minimizer, so that identical windows always get the same anchor.

A window is a fixed-length substring at any byte offset of a text. Its anchor (minimizer) is the
short substring within it that has the lowest hash, the leftmost on a tie (Roberts et al., 2004),
and so depends only on the window's bytes. Adjacent windows usually share an anchor, and each such
run forms a segment.
"""

from typing import NamedTuple

import numpy as np

from heliovine.llm.batches import concat_ranges, run_start_mask, unaligned_view

MAX_ANCHOR_BYTES = 32

# Hash windows in chunks that fit in the CPU cache, regardless of text length.
CHUNK_BYTES = 1 << 15

# Odd multipliers for Fibonacci hashing: 2^32 and 2^64 divided by the golden ratio.
HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of windows that share an anchor, ordered by text and start offset."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    anchor_offset: np.ndarray

    def only(self, selection: np.ndarray | slice) -> "Segments":
        """Return the segments selected by a mask, index array or slice."""
        return Segments(*(field[selection] for field in self))


def find_segments(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Segments:
    """Split concatenated texts into segments. Windows never cross text boundaries.

    ``start`` is relative to the start of the text, and ``anchor_offset`` to that of the segment.
    ``anchor`` is a 64-bit hash of the anchor's bytes.
    """
    n_windows = len(data) - window_size + 1
    if n_windows <= 0:
        return Segments(*[np.empty(0, np.int64)] * len(Segments._fields))
    anchor_size = min(
        MAX_ANCHOR_BYTES, 1 << (max(window_size // 2, 8).bit_length() - 1)
    )
    lengths = np.diff(offsets)
    last_starts = offsets[1:] - window_size
    is_text_start = np.zeros(n_windows, bool)
    is_text_start[offsets[:-1][lengths >= window_size]] = True

    starts, anchors, previous_anchor = [], [], -1
    for chunk_start in range(0, n_windows, CHUNK_BYTES):
        positions = _find_anchor_positions(
            data[chunk_start : chunk_start + CHUNK_BYTES + window_size - 1],
            window_size,
            anchor_size,
        )
        is_new_anchor = run_start_mask(positions)
        is_new_anchor[0] = chunk_start + int(positions[0]) != previous_anchor
        boundaries = np.flatnonzero(
            is_new_anchor | is_text_start[chunk_start : chunk_start + CHUNK_BYTES]
        )
        starts.append(chunk_start + boundaries)
        anchors.append(chunk_start + positions[boundaries].astype(np.int64))
        previous_anchor = chunk_start + int(positions[-1])

    start = np.concatenate(starts)
    anchor_start = np.concatenate(anchors)
    text_ids = np.searchsorted(offsets, start, "right") - 1
    size = (
        np.minimum(np.append(start[1:], n_windows), last_starts[text_ids] + 1) - start
    )
    segments = Segments(
        text_ids,
        start - offsets[text_ids],
        size,
        _hash(data, anchor_start, anchor_size),
        anchor_start - start,
    )
    return segments.only(size > 0)


def segment_ordinals(segments: Segments) -> np.ndarray:
    """Return the zero-based index of each segment within its text."""
    return concat_ranges(0, np.bincount(segments.text))


def _find_anchor_positions(
    data: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return each window's anchor position, computing hashes and sliding minima by doubling."""
    hashes = unaligned_view(data, "<u4") * HASH_MULTIPLIER_32
    span = 4
    while span < anchor_size:
        hashes = (
            (hashes ^ (hashes >> 15))[:-span] + hashes[span:]
        ) * HASH_MULTIPLIER_32
        span *= 2
    minima = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_candidates = window_size - anchor_size + 1
    span = 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima.astype(np.uint32)


def _hash(data: np.ndarray, positions: np.ndarray, anchor_size: int) -> np.ndarray:
    words = unaligned_view(data, "<u8")
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, anchor_size, 8):
        hashes = (hashes ^ words[positions + offset]) * HASH_MULTIPLIER_64
        hashes ^= hashes >> 29
    return hashes.view(np.int64)
