"""Exact substring deduplication across a corpus, using a bucketed suffix array.

A window is the ``window``-byte substring starting at a given offset of a text. It is a duplicate if
the same substring occurs earlier: in a document with a smaller id, or at a smaller offset in the
same document.

1. Identical windows have identical anchors (see :mod:`heliovine.llm.minimizers`), so a window whose
   anchor is unique in the corpus cannot be a duplicate. Only the remaining candidate ranges are
   shuffled.
2. Their suffixes are bucketed by anchor, and each bucket is ordered with a deep-shallow sort.
   Identical windows get the same rank, and the earliest one per rank is the first occurrence.
3. Any part of a candidate range that is not a first occurrence is a duplicate. Matches are never
   joined back to individual duplicates, so a passage can appear in any number of documents.

A null text is treated as empty, and a text shorter than the window is left unchanged. Null ids sort
last. Rows with the same id and text count as one document and all get the same result; different
texts with the same id are ordered by their hash.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from heliovine.llm.batches import (
    get_binary_buffers,
    list_lengths,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
    text_slices,
    iter_and_release_memory,
    rebatch_by_group,
)
from heliovine.llm.deep_shallow import KEY_BYTES, suffix_ranks
from heliovine.llm.minimizers import find_segments, segment_ordinals
from heliovine.llm.rows import join_results, unpack_rows, pack_rows, to_utf8_bytes
from heliovine.operators.columns import with_columns
from heliovine.operators.joins import lookup_join, sized
from heliovine.sources.scratch import store

WINDOW_BYTES = 100
MAX_BUCKET_SEGMENTS = 1024

# Maximum windows per segment in each round of splitting, applied while a bucket remains skewed.
NARROWING_STEPS = (16, 4, 1)

# Segments overlap, so theirs is the largest shuffle. Run it in passes by anchor to use less disk.
N_PASSES = 2

SLICE_BYTES = 4 << 20
MAX_ID = 2**63 - 1

# Segment flags are packed into 64-bit masks: 32 flags in the low bits, the block index in the high.
FLAGS_PER_MASK = 32

DOCUMENT_KEYS = ["id", "text_hash"]
DOCUMENT_SCHEMA = "id long, text_hash long"
RUNS_SCHEMA = f"{DOCUMENT_SCHEMA}, start long, n_windows long"
SEGMENTS_SCHEMA = (
    f"{DOCUMENT_SCHEMA}, start long, anchor long, anchor_offset long, bytes binary"
)
SPANS_TYPE = "array<struct<start: long, end: long>>"

Batches = Iterator[pa.RecordBatch]


def find_duplicate_spans(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_BYTES,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Append ``spans``: the maximal byte ranges ``[start, end)`` covered by duplicate windows.

    A bucket with more than ``max_bucket_segments`` distinct segments is split using longer anchors.
    This bounds memory per task and does not affect the result.
    """
    if window < KEY_BYTES:
        raise ValueError(f"the window must have at least {KEY_BYTES} bytes")
    packed = pack_rows(
        documents,
        id=coalesce(col(id_column).cast("long"), lit(MAX_ID)),
        text_hash=xxhash64(to_utf8_bytes(text_column)),
        bytes=to_utf8_bytes(text_column),
    )
    candidates = store(_find_candidate_ranges(packed.drop("row"), window))
    first_occurrences = store(
        _find_first_occurrences(candidates, window, max_bucket_segments)
    )
    with_spans = join_results(
        packed.drop("bytes"),
        _build_duplicate_spans(candidates, first_occurrences, window),
        DOCUMENT_KEYS,
    )
    return unpack_rows(with_spans, spans=coalesce("spans", array().cast(SPANS_TYPE)))


def remove_spans(
    text: Column | str, spans: Column | str, whole_characters: bool
) -> Column:
    """Return the UTF-8 bytes of a text with the given spans removed.

    A span can start or end inside a multi-byte character; ``whole_characters`` also drops the
    remaining bytes of that character.
    """

    def strip_spans(data: bytes, row_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(offset for span in row_spans for offset in span.values()),
            len(data),
        ]
        chunks = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        if whole_characters and row_spans:
            chunks = [chunk.decode(errors="ignore").encode() for chunk in chunks]
        return b"".join(chunks)

    @arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in iter_and_release_memory(batches):
            for row_slice in text_slices(texts, SLICE_BYTES):
                cleaned = map(
                    strip_spans,
                    texts[row_slice].to_pylist(),
                    span_lists[row_slice].to_pylist(),
                )
                yield pa.array(cleaned, pa.binary())

    return remove_spans_udf(to_utf8_bytes(text), spans)


def remove_duplicate_spans(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_BYTES,
) -> DataFrame:
    """Remove duplicate spans from every text, and drop documents that are entirely duplicated.

    Texts remain valid UTF-8. Texts without duplicates are unchanged, including null and empty ones.
    """
    packed = pack_rows(documents, id=col(id_column), text=col(text_column))
    with_spans = find_duplicate_spans(packed, "id", "text", window)
    spans, text = col("spans"), col("text")
    first_span = get(spans, 0)
    is_fully_duplicated = (first_span["end"] - first_span["start"]).eqNullSafe(
        octet_length(to_utf8_bytes(text))
    )
    cleaned_text = remove_spans(text, spans, whole_characters=True).cast("string")
    updated_row = col("row").withField(
        f"`{text_column}`", when(text.isNotNull(), cleaned_text)
    )
    return unpack_rows(
        with_spans.filter(~is_fully_duplicated).withColumn("row", updated_row)
    )


def _find_candidate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return the maximal runs of windows whose anchors occur more than once, with their bytes."""
    anchors = texts.mapInArrow(
        partial(_list_anchors, window), f"{DOCUMENT_SCHEMA}, anchor long, ordinal long"
    )
    position_aggs = [F.min(name).alias(name) for name in (*DOCUMENT_KEYS, "ordinal")]
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(count("*").alias("n"), *position_aggs)
        .filter("n = 1")
    )
    masks = (
        unique_anchors.groupBy(
            *DOCUMENT_KEYS, expr(f"ordinal DIV {FLAGS_PER_MASK} AS block")
        )
        .agg(expr(f"bit_or(1L << int(ordinal % {FLAGS_PER_MASK})) AS flags"))
        .groupBy(*DOCUMENT_KEYS)
        .agg(expr(f"collect_list((block << {FLAGS_PER_MASK}) | flags) AS unique_masks"))
    )
    return join_results(texts, store(masks), DOCUMENT_KEYS).mapInArrow(
        partial(_extract_candidate_ranges, window), f"{RUNS_SCHEMA}, bytes binary"
    )


def _find_first_occurrences(
    candidates: DataFrame, window: int, max_bucket_segments: int
) -> DataFrame:
    """Return the runs of windows within the candidate ranges that are first occurrences."""
    passes = (
        candidates.mapInArrow(
            partial(_extract_segments, window, pass_index), SEGMENTS_SCHEMA
        )
        for pass_index in range(N_PASSES)
    )
    segments = reduce(
        DataFrame.union, (store(_deduplicate_segments(pass_df)) for pass_df in passes)
    )
    return (
        _split_skewed_buckets(segments, window, max_bucket_segments)
        .repartition("anchor")
        .sortWithinPartitions("anchor", *DOCUMENT_KEYS, "start")
        .mapInArrow(partial(_sort_buckets, window), RUNS_SCHEMA)
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest of identical segments, since only it can contain first occurrences.

    With partial aggregation, each task shuffles only one copy.
    """
    content_columns = ["anchor", "anchor_offset", "bytes"]
    earliest = F.min(struct(*DOCUMENT_KEYS, "start")).alias("place")
    return (
        segments.groupBy(*content_columns)
        .agg(earliest)
        .select("place.*", *content_columns)
    )


def _split_skewed_buckets(
    segments: DataFrame, window: int, max_segments: int
) -> DataFrame:
    """Split skewed buckets by repeatedly extending their anchors, up to a full window."""
    balanced = segments.limit(0)
    for n_windows in NARROWING_STEPS:
        skewed_buckets = sized(
            segments.groupBy("anchor").count().filter(f"count > {max_segments}")
        )
        if not skewed_buckets.n_bytes:
            break
        flagged = lookup_join(
            segments, skewed_buckets, ["anchor"], "left", unshuffled=True
        )
        balanced = balanced.unionByName(flagged.filter("count IS NULL").drop("count"))
        split_segments = _extend_anchors(
            flagged.filter("count IS NOT NULL"), window, n_windows
        )
        segments = store(_deduplicate_segments(split_segments))
    return balanced.unionByName(segments)


def _extend_anchors(segments: DataFrame, window: int, n_windows: int) -> DataFrame:
    """Split segments into bands of up to ``n_windows`` windows, by distance from the anchor.

    All windows in a band share the bytes around the anchor, which become the band's new anchor. The
    band and these bytes depend only on the window, so identical windows stay in the same bucket.
    """
    min_distance = f"anchor_offset - (length(bytes) - {window})"
    band_expr = f"explode(sequence(({min_distance}) DIV {n_windows}, anchor_offset DIV {n_windows}))"
    banded = with_columns(
        with_columns(segments, band=band_expr),
        high=f"anchor_offset - band * {n_windows}",
    )
    shared_bytes = f"substring(bytes, high + 1, {window - n_windows + 1})"
    return with_columns(banded, low=f"greatest(high - {n_windows - 1}, 0)").selectExpr(
        *DOCUMENT_KEYS,
        "start + low AS start",
        f"xxhash64(anchor, band, {shared_bytes}) AS anchor",
        "anchor_offset - low AS anchor_offset",
        f"substring(bytes, low + 1, high - low + {window}) AS bytes",
    )


def _build_duplicate_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Subtract first occurrences from the candidate ranges and convert the rest to byte spans.

    First occurrences lie within the candidate ranges and do not overlap, so the endpoints that
    occur an odd number of times are alternately the starts and ends of the duplicate runs.
    """
    runs = candidates.drop("bytes").distinct().unionByName(first_occurrences)
    endpoints = runs.selectExpr(
        *DOCUMENT_KEYS, "explode(array(start, start + n_windows)) AS edge"
    )
    edges = endpoints.groupBy(*DOCUMENT_KEYS, "edge").count().filter("count % 2 = 1")
    per_document = edges.groupBy(*DOCUMENT_KEYS).agg(
        expr("sort_array(collect_list(edge)) AS edges")
    )
    adjacent_run_edge = "get(edges, if(i % 2 = 0, i - 1, i + 1))"
    merged_edges = f"filter(edges, (edge, i) -> coalesce(abs(edge - {adjacent_run_edge}) >= {window}, true))"
    starts, stops = (
        f"filter({merged_edges}, (edge, i) -> i % 2 = {parity})" for parity in (0, 1)
    )
    to_span = (
        f"(start, stop) -> named_struct('start', start, 'end', stop + {window - 1})"
    )
    return per_document.selectExpr(
        *DOCUMENT_KEYS, f"zip_with({starts}, {stops}, {to_span}) AS spans"
    )


def _segment_batches(batches: Batches, window: int):
    for batch in iter_and_release_memory(batches):
        for row_slice in text_slices(batch["bytes"], SLICE_BYTES):
            yield batch[row_slice], find_segments(
                *get_binary_buffers(batch["bytes"][row_slice]), window
            )


def _rows(source: pa.RecordBatch, indices: np.ndarray, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        {name: source[name].take(indices) for name in DOCUMENT_KEYS} | columns
    )


def _substrings(
    texts: pa.Array, text_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = get_binary_buffers(texts)
    data, buffer_starts = data.tobytes(), offsets[text_indices] + starts
    bounds = zip(buffer_starts.tolist(), (buffer_starts + lengths).tolist())
    return pa.array([data[start:end] for start, end in bounds], pa.binary())


def _list_anchors(window: int, batches: Batches) -> Batches:
    for texts, segments in _segment_batches(batches, window):
        yield _rows(
            texts,
            segments.text,
            anchor=segments.anchor,
            ordinal=segment_ordinals(segments),
        )


def _extract_candidate_ranges(window: int, batches: Batches) -> Batches:
    for texts, segments in _segment_batches(batches, window):
        masks = texts["unique_masks"].flatten().to_numpy()
        mask_text_indices = list_parent_indices(list_lengths(texts["unique_masks"]))
        segment_offsets = lengths_to_offsets(
            np.bincount(segments.text, minlength=len(texts))
        )
        mask_offsets = segment_offsets[mask_text_indices] + FLAGS_PER_MASK * (
            masks >> FLAGS_PER_MASK
        )
        mask_indices, bit_indices = np.nonzero(
            masks[:, None] >> np.arange(FLAGS_PER_MASK) & 1
        )
        is_candidate = np.ones(len(segments.text), bool)
        is_candidate[mask_offsets[mask_indices] + bit_indices] = False

        run_starts = np.flatnonzero(run_start_mask(segments.text, is_candidate))
        n_windows = np.add.reduceat(segments.n_windows, run_starts)[
            is_candidate[run_starts]
        ]
        runs = segments.only(run_starts[is_candidate[run_starts]])
        content = _substrings(
            texts["bytes"], runs.text, runs.start, n_windows + window - 1
        )
        yield _rows(
            texts, runs.text, start=runs.start, n_windows=n_windows, bytes=content
        )


def _extract_segments(window: int, wave: int, batches: Batches) -> Batches:
    batch_size = max(SLICE_BYTES // window, 1)
    for candidates, segments in _segment_batches(batches, window):
        segments = segments.only(segments.anchor % N_PASSES == wave)
        for offset in range(0, len(segments.text), batch_size):
            chunk = segments.only(slice(offset, offset + batch_size))
            lengths = chunk.n_windows + window - 1
            yield _rows(
                candidates,
                chunk.text,
                start=candidates["start"].to_numpy()[chunk.text] + chunk.start,
                anchor=chunk.anchor,
                anchor_offset=chunk.anchor_offset,
                bytes=_substrings(
                    candidates["bytes"], chunk.text, chunk.start, lengths
                ),
            )


def _sort_buckets(window: int, batches: Batches) -> Batches:
    """Sort the suffixes in each bucket and yield the runs of first occurrences.

    Segments must be ordered by anchor, then by position in the corpus.
    """
    for segments, anchor_indices in rebatch_by_group(batches, ["anchor"]):
        data, offsets = get_binary_buffers(segments["bytes"])
        n_windows = np.diff(offsets) - window + 1
        segment_indices = list_parent_indices(n_windows)
        window_offsets = concat_ranges(0, n_windows)
        # Identical windows also have their anchor at the same offset from the window start.
        buckets = (anchor_indices * window + segments["anchor_offset"].to_numpy())[
            segment_indices
        ] - window_offsets
        ranks = suffix_ranks(
            data, offsets[segment_indices] + window_offsets, buckets, window
        )

        suffixes = np.arange(len(ranks))
        earliest = np.full(len(ranks), len(ranks))
        np.minimum.at(earliest, ranks, suffixes)
        is_first = earliest[ranks] == suffixes
        run_starts = np.flatnonzero(run_start_mask(segment_indices, is_first))
        lengths = np.diff(run_starts, append=len(ranks))[is_first[run_starts]]
        run_starts = run_starts[is_first[run_starts]]
        starts = (
            segments["start"].to_numpy()[segment_indices[run_starts]]
            + window_offsets[run_starts]
        )
        yield _rows(
            segments, segment_indices[run_starts], start=starts, n_windows=lengths
        )
