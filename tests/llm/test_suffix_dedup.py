"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from heliovine.llm import queries
from heliovine.llm.batches import get_binary_buffers
from heliovine.llm.deep_shallow import suffix_ranks
from heliovine.llm.minimizers import find_segments
from heliovine.llm.suffix_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    to_multiset,
    make_df_with_extra_columns,
    make_edge_case_documents,
    generate_text,
    read_rows,
)


def reference_spans(rows, window):
    def sort_key(row):
        tiebreaker = xxhash.xxh64_intdigest((row[1] or "").encode(), 42) ^ 2**63
        return row[0] is None, row[0], tiebreaker

    seen, spans = set(), {}
    for row in sorted(set(rows), key=sort_key):
        data = (row[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans[row] = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
    return spans


def assert_matches_reference(spark, rows, window, **options):
    result_rows = find_duplicate_spans(
        make_df_with_extra_columns(spark, rows), window=window, **options
    ).collect()
    expected = reference_spans(rows, window)
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.spans))) for row in result_rows
    )
    assert actual == Counter((*row, expected[row]) for row in rows)
    assert_extra_columns_preserved(result_rows)


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 23, b"ab" * 9, b"\xff", b"\x00", b"b"]), max_size=60
    ),
    st.sampled_from([8, 13, 16, 17, 40, 100]),
    st.integers(1, 3),
)
def test_suffix_ranks_match_naive_sort(fragments, depth, n_buckets):
    data = b"".join(fragments) * 2 + bytes(depth)
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % n_buckets, data[start : start + depth]) for start in starts]
    ranks = suffix_ranks(
        np.frombuffer(data, np.uint8), starts, starts % n_buckets, depth
    )
    rank_by_key = {key: index for index, key in reversed(list(enumerate(sorted(keys))))}
    assert ranks.tolist() == [rank_by_key[key] for key in keys]


@pytest.mark.parametrize("window", [8, 20, 100])
def test_segments_cover_each_window_once_with_consistent_anchors(window):
    texts = [(text or "").encode() for _, text in make_edge_case_documents()]
    anchors, starts = {}, []
    for text_index, start, n_windows, anchor, offset in zip(
        *find_segments(*get_binary_buffers(pa.array(texts)), window)
    ):
        for shift in range(n_windows):
            starts.append((text_index, start + shift))
            content = texts[text_index][start + shift : start + shift + window]
            assert anchors.setdefault(content, (anchor, offset - shift)) == (
                anchor,
                offset - shift,
            )
    assert starts == [
        (i, s) for i, text in enumerate(texts) for s in range(len(text) - window + 1)
    ]


def test_edge_case_documents_match_reference(either_way):
    assert_matches_reference(either_way, make_edge_case_documents(), 100)


def test_splitting_skewed_buckets_does_not_change_result(spark):
    shared_passage_rows = [
        (
            9000 + i,
            f"{generate_text(i, 3)} {generate_text(2, 60)} {generate_text(i % 40, 9)}",
        )
        for i in range(300)
    ]
    assert_matches_reference(
        spark,
        make_edge_case_documents() + shared_passage_rows,
        100,
        max_bucket_segments=1,
    )


@pytest.mark.parametrize("max_bucket_segments", [1, 1000])
def test_overlapping_and_adjacent_spans_match_reference(spark, max_bucket_segments):
    rng = random.Random(0)
    rows = [
        (index, "".join(rng.choices("ab", k=rng.randrange(90)))) for index in range(60)
    ]
    assert_matches_reference(spark, rows, 13, max_bucket_segments=max_bucket_segments)


def test_span_removal_keeps_valid_utf8_and_drops_only_fully_duplicated_documents(spark):
    shared_text = generate_text(1, 40)
    rows = [
        (1, f"é{shared_text}é"),
        (2, f"one ©{shared_text}è two"),
        (3, shared_text),
        (4, None),
        (5, ""),
    ]
    result_df = remove_duplicate_spans(
        make_df_with_extra_columns(spark, rows).withColumnRenamed("size_", "spans")
    )
    assert to_multiset(result_df, "doc_id", "text") == Counter(
        [rows[0], (2, "one  two"), *rows[3:]]
    )
    assert result_df.first().spans == "size_"


def test_rejects_window_shorter_than_one_key(spark):
    with pytest.raises(ValueError):
        find_duplicate_spans(make_df_with_extra_columns(spark, []), window=7)


def test_repeated_passages_query_on_generated_corpus(spark, sample_dir):
    expected = Counter()
    for (doc_id, text), spans in reference_spans(
        read_rows(sample_dir, "documents", "doc_id", "text"), 100
    ).items():
        deduplicated = bytearray(data := (text or "").encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected[
            doc_id, len(data), len(data) - len(deduplicated), len(spans), digest
        ] += 1
    assert (
        Counter(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )
