"""Tests for WARC archives: lossless round trips and handling of hand-built corrupt files."""

import gzip
import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliovine.llm import queries
from heliovine.llm.warc import (
    ArchiveLayout,
    read_archives,
    read_records,
    reassemble_segments,
    write_archives,
)
from heliovine.llm.warc_format import (
    MalformedRecordError,
    format_record,
    format_response,
    parse_records,
    extract_response_payload,
)
from tests.llm.corpora import (
    to_multiset,
    make_df_with_extra_columns,
    generate_text,
    read_rows,
)

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def segments(record_id, payload):
    block = format_response(payload, "text/plain", 7)
    segment_blocks = [block[start : start + 40] for start in range(0, len(block), 40)]
    first_header = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation_header = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    headers = [
        first_header,
        *[continuation_header] * (len(segment_blocks) - 2),
        continuation_header | {"WARC-Segment-Total-Length": len(block)},
    ]
    return [
        (h | {"WARC-Segment-Number": n}, b)
        for n, (h, b) in enumerate(zip(headers, segment_blocks), 1)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\r\n", b"0", b"\n", b"\xff", b"WARC/1.1"])),
    st.integers(1, 20),
)
def test_payloads_containing_delimiters_round_trip(fragments, chunk_bytes):
    record = format_record(
        {}, format_response(b"".join(fragments), "text/plain", chunk_bytes)
    )
    payloads = [
        extract_response_payload(block) for _, block in parse_records(record * 2)
    ]
    assert payloads == [b"".join(fragments)] * 2


def test_chunk_extensions_and_trailers_are_dropped():
    body = b"2;a=b\r\nab\r\nA\n0123456789\n0\r\nX: y\r\n\r\n"
    assert extract_response_payload(CHUNKED_RESPONSE_HEADER + body) == b"ab0123456789"


# These bodies are intentionally malformed.
@pytest.mark.parametrize(
    "body", [b"", b"5\r\nab", b"1\r\nab\r\n0\r\n", b"x\r\n", b"f" * 40 + b"\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(MalformedRecordError):
        extract_response_payload(CHUNKED_RESPONSE_HEADER + body)


def test_parses_folded_and_lowercase_header_fields():
    record = b"WARC/1.0\r\nNote: one\r\n two\r\ncontent-length: 1\r\n\r\nx\r\n\r\n"
    ((fields, block),) = parse_records(record)
    assert (fields["note"], block) == ("one two", b"x")


def test_segmented_pages_round_trip_across_multiple_files(either_way, tmp_path):
    page = generate_text(1, 400)
    threshold_page = "é" * 50
    short_pages = ["x" * 99, "x" * 99, None, ""]
    cases = [
        ((5, "http://a.example/\r\nWARC-Type: x", page), "revisit", "-1"),
        ((-1, None, page), "response", None),
        ((-1, None, page), "response", None),
        ((None, "", page), "revisit", "-1"),
        ((6, "u", threshold_page), "response", None),
        ((7, "u", threshold_page), "revisit", "6"),
        *(((i, "u", html), "response", None) for i, html in enumerate(short_pages, 8)),
        ((20, "u", "WARC/1.1\r\n\r\n\0" + generate_text(2, 3000)), "response", None),
    ]
    pages_df = make_df_with_extra_columns(
        either_way, [row for row, *_ in cases], "page_id long, url string, html string"
    )
    layout = ArchiveLayout(segment_bytes=333, chunk_bytes=100, records_per_file=7)
    write_archives(pages_df, str(tmp_path / "crawl"), layout=layout)
    rows = read_archives(either_way, str(tmp_path / "crawl")).collect()
    assert to_multiset(
        rows, "page_id", "payload", "record_type", "refers_to"
    ) == Counter(
        (None if i is None else str(i), (html or "").encode(), *rest)
        for (i, _, html), *rest in cases
    )
    files = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "crawl").glob("*.warc.gz")
    ]
    assert len(files) > 10 and all(
        file.startswith(b"WARC/1.1\r\n") for file in files if file
    )


def test_corrupt_records_are_reported_without_affecting_valid_records(spark, tmp_path):
    # All of these records are synthetic, and most are intentionally corrupted.
    payload = bytes(range(256))
    valid, missing_middle, missing_first, missing_last, wrong_length, conflicting = (
        segments(record_id, payload) for record_id in "abcdef"
    )
    wrong_length[2] = (wrong_length[2][0], b"")
    orphan_revisit = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "g",
        "WARC-Refers-To": "b",
    }
    records = [
        *valid,
        valid[3],
        *missing_middle[:2],
        *missing_middle[3:],
        *missing_first[1:],
        *missing_last[:-1],
        *wrong_length,
        *conflicting,
    ]
    records = [
        format_record(*record)
        for record in [*records, (conflicting[1][0], b"?"), (orphan_revisit, b"")]
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "one.warc").write_bytes(b"".join(records[::2]) + records[0][:30])
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    (tmp_path / "three.warc.gz").write_bytes(gzip.compress(records[0])[:15])

    rows = read_archives(spark, str(tmp_path)).collect()
    assert [bytes(row.payload) for row in rows if row.payload is not None] == [payload]
    assert to_multiset(rows, "record_id", "problem") == Counter(
        [
            ("a", None),
            ("b", "a segment is missing"),
            (None, "a segment is missing"),
            ("d", "the last segment is missing"),
            ("e", "segments do not add up to their total length"),
            ("f", "segments contradict each other"),
            ("g", "no original to revisit"),
            (None, "record is cut short"),
            (None, "damaged compression"),
        ]
    )


def test_invalid_and_oversized_records_are_reported_without_reassembly(
    either_way, tmp_path
):
    # These records are synthetic, and all but the first are intentionally corrupt or oversized.
    valid, conflicting, non_numeric, zero_numbered = (
        segments(record_id, b"ab" * 60) for record_id in "abcd"
    )
    conflicting_copies = [
        (conflicting[1][0], b"%040d" % number) for number in range(3000)
    ]
    (
        non_numeric[1][0]["WARC-Segment-Number"],
        zero_numbered[1][0]["WARC-Segment-Number"],
    ) = ("two", 0)
    records = [
        *valid * 2,
        *conflicting,
        *conflicting_copies,
        *non_numeric,
        *zero_numbered,
        *segments("e", b"x" * 1000),
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join(format_record(*record) for record in records)
    )

    reassembled_df = reassemble_segments(
        read_records(either_way, str(tmp_path)), max_record_bytes=1000
    )
    assert to_multiset(reassembled_df, "record_id", "block", "problem") == {
        ("a", b"".join(block for _, block in valid), None): 2,
        ("b", b"", "segments contradict each other"): 1,
        ("c", b"", "a segment is missing"): 1,
        ("d", b"", "a segment is missing"): 1,
        ("e", b"", "record is too large to be joined"): 1,
    }


def test_archive_round_trip_query_on_generated_pages(spark, sample_dir):
    expected, first_id_by_payload = Counter(), {}
    for page_id, html in sorted(read_rows(sample_dir, "pages", "page_id", "html")):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_ref,
            None,
        ] += 1
    assert (
        Counter(map(tuple, queries.archive_round_trip(spark, sample_dir).collect()))
        == expected
    )
