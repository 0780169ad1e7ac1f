"""Write pages to WARC archives, and read archives back into complete payloads.

A long response is stored as an initial record plus ``continuation`` records, which can be spread
across files in any order. The reader groups them by origin id, sorts them by segment number and
validates the total length. Only then does it decode HTTP chunked transfer encoding, because chunk
boundaries are independent of segment boundaries. A ``revisit`` record gets the payload of the
response it refers to.

Corrupt data never fails a read and is never returned as a valid page: the row has a ``problem`` and
no payload. A truncated file yields the records before the truncation, plus one such error row.
"""

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    make_valid_utf8,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from heliovine.llm.batches import text_slices
from heliovine.llm.rows import to_utf8_bytes
from heliovine.llm.warc_format import (
    MalformedRecordError,
    escape_uri,
    format_record,
    format_response,
    parse_records,
    extract_response_payload,
    parse_unsigned_int,
)
from heliovine.operators.columns import with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import lookup_join, sized
from heliovine.sources.folders import Location
from heliovine.sources.scratch import store

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SLICE_BYTES = 4 << 20

# A gzip member ends with its little-endian uncompressed size, so below 16 MiB its last byte is
# zero. We strip it and Spark's text writer restores it as the line separator, giving standard gzip.
MEMBER_BYTES = (16 << 20) - 1

# A Spark row must be under 2 GiB. Leave headroom for the header fields stored with the block.
MAX_RECORD_BYTES = (2 << 30) - (16 << 20)

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "is_http": pa.bool_(),
        "origin_id": pa.string(),
        "segment": pa.int64(),
        "total_length": pa.int64(),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)
HEADER_COLUMNS = RECORD_SCHEMA.names[: RECORD_SCHEMA.get_field_index("origin_id")]
PAYLOAD_COLUMNS = ["payload", "payload_bytes", "payload_digest"]
HEADER_AGGREGATES = {
    "head": f"min(struct({', '.join(HEADER_COLUMNS)}))",
    "copies": "count(*)",
}


@dataclass(frozen=True)
class ArchiveLayout:
    """Write options. A file holds at most ``records_per_file * segment_bytes`` page bytes."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    records_per_file: int = 8192
    min_revisit_bytes: int = 100
    media_type: str = "text/html; charset=utf-8"
    compression_level: int = 1

    def __post_init__(self):
        if min(self.segment_bytes, self.chunk_bytes, self.records_per_file) < 1:
            raise ValueError("segments, chunks and files must have a positive size")


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write each row as a capture to ``.warc.gz`` files in a directory that must not exist yet.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as the response and the others as revisit records. Null ids sort last,
    and ties are broken by URL. Rows with the same id, URL and payload are the same capture, written
    once per row. A null payload is treated as empty, and a null id or URL is omitted.
    """
    rows = pages.select(
        col(id_column).alias("id"),
        make_valid_utf8(col(url_column).cast("string")).alias("url"),
        to_utf8_bytes(col(payload_column).cast("string")).alias("payload"),
    )
    rows = with_columns(
        rows,
        digest="sha2(payload, 256)",
        page="struct(id IS NULL AS nameless, id, url)",
    )
    revisit_candidates = rows.where(f"length(payload) >= {layout.min_revisit_bytes}")
    originals = aggregate_by(
        revisit_candidates, ["digest"], original="min(page)", n="count(*)"
    )
    captures = lookup_join(
        rows, originals.where("n > 1").drop("n"), ["digest"], "left"
    ).select(
        col("id").cast("string"),
        "url",
        "digest",
        "payload",
        _capture_name("page").alias("name"),
        when(col("original") != col("page"), _capture_name("original")).alias(
            "original"
        ),
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    gzip_members = captures.mapInArrow(
        partial(_compress_captures, layout, date), "value binary"
    )
    writer = gzip_members.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", layout.records_per_file).text(
        path, "none", lineSep="\0"
    )
    output_dir = Location(pages.sparkSession, path)
    for name in output_dir.glob("part-*.txt"):
        (output_dir / name).rename(f"{name.removesuffix('.txt')}.warc.gz")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw records of all ``.warc`` and ``.warc.gz`` files under a path.

    Each task loads one file at a time, and files must be smaller than 2 GiB.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    files = (
        spark.read.format("binaryFile").load(path, **options).select("path", "content")
    )
    return files.mapInArrow(_parse_files, from_arrow_schema(RECORD_SCHEMA))


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read one row per logical record, with ``payload``, ``payload_bytes`` and ``payload_digest``.

    ``refers_to`` is the ``page_id`` of the response that a revisit refers to. Duplicate records
    yield one row per occurrence. Segments totalling more than ``max_record_bytes`` (by default, the
    row size limit) yield a row with a ``problem``; :func:`read_records` still returns the
    individual segments.

    A first pass materializes the segments and revisits. All other records stream from their file to
    the result without being materialized or shuffled.
    """
    records = read_records(spark, path)
    is_standalone = expr("origin_id IS NULL AND record_type IS DISTINCT FROM 'revisit'")
    staged = store(records.where(~is_standalone))
    reassembled = store(
        reassemble_segments(staged.where("origin_id IS NOT NULL"), max_record_bytes)
    )
    full_records = (
        records.where(is_standalone).select(reassembled.columns).union(reassembled)
    )
    revisits = _resolve_revisits(
        staged.where("origin_id IS NULL").select(HEADER_COLUMNS), full_records
    )
    return (
        _decode_payloads(full_records)
        .unionByName(revisits, allowMissingColumns=True)
        .drop("is_http")
    )


def reassemble_segments(
    segments: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Concatenate each origin's materialized segments into one block, keeping the first's headers.

    Each origin is validated from its segment numbers, lengths and digests before any blocks are
    shuffled. Only the deduplicated segments of valid origins are collected, so a group holds at
    most ``max_record_bytes``, no matter how many segments reference its origin.
    """
    corrupt_origins = sized(_find_corrupt_origins(segments, max_record_bytes))
    valid_segments = lookup_join(
        segments,
        corrupt_origins.select("origin_id"),
        ["origin_id"],
        "anti",
        unshuffled=True,
    )
    distinct_segments = aggregate_by(
        valid_segments, ["origin_id", "segment", "block"], **HEADER_AGGREGATES
    )
    origins = aggregate_by(
        distinct_segments,
        ["origin_id"],
        parts="sort_array(collect_list(struct(segment, head, copies, block)))",
    )
    reassembled = origins.selectExpr(
        "parts[0].head AS head",
        "parts[0].copies AS copies",
        "binary(concat_ws('', cast(parts.block AS array<string>))) AS block",
        "string(NULL) AS problem",
    )
    error_rows = with_columns(corrupt_origins.rows, block="X''").select(
        reassembled.columns
    )
    exploded = with_columns(
        reassembled.union(error_rows), copy="explode(sequence(1, copies))"
    )
    return exploded.select("head.*", "block", "problem")


def _find_corrupt_origins(segments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return origins with a ``problem``, and the ``head`` and ``copies`` of their first segment."""
    with_digests = with_columns(
        segments, n_bytes="length(block)", digest="unhex(sha2(block, 256))"
    )
    dedup_keys = ["origin_id", "segment", "total_length", "n_bytes", "digest"]
    declared_length = "max_by(total_length, segment)"
    origins = aggregate_by(
        aggregate_by(with_digests, dedup_keys, **HEADER_AGGREGATES),
        ["origin_id"],
        opening="min(struct(segment IS DISTINCT FROM 1, segment, head, copies))",
        problem=f"""CASE
            WHEN count(DISTINCT segment) < count(segment) THEN 'segments contradict each other'
            WHEN count_if(segment >= 1) < count(*) OR max(segment) > count(*)
                THEN 'a segment is missing'
            WHEN {declared_length} IS NULL THEN 'the last segment is missing'
            WHEN {declared_length} <> sum(n_bytes) THEN 'segments do not add up to their total length'
            WHEN sum(n_bytes) > {max_record_bytes} THEN 'record is too large to be joined'
        END""",
    )
    corrupt_origins = origins.where("problem IS NOT NULL")
    return corrupt_origins.select(
        "origin_id", "opening.head", "opening.copies", "problem"
    )


def _resolve_revisits(revisits: DataFrame, records: DataFrame) -> DataFrame:
    """Join each revisit to the payload of the record it refers to in ``records``."""
    referenced_ids = (
        revisits.selectExpr("refers_to_record AS record_id").dropna().distinct()
    )
    targets = _decode_payloads(
        lookup_join(
            records, referenced_ids, ["record_id"], "left_semi", unshuffled=True
        )
    )
    originals = (
        targets.groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.min(
                struct("problem", col("page_id").alias("refers_to"), *PAYLOAD_COLUMNS)
            ).alias("one")
        )
        .select("refers_to_record", "one.*")
    )
    resolved = lookup_join(
        revisits, originals, ["refers_to_record"], "left", unshuffled=True
    )
    return with_columns(
        resolved, problem="if(payload_bytes IS NULL, 'no original to revisit', NULL)"
    )


def _decode_payloads(records: DataFrame) -> DataFrame:
    """Replace each block with its decoded payload."""
    result_type = pa.struct({"payload": pa.binary(), "problem": pa.string()})

    def decode_block(block: bytes, is_http: bool, problem: str | None) -> tuple:
        if problem:
            return None, problem
        try:
            return extract_response_payload(block) if is_http else block, None
        except MalformedRecordError as error:
            return None, str(error)

    @arrow_udf("payload binary, problem string")
    def decode_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for row_slice in text_slices(columns[0], SLICE_BYTES):
                yield pa.array(
                    map(decode_block, *(c[row_slice].to_pylist() for c in columns)),
                    result_type,
                )

    decoded = records.select(
        *HEADER_COLUMNS, decode_udf("block", "is_http", "problem").alias("decoded")
    )
    return with_columns(
        decoded.select(*HEADER_COLUMNS, "decoded.*"),
        payload_bytes="bigint(length(payload))",
        payload_digest="sha2(payload, 256)",
    )


def _capture_name(page_column: str) -> Column:
    """Build a deterministic key, so that task retries and revisits derive the same record id."""
    return concat("digest", to_json(page_column))


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_capture(capture: dict, layout: ArchiveLayout, date: str) -> Iterator[bytes]:
    record_id = _record_id(capture["name"])
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": capture["url"] and escape_uri(capture["url"]),
    }
    fields = {
        "WARC-Type": "revisit" if capture["original"] else "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Page-ID": capture["id"] and escape_uri(capture["id"]),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
    }
    if capture["original"]:
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(capture["original"]),
        }
        yield format_record(fields | revisit_fields, b"")
        return

    fields["Content-Type"] = "application/http; msgtype=response"
    block = format_response(capture["payload"], layout.media_type, layout.chunk_bytes)
    starts = range(0, len(block), layout.segment_bytes)
    for segment_number, start in enumerate(starts, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(f"{capture['name']}/{segment_number}"),
                **common_fields,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(starts) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(starts) > 1 else None
        yield format_record(fields, block[start : start + layout.segment_bytes])


def _compress_captures(
    layout: ArchiveLayout, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compress(record: bytes) -> bytes:
        chunks = (
            record[start : start + MEMBER_BYTES]
            for start in range(0, len(record), MEMBER_BYTES)
        )
        return b"".join(
            gzip.compress(chunk, layout.compression_level, mtime=0) for chunk in chunks
        )

    for batch in batches:
        for row_slice in text_slices(batch["payload"], SLICE_BYTES):
            lines = [
                compress(record)[:-1]
                for capture in batch[row_slice].to_pylist()
                for record in _format_capture(capture, layout, date)
            ]
            yield pa.record_batch({"value": pa.array(lines, pa.binary())})


def _describe_records(archive: str, content: bytes) -> Iterator[dict]:
    try:
        for fields, block in parse_records(content):
            default_origin_id = (
                fields.get("warc-record-id")
                if "warc-segment-number" in fields
                else None
            )
            yield {
                "archive": archive,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "page_id": fields.get("warc-page-id"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to_record": fields.get("warc-refers-to"),
                "is_http": fields.get("content-type", "")
                .lower()
                .startswith("application/http"),
                "origin_id": fields.get("warc-segment-origin-id", default_origin_id),
                "segment": parse_unsigned_int(fields.get("warc-segment-number")),
                "total_length": parse_unsigned_int(
                    fields.get("warc-segment-total-length")
                ),
                "block": block,
            }
    except MalformedRecordError as error:
        yield {"archive": archive, "block": b"", "problem": str(error)}


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for batch in batches:
        for archive, content in zip(batch["path"], batch["content"]):
            for record in _describe_records(archive.as_py(), content.as_py()):
                records.append(record)
                n_bytes += len(record["block"]) + len(record["archive"])
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
