"""Parse and validate reviews delivered as whole CSV files.

The input has one row per file, with its contents in ``csv_text``. Each file has its own header.
Any other columns, such as ``file_id``, are passed through.
"""

from pyspark.sql import DataFrame

from heliovine.functions.csv_text import parse_field, header_positions
from heliovine.functions.numbers import is_plain_number
from heliovine.operators.columns import with_columns
from heliovine.operators.csv_records import parse_csv_records
from heliovine.operators.grouping import aggregate_by
from heliovine.plans.reviews import rejection_reason
from heliovine.schemas import EXTENDED_COLUMNS


def parse_review_records(files: DataFrame, spread: bool = False) -> DataFrame:
    """Return one row per ``record`` with its thirteen raw fields, mapped by its file's header.

    See :func:`heliovine.operators.csv_records.parse_csv_records` for ``malformed`` and ``spread``.
    """
    records = parse_csv_records(
        files, spread, positions=header_positions("header", EXTENDED_COLUMNS)
    )
    field_exprs = {
        name: parse_field(f"get(fields, positions[{index}])")
        for index, name in enumerate(EXTENDED_COLUMNS)
    }
    return with_columns(records, **field_exprs).drop(
        "line", "header", "positions", "fields"
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the well-formed records from :func:`parse_review_records` as raw review rows."""
    return records.filter("NOT malformed").drop("record", "malformed")


def malformed(records: DataFrame) -> DataFrame:
    """Return the raw text of the malformed records from :func:`parse_review_records`."""
    return records.filter("malformed").drop("malformed", *EXTENDED_COLUMNS)


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add the ``reason`` a record is rejected, or null if it is a valid review."""
    reason = f"CASE malformed WHEN true THEN 'malformed' WHEN false THEN {rejection_reason()} END"
    return with_columns(records, reason=reason)


def ledger(validated_records: DataFrame) -> DataFrame:
    """Count each file's records by the outcome of :func:`with_rejection_reason`."""
    return aggregate_by(
        validated_records,
        ["file_id"],
        n_records="count(malformed)",
        n_malformed="count_if(malformed)",
        n_invalid="count_if(NOT malformed AND reason IS NOT NULL)",
        n_valid="count_if(NOT malformed AND reason IS NULL)",
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer each file's column types from all the values in its well-formed records."""
    cells = parse_csv_records(files).selectExpr(
        "file_id",
        "if(malformed, NULL, fields) AS fields",
        # With an inner explode, Spark would parse each file again to check that it has a header.
        "posexplode_outer(header) AS (index, column_name)",
    )
    inferred_type = f"""CASE
        WHEN bool_and({is_plain_number("value")}) IS NOT TRUE THEN 'string'
        WHEN bool_or(contains(value, '.')) THEN 'double'
        ELSE 'integer'
    END"""
    return aggregate_by(
        with_columns(
            cells, position="index + 1", value=parse_field("get(fields, index)")
        ),
        ["file_id", "position", "column_name"],
        inferred_type=inferred_type,
        n_values="count(value)",
    ).filter("position IS NOT NULL")
