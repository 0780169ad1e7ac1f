"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader applies one header to all files, so files with differing headers are parsed
with regular expressions instead. All quantifiers are possessive, which avoids backtracking and
stack overflows regardless of field length.
"""

from collections.abc import Iterable

from heliovine.functions.text import literal

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
FIELD_PATTERN = f"(?:{QUOTED_PATTERN})?+{UNQUOTED_PATTERN}"
RECORD_PATTERN = (
    rf"(?:\A{BYTE_ORDER_MARK})?+({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def split_records(text: str) -> str:
    """Split CSV text into records, header first, dropping the BOM, line endings and empty lines."""
    return f"array_remove(regexp_extract_all({text}, {literal(RECORD_PATTERN)}), '')"


def split_fields(record: str) -> str:
    """Split a record into raw fields, preserving any enclosing quotes."""
    return (
        f"regexp_extract_all(concat(',', {record}), {literal(f',({FIELD_PATTERN})')})"
    )


def parse_field(field: str) -> str:
    """Unquote and unescape a raw field, returning null if it is empty."""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') AND endswith({field}, '"')
            THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""


def parse_fields(record: str) -> str:
    """Parse a record into an array of unquoted field values."""
    return f"transform({split_fields(record)}, field -> {parse_field('field')})"


def header_positions(header: str, column_names: Iterable[str]) -> str:
    """Return the zero-based index of each column in a header array, or -1 if it is missing."""
    name_literals = ", ".join(map(literal, column_names))
    return f"transform(array({name_literals}), name -> int(array_position({header}, name)) - 1)"
