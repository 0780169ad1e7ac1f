"""Parse published radiation files, given as one row per file with its content in ``csv_text``."""

from pyspark.sql import DataFrame

from heliovine.functions.csv_text import parse_field, header_positions
from heliovine.functions.numbers import parse_double
from heliovine.operators.columns import aliased_exprs, with_columns
from heliovine.operators.csv_records import parse_csv_records
from heliovine.operators.ranking import with_row_number
from heliovine.schemas import PUBLISHED_STATION_HEADERS, STATION_FIELDS, TABLE_SCHEMAS

PUBLISHED_FIELD_POSITIONS = header_positions("header", PUBLISHED_STATION_HEADERS)


def parse_station_records(
    files: DataFrame, positions: str = PUBLISHED_FIELD_POSITIONS
) -> DataFrame:
    """Parse files into one row per ``record``, with the station fields and a ``malformed`` flag.

    ``positions`` is a SQL expression that locates each field in the file's own ``header``. Missing
    columns, empty fields and numbers not in plain numeric format become null.
    """
    field_exprs = {
        name: parse_field(f"get(fields, positions[{index}])")
        for index, name in enumerate(STATION_FIELDS)
    }
    numeric_exprs = {
        name: parse_double(name)
        for name, data_type in STATION_FIELDS.items()
        if data_type == "double"
    }
    records = with_columns(parse_csv_records(files, positions=positions), **field_exprs)
    return with_columns(records, **numeric_exprs).drop("header", "positions", "fields")


def assign_line_numbers(records: DataFrame) -> DataFrame:
    """Convert :func:`parse_station_records` output to station lines, dropping malformed records.

    ``line_id`` is assigned in order of file name, file id and position in the file.
    """
    lines = records.filter("NOT malformed").selectExpr(
        *aliased_exprs(source_file="file_name"), "file_id", "line", *STATION_FIELDS
    )
    numbered = with_row_number(lines, "line_id", ["source_file", "file_id", "line"])
    return numbered.select(*TABLE_SCHEMAS["stations"])
