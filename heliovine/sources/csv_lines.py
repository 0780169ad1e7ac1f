"""Splittable reader for review CSV files with one record per line.

Every CR or LF ends a line, even inside quotes, so results do not depend on split boundaries. A
line is well-formed if it is a complete, correctly quoted record with as many fields as the header
and an integer first field. All files under one path must have the same header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when

from heliovine.functions.csv_text import (
    QUOTED_PATTERN,
    parse_field,
    parse_fields,
    split_fields,
)
from heliovine.functions.text import literal
from heliovine.operators.columns import aliased_exprs, with_columns
from heliovine.schemas import EXTENDED_COLUMNS

INTEGER_PATTERN = "[+-]?[0-9]++"
STRICT_RECORD_PATTERN = (
    rf'\A(?:{INTEGER_PATTERN}|"{INTEGER_PATTERN}")(?:,(?:{QUOTED_PATTERN}|[^",]*+))*+\z'
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-empty line, with ``file``, ``row_no`` and the 13 raw fields.

    Malformed lines and header lines have their raw text in ``broken_line`` instead, and headers
    are flagged by ``is_header``. Fields that are empty or missing from the header are null.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True).filter("value <> ''")
    header, column_names = text_df.selectExpr(
        "value", parse_fields("value")
    ).first() or ("", [])

    fields_expr = f"if(rlike(value, {literal(STRICT_RECORD_PATTERN)}), {split_fields('value')}, NULL)"
    # explode() blocks predicate pushdown, so downstream filters do not split each line again.
    fields_df = text_df.selectExpr(
        "_metadata.file_path AS file", "value", f"explode(array({fields_expr})) fields"
    )
    row_no_expr = f"try_cast({parse_field('get(fields, 0)')} AS bigint)"
    numbered_df = with_columns(
        fields_df,
        row_no=f"if(array_size(fields) = {len(column_names)}, {row_no_expr}, NULL)",
    )
    column_exprs = {
        name: parse_field(
            f"get(fields, {column_names.index(name) if name in column_names else -1})"
        )
        for name in EXTENDED_COLUMNS
    }
    return numbered_df.selectExpr(
        "file",
        "row_no",
        *aliased_exprs(
            **{
                name: f"if(row_no IS NULL, NULL, {expr})"
                for name, expr in column_exprs.items()
            }
        ),
        "if(row_no IS NULL, value, NULL) AS broken_line",
        f"value = {literal(header)} AS is_header",
    )


def require_well_formed(lines_df: DataFrame) -> DataFrame:
    """Return the data records from the output of :func:`read_lines`, dropping header lines.

    A malformed line fails the job with an error that names its file.
    """
    malformed_error = raise_error(
        format_string("broken line in %s: %s", "file", "broken_line")
    )
    is_record = when(col("row_no").isNotNull(), True).when(col("is_header"), False)
    return lines_df.filter(is_record.otherwise(malformed_error)).drop(
        "file", "broken_line", "is_header"
    )
