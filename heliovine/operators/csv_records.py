"""Parsing of whole CSV files, stored in a text column, into one row per record."""

from pyspark.sql import DataFrame

from heliovine.functions.csv_text import parse_fields, split_fields, split_records
from heliovine.operators.columns import with_columns


def parse_csv_records(
    files: DataFrame, repartition: bool = False, **per_file_exprs: str
) -> DataFrame:
    """Explode ``csv_text`` into one row per ``record``, with its ``line``, ``fields`` and ``header``.

    A record is ``malformed`` if its field count differs from the header's. A file with no records
    produces one row in which ``record`` and ``malformed`` are null. The ``per_file_exprs`` may
    reference the header and are evaluated once per file.

    Each file is split into records by a single task. For a few large files, set ``repartition`` to
    then distribute the records across all tasks, at the cost of a shuffle.
    """
    split_files = with_columns(files, body=split_records("csv_text")).drop("csv_text")
    records = with_columns(
        with_columns(split_files, header=parse_fields("get(body, 0)")), **per_file_exprs
    ).selectExpr(
        "* EXCEPT (body)",
        "posexplode_outer(slice(body, 2, size(body))) AS (line, record)",
    )
    if repartition:
        records = records.repartition("line", "record")
    parsed = with_columns(records, fields=split_fields("record"))
    return with_columns(parsed, malformed="array_size(fields) <> array_size(header)")
