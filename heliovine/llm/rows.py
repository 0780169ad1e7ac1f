"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from heliovine.operators.joins import sized


def pack_rows(rows: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside the operator's working columns."""
    return rows.select(struct("*").alias("row"), *_alias_columns(working_columns))


def unpack_rows(
    packed_df: DataFrame, /, *kept: str, **computed_columns: Column
) -> DataFrame:
    """Unpack the ``row`` struct and append result columns, replacing any with the same name."""
    result_names = {name.lower() for name in (*kept, *computed_columns)}
    field_names = [
        n
        for n in packed_df.schema["row"].dataType.names
        if n.lower() not in result_names
    ]
    return packed_df.select(
        *[col("row")[n].alias(n) for n in field_names],
        *kept,
        *_alias_columns(computed_columns),
    )


def join_results(rows: DataFrame, results: DataFrame, on: list[str]) -> DataFrame:
    """Left-join documents to results that have at most one row per document.

    Results that are small enough are broadcast to avoid shuffling the texts. Otherwise both sides
    are shuffled; only duplicate rows can skew a join key, and adaptive query execution splits the
    skewed partitions.
    """
    sized_results = sized(results)
    can_broadcast = sized_results.fits_broadcast
    return rows.join(
        broadcast(sized_results.rows) if can_broadcast else sized_results.rows,
        on,
        "left",
    )


def text_or_empty(text: Column | str) -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
