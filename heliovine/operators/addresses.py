"""Filtering of wide Parquet rows by row address, to avoid shuffling them.

A row address is a file hash and a row index within that file, and does not depend on how a scan
splits the files. Rows are selected using only narrow key columns, and the selection is applied to
a second scan as a bitmap with one bit per row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliovine.operators.columns import with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import lookup_join

ROW_ADDRESS_COLUMNS = ("_file", "_row")
WORD = "_row div 64"
BIT = "shiftleft(1L, int(_row % 64))"


def with_row_address(df: DataFrame) -> DataFrame:
    """Add ``ROW_ADDRESS_COLUMNS`` to a DataFrame read directly from Parquet files."""
    return with_columns(
        df, _file="xxhash64(_metadata.file_path)", _row="_metadata.row_index"
    )


def min_address_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the lowest row address for each key."""
    min_addresses = aggregate_by(
        df, key_cols, _first=f"min(struct({', '.join(ROW_ADDRESS_COLUMNS)}))"
    )
    return min_addresses.select(*key_cols, "_first.*")


def filter_by_address(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Keep rows at the given addresses, shuffling them only if the bitmap is too large to broadcast."""
    bitmasks = aggregate_by(
        with_columns(addresses, _word=WORD), ["_file", "_word"], _bits=f"bit_or({BIT})"
    )
    joined = lookup_join(
        with_columns(df, _word=WORD), bitmasks, ["_file", "_word"], unshuffled=True
    )
    return joined.filter(f"(_bits & {BIT}) <> 0").drop(
        *ROW_ADDRESS_COLUMNS, "_word", "_bits"
    )
