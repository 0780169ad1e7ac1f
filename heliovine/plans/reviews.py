"""Convert, validate and deduplicate raw review rows, in which every field is a string."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation

from heliovine.functions.numbers import parse_double, parse_int
from heliovine.functions.text import digest, empty_to_null, vintage
from heliovine.operators.addresses import (
    ROW_ADDRESS_COLUMNS,
    filter_by_address,
    min_address_per_key,
    with_row_address,
)
from heliovine.operators.columns import aliased_exprs, with_columns, aliased_columns
from heliovine.operators.ranking import top_k_per_group
from heliovine.schemas import REVIEW_COLUMNS

# Malformed lines shift the tasting note into the country column, so values this long are invalid.
COUNTRY_LENGTH_LIMIT = 30

# Per-column conversions: empty strings and unparseable numbers become null. Nothing is trimmed.
NUMERIC_CONVERSIONS = {"points": parse_int("points"), "price": parse_double("price")}
CONVERSIONS = {
    name: NUMERIC_CONVERSIONS.get(name, empty_to_null(name)) for name in REVIEW_COLUMNS
}

# One digest covers all text columns, which keeps the deduplication key to 48 bytes.
TEXT_DIGEST = digest(
    *(name for name in REVIEW_COLUMNS if name not in NUMERIC_CONVERSIONS)
)
DEDUP_KEY = ("text_digest", *NUMERIC_CONVERSIONS)


def convert_columns(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns unchanged, followed by the ten converted review columns."""
    return raw_df.selectExpr(*keep, *aliased_exprs(**CONVERSIONS))


def union_all(sources: Sequence[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Union raw tables and convert the review columns. Their other columns may differ."""
    return convert_columns(_union_sources(sources, keep), keep)


def rejection_reason() -> str:
    """Return SQL for the first :func:`filter_valid` rule a raw row fails, or null if valid."""
    return f"""CASE
        WHEN {CONVERSIONS["country"]} IS NULL THEN 'no_country'
        WHEN length(country) >= {COUNTRY_LENGTH_LIMIT} THEN 'long_country'
        WHEN {CONVERSIONS["points"]} > 0 THEN NULL
        WHEN {CONVERSIONS["points"]} IS NULL THEN 'no_points'
        ELSE 'points_not_positive'
    END"""


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep converted rows that have a country under the length limit and a positive score."""
    return df.filter(f"length(country) < {COUNTRY_LENGTH_LIMIT} AND points > 0")


def valid_rows(sources: Sequence[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Union, convert and validate raw tables, keeping duplicates."""
    # These checks work on the raw strings, so they can be pushed down to the scan.
    prefiltered = _union_sources(sources, keep).filter("country <> '' AND points <> ''")
    return filter_valid(convert_columns(prefiltered, keep))


def select_with_dedup_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and the ``DEDUP_KEY`` columns from converted rows."""
    return df.selectExpr(
        f"{TEXT_DIGEST} AS text_digest",
        *dict.fromkeys([*columns, *NUMERIC_CONVERSIONS]),
    )


def deduplicate_reviews(
    df: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS
) -> DataFrame:
    """Deduplicate on all ten review columns and return only ``columns``.

    Tasting notes make up most of the data, so unless requested, only their digest is shuffled.
    """
    projected = (
        df.selectExpr(*REVIEW_COLUMNS)
        if "description" in columns
        else select_with_dedup_key(df, columns)
    )
    return projected.distinct().selectExpr(*columns)


def merge(
    sources: Sequence[DataFrame], columns: Sequence[str] = REVIEW_COLUMNS
) -> DataFrame:
    """Merge raw tables into distinct valid reviews and return only ``columns``."""
    return deduplicate_reviews(valid_rows(sources), columns)


def merge_with_input_count(
    sources: Sequence[DataFrame], observation: Observation
) -> DataFrame:
    """Like :func:`merge`, but also report ``raw_rows`` to ``observation`` without a second scan.

    The count is observed after the shuffle, so a retried map task cannot inflate it.
    """
    row_counts = union_all(sources).groupBy(*REVIEW_COLUMNS).count()
    observed = row_counts.observe(
        observation, *aliased_columns(raw_rows="coalesce(sum(count), 0)")
    )
    return filter_valid(observed).drop("count")


def merge_files(
    files: Sequence[DataFrame], known: DataFrame | None = None
) -> DataFrame:
    """Like :func:`merge` for direct scans of different Parquet files, excluding ``known`` reviews.

    Only deduplication keys and row addresses are shuffled. The text is read a second time instead.
    """
    valid_df = valid_rows(
        [with_row_address(table) for table in files], ROW_ADDRESS_COLUMNS
    )
    dedup_keys = select_with_dedup_key(valid_df, ROW_ADDRESS_COLUMNS)
    if known is not None:
        # A known review gets a null address, which sorts before those of its duplicates.
        dedup_keys = dedup_keys.unionByName(
            select_with_dedup_key(known, []), allowMissingColumns=True
        )
    new_addresses = min_address_per_key(dedup_keys, DEDUP_KEY).dropna(
        subset=ROW_ADDRESS_COLUMNS
    )
    return filter_by_address(valid_df, new_addresses)


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged except for a ``reason`` column."""
    return with_columns(raw_df, reason=rejection_reason()).filter("reason IS NOT NULL")


def with_vintages(extended_df: DataFrame) -> DataFrame:
    """Return the first row of each valid review in the extended table, with taster and vintage."""
    valid_df = valid_rows([extended_df], keep=["row_no", "taster_name", "title"])
    extra_columns = aliased_exprs(
        taster_name=empty_to_null("taster_name"), vintage=vintage("title", "winery")
    )
    keyed_df = select_with_dedup_key(
        valid_df, ["row_no", *REVIEW_COLUMNS, *extra_columns]
    )
    return top_k_per_group(keyed_df, DEDUP_KEY, ["row_no"], 1).drop("text_digest")


def _union_sources(sources: Sequence[DataFrame], keep: Sequence[str]) -> DataFrame:
    projected = (source.selectExpr(*keep, *REVIEW_COLUMNS) for source in sources)
    return reduce(DataFrame.unionByName, projected)
