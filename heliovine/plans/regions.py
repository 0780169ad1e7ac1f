"""Regions: the distinct combinations of country, province, region_1 and region_2."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from heliovine.functions.keys import tuple_hash
from heliovine.functions.numbers import round_decimal
from heliovine.functions.places import region_label, region_search_text
from heliovine.operators.columns import with_columns, aliased_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import Sized, lookup_join, sized
from heliovine.operators.ranking import with_row_number
from heliovine.schemas import REGION_LEVELS
from heliovine.sources.scratch import checkpoint


def distinct_regions(rows: DataFrame) -> DataFrame:
    """Return the distinct regions, comparing each level separately and treating nulls as equal."""
    return rows.select(*REGION_LEVELS).distinct()


def assign_region_ids(regions: DataFrame, start: int = 1) -> DataFrame:
    """Assign consecutive ids in name order, so ids are deterministic for a given set of regions."""
    return with_row_number(regions, "id_region", REGION_LEVELS, start).select(
        "id_region", *REGION_LEVELS
    )


def region_dimension(rows: DataFrame) -> DataFrame:
    """Build the region dimension table, with ids starting at 1."""
    return assign_region_ids(distinct_regions(rows))


def with_place(rows: DataFrame) -> DataFrame:
    """Add ``place``, the geocoder search text for the row's region."""
    return with_columns(rows, place=region_search_text())


def with_region_key(rows: DataFrame) -> DataFrame:
    """Add ``region_key``, the region levels concatenated with hyphens."""
    return with_columns(rows, region_key=region_label())


def with_hash(rows: DataFrame) -> DataFrame:
    """Add ``region_hash``, a 64-bit hash of the region levels."""
    return with_columns(rows, region_hash=tuple_hash(REGION_LEVELS))


def prepare_region_lookup(
    by_region: DataFrame, regions: DataFrame
) -> tuple[Sized, tuple[str, ...]]:
    """Return a per-region lookup table and its join key, for rows that have :func:`with_hash`.

    Region names account for most of the table's size. If it is only small enough to broadcast
    without them, the hash replaces them as the join key, provided there are no hash collisions
    among ``regions``, which must cover every region in the rows to be joined.
    """
    by_name = sized(by_region)
    if not by_name.fits_broadcast:
        by_hash = sized(with_hash(by_name.rows).drop(*REGION_LEVELS))
        collisions = aggregate_by(
            with_hash(regions), ["region_hash"], n="count(*)"
        ).where("n > 1")
        if by_hash.fits_broadcast and collisions.isEmpty():
            return by_hash, ("region_hash",)
    return by_name, REGION_LEVELS


def review_counts(reviews: DataFrame) -> DataFrame:
    """Count the reviews per region as ``n_reviews``."""
    return aggregate_by(reviews, REGION_LEVELS, n_reviews="count(*)")


def find_region_key_collisions(reviews: DataFrame) -> DataFrame:
    """Find ``region_key`` values shared by several regions, and the extra rows a join would add."""
    keyed_counts = with_region_key(review_counts(reviews))
    key_stats = aggregate_by(
        keyed_counts, ["region_key"], n_regions="count(*)", n_reviews="sum(n_reviews)"
    )
    return with_columns(
        key_stats.where("n_regions > 1"), extra_rows="n_reviews * (n_regions - 1)"
    )


def find_spelling_variants(reviews: DataFrame) -> DataFrame:
    """Find names in the same country and level that differ only in case, accents or padding.

    ``preferred`` is the spelling with the most reviews, with ties broken by code point order.
    """
    names = review_counts(reviews).unpivot(
        ["country", "n_reviews"], None, "level_name", "spelling"
    )
    spellings = aggregate_by(
        names.where("spelling IS NOT NULL"),
        ["country", "level_name", "spelling"],
        n_reviews="sum(n_reviews)",
    )
    spellings = checkpoint(spellings.withColumn("plain", _normalise_name("spelling")))
    keys = ["country", "level_name", "plain"]
    variant_groups = aggregate_by(
        spellings,
        keys,
        preferred="min_by(spelling, (-n_reviews, spelling))",
        n_spellings="count(*)",
    ).where("n_spellings > 1")
    return lookup_join(spellings, variant_groups, keys).drop("plain", "n_spellings")


def rollup(reviews: DataFrame) -> DataFrame:
    """Compute the grand total (``depth`` 0) and subtotals for each of the four region levels.

    Reviews are pre-aggregated by region and variety, so only the partial sums are expanded into
    the five grouping sets.
    """
    partial_sums = aggregate_by(
        reviews,
        [*REGION_LEVELS, "variety"],
        n="count(*)",
        points="sum(points)",
        n_priced="count(price)",
        price="sum(price)",
    )
    aggregates = {
        "number_tested": "sum(n)",
        "count_variety": "count(DISTINCT variety)",
        "points_mean": round_decimal("sum(points) / sum(n)"),
        "price_mean": round_decimal("try_divide(sum(price), sum(n_priced))"),
    }
    depth = f"{len(REGION_LEVELS)} - bit_count(grouping_id())"
    return (
        partial_sums.rollup(*REGION_LEVELS)
        .agg(*aliased_columns(depth=depth, **aggregates))
        .select("depth", *REGION_LEVELS, *aggregates)
    )


def _normalise_name(column: str) -> Column:
    """Trim spaces, strip accents, lowercase and replace curly apostrophes with straight ones.

    Spark has no Unicode decomposition, so this uses a pandas UDF, applied to distinct names only.
    """

    def normalise(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.strip(" "))
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
        return unaccented.lower().replace("’", "'")

    @pandas_udf("string")
    def normalise_udf(names: pd.Series) -> pd.Series:
        return names.map(normalise, na_action="ignore")

    return normalise_udf(column)
