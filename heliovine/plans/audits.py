"""Data quality audits: raw file profiles, and data loss during merging and enrichment."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from heliovine.functions.numbers import is_plain_number
from heliovine.functions.text import digest, empty_to_null, literal
from heliovine.operators.columns import aliased_exprs, array_of, with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import Sized, lookup_join
from heliovine.operators.ranking import sort
from heliovine.plans.enrichment import join_by_place
from heliovine.plans.reviews import DEDUP_KEY, select_with_dedup_key, valid_rows
from heliovine.schemas import REVIEW_COLUMNS

# Strings of at least this many bytes are counted by their digest, which is cheaper to shuffle.
DIGEST_BYTES = 32


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the completeness and cardinality of each string column, in one scan per table."""
    return reduce(
        DataFrame.unionByName,
        (_profile_table(name, table) for name, table in tables.items()),
    )


def source_overlap(base: DataFrame, extended: DataFrame) -> DataFrame:
    """Count, per country, the reviews in either or both raw tables and the duplicate rows."""
    tagged_sources = [
        with_columns(base, is_base="true"),
        with_columns(extended, is_base="false"),
    ]
    reviews = aggregate_by(
        select_with_dedup_key(
            valid_rows(tagged_sources, keep=["is_base"]), ["country", "is_base"]
        ),
        [*DEDUP_KEY, "country"],
        n_rows="count(*)",
        n_base="count_if(is_base)",
    )
    return aggregate_by(
        reviews,
        ["country"],
        only_base="count_if(n_base = n_rows)",
        only_extended="count_if(n_base = 0)",
        in_both="count_if(n_base > 0 AND n_base < n_rows)",
        repeated_rows="sum(n_rows - 1)",
    )


def find_conflicts(valid_reviews: DataFrame) -> DataFrame:
    """Find (description, winery) pairs with conflicting versions, and the columns that differ.

    The input may contain duplicates and must be read directly from files. Rows are compared by
    digest, then scanned again to fetch the text of the conflicts only.
    """
    note_columns = ("description", "winery")
    keyed_reviews = with_columns(
        valid_reviews.filter("description IS NOT NULL"), note=digest(*note_columns)
    )
    # Hashes make nulls comparable and, unlike strings, can be aggregated without a sort.
    compared_columns = [name for name in REVIEW_COLUMNS if name not in note_columns]
    hash_exprs = aliased_exprs(
        **{f"{name}_hash": f"xxhash64({name})" for name in compared_columns}
    )
    diff_exprs = ", ".join(
        f"if(min({name}_hash) < max({name}_hash), '{name}', NULL)"
        for name in compared_columns
    )
    conflicts = aggregate_by(
        keyed_reviews.selectExpr("note", "points", "price", *hash_exprs).distinct(),
        ["note"],
        n_versions="count(*)",
        min_points="min(points)",
        max_points="max(points)",
        min_price="min(price)",
        max_price="max(price)",
        differing=f"concat_ws(',', {diff_exprs})",
    ).filter("n_versions > 1")
    conflicts_with_text = lookup_join(
        keyed_reviews.select("note", *note_columns),
        conflicts,
        ["note"],
        unshuffled=True,
    )
    return conflicts_with_text.drop("note").distinct()


def covered_countries(countries: DataFrame, station_lines: DataFrame) -> DataFrame:
    """Return the names of the countries whose code appears on any station line, valid or not."""
    codes = station_lines.select("country_code").distinct()
    return countries.join(codes, "country_code", "left_semi").select("country")


def coverage_gaps(reviews: DataFrame, covered: DataFrame) -> DataFrame:
    """Return the review count of each country that is not covered, in descending order."""
    gaps = _count_per_country(reviews, covered).filter("NOT covered").drop("covered")
    return sort(gaps, ["n_reviews DESC", "country"])


def data_loss(distinct_rows: DataFrame, covered: DataFrame) -> DataFrame:
    """Compute the count and percentage of distinct rows whose country is null or not covered."""
    return aggregate_by(
        _count_per_country(distinct_rows, covered),
        [],
        n_distinct="zeroifnull(sum(n_reviews))",
        n_no_country="zeroifnull(sum(if(country IS NULL, n_reviews, 0)))",
        n_uncovered="zeroifnull(sum(if(country IS NULL OR covered, 0, n_reviews)))",
        loss_percent="100 * sum(if(covered, 0, n_reviews)) / sum(n_reviews)",
    )


def enrichment_coverage(
    region_counts: DataFrame, stations_by_place: Sized, countries: DataFrame
) -> DataFrame:
    """Summarise enriched reviews, station distances and cross-border matches per country.

    ``stations_by_place`` holds each place's nearest station, with that station's ``country_code``.
    """
    stations = stations_by_place.select(
        "place", "distance_km", "country_code AS station_code"
    )
    per_station_country = aggregate_by(
        join_by_place(region_counts, stations, "left"),
        ["country", "station_code"],
        n="sum(n_reviews)",
        enriched="sum(if(distance_km IS NULL, 0, n_reviews))",
        total_km="sum(n_reviews * distance_km)",
        max_km="max(distance_km)",
    )
    return aggregate_by(
        per_station_country.join(countries, "country", "left"),
        ["country"],
        n_reviews="sum(n)",
        n_enriched="sum(enriched)",
        n_cross_border="sum(if(station_code <> country_code, enriched, 0))",
        mean_distance_km="try_divide(sum(total_km), sum(enriched))",
        max_distance_km="max(max_km)",
    )


def funnel_counts(
    raw_rows: DataFrame, region_counts: DataFrame, stations_by_place: Sized
) -> DataFrame:
    """Count the rows at each pipeline stage: raw rows, reviews, regions and enriched reviews."""
    stage_counts = aggregate_by(
        join_by_place(region_counts, stations_by_place, "left"),
        [],
        reviews="zeroifnull(sum(n_reviews))",
        regions="count(*)",
        enriched_reviews="zeroifnull(sum(if(station_id IS NULL, 0, n_reviews)))",
    )
    raw_count = aggregate_by(raw_rows, [], raw_rows="count(*)")
    return raw_count.unpivot([], None, "stage", "n_rows").union(
        stage_counts.unpivot([], None, "stage", "n_rows")
    )


def _count_per_country(reviews: DataFrame, covered: DataFrame) -> DataFrame:
    """Return each country with its ``n_reviews`` and a ``covered`` flag.

    Uses an outer join because Spark may push an anti join below the aggregation, where it would
    run on every review.
    """
    counts = aggregate_by(reviews, ["country"], n_reviews="count(*)")
    return counts.join(with_columns(covered, covered="true"), "country", "left").fillna(
        False, "covered"
    )


def _profile_table(table_name: str, table: DataFrame) -> DataFrame:
    string_columns = [name for name, dtype in table.dtypes if dtype == "string"]
    unpivoted = with_columns(
        table.unpivot([], string_columns, "column_name", "value"),
        value=empty_to_null("value"),
    )
    annotated = with_columns(
        unpivoted,
        value=f"if(octet_length(value) >= {DIGEST_BYTES}, {digest('value')}, binary(value))",
        length="length(value)",
        is_number=is_plain_number("value"),
    )
    value_counts = aggregate_by(annotated, annotated.columns, n="count(*)")
    # Add a zero-count placeholder per column so that an empty table still produces profile rows.
    placeholders = table.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode({array_of(map(literal, string_columns))})",
        "NULL",
        "NULL",
        "NULL",
        "0",
    )
    return aggregate_by(
        with_columns(
            value_counts.union(placeholders), source_table=literal(table_name)
        ),
        ["source_table", "column_name"],
        n_rows="sum(n)",
        n_missing="sum(if(value IS NULL, n, 0))",
        n_distinct="count(value)",
        n_numbers="sum(if(is_number, n, 0))",
        max_length="max(length)",
    )
