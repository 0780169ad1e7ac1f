"""Impute origins for the reviews that are dropped during cleaning because they have no country."""

from pyspark.sql import DataFrame

from heliovine.operators.columns import aliased_exprs, array_of, with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import join_null_safe, lookup_join
from heliovine.operators.ranking import top_k_per_group
from heliovine.plans.reviews import deduplicate_reviews, filter_valid
from heliovine.schemas import REGION_LEVELS, REVIEW_COLUMNS
from heliovine.sources.scratch import checkpoint

# Columns that can still indicate a review's origin when its country is missing.
LOWER_LEVELS = REGION_LEVELS[1:]
MATCH_COLUMNS = ("winery", *LOWER_LEVELS)
IMPUTED_COLUMNS = tuple(f"found_{level}" for level in REGION_LEVELS)


def impute_origins(typed_rows: DataFrame) -> DataFrame:
    """Impute the origin of each distinct, scored row without a country by majority vote.

    The input must already be type-converted. Votes come from the valid reviews of the same winery
    that match the row on all its non-null region levels. The ``found_`` columns hold the longest
    prefix of levels on which more than half of those reviews agree.
    """
    missing_country = checkpoint(
        deduplicate_reviews(typed_rows.filter("country IS NULL AND points > 0"))
    )
    match_keys = (
        missing_country.filter("winery IS NOT NULL").select(*MATCH_COLUMNS).distinct()
    )
    votes = checkpoint(_count_origin_votes(filter_valid(typed_rows), match_keys))

    vote_totals = aggregate_by(
        votes.filter("depth = 1"), MATCH_COLUMNS, n_witnesses="sum(n_agreeing)"
    )
    votes_with_totals = lookup_join(votes, vote_totals, MATCH_COLUMNS, unshuffled=True)
    majorities = votes_with_totals.filter("2 * n_agreeing > n_witnesses")
    deepest_majorities = top_k_per_group(
        majorities, MATCH_COLUMNS, ["depth DESC"], 1
    ).drop("n_witnesses")
    origin_lookup = join_null_safe(
        vote_totals, deepest_majorities, MATCH_COLUMNS, "left"
    )
    count_exprs = aliased_exprs(
        n_witnesses="zeroifnull(n_witnesses)", n_agreeing="zeroifnull(n_agreeing)"
    )
    imputed = lookup_join(
        missing_country, origin_lookup, MATCH_COLUMNS, "left", unshuffled=True
    )
    return imputed.selectExpr(*REVIEW_COLUMNS[1:], *IMPUTED_COLUMNS, *count_exprs)


def _count_origin_votes(valid_reviews: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Count, per match key, the matching reviews that share each prefix of ``depth`` region levels."""
    wineries = match_keys.select("winery").distinct()
    winery_reviews = deduplicate_reviews(
        lookup_join(valid_reviews, wineries, ["winery"], "left_semi"),
        ["country", *MATCH_COLUMNS],
    )
    origins = aggregate_by(winery_reviews, ["country", *MATCH_COLUMNS], n="count(*)")

    # Expand each origin to every key it can match, with any subset of its lower levels set to null.
    candidates = with_columns(origins, origin=array_of(REGION_LEVELS))
    for level in LOWER_LEVELS:
        candidates = with_columns(
            candidates, **{level: f"explode(array_distinct(array({level}, NULL)))"}
        )
    candidates = lookup_join(candidates, match_keys, MATCH_COLUMNS, "left_semi")
    prefixes = with_columns(
        candidates, depth=f"explode(sequence(1, {len(REGION_LEVELS)}))"
    )
    imputed_exprs = {
        name: f"if(depth > {index}, origin[{index}], NULL)"
        for index, name in enumerate(IMPUTED_COLUMNS)
    }
    return aggregate_by(
        with_columns(prefixes, **imputed_exprs),
        [*MATCH_COLUMNS, "depth", *IMPUTED_COLUMNS],
        n_agreeing="sum(n)",
    )
