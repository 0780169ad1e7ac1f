"""Analyse the relationship between price and score."""

from pyspark.sql import DataFrame

from heliovine.functions.numbers import pearson
from heliovine.operators.columns import array_of, with_columns
from heliovine.operators.grouping import (
    filter_by_support,
    aggregate_by,
    with_overall_group,
)
from heliovine.operators.joins import lookup_join
from heliovine.operators.ranking import over_clause, with_running_totals
from heliovine.plans.rankings import MIN_SUPPORT
from heliovine.sources.scratch import checkpoint

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def filter_pareto_optimal(df: DataFrame) -> DataFrame:
    """Keep the priced rows on their variety's Pareto frontier of high score and low price.

    Only the lowest price at each score can be optimal, and it is if every higher score costs
    more. Rows are therefore compared with one aggregate row per score, never pairwise.
    Duplicates do not affect the frontier, so they can be removed later from the small result.
    """
    priced = df.filter("variety IS NOT NULL AND price > 0")
    min_prices = aggregate_by(priced, ["variety", "points"], price="min(price)")
    higher_scores_window = over_clause(
        ["variety"], ["points DESC"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    candidates = with_columns(min_prices, rival=f"min(price) {higher_scores_window}")
    frontier = candidates.filter("rival IS NULL OR price < rival").drop("rival")
    return lookup_join(priced, frontier, frontier.columns)


def quantiles_by_points(reviews: DataFrame) -> DataFrame:
    """Estimate price quantiles at each score, using sketches that merge across tasks."""
    probabilities = array_of(map(str, QUANTILES.values()))
    estimates = f"percentile_approx(price, {probabilities}, {QUANTILE_ACCURACY})"
    quantiles = {name: f"{estimates}[{index}]" for index, name in enumerate(QUANTILES)}
    priced = reviews.filter("price IS NOT NULL")
    return aggregate_by(priced, ["points"], n_priced="count(*)", **quantiles)


def rank_correlation(reviews: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Compute the exact Spearman's rho of points and price, per country and overall (null country).

    Tied values share a rank, so ranks come from running counts over distinct values and the
    reviews themselves are never sorted.
    """
    priced = reviews.filter("price IS NOT NULL")
    pair_counts = aggregate_by(priced, ["country", "points", "price"], n="count(*)")
    pair_counts = with_overall_group(checkpoint(pair_counts), "country")

    score_counts = aggregate_by(pair_counts, ["country", "points"], n="sum(n)")
    rank = _centred_rank(
        f"sum(n) {over_clause(['country'], ['points'])}",
        f"sum(n) {over_clause(['country'])}",
    )
    score_ranks = score_counts.selectExpr("country", "points", f"{rank} AS score_rank")

    price_stats = aggregate_by(
        lookup_join(pair_counts, score_ranks, ["country", "points"]),
        ["country", "price"],
        n="sum(n)",
        score_ranks="sum(n * score_rank)",
        score_squares="sum(n * score_rank * score_rank)",
    )
    running_totals = with_running_totals(price_stats, ["country"], "price", ["n"])
    rho = pearson(
        "sum(rank * score_ranks)", "sum(n * rank * rank)", "sum(score_squares)"
    )
    correlations = aggregate_by(
        with_columns(running_totals, rank=_centred_rank("n_so_far", "n_total")),
        ["country"],
        n_pairs="sum(n)",
        spearman_rho=rho,
    )
    return filter_by_support(correlations, "n_pairs", min_support)


def _centred_rank(running_count: str, total_count: str) -> str:
    """Return SQL for the mean rank of ``n`` ties ending at ``running_count``, minus the overall mean rank."""
    return f"{running_count} - (n + {total_count}) / 2"
