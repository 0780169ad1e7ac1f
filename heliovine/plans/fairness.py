"""Check mean scores for taster bias, regional effects and sampling variability."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf, posexplode_outer, xxhash64

from heliovine.operators.columns import with_columns
from heliovine.operators.effects import fit_ridge_effects
from heliovine.operators.grouping import filter_by_support, aggregate_by
from heliovine.operators.ranking import over_clause, top_k_per_group
from heliovine.plans.rankings import MIN_SUPPORT, TOP_VARIETIES
from heliovine.schemas import REGION_LEVELS
from heliovine.sources.scratch import checkpoint

# Ridge penalty: each effect shrinks towards zero as if it had this many extra reviews at the mean.
EFFECT_PENALTY = 20.0

# With this many resamples, the standard error of a proportion is at most 0.016.
N_RESAMPLES = 1000


def taster_bias(reviews: DataFrame) -> DataFrame:
    """Compare each taster's mean score with other tasters' on the same countries and varieties.

    The peer sum is the total for a country and variety minus the taster's own. This avoids a
    self-join on reviews, and each window partition holds only one row per taster.
    """
    group_keys = ["country", "variety"]
    reviews_with_taster = reviews.where("taster_name IS NOT NULL")
    taster_totals = aggregate_by(
        reviews_with_taster,
        [*group_keys, "taster_name"],
        n="count(*)",
        points="sum(points)",
    )
    peer_mean = f"try_divide(sum(points) {over_clause(group_keys)} - points, sum(n) {over_clause(group_keys)} - n)"
    n_compared = "sum(if(peers IS NULL, 0, n))"
    return aggregate_by(
        with_columns(taster_totals, peers=peer_mean),
        ["taster_name"],
        number_tested="sum(n)",
        n_compared=n_compared,
        own_mean=f"try_divide(sum(if(peers IS NULL, 0, points)), {n_compared})",
        peer_mean=f"try_divide(sum(n * peers), {n_compared})",
    )


def adjusted_variety_scores(
    reviews: DataFrame, penalty: float = EFFECT_PENALTY
) -> DataFrame:
    """Return each variety's unadjusted mean score and its score adjusted for regional effects."""
    reviews_with_variety = reviews.where("variety IS NOT NULL")
    fitted = fit_ridge_effects(
        reviews_with_variety, "variety", REGION_LEVELS, "points", penalty
    )
    return fitted.toDF("variety", "number_tested", "points_mean", "adjusted_points")


def rank_stability(
    reviews: DataFrame,
    top_n: int = TOP_VARIETIES,
    min_support: int = MIN_SUPPORT,
    n_resamples: int = N_RESAMPLES,
) -> DataFrame:
    """Compute the share of bootstrap resamples in which each variety ranks in the ``top_n``.

    Sampling a variety's reviews with replacement is one multinomial draw over its distinct
    scores, so the cost of a resample is independent of the number of reviews.
    """
    counts = aggregate_by(
        reviews.where("variety IS NOT NULL"), ["variety", "points"], n="count(*)"
    )
    varieties = aggregate_by(
        counts,
        ["variety"],
        number_tested="sum(n)",
        points_mean="sum(n * points) / sum(n)",
        scores="sort_array(collect_list(struct(points, n)))",
    )
    varieties = checkpoint(filter_by_support(varieties, "number_tested", min_support))
    means = _bootstrap_means(
        xxhash64("variety"), "scores.points", "scores.n", n_resamples
    )
    resampled = varieties.select(
        "variety", posexplode_outer(means).alias("resample", "mean")
    )
    top_varieties = top_k_per_group(
        resampled, ["resample"], ["mean DESC", "variety"], top_n
    )
    share_column = f"top{top_n}_share"
    shares = aggregate_by(
        top_varieties, ["variety"], **{share_column: f"count(*) / {n_resamples}"}
    )
    return (
        varieties.drop("scores")
        .join(shares, "variety", "left")
        .fillna({share_column: 0.0})
    )


def _bootstrap_means(
    seed: Column, values_column: str, counts_column: str, n_resamples: int
) -> Column:
    """Return an array column of bootstrap means for a histogram, deterministic for a given seed."""

    def sample_means(seed: int, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = counts.sum()
        rng = np.random.default_rng(abs(int(seed)))
        return rng.multinomial(total, counts / total, n_resamples) @ values / total

    @pandas_udf("array<double>")
    def sample_means_udf(
        seeds: pd.Series, values: pd.Series, counts: pd.Series
    ) -> pd.Series:
        return pd.Series(list(map(sample_means, seeds, values, counts)), dtype=object)

    return sample_means_udf(seed, values_column, counts_column)
