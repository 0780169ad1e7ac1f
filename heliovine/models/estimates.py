"""Regression models that predict a wine's score or price from its other attributes.

Winery and region have too high a cardinality for one-hot encoding. Instead, categorical features
are target encoded: each category is replaced with its mean training target, smoothed towards the
global mean. A linear regression is then fitted on the encoded and numeric features. The encodings
stay in DataFrames, so the model scales with the cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from heliovine.functions.keys import tuple_hash
from heliovine.models.holdout import (
    IS_HELD_OUT,
    EvaluationResult,
    evaluate,
    holdout_rmse,
)
from heliovine.models.score_curve import FEATURE_EXPRESSIONS
from heliovine.operators.columns import aliased_exprs, with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import WORD_BYTES, Sized, lookup_join
from heliovine.operators.least_squares import fit_linear_regression
from heliovine.schemas import REGION_LEVELS
from heliovine.sources.scratch import checkpoint_and_aggregate

CATEGORY_KEYS = {
    "variety_key": tuple_hash(["variety"]),
    "winery_key": tuple_hash(["winery"]),
    "country_key": tuple_hash(REGION_LEVELS[:1]),
    "province_key": tuple_hash(REGION_LEVELS[:2]),
    "region_key": tuple_hash(REGION_LEVELS),
}

# Smoothing weight for target encoding: each category gets this many pseudo-rows at the global mean.
PRIOR_ROWS = 5


def predict_points(reviews: DataFrame) -> EvaluationResult:
    """Predict points from price, variety, winery, origin, ``vintage`` and ``radiation_avg``."""
    numeric_features = {**FEATURE_EXPRESSIONS, "year": "vintage"}
    output_cols = ["row_no", "held_out", "points", "radiation_avg"]
    predictions = _fit_and_predict(
        with_columns(reviews, held_out=IS_HELD_OUT),
        output_cols,
        "points",
        numeric_features,
    )
    return evaluate(
        predictions.withColumnRenamed("estimate", "predicted_points"),
        "root mean squared error of points",
        model=holdout_rmse("points", "predicted_points"),
        baseline=holdout_rmse("points", "naive"),
    )


def estimate_prices(reviews: DataFrame) -> EvaluationResult:
    """Estimate every review's price from its points, variety, winery, origin and ``vintage``."""
    split_df = with_columns(
        reviews, held_out=f"coalesce(price > 0 AND {IS_HELD_OUT}, false)"
    )
    output_cols = ["row_no", "held_out", "price"]
    predictions = _fit_and_predict(
        split_df, output_cols, "ln(price)", {"score": "points", "year": "vintage"}
    )
    return evaluate(
        predictions.selectExpr(
            *output_cols, "exp(estimate) AS estimated_price", "naive"
        ),
        "root mean squared error of log price",
        model=holdout_rmse("ln(price)", "ln(estimated_price)"),
        baseline=holdout_rmse("ln(price)", "naive"),
    )


def _fit_and_predict(
    df: DataFrame,
    output_cols: Sequence[str],
    target: str,
    numeric_features: Mapping[str, str],
) -> DataFrame:
    """Return ``output_cols``, the predicted target (``estimate``) and its training mean (``naive``).

    Rows that are ``held_out`` or have a null target are excluded from training. Missing numeric
    features are mean-imputed, and predictions are clipped to the range of the training targets.
    """
    numeric_exprs = {
        name: f"double({expression})" for name, expression in numeric_features.items()
    }
    training_target = f"if(held_out, NULL, double({target}))"
    inputs, stats = checkpoint_and_aggregate(
        df.selectExpr(
            *output_cols,
            *aliased_exprs(known=training_target, **numeric_exprs, **CATEGORY_KEYS),
        ),
        mean="avg(known)",
        lowest="min(known)",
        highest="max(known)",
        **{
            name: f"coalesce(avg(if(known IS NULL, NULL, {name})), 0)"
            for name in numeric_features
        },
    )
    if stats["mean"] is None:
        return inputs.selectExpr(
            *output_cols, *aliased_exprs(estimate="double(NULL)", naive="double(NULL)")
        )

    global_mean = f"({stats['mean']}D)"
    imputed = inputs.fillna({name: stats[name] for name in numeric_features})
    with_totals = _with_category_totals(
        with_columns(imputed, excess=f"known - {global_mean}")
    )

    # Use leave-one-out encoding for training; otherwise target leakage would overfit rare categories.
    leave_one_out_exprs = _category_means(own_excess="excess", own_rows=1)
    training = with_columns(
        with_totals.filter("known IS NOT NULL"), **leave_one_out_exprs
    )
    fit = fit_linear_regression(
        training, [*numeric_features, *leave_one_out_exprs], "known"
    )

    estimate = (
        f"least(greatest({fit.prediction()}, {stats['lowest']}D), {stats['highest']}D)"
    )
    encoded = with_columns(with_totals, **_category_means(own_excess="0", own_rows=0))
    return encoded.selectExpr(
        *output_cols, *aliased_exprs(estimate=estimate, naive=global_mean)
    )


def _with_category_totals(df: DataFrame) -> DataFrame:
    """Add the training row count and the sum of centred targets (``excess``) for each category."""
    unpivoted = df.filter("excess IS NOT NULL").unpivot(
        "excess", list(CATEGORY_KEYS), "kind", "key"
    )
    totals, cardinalities = checkpoint_and_aggregate(
        aggregate_by(unpivoted, ["kind", "key"], n="count(*)", excess="sum(excess)"),
        **{key: f"count(if(kind = '{key}', 1, NULL))" for key in CATEGORY_KEYS},
    )
    for key, cardinality in cardinalities.items():
        key_totals = totals.filter(f"kind = '{key}'").selectExpr(
            f"key AS {key}", f"n AS {key}_rows", f"excess AS {key}_excess"
        )
        df = lookup_join(
            df, Sized(key_totals, cardinality * 4 * WORD_BYTES), [key], "left"
        )
    return df


def _category_means(own_excess: str, own_rows: int) -> dict[str, str]:
    def smoothed_mean_expr(key: str) -> str:
        n_rows = f"zeroifnull({key}_rows) - {own_rows} + {PRIOR_ROWS}"
        return f"(zeroifnull({key}_excess) - {own_excess}) / ({n_rows})"

    return {f"{key}_mean": smoothed_mean_expr(key) for key in CATEGORY_KEYS}
