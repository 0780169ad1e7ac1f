"""Ordinary least squares regression on a few columns, computed from their means and covariances."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from heliovine.operators.columns import array_of
from heliovine.sources.scratch import checkpoint_and_aggregate

# Standardised features are collinear if their variance in some direction is below this threshold.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. If not ``unique``, it is the minimum-norm least squares solution."""

    n_rows: int
    intercept: float
    slopes: dict[str, float]
    r_squared: float | None
    unique: bool

    def prediction(self) -> str:
        """Return a SQL expression that computes the fitted value from the feature columns."""
        terms = "".join(f" + {slope}D * {name}" for name, slope in self.slopes.items())
        return f"({self.intercept}D{terms})"


def fit_linear_regression(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept. The columns must not contain nulls.

    The first pass computes the means and the second the centred cross-products, which avoids the
    catastrophic cancellation of raw sums of squares. Unlike Spark's built-in estimator, the result
    reports whether the solution is unique.
    """
    columns = [*features, target]
    df, stats = checkpoint_and_aggregate(
        df.selectExpr(*columns),
        n_rows="count(*)",
        means=array_of(f"avg({name})" for name in columns),
        varies=array_of(f"min({name}) < max({name})" for name in columns),
    )
    n_rows = stats["n_rows"]
    means = stats["means"]
    has_variance = stats["varies"]
    if not n_rows:
        return LinearFit(0, 0.0, dict.fromkeys(features, 0.0), None, False)

    centred = [f"({name} - ({mean}D))" for name, mean in zip(columns, means)]
    upper = np.triu_indices(len(columns))
    products = array_of(
        f"sum({centred[i]} * {centred[j]}) / {n_rows}" for i, j in zip(*upper)
    )
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper] = covariance.T[upper] = df.selectExpr(products).first()[0]
    covariance *= np.outer(has_variance, has_variance)
    stddev = np.sqrt(np.where(covariance.diagonal() > 0, covariance.diagonal(), 1.0))
    correlation = covariance / np.outer(stddev, stddev)
    target_corr = correlation[:-1, -1]
    weights, _, rank, _ = np.linalg.lstsq(
        correlation[:-1, :-1], target_corr, rcond=COLLINEARITY_TOLERANCE
    )
    slopes = weights * stddev[-1] / stddev[:-1]
    return LinearFit(
        n_rows=n_rows,
        intercept=float(means[-1] - slopes @ means[:-1]),
        slopes=dict(zip(features, slopes.tolist())),
        r_squared=float(weights @ target_corr) if has_variance[-1] else None,
        unique=bool(rank == len(features)),
    )
