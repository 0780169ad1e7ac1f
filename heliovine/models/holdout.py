"""Model evaluation on a holdout set."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from heliovine.sources.scratch import checkpoint_and_aggregate

log = logging.getLogger(__name__)

# Holdout rows are excluded from training but still receive predictions.
IS_HELD_OUT = "row_no % 5 = 0"


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for all rows, with holdout scores for the model and a naive baseline."""

    predictions: DataFrame
    metric: str
    n_held_out: int
    model: float | None
    baseline: float | None


def held_out_mean(expression: str) -> str:
    """Build a SQL aggregate for the mean of an expression over rows where ``held_out`` is true."""
    return f"avg(if(held_out, double({expression}), NULL))"


def holdout_rmse(actual: str, predicted: str) -> str:
    """Build a SQL aggregate for the root mean squared error over the holdout rows."""
    return f"sqrt({held_out_mean(f'pow({actual} - {predicted}, 2)')})"


def evaluate(
    predictions: DataFrame, metric: str, model: str, baseline: str
) -> EvaluationResult:
    """Checkpoint and score the predictions in one pass, then log the model and baseline scores.

    The ``baseline`` expression may reference a ``naive`` column, which is dropped from the result.
    """
    predictions, scores = checkpoint_and_aggregate(
        predictions,
        n_held_out="count(if(held_out, 1, NULL))",
        model=model,
        baseline=baseline,
    )
    result = EvaluationResult(predictions.drop("naive"), metric, **scores)
    log.info(
        "%s on %d held-out rows: %s, against %s for the naive answer",
        metric,
        result.n_held_out,
        result.model,
        result.baseline,
    )
    return result
