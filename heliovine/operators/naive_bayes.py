"""A sparse naive Bayes classifier over token sets, for any number of imbalanced classes.

Each class uses a token's overall rate unless its training rows show a significantly higher one.
Only those token-class pairs get a weight, so the model table grows only with informative tokens:
a common word, or a class seen once, adds no rows.

As the training set grows, each token gets a weight in more classes. The full row-by-class score
matrix is therefore never materialised: each task scores a small chunk of rows at a time and keeps
only the top class per row.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from heliovine.operators.columns import with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import Sized, join_null_safe, lookup_join, sized

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smoothing: shrink each class's token rates towards the overall rates with this many pseudo-rows.
PRIOR_ROWS = 20

# Minimum row count, lift over the overall rate and log-likelihood ratio for a token-class weight.
MIN_ROWS = 2
MIN_LIFT = 1.25
MIN_EVIDENCE = 7.0

# Maximum number of scores a task holds in memory, unless a single row has more classes than this.
SCORES_AT_ONCE = 1 << 15

# Target rows per bucket when the model is too large to broadcast. Each bucket receives only the
# weights it needs.
ROWS_PER_BUCKET = 100_000


def classify(
    rows: DataFrame, training: DataFrame, classes: Sized, key: str
) -> DataFrame:
    """Return the most likely class, as ``prediction``, for each ``key`` from its ``tokens`` array.

    ``training`` has ``tokens`` and ``label`` columns. ``classes`` has each label and its training
    row count, ``n``. Ties go to the lowest label. Predictions are null if there are no classes.
    """
    weights = sized(_compute_token_weights(training, classes))
    absence_penalties = aggregate_by(
        weights.rows, ["label"], expected="sum(extra_rate)"
    )
    priors = classes.rows.join(absence_penalties, "label", "left")
    priors = sized(
        priors.selectExpr(
            "label", f"{_to_fixed_point('ln(n) - zeroifnull(expected)')} AS prior"
        )
    )
    default = priors.rows.selectExpr(
        "max(struct(prior, -label AS precedence))"
    ).first()[0]
    if default is None:
        return rows.selectExpr(key, "bigint(NULL) AS prediction")

    model = sized(
        lookup_join(weights.rows.drop("extra_rate"), priors, ["label"], unshuffled=True)
    )
    rows = rows.selectExpr(key, "array_distinct(tokens) AS tokens")
    return _predict(rows, model, (-default.precedence, default.prior), key)


class _Scorer:
    """Scores rows using weights indexed by token. ``default`` is the fallback label and prior."""

    def __init__(self, model: pa.Table, default: tuple[int, int]):
        self.vocabulary = model["token"].unique()
        tokens = self._numbers(model["token"])
        token_order = np.argsort(tokens)
        labels = np.append(model["label"].to_numpy(), default[0])
        self.labels, first_indices, columns = np.unique(
            labels, return_index=True, return_inverse=True
        )
        self.priors = np.append(model["prior"].to_numpy(), default[1])[first_indices]
        self.columns = columns[token_order]
        self.weights = model["weight"].to_numpy()[token_order]
        self.n_weights = np.bincount(tokens, minlength=len(self.vocabulary) + 1)
        self.ends = np.cumsum(self.n_weights)

    def predict(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Replace each row's ``tokens`` with its ``prediction``."""
        tokens = self._numbers(rows["tokens"].flatten())
        lengths = rows["tokens"].value_lengths().fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(len(rows)), lengths)
        n_classes = len(self.labels)
        predictions = np.empty(len(rows), np.int64)
        chunk_size = max(1, SCORES_AT_ONCE // n_classes)
        for start in range(0, len(rows), chunk_size):
            end = min(start + chunk_size, len(rows))
            chunk = slice(*np.searchsorted(row_indices, (start, end)))
            n = self.n_weights[tokens[chunk]]
            weight_indices = np.repeat(
                self.ends[tokens[chunk]] - np.cumsum(n), n
            ) + np.arange(n.sum())
            score_indices = (
                np.repeat((row_indices[chunk] - start) * n_classes, n)
                + self.columns[weight_indices]
            )
            scores = np.tile(self.priors, end - start)
            np.add.at(scores, score_indices, self.weights[weight_indices])
            predictions[start:end] = self.labels[
                scores.reshape(-1, n_classes).argmax(axis=1)
            ]
        return rows.drop_columns("tokens").append_column(
            "prediction", pa.array(predictions)
        )

    def _numbers(self, tokens: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return each token's vocabulary index. Unknown tokens map to ``len(vocabulary)``."""
        return (
            pc.index_in(tokens, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )


def _predict(
    rows: DataFrame, model: Sized, default: tuple[int, int], key: str
) -> DataFrame:
    """Score rows without a shuffle if the model can be broadcast, and by hash bucket otherwise."""
    schema = rows.selectExpr(key, "bigint(NULL) AS prediction").schema
    if model.fits_broadcast:
        broadcast_model = rows.sparkSession.sparkContext.broadcast(model.rows.toArrow())

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_Scorer(broadcast_model.value, default).predict, batches)

        return rows.mapInArrow(predict_partition, schema)

    def predict_bucket(bucket_rows: pa.Table, weights: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            map(_Scorer(weights, default).predict, bucket_rows.to_batches())
        )

    bucket = f"pmod(xxhash64({key}), {rows.count() // ROWS_PER_BUCKET + 1})"
    bucket_tokens = rows.selectExpr(
        f"{bucket} AS _bucket", "explode(tokens) AS token"
    ).distinct()
    bucket_weights = join_null_safe(bucket_tokens, model.rows, ["token"])
    bucketed = with_columns(rows, _bucket=bucket)
    schema = bucketed.selectExpr(key, "_bucket", "bigint(NULL) AS prediction").schema
    cogrouped = bucketed.groupBy("_bucket").cogroup(bucket_weights.groupBy("_bucket"))
    return cogrouped.applyInArrow(predict_bucket, schema).drop("_bucket")


def _compute_token_weights(training: DataFrame, classes: Sized) -> DataFrame:
    """Return the log lift and excess rate of tokens significantly overrepresented in a class."""
    n_rows = classes.rows.selectExpr("coalesce(sum(n), 1)").first()[0]
    occurrences = training.selectExpr(
        "label", "explode(array_distinct(tokens)) AS token"
    )
    counts = sized(aggregate_by(occurrences, ["token", "label"], seen="count(*)")).rows
    overall = aggregate_by(
        counts, ["token"], overall=f"sum(seen) / {n_rows}L", most="max(seen)"
    )
    frequent = counts.filter(f"seen >= {MIN_ROWS}")
    rates = lookup_join(
        frequent, overall.filter(f"most >= {MIN_ROWS}"), ["token"], unshuffled=True
    )
    rates = with_columns(
        lookup_join(rates, classes.select("label", "n"), ["label"]),
        rate=f"(seen + {PRIOR_ROWS} * overall) / (n + {PRIOR_ROWS})",
        evidence="seen * ln(seen / (n * overall)) - (seen - n * overall)",
    )
    return rates.filter(
        f"rate >= {MIN_LIFT} * overall AND evidence >= {MIN_EVIDENCE}"
    ).selectExpr(
        "token",
        "label",
        f"{_to_fixed_point('ln(rate / overall)')} AS weight",
        "rate - overall AS extra_rate",
    )


def _to_fixed_point(log_value: str) -> str:
    """Convert to integer millionths so that sums do not depend on the order of addition."""
    return f"bigint(1e6 * ({log_value}))"
