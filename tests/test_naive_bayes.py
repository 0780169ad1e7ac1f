"""Test naive Bayes scoring against a Python reference that sums the weights of every class."""

import random
import re
from collections import Counter

from heliovine.operators import naive_bayes
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import sized
from tests.helpers import get_physical_plan, recorded_plans, collect_rows


def test_predicts_most_likely_class_without_aggregating_by_row_and_class(
    either_way, monkeypatch
):
    monkeypatch.setattr(naive_bayes, "SCORES_AT_ONCE", 100, raising=False)
    monkeypatch.setattr(naive_bayes, "ROWS_PER_BUCKET", 200, raising=False)
    rng = random.Random(0)
    train_rows = [
        (n, [f"t{3 * n + rng.randrange(7)}" for _ in "abcd"]) for n in [*range(12)] * 42
    ]
    # Class 12 duplicates class 3, so they always tie and the lower label is chosen.
    train_rows += [(12, tokens) for label, tokens in train_rows if label == 3]
    test_tokens = [None, [], ["unseen"], *(tokens for _, tokens in train_rows)]
    train_df = either_way.createDataFrame(
        train_rows, "label bigint, tokens array<string>"
    )
    test_df = either_way.createDataFrame(
        enumerate(test_tokens), "id bigint, tokens array<string>"
    )
    classes = sized(aggregate_by(train_df, ["label"], n="count(*)"))

    with recorded_plans(either_way) as plans:
        predictions_df = naive_bayes.classify(test_df, train_df, classes, "id")
    plans.append(get_physical_plan(predictions_df))
    assert not re.search(r"Keys \[2\]: \[id#\w+, label#", "".join(plans))

    weights = naive_bayes._compute_token_weights(train_df, classes)
    priors = classes.rows.join(
        aggregate_by(weights, ["label"], absent="sum(extra_rate)"), "label"
    )
    priors = dict(
        collect_rows(priors.selectExpr("label", "bigint(1e6 * (ln(n) - absent))"))
    )
    weights = collect_rows(weights.drop("extra_rate"))

    def predict_label(tokens) -> int:
        scores = Counter(priors)
        for token, label, weight in weights:
            scores[label] += weight * (token in (tokens or ()))
        return max(sorted(scores), key=scores.get)

    assert sorted(collect_rows(predictions_df)) == list(
        enumerate(map(predict_label, test_tokens))
    )
