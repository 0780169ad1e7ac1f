"""Classification of a wine's country and province from its tasting note, variety, score and price."""

from pyspark.sql import DataFrame

from heliovine.functions.text import lower_case
from heliovine.models.holdout import (
    IS_HELD_OUT,
    EvaluationResult,
    evaluate,
    held_out_mean,
)
from heliovine.operators.columns import aliased_exprs, with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import lookup_join, sized
from heliovine.operators.naive_bayes import classify
from heliovine.operators.ranking import with_row_number
from heliovine.sources.scratch import checkpoint

ORIGIN_COLUMNS = ("country", "province")

# All words in the tasting note, plus one token each for the variety, score bucket and price bucket.
TOKENS = rf"""concat(
    regexp_extract_all(coalesce({lower_case("description")}, ''), r'\p{{L}}+', 0),
    array(
        concat_ws('=', 'variety', variety),
        concat_ws('=', 'points', string(floor(points / 2))),
        concat_ws('=', 'price', string(floor(ln(price) * 2)))
    )
)"""


def predict_origin(reviews: DataFrame) -> EvaluationResult:
    """Predict the origin of each review with a non-null province, using naive Bayes."""
    feature_cols = ("description", "variety", "points", "price")
    with_province = reviews.filter("province IS NOT NULL")
    df = checkpoint(
        with_province.selectExpr(
            "row_no", f"{IS_HELD_OUT} AS held_out", *ORIGIN_COLUMNS, *feature_cols
        )
    )

    # Label 0 is the most frequent origin in the training set. Unseen origins get a null label.
    counts = aggregate_by(df.filter("NOT held_out"), ORIGIN_COLUMNS, n="count(*)")
    origins = sized(
        with_row_number(counts, "label", ["n DESC", *ORIGIN_COLUMNS], start=0)
    )
    labelled = with_columns(
        lookup_join(df, origins, ORIGIN_COLUMNS, "left", unshuffled=True), tokens=TOKENS
    )
    training = labelled.filter("NOT held_out")
    predictions = classify(with_columns(df, tokens=TOKENS), training, origins, "row_no")

    aliases = {f"predicted_{name}": name for name in ORIGIN_COLUMNS}
    label_lookup = origins.select(*aliased_exprs(prediction="label", **aliases))
    actuals = labelled.selectExpr(
        "row_no", "held_out", *ORIGIN_COLUMNS, "label <=> 0 AS naive"
    )
    scored = actuals.join(predictions, "row_no")
    return evaluate(
        lookup_join(scored, label_lookup, ["prediction"], "left").drop("prediction"),
        "accuracy of country and province",
        model=held_out_mean(
            "country = predicted_country AND province = predicted_province"
        ),
        baseline=held_out_mean("naive"),
    )
