"""An interpretable regression of score on price and radiation."""

from pyspark.sql import DataFrame

from heliovine.operators.columns import with_columns
from heliovine.operators.least_squares import fit_linear_regression
from heliovine.sources.literals import literal_table

FEATURE_EXPRESSIONS = {
    "log_price": "ln(price)",
    "radiation": "radiation_avg",
    "radiation_squared": "pow(radiation_avg, 2)",
}


def score_regression(enriched: DataFrame) -> DataFrame:
    """Regress points on log price, radiation and squared radiation, using reviews with a price.

    A negative ``radiation_squared`` coefficient means that more radiation improves scores only up
    to a point. Coefficients and ``r_squared`` are null if the fit has no unique solution.
    """
    fit = fit_linear_regression(
        with_columns(enriched.filter("price > 0"), **FEATURE_EXPRESSIONS),
        list(FEATURE_EXPRESSIONS),
        "points",
    )
    rows = [
        (
            term,
            *((coefficient, fit.r_squared) if fit.unique else (None, None)),
            fit.n_rows,
        )
        for term, coefficient in {"intercept": fit.intercept, **fit.slopes}.items()
    ]
    schema = "term string, coefficient double, r_squared double, n_reviews bigint"
    return literal_table(enriched.sparkSession, rows, schema)
