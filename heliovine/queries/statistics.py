"""Statistical analyses of scores and prices beyond simple averages."""

from pyspark.sql import DataFrame, SparkSession

from heliovine.plans import breadth, fairness, prices, reviews
from heliovine.queries.inputs import Inputs
from heliovine.schemas import REGION_LEVELS


def best_value_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wines on the score/price Pareto frontier of each variety."""
    pareto_df = prices.filter_pareto_optimal(Inputs(spark, data_dir).valid_rows())
    output_columns = (
        "variety",
        "points",
        "price",
        "country",
        "province",
        "winery",
        "designation",
    )
    return reviews.deduplicate_reviews(pareto_df, output_columns)


def price_score_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between price and score, overall and by country."""
    return prices.rank_correlation(
        Inputs(spark, data_dir).reviews("country", "points", "price")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles for each score."""
    return prices.quantiles_by_points(
        Inputs(spark, data_dir).reviews("points", "price")
    )


def taster_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each taster's scores with other tasters' scores for the same country and variety."""
    return fairness.taster_bias(Inputs(spark, data_dir).vintages())


def adjusted_variety_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variety scores adjusted for region effects."""
    reviews_df = Inputs(spark, data_dir).reviews(*REGION_LEVELS, "variety", "points")
    return fairness.adjusted_variety_scores(reviews_df)


def variety_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variety's probability of ranking in the top 20 by resampling."""
    return fairness.rank_stability(Inputs(spark, data_dir).reviews("variety", "points"))


def approx_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of varieties, wineries and regions, overall and by country."""
    return breadth.approx_distinct_counts(Inputs(spark, data_dir).valid_rows())


def frequent_wineries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wineries that account for at least 0.1% of all reviews."""
    return breadth.frequent_values(Inputs(spark, data_dir).reviews("winery"), "winery")
