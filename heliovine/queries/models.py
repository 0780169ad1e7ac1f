"""Queries that fit models. Predictors log their holdout score alongside a naive baseline."""

from pyspark.sql import DataFrame, SparkSession

from heliovine.models import clusters, estimates, origin, score_curve
from heliovine.plans import enrichment
from heliovine.queries.inputs import Inputs


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress score on price and radiation, with a turning point where radiation lowers scores."""
    return score_curve.score_regression(
        Inputs(spark, data_dir).enriched("points", "price")
    )


def predict_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a wine's country and province from its score, price, variety and tasting note."""
    return origin.predict_origin(Inputs(spark, data_dir).vintages()).predictions


def predict_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a wine's score from its price, variety, winery, origin, vintage and radiation."""
    inputs = Inputs(spark, data_dir)
    radiation = inputs.place_stations().select("place", "radiation_avg")
    reviews = enrichment.join_by_place(
        inputs.vintages().drop("description"), radiation, "left"
    )
    return estimates.predict_points(reviews).predictions


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for every review, so price reports can include those with missing prices."""
    return estimates.estimate_prices(Inputs(spark, data_dir).vintages()).predictions


def review_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the reviews into five segments by score, price and radiation."""
    return clusters.review_segments(Inputs(spark, data_dir).enriched("points", "price"))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into four climate zones by their twelve-month radiation curve."""
    return clusters.climate_zones(Inputs(spark, data_dir).stations())
