"""K-means clustering into score classes, review segments and climate zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from heliovine.operators.columns import aliased_exprs
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.kmeans import best_binary_split, cluster
from heliovine.operators.ranking import top_k
from heliovine.schemas import MONTH_COLUMNS
from heliovine.sources.scratch import checkpoint

SEGMENT_FEATURES = {
    "points": "double(points)",
    "log_price": "ln(price)",
    "radiation": "radiation_avg",
}


def score_classes(reviews: DataFrame) -> DataFrame:
    """Summarise the low (0) and high (1) score classes from the optimal 2-means split on points."""
    histogram = checkpoint(aggregate_by(reviews, ["points"], n="count(*)"))
    is_higher = col("points") > best_binary_split(histogram, "points", "n")
    return aggregate_by(
        histogram.withColumn("cluster", when(is_higher, 1).otherwise(0)),
        ["cluster"],
        center="sum(n * points) / sum(n)",
        size="sum(n)",
        min_points="min(points)",
        max_points="max(points)",
    )


def review_segments(enriched: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Summarise k clusters of priced reviews, fitted on standardised score, log price and radiation."""
    features = enriched.filter("price > 0").selectExpr(
        *aliased_exprs(**SEGMENT_FEATURES)
    )
    feature_counts = aggregate_by(features, list(SEGMENT_FEATURES), n="count(*)")
    clustered = cluster(
        feature_counts, list(SEGMENT_FEATURES), k, "n", standardise=True, seed=seed
    )
    mean_exprs = {
        f"{name}_mean": f"sum(n * {name}) / sum(n)" for name in SEGMENT_FEATURES
    }
    segments = aggregate_by(clustered, ["cluster"], size="sum(n)", **mean_exprs)
    return _renumber_clusters(segments, "points_mean", k, "segment").drop("cluster")


def climate_zones(stations: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Cluster usable stations into k zones by monthly radiation. Zone 0 has the lowest average."""
    features = stations.filter("usable").selectExpr(
        "station_id", "radiation_avg", *MONTH_COLUMNS
    )
    clustered = cluster(features, MONTH_COLUMNS, k, seed=seed)
    cluster_radiation = aggregate_by(
        clustered, ["cluster"], brightness="avg(radiation_avg)"
    )
    zones = broadcast(_renumber_clusters(cluster_radiation, "brightness", k, "zone"))
    return clustered.join(zones, "cluster").select(
        "station_id", "radiation_avg", "zone"
    )


def _renumber_clusters(
    clusters: DataFrame, order_by: str, k: int, output_col: str
) -> DataFrame:
    """Number up to k clusters from 0, in ascending order of the ``order_by`` column."""
    ranked = top_k(clusters, [order_by, "cluster"], k, output_col)
    return ranked.selectExpr(
        f"int({output_col} - 1) AS {output_col}", *clusters.columns
    )
