"""Tests for regression edge cases, predictors on held-out rows, and clustering quality."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from heliovine.models import clusters, estimates, origin
from heliovine.models.score_curve import score_regression
from heliovine.operators import kmeans
from heliovine.queries import models
from heliovine.queries.inputs import Inputs
from heliovine.queries.study import kmeans_scores
from heliovine.schemas import MONTH_COLUMNS
from heliovine.sources.scratch import checkpoint
from tests.helpers import assert_same_rows, run_duckdb_query, collect_rows

ENRICHED_SCHEMA = "points int, price double, radiation_avg double"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares over several random k-means restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(15):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize(
    "prices, radiations",
    [
        ([5.1, 7.3, 9.9], [12.1, 17.3]),
        ([0.1], [12.1, 14.2, 17.3]),
        ([5.1, 7.3], [14.1]),
    ],
)
def test_rank_deficient_regression_returns_null_coefficients(spark, prices, radiations):
    rows = [
        (80 + n, price, radiation)
        for n in range(7)
        for price in prices
        for radiation in radiations
    ]
    fit_df = score_regression(spark.createDataFrame(rows, ENRICHED_SCHEMA)).drop("term")
    assert collect_rows(fit_df) == [(None, None, len(rows))] * 4


def test_constant_target_gives_intercept_only_fit_even_for_narrow_radiation_range(
    spark,
):
    rows = [
        (88, price, radiation)
        for price in (5.0, 9.0)
        for radiation in (15.0, 15.01, 15.02)
    ]
    fit_df = score_regression(spark.createDataFrame(rows, ENRICHED_SCHEMA)).select(
        "coefficient", "r_squared"
    )
    assert collect_rows(fit_df) == [(88.0, None), (0.0, None), (0.0, None), (0.0, None)]


def test_score_classes_minimize_within_cluster_variance(spark, sample_dir):
    points = run_duckdb_query("merge_reviews", sample_dir).df().points
    splits = [
        (points[points <= threshold], points[points > threshold])
        for threshold in sorted(set(points))[:-1]
    ]
    best_split = min(
        splits, key=lambda split: sum(group.var(ddof=0) * len(group) for group in split)
    )
    expected = [
        (
            cluster_id,
            float(group.mean()),
            len(group),
            int(group.min()),
            int(group.max()),
        )
        for cluster_id, group in enumerate(best_split)
    ]
    assert_same_rows(collect_rows(kmeans_scores(spark, sample_dir)), expected)


@pytest.mark.parametrize(
    "points, classes",
    [
        ([80, 81, 99, 100], [(0, 80.5, 2), (1, 99.5, 2)]),
        ([80, 100] * 50 + [3500], [(0, 90.0, 100), (1, 3500.0, 1)]),
        ([88, 88], [(0, 88.0, 2)]),
    ],
)
def test_score_classes_with_few_distinct_scores(either_way, points, classes):
    actual_df = clusters.score_classes(
        either_way.createDataFrame([(p,) for p in points], "points int")
    )
    assert_same_rows(
        collect_rows(actual_df.select("cluster", "center", "size")), classes
    )


def test_climate_zones_converge_to_near_optimal_cost(spark, sample_dir):
    zones = models.climate_zones(spark, sample_dir).toPandas()
    usable_stations = Inputs(spark, sample_dir).stations().where("usable").toPandas()
    assert sorted(zones.station_id) == sorted(usable_stations.station_id)
    features = (
        usable_stations.set_index("station_id")
        .loc[zones.station_id, [*MONTH_COLUMNS]]
        .to_numpy()
    )
    centroids = np.array(
        [features[zones.zone == zone].mean(axis=0) for zone in range(4)]
    )
    assert (np.diff(centroids.mean(axis=1)) >= 0).all()
    distances = squared_distances(features, centroids)
    assert (distances.argmin(axis=1) == zones.zone).mean() >= 0.98
    assert distances[zones.index, zones.zone].sum() <= 1.05 * best_kmeans_cost(
        features, 4
    )


def test_few_distinct_feature_vectors_get_one_segment_each(spark):
    rows = [(90, 10.0, 0.1)] * 30 + [(80, 10.0, 0.1), (85, 10.0, 0.1), (99, 0.0, 0.1)]
    segments_df = clusters.review_segments(spark.createDataFrame(rows, ENRICHED_SCHEMA))
    actual_df = segments_df.select("segment", "size", "points_mean")
    assert collect_rows(actual_df) == [(0, 1, 80.0), (1, 1, 85.0), (2, 30, 90.0)]


def test_kmeans_assigns_rare_points_their_own_clusters(spark):
    df = spark.range(2002).selectExpr("id", "if(id < 2, 4D + id, 10D * (id % 2)) AS x")
    assert len(set(collect_rows(kmeans.cluster(df, ["x"], 4).select("cluster")))) == 4


def test_kmeans_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 1)
    with pytest.raises(kmeans.ConvergenceError):
        kmeans.cluster(spark.range(99).selectExpr("double(id) AS x"), ["x"], 2)


PREDICTORS = {
    "points": (estimates.predict_points, "points", "1"),
    "price": (estimates.estimate_prices, "price", "price * 1000"),
    "origin": (origin.predict_origin, "country", "'Elsewhere'"),
}


@pytest.fixture(scope="module")
def vintages(spark, sample_dir):
    df = Inputs(spark, sample_dir).vintages()
    return checkpoint(df.withColumn("radiation_avg", lit(None).cast("double")))


@pytest.fixture(scope="module")
def fitted(vintages) -> dict:
    return {name: predict(vintages) for name, (predict, _, _) in PREDICTORS.items()}


def test_predictors_beat_baseline_on_held_out_rows(fitted):
    assert all(result.n_held_out >= 500 for result in fitted.values())
    assert fitted["points"].model <= 0.9 * fitted["points"].baseline
    assert fitted["price"].model <= 0.9 * fitted["price"].baseline
    assert fitted["origin"].model >= fitted["origin"].baseline + 0.05


def test_reported_metrics_match_returned_predictions(fitted):
    pdf = fitted["price"].predictions.toPandas().query("price > 0")
    held_out = pdf[pdf.held_out]
    train_log_mean = np.log(pdf.price[~pdf.held_out]).mean()
    errors = (
        np.log(held_out.price / held_out.estimated_price),
        np.log(held_out.price) - train_log_mean,
    )
    expected = [np.sqrt((error**2).mean()) for error in errors]
    assert [fitted["price"].model, fitted["price"].baseline] == pytest.approx(expected)

    pdf = fitted["origin"].predictions.toPandas()
    y_true = pdf.country + "/" + pdf.province
    y_pred = pdf.iloc[:, 4] + "/" + pdf.iloc[:, 5]
    assert set(y_pred) <= set(y_true[~pdf.held_out])
    expected = [
        (y_true == pred)[pdf.held_out].mean()
        for pred in (y_pred, y_true[~pdf.held_out].mode()[0])
    ]
    assert [fitted["origin"].model, fitted["origin"].baseline] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("name", PREDICTORS)
def test_held_out_labels_do_not_leak_into_predictions(vintages, fitted, name):
    predict, label_col, corrupt_expr = PREDICTORS[name]
    corrupted = predict(
        vintages.withColumn(
            label_col, expr(f"if(row_no % 5 = 0, {corrupt_expr}, {label_col})")
        )
    )
    assert_same_rows(
        *(
            collect_rows(r.predictions.drop(label_col))
            for r in (corrupted, fitted[name])
        )
    )


@pytest.mark.parametrize("name", PREDICTORS)
def test_predictions_are_null_only_without_training_rows(vintages, name):
    predict = PREDICTORS[name][0]
    labelled_df = vintages.where("price > 0 AND province IS NOT NULL")
    held_out_df = labelled_df.where("row_no % 5 = 0")
    train_df = labelled_df.where("row_no % 5 > 0").limit(1)
    assert {row[-1] for row in predict(held_out_df).predictions.collect()} == {None}
    assert None not in {
        row[-1] for row in predict(held_out_df.union(train_df)).predictions.collect()
    }


def test_origin_model_is_robust_to_long_tail_of_singleton_classes(vintages, fitted):
    copies_df = vintages.where("row_no % 5 > 0").selectExpr(
        "*", "explode(sequence(1, 8)) AS copy"
    )
    overrides = {
        "row_no": "row_no + copy * 5000000000",
        "province": "concat(row_no, '/', copy)",
    }
    long_tail_df = copies_df.withColumns(
        {name: expr(expression) for name, expression in overrides.items()}
    )
    result = origin.predict_origin(vintages.unionByName(long_tail_df.drop("copy")))
    assert result.n_held_out == fitted["origin"].n_held_out
    assert result.model >= result.baseline + 0.05


@pytest.mark.parametrize(
    "query", ["predict_region", "predict_points", "estimate_missing_prices"]
)
def test_predictor_logs_held_out_metrics(spark, awkward_dir, caplog, query):
    with caplog.at_level("INFO", "heliovine"):
        n_held_out = (
            getattr(models, query)(spark, awkward_dir).where("held_out").count()
        )
    assert re.search(
        rf"on {n_held_out} held-out rows: [\d.]+, against [\d.]+", caplog.text
    )
