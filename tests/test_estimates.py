"""Tests for approximate and iterative queries against NumPy and pandas reference results."""

import numpy as np
import pandas as pd
import pytest

from heliovine.queries import sql, statistics
from heliovine.queries.catalog import QUERIES
from heliovine.queries.stations import approx_nearest_station
from heliovine.schemas import REGION_LEVELS
from tests.helpers import run_duckdb_query, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def reviews(data_dir) -> pd.DataFrame:
    return run_duckdb_query("merge_reviews", data_dir).df()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in sql.names()])
def test_queries_handle_empty_tables(spark, empty_dir, name):
    expected_count = 4 if name == "score_regression" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_count


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, reviews):
    def expected_counts(df: pd.DataFrame):
        counts = (
            df.variety.nunique(),
            df.winery.nunique(),
            len(df.drop_duplicates([*REGION_LEVELS])),
        )
        return pytest.approx(counts, rel=0.05)

    expected = {
        None: expected_counts(reviews),
        **{c: expected_counts(df) for c, df in reviews.groupby("country")},
    }
    estimates = collect_rows(statistics.approx_country_counts(spark, data_dir))
    assert {row[0]: row[1:] for row in estimates} == expected


def test_approx_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, data_dir, reviews
):
    groups = reviews.dropna(subset="price").groupby("points").price
    estimates = collect_rows(statistics.approx_price_quantiles(spark, data_dir))
    assert {points: n for points, n, *_ in estimates} == groups.size().to_dict()
    for points, n, *quantiles in estimates:
        prices = groups.get_group(points)
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(prices)
        for probability, estimate in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            assert (prices < estimate).sum() <= (probability + 0.01) * n + 1
            assert (prices <= estimate).sum() >= (probability - 0.01) * n - 1


def test_adjusted_scores_match_ridge_regression_solution(spark, data_dir, reviews):
    reviews_with_variety = reviews.dropna(subset="variety")
    variety_dummies = pd.get_dummies(reviews_with_variety.variety)
    design = np.hstack(
        [
            variety_dummies,
            pd.get_dummies(
                reviews_with_variety.groupby([*REGION_LEVELS], dropna=False).ngroup()
            ),
        ]
    )
    design = design.astype(float)
    mean = reviews_with_variety.points.mean()
    regularised_gram = design.T @ design + 20 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        regularised_gram, design.T @ (reviews_with_variety.points - mean)
    )

    actual = (
        statistics.adjusted_variety_scores(spark, data_dir)
        .toPandas()
        .set_index("variety")
    )
    expected = reviews_with_variety.groupby("variety").points.agg(["size", "mean"])
    expected["adjusted"] = pd.Series(
        mean + effects[: variety_dummies.shape[1]], variety_dummies.columns
    )
    assert sorted(actual.index) == list(expected.index)
    assert actual.loc[expected.index].to_numpy() == pytest.approx(
        expected.to_numpy(), abs=1e-7
    )


def test_rank_stability_matches_row_level_bootstrap(
    spark, spread_out, data_dir, reviews
):
    rng = np.random.default_rng(1)
    scores = {
        name: p.to_numpy()
        for name, p in reviews.groupby("variety").points
        if len(p) > 20
    }
    bootstrap_samples = {
        name: rng.choice(points, (2000, len(points))) for name, points in scores.items()
    }
    means = pd.DataFrame(
        {name: resamples.mean(axis=1) for name, resamples in bootstrap_samples.items()}
    )
    top_k_rates = (means.rank(axis=1, ascending=False, method="first") <= 20).mean()
    expected = [
        (
            name,
            len(p),
            pytest.approx(p.mean()),
            pytest.approx(top_k_rates[name], abs=0.07),
        )
        for name, p in scores.items()
    ]
    actual = sorted(collect_rows(statistics.variety_rank_stability(spark, data_dir)))
    assert actual == expected
    assert sum(row[-1] for row in actual) == pytest.approx(min(20, len(scores)))
    assert (
        sorted(collect_rows(statistics.variety_rank_stability(spread_out, data_dir)))
        == actual
    )
