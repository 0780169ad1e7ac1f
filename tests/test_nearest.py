"""Test the nearest-site search against a brute-force comparison of all point-site pairs."""

import re

import numpy as np
import pytest

from heliovine import session
from heliovine.operators.nearest import (
    Tolerance,
    find_candidate_sites,
    find_nearest_sites,
)
from heliovine.operators.site_cells import LEAF_SITES, group_into_cells
from tests.helpers import (
    pairwise_distances_km,
    get_physical_plan,
    make_positions_df,
    collect_rows,
)


def generate_positions(seed: int, n: int) -> list[tuple[float, float]]:
    """Generate dense clusters, including at the date line and a pole, plus uniform noise."""
    rng = np.random.default_rng(seed)
    cluster_specs = [(45, 7, 0.3), (45, 7, 0.02), (-40, 180, 1), (89.8, 0, 100)]
    clusters = [
        rng.normal(centre, (min(stddev, 1), stddev), (n, 2))
        for *centre, stddev in cluster_specs
    ]
    lat, lon = np.vstack(
        [*clusters, rng.uniform((-90, -180), (90, 180), (n // 20, 2))]
    ).T
    lat = lat.clip(-90, 90)
    lon = (lon + 180) % 360 - 180
    return list(zip(lat.round(2).tolist(), lon.round(2).tolist()))


SITES = [
    *generate_positions(1, 1500),
    *[(45.0, 7.0)] * 500,
    (1.0, 0.0),
    (-1.0, 0.0),
    (-40.0, 180.0),
]
POINTS = [
    *generate_positions(2, 100),
    (0, 0),
    (90, 33),
    (-90, 0),
    (-40, -180),
    (-45, -173),
]


def search(spark, points, sites, **options) -> list[tuple]:
    """Run the nearest-site search and return sorted (point, rank, site, distance_km) tuples."""
    nearest_df = find_nearest_sites(
        make_positions_df(spark, points, "point"),
        make_positions_df(spark, sites, "site"),
        ["point"],
        "site",
        **options,
    )
    return sorted(
        collect_rows(nearest_df.select("point", "nearness", "site", "distance_km"))
    )


@pytest.mark.parametrize("k", [1, 3])
def test_search_is_exact_and_breaks_ties_by_lowest_id(either_way, k):
    distances = pairwise_distances_km(POINTS, SITES)
    nearest = np.argsort(distances.round(6), axis=1, kind="stable")[:, :k]
    expected = [
        (point, rank, site, pytest.approx(distances[point, site], abs=1e-8))
        for point, sites in enumerate(nearest)
        for rank, site in enumerate(sites, 1)
    ]
    assert search(either_way, POINTS, SITES, k=k) == expected


def test_approximate_search_stays_within_tolerance_for_every_point(spark):
    results = search(spark, POINTS + POINTS, SITES, tolerance=Tolerance(1.1, 1.0))
    points, _, sites, reported_km = map(np.array, zip(*results))
    distances = pairwise_distances_km(POINTS + POINTS, SITES)
    assert points.tolist() == list(range(2 * len(POINTS)))
    assert reported_km == pytest.approx(distances[points, sites], abs=1e-8)
    assert (reported_km <= 1.1 * distances.min(axis=1) + 1.0).all()
    assert (sites[: len(POINTS)] == sites[len(POINTS) :]).all()


def test_sites_metres_apart_are_split_into_bounded_leaf_cells(spark):
    dense_sites = np.random.default_rng(4).normal((45, 7), 1e-5, (2000, 2)).tolist()
    cells = group_into_cells(
        make_positions_df(spark, dense_sites, "site"), "site", per_position=1
    )
    assert (
        max(n for (n,) in collect_rows(cells.levels[-1].rows.select("_n_sites")))
        <= LEAF_SITES
    )
    points = [*dense_sites[:5], (45, 7), (46, 8)]
    nearest = (
        pairwise_distances_km(points, dense_sites).round(6).argmin(axis=1).tolist()
    )
    assert [site for _, _, site, _ in search(spark, points, dense_sites)] == nearest


def test_returns_all_sites_including_antipode_when_fewer_than_k(spark):
    results = search(spark, [(10.0, 20.0)], [(-10.0, -160.0), (11.0, 20.0)], k=3)
    assert [site for _, _, site, _ in results] == [1, 0]


def test_empty_sites_or_points_return_no_rows(spark):
    assert search(spark, POINTS, []) == []
    assert search(spark, [], SITES[:5]) == []


def test_tolerance_requires_k_of_one(spark):
    with pytest.raises(ValueError, match="exactly 1"):
        search(spark, POINTS, SITES, k=2, tolerance=Tolerance(1.1, 1.0))


def test_tolerance_prunes_most_candidates_for_dense_sites(spark):
    input_dfs = make_positions_df(spark, POINTS, "point"), make_positions_df(
        spark, SITES, "site"
    )
    exact_count = find_candidate_sites(*input_dfs, ["point"], "site").count()
    assert (
        find_candidate_sites(
            *input_dfs, ["point"], "site", tolerance=Tolerance(1.1, 1.0)
        ).count()
        < exact_count / 2
    )


def test_partition_count_scales_with_points_even_with_few_sites(spark, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_BYTES", 1 << 16)
    large_session = spark.newSession()
    large_session.conf.set("spark.sql.shuffle.partitions", "5000")
    sites_df = make_positions_df(large_session, SITES[:3], "site")

    def count_partitions(n_points: int) -> int:
        points_df = large_session.range(n_points).selectExpr(
            "id", "1D AS lat", "2D AS lon"
        )
        plan = get_physical_plan(
            find_nearest_sites(points_df, sites_df, ["id"], "site")
        )
        return int(re.search(r"hashpartitioning\(_lot#\w+, (\d+)\)", plan)[1])

    assert count_partitions(200_000) == pytest.approx(
        10 * count_partitions(20_000), rel=0.01
    )
