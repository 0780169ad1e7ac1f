"""Test connected components and single-linkage clustering against brute-force label propagation."""

from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from heliovine.operators import components
from heliovine.operators.components import connected_components
from heliovine.operators.proximity import single_linkage_clusters
from heliovine.queries.places import growing_areas
from tests.helpers import pairwise_distances_km, make_positions_df, collect_rows

DEGREES_PER_KM = 1 / 111.19508023


def group_by_label(assignments) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in assignments:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def reference_clusters(positions, link_km: float) -> set[frozenset]:
    adjacency = pairwise_distances_km(positions, positions).round(6) <= link_km
    labels = None
    next_labels = np.arange(len(positions))
    while not np.array_equal(labels, next_labels):
        labels = next_labels
        next_labels = np.where(adjacency, next_labels, len(positions)).min(axis=1)
    return group_by_label(enumerate(labels))


def compute_clusters(spark, positions, link_km: float) -> set[frozenset]:
    clustered_df = single_linkage_clusters(
        make_positions_df(spark, positions, "id"), link_km
    )
    return group_by_label(collect_rows(clustered_df.select("id", "cluster")))


def test_long_chain_star_and_self_loop_form_three_components(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1200)] * 2
    edges_df = spark.createDataFrame([*chain, *star, (-5, -5)], "a bigint, b bigint")
    expected = {frozenset(range(401)), frozenset(range(1000, 1200)), frozenset([-5])}
    assert group_by_label(collect_rows(connected_components(edges_df).rows)) == expected


def test_plan_size_estimate_stays_bounded_across_iterations(spark):
    chain_df = spark.range(100).selectExpr("id AS a", "id + 1 AS b")
    with patch.object(
        components, "_merge_targets", wraps=components._merge_targets
    ) as merge_spy:
        connected_components(chain_df)
    plans = [
        call.args[0]._jdf.queryExecution().optimizedPlan()
        for call in merge_spy.call_args_list
    ]
    assert len(plans) > 3
    assert all(plan.stats().sizeInBytes() < 1_000_000 for plan in plans)


def test_clusters_are_exact_across_date_line_and_pole(either_way):
    rng = np.random.default_rng(3)
    date_line = rng.uniform((-40.4, 179.5), (-39.6, 180.5), (300, 2))
    date_line[:, 1] = (date_line[:, 1] + 180) % 360 - 180
    pole = rng.uniform((89.7, -180), (90, 180), (100, 2))
    near_threshold = [
        (0.0, 0.0),
        (0.0, 0.0),
        (0.0, 5.0000004 * DEGREES_PER_KM),
        (0.0, 10.000002 * DEGREES_PER_KM),
    ]
    positions = [*date_line.tolist(), *pole.tolist(), *near_threshold]
    assert compute_clusters(either_way, positions, 5.0) == reference_clusters(
        positions, 5.0
    )


@pytest.mark.parametrize("gap_km, n_clusters", [(4.999, 1), (5.001, 2)])
def test_dense_cells_merge_only_if_a_pair_is_within_link_distance(
    spark, gap_km, n_clusters
):
    """Cluster two dense diagonal lines 5.05 km apart, with a point between them `gap_km` from the first."""
    along = np.array([DEGREES_PER_KM, DEGREES_PER_KM]) / 2**0.5
    across = np.array([DEGREES_PER_KM, -DEGREES_PER_KM]) / 2**0.5
    line = np.linspace(0.2, 2.2, 301)[:, None] * along
    positions = np.vstack(
        [line, line + 5.05 * across, line[170] + gap_km * across]
    ).tolist()
    actual = compute_clusters(spark, positions, 5.0)
    assert actual == reference_clusters(positions, 5.0)
    assert len(actual) == n_clusters
