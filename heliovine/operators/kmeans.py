"""Reproducible weighted k-means with multiple restarts.

A single initialisation can converge to a poor local optimum, so many runs are fitted together and
share each pass over the data. Each run initialises its centroids from all rows with k-means++, then
applies Lloyd's algorithm until it converges. The converged run with the lowest cost over all rows
is selected. Tasks emit only centroids and per-cluster sums.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from heliovine.operators.columns import aliased_exprs, array_of, with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.ranking import with_running_totals, top_k
from heliovine.sources.scratch import checkpoint_and_aggregate

N_STARTS = 32
MAX_STEPS = 100

# A run has converged once another iteration reassigns at most this fraction of the total weight.
CONVERGENCE_THRESHOLD = 0.01


class ConvergenceError(RuntimeError):
    """Raised when no k-means run converges within ``MAX_STEPS`` iterations."""


def cluster(
    rows: DataFrame,
    columns: Sequence[str],
    k: int,
    weight: str = "1",
    standardise: bool = False,
    seed: int = 1,
) -> DataFrame:
    """Add a ``cluster`` label to each row. All values in ``columns`` must be finite.

    Produces k non-empty clusters, or one per distinct point if there are fewer, numbered in no
    particular order. ``standardise`` scales each column to unit variance.
    """
    rows, stats = checkpoint_and_aggregate(
        rows,
        mean=_mean(columns, weight),
        varies=array_of(f"min({name}) < max({name})" for name in columns),
    )
    column_stats = zip(columns, stats["mean"], stats["varies"])
    features = [
        f"({name} - ({mean}D))" for name, mean, varies in column_stats if varies
    ]
    if not features:
        return with_columns(rows, cluster="0")
    if standardise:
        variances = rows.selectExpr(
            _mean([f"pow({x}, 2)" for x in features], weight)
        ).first()[0]
        features = [
            f"({name} / sqrt({variance}D))"
            for name, variance in zip(features, variances)
        ]

    row_hash = f"xxhash64({seed}, {', '.join(columns)})"
    points = rows.selectExpr(
        *aliased_exprs(
            point=array_of(features), weight=f"double({weight})", lot=row_hash
        )
    )
    centroids = _best_converged_centroids(
        points, _init_centroids(points, k, len(features))
    )
    return with_columns(
        rows, cluster=_nearest_cluster(_squared_distances(features, centroids))
    )


def best_binary_split(histogram: DataFrame, value: str, weight: str) -> Column:
    """Return the maximum value of the lower cluster in the optimal two-way split of a column.

    One-dimensional k-means needs no initialisation: clusters are intervals, so running totals over
    the distinct values can score every split. Returns null for fewer than two distinct values.
    """
    weighted = with_columns(
        histogram, one_group="true", n=weight, mass=f"double({weight}) * {value}"
    )
    splits = with_running_totals(weighted, ["one_group"], value, ["n", "mass"]).filter(
        "n_so_far < n_total"
    )
    mean_diff = (
        "(mass_total - mass_so_far) / (n_total - n_so_far) - mass_so_far / n_so_far"
    )
    separation = f"pow({mean_diff}, 2) * n_so_far * (n_total - n_so_far)"
    return top_k(splits, [f"{separation} DESC", value], 1).select(value).scalar()


def _init_centroids(points: DataFrame, k: int, n_features: int) -> np.ndarray:
    """Sample up to k distinct initial centroids per run with weighted k-means++.

    Each point gets an exponentially distributed sampling key, whose rate is the point's weight
    times its squared distance to the nearest centroid so far. The smallest key is selected. Keys
    are derived from hashes, so the result does not depend on partitioning.
    """

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            coords = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            hashes = batch["lot"].to_numpy().view(np.uint64)
            min_keys = []
            samples = []
            for run_centroids, multiplier in zip(centroids, multipliers):
                sq_dists = [
                    ((coords - centroid) ** 2).sum(axis=1) for centroid in run_centroids
                ]
                rates = batch["weight"].to_numpy() * (
                    np.min(sq_dists, axis=0) if sq_dists else 1
                )
                draws = -np.log(((hashes * multiplier >> 11) + 1) / 2**53)
                keys = np.divide(
                    draws, rates, out=np.full(len(rates), np.inf), where=rates > 0
                )
                min_keys.append(keys.min())
                samples.append(coords[keys.argmin()])
            yield pa.record_batch(
                {"start": range(len(min_keys)), "time": min_keys, "point": samples}
            )

    centroids, rng = np.empty((N_STARTS, 0, n_features)), np.random.default_rng(0)
    for multipliers in rng.integers(2**64, size=(k, N_STARTS), dtype=np.uint64) | 1:
        candidates = points.mapInArrow(
            sample_candidates, "start long, time double, point array<double>"
        )
        eligible = candidates.filter("time < double('infinity')")
        selected = sorted(
            aggregate_by(eligible, ["start"], point="min_by(point, time)").collect()
        )
        if len(selected) < N_STARTS:
            break
        centroids = np.concatenate(
            [centroids, [[row.point] for row in selected]], axis=1
        )
    return centroids


def _best_converged_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm and return the centroids of the lowest-cost converged run.

    Runs that produce an empty cluster are discarded.
    """
    previous, converged = None, []
    for _ in range(MAX_STEPS):
        totals = _lloyd_step(points, centroids, previous)
        size, reassigned, cost, sums = (
            totals[..., 0],
            totals[..., 1],
            totals[..., 2],
            totals[..., 3:],
        )
        is_converged = reassigned.sum(axis=1) <= CONVERGENCE_THRESHOLD * size.sum(
            axis=1
        )
        converged += [
            (cost[run].sum(), previous[run]) for run in np.flatnonzero(is_converged)
        ]
        is_active = ~is_converged & (size > 0).all(axis=1)
        previous, centroids = (
            centroids[is_active],
            sums[is_active] / size[is_active, :, None],
        )
        if not len(centroids):
            break
    if not converged:
        raise ConvergenceError(f"k-means did not settle within {MAX_STEPS} steps")
    return min(converged, key=lambda fit: fit[0])[1]


def _lloyd_step(
    points: DataFrame, centroids: np.ndarray, previous: np.ndarray | None
) -> np.ndarray:
    """Return the weight, reassigned weight, cost and feature sums for each run and cluster."""
    n_runs, k, n_features = centroids.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_runs, k, 3 + n_features))
        for batch in filter(len, batches):
            coords = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            for run in range(n_runs):
                sq_dists = ((coords - centroids[run, :, None]) ** 2).sum(axis=2)
                labels, prev_labels = sq_dists.argmin(axis=0), -1
                if previous is not None:
                    prev_labels = (
                        ((coords - previous[run, :, None]) ** 2)
                        .sum(axis=2)
                        .argmin(axis=0)
                    )
                member_weights = (labels == np.arange(k)[:, None]) * batch[
                    "weight"
                ].to_numpy()
                terms = [
                    np.ones(len(coords)),
                    labels != prev_labels,
                    sq_dists.min(axis=0),
                    coords,
                ]
                totals[run] += member_weights @ np.column_stack(terms)
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    flat_totals = (
        points.mapInArrow(aggregate_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    return flat_totals.toArrow().sort_by("cell")[1].to_numpy().reshape(n_runs, k, -1)


def _mean(features: Sequence[str], weight: str) -> str:
    return array_of(f"sum({weight} * {name}) / sum({weight})" for name in features)


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> str:
    """Build a SQL array of a row's squared distance to each centroid."""
    return array_of(
        " + ".join(
            f"pow({name} - ({coord}D), 2)" for name, coord in zip(features, centroid)
        )
        for centroid in centroids.tolist()
    )


def _nearest_cluster(distances: str) -> str:
    return f"int(array_position({distances}, array_min({distances})) - 1)"
