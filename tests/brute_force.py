"""Brute-force reference implementations for validating clustering results."""

from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np


def squared_distances(points, centres) -> np.ndarray:
    """Return squared distances, with one row per point and one column per centre."""
    return (
        (np.asarray(points, float)[:, None, :] - np.asarray(centres, float)[None, :, :])
        ** 2
    ).sum(axis=2)


def clustering_cost(points, centres) -> float:
    return squared_distances(points, centres).min(axis=1).sum()


def best_split_by_enumeration(points: list[tuple], k: int) -> list[list[tuple]]:
    """Return the lowest-cost split into ``k`` contiguous clusters, using exact arithmetic. Ties keep the first."""
    points = sorted(points)

    def cluster_cost(cluster):
        axes = [[Fraction(value) for value in axis] for axis in zip(*cluster)]
        return sum(
            sum(value**2 for value in axis) - sum(axis) ** 2 / len(cluster)
            for axis in axes
        )

    boundaries = [i for i in range(1, len(points)) if points[i] != points[i - 1]]
    splits = (
        [points[a:b] for a, b in pairwise([0, *cuts, len(points)])]
        for cuts in combinations(boundaries, k - 1)
    )
    return min(splits, key=lambda clusters: sum(map(cluster_cost, clusters)))


def optimal_centres(points, k: int) -> np.ndarray:
    """Return the means of the optimal contiguous clusters, using standard quadratic-time dynamic programming."""
    distinct, counts = np.unique(np.asarray(points, float), axis=0, return_counts=True)
    size = len(distinct)
    if size <= k:
        return distinct
    cluster_cost = np.full((size + 1, size + 1), np.inf)
    for start in range(size):
        offsets = distinct[start:] - distinct[start]
        weights = counts[start:, None]
        sse = (weights * offsets**2).cumsum(0) - (weights * offsets).cumsum(
            0
        ) ** 2 / weights.cumsum(0)
        cluster_cost[start, start + 1 :] = sse.sum(axis=1)
    min_cost, cuts = cluster_cost[0], [[0, end] for end in range(size + 1)]
    for _ in range(k - 1):
        totals = min_cost[:, None] + cluster_cost
        min_cost, cuts = totals.min(axis=0), [
            [*cuts[start], end] for end, start in enumerate(totals.argmin(axis=0))
        ]
    return np.array(
        [
            np.average(distinct[a:b], axis=0, weights=counts[a:b])
            for a, b in pairwise(cuts[size])
        ]
    )


def best_kmeans_cost(points, k: int) -> float:
    """Return the lowest cost over ten runs of k-means++ and Lloyd's algorithm, with one row per member."""
    points, rng, costs = np.asarray(points, float), np.random.default_rng(1), []
    for _ in range(10):
        centres = points[[rng.integers(len(points))]]
        while (
            len(centres) < k
            and (weights := squared_distances(points, centres).min(axis=1)).any()
        ):
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(300):
            labels = squared_distances(points, centres).argmin(axis=1)
            previous = centres
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            if np.array_equal(previous, centres):
                break
        costs.append(clustering_cost(points, centres))
    return min(costs)


def tier(score: float, low_cutoff: float, high_cutoff: float) -> int:
    return 1 if score <= low_cutoff else 3 if score >= high_cutoff else 2
