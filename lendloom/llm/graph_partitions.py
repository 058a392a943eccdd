"""Balanced partitioning of the k-nearest-neighbour graph of a bounded sample of vectors."""

from __future__ import annotations

import numpy as np

from lendloom.llm.arrays import offsets_to_row_indices, run_offsets

# Fraction by which a partition's size may deviate from the mean.
IMBALANCE_TOLERANCE = 0.05

_BLOCK_ROWS = 256


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return each point's top ``k`` neighbours by inner product (all other points, if fewer)."""
    k = min(k, len(points) - 1)
    neighbours = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), _BLOCK_ROWS):
        distance = -points[start : start + _BLOCK_ROWS] @ points.T
        distance[np.arange(len(distance)), start + np.arange(len(distance))] = np.inf
        neighbours[start : start + _BLOCK_ROWS] = np.argpartition(distance, k)[:, :k]
    return neighbours


def _bisect(points: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign balanced partitions by recursive bisection along the first principal component."""
    labels = np.zeros(len(points), np.int64)
    if n_partitions > 1 and len(points) > 1:
        centred = points - points.mean(axis=0)
        n_low = n_partitions // 2
        order = np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable"
        )
        low, high = np.split(order, [len(order) * n_low // n_partitions])
        labels[low] = _bisect(points[low], n_low)
        labels[high] = n_low + _bisect(points[high], n_partitions - n_low)
    return labels


def _rank_within_group(groups: np.ndarray) -> np.ndarray:
    """Return each item's zero-based rank within its group, in input order."""
    order = np.argsort(groups, kind="stable")
    ranks = np.empty(len(groups), np.int64)
    offsets = run_offsets(groups[order])
    ranks[order] = np.arange(len(groups)) - offsets[offsets_to_row_indices(offsets)]
    return ranks


def partition_graph(
    points: np.ndarray,
    neighbours: np.ndarray,
    n_partitions: int,
    n_iter: int = 40,
    seed: int = 0,
) -> np.ndarray:
    """Assign nodes to balanced partitions with a small edge cut.

    A geometric bisection is refined by size-constrained label propagation. In each iteration, a
    random half of the nodes are candidates to move to the partition with most of their edges. The
    highest-gain moves are accepted while both partitions stay within ``IMBALANCE_TOLERANCE`` of
    the mean size.
    """
    rng = np.random.default_rng(seed)
    labels = _bisect(points, n_partitions)
    n = len(points)
    knn_src = np.repeat(np.arange(n), neighbours.shape[1])
    src = np.append(knn_src, neighbours)
    dst = np.append(neighbours, knn_src)
    min_size = np.floor(n / n_partitions * (1 - IMBALANCE_TOLERANCE))
    max_size = np.ceil(n / n_partitions * (1 + IMBALANCE_TOLERANCE))
    for _ in range(n_iter):
        pair_keys, edge_counts = np.unique(
            src * n_partitions + labels[dst], return_counts=True
        )
        nodes, targets = np.divmod(pair_keys, n_partitions)
        gain = (
            edge_counts
            - np.bincount(nodes, edge_counts * (targets == labels[nodes]), n)[nodes]
        )
        is_sampled = rng.random(n) < 0.5
        candidates = np.flatnonzero(
            (gain >= 0) & (targets != labels[nodes]) & is_sampled[nodes]
        )
        candidates = candidates[
            np.argsort(rng.random(len(candidates)) - gain[candidates])
        ]
        candidates = candidates[_rank_within_group(nodes[candidates]) == 0]
        nodes = nodes[candidates]
        targets = targets[candidates]
        sizes = np.bincount(labels, minlength=n_partitions)
        accepted = _rank_within_group(targets) < (max_size - sizes)[targets]
        accepted &= (
            _rank_within_group(labels[nodes]) < (sizes - min_size)[labels[nodes]]
        )
        labels[nodes[accepted]] = targets[accepted]
    return labels
