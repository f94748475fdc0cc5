"""NumPy kernels that run on executors, one partition or batch of rows at a time."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of matrix entries that a kernel holds in memory at once.
MAX_MATRIX_ENTRIES = 2**20

TopKResult = tuple[np.ndarray, np.ndarray, np.ndarray]


def label_connected_components(
    n_nodes: int, tails: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component. Node ids are zero-based."""
    labels = np.arange(n_nodes)
    while (labels[tails] != labels[heads]).any():
        endpoint_labels = labels[tails], labels[heads]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def peel(
    degrees: np.ndarray, tails: np.ndarray, heads: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the nodes removed by k-core peeling over the given subset of their distinct edges."""
    degrees, tails, heads = degrees.copy(), np.r_[tails, heads], np.r_[heads, tails]
    local_degrees = np.bincount(tails, minlength=len(degrees))
    neighbours = heads[np.argsort(tails)]
    ends = np.cumsum(local_degrees)
    frontier = np.flatnonzero(degrees < k)
    while len(frontier):
        counts = local_degrees[frontier]
        adjacent = neighbours[
            np.arange(counts.sum())
            + np.repeat(ends[frontier] - np.cumsum(counts), counts)
        ]
        affected, decrements = np.unique(
            adjacent[degrees[adjacent] >= k], return_counts=True
        )
        degrees[affected] -= decrements
        frontier = affected[degrees[affected] < k]
    return degrees < k


def top_k_dot_products(queries: np.ndarray, targets: np.ndarray, k: int) -> TopKResult:
    """Return the query index, target index and score of each query's ``k`` largest dot products."""
    return _top_k_per_row(
        (
            (rows, queries[rows] @ targets.T)
            for rows in _iter_row_blocks(len(queries), len(targets))
        ),
        k,
    )


def sum_leaf_credits(
    points: np.ndarray, lower: np.ndarray, upper: np.ndarray, contributions: np.ndarray
) -> np.ndarray:
    """Sum ``contributions[leaf, mask]`` over all leaves, where the bitmask marks the bounds that a point satisfies."""
    bits = 1 << np.arange(points.shape[1])
    total = np.zeros((len(points), contributions.shape[2]))
    for leaf, leaf_contributions in enumerate(contributions):
        total += leaf_contributions[
            ((points > lower[leaf]) & (points <= upper[leaf])) @ bits
        ]
    return total


def _iter_row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    block_size = max(1, MAX_MATRIX_ENTRIES // max(1, n_columns))
    return (slice(start, start + block_size) for start in range(0, n_rows, block_size))


def _top_k_per_row(blocks: Iterator[tuple[slice, np.ndarray]], k: int) -> TopKResult:
    """Select each row's ``k`` largest scores, compared at nine decimals with ties broken by lowest column index."""
    results = []
    for rows, scores in blocks:
        n_rows, n_columns = scores.shape
        sort_keys = (
            np.arange(n_columns) - np.rint(scores * 1e9).astype(np.int64) * n_columns
        )
        columns = np.argpartition(sort_keys, min(k, n_columns) - 1, axis=1)[:, :k]
        top_scores = np.take_along_axis(scores, columns, axis=1)
        results.append(
            (
                np.repeat(rows.start + np.arange(n_rows), top_scores.shape[1]),
                columns.ravel(),
                top_scores.ravel(),
            )
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))
