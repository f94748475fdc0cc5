"""Exact k-means on integer vectors, with a progressive search for the nearest centroid.

The Walsh-Hadamard transform uses only sums and differences, and scales every squared distance by the number of
dimensions. The squared differences of the first few coefficients therefore give an integer lower bound, and a
centroid is pruned once that bound exceeds the full distance to another (Hel-Or and Hel-Or, TPAMI 2005).

Vectors are never shuffled. In each iteration, every task receives the centroids and returns partial sums per cluster.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    sha2,
    size,
)
from pyspark.sql.types import StructType

from corater.sources.workspace import materialize

N_CLUSTERS = 16
N_ITERATIONS = 3
DIMENSIONS = 64
SCALE = 64
COEFFICIENTS_PER_STEP = 8

_MAX_BIGINT = 2**63 - 1
_DIGIT_BITS = 32
_PAIRS_PER_BATCH = 2**15


@dataclass(frozen=True)
class Centroids:
    """Cluster centres quantized as ``floor(scale * x)``. A cluster's id is its index in ``points``.

    Input rows are ``vec_id, embedding``. Embeddings that are null, have the wrong length or contain a null or
    non-finite component are always filtered out. Duplicate rows count separately, null ids are chosen last as seeds,
    other columns are ignored, and input with no valid vectors produces no centroids and no rows.
    """

    points: tuple[tuple[int, ...], ...]
    dimensions: int = DIMENSIONS
    scale: int = SCALE

    @classmethod
    def fit(
        cls,
        vectors_df: DataFrame,
        n_clusters: int = N_CLUSTERS,
        n_iterations: int = N_ITERATIONS,
        dimensions: int = DIMENSIONS,
        scale: int = SCALE,
        seed: int = 1,
    ) -> "Centroids":
        """Initialize from the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, then run Lloyd's iterations."""
        if dimensions.bit_count() != 1:
            raise ValueError(
                f"The transform needs a power of two as the number of dimensions, not {dimensions}"
            )
        id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        seeds_df = (
            _filter_valid_vectors(vectors_df, dimensions, scale)
            .orderBy(id_hash.asc_nulls_last(), "embedding")
            .limit(n_clusters)
        )
        points = tuple(
            tuple(math.floor(scale * x) for x in row.embedding)
            for row in seeds_df.collect()
        )
        centroids = cls(points, dimensions, scale)
        for _ in range(n_iterations):
            centroids = centroids.moved_to_means(vectors_df)
        return centroids

    def moved_to_means(self, vectors_df: DataFrame) -> "Centroids":
        """Return each centroid updated to the floor of its cluster's exact mean, or unchanged if it has no vectors."""
        digits_df = (
            _filter_valid_vectors(vectors_df, self.dimensions, self.scale)
            .select("embedding")
            .mapInArrow(
                self._sum_by_cluster,
                "cluster bigint, column bigint, shift bigint, digit bigint",
            )
        )
        totals = self._no_totals()
        for cluster, column, shift, digit in (
            digits_df.groupBy("cluster", "column", "shift").sum("digit").collect()
        ):
            totals[cluster, column] += digit << shift
        means = (
            tuple(row[:-1] // row[-1]) if row[-1] else old
            for row, old in zip(totals, self.points, strict=True)
        )
        return replace(self, points=tuple(means))

    def assign(self, vectors_df: DataFrame) -> DataFrame:
        """Return ``vec_id, cluster, distance`` with each vector's nearest centroid and its squared distance.

        Ties go to the lowest cluster id. Assignment is exact at any magnitude; a distance that overflows int64 is null.
        """
        valid_df = _filter_valid_vectors(vectors_df, self.dimensions, self.scale).where(
            lit(bool(self.points))
        )
        schema = StructType(
            [
                valid_df.schema["vec_id"],
                *StructType.fromDDL("cluster int, distance bigint"),
            ]
        )

        def assign_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, _, clusters, distances in self._search(batches):
                overflows = distances > _MAX_BIGINT
                distances = pa.array(
                    np.where(overflows, 0, distances).astype(np.int64), mask=overflows
                )
                yield pa.RecordBatch.from_arrays(
                    [chunk["vec_id"], clusters.astype(np.int32), distances],
                    schema.names,
                )

        return valid_df.mapInArrow(assign_batches, schema)

    def _search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield chunks with their points, clusters and distances, using Python ints where int64 could overflow."""
        centroids = np.array(self.points, object)
        safe_limit = math.isqrt(_MAX_BIGINT) // (2 * self.dimensions)
        centroids_int64 = (
            centroids.astype(np.int64)
            if abs(centroids).max(initial=0) < safe_limit
            else None
        )
        chunk_size = _PAIRS_PER_BATCH // max(1, len(centroids)) + 1
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch[start : start + chunk_size]
                components = chunk["embedding"].flatten().to_numpy().astype(np.float64)
                quantized = np.floor(self.scale * components).reshape(
                    -1, self.dimensions
                )
                fits_int64 = (
                    centroids_int64 is not None and abs(quantized).max() < safe_limit
                )
                points = (
                    quantized.astype(np.int64)
                    if fits_int64
                    else np.frompyfunc(int, 1, 1)(quantized)
                )
                yield chunk, points, *find_nearest_centroids(
                    points, centroids_int64 if fits_int64 else centroids
                )

    def _sum_by_cluster(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's totals as 32-bit digits, so that Spark can sum them across tasks without overflow."""
        totals = self._no_totals()
        for _, points, clusters, _ in self._search(batches):
            for cluster in np.unique(clusters):
                members = points[clusters == cluster]
                totals[cluster] += np.array(
                    [*members.sum(axis=0).tolist(), len(members)], object
                )
        for shift in range(0, abs(totals).max(initial=0).bit_length(), _DIGIT_BITS):
            digits = (
                np.sign(totals) * ((abs(totals) >> shift) % 2**_DIGIT_BITS)
            ).astype(np.int64)
            cluster, column = np.nonzero(digits)
            shifts = np.full(len(cluster), shift)
            yield pa.record_batch(
                {
                    "cluster": cluster,
                    "column": column,
                    "shift": shifts,
                    "digit": digits[digits != 0],
                }
            )

    def _no_totals(self) -> np.ndarray:
        """Return a zeroed accumulator with one row per cluster: the component sums, then the vector count."""
        return np.zeros((len(self.points), self.dimensions + 1), object)


def with_inertia(assigned_df: DataFrame) -> DataFrame:
    """Add ``cluster_inertia`` and ``inertia``, the per-cluster and overall distance sums; null on int64 overflow."""
    assigned_df = materialize(assigned_df)
    distance = coalesce(
        col("distance").cast("decimal(28)"), lit(_MAX_BIGINT).cast("decimal(28)") + 1
    )
    sums = {
        cluster: int(total)
        for cluster, total in assigned_df.groupBy("cluster")
        .agg(F.sum(distance))
        .collect()
    }
    totals = [
        *(sums.get(cluster, 0) for cluster in range(max(sums, default=0) + 1)),
        sum(sums.values()),
    ]
    *by_cluster, overall = (
        lit(total if total <= _MAX_BIGINT else None).cast("bigint") for total in totals
    )
    return assigned_df.withColumns(
        {"cluster_inertia": array(*by_cluster)[col("cluster")], "inertia": overall}
    )


def walsh_hadamard(points: np.ndarray) -> np.ndarray:
    """Return each row's unnormalized transform, coarse to fine: the first ``2^k`` terms use only ``2^k`` block sums."""
    blocks = points[:, :, None]
    while blocks.shape[1] > 1:
        left, right = blocks[:, 0::2], blocks[:, 1::2]
        blocks = np.stack([left + right, left - right], axis=-1).reshape(
            *left.shape[:2], -1
        )
    return blocks[:, 0]


def prune_centroid_candidates(
    point_coeffs: np.ndarray, centroid_coeffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the point index, centroid index and full sum of squared coefficient differences of each unpruned pair.

    The full distance to the centroid that is closest at the coarsest step serves as an upper bound. Any other centroid
    is pruned as soon as its partial sum is strictly greater, so all centroids tied for the minimum distance are kept.
    """
    step_starts = range(0, point_coeffs.shape[1], COEFFICIENTS_PER_STEP)
    coarsest, *finer = (
        slice(start, start + COEFFICIENTS_PER_STEP) for start in step_starts
    )
    lower_bounds = _squared_norm(
        point_coeffs[:, None, coarsest] - centroid_coeffs[None, :, coarsest]
    )
    upper_bounds = _squared_norm(
        point_coeffs - centroid_coeffs[lower_bounds.argmin(axis=1)]
    )
    point_idx, centroid_idx = np.nonzero(lower_bounds <= upper_bounds[:, None])
    partial_sums = lower_bounds[point_idx, centroid_idx]
    for step in finer:
        partial_sums = partial_sums + _squared_norm(
            point_coeffs[point_idx, step] - centroid_coeffs[centroid_idx, step]
        )
        is_candidate = partial_sums <= upper_bounds[point_idx]
        point_idx = point_idx[is_candidate]
        centroid_idx = centroid_idx[is_candidate]
        partial_sums = partial_sums[is_candidate]
    return point_idx, centroid_idx, partial_sums


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and its squared distance. Ties go to the lowest index."""
    point_idx, centroid_idx, sums = prune_centroid_candidates(
        walsh_hadamard(points), walsh_hadamard(centroids)
    )
    distance_matrix = np.full((len(points), len(centroids)), sums.max() + 1, sums.dtype)
    distance_matrix[point_idx, centroid_idx] = sums
    return (
        distance_matrix.argmin(axis=1),
        distance_matrix.min(axis=1) // points.shape[1],
    )


def _squared_norm(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _filter_valid_vectors(
    vectors_df: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array holds a null.
    extremes = (func("embedding").cast("double") for func in (array_min, array_max))
    is_finite = greatest(*map(F.abs, extremes)) * scale < math.inf
    has_no_null = array_contains("embedding", lit(math.inf).cast("float")).isNotNull()
    return vectors_df.select("vec_id", "embedding").where(
        (size("embedding") == dimensions) & has_no_null & is_finite
    )
