"""A low-rank matrix factorization model of the ratings, for use when no profiles are available.

It is fitted by alternating least squares with regularization weighted by rating counts (Zhou et al., AAIM 2008). Each
id's normal equations are sums over its ratings, which are not reshuffled; see :mod:`corater.operators.alternating`.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, xxhash64

from corater.functions.measures import dot
from corater.functions.side_sums import UpdateRule
from corater.operators.alternating import pinned_sides
from corater.operators.biases import Biases
from corater.operators.matrix import (
    RatingMatrix,
    cold_start_segment,
    with_cold_start_fallback,
)
from corater.sources import commits, filesystem
from corater.sources.sinks import publish_output
from corater.sources.workspace import materialize


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for alternating least squares on the residuals of the bias model."""

    rank: int = 8
    n_sweeps: int = 8
    n_bias_sweeps: int = 3
    regularization: float = 0.2
    seed: int = 20


@dataclass(frozen=True)
class LatentModel:
    """Predicts stars as the business baseline (``level``), plus the user bias, plus the dot product of their factors.

    ``users`` has ``user_id, user_mean, user_bias, user_factors``; ``businesses`` has ``business_id, mean, level,
    factors``.
    """

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: AlsSettings = AlsSettings()
    ) -> "LatentModel":
        """Train on all valid ratings."""
        matrix = RatingMatrix.build(ratings)
        biases = Biases.fit(matrix, settings.n_bias_sweeps)
        baselines = biases.businesses.select(
            "item", (biases.global_mean + col("bias")).alias("level")
        )
        user_biases = biases.users.select("user", col("bias").alias("user_bias"))
        residual = col("sum_stars") - col("n_ratings") * (
            col("user_bias") + col("level")
        )
        cells = matrix.cells.join(user_biases, "user").join(baselines, "item")
        cells = materialize(
            cells.select(
                "user",
                "degree",
                "item",
                "size",
                "n_ratings",
                residual.alias("residual"),
            )
        )

        initial_factors = (
            xxhash64(lit(settings.seed), "business_id", lit(i)) / 2.0**63
            for i in range(settings.rank)
        )
        update_rule = _least_squares_update(settings)
        with pinned_sides(cells, "residual") as (user_side, business_side):
            item_factors = business_side.start_from(
                matrix.businesses.select("item", array(*initial_factors)).toDF(
                    "id", "vector"
                )
            )
            for _ in range(settings.n_sweeps):
                user_factors = user_side.solve(item_factors, update_rule)
                item_factors = business_side.solve(user_factors, update_rule)
        user_factors = user_factors.select("id", "vector")
        item_factors = item_factors.select("id", "vector").toDF("item", "factors")
        users = matrix.users.join(user_biases, "user").join(
            user_factors.toDF("user", "user_factors"), "user"
        )
        businesses = matrix.businesses.join(baselines, "item").join(
            item_factors, "item"
        )
        return cls(
            users.select("user_id", "user_mean", "user_bias", "user_factors"),
            businesses.select("business_id", "mean", "level", "factors"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LatentModel":
        """Read a model written by :meth:`save`."""
        path = commits.recover_pending_commit(spark, path)
        return cls(
            *(
                spark.read.parquet(filesystem.join(path, table_name))
                for table_name in ("users", "businesses")
            )
        )

    def save(self, path: str) -> None:
        """Publish both factor tables in a single commit."""

        def write_tables(directory: str) -> None:
            self.users.write.parquet(filesystem.join(directory, "users"))
            self.businesses.write.parquet(filesystem.join(directory, "businesses"))

        publish_output(self.users.sparkSession, path, write_tables)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Append ``segment`` and ``prediction``, using the cold-start fallback for requests with an unknown id."""
        estimate = (
            col("level") + col("user_bias") + dot(col("user_factors"), col("factors"))
        )
        return (
            requests.join(self.users, "user_id", "left")
            .join(self.businesses, "business_id", "left")
            .select(
                *requests.columns,
                coalesce(cold_start_segment(), lit("known")).alias("segment"),
                with_cold_start_fallback(estimate).alias("prediction"),
            )
        )


def _least_squares_update(settings: AlsSettings) -> UpdateRule:
    """Build the ALS update that solves for an id's factors, given its residuals and the other side's factors."""
    rank = settings.rank
    regularization = settings.regularization
    row_idx, col_idx = np.triu_indices(rank)

    def compute_terms(
        n_ratings: np.ndarray, residual: np.ndarray, factors: np.ndarray
    ) -> np.ndarray:
        return np.hstack(
            [
                n_ratings[:, None] * factors[:, row_idx] * factors[:, col_idx],
                residual[:, None] * factors,
            ]
        )

    def solve_normal_equations(n_ratings: np.ndarray, sums: np.ndarray) -> np.ndarray:
        gram_matrices = np.zeros((len(n_ratings), rank, rank))
        gram_matrices[:, row_idx, col_idx] = gram_matrices[:, col_idx, row_idx] = sums[
            :, :-rank
        ]
        gram_matrices += regularization * n_ratings[:, None, None] * np.eye(rank)
        return np.linalg.solve(gram_matrices, sums[:, -rank:, None])[..., 0]

    return UpdateRule(compute_terms, solve_normal_equations)
