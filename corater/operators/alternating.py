"""Alternating least squares (ALS) iterations over users and businesses that avoid reshuffling the ratings.

The rating cells are partitioned (see :mod:`corater.operators.lanes`) and cached once per side. In each iteration, an
id's vector is sent once to every partition that holds one of its cells, and each partition solves its own ids. Only a
skewed id with too many cells for one partition is split across all of them and has its partial sums shuffled.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, lit, when

from corater.functions.hashing import shard_id
from corater.functions.side_sums import (
    SOLUTION_SCHEMA,
    UpdateRule,
    solve_partition,
    solve_split_id,
)
from corater.operators import lanes
from corater.sources.workspace import materialize

# Target partition size until every core has a partition; beyond that, partitions grow up to roughly the maximum.
CELLS_PER_PARTITION = 20_000
MAX_CELLS_PER_PARTITION = 2_500_000


@dataclass(frozen=True)
class AlsSide:
    """The user or business side of ALS: its ``cells``, and the same data partitioned and cached as ``parcels``."""

    cells: DataFrame
    parcels: DataFrame
    n_lanes: int
    has_split: bool

    def start_from(self, vectors_df: DataFrame) -> DataFrame:
        """Add target partitions to this side's initial ``id, vector`` rows, for the other side's :meth:`solve`."""
        return vectors_df.join(
            self.cells.groupBy("id").agg(collect_set("other_lane").alias("lanes")), "id"
        )

    def solve(self, other_df: DataFrame, rule: UpdateRule) -> DataFrame:
        """Solve this side's ``id, n, vector, lanes`` given the other side's. The result remains valid after unpersist."""
        routed_df = lanes.send(
            other_df.select("id", "vector", "lanes")
        ).repartitionById(self.n_lanes, "lane")
        cogrouped = self.parcels.groupBy("lane").cogroup(routed_df.groupBy("lane"))
        solved_df = materialize(
            cogrouped.applyInArrow(
                lambda cells, vectors: solve_partition(cells, vectors, rule),
                SOLUTION_SCHEMA,
            )
        )
        if self.has_split:
            merged_df = (
                solved_df.where("is_split")
                .groupBy("id")
                .applyInArrow(
                    lambda partials: solve_split_id(partials, rule), SOLUTION_SCHEMA
                )
            )
            solved_df = solved_df.where(~col("is_split")).union(merged_df)
        return solved_df.drop("is_split")


@contextmanager
def pinned_sides(cells: DataFrame, total: str) -> Iterator[tuple[AlsSide, AlsSide]]:
    """Yield the cached user and business sides of materialized ``cells(user, degree, item, size, n_ratings, <total>)``.

    A lost cache block is recomputed from ``cells``.
    """
    n_cells, *max_sizes = cells.agg(count("*"), F.max("degree"), F.max("size")).first()
    parallelism = min(
        math.ceil(n_cells / CELLS_PER_PARTITION),
        cells.sparkSession.sparkContext.defaultParallelism,
    )
    n_partitions = max(1, parallelism, math.ceil(n_cells / MAX_CELLS_PER_PARTITION))
    skew_threshold = n_cells / n_partitions / 4
    keys = ("user", "item")
    is_split = [col(size_col) > skew_threshold for size_col in ("degree", "size")]
    shard_ids = [shard_id(key, lit(n_partitions)) for key in keys]
    partition_ids = [
        when(is_split[side], shard_ids[1 - side]).otherwise(shard_ids[side])
        for side in (0, 1)
    ]

    def build_side(side: int) -> AlsSide:
        assigned_df = cells.select(
            keys[side],
            keys[1 - side],
            "n_ratings",
            total,
            is_split[side],
            partition_ids[1 - side],
            array(partition_ids[side]),
        ).toDF("id", "other", "n", "total", "is_split", "other_lane", "lanes")
        partitioned_df = (
            lanes.send(assigned_df).repartitionById(n_partitions, "lane").persist()
        )
        return AlsSide(
            assigned_df,
            partitioned_df,
            n_partitions,
            (max_sizes[side] or 0) > skew_threshold,
        )

    users, businesses = build_side(0), build_side(1)
    try:
        yield users, businesses
    finally:
        users.parcels.unpersist()
        businesses.parcels.unpersist()
