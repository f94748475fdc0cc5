"""The user-business rating matrix on integer surrogate keys, and cold-start fallbacks for unknown ids."""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from corater.functions import id_ranges
from corater.functions.user_runs import RUN_FIELDS, with_run_figures
from corater.operators import lanes
from corater.operators.graphs import k_core
from corater.operators.numbering import with_surrogate_keys
from corater.operators.ratings import PAIR_KEY, filter_valid_ratings
from corater.session import run_concurrently
from corater.sources.workspace import materialize

# Default predictions for when neither id has ratings, and for when both do but no neighbour has any weight.
COLD_START_DEFAULT_STARS = 3.75
NO_NEIGHBOUR_DEFAULT_STARS = 3.5
# Approximate size of each batch of pairs in which a task assigns user keys.
INDEXED_BATCH_BYTES = 16 * 1024**2
# Sample one in this many ratings to estimate both the row count and the range bounds in a single pass.
RATINGS_PER_SAMPLE = 256

_MEAN_COMPONENTS = ("all_stars", "n_repeats")


@dataclass(frozen=True)
class RatingMatrix:
    """Three materialized tables. Pairwise operations shuffle many rows per rating; integer keys keep those rows small.

    * ``users``: ``user_id, user, degree`` (distinct businesses), ``user_mean``.
    * ``businesses``: ``business_id, item`` (same sort order as the id), ``size`` (distinct raters), ``mean``.
    * ``cells``: one row per rated pair with ``user, degree, item, size, mean``, its latest ``stars``, and the
      ``n_ratings`` and ``sum_stars`` of all its rows. The business's ``mean`` is also stored as a fraction,
      ``all_stars / (size + n_repeats)``, whose components compress far better than their quotient.

    Means include every valid row, including repeat ratings.
    """

    users: DataFrame
    businesses: DataFrame
    cells: DataFrame

    @classmethod
    def build(cls, ratings: DataFrame) -> "RatingMatrix":
        """Build from ratings whose ``line_no``, of any sortable type, determines the latest row of each pair."""
        return cls.of_ranges(
            _aggregate_by_pair_in_ranges(filter_valid_ratings(ratings))
        )

    @classmethod
    def of_ranges(cls, pairs: DataFrame) -> "RatingMatrix":
        """Build from :func:`aggregate_by_pair` output that is range-partitioned by the pair key.

        A user's rows are then contiguous, so the key and degree are computed locally. Only the few users whose rows
        may span a boundary, including all with a very long history, are aggregated with a shuffle.
        """
        schema = StructType(
            [*pairs.schema, *StructType.fromDDL(RUN_FIELDS)]
        ).toNullable()
        numbered = pairs.sortWithinPartitions(*PAIR_KEY).withColumn(
            "row", monotonically_increasing_id()
        )
        indexed = materialize(
            numbered.mapInArrow(
                partial(with_run_figures, n_bytes=INDEXED_BATCH_BYTES), schema
            )
        )
        mean = F.sum("sum_stars") / F.sum("n_ratings")
        n_pairs = count("*")
        user_stats = struct(
            F.min("user").alias("user"),
            n_pairs.alias("degree"),
            mean.alias("user_mean"),
        )
        boundary_stats, cuts = run_concurrently(
            pairs.sparkSession,
            lambda: materialize(
                indexed.where("is_edge")
                .groupBy("user_id")
                .agg(user_stats.alias("whole"))
            ),
            lambda: lanes.compute_range_bounds(
                indexed.select("business_id"), lanes.TERMS_PER_STRING_ID_ROW
            ),
        )
        interior_users = indexed.where(~col("is_edge") & col("user_mean").isNotNull())
        boundary_users = boundary_stats.select("user_id", "whole.*")
        users = interior_users.select(
            "user_id", "degree", "user_mean", "user"
        ).unionByName(boundary_users)
        keyed_pairs = indexed.join(boundary_stats, "user_id", "left").select(
            *pairs.drop("user_id").columns,
            *(
                coalesce(col("whole")[name], name).alias(name)
                for name in ("degree", "user")
            ),
        )
        return cls(users, *_build_businesses_and_cells(keyed_pairs, cuts))

    @classmethod
    def of_pairs(
        cls, pairs: DataFrame, business_stats: DataFrame, **extra_fields
    ) -> "RatingMatrix":
        """Build from some users' materialized :func:`aggregate_by_pair` rows and global :func:`compute_business_stats`."""
        mean = F.sum("sum_stars") / F.sum("n_ratings")
        user_stats = pairs.groupBy("user_id").agg(
            count("*").alias("degree"), mean.alias("user_mean")
        )
        users, businesses = run_concurrently(
            pairs.sparkSession,
            lambda: with_surrogate_keys(user_stats, "user"),
            lambda: with_surrogate_keys(
                business_stats, "item", ordered_by="business_id"
            ),
        )
        cells = (
            pairs.join(users, "user_id")
            .join(businesses, "business_id")
            .drop(*PAIR_KEY, "user_mean")
        )
        return cls(
            users,
            businesses.drop(*_MEAN_COMPONENTS),
            materialize(cells),
            **extra_fields,
        )

    def rater_cells(self, *extra_columns: Column) -> DataFrame:
        """Return the businesses as sets of raters, in the schema that :mod:`corater.operators.overlaps` expects."""
        return self.cells.select(
            "item", "size", col("user").alias("member"), "degree", *extra_columns
        )

    def cells_around(self, items: DataFrame) -> DataFrame:
        """Return :meth:`rater_cells` with the stars as ``value``, covering at least all raters of the ``items``."""
        return self.rater_cells(col("stars").alias("value"))

    def keyed_ratings(self) -> DataFrame:
        """Return one row per valid rating, with surrogate keys as ids. Preserves each pair's total, not per-row stars."""
        n_ratings = col("n_ratings")
        stars = col("stars")
        rows = self.cells.withColumn("repeat", explode(sequence(lit(1), n_ratings)))
        allocated_stars = when(
            col("repeat") == 1, col("sum_stars") - (n_ratings - 1) * stars
        ).otherwise(stars)
        return rows.select("user", "item", allocated_stars).toDF(*PAIR_KEY, "stars")

    def ids_of(self, items: DataFrame) -> DataFrame:
        """Return the ``business_id`` of each distinct key in a single-column DataFrame."""
        return self.businesses.join(
            items.toDF("item").distinct(), "item", "left_semi"
        ).select("business_id")

    def locate(self, requests: DataFrame) -> DataFrame:
        """Left-join the user and business columns to each request, null for unknown ids, and materialize the result."""
        return materialize(
            requests.join(self.users, "user_id", "left").join(
                self.businesses, "business_id", "left"
            )
        )

    def with_business_id(
        self, df: DataFrame, key_col: str, output_col: str
    ) -> DataFrame:
        """Look up the business id for the surrogate key in ``key_col`` and add it as ``output_col``."""
        return df.join(
            self.businesses.select(
                col("item").alias(key_col), col("business_id").alias(output_col)
            ),
            key_col,
        )

    def with_user_id(self, df: DataFrame) -> DataFrame:
        """Add the ``user_id`` for the surrogate key in ``user``."""
        return df.join(self.users.select("user", "user_id"), "user")

    def dense_core(self, min_pairs: int) -> DataFrame:
        """Return ``kind, id, n_pairs`` for the k-core: the largest submatrix with ``min_pairs`` or more pairs per id."""
        user_node = col("user").alias("node")
        business_node = (-1 - col("item")).alias("node")
        node_ids = self.users.select(
            user_node, lit("user").alias("kind"), col("user_id").alias("id")
        ).union(self.businesses.select(business_node, lit("business"), "business_id"))
        core = k_core(self.cells.select(user_node, business_node), min_pairs)
        return core.join(node_ids, "node").select(
            "kind", "id", col("degree").alias("n_pairs")
        )


def aggregate_by_pair(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings to one row per pair, with the latest ``stars``, ``n_ratings`` and ``sum_stars``."""
    totals = count("*").alias("n_ratings"), F.sum("stars").alias("sum_stars")
    return (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR_KEY)
        .agg(max_by("stars", "line_no").alias("stars"), *totals)
    )


def compute_business_stats(totals: DataFrame) -> DataFrame:
    """Derive ``business_id, size, mean`` and the mean's components from ``business_id, size, n_ratings, sum_stars``."""
    mean = col("sum_stars") / col("n_ratings")
    n_repeats = col("n_ratings") - col("size")
    stats = totals.select("business_id", "size", mean, "sum_stars", n_repeats)
    return stats.toDF("business_id", "size", "mean", *_MEAN_COMPONENTS)


def cold_start_segment() -> Column:
    """Label which ids of a request are new, based on null ``user_mean`` and ``mean``; null if both are known."""
    is_new_user = col("user_mean").isNull()
    is_new_business = col("mean").isNull()
    return (
        when(is_new_user & is_new_business, "both_new")
        .when(is_new_user, "new_user")
        .when(is_new_business, "new_business")
    )


def with_cold_start_fallback(prediction: Column) -> Column:
    """Return ``prediction`` if both ids are known, else the known id's mean, else ``COLD_START_DEFAULT_STARS``."""
    fallback = coalesce("user_mean", "mean", lit(COLD_START_DEFAULT_STARS))
    return when(cold_start_segment().isNull(), prediction).otherwise(fallback)


def _aggregate_by_pair_in_ranges(ratings: DataFrame) -> DataFrame:
    """Like :func:`aggregate_by_pair` on valid ratings, but range-partitioned by pair and shuffled in compressed blocks."""
    if "array<" in dict(ratings.dtypes)["line_no"]:
        # Arrow cannot sort by arrays.
        return aggregate_by_pair(ratings.repartitionByRange(*PAIR_KEY))
    sample = materialize(
        ratings.select(*PAIR_KEY).sample(1 / RATINGS_PER_SAMPLE, seed=0)
    )
    cuts = lanes.compute_range_bounds(
        sample, RATINGS_PER_SAMPLE * lanes.TERMS_PER_STRING_ID_ROW
    )
    schema = aggregate_by_pair(ratings).schema.toNullable()
    initial_totals = {
        "n_ratings": lit(1).cast("bigint"),
        "sum_stars": col("stars").cast(schema["sum_stars"].dataType),
    }
    rows = ratings.select(*PAIR_KEY, "stars", "line_no").withColumns(initial_totals)
    packed = lanes.send(rows, partial(id_ranges.pairs_to_ranges, cuts=cuts))
    return lanes.apply_per_partition(
        id_ranges.whole_pairs, schema, len(cuts) + 1, packed
    )


def _build_businesses_and_cells(
    pairs: DataFrame, cuts: pa.Table
) -> tuple[DataFrame, DataFrame]:
    """Build the materialized ``businesses`` and ``cells`` tables from pairs that already have a ``user`` key.

    Pairs are shuffled once, in compressed blocks, to their business's partition, where its key and statistics are
    computed. The few businesses that are range bounds (``cuts``), including all hot keys, use a broadcast join instead.
    """
    boundary_items = pa.array(
        [id_ranges.KEYS_PER_RANGE * (i + 1) for i in range(len(cuts))], pa.int64()
    )
    boundary_keys = broadcast(
        pairs.sparkSession.createDataFrame(cuts.append_column("item", boundary_items))
    )
    totals = count("*"), F.sum("sum_stars"), F.sum("n_ratings") - count("*")
    boundary_stats = (
        pairs.join(boundary_keys, "business_id")
        .groupBy("business_id", "item")
        .agg(*totals)
    )
    boundary_stats = materialize(
        boundary_stats.toDF("business_id", "item", "size", *_MEAN_COMPONENTS)
    )
    boundary_cells = pairs.join(broadcast(boundary_stats), "business_id").drop(
        "business_id"
    )

    interior_pairs = pairs.join(boundary_keys, "business_id", "left_anti")
    schema = StructType(
        [*interior_pairs.schema, *StructType.fromDDL(id_ranges.ITEM_TOTALS_FIELDS)]
    ).toNullable()
    packed = lanes.send(interior_pairs, partial(id_ranges.to_ranges, cuts=cuts))
    interior_cells = lanes.apply_per_partition(
        partial(id_ranges.with_totals, cuts=cuts), schema, len(cuts) + 1, packed
    )
    mean = (col("all_stars") / (col("size") + col("n_repeats"))).alias("mean")
    cells = materialize(
        interior_cells.unionByName(boundary_cells, allowMissingColumns=True).select(
            "*", mean
        )
    )
    businesses = (
        cells.where(col("business_id").isNotNull())
        .select(*boundary_stats.columns)
        .union(boundary_stats)
    )
    return materialize(
        businesses.select("business_id", "size", mean, "item")
    ), cells.drop("business_id")
