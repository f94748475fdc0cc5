"""Joins and rankings that stay balanced under data skew.

Adaptive query execution (AQE) splits large partitions in a join's *input*. It cannot detect skew in the join's
*output*, so joins that multiply rows are salted here, based on the known size of each group.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, least, lit, sequence

from corater.functions.hashing import shard_id
from corater.sources.workspace import materialize

ROWS_PER_SHARD = 256
SALT_COLUMN = "_shard"


def skew_safe_join(
    df: DataFrame, aggregated_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to one that was just aggregated by the join key.

    In a direct join the aggregate would keep its partitioning, and AQE does not split hot keys in that case. Once
    materialized, it is either small enough to broadcast or is shuffled again, which allows the split.
    """
    return df.join(materialize(aggregated_df), on, how)


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark applies the limit both before and after the shuffle, so a hot key sends only ``k`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= k)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Spread rows evenly across partitions before a step that costs far more than its input size suggests."""
    return df.repartition(shuffle_partitions(df), *df.columns)


def salted_join(
    df: DataFrame,
    members: DataFrame,
    key: Sequence[str],
    size: str,
    member: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to all members of its group, salting the join key to spread large groups across tasks.

    Both sides must have ``key`` and the same ``size`` per key: the group's member count, or an upper bound.
    ``member`` is a column of ``members`` that varies within a group. A left join emits an unmatched row once for
    every salt value that has no matching member.
    """
    salted_members = assign_salt(members, size, member).drop(size)
    return (
        replicate_per_salt(df, size)
        .join(salted_members, [*key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def assign_salt(members: DataFrame, size: str, member: str) -> DataFrame:
    """Assign each member a salt value. The number of salt values depends on its group's ``size``."""
    return members.withColumn(
        SALT_COLUMN,
        shard_id(member, _salt_count(size, 4 * shuffle_partitions(members))),
    )


def replicate_per_salt(df: DataFrame, size: str) -> DataFrame:
    """Replicate each row once per salt value. The number of salt values depends on its group's ``size``."""
    return df.withColumn(
        SALT_COLUMN, _explode_salts(_salt_count(size, 4 * shuffle_partitions(df)))
    )


def tiled_join(
    first: DataFrame, second: DataFrame, key: Sequence[str], size: str, member: str
) -> DataFrame:
    """Run a many-to-many join, salting both sides to split large groups into a grid of tiles across tasks.

    Both sides must have ``key``, the same ``size`` per key and a ``member`` column that varies within a group.
    ``size`` is dropped, and all other non-key columns are suffixed with ``_1`` and ``_2``.
    """
    n_partitions = shuffle_partitions(first)
    n_salts = _salt_count(size, 2 * math.isqrt(n_partitions) + 2)
    tile_key = [*key, "_row", "_column"]

    def partition_by_tile(
        df: DataFrame, hashed_axis: str, replicated_axis: str, suffix: str
    ) -> DataFrame:
        suffixed_columns = (
            col(name).alias(name + suffix)
            for name in df.columns
            if name not in (*key, size)
        )
        salted_df = df.select(
            *key,
            *suffixed_columns,
            shard_id(member, n_salts).alias(hashed_axis),
            _explode_salts(n_salts).alias(replicated_axis)
        )
        return salted_df.repartition(n_partitions, *tile_key)

    left = partition_by_tile(first, "_row", "_column", "_1")
    right = partition_by_tile(second, "_column", "_row", "_2")
    return left.join(right.hint("merge"), tile_key).drop("_row", "_column")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_count(size: str, max_salts: int) -> Column:
    """Return the number of salt values for a group, capped because far more salts than tasks would not help."""
    return least(floor(col(size) / ROWS_PER_SHARD) + 1, lit(max_salts)).cast("int")


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0), n_salts - 1))
