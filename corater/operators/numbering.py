"""Row numbers and running counts for groups of any size.

A window function processes each group in a single task. These functions sort the rows globally instead, count within
each partition, and take a cumulative sum over only the per-partition totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from corater.sources.workspace import materialize


def with_surrogate_keys(
    df: DataFrame, key_column: str, ordered_by: str | None = None
) -> DataFrame:
    """Add a unique, non-consecutive 64-bit key that follows the sort order of ``ordered_by``, if given.

    The result is materialized, so the keys cannot change when a task is retried.
    """
    ordered = df.orderBy(ordered_by) if ordered_by else df
    return materialize(ordered.withColumn(key_column, monotonically_increasing_id()))


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive, 1-based ``position`` and ``group_size``. An empty ``group_by`` numbers the whole table.

    ``order_by`` should have few ties, because tied rows go to the same partition.
    """
    with_totals = _with_partition_totals(df, group_by, order_by, lit(True))
    position = col("_before") + col("_row") - col("_first_row") + 1
    return with_totals.select(
        *df.columns, position.alias("position"), col("_total").alias("group_size")
    )


def with_running_count(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    condition: Column,
    output_column: str,
) -> DataFrame:
    """Add a per-group running count of the rows that satisfy ``condition``, including the current row."""
    with_totals = _with_partition_totals(df, group_by, order_by, condition)
    running_window = (
        Window.partitionBy("_group", "_task")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_totals.select(
        *df.columns,
        (col("_before") + count_if(condition).over(running_window)).alias(output_column)
    )


def _with_partition_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    condition: Column,
) -> DataFrame:
    sorted_df = materialize(
        df.orderBy(*group_by, *order_by).select(
            "*",
            struct(*group_by or [lit(0)]).alias("_group"),
            spark_partition_id().alias("_task"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    group_window = Window.partitionBy("_group")
    partition_totals = (
        sorted_df.groupBy("_group", "_task")
        .agg(count_if(condition).alias("_n"), F.min("_row").alias("_first_row"))
        .withColumn(
            "_before", F.sum("_n").over(group_window.orderBy("_task")) - col("_n")
        )
        .withColumn("_total", F.sum("_n").over(group_window))
    )
    return sorted_df.join(partition_totals, ["_group", "_task"])
