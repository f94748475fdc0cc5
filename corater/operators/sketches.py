"""Single-pass approximate aggregations using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from corater.functions.validity import has_ids

# 2^14 registers give a standard error of 0.8%. Businesses with few raters take a few bytes and are counted exactly.
DISTINCT_SKETCH_BITS = 14
# With this many counters, the error of a frequent-items sketch is below 1/4000 of the total row count.
FREQUENCY_COUNTERS = 10_000
FREQUENCY_MERGE_GROUPS = 256
HEAVY_HITTER_SHARE = 0.0015
# The relative rank error of a quantile is at most 1/2000.
QUANTILE_ACCURACY = 2000


def build_rater_sketches(ratings: DataFrame, source: str) -> DataFrame:
    """Build a HyperLogLog sketch of each business's raters, returning ``business_id, source, sketch``."""
    sketch = hll_sketch_agg(xxhash64("user_id"), DISTINCT_SKETCH_BITS)
    sketches = (
        ratings.where(has_ids()).groupBy("business_id").agg(sketch.alias("sketch"))
    )
    return sketches.select("business_id", lit(source).alias("source"), "sketch")


def estimate_distinct_raters(sketches: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Estimate distinct raters per business, for each source and in total, using only the sketches."""
    sketch_columns = {
        source: when(col("source") == source, col("sketch")) for source in sources
    }
    sketch_columns["total"] = col("sketch")
    return sketches.groupBy("business_id").agg(
        *(
            hll_sketch_estimate(hll_union_agg(sketch)).alias(f"raters_{name}")
            for name, sketch in sketch_columns.items()
        )
    )


def find_heavy_hitter_businesses(
    ratings: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return ``business_id, n_estimate, n_total`` for businesses estimated to have at least ``share`` of the rows.

    No ratings are shuffled: each task builds a sketch, and these are merged in two stages so no task merges them all.
    """
    sketch = expr(f"approx_top_k_accumulate(business_id, {FREQUENCY_COUNTERS})")
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {FREQUENCY_COUNTERS}), {FREQUENCY_COUNTERS})"
    )
    return (
        ratings.where(has_ids())
        .select(
            "business_id",
            pmod(spark_partition_id(), lit(FREQUENCY_MERGE_GROUPS)).alias("group"),
        )
        .groupBy("group")
        .agg(sketch.alias("summary"), count("*").alias("n"))
        .groupBy(lit("all"))
        .agg(frequent_items.alias("leaders"), F.sum("n").alias("n_total"))
        .select(inline("leaders").alias("business_id", "n_estimate"), "n_total")
        .where(col("n_estimate") >= share * col("n_total"))
    )


def approx_quantiles(
    df: DataFrame, group_column: str, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles per group, returning ``<group_column>, feature, pct, quantile_value``.

    All ``columns`` must have the same type. Quantiles are not interpolated, so each value occurs in the data.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.groupBy(group_column)
        .agg(
            *(
                percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
                for name in columns
            )
        )
        .unpivot(group_column, list(columns), "feature", "quantile_value")
        .withColumn("pct", lit(list(percentiles)))
        .select(group_column, "feature", inline(arrays_zip("pct", "quantile_value")))
    )
