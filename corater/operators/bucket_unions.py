"""Count the pairs that share an LSH bucket in at least one band, without enumerating them.

Owners with identical buckets form an equivalence class. Pairs among *narrow* classes, which have buckets in only a few
bands, are counted by inclusion-exclusion: pairs that match in one given band, minus those that match in two, and so
on. Each term is a grouped count, so the cost is linear in the number of classes. A *wide* class has buckets in more
bands and would need too many terms, so it is compared with the other classes in tiles, using a bitmap for the union of
its buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    col,
    count,
    expr,
    size,
    when,
    xxhash64,
)

from corater.functions.bucket_bits import weigh_sharers
from corater.operators.skew import repartition_evenly
from corater.operators.strips import Strips, map_tiles
from corater.sources.workspace import materialize

# A class with buckets in this many bands expands to 2 ** MAX_NARROW_BANDS terms. The limit does not affect results.
MAX_NARROW_BANDS = 10


def count_colliding_pairs(bucket_assignments: DataFrame) -> DataFrame:
    """Return ``banding, n_pairs`` from ``banding, buckets, copies`` rows, each representing ``copies`` owners.

    ``buckets`` holds one bucket id per band, with 0 meaning no bucket. Bandings with no buckets are omitted.
    """
    n_nonempty_bands = size(array_remove("buckets", 0))
    classes = materialize(
        bucket_assignments.groupBy("banding", "buckets")
        .agg(F.sum("copies").alias("copies"))
        .where(n_nonempty_bands > 0)
        .withColumn("is_wide", n_nonempty_bands > MAX_NARROW_BANDS)
    )
    doubled_counts = _count_by_inclusion_exclusion(classes.where(~col("is_wide")))
    stats = (
        classes.groupBy("banding")
        .agg(bool_or("is_wide"), count("*"), F.sum(size("buckets")))
        .collect()
    )
    if wide_stats := [
        (banding, *counts) for banding, has_wide, *counts in stats if has_wide
    ]:
        bandings, n_classes, n_entries = zip(*wide_stats, strict=True)
        keyed_classes = classes.where(col("banding").isin(*bandings)).withColumn(
            "item", xxhash64("buckets")
        )
        doubled_counts = doubled_counts.union(
            _count_wide_class_pairs(
                Strips.deal(keyed_classes, sum(n_classes), sum(n_entries))
            )
        )
    return doubled_counts.groupBy("banding").agg(
        expr("sum(total) div 2").alias("n_pairs")
    )


def _count_by_inclusion_exclusion(classes: DataFrame) -> DataFrame:
    """Return ``banding, total`` rows that sum to twice the number of colliding pairs."""
    keys_sql = "array_compact(transform(buckets, (bucket, band) -> if(bucket = 0, NULL, xxhash64(band, bucket))))"
    return (
        repartition_evenly(
            classes.select("banding", "copies", expr(keys_sql).alias("filled"))
        )
        .withColumn(
            "subset", expr("explode(sequence(1L, shiftleft(1L, size(filled)) - 1))")
        )
        .groupBy(
            "banding",
            expr("filter(filled, (bucket, at) -> getbit(subset, at) = 1)").alias(
                "agreed"
            ),
        )
        .agg(F.sum("copies").cast("decimal(18)").alias("n"))
        .select(
            "banding", expr("if(size(agreed) % 2 = 1, n, -n) * (n - 1)").alias("total")
        )
    )


def _count_wide_class_pairs(strips: Strips) -> DataFrame:
    """Return ``banding, total`` rows that sum to twice the number of colliding pairs involving a wide class.

    Two wide classes are compared in both orders, so narrow classes get double weight. Self-pairs are subtracted.
    """
    is_wide = col("is_wide")
    copies = col("copies")
    weighted = strips.with_sets(
        strips.sets.withColumn("weight", when(is_wide, copies).otherwise(2 * copies))
    )
    counts = map_tiles(
        weighted.on_every_tile(is_wide | ~col("is_row")),
        weigh_sharers,
        "banding int, total bigint",
    )
    return counts.union(strips.sets.where(is_wide).select("banding", -copies))
