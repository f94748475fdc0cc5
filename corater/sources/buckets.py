"""Parquet tables hash-partitioned by key, so that a lookup reads only the partitions containing its keys.

The bucket count is a power of two that scales with the data size. This keeps bucket size roughly constant across
tables, and a key's bucket ID for a smaller bucket count can be derived by modulo from its ID for a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from corater.sources import filesystem

BYTES_PER_BUCKET = 32 * 1024**2
# Beyond 32 TB, buckets grow in size rather than in number. This also caps how many bucket IDs a lookup collects.
MAX_BUCKETS = 2**20

_PARTITION_COLUMN = "key_bucket"


def get_bucket_count(n_bytes: int) -> int:
    """Return the number of buckets to use for ``n_bytes`` of data."""
    return min(1 << (n_bytes // BYTES_PER_BUCKET).bit_length(), MAX_BUCKETS)


def estimate_size_bytes(n_buckets: int) -> int | None:
    """Estimate the data size from its bucket count, or return None if the count is at its minimum or maximum."""
    return (
        n_buckets * BYTES_PER_BUCKET * 3 // 4 if 1 < n_buckets < MAX_BUCKETS else None
    )


def create_bucketed_writer(
    df: DataFrame, key: Sequence[str], n_buckets: int
) -> DataFrameWriter:
    """Return a writer with one partition per bucket. AQE splits skewed buckets across multiple tasks and files."""
    bucketed_df = df.withColumn(
        _PARTITION_COLUMN, _bucket_id_expr(key, n_buckets)
    ).hint("rebalance", _PARTITION_COLUMN)
    return bucketed_df.sortWithinPartitions(_PARTITION_COLUMN, *key).write.partitionBy(
        _PARTITION_COLUMN
    )


def get_bucket_ids(keys_df: DataFrame, n_buckets: int) -> set[int]:
    """Return the IDs of the buckets that the rows of ``keys_df`` hash to."""
    if n_buckets == 1:
        return {0}
    return set(
        keys_df.select(_bucket_id_expr(keys_df.columns, n_buckets))
        .distinct()
        .toArrow()[0]
        .to_pylist()
    )


def list_partition_paths(
    spark: SparkSession, path: str, n_buckets: int, wanted: set[int]
) -> list[str]:
    """Return the partition paths for the ``wanted`` bucket IDs, which may come from a count larger than ``n_buckets``.

    Unlike a filter on the partition column, explicit paths keep Spark from listing all the other partitions.
    """
    bucket_ids = sorted({bucket_id % n_buckets for bucket_id in wanted})
    if len(bucket_ids) == n_buckets:
        return [path]
    partition_paths = (
        filesystem.join(path, f"{_PARTITION_COLUMN}={bucket_id}")
        for bucket_id in bucket_ids
    )
    return [
        partition_path
        for partition_path in partition_paths
        if filesystem.exists(spark, partition_path)
    ]


def _bucket_id_expr(key: Sequence[str], n_buckets: int) -> Column:
    return pmod(xxhash64(*key), lit(n_buckets))
