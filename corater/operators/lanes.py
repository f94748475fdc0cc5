"""Compute products that are far larger than their inputs and results, without shuffling the intermediate product.

The work is split into partitions, identified by the ``lane`` column and processed by one task each. A partition
receives each input row it needs exactly once and emits only the filtered results. Rows replicated to many partitions
are shuffled as compressed blocks, held in the ``parcel`` column.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corater.functions.id_ranges import sort_rows
from corater.functions.parcels import (
    pack,
    rebatch_by_size,
    to_listed_lanes,
    unpack_blocks,
)

# Target terms per partition, which applies until there are two partitions per core, and the approximate upper limit.
TERMS_PER_PARTITION = 250_000
MOST_TERMS_PER_LANE = 6_000_000
# A partition that keeps its blocks compressed and unpacks one slice per pass can replace up to this many partitions.
MAX_PASSES = 8
PACKED_BATCH_BYTES = 16 * 1024**2
# A row with user and business ids takes about as much memory as this many terms.
TERMS_PER_STRING_ID_ROW = 8
SAMPLES_PER_RANGE = 64

Partitioner = Callable[[pa.Table], Iterator[tuple[int, pa.Table]]]


def choose_partition_count(spark: SparkSession, n_terms: float) -> int:
    """Return the partition count for a product of ``n_terms`` terms. More partitions mean more input replication."""
    target_count = min(
        math.ceil(n_terms / TERMS_PER_PARTITION),
        2 * spark.sparkContext.defaultParallelism,
    )
    return max(1, target_count, math.ceil(n_terms / MOST_TERMS_PER_LANE))


def count_with_turns(spark: SparkSession, n_terms: float) -> tuple[int, int]:
    """Return the reduced partition count and the number of passes. A pass is no larger than a single-pass partition."""
    n_slices = choose_partition_count(spark, n_terms)
    n_partitions = max(
        min(n_slices, 2 * spark.sparkContext.defaultParallelism),
        math.ceil(n_slices / MAX_PASSES),
    )
    return n_partitions, math.ceil(n_slices / n_partitions)


def compute_range_bounds(keys: DataFrame, terms_per_row: float) -> pa.Table:
    """Sample a materialized table and return sorted, distinct bounds that split it into even range partitions.

    A hot key with far more than one partition's share of the rows is always among the bounds.
    """
    n_rows = keys.count()
    n_partitions = choose_partition_count(keys.sparkSession, terms_per_row * n_rows)
    sample = sort_rows(
        keys.sample(
            min(1.0, SAMPLES_PER_RANGE * n_partitions / max(1, n_rows)), seed=0
        ).toArrow(),
        keys.columns,
    )
    bounds = (
        sample.take(np.arange(1, n_partitions) * len(sample) // n_partitions)
        if len(sample)
        else sample
    )
    return sort_rows(bounds.group_by(keys.columns).aggregate([]), keys.columns)


def send(rows: DataFrame, route: Partitioner = to_listed_lanes) -> DataFrame:
    """Pack the rows into compressed blocks for the partitions chosen by ``route``, returning ``lane, parcel``."""
    batch_bytes = PACKED_BATCH_BYTES

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, batch_bytes):
            for partition_id, payload in route(chunk):
                yield pa.record_batch(
                    {
                        "lane": pa.array([partition_id], pa.int32()),
                        "parcel": [pack(payload)],
                    }
                )

    return rows.mapInArrow(pack_batches, "lane int, parcel binary")


def reshuffle(
    route: Callable[..., Iterator[tuple[int, pa.Table]]],
    n_partitions: int,
    *packed_inputs: DataFrame,
) -> DataFrame:
    """Like :func:`send`, for a ``route`` that needs co-located rows: it receives a whole partition of packed inputs."""

    def repack(*tables: pa.Table | None) -> Iterator[list]:
        return (
            [[partition_id], [pack(payload)]]
            for partition_id, payload in route(*tables)
        )

    return apply_per_partition(
        repack, packed_inputs[0].schema, n_partitions, *packed_inputs
    )


def apply_per_partition(
    kernel: Callable[..., Iterator[list]],
    schema: StructType,
    n_partitions: int,
    *packed_inputs: DataFrame,
    turns: Sequence[Callable[[pa.Table], pa.Table] | None] = (None,),
) -> DataFrame:
    """Call ``kernel`` on each partition with one table per input (None if it has no rows). It yields lists of columns.

    ``turns`` holds one row filter per pass. The kernel is called once per filter, with the rows selected from every block.
    """
    arrow_schema = to_arrow_schema(schema)
    n_tables = len(packed_inputs)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks_by_partition: dict[int, list[list[bytes]]] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            blocks_by_partition.setdefault(row["lane"], [[] for _ in range(n_tables)])[
                row["table"]
            ].append(row["parcel"])
        for partition_id in list(blocks_by_partition):
            blocks_by_table = blocks_by_partition.pop(partition_id)
            for pass_filter in turns:
                for columns in kernel(
                    *(unpack_blocks(blocks, pass_filter) for blocks in blocks_by_table)
                ):
                    yield from pa.table(columns, names=arrow_schema.names).cast(
                        arrow_schema
                    ).to_batches()

    tagged_blocks = reduce(
        DataFrame.union,
        (rows.withColumn("table", lit(i)) for i, rows in enumerate(packed_inputs)),
    )
    return tagged_blocks.repartitionById(n_partitions, "lane").mapInArrow(
        process_partition, schema
    )
