"""Exact Hamming-distance search over 64-bit fingerprints, using popcount bounds to prune pairs of tiles.

If two fingerprints differ in at most ``radius`` bits, their population counts (popcounts) differ by at most ``radius``.
The same bound holds when the bits are split into slices and the per-slice popcount differences are summed. Fingerprints
with similar popcounts are therefore packed into dense tiles, each with a minimum and maximum popcount per slice. Two
tiles are compared only if the gaps between those ranges sum to at most the radius.

Tiles are shuffled in shards. The shard key is the majority bit of each of the first few slices, and each shard is
compared with the shards whose keys differ in at most ``radius`` bits. Tile and shard sizes do not affect the result.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from corater.functions.kernels import label_connected_components
from corater.llm.batches import map_batches, lengths_to_offsets
from corater.operators.skew import skew_safe_join, shuffle_partitions
from corater.sources.workspace import materialize

TILE_ROWS = 256
TILES_PER_SHARD = 1024
# Three bits per slice, so that the majority bit splits fingerprints in half. The last slice takes the remaining bit.
SLICE_MASKS = np.array(
    [0b111 << 3 * slice_index for slice_index in range(20)] + [0b1111 << 60], np.uint64
)
# Shard on at least this many slices, so that small inputs still run in parallel.
MIN_SHARD_SLICES = 3


class Shard(NamedTuple):
    """Tiled fingerprints, with each tile's minimum and maximum popcount per slice."""

    tiles: list[np.ndarray]
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, starts: np.ndarray) -> "Shard":
        """Build a shard from the output of :func:`split_into_tiles`."""
        popcounts = _count_slice_bits(fingerprints)
        bounds = (
            ufunc.reduceat(popcounts, starts, axis=1).T
            for ufunc in (np.minimum, np.maximum)
        )
        return cls(np.split(fingerprints, starts[1:]), *bounds)

    def near_tiles(
        self, other: "Shard", radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tile pairs that may contain a match. Within a single shard, each pair is yielded once."""
        for tile_index, tile in enumerate(self.tiles):
            gaps = np.maximum(
                other.least - self.greatest[tile_index],
                self.least[tile_index] - other.greatest,
            )
            candidates = np.flatnonzero(gaps.clip(min=0).sum(axis=1) <= radius)
            yield from (
                (tile, other.tiles[other_index])
                for other_index in candidates[
                    candidates >= tile_index * (other is self)
                ]
            )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges that give the same connected components as linking all fingerprint pairs within ``radius``."""
    shard_rows = tile_rows * TILES_PER_SHARD
    n_partitions = shuffle_partitions(distinct_fingerprints)
    n_slices = min(
        max(
            MIN_SHARD_SLICES, (distinct_fingerprints.count() // shard_rows).bit_length()
        ),
        len(SLICE_MASKS) - 1,
    )
    keyed = distinct_fingerprints.withColumn(
        "majorities", _slice_majority_bits(col("fingerprint"), n_slices)
    )
    # Fingerprints may be skewed, so oversized shards are hash-partitioned into parts.
    part_counts = keyed.groupBy("majorities").agg(
        ceil(F.count("*") / shard_rows).alias("n_parts")
    )
    grouped = (
        skew_safe_join(keyed, part_counts, "majorities")
        .groupBy(
            struct(
                "majorities", pmod(xxhash64("fingerprint"), "n_parts").alias("part")
            ).alias("shard")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    schema = "shard struct<majorities: int, part: bigint>, members array<bigint>, starts array<bigint>"
    shards = materialize(
        map_batches(grouped, partial(_tile_shards, tile_rows=tile_rows), schema)
    )

    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(n_slices), n)
    ]
    is_neighbor = col("shard.majorities").bitwiseXOR(col("flip")) == col(
        "other.majorities"
    )
    shard_pairs = (
        shards.select("shard", explode(lit(flip_masks)).alias("flip"))
        .join(
            shards.select(col("shard").alias("other")),
            is_neighbor & (col("shard") <= col("other")),
        )
        .select(struct("shard", "other").alias("pair"))
        .withColumn("shard", explode(array_distinct(array("pair.shard", "pair.other"))))
    )
    # Comparison costs far more than the shards' size in bytes suggests, so set the partition count explicitly.
    shards_by_pair = (
        shards.join(shard_pairs, "shard")
        .repartition(n_partitions, "pair")
        .groupBy("pair")
    )
    return shards_by_pair.applyInArrow(
        lambda shard_pair: _compare_shards(shard_pair, radius),
        "fingerprint bigint, other bigint",
    )


def split_into_tiles(
    members: np.ndarray, tile_rows: int = TILE_ROWS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints ordered by tile, and the start offset of each tile.

    Fingerprints are recursively split on a popcount threshold in one slice, leaving a gap between the two ranges.
    The first slice that gives a roughly even split is used, so that all tiles have their gaps in the same slices, where
    they accumulate. Only fingerprints with identical popcounts in every slice are split without a gap.
    """
    popcounts, tiles, stack = _count_slice_bits(members), [], [np.arange(len(members))]
    while stack:
        indices = stack.pop()
        if len(indices) > tile_rows:
            split_masks = (
                popcounts[:, None, indices] > np.arange(4, dtype=np.int8)[:, None]
            ).reshape(-1, len(indices))
            is_above = split_masks[
                abs(2 * np.count_nonzero(split_masks, axis=1) - len(indices))
                .clip(min=len(indices) // 2)
                .argmin()
            ]
            if is_above.any() and not is_above.all():
                stack += [indices[is_above], indices[~is_above]]
                continue
        tiles += np.array_split(indices, math.ceil(len(indices) / tile_rows))
    return (
        members[np.concatenate(tiles)],
        lengths_to_offsets([len(indices) for indices in tiles])[:-1],
    )


def _count_slice_bits(members: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.bitwise_count(members.view(np.uint64) & mask) for mask in SLICE_MASKS]
    ).view(np.int8)


def _slice_majority_bits(fingerprint: Column, n_slices: int) -> Column:
    """Return a bitmask with one bit for each of the first ``n_slices`` slices, set if it has more ones than zeros."""
    popcounts = (
        bit_count(fingerprint.bitwiseAND(mask))
        for mask in SLICE_MASKS[:n_slices].tolist()
    )
    return sum(
        (when(count > 1, 1 << bit).otherwise(0) for bit, count in enumerate(popcounts)),
        lit(0),
    )


def _tile_shards(
    batches: Iterable[pa.RecordBatch], tile_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, members in enumerate(batch["members"]):
            fingerprints, starts = split_into_tiles(
                members.values.to_numpy(), tile_rows
            )
            yield pa.record_batch(
                {
                    "shard": batch["shard"][row : row + 1],
                    "members": [fingerprints],
                    "starts": [starts],
                }
            )


def _compare_shards(shard_pair: pa.Table, radius: int) -> pa.Table:
    """Return a spanning forest of the matches between two shards, or within a single shard."""
    rows = zip(shard_pair["members"], shard_pair["starts"], strict=True)
    shards = [
        Shard.of(members.values.to_numpy(), starts.values.to_numpy())
        for members, starts in rows
    ]
    forests = [np.empty((2, 0), np.int64)]
    for left, right in shards[0].near_tiles(shards[-1], radius):
        matches = np.flatnonzero(
            np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
        )
        if len(matches):
            forests.append(
                _build_spanning_forest(
                    left[matches // len(right)], right[matches % len(right)]
                )
            )
        if len(forests) > 4 * TILES_PER_SHARD:
            forests = [_build_spanning_forest(*np.hstack(forests))]
    return pa.table(
        list(_build_spanning_forest(*np.hstack(forests))),
        names=["fingerprint", "other"],
    )


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Reduce the edges to one per non-root node, so that the output stays linear in size for dense clusters."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[
        label_connected_components(len(nodes), *np.split(endpoint_indices, 2))
    ]
    return np.stack([nodes, roots])[:, nodes != roots]
