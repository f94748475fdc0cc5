"""Count the candidate pairs generated by a few heavy members, regardless of how many sets contain them.

A *cohort* is a group of sets with the same heavy members and the same size. Sets too large to reach the similarity
threshold through those members are grouped regardless of size. All pairs across two cohorts have the same similarity
through heavy members, and the same signature positions at which those members would match. Each set therefore reduces
to a bitmask of the positions where a heavy member is the MinHash argmin, and a pair is a candidate if both masks fully
cover the same band of matching positions.

Each distinct mask is shuffled once per cohort and banding, and pairs are counted in aggregate rather than enumerated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from corater.functions.hashing import shard_id, minhash_from_member_hashes
from corater.functions.mask_pairs import WeighedMasks, count_overlapping_pairs
from corater.operators.heavy_members import HeavyMembers
from corater.operators.minhash import Banding
from corater.operators.overlaps import ITEM_PAIR_COLUMNS
from corater.operators.set_family import n_owner_pairs, jaccard_similarity
from corater.operators.skew import salted_join, shuffle_partitions, tiled_join
from corater.sources.workspace import materialize

# Cohorts are worthwhile if there are at most SMALL_COHORT_COUNT, or they average at least SETS_PER_COHORT sets.
SMALL_COHORT_COUNT = 32
SETS_PER_COHORT = 512
# Approximate number of masks per side that a task holds in memory at once.
MASKS_PER_CHUNK = 2**19


@dataclass(frozen=True)
class Cohorts:
    """Sets grouped into cohorts, each keyed by a representative ``item``.

    ``summaries`` has one row per cohort, and ``masks`` one row per cohort and distinct argmin mask (``won``).
    Both have ``n_masks``, the cohort's number of distinct masks, and ``copies``, the number of owners.
    """

    summaries: DataFrame
    masks: DataFrame
    n_cohorts: int
    bandings: Sequence[Banding]

    @classmethod
    def find(
        cls, heavy: HeavyMembers, bandings: Sequence[Banding], threshold: float
    ) -> "Cohorts | None":
        """Group sets into cohorts, or return None if there would be too many to be worthwhile.

        Each set's ``values`` must hold the argmin bitmask of each of its heavy members.
        """
        size = when(col("n_heavy") / col("size") >= threshold, col("size")).alias(
            "size"
        )
        argmin_mask = expr(
            "aggregate(values, 0L, (so_far, positions) -> so_far | positions)"
        ).alias("won")
        aggs = F.min("item").alias("item"), F.sum("copies").alias("copies")
        masks = materialize(heavy.sets.groupBy("members", size, argmin_mask).agg(*aggs))
        n_banded = array(
            *(
                F.sum(col("copies") * banding.fills_a_band(col("won")))
                for banding in bandings
            )
        )
        summaries = materialize(
            masks.groupBy("members", "size").agg(
                *aggs, count("*").alias("n_masks"), n_banded.alias("n_banded")
            )
        )
        n_cohorts = summaries.count()
        if n_cohorts > max(SMALL_COHORT_COUNT, heavy.n_sets / SETS_PER_COHORT):
            return None
        join_key = struct("members", "size").alias("cohort")
        keyed_masks = masks.select(join_key, "won", "copies").join(
            summaries.select(join_key, "item", "n_masks"), "cohort"
        )
        return cls(summaries, keyed_masks.drop("cohort"), n_cohorts, bandings)

    def count_pairs(self) -> DataFrame:
        """Return ``similarity, n_pairs, n_candidates`` per pair of cohorts sharing a member, including self-pairs.

        ``n_candidates`` has one count per banding. ``similarity`` is null if either cohort's sets are too large to
        reach the threshold.
        """
        cohort_pairs = materialize(self._links())
        matches = count_intersecting_masks(
            self._masks_by_link(cohort_pairs),
            [*ITEM_PAIR_COLUMNS, "banding"],
            "most_masks",
        )
        sums_by_banding = (
            F.sum(when(col("banding") == i, col("n_meeting")))
            for i in range(len(self.bandings))
        )
        counts = matches.groupBy(*ITEM_PAIR_COLUMNS).agg(
            array(*sums_by_banding).alias("n_meeting")
        )
        # Within a cohort, each pair is counted in both orders and each owner with a fully covered band matches itself.
        n_candidates_sql = "zip_with(n_meeting, n_banded_1, (n, n_own) -> if(item_1 = item_2, (n - n_own) div 2, n))"
        return cohort_pairs.join(counts, ITEM_PAIR_COLUMNS, "left").select(
            "similarity", "n_pairs", expr(n_candidates_sql).alias("n_candidates")
        )

    def _links(self) -> DataFrame:
        """Return overlapping cohort pairs with a bitmask of their matching signature positions (``agreed``).

        Pairs are deduplicated by keeping only the match on their smallest common member.
        """
        n_hashes = self.bandings[0].n_hashes
        signatures = self.summaries.withColumn(
            "signature", minhash_from_member_hashes("members", n_hashes)
        )
        cells = signatures.withColumns(
            {"degree": lit(self.n_cohorts), "member": explode("members")}
        )
        common_members = array_intersect("members_1", "members_2")
        bit_sql = "shiftleft(bigint(signature_1[at] = signature_2[at]), at)"
        return (
            tiled_join(cells, cells, ["member"], "degree", "item")
            .where(
                (col("item_1") <= col("item_2"))
                & (col("member") == array_min(common_members))
            )
            .withColumn("n_common", F.size(common_members))
            .select(
                *ITEM_PAIR_COLUMNS,
                "n_masks_1",
                "n_masks_2",
                "n_banded_1",
                jaccard_similarity().alias("similarity"),
                n_owner_pairs().alias("n_pairs"),
                expr(
                    f"aggregate(sequence(0, {n_hashes - 1}), 0L, (so_far, at) -> so_far | {bit_sql})"
                ).alias("agreed"),
            )
        )

    def _masks_by_link(self, cohort_pairs: DataFrame) -> DataFrame:
        """Return, per cohort pair and banding, the matching bands that each mask on either side fully covers."""
        sides = stack(
            lit(2), lit(True), "item_1", "n_masks_1", lit(False), "item_2", "n_masks_2"
        )
        pair_sides = cohort_pairs.select(
            "*", sides.alias("is_first", "item", "n_masks")
        )
        band_masks = (
            struct(
                lit(i).alias("banding"),
                banding.filled_bands(col("won").bitwiseAND(col("agreed"))).alias(
                    "mask"
                ),
                least(
                    greatest("n_masks_1", "n_masks_2"), lit(2**banding.n_bands - 1)
                ).alias("most_masks"),
            )
            for i, banding in enumerate(self.bandings)
        )
        with_masks = salted_join(pair_sides, self.masks, ["item"], "n_masks", "won")
        return with_masks.select(
            *ITEM_PAIR_COLUMNS, "is_first", "copies", inline(array(*band_masks))
        )


def count_intersecting_masks(
    masks: DataFrame, group_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Count, per group, the pairs of a first-side and a second-side owner whose masks share a bit.

    Returns partial counts ``*group_cols, n_meeting`` that sum to each group's total. ``masks`` has columns
    ``is_first, mask, copies`` and ``size_col``, an upper bound on the distinct masks on either side of a group.
    Both sides of a large group are split into chunks, and each pair of chunks is processed in one task.
    """

    def count_tile(tile: pa.Table) -> pa.Table:
        sides = (
            tile.filter(pc.field("is_first") == is_first) for is_first in (True, False)
        )
        n_pairs = count_overlapping_pairs(
            *(
                WeighedMasks(side["mask"].to_numpy(), side["copies"].to_numpy())
                for side in sides
            )
        )
        return tile.select(group_cols)[:1].append_column("n_meeting", [[n_pairs]])

    n_chunks = (floor(col(size_col) / MASKS_PER_CHUNK) + 1).cast("int")
    return (
        masks.where(col("mask") != 0)
        .groupBy(*group_cols, size_col, "is_first", "mask")
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {
                "own": shard_id("mask", n_chunks),
                "other": explode(sequence(lit(0), n_chunks - 1)),
            }
        )
        .withColumns(
            {
                "row": expr("if(is_first, own, other)"),
                "column": expr("if(is_first, other, own)"),
            }
        )
        .drop(size_col, "own", "other")
        .repartition(shuffle_partitions(masks), *group_cols, "row", "column")
        .groupBy(*group_cols, "row", "column")
        .applyInArrow(
            count_tile,
            masks.select(
                *group_cols, lit(None).cast("bigint").alias("n_meeting")
            ).schema.toNullable(),
        )
    )
