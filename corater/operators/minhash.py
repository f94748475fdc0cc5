"""Approximate similarity search using MinHash signatures and locality-sensitive hashing (LSH) banding.

Sets with Jaccard similarity ``s`` agree in a signature position with probability ``s``, and so share one of ``b``
bands of ``r`` positions with probability ``1 - (1 - s^r)^b`` (Leskovec, Rajaraman and Ullman, *Mining of Massive
Datasets*, chapter 3). Candidates are then scored exactly, so false negatives are possible but false positives are not.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    shiftright,
    struct,
)

from corater.functions.hashing import band_hashes, minhash
from corater.operators import overlaps
from corater.operators.set_family import SET_COLUMNS, SET_PAIR_COLUMNS, SetFamily
from corater.operators.skew import skew_safe_join, tiled_join
from corater.sources.workspace import materialize

# Larger buckets are not self-joined; their members go through the exact search, which gives the same result.
LARGE_BUCKET_SIZE = 2048


@dataclass(frozen=True)
class Banding:
    """LSH signature and banding parameters. The defaults find a pair with similarity 0.5 with probability 0.9992."""

    n_bands: int = 25
    band_size: int = 2
    seed: int = 42

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_size

    def chance_of_finding(self, similarity: Column) -> Column:
        """Return the probability that a pair with this similarity shares a bucket."""
        return 1 - F.pow(1 - F.pow(similarity, self.band_size), self.n_bands)

    def filled_bands(self, position_mask: Column) -> Column:
        """Given a bit mask of signature positions, keep the first bit of each band whose bits are all set."""
        band_starts = lit(
            sum(1 << band * self.band_size for band in range(self.n_bands))
        ).cast("bigint")
        for offset in range(self.band_size):
            band_starts = band_starts.bitwiseAND(shiftright(position_mask, offset))
        return band_starts

    def fills_a_band(self, position_mask: Column) -> Column:
        """Return 1 if at least one band has all its bits set, else 0."""
        return (self.filled_bands(position_mask) != 0).cast("int")


def compute_signatures(
    memberships: DataFrame,
    key_cols: Sequence[str],
    member_col: str,
    banding: Banding = Banding(),
) -> DataFrame:
    """Compute ``n_members`` and the MinHash ``signature`` per key from distinct memberships.

    Minima are aggregated map-side before the shuffle, so no set is ever collected in a single task.
    """
    return memberships.groupBy(*key_cols).agg(
        count("*").alias("n_members"),
        minhash(member_col, banding.n_hashes, banding.seed).alias("signature"),
    )


def explode_bands(signatures: DataFrame, banding: Banding = Banding()) -> DataFrame:
    """Explode each signature into one ``band, bucket`` row per band."""
    buckets = posexplode(band_hashes("signature", banding.n_bands, banding.band_size))
    return signatures.select("*", buckets.alias("band", "bucket")).drop(
        "n_members", "signature"
    )


def find_shared_buckets(entries: DataFrame, key_col: str) -> DataFrame:
    """Keep entries in buckets with two or more members, adding ``n_members`` and the minimum key as ``bucket_id``."""
    buckets = entries.groupBy("band", "bucket").agg(
        F.min(key_col).alias("bucket_id"), count("*").alias("n_members")
    )
    return skew_safe_join(
        entries, buckets.where(col("n_members") > 1), ["band", "bucket"], "inner"
    )


def find_candidate_pairs(
    buckets: DataFrame, pair_filter: Column | bool = True
) -> DataFrame:
    """Return the pairs of sets that share a bucket, with the number of matching bands."""
    entries = buckets.select("band", "bucket", "n_members", *SET_COLUMNS)
    return (
        tiled_join(entries, entries, ["band", "bucket"], "n_members", "item")
        .where(overlaps.is_canonical_order() & pair_filter)
        .groupBy(*SET_PAIR_COLUMNS)
        .agg(count("*").cast("int").alias("n_bands"))
    )


def score_candidate_pairs(family: SetFamily, banding: Banding = Banding()) -> DataFrame:
    """Return every pair of set owners that shares a bucket, with ``n_bands`` and its exact ``similarity``."""
    scored = overlaps.measure_overlap(
        find_candidate_pairs(_build_buckets(family, banding)), family.cells
    )
    return family.owner_pairs(
        scored.unionByName(family.twins().withColumn("n_bands", lit(banding.n_bands)))
    )


def similar_pairs(
    family: SetFamily, threshold: float = 0.5, banding: Banding = Banding()
) -> DataFrame:
    """Return the pairs of set owners that share a bucket and whose exact similarity is at least ``threshold``.

    A user who rated very many businesses skews buckets with sets that have little else in common. Those sets go
    through the exact search, which prunes such users, and the results are then filtered to pairs sharing a bucket.
    """
    buckets = _build_buckets(family, banding)
    is_large = col("n_members") > LARGE_BUCKET_SIZE
    candidates = find_candidate_pairs(
        buckets.where(~is_large), overlaps.may_meet_threshold(threshold)
    ).drop("n_bands")
    matches = overlaps.measure_pairs_meeting_threshold(
        candidates, family.cells, threshold
    )
    large_buckets = buckets.where(is_large)
    if not large_buckets.isEmpty():
        cells = materialize(
            family.cells_with_degrees.join(large_buckets, "item", "left_semi")
        )
        matches = matches.unionByName(
            _filter_pairs_sharing_bucket(
                overlaps.find_pairs_meeting_threshold(cells, threshold), large_buckets
            )
        ).distinct()
    return family.owner_pairs(matches.unionByName(family.twins()))


def _filter_pairs_sharing_bucket(pairs: DataFrame, buckets: DataFrame) -> DataFrame:
    # The collected lists are bounded: each set has at most one entry per band.
    bucket_lists = materialize(
        buckets.groupBy("item").agg(
            collect_list(struct("band", "bucket")).alias("buckets")
        )
    )
    return (
        pairs.join(bucket_lists.toDF("item_1", "buckets_1"), "item_1")
        .join(bucket_lists.toDF("item_2", "buckets_2"), "item_2")
        .where(arrays_overlap("buckets_1", "buckets_2"))
        .select(*pairs.columns)
    )


def _build_buckets(family: SetFamily, banding: Banding) -> DataFrame:
    signatures = materialize(
        compute_signatures(family.cells, SET_COLUMNS, "member", banding)
    )
    return materialize(find_shared_buckets(explode_bands(signatures, banding), "item"))
