"""Compare recall and candidate counts across LSH bandings of the same MinHash signatures.

Two signatures match at a position when the same member is the argmin (has the minimum hash) in both. Each membership
therefore gets a bitmask of the positions where it is the argmin, and every banding is evaluated from these masks.
Pairs are counted without being enumerated, assuming they share a single member or only heavy members. Only the pairs
that share more are enumerated, to correct the counts.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    shiftleft,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from corater.functions.bucket_bits import tally_true_pairs
from corater.functions.hashing import minhash_argmin
from corater.functions.measures import jaccard
from corater.operators import overlaps
from corater.operators.bucket_unions import count_colliding_pairs
from corater.operators.cohorts import Cohorts
from corater.operators.heavy_members import HeavyMembers
from corater.operators.minhash import Banding
from corater.operators.set_family import SetFamily, n_owner_pairs
from corater.operators.skew import skew_safe_join, tiled_join
from corater.operators.strips import map_tiles
from corater.sources.workspace import materialize

BANDINGS = (Banding(50, 1), Banding(25, 2), Banding(10, 5), Banding(5, 10))
LARGEST_GATHERED_SET = 2**14


def compare_bandings(
    family: SetFamily, bandings: Sequence[Banding] = BANDINGS, threshold: float = 0.5
) -> DataFrame:
    """Return the candidate pair count and the actual and expected recall of each banding."""
    n_hashes = bandings[0].n_hashes
    seed = bandings[0].seed
    if n_hashes > 63 or any(
        (banding.n_hashes, banding.seed) != (n_hashes, seed) for banding in bandings
    ):
        raise ValueError(
            "The bandings must cut the same signatures, of at most 63 values"
        )
    cells = _with_minhash_masks(family.cells_with_degrees, n_hashes, seed)
    heavy = HeavyMembers.find(cells, 1)
    heavy_level, is_heavy = (
        (heavy.level, heavy.includes()) if heavy else (None, lit(False))
    )
    cells = cells.withColumn(
        "value", struct(col("value").alias("mask"), is_heavy.alias("is_heavy"))
    )
    argmin_cells = cells.where(col("value.mask") != 0).drop("bitmap")
    true_pairs = overlaps.find_pairs_meeting_threshold(
        family.cells_with_degrees, threshold, heavy_level=heavy_level
    )
    partial_counts = [
        _count_true_pairs(
            true_pairs.unionByName(family.twins()), cells, bandings, threshold
        ),
        _count_candidates_by_member(argmin_cells.where(~is_heavy), bandings),
        _correct_for_multiple_argmins(argmin_cells, bandings, heavy_level),
        *(_count_via_heavy_members(heavy, bandings, threshold) if heavy else ()),
    ]

    def sum_or_zero(count: Column) -> Column:
        return coalesce(F.sum(count), lit(0))

    def build_metrics(banding_idx: int, banding: Banding) -> Column:
        n_true = sum_or_zero(col("n_true"))
        n_found = sum_or_zero(col("n_found")[banding_idx])
        n_expected = F.sum(col("n_true") * banding.chance_of_finding(col("similarity")))
        return struct(
            lit(banding.n_bands).alias("n_bands"),
            lit(banding.band_size).alias("band_size"),
            n_true.alias("n_true"),
            try_divide(n_expected, n_true).alias("expected_recall"),
            sum_or_zero(col("n_candidates")[banding_idx]).alias("n_candidates"),
            n_found.alias("n_found"),
            try_divide(n_found, n_true).alias("recall"),
        )

    metrics = array(*(build_metrics(i, banding) for i, banding in enumerate(bandings)))
    all_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
    )
    return all_counts.agg(metrics.alias("rows")).select(inline("rows"))


def _with_minhash_masks(cells: DataFrame, n_hashes: int, seed: int) -> DataFrame:
    """Hash each member and set ``value`` to a bitmask of the signature positions where it is its set's argmin.

    A partial signature is far larger than a cell, so only the largest sets use partial aggregation. The rest are
    repartitioned by set and processed with a window.
    """
    is_large = col("size") > LARGEST_GATHERED_SET
    large_set_masks = (
        cells.where(is_large)
        .groupBy("item")
        .agg(minhash_argmin("member", n_hashes, seed).alias("winners"))
        .select("item", posexplode("winners").alias("position", "member"))
        .groupBy("item", "member")
        .agg(expr("bit_or(shiftleft(1L, position))").alias("value"))
    )
    hashed = cells.withColumn("member", xxhash64(lit(seed).cast("bigint"), "member"))
    large_sets = skew_safe_join(
        hashed.where(is_large), large_set_masks, ["item", "member"]
    ).fillna(0, ["value"])
    hashes = (xxhash64("member", lit(i)) for i in range(n_hashes))
    set_window = Window.partitionBy("item")
    argmin_bits = (
        shiftleft((h == F.min(h).over(set_window)).cast("bigint"), i)
        for i, h in enumerate(hashes)
    )
    mask = aggregate(
        array(*argmin_bits), lit(0).cast("bigint"), lambda acc, bit: acc + bit
    )
    # Repartition first; otherwise the window's shuffle would run after hashing and include every hash column.
    small_sets = hashed.where(~is_large).repartition("item")
    return materialize(large_sets.unionByName(small_sets.withColumn("value", mask)))


def _count_true_pairs(
    pairs: DataFrame, cells: DataFrame, bandings: Sequence[Banding], threshold: float
) -> DataFrame:
    """Count the enumerated pairs exactly, subtracting their heavy-member-only counts to avoid double counting."""
    n_heavy = count_if("value_1.is_heavy").alias("n_heavy")
    agreement_aggs = (
        F.sum(mask).alias(name) for name, mask in _agreement_masks().items()
    )
    sized_pairs = pairs.select(
        *overlaps.ITEM_PAIR_COLUMNS, "size_1", "size_2", n_owner_pairs().alias("n")
    )
    signed_counts = stack(
        lit(2), "n_common", "agreement", "n", "n_heavy", "through_heavy", -col("n")
    )
    n_found = array(
        *(col("n_true") * banding.fills_a_band(col("agreed")) for banding in bandings)
    )
    return (
        overlaps.measure_overlap(sized_pairs, cells, n_heavy, *agreement_aggs)
        .select("size_1", "size_2", signed_counts.alias("shared", "agreed", "n_true"))
        .withColumn("similarity", jaccard(col("shared"), col("size_1"), col("size_2")))
        .where(col("similarity") >= threshold)
        .select("similarity", "n_true", n_found.alias("n_found"))
    )


def _count_candidates_by_member(
    argmin_cells: DataFrame, bandings: Sequence[Banding]
) -> DataFrame:
    """Count the candidate pairs each member generates on its own, grouping its sets by the bands it fully covers."""
    band_masks = posexplode(
        array(*(banding.filled_bands(col("value.mask")) for banding in bandings))
    )
    mask_groups = materialize(
        argmin_cells.select(
            "member", "degree", "copies", band_masks.alias("banding", "item")
        )
        .where(col("item") != 0)
        .groupBy("member", "degree", "banding", "item")
        .agg(F.sum("copies").alias("copies"))
    )
    counts = (
        F.sum(when(col("banding") == i, n_owner_pairs())) for i in range(len(bandings))
    )
    return (
        tiled_join(mask_groups, mask_groups, ["member", "banding"], "degree", "item")
        .where(
            (col("item_1") <= col("item_2"))
            & (col("item_1").bitwiseAND(col("item_2")) != 0)
        )
        .agg(array(*counts).alias("n_candidates"))
    )


def _correct_for_multiple_argmins(
    argmin_cells: DataFrame, bandings: Sequence[Banding], heavy_level: int | None
) -> DataFrame:
    single_member_counts = {
        f"n_alone_{i}": banding.fills_a_band(_common_argmin_mask())
        * (~col("value_1.is_heavy")).cast("int")
        for i, banding in enumerate(bandings)
    }
    corrections = (
        banding.fills_a_band(col("agreement"))
        - banding.fills_a_band(col("through_heavy"))
        - col(name)
        for name, banding in zip(single_member_counts, bandings, strict=True)
    )
    pairs = overlaps.find_overlapping_pairs(
        argmin_cells, 2, None, heavy_level, **_agreement_masks(), **single_member_counts
    )
    return pairs.select(
        array(*(n_owner_pairs() * correction for correction in corrections)).alias(
            "n_candidates"
        )
    )


def _count_via_heavy_members(
    heavy: HeavyMembers, bandings: Sequence[Banding], threshold: float
) -> list[DataFrame]:
    """Count candidate pairs and true pairs, assuming that sets share only heavy members."""
    cohorts = Cohorts.find(heavy, bandings, threshold)
    if cohorts is None:
        return _count_in_tiles(heavy, bandings, threshold)
    is_true_pair = col("similarity") >= threshold
    counts = {
        "n_true": when(is_true_pair, col("n_pairs")),
        "n_found": when(is_true_pair, col("n_candidates")),
    }
    return [cohorts.count_pairs().withColumns(counts).drop("n_pairs")]


def _count_in_tiles(
    heavy: HeavyMembers, bandings: Sequence[Banding], threshold: float
) -> list[DataFrame]:
    entries_sql = "arrays_zip(members, values)"
    argmin_sql = "try_element_at(filter(won, entry -> getbit(entry.values, position) = 1), 1).members"
    banded = materialize(
        heavy.sets.withColumn(
            "won", expr(f"filter({entries_sql}, entry -> entry.values != 0)")
        )
        .groupBy("size", "n_heavy", "members", "values", "won")
        .agg(F.min("item").alias("item"), F.sum("copies").alias("copies"))
        .withColumn(
            "winners",
            expr(
                f"transform(sequence(0, {bandings[0].n_hashes - 1}), position -> {argmin_sql})"
            ),
        )
        .withColumn("bandings", array(*map(_argmin_buckets, bandings)))
        .drop("won", "winners")
    )
    counts = count_colliding_pairs(
        banded.select(posexplode("bandings").alias("banding", "buckets"), "copies")
    )
    counts_by_banding = (
        when(col("banding") == i, col("n_pairs")) for i in range(len(bandings))
    )
    mostly_heavy = heavy.strips(
        banded.where(col("n_heavy") / col("size") >= threshold)
    ).on_upper_tiles()
    schema = "similarity double, n_true bigint, n_found array<bigint>"
    true_pairs = map_tiles(
        mostly_heavy, partial(tally_true_pairs, threshold=threshold), schema
    )
    return [counts.select(array(*counts_by_banding).alias("n_candidates")), true_pairs]


def _argmin_buckets(banding: Banding) -> Column:
    """Hash each band's argmin members (``winners``) to a bucket id, or 0 if any of them is not heavy."""
    band_sql = f"slice(winners, band * {banding.band_size} + 1, {banding.band_size})"
    bucket_sql = (
        f"if(exists({band_sql}, winner -> winner IS NULL), 0L, xxhash64({band_sql}))"
    )
    return expr(f"transform(sequence(0, {banding.n_bands - 1}), band -> {bucket_sql})")


def _agreement_masks() -> dict[str, Column]:
    return {
        "agreement": _common_argmin_mask(),
        "through_heavy": _common_argmin_mask() * col("value_1.is_heavy").cast("int"),
    }


def _common_argmin_mask() -> Column:
    return col("value_1.mask").bitwiseAND(col("value_2.mask"))
