"""Compute exact set overlaps without generating every pair that shares a high-degree member.

Sets are passed as a materialized table of *cells*, one row per membership:

* ``item`` identifies the set and ``size`` is its number of members;
* ``member`` identifies the member and ``degree`` is the number of sets that contain it;
* ``value`` is an optional attribute of the membership, such as a rating;
* any other column is an attribute of the set, and is returned with each pair, suffixed ``_1`` and ``_2``.

Searches use prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). If two sets must share ``n`` members, each
can leave its ``n - 1`` highest-degree members out of the join and the two will still match on another. A user who
rated everything therefore generates no pairs. These *deferred* members (``withheld`` in column names) are looked up
afterwards, for the candidate pairs that can still qualify, which makes the counts exact.

When the remaining members alone would generate many more pairs than there are cells, the pairs are counted and filtered
within partitions by :mod:`corater.operators.lane_products`, and only the very highest-degree members are deferred.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    stack,
    when,
)

from corater.functions.hashing import set_bitmap
from corater.operators import lane_products, row_products
from corater.operators.skew import (
    salted_join,
    skew_safe_join,
    repartition_evenly,
    tiled_join,
)
from corater.operators.wide_bitmaps import with_symmetric_difference_bound
from corater.sources.workspace import materialize

ITEM_PAIR_COLUMNS = ["item_1", "item_2"]

# Minimum degree at which a member is deferred. Below it, generating pairs is cheaper than a later lookup.
# A similarity threshold rejects most pairs before any lookup, so Jaccard searches use a lower cutoff.
BUSY_DEGREE = 256
HIGH_DEGREE_FOR_JACCARD = 32
# Pairs needing at least this many lookups are prefiltered with wide bitmaps, if their total exceeds the second limit.
LARGE_PROBE_SIZE = 128
MIN_LARGE_PROBES_FOR_PREFILTER = 200_000
# Pairing within partitions is much cheaper, so there members are deferred only from this degree up. Deferring even
# one sends every pair through the lookups, so such members are still paired within this budget of terms per cell.
BUSY_DEGREE_IN_LANES = 2**13
HIGH_DEGREE_TERMS_PER_CELL = 128
# A member generates degree-squared terms. Up to the first limit per cell, a join enumerates them. Up to the second,
# the sets count as sparse: generating all pairs within partitions is cheaper than selecting candidate pairs.
JOINED_TERMS_PER_CELL = 4
SPARSE_TERMS_PER_CELL = 128

_MEMBERSHIP_COLUMNS = ("item", "member", "degree", "value")


@dataclass(frozen=True)
class _SearchCriteria:
    """Criteria for a pair search: the ``required`` overlap of a pair, and its lower bound given either side alone."""

    pairable: Column
    required: Column
    required_of_first: Column
    required_of_second: Column
    busy_degree: int
    heavy_level: int | None = None
    threshold: float | None = None
    min_common: int = 1


def find_overlapping_pairs(
    cells: DataFrame,
    min_common: int,
    focus_items: DataFrame | None = None,
    heavy_level: int | None = None,
    **terms: Column,
) -> DataFrame:
    """Find all pairs of sets with at least ``min_common`` common members, including self-pairs.

    Each pair appears once, in either order, with ``n_common`` and the sum of each term over its common members. A term
    is an expression in ``value_1`` and ``value_2``. If distinct ``focus_items`` are given, only pairs involving one of
    them are generated. Members at or above ``heavy_level`` are always deferred, so pairs that share no other member
    are omitted; :mod:`corater.operators.heavy_members` handles those without enumerating them.
    """
    min_overlap = lit(min_common)
    criteria = _SearchCriteria(
        _pair_dedup_condition(focus_items),
        min_overlap,
        min_overlap,
        min_overlap,
        BUSY_DEGREE,
        heavy_level,
        min_common=min_common,
    )
    return _find_pairs(
        cells.where(col("size") >= min_common), criteria, focus_items, terms
    )


def find_pairs_meeting_threshold(
    cells: DataFrame,
    threshold: float,
    focus_items: DataFrame | None = None,
    heavy_level: int | None = None,
) -> DataFrame:
    """Find all pairs of different sets with a Jaccard similarity of at least ``threshold``, with ``n_common``.

    The cells must include their set's ``bitmap``; see :func:`may_meet_threshold`. The smaller set comes first, unless
    distinct ``focus_items`` are given: then only pairs involving one of them are generated, in either order.
    ``heavy_level`` is as in :func:`find_overlapping_pairs`.
    """
    numerator, denominator = _as_fraction(threshold)
    min_overlap_with_larger = 2 * numerator * col("size") / (numerator + denominator)
    min_overlap_with_any = numerator * col("size") / denominator
    dedup_condition = (
        is_canonical_order()
        if focus_items is None
        else _pair_dedup_condition(focus_items) & (col("item_1") != col("item_2"))
    )
    criteria = _SearchCriteria(
        pairable=dedup_condition & may_meet_threshold(threshold),
        required=required_overlap(threshold),
        required_of_first=(
            min_overlap_with_larger if focus_items is None else min_overlap_with_any
        ),
        required_of_second=min_overlap_with_any,
        busy_degree=HIGH_DEGREE_FOR_JACCARD,
        heavy_level=heavy_level,
        threshold=threshold,
    )
    return _find_pairs(cells, criteria, focus_items, {})


def is_sparse(cells: DataFrame, min_common: int) -> bool:
    """Return whether :func:`find_overlapping_pairs` can find all pairs at a cost proportional to the cell count."""
    n_cells = 0
    n_terms = 0
    n_deferrable = min_common - 1
    for degree, _, count in reversed(degree_counts(cells)):
        n_deferred = (
            min(count, n_deferrable * degree) if degree >= BUSY_DEGREE_IN_LANES else 0
        )
        n_cells = n_cells + count
        n_terms = n_terms + degree * (count - n_deferred)
        n_deferrable -= math.ceil(n_deferred / degree)
    return n_terms <= SPARSE_TERMS_PER_CELL * n_cells


def degree_counts(cells: DataFrame) -> list[Row]:
    """Collect each ``degree`` in ascending order, with its :func:`level` and cell count."""
    return sorted(
        cells.groupBy("degree").count().select("degree", level(), "count").collect()
    )


def min_deferred_degree(degree_histogram: list[Row]) -> int:
    """Return the minimum degree at which members are too expensive to pair within partitions, given :func:`degree_counts`."""
    n_cells = sum(count for _, _, count in degree_histogram)
    # A member whose terms alone would make the sets dense is deferred, however few sets there are.
    dense_degree = math.isqrt(SPARSE_TERMS_PER_CELL * n_cells)
    term_budget = HIGH_DEGREE_TERMS_PER_CELL * n_cells
    for degree, _, count in degree_histogram:
        if BUSY_DEGREE_IN_LANES <= degree < dense_degree:
            term_budget -= degree * count
            if term_budget < 0:
                return degree
    return dense_degree


def is_canonical_order() -> Column:
    """Return a condition that keeps one ordering of each pair of different sets: by size, then by item."""
    return (col("size_1") < col("size_2")) | (
        (col("size_1") == col("size_2")) & (col("item_1") < col("item_2"))
    )


def required_overlap(threshold: float) -> Column:
    """Return the minimum ``n_common`` for sets of ``size_1`` and ``size_2`` to meet a Jaccard threshold."""
    numerator, denominator = _as_fraction(threshold)
    return numerator * (col("size_1") + col("size_2")) / (numerator + denominator)


def may_meet_threshold(
    threshold: float, min_symmetric_difference: Column | None = None
) -> Column:
    """Return a condition that is false if two sets' sizes and symmetric difference rule out a Jaccard threshold.

    ``min_symmetric_difference`` defaults to the Hamming distance between their bitmaps, since each differing bit
    represents at least one member that only one set has.
    """
    if min_symmetric_difference is None:
        min_symmetric_difference = bit_count(
            col("bitmap_1").bitwiseXOR(col("bitmap_2"))
        )
    max_overlap = least(
        "size_1",
        "size_2",
        (col("size_1") + col("size_2") - min_symmetric_difference) / 2,
    )
    return max_overlap >= required_overlap(threshold)


def prefilter_pairs(
    pairs: DataFrame, cells: DataFrame, threshold: float, n_probes: Column
) -> DataFrame:
    """Filter distinct pairs using wide bitmaps, where their ``n_probes`` lookups make the check worthwhile."""
    pairs = materialize(pairs)
    is_large_probe = n_probes >= LARGE_PROBE_SIZE
    (total_probes,) = (
        pairs.where(is_large_probe).agg(F.sum(n_probes.cast("double"))).first()
    )
    if (total_probes or 0) <= MIN_LARGE_PROBES_FOR_PREFILTER:
        return pairs
    candidates = with_symmetric_difference_bound(
        pairs.where(is_large_probe), cells
    ).where(may_meet_threshold(threshold, col("n_apart")))
    return pairs.where(~is_large_probe).union(candidates.drop("n_apart"))


def level() -> Column:
    """Bucket a member's degree on a log scale, so that even a huge set has only a few thousand levels to sort."""
    return floor(256 * log2("degree")).cast("int")


def measure_overlap(
    pairs: DataFrame, cells: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add ``n_common``, possibly 0, to distinct pairs that have ``size_1`` and ``size_2``.

    Each member of the smaller set is looked up in the larger, so the cost depends only on the smaller set.
    ``aggregates`` may use ``value_1`` and ``value_2``, which are null except for common members.
    """
    probes = _probe_from_smaller_set(repartition_evenly(pairs), cells)
    return probes.groupBy(*pairs.columns).agg(
        F.count("value_1").alias("n_common"), *aggregates
    )


def measure_pairs_meeting_threshold(
    pairs: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Like :func:`measure_overlap`, but keep only the pairs with a Jaccard similarity of at least ``threshold``."""
    candidates = prefilter_pairs(pairs, cells, threshold, least("size_1", "size_2"))
    return measure_overlap(candidates, cells).where(
        col("n_common") >= required_overlap(threshold)
    )


def measure_overlap_from_memberships(
    pairs: DataFrame, memberships: DataFrame, *aggregates: Column
) -> DataFrame:
    """Like :func:`measure_overlap`, but from plain ``item, member`` rows. Also adds the sizes, with 0 for a missing set.

    ``pairs`` is read twice. Only the sets it references are counted and shuffled.
    """
    return measure_overlap(*_sized(pairs, memberships), *aggregates)


def join_common_members(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per pair and common ``member``, with that member's ``value_1`` and ``value_2``."""
    sized_pairs, cells = _sized(pairs, memberships)
    return _probe_from_smaller_set(
        repartition_evenly(sized_pairs), cells, "inner"
    ).select(*pairs.columns, "member", "value_1", "value_2")


def measure_in_bulk(
    pairs: DataFrame, anchor_items: DataFrame, cells: DataFrame, **terms: Column
) -> DataFrame:
    """Build an overlap lookup table keyed by ``low, high``, for when there are too many pairs to probe individually.

    ``pairs`` has each pair once, in either order, and the distinct ``anchor_items`` include one side of each. Only
    high-degree members are probed; the others generate pairs from their few sets, in one pass for all pairs. The cost
    is therefore never quadratic in a high-degree member's degree, and ``pairs`` may omit those that
    :func:`build_high_degree_bitmaps` shows to share no such member.

    The table has ``n_common`` and the sum of each term, with ``value_1`` from the ``low`` set. A requested pair is
    absent if it has no common members; other pairs may be present with incomplete sums.
    """
    is_high_degree = col("degree") >= BUSY_DEGREE
    cells = cells if "value" in cells.columns else cells.withColumn("value", lit(1))
    set_loads = row_products.compute_set_loads(cells, anchor_items)
    entries = row_products.with_entries(cells, set_loads)
    low_degree_lists = row_products.build_member_lists(entries.where(~is_high_degree))
    high_degree_matches = _probe_from_smaller_set(
        pairs.select(*ITEM_PAIR_COLUMNS, "size_1", "size_2"),
        entries.where(is_high_degree),
        "inner",
    )
    return row_products.aggregate_pair_lists(
        low_degree_lists.union(row_products.build_singleton_lists(high_degree_matches)),
        set_loads,
        **terms,
    )


def measure_requested_pairs(
    requests: DataFrame, cells: DataFrame, degrees: DataFrame, **terms: Column
) -> DataFrame | None:
    """Measure each distinct pair of a set a member requested (``item_1``) and a set containing that member (``item_2``).

    ``requests`` has distinct ``item, size, member`` rows, and ``degrees`` has ``member, degree`` rows. Pairs are
    returned with their sizes, ``n_common`` (possibly 0) and the sum of each term, in which either side may come first.
    Requests are added to their member's list as cells with a null value, so no other pairs are shuffled. Returns None
    if any member's list would be too long for this approach.
    """
    list_lengths = (
        degrees.union(requests.select("member", lit(1)))
        .groupBy("member")
        .agg(F.sum("degree").alias("degree"))
    )
    degree_histogram = sorted(
        list_lengths.groupBy("degree", level()).agg(F.sum("degree")).collect()
    )
    counts_by_degree = {degree: count for degree, _, count in degree_histogram}
    max_terms = (SPARSE_TERMS_PER_CELL + HIGH_DEGREE_TERMS_PER_CELL) * sum(
        counts_by_degree.values()
    )
    if (
        max(counts_by_degree, default=0) >= min_deferred_degree(degree_histogram)
        or sum(map(math.prod, counts_by_degree.items())) > max_terms
    ):
        return None

    value_cells = cells.select(
        "item", "size", "member", "value" if terms else lit(True).alias("value")
    )
    constant_columns = {"in_focus": lit(True), "n_withheld": lit(0).cast("tinyint")}
    entries = value_cells.unionByName(requests, allowMissingColumns=True).withColumns(
        constant_columns
    )
    in_first = col("value_1").isNotNull()
    in_second = col("value_2").isNotNull()
    count_conditions = {
        "n_shared": in_first & in_second,
        "n_asked_1": ~in_first & in_second,
        "n_asked_2": in_first & ~in_second,
    }
    summands = {
        name: condition.cast("int") for name, condition in count_conditions.items()
    }
    summands |= {
        name: when(count_conditions["n_shared"], term) for name, term in terms.items()
    }
    n_shuffled = lane_products.estimate_shuffled_entries(
        cells.sparkSession, counts_by_degree
    )
    pair_sums = lane_products.compute_pair_products(
        entries, n_shuffled, 1, 0.0, summands, only_asked=True
    )
    is_requested = (col("n_asked_1") > 0) | (
        (col("item_1") == col("item_2")) & (col("n_asked_2") > 0)
    )
    pair_columns = [*ITEM_PAIR_COLUMNS, "size_1", "size_2"]
    directed_pairs = both_ways(pair_sums.select(*pair_columns, *summands)).where(
        is_requested
    )
    return directed_pairs.select(
        *pair_columns, col("n_shared").alias("n_common"), *terms
    )


def build_high_degree_bitmaps(cells: DataFrame) -> DataFrame:
    """Materialize an ``item, bitmap`` row of the high-degree members of each set that has any.

    Sets that share a high-degree member have at least one bit in common.
    """
    high_degree_cells = cells.where(col("degree") >= BUSY_DEGREE)
    return materialize(
        high_degree_cells.groupBy("item").agg(set_bitmap("member").alias("bitmap"))
    )


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs regardless of order, keeping only their items and sizes."""
    in_order = col("item_1") <= col("item_2")
    return pairs.select(
        least(*ITEM_PAIR_COLUMNS).alias("item_1"),
        greatest(*ITEM_PAIR_COLUMNS).alias("item_2"),
        _choose_column(in_order, "size_1", "size_2").alias("size_1"),
        _choose_column(in_order, "size_2", "size_1").alias("size_2"),
    ).distinct()


def with_degrees(memberships: DataFrame) -> DataFrame:
    """Add ``degree``, the number of rows with the same ``member``."""
    memberships = materialize(memberships)
    return skew_safe_join(
        memberships,
        memberships.groupBy("member").agg(F.count("*").alias("degree")),
        "member",
    )


def with_unordered_key(
    pairs: DataFrame, column: str = "item_1", other: str = "item_2"
) -> DataFrame:
    """Add ``low`` and ``high``, an order-independent key for each pair."""
    return pairs.withColumns(
        {"low": least(column, other), "high": greatest(column, other)}
    )


def both_ways(pairs: DataFrame, key: Sequence[str] = ITEM_PAIR_COLUMNS) -> DataFrame:
    """Emit each pair in both directions by swapping its ``_1`` and ``_2`` columns. Self-pairs are emitted once."""
    opposite_suffix = {"_1": "_2", "_2": "_1"}
    swapped_columns = [
        name[:-2] + opposite_suffix.get(name[-2:], name[-2:]) for name in pairs.columns
    ]
    stacked = stack(
        lit(2), lit(False), *pairs.columns, col(key[0]) == col(key[1]), *swapped_columns
    )
    return (
        pairs.select(stacked.alias("_is_repeat", *pairs.columns))
        .where(~col("_is_repeat"))
        .drop("_is_repeat")
    )


def _find_pairs(
    cells: DataFrame,
    criteria: _SearchCriteria,
    focus_items: DataFrame | None,
    terms: dict[str, Column],
) -> DataFrame:
    is_heavy = (
        lit(False) if criteria.heavy_level is None else level() >= criteria.heavy_level
    )
    degree_histogram = degree_counts(cells)
    heavy_level = math.inf if criteria.heavy_level is None else criteria.heavy_level
    degree_cutoff = min_deferred_degree(degree_histogram)
    if criteria.threshold is not None:
        degree_cutoff = min(degree_cutoff, BUSY_DEGREE_IN_LANES)
    is_deferred = is_heavy | (col("degree") >= degree_cutoff)
    prefix_counts = {
        degree: count
        for degree, degree_level, count in degree_histogram
        if degree < degree_cutoff and degree_level < heavy_level
    }
    n_cells = sum(count for _, _, count in degree_histogram)
    n_terms = sum(map(math.prod, prefix_counts.items()))
    n_deferred = n_cells - sum(prefix_counts.values())
    n_heavy = sum(
        count
        for _, degree_level, count in degree_histogram
        if degree_level >= heavy_level
    )
    # With a threshold, each set defers a fraction of its members, which is cheaper than pairing high-degree ones.
    prefer_prefix_join = criteria.threshold is not None and (
        n_deferred or n_terms > SPARSE_TERMS_PER_CELL * n_cells
    )
    if prefer_prefix_join or n_terms <= JOINED_TERMS_PER_CELL * n_cells:
        return _join_pairs(cells, criteria, focus_items, terms)

    attribute_columns = _set_attribute_columns(cells)
    deferred_cells = cells.where(is_deferred)
    prefix_cells = cells.where(~is_deferred).drop(
        "degree", *([] if terms else ["value"])
    )
    if focus_items is None:
        prefix_cells = prefix_cells.withColumn("in_focus", lit(True))
    else:
        prefix_cells = skew_safe_join(
            prefix_cells, _with_focus_flag(focus_items), "item"
        ).fillna(False, ["in_focus"])

    def generate_candidates(df: DataFrame) -> DataFrame:
        numerator, denominator = (
            (0, 1) if criteria.threshold is None else _as_fraction(criteria.threshold)
        )
        n_shuffled = lane_products.estimate_shuffled_entries(
            df.sparkSession, prefix_counts
        )
        pair_sums = lane_products.compute_pair_products(
            df,
            n_shuffled,
            criteria.min_common,
            numerator / (numerator + denominator),
            terms,
        )
        return (
            pair_sums
            if criteria.threshold is None
            else pair_sums.where(col("item_1") != col("item_2"))
        )

    if not n_deferred:
        pair_sums = generate_candidates(
            prefix_cells.withColumn("n_withheld", lit(0).cast("tinyint"))
        )
        return pair_sums.where(col("n_common") >= criteria.required).select(
            *ITEM_PAIR_COLUMNS, *attribute_columns, "n_common", *terms
        )
    deferred_counts = materialize(
        deferred_cells.groupBy("item").agg(F.count("*").alias("n_withheld"))
    )
    pair_sums = generate_candidates(
        prefix_cells.join(deferred_counts, "item", "left").fillna(0, ["n_withheld"])
    )
    n_deferred_1 = col("n_withheld_1")
    n_deferred_2 = col("n_withheld_2")
    candidates = pair_sums.withColumns(
        {
            "_walks_first": n_deferred_1 <= n_deferred_2,
            "_n_steps": least(n_deferred_1, n_deferred_2),
        }
    )
    verified_pairs = _add_deferred_overlaps(
        candidates,
        deferred_cells.join(deferred_counts.toDF("item", "_n_steps"), "item"),
        deferred_cells,
        criteria,
        terms,
    )
    if n_deferred == n_heavy:
        return verified_pairs
    verified_pairs = materialize(verified_pairs)
    deferred_pairs = with_unordered_key(
        _join_pairs(deferred_cells, criteria, focus_items, terms)
    )
    missed_pairs = deferred_pairs.join(
        with_unordered_key(verified_pairs), ["low", "high"], "left_anti"
    )
    return verified_pairs.union(missed_pairs.select(*verified_pairs.columns))


def _set_attribute_columns(cells: DataFrame) -> list[str]:
    return [
        name + suffix
        for name in cells.columns
        if name not in _MEMBERSHIP_COLUMNS
        for suffix in ("_1", "_2")
    ]


def _join_pairs(
    cells: DataFrame,
    criteria: _SearchCriteria,
    focus_items: DataFrame | None,
    terms: dict[str, Column],
) -> DataFrame:
    high_degree_cells = cells.where(col("degree") >= criteria.busy_degree)
    cutoffs = _compute_deferral_cutoffs(high_degree_cells, criteria)
    cutoffs = materialize(
        cutoffs
        if focus_items is None
        else cutoffs.join(_with_focus_flag(focus_items), "item", "full")
    )

    def get_prefix_cells(side: str) -> DataFrame:
        cutoff = coalesce(f"cut_as_{side}", lit(2**30))
        n_deferred = coalesce(f"withheld_as_{side}", lit(0))
        return (
            cells.join(cutoffs, "item", "left")
            .withColumns({"cut": cutoff, "withheld": n_deferred})
            .where(level() < cutoff)
        )

    def get_deferred_cells(side: str) -> DataFrame:
        probe_columns = {
            "_walks_first": lit(side == "first"),
            "_n_steps": col(f"withheld_as_{side}"),
        }
        return (
            high_degree_cells.join(cutoffs, "item")
            .where(level() >= col(f"cut_as_{side}"))
            .withColumns(probe_columns)
        )

    # Any common member the join missed is at or above the lower cutoff, so that side deferred it.
    first_has_lower_cutoff = col("cut_1") <= col("cut_2")
    first = (
        get_prefix_cells("first")
        if focus_items is None
        else get_prefix_cells("first").where("in_focus")
    )
    prefix_matches = _join_on_member(
        first, get_prefix_cells("second"), criteria.pairable
    )
    pair_sums = prefix_matches.groupBy(*ITEM_PAIR_COLUMNS).agg(
        *(F.max(name).alias(name) for name in _set_attribute_columns(cells)),
        F.max(first_has_lower_cutoff).alias("_walks_first"),
        F.max(_choose_column(first_has_lower_cutoff, "withheld_1", "withheld_2")).alias(
            "_n_steps"
        ),
        F.count("*").alias("n_common"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    )
    candidates = pair_sums.where(col("n_common") + col("_n_steps") >= criteria.required)
    if criteria.threshold is not None:
        candidates = prefilter_pairs(
            candidates, cells, criteria.threshold, col("_n_steps")
        )
    return _add_deferred_overlaps(
        candidates,
        get_deferred_cells("first").union(get_deferred_cells("second")),
        high_degree_cells,
        criteria,
        terms,
    )


def _add_deferred_overlaps(
    candidates: DataFrame,
    scan_cells: DataFrame,
    lookup_cells: DataFrame,
    criteria: _SearchCriteria,
    terms: dict[str, Column],
) -> DataFrame:
    """Add common deferred members to each candidate's count and sums, and keep the pairs with the required overlap."""
    return (
        _expand_and_probe(candidates, scan_cells, lookup_cells)
        .groupBy(*ITEM_PAIR_COLUMNS)
        .agg(
            *(F.max(name).alias(name) for name in _set_attribute_columns(lookup_cells)),
            (F.max("n_common") + F.count("value_1")).alias("n_common"),
            *(
                (F.max(name) + coalesce(F.sum(term), lit(0))).alias(name)
                for name, term in terms.items()
            ),
        )
        .where(col("n_common") >= criteria.required)
    )


def _compute_deferral_cutoffs(
    high_degree_cells: DataFrame, criteria: _SearchCriteria
) -> DataFrame:
    """For each set that can defer members, compute the cutoff level and deferred member count for each join side."""
    n_at_or_above = col("n_at_or_above")
    is_heavy = (
        lit(False)
        if criteria.heavy_level is None
        else col("level") >= criteria.heavy_level
    )
    min_overlap_by_side = {
        "first": criteria.required_of_first,
        "second": criteria.required_of_second,
    }
    deferrable_by_side = {
        side: is_heavy | (n_at_or_above < overlap)
        for side, overlap in min_overlap_by_side.items()
    }
    return (
        high_degree_cells.groupBy("item", "size", level().alias("level"))
        .count()
        .withColumn(
            "n_at_or_above",
            F.sum("count").over(Window.partitionBy("item").orderBy(desc("level"))),
        )
        .where(deferrable_by_side["first"] | deferrable_by_side["second"])
        .groupBy("item")
        .agg(
            *(
                F.min(when(is_deferrable, col("level"))).alias(f"cut_as_{side}")
                for side, is_deferrable in deferrable_by_side.items()
            ),
            *(
                F.max(when(is_deferrable, n_at_or_above)).alias(f"withheld_as_{side}")
                for side, is_deferrable in deferrable_by_side.items()
            ),
        )
    )


def _join_on_member(first: DataFrame, second: DataFrame, pairable: Column) -> DataFrame:
    return tiled_join(first, second, ["member"], "degree", "item").where(pairable)


def _sized(pairs: DataFrame, memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pairs with both set sizes, and the memberships of the referenced sets with their ``size``."""
    referenced_items = pairs.select(
        explode(array(*ITEM_PAIR_COLUMNS)).alias("item")
    ).distinct()
    members = materialize(
        skew_safe_join(memberships, referenced_items, "item", "left_semi")
    )
    sizes = materialize(members.groupBy("item").agg(F.count("*").alias("size")))
    for suffix in ("_1", "_2"):
        pairs = pairs.join(
            sizes.toDF(f"item{suffix}", f"size{suffix}"), f"item{suffix}", "left"
        )
    return pairs.fillna(0, ["size_1", "size_2"]), members.join(sizes, "item")


def _probe_from_smaller_set(
    pairs: DataFrame, cells: DataFrame, how: str = "left"
) -> DataFrame:
    probe_columns = {
        "_walks_first": col("size_1") <= col("size_2"),
        "_n_steps": least("size_1", "size_2"),
    }
    return _expand_and_probe(
        pairs.withColumns(probe_columns),
        cells.withColumn("_n_steps", col("size")),
        cells,
        how,
    )


def _expand_and_probe(
    pairs: DataFrame, scan_cells: DataFrame, lookup_cells: DataFrame, how: str = "left"
) -> DataFrame:
    """Expand each pair by one side's ``scan_cells``, and set both values where the other side has the same member.

    On ``pairs``, ``_walks_first`` selects the side to scan. ``_n_steps``, on both ``pairs`` and ``scan_cells``, bounds
    the fan-out. Scan cells with their own ``_walks_first`` column apply to that side only. An inner join keeps only
    the common members.
    """

    def select_for_role(cells: DataFrame, role: str, *extra_columns: str) -> DataFrame:
        value = col("value") if "value" in cells.columns else lit(1)
        return cells.select(
            col("item").alias(role),
            "member",
            value.alias(f"{role}_value"),
            *extra_columns,
        )

    scans_first = col("_walks_first")
    is_common = col("_probed_value").isNotNull()
    role_columns = {
        "_walked": _choose_column(scans_first, "item_1", "item_2"),
        "_probed": _choose_column(scans_first, "item_2", "item_1"),
    }
    value_columns = {
        "value_1": when(
            is_common, _choose_column(scans_first, "_walked_value", "_probed_value")
        ),
        "value_2": when(
            is_common, _choose_column(scans_first, "_probed_value", "_walked_value")
        ),
    }
    side_key = ["_walks_first"] if "_walks_first" in scan_cells.columns else []
    scan_rows = select_for_role(scan_cells, "_walked", "_n_steps", *side_key)
    return (
        salted_join(
            pairs.withColumns(role_columns),
            scan_rows,
            ["_walked", *side_key],
            "_n_steps",
            "member",
            how,
        )
        .join(select_for_role(lookup_cells, "_probed"), ["_probed", "member"], how)
        .withColumns(value_columns)
    )


def _with_focus_flag(focus_items: DataFrame) -> DataFrame:
    return focus_items.select("item", lit(True).alias("in_focus"))


def _pair_dedup_condition(focus_items: DataFrame | None) -> Column:
    """Keep one ordering of each pair. The first side is always a focus item, so the reverse ordering may not exist."""
    in_order = col("item_1") <= col("item_2")
    return in_order if focus_items is None else in_order | col("in_focus_2").isNull()


def _choose_column(condition: Column, if_true: str, if_false: str) -> Column:
    return when(condition, col(if_true)).otherwise(col(if_false))


def _as_fraction(threshold: float) -> tuple[int, int]:
    """Convert the threshold to an integer ratio to avoid floating-point error, so that 3 of 10 meets 0.3."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(100_000).as_integer_ratio()
