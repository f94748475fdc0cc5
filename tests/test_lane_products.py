"""Tests that partition-local pair aggregation matches plain Python and shuffles only pairs that pass the filter."""

import random
from itertools import combinations_with_replacement

import pytest
from pyspark.sql.functions import col

from corater.operators import lane_products, lanes, overlaps
from corater.sources.workspace import materialize
from tests.support import assert_rows_equal, measure_job_metrics
from tests.test_overlaps import make_cells_df


@pytest.mark.parametrize(
    ("busy_degree", "largest_owner"), [(1000, 1000), (1000, 9), (14, 6)]
)
def test_sums_are_exact_with_high_degree_members_and_large_sets(
    spark, monkeypatch, busy_degree, largest_owner
):
    monkeypatch.setattr(overlaps, "BUSY_DEGREE_IN_LANES", busy_degree)
    monkeypatch.setattr(lane_products, "LARGEST_OWNER", largest_owner)
    monkeypatch.setattr(lanes, "MOST_TERMS_PER_LANE", 500)
    rng = random.Random(5)
    sets = [
        {m: rng.randint(-3, 3) for m in rng.sample(range(30), rng.randint(1, 14))}
        for _ in range(50)
    ]

    pairs_df = overlaps.find_overlapping_pairs(
        make_cells_df(spark, sets), 2, sum_1=col("value_1"), sum_2=col("value_2")
    )

    expected = [
        (
            a,
            b,
            len(common),
            *(sum(sets[item][member] for member in common) for item in (a, b)),
        )
        for a, b in combinations_with_replacement(range(len(sets)), 2)
        if len(common := sets[a].keys() & sets[b].keys()) >= 2
    ]
    assert_rows_equal(
        overlaps.both_ways(pairs_df).where("item_1 <= item_2").drop("size_1", "size_2"),
        expected,
    )


def test_pairs_with_one_common_member_are_not_shuffled(spark, tmp_path):
    grid_size = 100
    # Each set is a grid cell whose members are its row and column, so about a million pairs share exactly one member.
    member_expr = f"explode(array(id div {grid_size}, -1 - id % {grid_size})) member"
    cells_df = materialize(
        spark.range(grid_size**2).selectExpr(
            "id item", "2L size", member_expr, f"{grid_size}L degree"
        )
    )
    pair_counts = []

    (metrics,) = measure_job_metrics(
        spark,
        tmp_path,
        lambda: pair_counts.append(
            overlaps.find_overlapping_pairs(cells_df, 2).count()
        ),
    )

    assert pair_counts == [grid_size**2]
    assert 0 < metrics.n_rows < 6 * grid_size**2


def test_builds_lists_without_shuffling_one_row_per_member(spark, tmp_path):
    n_members, n_sets, degree = 5000, 300, 12
    columns = (
        f"id div {degree} member",
        f"id * 7 % {n_sets} item",
        "200L size",
        f"{degree}L degree",
    )
    cells_df = materialize(spark.range(n_members * degree).selectExpr(*columns))

    (metrics,) = measure_job_metrics(
        spark, tmp_path, lambda: overlaps.find_overlapping_pairs(cells_df, 2).count()
    )

    assert 0 < metrics.n_rows < n_members


def test_larger_workload_adds_passes_before_adding_partitions(spark):
    n_partitions = 2 * spark.sparkContext.defaultParallelism
    for n_passes in (1, 3, lanes.MAX_PASSES):
        assert lanes.count_with_turns(
            spark, n_partitions * n_passes * lanes.MOST_TERMS_PER_LANE
        ) == (n_partitions, n_passes)
    n_terms = 3 * n_partitions * lanes.MAX_PASSES * lanes.MOST_TERMS_PER_LANE
    assert lanes.count_with_turns(spark, n_terms) == (
        3 * n_partitions,
        lanes.MAX_PASSES,
    )


def test_multiple_passes_emit_each_pair_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(lanes, "count_with_turns", lambda spark, n_terms: (3, 5))
    rng = random.Random(6)
    sets = [
        {m: rng.randint(-3, 3) for m in rng.sample(range(30), rng.randint(1, 14))}
        for _ in range(40)
    ]

    pairs_df = overlaps.find_overlapping_pairs(
        make_cells_df(spark, sets), 2, product=col("value_1") * col("value_2")
    )

    expected = [
        (a, b, len(common), sum(sets[a][member] * sets[b][member] for member in common))
        for a, b in combinations_with_replacement(range(len(sets)), 2)
        if len(common := sets[a].keys() & sets[b].keys()) >= 2
    ]
    assert_rows_equal(
        overlaps.with_unordered_key(pairs_df).select(
            "low", "high", "n_common", "product"
        ),
        expected,
    )
