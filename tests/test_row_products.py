"""Tests that row-wise pair sums match a Python reference and avoid shuffling one row per pair."""

import random
from collections import Counter
from itertools import combinations_with_replacement

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from corater.operators import overlaps, row_products
from corater.sources.workspace import materialize
from tests.support import assert_rows_equal, measure_job_metrics, collect_rows, settings

CELL_SCHEMA = "item long, size long, member long, degree long, value double"
PAIR_SCHEMA = "item_1 long, item_2 long, size_1 long, size_2 long"


@pytest.mark.parametrize("most_gathered", [0, 60, 10_000])
def test_sums_match_brute_force_regardless_of_pair_owner(
    spark, monkeypatch, most_gathered
):
    monkeypatch.setattr(row_products, "MOST_GATHERED_TERMS", most_gathered)
    monkeypatch.setattr(overlaps, "BUSY_DEGREE", 9)
    rng = random.Random(8)
    sizes = [30, *(rng.randint(1, 12) for _ in range(39))]
    sets = [
        {member: float(rng.randint(-2, 5)) for member in rng.sample(range(30), size)}
        for size in sizes
    ]
    degrees = [sum(member in values for values in sets) for member in range(30)]
    assert min(degrees) < overlaps.BUSY_DEGREE <= max(degrees)
    cell_rows = [
        (item, sizes[item], m, degrees[m], value)
        for item in range(40)
        for m, value in sets[item].items()
    ]
    requested_pairs = [
        (a, b)
        for a, b in combinations_with_replacement(range(40), 2)
        if a % 3 == 0 or b % 3 == 0
    ]
    pair_rows = [
        (a, b, sizes[a], sizes[b])
        for a, b in (rng.sample(pair, 2) for pair in requested_pairs)
    ]

    sums_df = overlaps.measure_in_bulk(
        materialize(spark.createDataFrame(pair_rows, PAIR_SCHEMA)),
        spark.range(0, 40, 3).toDF("item"),
        materialize(spark.createDataFrame(cell_rows, CELL_SCHEMA)),
        lopsided=expr("10 * value_1 + value_2"),
    )

    expected_terms = {
        (a, b): [10 * sets[a][m] + sets[b][m] for m in sets[a] if m in sets[b]]
        for a, b in requested_pairs
    }
    assert_rows_equal(
        sums_df,
        [
            (*pair, len(values), sum(values))
            for pair, values in expected_terms.items()
            if values
        ],
    )


def test_shuffle_size_scales_with_cells_not_pairs(spark, tmp_path):
    n_cells, degree = 10_000, 100
    cells_df = spark.range(n_cells).selectExpr(
        f"id div {degree} member", "id item", f"{degree} degree", "1D value"
    )
    loads_df = row_products.compute_set_loads(cells_df, cells_df.select("item"))
    member_lists_df = row_products.build_member_lists(
        row_products.with_entries(cells_df, loads_df)
    )
    pair_counts = []

    (metrics,) = measure_job_metrics(
        spark,
        tmp_path,
        lambda: pair_counts.append(
            row_products.aggregate_pair_lists(member_lists_df, loads_df).count()
        ),
    )

    assert pair_counts == [n_cells * (degree + 1) // 2]
    assert 0 < metrics.n_rows < 3 * n_cells


def test_small_set_overlapping_all_others_is_spread_across_tasks(spark, monkeypatch):
    n_sets = 5000
    monkeypatch.setattr(row_products, "MOST_GATHERED_TERMS", n_sets - 1)
    cells_df = materialize(
        spark.range(n_sets).selectExpr(
            "id item", "1L size", "0L member", f"{n_sets}L degree"
        )
    )
    pairs_df = materialize(
        spark.range(n_sets).selectExpr(
            "0L item_1", "id item_2", "1L size_1", "1L size_2"
        )
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sums_df = overlaps.measure_in_bulk(
            pairs_df, spark.range(1).toDF("item"), cells_df
        )
        rows_per_partition = Counter(collect_rows(sums_df.select(spark_partition_id())))

    assert (
        rows_per_partition.total() == n_sets
        and max(rows_per_partition.values()) < n_sets / 4
    )
