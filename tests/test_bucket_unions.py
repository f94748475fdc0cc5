"""Tests for counting pairs that collide in an LSH bucket, checked against a brute-force count."""

import numpy as np
import pytest
from corater.operators.bucket_unions import count_colliding_pairs
from tests.support import assert_rows_equal

ENTRY_SCHEMA = "banding int, buckets array<bigint>, copies bigint"


def make_entries_and_pair_count(banding: int, n_bands: int) -> tuple[list[tuple], int]:
    rng = np.random.default_rng(n_bands)
    buckets = rng.integers(1, 4, (300, n_bands)) * (
        rng.random((300, n_bands)) < rng.random((300, 1)) ** 3
    )
    copies = rng.choice([1, 1, 1, 2, 7, 10**6], 300)
    collisions = ((buckets[:, None] == buckets) & (buckets != 0)).any(axis=2)
    n_pairs = (copies @ collisions @ copies - copies @ collisions.diagonal()) // 2
    return [
        (banding, *entry)
        for entry in zip(buckets.tolist(), copies.tolist(), strict=True)
    ], int(n_pairs)


def test_counts_pairs_for_ten_bands_without_map_in_arrow(spark, capsys):
    entries, n_pairs = make_entries_and_pair_count(0, 10)
    counts_df = count_colliding_pairs(
        spark.createDataFrame([*entries, (1, [0, 0], 5)], ENTRY_SCHEMA)
    )
    assert_rows_equal(counts_df, [(0, n_pairs)])
    counts_df.explain()
    assert "MapInArrow" not in capsys.readouterr().out
