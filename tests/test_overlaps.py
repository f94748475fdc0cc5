"""Tests for set overlap search, checked against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from corater.operators import overlaps, wide_bitmaps
from corater.operators.set_family import SetFamily
from corater.sources.workspace import materialize
from tests.support import assert_rows_equal

valued_sets_strategy = st.lists(
    st.dictionaries(st.integers(0, 11), st.integers(-3, 3), min_size=1, max_size=10),
    min_size=12,
    max_size=30,
)
few_examples_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def make_cells_df(spark, sets):
    degrees = Counter(member for members in sets for member in members)
    rows = [
        (n, len(values), member, degrees[member], values[member])
        for n, values in enumerate(sets)
        for member in values
    ]
    return materialize(
        spark.createDataFrame(
            rows, "item long, size long, member long, degree long, value long"
        )
    )


def make_set_family(spark, sets):
    rows = [
        (f"s{n:04d}", f"m{member}")
        for n, members in enumerate(sets)
        for member in members
    ]
    return SetFamily.build(spark.createDataFrame(rows, "id string, member string"))


def test_members_shared_by_all_sets_generate_no_candidate_pairs(spark, monkeypatch):
    sets = [{-1: 1, -2: 1, n // 2: 1} for n in range(3000)]
    join_results = []
    original_join = overlaps.tiled_join
    monkeypatch.setattr(
        overlaps,
        "tiled_join",
        lambda *args: join_results.append(original_join(*args)) or join_results[-1],
    )

    pairs_df = overlaps.find_overlapping_pairs(make_cells_df(spark, sets), 3).where(
        "item_1 < item_2"
    )

    assert_rows_equal(
        pairs_df.select("item_1", "item_2", "n_common"),
        [(n, n + 1, 3) for n in range(0, 3000, 2)],
    )
    assert join_results[0].count() == 2 * len(sets)


@pytest.mark.parametrize("words_per_page", [1024, 100])
def test_wide_bitmaps_prune_large_set_pairs_without_false_negatives(
    spark, monkeypatch, words_per_page
):
    monkeypatch.setattr(wide_bitmaps, "WORDS_PER_PAGE", words_per_page)
    # Each set overlaps the next few. Sets of size 5,100 that are two positions apart have a similarity of exactly 0.5.
    sets = [range(850 * n, 850 * n + (5100 if n % 5 else 4000)) for n in range(40)]
    ranges_df = spark.createDataFrame(
        [(n, len(members), members.start) for n, members in enumerate(sets)],
        ["item", "size", "start"],
    )
    cells_df = materialize(
        ranges_df.selectExpr(
            "item", "size", "explode(sequence(start, start + size - 1)) AS member"
        )
    )
    overlap_counts = {
        (a, b): len(set(sets[a]).intersection(sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    }
    pair_rows = {(a, b): (a, b, len(sets[a]), len(sets[b])) for a, b in overlap_counts}
    pairs_df = spark.createDataFrame(
        pair_rows.values(), "item_1 long, item_2 long, size_1 long, size_2 long"
    )

    expected = [
        (*pair_rows[pair], n)
        for pair, n in overlap_counts.items()
        if 3 * n >= sum(pair_rows[pair][2:])
    ]
    assert_rows_equal(
        overlaps.measure_pairs_meeting_threshold(pairs_df, cells_df, 0.5), expected
    )
    assert (
        overlaps.prefilter_pairs(pairs_df, cells_df, 0.5, col("size_1")).count()
        < 1.5 * len(expected)
        < len(overlap_counts) / 5
    )


@pytest.mark.parametrize("threshold", [0, -0.5, 1.01])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        overlaps.required_overlap(threshold)
