"""Test source mixing targets against exact fractions, and the knapsack solver against brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corater.llm import queries
from corater.llm.mixing import mix_sources
from corater.llm.subset_sums import fit_counts
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    split_words,
    write_documents,
)
from tests.support import NO_COALESCE_CONF, assert_rows_equal, collect_rows, settings


def expected_rows(docs) -> list[tuple]:
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sizes.total()
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        targets |= capped or shares
        remaining_budget, weights = remaining_budget - sum(capped.values()), {
            s: weight for s, weight in weights.items() if s not in targets
        }
    return [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in docs
    ]


def test_sample_corpus_meets_every_target(spark, medium_dir):
    mix_rows = queries.source_mix(spark, medium_dir).collect()
    docs = [
        (row["doc_id"], row["text"], row["source"]) for row in read_rows(medium_dir)
    ]
    assert_rows_equal([row[:4] for row in mix_rows], expected_rows(docs))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix_rows)
    for source, target in {(row.source, row.target) for row in mix_rows}:
        assert sum(
            row.taken for row in mix_rows if row.source == source
        ) == pytest.approx(target, rel=1e-3)


def test_edge_case_rows_and_sources(spark):
    sources = ["", "Z", "\uffff", "😀"]
    rows = [
        *make_edge_case_rows(),
        (300, None, "en", "silent"),
        *((n, "w " * 90_000, "en", s) for n, s in enumerate(sources)),
    ]
    mix_df = mix_sources(make_documents_df(spark, rows))
    assert_rows_equal(
        mix_df.drop("source", "copies"),
        expected_rows([(row[0], row[1], row[3]) for row in rows]),
    )
    assert mix_df.where("copies NOT BETWEEN 0 AND 2").isEmpty()


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rows = [
        (n, "w " * (10 if n % 3 else n % 17), "en", ["a", None, "a", "unlisted"][n % 4])
        for n in range(900)
    ]
    docs_df = make_documents_df(spark, rows)
    options = {"weights": {"a": 3, None: 1}, "budget_share": 0.4}
    mix_df = mix_sources(docs_df, **options)
    with settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(mix_sources(docs_df.repartition(7), **options), mix_df)
    assert set(collect_rows(mix_sources(docs_df, seed=1, **options))) != set(
        collect_rows(mix_df)
    )
    total_words = sum(len(split_words(row[1])) for row in rows)
    sampled_words_df = (
        mix_df.selectExpr("source", "size * copies AS taken").groupBy("source").sum()
    )
    assert_rows_equal(
        sampled_words_df,
        [
            ("a", round(0.3 * total_words)),
            (None, round(0.1 * total_words)),
            ("unlisted", 0),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input(spark, rows):
    assert_rows_equal(
        mix_sources(make_documents_df(spark, rows)).select("target", "copies"),
        [(0.0, 0)] * len(rows),
    )


def assert_closest_to_budget(items, budget: int) -> None:
    sizes, counts = np.array(items).T
    reachable_sums = {0}
    for size, count in items:
        reachable_sums = {
            total + n * size for total, n in product(reachable_sums, range(count + 1))
        }
    selected_counts = fit_counts(sizes, counts, budget)
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert sizes @ selected_counts == min(
        sorted(reachable_sums), key=lambda total: abs(total - budget)
    )


@given(
    st.lists(st.tuples(st.integers(0, 25), st.integers(0, 4)), min_size=1, max_size=4),
    st.integers(0, 150),
)
def test_knapsack_finds_closest_sum(items, budget):
    assert_closest_to_budget(items, budget)


@pytest.mark.parametrize(
    ("longest", "most_of_a_size"), [(30_000, 5), (400, 40), (12, 300)]
)
def test_knapsack_finds_closest_sum_for_long_or_many_documents(longest, most_of_a_size):
    rng = random.Random(longest)
    for _ in range(150):
        items = [
            (rng.randint(longest // 3, longest), rng.randint(1, most_of_a_size))
            for _ in range(3)
        ]
        assert_closest_to_budget(
            items, rng.randint(0, sum(size * count for size, count in items))
        )


def test_knapsack_finds_solution_requiring_thousands_of_swaps():
    sizes = np.array([5000, 5001])
    budget = 5000 * 10**6 + 17
    assert sizes @ fit_counts(sizes, np.array([10**6, 10**6]), budget) == budget


def test_source_with_few_long_documents_meets_budget_exactly(spark, tmp_path):
    assert fit_counts(
        np.array([13_000, 5000, 10_000]), np.ones(3, int), 23_000
    ).tolist() == [1, 0, 1]
    rows = [(size, "w " * size) for size in (2000, 3000, 19_000, 20_000)]
    assert (
        sum(
            row.taken
            for row in queries.source_mix(
                spark, write_documents(tmp_path, rows)
            ).collect()
        )
        == 66_000
    )


def test_large_source_meets_budget_exactly_without_length_bias():
    sizes = np.array(random.Random(0).sample(range(20_000), 5000))
    counts = 10**10 // (sizes + 50) ** 2 + 1
    budget = int(sizes @ counts) * 3 // 10
    selected_counts = fit_counts(sizes, counts, budget)
    assert sizes @ selected_counts == budget and (selected_counts <= counts).all()
    for size_mask in (sizes < 500) & (sizes > 0), sizes > 15_000:
        assert selected_counts[size_mask].sum() / counts[
            size_mask
        ].sum() == pytest.approx(0.3, abs=0.01)
