"""Tests for connected components and k-cores on graphs that require multiple iterations."""

import random
from collections import Counter
from itertools import chain, combinations, pairwise

from corater.operators import graphs
from corater.operators.graphs import connected_components, k_core
from tests.support import (
    NO_COALESCE_CONF,
    assert_rows_equal,
    measure_job_metrics,
    collect_rows,
    settings,
)


def make_edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "a bigint, b bigint")


def test_connected_components_of_path_and_star_across_partitions(spark):
    path_nodes = random.Random(3).sample(range(2**60, 2**60 + 500), 500)
    star_nodes = list(range(-300, 0))
    edges = [
        *pairwise(path_nodes),
        *((star_nodes[0], node) for node in star_nodes),
        (1, 2),
        (2, 1),
        (7, 7),
    ]

    with settings(spark, NO_COALESCE_CONF):
        labels = collect_rows(connected_components(make_edges_df(spark, edges)))

    components = {
        root: sorted(node for node, label in labels if label == root)
        for root in dict(labels).values()
    }
    assert sorted(components.values()) == [star_nodes, [1, 2], sorted(path_nodes)]
    assert all(root in members for root, members in components.items())


def test_k_core_iteratively_removes_low_degree_nodes(spark):
    clique = list(combinations(range(4), 2))
    tail = list(pairwise(range(3, 12)))
    assert_rows_equal(
        k_core(make_edges_df(spark, [*clique, *tail, (20, 21)]), 2),
        [(node, 3) for node in range(4)],
    )


def test_k_core_peels_thousand_node_path_in_under_fifty_jobs(spark, tmp_path):
    edges_df = make_edges_df(
        spark, [*combinations(range(4), 2), *pairwise(range(3, 1004))]
    )
    (metrics,) = measure_job_metrics(
        spark,
        tmp_path,
        lambda: assert_rows_equal(
            k_core(edges_df, 2), [(node, 3) for node in range(4)]
        ),
    )
    assert 0 < metrics.n_jobs < 50


def test_k_core_across_partitions_matches_sequential_peeling(spark):
    edges = core_edges = random.Random(4).sample(list(combinations(range(150), 2)), 420)
    while low_degree_nodes := {
        node for node, degree in Counter(chain(*core_edges)).items() if degree < 4
    }:
        core_edges = [edge for edge in core_edges if low_degree_nodes.isdisjoint(edge)]
    with settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(
            k_core(make_edges_df(spark, edges), 4),
            list(Counter(chain(*core_edges)).items()),
        )
    assert 0 < len(core_edges) < len(edges)


def test_k_core_can_be_empty(spark):
    assert k_core(make_edges_df(spark, list(combinations(range(4), 2))), 4).isEmpty()


def test_large_partition_is_processed_in_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(graphs, "BYTES_AT_ONCE", 1000)
    original_peel = graphs.peel

    def peel_with_size_check(degrees, tails, heads, k):
        assert len(tails) <= 50
        return original_peel(degrees, tails, heads, k)

    monkeypatch.setattr(graphs, "peel", peel_with_size_check)
    edges_df = make_edges_df(
        spark, [*combinations(range(20), 2), *((n % 20, n) for n in range(20, 300))]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert_rows_equal(k_core(edges_df, 2), [(node, 19) for node in range(20)])
        assert_rows_equal(
            connected_components(edges_df).groupBy("component").count().select("count"),
            [(300,)],
        )
