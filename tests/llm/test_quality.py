"""Test quality rule statistics against reference SQL, and isolation forest accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from corater.llm import queries, queries_sql
from corater.llm.isolation_forest import IsolationForest, expected_path_length
from corater.llm.quality import (
    ForestSettings,
    evaluate_quality,
    compute_rule_statistics,
)
from corater.llm.tables import SCHEMAS, read_table
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    make_edge_case_texts,
    prose,
    run_sql,
    write_documents,
)
from tests.support import assert_rows_equal


def test_sample_statistics_match_sql(spark, small_dir):
    expected = run_sql(small_dir, queries_sql.RULE_STATISTICS)
    assert_rows_equal(
        queries.quality_verdicts(spark, small_dir).select(expected.column_names),
        expected,
    )


def test_edge_case_statistics_match_sql(spark, tmp_path):
    filler = [f"w{n}" for n in range(40)]
    boundary_texts = [
        " ".join(["a b c d e", *filler[:n], "a b c d e"]) for n in (39, 40)
    ]
    rows = list(
        enumerate(
            [
                *make_edge_case_texts(),
                *boundary_texts,
                "a b c d e",
                "a b c",
                "d e",
                "x " * 5,
                "x " * 6,
            ]
        )
    )
    expected = run_sql(write_documents(tmp_path, rows), queries_sql.RULE_STATISTICS)
    assert_rows_equal(
        compute_rule_statistics(make_documents_df(spark, rows)).select(
            expected.column_names
        ),
        expected,
    )


def test_drops_low_quality_and_keeps_clean_held_out_documents(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    verdicts_df = evaluate_quality(docs, labels.where("doc_id % 2 = 0")).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        verdicts_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_threshold_depends_on_labels_not_partitioning(spark):
    docs = make_documents_df(
        spark, [(n, prose(n).upper() if n < 10 else prose(n)) for n in range(200)]
    )

    def collect_dropped(df, bad_ids) -> list:
        labels = spark.createDataFrame(
            [(n, int(n not in bad_ids), 0) for n in range(0, 200, 2)], SCHEMAS["labels"]
        )
        return sorted(
            evaluate_quality(df, labels)
            .where("NOT kept")
            .select("doc_id", "anomaly_score")
            .collect()
        )

    dropped_rows = collect_dropped(docs, range(10))
    assert (
        set(range(10)) <= {row.doc_id for row in dropped_rows}
        and len(dropped_rows) <= 14
    )
    assert collect_dropped(docs.repartition(5), range(10)) == dropped_rows
    assert len(collect_dropped(docs, [50])) <= 4


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    labels = spark.createDataFrame(
        [(100, 1, 0), (100, 1, 0), (None, 0, 0), (9, None, None)], SCHEMAS["labels"]
    )
    verdicts_df = evaluate_quality(docs, labels)
    assert_rows_equal(verdicts_df.select("doc_id"), docs.select("doc_id"))
    assert_rows_equal(
        verdicts_df.where("NOT base_failed").select("doc_id"),
        [(6,), (9,), *[(100,)] * 4, (None,)],
    )
    assert verdicts_df.where(
        "kept AND base_failed OR doc_id = 100 AND NOT kept"
    ).isEmpty()
    assert_rows_equal(
        verdicts_df.select("threshold").distinct(),
        [(ForestSettings.default_threshold,)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "none that passes"])
def test_handles_empty_training_set(spark, rows):
    assert_rows_equal(
        evaluate_quality(make_documents_df(spark, rows)).select("kept"),
        [(False,)] * len(rows),
    )


def test_forest_scores_outliers_highest_and_identical_points_as_neutral():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(500, 3)), [[9, 9, 0], [0, -9, -9]]]
    )
    scores = IsolationForest.grow(points, 100, 256, 0).score(points)
    assert scores[-2:].min() > scores[:-2].max() and np.median(scores) < 0.5
    assert IsolationForest.grow(np.ones((9, 2)), 3, 256, 0).score(
        np.ones((1, 2))
    ) == pytest.approx(0.5)
    assert [expected_path_length(n) for n in (0, 1, 2, 3)] == pytest.approx(
        [0, 0, 1, 5 / 3]
    )


def test_scores_match_reference_tree_traversal():
    points, test_points = np.random.default_rng(3).random((2, 16, 3))
    points[8:12] = points[0]
    forest = IsolationForest.grow(
        points, n_trees=10, points_per_tree=len(points), seed=0
    )

    def path_length(tree: int, point: np.ndarray) -> float:
        node, depth, node_points = 1, 0, points
        while depth < 4 and len(np.unique(node_points, axis=0)) > 1:
            feature = forest.features[tree, node]
            threshold = forest.thresholds[tree, node]
            assert (
                node_points[:, feature].min()
                < threshold
                < node_points[:, feature].max()
            )
            goes_right = point[feature] >= threshold
            node, depth = 2 * node + goes_right, depth + 1
            node_points = node_points[
                (node_points[:, feature] >= threshold) == goes_right
            ]
        return depth + expected_path_length(len(node_points))

    mean_lengths = [
        np.mean([path_length(tree, point) for tree in range(10)])
        for point in [*points, *test_points]
    ]
    assert forest.score(np.r_[points, test_points]) == pytest.approx(
        2 ** -(np.array(mean_lengths) / expected_path_length(16))
    )


def test_calibrated_threshold_minimises_misclassification_cost(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    rows = (
        queries.quality_verdicts(spark, medium_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
        .collect()
    )

    def cost(threshold: float) -> float:
        return sum(
            3 if row.quality else 1
            for row in rows
            if row.quality == (row.anomaly_score >= threshold)
        )

    assert cost(rows[0].threshold) == min(cost(step / 1000) for step in range(1001))
    assert all(row.kept == (row.anomaly_score < row.threshold) for row in rows)
