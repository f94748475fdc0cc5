"""Tests that high fan-out steps avoid shuffling their intermediate rows and still match the reference SQL."""

import random
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col, count

from corater.operators import banding_choice, neighbourhoods, overlaps, pearson
from corater.operators.biases import Biases
from corater.operators.item_cf import ItemCF
from corater.operators.latent import AlsSettings, LatentModel
from corater.operators.matrix import RatingMatrix
from corater.operators.ratings import PAIR_KEY, exclude_rated_pairs
from corater.operators.set_family import SetFamily
from corater.plans import neighbours_sql
from corater.sources.dataset import read_table
from corater.sources.workspace import materialize
from tests.odd_tables import write_tables
from tests.support import (
    NO_COALESCE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    measure_job_metrics,
    make_ratings_df,
    settings,
)

N_USERS, N_BUSINESSES, HISTORY = 1200, 1000, 20
N_RATINGS = N_USERS * HISTORY
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "2k"}


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory) -> str:
    """Write a synthetic, skewed dataset in which one user rates ten times as many businesses as the others."""
    rng = random.Random(11)
    history_sizes = [10 * HISTORY, *[HISTORY] * (N_USERS - 10)]
    pairs = [
        (f"u{u}", f"b{b}")
        for u, n in enumerate(history_sizes)
        for b in rng.sample(range(N_BUSINESSES), n)
    ]
    rng.shuffle(pairs)
    tables = {
        "ratings": [
            (n, *pair, float(rng.randint(1, 5))) for n, pair in enumerate(pairs)
        ],
        "rating_requests": [
            (n, rng.choice(pairs)[0], rng.choice(pairs)[1])
            for n in range(N_RATINGS // 8)
        ],
    }
    timestamp = datetime(2024, 3, 1, tzinfo=timezone.utc)
    tables["rating_feed"] = [
        (*row, float(rng.randint(1, 5)), timestamp, timestamp)
        for row in tables["rating_requests"]
    ]
    return write_tables(tmp_path_factory.mktemp("town"), tables)


@pytest.fixture(scope="module")
def matrix(spark, town_dir) -> RatingMatrix:
    return RatingMatrix.build(read_table(spark, town_dir, "ratings"))


def collect_with_metrics(spark, log_dir, query):
    results = []
    (metrics,) = measure_job_metrics(
        spark, log_dir, lambda: results.append(query().toArrow())
    )
    return results[0], metrics


def test_recommend_does_not_shuffle_neighbour_contributions(
    spark, town_dir, matrix, tmp_path
):
    _, search_metrics = collect_with_metrics(
        spark, tmp_path, lambda: pearson.find_top_partners(matrix, 15)
    )
    rows, metrics = collect_with_metrics(
        spark, tmp_path, lambda: pearson.recommend(matrix)
    )
    assert_matches_sql(rows, town_dir, neighbours_sql.RECOMMENDATIONS)
    assert 0 < metrics.n_rows - search_metrics.n_rows < 2 * N_RATINGS


def test_recommendations_are_unchanged_when_history_exceeds_size_limit(
    town_dir, matrix, monkeypatch
):
    monkeypatch.setattr(pearson, "LONGEST_VOTING_HISTORY", HISTORY)
    assert_matches_sql(
        pearson.recommend(matrix), town_dir, neighbours_sql.RECOMMENDATIONS
    )


def test_correlations_do_not_shuffle_pair_aggregates(spark, town_dir, matrix, tmp_path):
    rows, metrics = collect_with_metrics(
        spark, tmp_path, lambda: pearson.compute_correlations(matrix, 2)
    )
    assert 0 < metrics.n_rows < len(rows) / 4
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "101"}):
        assert_matches_sql(
            pearson.build_weight_table(matrix), town_dir, neighbours_sql.PEARSON_WEIGHTS
        )


def test_high_degree_user_in_sparse_table_does_not_trigger_pair_lookups(
    spark, matrix, tmp_path, monkeypatch
):
    expected = overlaps.find_overlapping_pairs(matrix.rater_cells(), 2).toArrow()
    monkeypatch.setattr(overlaps, "BUSY_DEGREE_IN_LANES", 5 * HISTORY)
    rows, metrics = collect_with_metrics(
        spark,
        tmp_path,
        lambda: overlaps.find_overlapping_pairs(matrix.rater_cells(), 2),
    )
    assert_rows_equal(rows, expected)
    assert 0 < metrics.n_rows < len(rows) / 4


def test_indexes_users_without_shuffle_join_when_rows_span_partitions(
    spark, town_dir, tmp_path
):
    ratings_df = read_table(spark, town_dir, "ratings")
    matrices = []
    # The threshold is high enough to broadcast the users at partition boundaries, but not all users.
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ):
        (metrics,) = measure_job_metrics(
            spark, tmp_path, lambda: matrices.append(RatingMatrix.build(ratings_df))
        )
    assert 0 < metrics.n_rows < 5 * N_RATINGS
    users_df = matrices[0].users
    cells_df = matrices[0].cells
    assert_rows_equal(
        users_df.drop("user"),
        ratings_df.groupBy("user_id").agg(count("*"), avg("stars")),
    )
    assert_rows_equal(
        cells_df.groupBy("user", "degree").count(),
        users_df.select("user", "degree", col("degree").alias("n")),
    )


def test_high_degree_user_in_sparse_table_does_not_trigger_second_search(
    spark, town_dir, matrix, tmp_path, monkeypatch
):
    explain = partial(
        ItemCF(matrix).explain, read_table(spark, town_dir, "rating_requests")
    )
    _, baseline_metrics = collect_with_metrics(spark, tmp_path, explain)
    monkeypatch.setattr(overlaps, "BUSY_DEGREE_IN_LANES", 5 * HISTORY)
    monkeypatch.setattr(neighbourhoods, "COSTLY_USER_ROWS", 500)
    monkeypatch.setattr(neighbourhoods, "COSTLY_TOTAL_ROWS", 500)
    rows, metrics = collect_with_metrics(spark, tmp_path, explain)
    assert_matches_sql(rows, town_dir, neighbours_sql.TOP_NEIGHBOURS)
    assert metrics.n_rows < 1.1 * baseline_metrics.n_rows


def test_als_iteration_does_not_shuffle_one_row_per_rating(spark, town_dir, tmp_path):
    ratings_df = read_table(spark, town_dir, "ratings")
    fit_steps = (
        partial(LatentModel.fit, ratings_df, AlsSettings(n_sweeps=n, n_bias_sweeps=1))
        for n in (1, 2)
    )
    with settings(spark, NO_COALESCE_CONF | LOW_BROADCAST_THRESHOLD_CONF):
        one_iter_metrics, two_iter_metrics = measure_job_metrics(
            spark, tmp_path, *fit_steps
        )
    assert 0 < two_iter_metrics.n_rows - one_iter_metrics.n_rows < N_RATINGS / 4


def test_bias_iteration_shuffles_about_one_row_per_id(spark, matrix, tmp_path):
    with settings(spark, NO_COALESCE_CONF | LOW_BROADCAST_THRESHOLD_CONF):
        (one_iter_metrics,), (two_iter_metrics,) = (
            measure_job_metrics(spark, tmp_path, partial(Biases.fit, matrix, n))
            for n in (1, 2)
        )
    assert (
        0
        < two_iter_metrics.n_rows - one_iter_metrics.n_rows
        < 2 * (N_USERS + N_BUSINESSES)
    )


def test_pair_weights_shuffle_only_requested_pairs(spark, town_dir, matrix, tmp_path):
    requests_df = read_table(spark, town_dir, "rating_requests")
    rows, metrics = collect_with_metrics(
        spark, tmp_path, lambda: ItemCF(matrix).pair_weights(requests_df)
    )
    assert_matches_sql(rows, town_dir, neighbours_sql.REQUEST_PAIR_WEIGHTS)
    assert 0 < metrics.n_rows < len(rows)


def test_minhash_of_small_sets_does_not_shuffle_partial_signatures(
    spark, town_dir, tmp_path, monkeypatch
):
    family = SetFamily.of_businesses(read_table(spark, town_dir, "ratings"))
    compute_masks = partial(
        banding_choice._with_minhash_masks,
        materialize(family.cells_with_degrees.repartition(16)),
        50,
        7,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        rows, metrics = collect_with_metrics(spark, tmp_path, compute_masks)
    assert 0 < metrics.shuffled_bytes < 80 * N_RATINGS
    monkeypatch.setattr(banding_choice, "LARGEST_GATHERED_SET", HISTORY)
    assert_rows_equal(compute_masks(), rows)


def test_cells_store_business_mean_as_exact_fraction(spark):
    ratings_df = make_ratings_df(
        spark, [("u", "a", 1), ("u", "a", 2.5), ("v", "a", 5), ("v", "b", 0.1)]
    )
    cells_df = RatingMatrix.build(ratings_df).cells
    mean_terms_df = cells_df.selectExpr(
        "all_stars", "n_repeats", "all_stars / (size + n_repeats) = mean"
    )
    assert_rows_equal(mean_terms_df, [(8.5, 1, True), (8.5, 1, True), (0.1, 0, True)])


def test_explain_decodes_three_id_columns_in_two_shuffles(
    spark, town_dir, matrix, tmp_path
):
    predictor = ItemCF(matrix)
    requests_df = read_table(spark, town_dir, "rating_requests")
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        _, candidate_metrics = collect_with_metrics(
            spark, tmp_path, lambda: predictor.candidates(matrix.locate(requests_df))
        )
        rows, explain_metrics = collect_with_metrics(
            spark, tmp_path, lambda: predictor.explain(requests_df)
        )
    assert 0 < explain_metrics.n_rows - candidate_metrics.n_rows < 2.5 * len(rows)


def test_exclude_rated_pairs_shuffles_less_than_plain_anti_join(spark, tmp_path):
    id_exprs = "md5(string(id)) AS user_id", "md5(string(-id)) AS business_id"
    ratings_df, held_out_df = (
        materialize(spark.range(*bounds).selectExpr(*id_exprs))
        for bounds in ((0, 20_000), (19_990, 20_500))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        expected, anti_join_metrics = collect_with_metrics(
            spark, tmp_path, lambda: held_out_df.join(ratings_df, PAIR_KEY, "left_anti")
        )
        rows, metrics = collect_with_metrics(
            spark, tmp_path, lambda: exclude_rated_pairs(held_out_df, ratings_df)
        )
    assert_rows_equal(rows, expected)
    assert 0 < metrics.shuffled_bytes < anti_join_metrics.shuffled_bytes / 2
