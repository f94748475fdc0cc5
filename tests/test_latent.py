"""Tests for the latent factor model on synthetic preferences, and for cosine search against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from corater.functions.measures import rmse
from corater.operators import cosine_search
from corater.operators.cosine_search import find_nearest_by_cosine
from corater.operators.latent import AlsSettings, LatentModel
from corater.plans import models, neighbours_sql
from tests.support import (
    NO_COALESCE_CONF,
    assert_rows_equal,
    measure_job_metrics,
    read_rater_sets,
    make_ratings_df,
    collect_rows,
    run_sql,
    run_queries_concurrently,
    settings,
)

VECTOR_SCHEMA = "id string, vector array<double>"


def test_factors_recover_preferences_not_explained_by_biases(spark):
    rng = random.Random(5)
    rows = [
        (f"u{u}", f"b{b}", 5 if (u + b) % 2 else 1)
        for u in range(120)
        for b in range(40)
    ]
    rng.shuffle(rows)
    model = LatentModel.fit(make_ratings_df(spark, rows[400:]))

    assert (
        model.predict(make_ratings_df(spark, rows[:400]))
        .agg(rmse(col("prediction")))
        .first()[0]
        < 0.6
    )
    neighbours = collect_rows(
        find_nearest_by_cosine(model.businesses.select("business_id", "factors"))
    )
    assert len(neighbours) == 40 * 10
    assert all(
        int(business[1:]) % 2 == int(neighbour[1:]) % 2
        for business, _, neighbour, _ in neighbours
    )


def test_hot_business_factors_match_least_squares_regardless_of_partitioning(spark):
    rng = random.Random(6)
    als_params = AlsSettings(n_sweeps=2, n_bias_sweeps=1)
    rows = [
        (
            f"u{n % 200}",
            "hot" if n % 3 == 0 else f"b{rng.randrange(30)}",
            rng.randint(1, 5),
        )
        for n in range(900)
    ]
    model = LatentModel.fit(make_ratings_df(spark, rows), als_params)
    with settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(
            LatentModel.fit(
                make_ratings_df(spark, rows).repartition(7), als_params
            ).businesses,
            model.businesses,
        )

    users_by_id = {row.user_id: row for row in model.users.collect()}
    hot_business = model.businesses.where("business_id = 'hot'").first()
    hot_ratings = [
        (users_by_id[user], stars)
        for user, business, stars in rows
        if business == "hot"
    ]
    factors = np.array([user.user_factors for user, _ in hot_ratings])
    residuals = [
        stars - user.user_bias - hot_business.level for user, stars in hot_ratings
    ]
    ridge = als_params.regularization * len(hot_ratings) * np.eye(als_params.rank)
    assert hot_business.factors == pytest.approx(
        np.linalg.solve(factors.T @ factors + ridge, factors.T @ residuals)
    )


@pytest.mark.parametrize(
    ("n_rows", "n_tasks", "batch_rows"), [(1500, 4, 10_000), (300, 200, 7), (8, 4, 7)]
)
def test_cosine_search_matches_brute_force(spark, n_rows, n_tasks, batch_rows):
    points = np.random.default_rng(0).standard_normal((n_rows, 8))
    points[::3] = points[0] * np.arange(1, len(points[::3]) + 1)[:, None]
    points[1::6] = np.sign(points[1::6])
    rows = [(f"{n:04d}", point.tolist()) for n, point in enumerate(points)] + [
        ("no direction", [0.0] * 8)
    ]
    conf = {
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(spark, conf):
        actual = collect_rows(
            find_nearest_by_cosine(
                spark.createDataFrame(rows, VECTOR_SCHEMA), rows_per_cell=64
            )
        )

    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = points @ points.T - 3 * np.eye(n_rows)
    top_k = np.argsort(-np.rint(cosines * 1e9), axis=1, kind="stable")[
        :, : min(10, n_rows - 1)
    ]
    expected = [
        (f"{n:04d}", rank + 1, f"{m:04d}", float(cosines[n, m]))
        for (n, rank), m in np.ndenumerate(top_k)
    ]
    assert_rows_equal(actual, expected)


def test_cosine_search_probes_few_cells(spark, monkeypatch):
    original_search = cosine_search._best_in_cells
    probe_counts = []
    monkeypatch.setattr(
        cosine_search,
        "_best_in_cells",
        lambda *args: probe_counts.append(args[0].count()) or original_search(*args),
    )
    rows = [
        (str(n), point.tolist())
        for n, point in enumerate(np.random.default_rng(0).standard_normal((6400, 3)))
    ]
    assert (
        find_nearest_by_cosine(
            spark.createDataFrame(rows, VECTOR_SCHEMA), rows_per_cell=100
        ).count()
        == 64_000
    )
    assert sum(probe_counts) < 3 * len(rows)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_handles_edge_case_and_empty_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    queries = models.predict_latent_factors, models.latent_similar_businesses
    predictions, neighbours = (
        collect_rows(future.result())
        for future in run_queries_concurrently(spark, data_dir, queries).values()
    )

    assert_rows_equal(
        [row[:3] for row in predictions], run_sql(data_dir, "FROM rating_requests")
    )
    assert_rows_equal(
        [row for row in predictions if row[3] != "known"],
        run_sql(data_dir, neighbours_sql.COLD_START_PREDICTIONS),
    )
    assert np.isfinite([row[4] for row in predictions]).all()
    raters = read_rater_sets(data_dir)
    assert bool(raters) == any(
        raters[business].isdisjoint(raters[neighbour])
        for business, _, neighbour, _ in neighbours
    )


def test_cosine_search_avoids_shuffling_each_row_per_probed_cell(spark, tmp_path):
    points = np.random.default_rng(1).standard_normal((3000, 8))
    vectors_df = spark.createDataFrame(
        [(f"{n:04d}", point.tolist()) for n, point in enumerate(points)], VECTOR_SCHEMA
    )
    actual = []
    (metrics,) = measure_job_metrics(
        spark,
        tmp_path,
        lambda: actual.extend(
            collect_rows(find_nearest_by_cosine(vectors_df, 2, rows_per_cell=12))
        ),
    )
    top_k = np.argsort(
        3 * np.eye(len(points)) - np.corrcoef(np.c_[points, -points]), axis=1
    )[:, :2]
    expected = [
        (f"{n:04d}", rank + 1, f"{m:04d}") for (n, rank), m in np.ndenumerate(top_k)
    ]
    assert_rows_equal([row[:3] for row in actual], expected)
    assert 0 < metrics.n_rows < 80 * len(points)
