"""Full-size tests for the trained predictors, covering held-out accuracy and consistency between reports."""

import math
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest

from corater.operators.attribution import CONTRIBUTION_COLUMNS
from corater.operators.profiles import FEATURES
from corater.plans import models, neighbours_sql, streams, streams_sql
from corater.plans.common_sql import HELD_OUT_CTE
from corater.sources.dataset import SCHEMAS
from tests.support import (
    assert_rows_equal,
    collect_rows,
    run_sql,
    run_queries_concurrently,
)

QUERIES = (
    models.tune_rating_model,
    models.compare_predictors,
    models.tune_hybrid_weight,
    models.learn_blend_weights,
    models.predict_adaptive_hybrid,
    models.train_rating_model,
    models.explain_model_predictions,
    streams.stream_score_model,
    models.predict_latent_factors,
)


def write_validation_split(data_dir: str, output_dir: Path, split_index: int) -> str:
    for name in SCHEMAS.keys() - {"validation_ratings"}:
        (output_dir / f"{name}.parquet").symlink_to(Path(data_dir, f"{name}.parquet"))
    rows = run_sql(
        data_dir,
        f"FROM validation_ratings WHERE hash(user_id, business_id) % 2 = {split_index}",
    )
    pq.write_table(rows, output_dir / "validation_ratings.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def tuning_dir(medium_dir, tmp_path_factory):
    """Return the input directory for the queries: the sample tables with half of the validation pairs."""
    return write_validation_split(medium_dir, tmp_path_factory.mktemp("tuning"), 0)


@pytest.fixture(scope="module")
def unseen_dir(medium_dir, tmp_path_factory):
    return write_validation_split(medium_dir, tmp_path_factory.mktemp("unseen"), 1)


@pytest.fixture(scope="module")
def result_of(spark, tuning_dir):
    futures = run_queries_concurrently(spark, tuning_dir, QUERIES)
    return lambda query: futures[query].result().to_pylist()


@pytest.fixture(scope="module")
def baselines(tuning_dir):
    return {
        row[0]: row[3]
        for row in collect_rows(run_sql(tuning_dir, neighbours_sql.BASELINE_ERRORS))
    }


@pytest.fixture(scope="module")
def overall(result_of):
    return next(
        row for row in result_of(models.compare_predictors) if row["segment"] == "all"
    )


def held_out_rmse(data_dir, predictions) -> float:
    assert_rows_equal(
        [tuple(row.values())[:3] for row in predictions],
        run_sql(data_dir, "FROM rating_requests"),
    )
    predicted = {
        (row["user_id"], row["business_id"]): row["prediction"] for row in predictions
    }
    ground_truth = collect_rows(run_sql(data_dir, f"WITH {HELD_OUT_CTE} FROM held_out"))
    return math.sqrt(
        mean(
            (predicted[row[:2]] - row[2]) ** 2
            for row in ground_truth
            if row[:2] in predicted
        )
    )


def test_training_report(result_of):
    report = result_of(models.train_rating_model)
    assert sorted(row["feature"] for row in report) == sorted(FEATURES)
    assert sum(row["importance"] for row in report) == pytest.approx(1)
    assert all(
        row["importance"] >= 0 and row["train_rmse"] <= 0.85 * row["mean_rmse"]
        for row in report
    )


def test_tuning_selects_lowest_validation_rmse_and_more_trees_reduce_train_rmse(
    result_of, baselines
):
    grid = {
        (row["max_depth"], row["n_trees"]): row
        for row in result_of(models.tune_rating_model)
    }
    (best,) = (row for row in grid.values() if row["is_best"])
    assert (
        best["validation_rmse"]
        == min(row["validation_rmse"] for row in grid.values())
        <= 0.9 * best["mean_rmse"]
    )
    assert best["mean_rmse"] == pytest.approx(baselines["global_mean"])
    assert all(
        grid[depth, 50]["train_rmse"] <= grid[depth, 25]["train_rmse"]
        for depth in (3, 5, 7)
    )


def test_segment_errors_sum_to_overall_and_model_beats_mean_baseline(
    result_of, overall, baselines, tuning_dir
):
    segments = [
        row for row in result_of(models.compare_predictors) if row["segment"] != "all"
    ]
    assert {row["segment"] for row in segments} == {
        "known",
        "new_user",
        "new_business",
        "both_new",
    }
    for metric in ("mean_rmse", "cf_rmse", "model_rmse", "hybrid_rmse"):
        assert sum(row["n"] * row[metric] ** 2 for row in segments) == pytest.approx(
            overall["n"] * overall[metric] ** 2
        )
    neighbour_errors = {
        row[0]: row[2]
        for row in collect_rows(run_sql(tuning_dir, neighbours_sql.NEIGHBOUR_ERRORS))
    }
    assert overall["cf_rmse"] == pytest.approx(neighbour_errors["all"])
    assert overall["mean_rmse"] == pytest.approx(baselines["global_mean"])
    assert overall["model_rmse"] <= 0.9 * overall["mean_rmse"]


def test_weight_tuning_rmse_matches_predictor_comparison(result_of, overall):
    (fixed_weight_row,) = (
        row for row in result_of(models.tune_hybrid_weight) if row["cf_percent"] == 10
    )
    support_buckets = result_of(models.learn_blend_weights)
    pooled_rmse = math.sqrt(
        sum(row["n"] * row["fixed_rmse"] ** 2 for row in support_buckets) / overall["n"]
    )
    assert [fixed_weight_row["rmse"], pooled_rmse] == pytest.approx(
        [overall["hybrid_rmse"]] * 2
    )


def test_adaptive_hybrid_applies_learned_weights(
    result_of, overall, tuning_dir, unseen_dir
):
    weights = {
        row["support"]: row["cf_weight"]
        for row in result_of(models.learn_blend_weights)
    }
    predictions = result_of(models.predict_adaptive_hybrid)
    for row in predictions:
        w = weights[row["support"]]
        assert row["prediction"] == pytest.approx(
            w * row["cf_prediction"] + (1 - w) * row["model_prediction"]
        )
    cf_predictions = [
        (row["line_no"], row["user_id"], row["business_id"], row["cf_prediction"])
        for row in predictions
    ]
    assert_rows_equal(
        cf_predictions, run_sql(tuning_dir, streams_sql.NEIGHBOUR_PREDICTIONS)
    )
    assert held_out_rmse(unseen_dir, predictions) <= 0.9 * overall["mean_rmse"]


def test_streaming_predictions_match_summed_feature_contributions(
    result_of, baselines, tuning_dir
):
    stream_predictions = result_of(streams.stream_score_model)
    assert (
        held_out_rmse(tuning_dir, stream_predictions) <= 0.9 * baselines["global_mean"]
    )
    summed_contributions = [
        (
            row["line_no"],
            row["base_value"] + sum(row[name] for name in CONTRIBUTION_COLUMNS),
        )
        for row in result_of(models.explain_model_predictions)
    ]
    assert_rows_equal(
        summed_contributions,
        [(row["line_no"], row["prediction"]) for row in stream_predictions],
    )


def test_latent_factors_beat_all_baselines_and_use_means_for_cold_start(
    result_of, baselines, tuning_dir
):
    predictions = result_of(models.predict_latent_factors)
    assert held_out_rmse(tuning_dir, predictions) <= 0.95 * min(baselines.values())
    cold_start_rows = [row for row in predictions if row["segment"] != "known"]
    assert_rows_equal(
        cold_start_rows, run_sql(tuning_dir, neighbours_sql.COLD_START_PREDICTIONS)
    )
