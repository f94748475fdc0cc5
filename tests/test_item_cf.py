"""Tests for item-based collaborative filtering: hand-computed cases and optimizations for long rating histories."""

import math
import random

import pytest

from corater.operators import neighbourhoods
from corater.operators.item_cf import ItemCF, predict_item_cf
from corater.operators.pearson import compute_history_correlations
from corater.plans import neighbours_sql
from corater.sources.dataset import read_table
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    measure_job_metrics,
    make_ratings_df,
    make_requests_df,
)

RATINGS_BY_USER = {
    "u1": {"T": 5, "P": 4, "N": 1, "Z": 3.7},
    "u2": {"T": 3, "P": 3, "N": 3, "Z": 3.7},
    "u3": {"T": 1, "P": 2, "N": 5, "Z": 3.7},
    "u4": {"P": 5, "S": 2},
    "u5": {"N": 3},
    "u6": {"Z": 3.7},
    "u7": {**{f"K{n:02d}": 3 for n in range(1, 15)}, "K15": 5, "K16": 1},
    "u8": {"Z": 3.7},
    "u9": {"Z": 3.7},
}
T_P_CORRELATION = 4 / math.sqrt(22)
CASES = {
    "correlation is centred on overall means": (
        "u4",
        "T",
        "neighbours",
        (5 * T_P_CORRELATION + 1.6) / (T_P_CORRELATION + 0.8),
    ),
    "a negative weight is not clamped": ("u5", "T", "neighbours", -3.0),
    "a constant neighbour is dropped although its mean is inexact": (
        "u6",
        "T",
        "default",
        3.5,
    ),
    "a tie for the last place goes to the smaller id": (
        "u7",
        "T",
        "neighbours",
        45 / 14.6,
    ),
    "a rated business is its own neighbour": (
        "u1",
        "T",
        "neighbours",
        (4 + 4 * T_P_CORRELATION) / (2 + T_P_CORRELATION),
    ),
    "a new user gets the business mean": ("new", "T", "new_user", 3.0),
    "a new business gets the user mean": ("u1", "t", "new_business", 13.7 / 4),
    "null ids are new": (None, None, "both_new", 3.75),
}


@pytest.fixture(scope="module")
def predictions(spark):
    ratings_df = make_ratings_df(
        spark,
        [
            (user, *rating)
            for user, history in RATINGS_BY_USER.items()
            for rating in history.items()
        ],
    )
    return predict_item_cf(
        ratings_df, make_requests_df(spark, [case[:2] for case in CASES.values()] * 2)
    ).collect()


@pytest.mark.parametrize("name", CASES)
def test_duplicate_requests_match_hand_computed_prediction(predictions, name):
    user, business, segment, expected = CASES[name]
    actual = [
        (row.segment, row.prediction)
        for row in predictions
        if row[1:3] == (user, business)
    ]
    assert actual == [(segment, pytest.approx(expected))] * 2


def write_test_data(tmp_path, ratings, requests) -> str:
    tables = {"ratings": ratings, "rating_requests": requests}
    return write_tables(
        tmp_path,
        {
            name: [(n, *row) for n, row in enumerate(rows)]
            for name, rows in tables.items()
        },
    )


def test_avoids_pair_explosion_for_businesses_with_same_raters(spark):
    bot_ratings = [
        (bot, f"copy{n}", 1 + (n + i) % 5)
        for n in range(3000)
        for i, bot in enumerate(("x", "y", "z"))
    ]
    user_ratings = [(f"u{n}", f"copy{n}", 4) for n in range(1000)]
    predictor = ItemCF.fit(make_ratings_df(spark, bot_ratings + user_ratings))
    requests_df = predictor.matrix.locate(
        make_requests_df(spark, [(f"u{n}", f"copy{n + 1000}") for n in range(1000)])
    )

    correlations_df = compute_history_correlations(
        neighbourhoods.get_known_requests(requests_df), predictor.matrix, min_common=3
    )

    assert correlations_df.count() == 1000


def test_pairs_without_common_high_degree_rater_are_not_written_or_shuffled(
    spark, tmp_path
):
    rng, n_towns, town_size = random.Random(4), 6, 300
    heavy_users = [
        (f"critic{town}-{n}", town) for town in range(n_towns) for n in range(3)
    ]
    ratings = [
        (user, f"b{town}-{n}", float(rng.randint(1, 5)))
        for user, town in heavy_users
        for n in range(town_size)
    ]
    cross_town_visits = [
        (user, (town + rng.randrange(1, n_towns)) % n_towns)
        for user, town in heavy_users * 60
    ]
    cross_town_requests = [
        (user, f"b{town}-{rng.randrange(town_size)}")
        for user, town in cross_town_visits
    ]
    same_town_requests = [(user, f"b{town}-0") for user, town in heavy_users]
    data_dir = write_test_data(
        tmp_path, ratings, cross_town_requests + same_town_requests
    )
    predictor = ItemCF.fit(read_table(spark, data_dir, "ratings"))
    requests_df = read_table(spark, data_dir, "rating_requests")

    (metrics,) = measure_job_metrics(
        spark,
        tmp_path,
        lambda: predictor.candidates(predictor.matrix.locate(requests_df)),
    )

    assert 0 < metrics.n_rows < len(cross_town_requests) * town_size / 3
    assert_matches_sql(
        predictor.explain(requests_df), data_dir, neighbours_sql.TOP_NEIGHBOURS
    )
