"""Tests that shuffle size scales with the number of ratings, not the number of pairs within long rating histories."""

import random

import pytest

from corater.operators import pearson
from corater.operators.item_cf import ItemCF
from corater.operators.matrix import RatingMatrix
from corater.operators.similar_pair_store import SimilarPairStore
from corater.plans import neighbours_sql
from corater.sources.dataset import read_table
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    measure_job_metrics,
    make_ratings_df,
)

BLOCK_SIZE = 80
N_RATINGS = 3 * BLOCK_SIZE**2


@pytest.fixture(scope="module")
def board_dir(tmp_path_factory) -> str:
    """Write a dataset with one business per grid cell and one user per grid row, column and diagonal.

    This guarantees that any two businesses have at most one rater in common.
    """
    rng = random.Random(7)
    grid_cells = [divmod(n, BLOCK_SIZE) for n in range(BLOCK_SIZE**2)]
    pairs = [
        (user, f"b{x}-{y}")
        for x, y in grid_cells
        for user in (f"r{x}", f"c{y}", f"d{(x + y) % BLOCK_SIZE}")
    ]
    tables = {
        "ratings": [
            (n, *pair, float(rng.randint(1, 5))) for n, pair in enumerate(pairs)
        ],
        "rating_requests": [
            (n, rng.choice(pairs)[0], f"b{x}-{y}")
            for n, (x, y) in enumerate(grid_cells)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("board"), tables)


def test_weight_table_does_not_shuffle_pairs_with_too_few_co_raters(
    spark, board_dir, tmp_path
):
    matrix = RatingMatrix.build(read_table(spark, board_dir, "ratings"))
    (metrics,) = measure_job_metrics(
        spark,
        tmp_path,
        lambda: assert_rows_equal(pearson.build_weight_table(matrix), []),
    )
    assert 0 < metrics.n_rows < 5 * N_RATINGS


def test_neighbour_ranking_does_not_shuffle_request_history_join(
    spark, board_dir, tmp_path
):
    predictor = ItemCF.fit(read_table(spark, board_dir, "ratings"))
    predictions = []
    requests_df = read_table(spark, board_dir, "rating_requests")
    (metrics,) = measure_job_metrics(
        spark,
        tmp_path,
        lambda: predictions.append(predictor.predict(requests_df).toArrow()),
    )
    assert len(predictions[0]) == BLOCK_SIZE**2
    assert 0 < metrics.n_rows < 15 * BLOCK_SIZE**2
    assert_matches_sql(
        predictor.explain(requests_df), board_dir, neighbours_sql.TOP_NEIGHBOURS
    )


def test_adding_large_batch_does_not_shuffle_all_history_pairs(
    spark, board_dir, tmp_path
):
    ratings_df = read_table(spark, board_dir, "ratings")
    store = SimilarPairStore(spark, f"{tmp_path}/pairs")
    store.add(
        ratings_df.where("line_no div 3 % 2 = 0").union(
            make_ratings_df(spark, [("u", "a", 3), ("u", "b", 3)])
        )
    )
    extra_ratings_df = make_ratings_df(
        spark, [("v", "a", 3), ("w", "a", 3), ("u", "c", 3)]
    )
    (metrics,) = measure_job_metrics(
        spark,
        tmp_path,
        lambda: store.add(
            ratings_df.where("line_no div 3 % 2 = 1").union(extra_ratings_df)
        ),
    )
    assert_rows_equal(
        store.changes(),
        [("a", "b", 1.0, 1 / 3, "removed"), ("b", "c", None, 1.0, "added")],
    )
    assert 0 < metrics.n_rows < 15 * N_RATINGS
