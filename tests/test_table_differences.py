"""Tests that diffing two versions of a stored table shuffles each version at most once."""

from corater.sources.stored_tables import KeyedTable
from tests.support import assert_rows_equal, measure_job_metrics, settings

N_ROWS = 5000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_range_df(spark, start: int = 0, value: str = "nullif(id, 9)"):
    return spark.range(start, start + N_ROWS).selectExpr("id", f"{value} AS value")


def test_replace_shuffles_each_version_once(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", "id bigint, value bigint", ["id"])
    table.create(make_range_df(spark))
    updated_df = make_range_df(spark, 1, "nullif(id, 5)")
    with settings(spark, NO_BROADCAST_CONF):
        (metrics,) = measure_job_metrics(
            spark, tmp_path, lambda: table.replace(table.read(), updated_df)
        )
    assert_rows_equal(table.read(), updated_df)
    assert 0 < metrics.n_rows < 2.1 * N_ROWS


def test_initial_values_are_added_with_single_join(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", "id bigint, value bigint", ["id"])
    table.create(make_range_df(spark, value="id"))
    table.merge(
        spark.createDataFrame([(1, None), (-1, 7)], table.schema), spark.range(1)
    )
    expected = [(-1, 7, None), (1, None, 1), *((n, n, n) for n in range(2, N_ROWS))]
    with settings(spark, NO_BROADCAST_CONF):
        (metrics,) = measure_job_metrics(
            spark,
            tmp_path,
            lambda: assert_rows_equal(table.beside_created("value", "old"), expected),
        )
    assert 0 < metrics.n_rows < 1.1 * N_ROWS
