"""Test that flag bitmaps round-trip across files and blocks without shuffling the rows."""

import pytest
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from corater.llm import decisions
from corater.llm.decisions import (
    ROWS_PER_BITMAP,
    build_flag_bitmaps,
    row_location,
    with_flags,
)
from corater.sources.workspace import materialize
from tests.support import measure_job_metrics

N_ROWS = 10 * ROWS_PER_BITMAP + 2


@pytest.fixture(scope="module")
def rows(spark):
    df = materialize(spark.range(N_ROWS, numPartitions=2))
    return df.select("id", row_location(df).alias("place"))


@pytest.mark.parametrize(
    "most", [0, decisions.BROADCAST_BITMAPS], ids=["shuffled", "broadcast"]
)
def test_flags_round_trip_and_default_to_false(rows, monkeypatch, most):
    monkeypatch.setattr(decisions, "BROADCAST_BITMAPS", most)
    has_decision = col("id") > ROWS_PER_BITMAP + 5
    is_sampled = xxhash64("id") > 0
    flagged_df = with_flags(
        rows,
        build_flag_bitmaps(
            rows.where(has_decision), seen=lit(True), drawn=when(is_sampled, True)
        ),
    )
    is_correct = (col("seen") == has_decision) & (
        col("drawn") == (has_decision & is_sampled)
    )
    assert flagged_df.agg(count("*"), count_if(is_correct)).first() == (N_ROWS, N_ROWS)


def test_no_shuffle_when_every_row_has_a_decision(spark, rows, tmp_path):
    flagged_df = with_flags(rows, build_flag_bitmaps(rows, even=col("id") % 2 == 0))
    (metrics,) = measure_job_metrics(
        spark, tmp_path, flagged_df.write.format("noop").mode("overwrite").save
    )
    assert metrics.n_jobs > 0 and metrics.shuffled_bytes == 0
