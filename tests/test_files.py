"""Tests for ordered text file reads and output publishing. The malformed input lines are synthetic."""

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import col, format_string, lit

from corater.operators.ratings import filter_valid_ratings
from corater.sources import filesystem, sinks
from tests.support import NO_COALESCE_CONF, read_csv_lines, settings


def test_predictions_preserve_request_order_across_part_files(spark, tmp_path):
    predictions_df = spark.range(200).select(
        (199 - col("id")).alias("line_no"),
        format_string("u%d ", "id").alias("user_id"),
        lit(None).cast("string").alias("business_id"),
        lit(2.5).alias("prediction"),
    )
    expected = [
        "user_id, business_id, prediction",
        *(f"u{n} ,,2.5" for n in reversed(range(200))),
    ]
    with settings(spark, NO_COALESCE_CONF):
        sinks.write_predictions(predictions_df, str(tmp_path / "parts"))
        sinks.write_predictions(
            predictions_df, str(tmp_path / "one.csv"), single_file=True
        )
    assert len(list((tmp_path / "parts").glob("part-*"))) > 1
    assert read_csv_lines(tmp_path / "parts") == expected
    assert (tmp_path / "one.csv").read_text().splitlines() == expected


def test_rerun_overwrites_output_and_backs_up_previous_version(spark, tmp_path):
    sinks.write_table(spark.range(3), str(tmp_path / "table"))
    assert sinks.write_table(spark.range(5), str(tmp_path / "table")).count() == 5
    (backup_path,) = (tmp_path / "table.superseded").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_failed_write_preserves_existing_output_and_cleans_up(spark, tmp_path):
    def write_then_fail(staging_dir):
        spark.range(9).write.parquet(staging_dir)
        raise InterruptedError

    sinks.write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(InterruptedError):
        sinks.publish_output(spark, str(tmp_path / "table"), write_then_fail)
    assert [path.name for path in tmp_path.iterdir()] == ["table"]
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3


def test_failed_rename_rolls_back_to_previous_output(spark, tmp_path):
    sinks.write_table(spark.range(3), str(tmp_path / "table"))
    original_move = filesystem.move

    def fail_on_staging_move(session, source, target):
        if ".writing-" in source:
            raise OSError
        original_move(session, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "move", fail_on_staging_move)
        sinks.write_table(spark.range(9), str(tmp_path / "table"))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        sinks.write_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
