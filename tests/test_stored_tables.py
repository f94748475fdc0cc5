"""Tests for stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from corater.sources import buckets, stored_tables, workspace
from corater.sources.stored_tables import AppendTable, KeyedTable
from tests.support import assert_rows_equal, settings

SCHEMA = "id bigint, value int"


def make_constant_df(spark, start: int, end: int, value: int):
    return spark.range(start, end, numPartitions=1).withColumn("value", lit(value))


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().dtypes == [("id", "bigint"), ("value", "int")]
    for label in ("first", "second", "second"):
        table.append(make_constant_df(spark, 0, 1, len(label)), label)
    assert_rows_equal(table.read(), [(0, 5), (0, 6)])


def test_append_compacts_batches_and_retains_initial_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "PARTS_PER_BUNDLE", 3)
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for step in range(20):
        previous_df = table.read()
        for _ in range(2):
            table.append(make_constant_df(spark, step, step + 1, 0), f"batch{step}")
        assert previous_df.count() == step
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 6

    assert_rows_equal(table.read(), [(step, 0) for step in range(20)])
    assert_rows_equal(table.as_created(), [(0, 0)])
    assert len(list(tmp_path.iterdir())) <= 10


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.merge(make_constant_df(spark, 0, 2, 1), label="first")
    table.merge(make_constant_df(spark, 1, 3, 2), label="second")
    next(tmp_path.glob("*second/_SUCCESS")).unlink()
    assert_rows_equal(table.read(), [(0, 1), (1, 1)])

    table.merge(make_constant_df(spark, 1, 3, 2), label="second")
    assert_rows_equal(table.read(), [(0, 1), (1, 2), (2, 2)])


def test_merges_match_reference_dict_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "CHANGES_PER_SNAPSHOT", 3)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]).create(
        make_constant_df(spark, 0, 8, -1), "inherited"
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    expected = dict.fromkeys(range(8), -1)
    for step in range(10):
        start_id, deleted_id = step % 4, (step % 4) + 3
        table.merge(
            make_constant_df(spark, start_id, start_id + 3, step),
            make_constant_df(spark, deleted_id, deleted_id + 1, 0),
        )
        expected |= dict.fromkeys(range(start_id, start_id + 3), step)
        expected.pop(deleted_id, None)
        assert_rows_equal(table.read(), list(expected.items()))

    dir_names = [path.name for path in tmp_path.iterdir()]
    assert len(dir_names) <= 8
    assert any(name.endswith("inherited") for name in dir_names)


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.create(make_constant_df(spark, 0, 100, 1))
    table.replace(
        table.read().where("id < 50"),
        make_constant_df(spark, 2, 50, 1).union(make_constant_df(spark, 1, 2, 9)),
        "fix",
    )
    assert_rows_equal(table.read(), [(1, 9), *((n, 1) for n in range(2, 100))])
    assert spark.read.parquet(str(next(tmp_path.glob("*fix")))).count() == 2


def make_hashed_df(spark, n_rows: int):
    return spark.range(n_rows).withColumn("value", F.hash("id"))


def test_lookup_reads_one_partition_per_key_and_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BYTES_PER_BUCKET", 16_384)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.create(make_hashed_df(spark, 50_000))
    table.merge(
        make_constant_df(spark, 0, 10_000, 1),
        make_constant_df(spark, 10_000, 10_001, 0),
    )
    table.merge(make_constant_df(spark, 7, 8, 2))

    matched_df = table.matching(
        spark.createDataFrame([(5,), (7,), (7,), (10_000,), (-1,), (None,)], "id int")
    )
    assert_rows_equal(matched_df, [(5, 1), (7, 2)])
    assert [len(list(part.glob("*=*"))) for part in sorted(tmp_path.iterdir())] == [
        32,
        4,
        0,
    ]
    assert sum("-rows." in file for file in matched_df.inputFiles()) <= 5
    assert table.read().count() == 49_999


def test_hot_key_bucket_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BYTES_PER_BUCKET", 131_072)
    table = AppendTable(spark, str(tmp_path), SCHEMA, bucket_by=["id"])
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.append(
            make_hashed_df(spark, 120_000).withColumn(
                "id", expr("if(id % 3 = 0, 0, id)")
            )
        )
    hot_key_df = table.matching(make_constant_df(spark, 0, 1, 0))
    assert hot_key_df.count() == 40_000 and 1 < len(hot_key_df.inputFiles()) < len(
        table.read().inputFiles()
    )


def test_small_changes_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "CHANGES_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.create(make_hashed_df(spark, 50_000))
    for step in range(8):
        table.merge(
            make_constant_df(spark, step + 1, step + 3, step),
            make_constant_df(spark, step, step + 1, 0),
        )
        assert_rows_equal(
            table.read().where(f"id < {step + 3}"), [(step + 1, step), (step + 2, step)]
        )
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert len(list(tmp_path.glob("*-rows.*"))) == 1


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope(spark):
        file = Path(
            urlparse(workspace.materialize(spark.range(1)).inputFiles()[0]).path
        )
        assert file.is_relative_to(urlparse(workspace.get_shared_dir(spark)).path)
        assert file.exists()
    assert not file.exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )

    def make_cluster_session(**conf):
        return SimpleNamespace(conf=conf, sparkContext=mock_context)

    assert (
        workspace.get_shared_dir(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work/corater"
    )
    assert checkpoint_dirs == ["hdfs:///work/"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_cluster_session())
