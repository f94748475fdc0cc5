"""Test streaming deduplication against SQL, including hash collisions, incremental loads and restarts."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from corater.llm import decisions, queries, queries_sql
from corater.llm.exact_dedup import ExactDeduplicator
from corater.llm.tables import read_table, get_source_path
from tests.llm.support import (
    make_documents_table,
    make_documents_df,
    make_edge_case_texts,
    prose,
    run_sql,
    write_documents,
)
from tests.support import JobMetrics, assert_rows_equal, measure_job_metrics

TEXTS = [
    *make_edge_case_texts(),
    "o n e",
    "on\ne\n",
    "One",
    "a b",
    "ab",
    "a\u00a0b",
    "😀 x",
    "😀x  ",
    " 😀x ",
]


def test_sample_and_edge_case_texts_match_sql(spark, medium_dir, tmp_path):
    for data_dir in (medium_dir, write_documents(tmp_path, list(enumerate(TEXTS)))):
        assert_rows_equal(
            queries.exact_duplicates(spark, data_dir),
            run_sql(data_dir, queries_sql.EXACT_DUPLICATE_GROUPS),
        )


def test_result_is_unaffected_by_hash_collisions_late_files_and_restart(
    spark, tmp_path, monkeypatch
):
    rows = list(enumerate(TEXTS * 2))
    source_dir = tmp_path / "100% new"
    source_dir.mkdir()
    monkeypatch.setattr(decisions, "BROADCAST_BITMAPS", 0)

    def add_file_and_create_job(part: int) -> ExactDeduplicator:
        pq.write_table(
            make_documents_table(rows[part::3]), source_dir / f"{part}.parquet"
        )
        return ExactDeduplicator(
            spark,
            str(source_dir),
            f"{tmp_path}/job",
            lambda text: F.hex(length(text) % 2),
        )

    def write_and_fail(batch_df, label):
        ExactDeduplicator.apply(failing_job, batch_df, label)
        raise InterruptedError("stopped by the test")

    add_file_and_create_job(2).update()
    failing_job = add_file_and_create_job(1)
    failing_job.apply = write_and_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.update()
    assert failing_job.result().count() == len(rows[2::3])
    job = add_file_and_create_job(0).update()

    expected = run_sql(
        write_documents(tmp_path, rows), queries_sql.EXACT_DUPLICATE_GROUPS
    )
    assert_rows_equal(
        job.result().drop("digest", "place"), expected.drop_columns("text_sha256")
    )

    state_rows = (
        spark.read.format("statestore")
        .load(job.path("checkpoint"))
        .select("key.digest", "value.*")
        .collect()
    )
    assert all(
        first_seen.doc_id % 3 == 2 and first_seen.place.file.endswith("/2.parquet")
        for _, first_seen in state_rows
    )
    assert_rows_equal(
        job.noted.read().select("digest", "first_id").distinct(),
        [(key, row.doc_id) for key, row in state_rows],
    )
    assert list(tmp_path.glob("job/checkpoint/state/**/*.changelog"))


def measure_verification_cost(job: ExactDeduplicator, tmp_dir) -> JobMetrics:
    metrics = []
    job.check_hits = lambda: metrics.extend(
        measure_job_metrics(
            job.spark, tmp_dir, partial(ExactDeduplicator.check_hits, job)
        )
    )
    job.update()
    return metrics[0]


def test_large_duplicate_group_does_not_shuffle_texts(spark, tmp_path):
    text, n_copies = prose(0, 10_000), 200
    write_documents(tmp_path, [(n, text + " " * n) for n in range(n_copies)])
    job = ExactDeduplicator(spark, f"{tmp_path}/documents.parquet")
    assert 0 < measure_verification_cost(job, tmp_path).shuffled_bytes < 5 * len(text)
    assert_rows_equal(
        job.result().where("kept").select("doc_id", "group_size"),
        [(n_copies - 1, n_copies)],
    )


def test_backfill_reads_each_file_once_and_incremental_run_reads_only_new_files(
    spark, tmp_path
):
    source_dir = tmp_path / "source"
    duplicate_text = prose(0, 20)
    source_dir.mkdir()

    def write_source_file(index: int) -> int:
        rows = [
            (2 * index, duplicate_text),
            (2 * index + 1, random.Random(index).randbytes(1_000_000).hex()),
        ]
        pq.write_table(make_documents_table(rows), source_dir / f"{index}.parquet")
        return (source_dir / f"{index}.parquet").stat().st_size

    backlog_bytes = sum(map(write_source_file, range(10)))
    job = ExactDeduplicator(
        spark, str(source_dir), f"{tmp_path}/job", bytes_per_batch=1
    )
    assert (
        backlog_bytes
        < measure_verification_cost(job, tmp_path).read_bytes
        < 1.3 * backlog_bytes
    )
    assert job.noted.read().select("batch").distinct().count() == 10
    assert (
        write_source_file(10)
        < measure_verification_cost(job, tmp_path).read_bytes
        < 0.5 * backlog_bytes
    )
    assert_rows_equal(job.result().groupBy("group_size").count(), [(1, 11), (11, 11)])


def test_keeps_one_row_per_text_with_null_ids_and_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark, [(None, "x"), (7, "x"), (7, "x"), (None, None), (None, None), (7, "y")]
    )
    job = ExactDeduplicator.of_rows(docs_df).update()
    expected = [
        (None, 7, 3, False),
        (7, 7, 3, True),
        (7, 7, 3, False),
        (None, None, 2, True),
        (None, None, 2, False),
    ]
    assert_rows_equal(
        job.result().drop("digest", "place"), [*expected, (7, 7, 1, True)]
    )
    assert_rows_equal(
        job.kept_documents(), docs_df.where("doc_id = 7 OR text IS NULL").distinct()
    )


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_source_path_is_reused_only_for_full_table_scans(spark, tmp_path, scheme):
    table_path = f"{scheme}{tmp_path}/100% new"
    make_documents_df(spark, [(1, "x"), (2, " x"), (3, "y")]).write.parquet(table_path)
    docs_df = spark.read.parquet(table_path)
    assert ExactDeduplicator.of_rows(docs_df).source == table_path
    for transformed_df in (
        docs_df.where("doc_id < 3"),
        docs_df.withColumn("text", lit("z")),
        docs_df.union(docs_df),
    ):
        assert get_source_path(transformed_df) is None
    make_documents_df(spark, [(4, "later")]).write.mode("append").parquet(table_path)
    assert get_source_path(docs_df) is None
    single_file_df = read_table(
        spark, scheme + write_documents(tmp_path, [(1, "x")]), "documents"
    )
    assert get_source_path(single_file_df).endswith("/documents.parquet")


def test_empty_table(spark):
    job = ExactDeduplicator.of_rows(make_documents_df(spark, [])).update()
    assert job.result().isEmpty() and job.kept_documents().isEmpty()
