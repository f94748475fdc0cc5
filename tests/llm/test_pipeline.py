"""Test each stage of the corpus pipeline against the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from corater.llm import stages
from corater.llm.tables import DOCUMENT_COLUMNS, get_table_path
from corater.llm.trigram_model import count_trigrams
from corater.session import run_concurrently
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_rows,
    split_words,
    write_documents,
)
from tests.llm.test_language_id import TRAINING_ROWS
from tests.llm.test_mixing import expected_rows as mix_targets
from tests.llm.test_packing import ids_of
from tests.llm.test_simhash import expected_rows as simhash_groups
from tests.support import assert_rows_equal, collect_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def data_dir(small_dir, tmp_path_factory):
    sample = [
        (row["doc_id"], row["text"], row["lang"], "abc"[row["doc_id"] % 3])
        for row in read_rows(small_dir)
    ]
    near_duplicates = [
        (10_000 + n, f"{prose(9, 1500)} edit {n}", "en", "a") for n in range(10)
    ]
    unknown_lang_rows = [
        (20_000, "Этот текст написан на другом языке", "en", "a"),
        (20_001, "12 34", "en", "a"),
    ]
    return write_documents(
        tmp_path_factory.mktemp("raw"), sample + near_duplicates + unknown_lang_rows
    )


@pytest.fixture(scope="module")
def output_dir(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    corpus_pipeline.run(spark, data_dir, path)
    return path


@pytest.fixture(scope="module")
def written(spark, output_dir):
    return [
        spark.read.parquet(f"{output_dir}/{name}").collect() for name in STAGE_NAMES
    ]


def test_language_stage_drops_unknown_languages(written, data_dir):
    docs = {tuple(row.values()) for row in read_rows(data_dir)}
    assert (
        {row for row in docs if len(row[1]) >= 50}
        <= set(written[0])
        <= {row for row in docs if row[0] < 20_000}
    )


def test_exact_dedup_stage_keeps_longest_duplicate(written):
    worst_first = sorted(written[0], key=lambda row: (len(row.text), -row.doc_id))
    assert_rows_equal(
        written[1],
        list({"".join(split_words(row.text)): row for row in worst_first}.values()),
    )
    assert len(written[1]) < len(written[0])


def test_near_dedup_stage_keeps_min_id_per_cluster(written):
    canonical_ids = {group[2] for group in simhash_groups(written[1])}
    assert_rows_equal(
        written[2], [row for row in written[1] if row.doc_id in canonical_ids]
    )
    assert len(written[2]) < len(written[1])


def test_mixing_stage_resamples_each_source_to_its_target(written):
    assert set(written[3]) < set(written[2]) and max(Counter(written[3]).values()) == 2
    targets = mix_targets([(row.doc_id, row.text, row.source) for row in written[2]])
    for source, target in {
        (row.source, expected[3])
        for row, expected in zip(written[2], targets, strict=True)
    }:
        n_sampled_words = sum(
            len(split_words(row.text)) for row in written[3] if row.source == source
        )
        assert n_sampled_words == pytest.approx(target, rel=0.01)


def test_packing_stage_preserves_all_tokens_of_every_copy(written):
    actual, expected = Counter(), Counter()
    for piece in written[4]:
        actual[piece.doc_id] += piece.length
    for row in written[3]:
        expected[row.doc_id] += len(ids_of(row.text)) + 1
    assert actual == expected
    assert len({piece.row_id for piece in written[4]}) == len(written[3])


def test_rerun_skips_completed_stages(
    spark, data_dir, output_dir, written, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == len(written[4])


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    count_trigrams(make_documents_df(spark, TRAINING_ROWS)).write.parquet(
        get_table_path(path, "language_trigrams")
    )
    return path


def test_unlabelled_corpus_is_filtered_by_saved_model_or_passed_through(
    spark, model_dir, tmp_path
):
    texts = [prose(1), prose(2, lang="de"), "Этот текст написан на другом языке", None]
    docs = make_documents_df(spark, [(n, text, None) for n, text in enumerate(texts)])
    assert_rows_equal(
        stages.keep_known_languages(spark, docs, str(tmp_path)),
        docs.select(*DOCUMENT_COLUMNS),
    )
    assert_rows_equal(
        stages.keep_known_languages(spark, docs, model_dir).select("doc_id"),
        [(0,), (1,)],
    )


def test_every_stage_handles_edge_case_rows(spark, model_dir):
    docs = make_documents_df(spark, make_edge_case_rows())
    jobs = (
        lambda stage=stage: stage(spark, docs, model_dir).toArrow()
        for _, stage in corpus_pipeline.STAGES
    )
    lang_filtered, exact_deduped, near_deduped, mixed, packed = results = (
        run_concurrently(spark, *jobs)
    )

    assert all(
        tuple(result.column_names) == DOCUMENT_COLUMNS for result in results[:-1]
    )
    assert (
        Counter(lang_filtered["doc_id"].to_pylist()).items()
        >= {9: 1, 100: 4, None: 1}.items()
    )
    assert Counter(exact_deduped["doc_id"].to_pylist()) == Counter(
        [*range(2, 10), 100, 100, None]
    )
    assert Counter(near_deduped["doc_id"].to_pylist()) == Counter(
        [0, *range(3, 10), 100, 100, None]
    )
    assert mixed["doc_id"].to_pylist().count(100) == 8
    assert set(packed["doc_id"].to_pylist()) == {
        row[0] for row in make_edge_case_rows()
    }


def test_mixing_upsamples_identical_rows_as_a_group(spark):
    docs = make_documents_df(spark, [(1, prose(1))] * 4)
    assert (
        collect_rows(stages.mix_to_weights(spark, docs, ""))
        == collect_rows(docs.select(*DOCUMENT_COLUMNS))[:1] * 6
    )


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()
