"""Test the language model's counts against plain Python, its probability normalisation and its held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from corater.llm import language_model, queries
from corater.llm.language_model import N_SUFFIX_BUCKETS, LanguageModel, TrainingConfig
from corater.llm.log_bilinear import LogBilinear
from tests.llm.support import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    prose,
    read_rows,
    split_words,
    write_documents,
)
from tests.support import NO_COALESCE_CONF, assert_rows_equal, collect_rows, settings


def expected_unigram_rows(rows) -> list[tuple]:
    docs = [
        (
            row[0],
            zlib.crc32(str(row[0]).encode()) % 5 == 1,
            [*split_words(lowercase_ascii(row[1])), None],
        )
        for row in rows
    ]
    docs = [
        (doc_id, held_out and doc_id is not None, tokens)
        for doc_id, held_out, tokens in docs
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, held_out, tokens in docs
    ]


def make_random_network(n_slots: int = 7, embedding_dim: int = 3) -> LogBilinear:
    n_weights = len(LogBilinear.untrained(n_slots, embedding_dim, 0).weights)
    return LogBilinear(
        np.random.default_rng(1).normal(0, 0.7, n_weights), n_slots, embedding_dim
    )


def test_sample_corpus_counts_are_exact_and_model_beats_unigram_baseline(
    spark, medium_dir
):
    scored_rows = collect_rows(queries.language_model_scores(spark, medium_dir))
    documents = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir)]
    assert_rows_equal(
        [row[:6] for row in scored_rows], expected_unigram_rows(documents)
    )
    held_out_rows = [row for row in scored_rows if row[1]]
    gain_per_token = sum(row[6] - row[5] for row in held_out_rows) / sum(
        row[2] for row in held_out_rows
    )
    assert 10**-gain_per_token < 0.8


def test_edge_case_rows(spark, tmp_path):
    scored_rows = collect_rows(
        queries.language_model_scores(
            spark, write_documents(tmp_path, make_edge_case_rows())
        )
    )
    assert_rows_equal(
        [row[:6] for row in scored_rows], expected_unigram_rows(make_edge_case_rows())
    )
    assert all(-math.inf < row[6] < 0 for row in scored_rows)


def test_learns_word_order_and_scores_are_independent_of_partitioning(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"w{(start + step) % 30}" for step in range(80))
        for start in range(200)
    ]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 80))
    train_df = make_documents_df(spark, enumerate(texts))
    test_df = make_documents_df(spark, enumerate([texts[0], shuffled_text, "w1 new"]))

    scores = sorted(
        collect_rows(
            LanguageModel.fit(train_df, TrainingConfig(20, shard_tokens=2500)).score(
                test_df
            )
        )
    )
    with settings(spark, NO_COALESCE_CONF):
        repartitioned_model = LanguageModel.fit(
            train_df.repartition(5),
            TrainingConfig(20, shard_tokens=2500, listed_words=0),
        )
        assert np.allclose(
            sorted(collect_rows(repartitioned_model.score(test_df))), scores, rtol=1e-5
        )

    ordered_row, shuffled_row, _ = scores
    assert ordered_row[3] == pytest.approx(shuffled_row[3])
    assert ordered_row[5] < 5 and shuffled_row[5] > 30


def test_duplicates_are_pre_aggregated_only_above_shard_size_and_yield_same_weights(
    spark, tmp_path
):
    rows = [*((n, prose(n, 999)) for n in range(52)), *[(52, prose(52, 999))] * 100]
    docs_df = spark.read.parquet(
        f"{write_documents(tmp_path, rows)}/documents.parquet"
    ).select("doc_id", "text")
    vocabulary = language_model._Vocabulary(
        pa.array([], pa.string()), np.zeros(0, np.int64), 0
    )
    raw_df, aggregated_df = (
        language_model._build_training_rows(
            docs_df, vocabulary, TrainingConfig(shard_tokens=n)
        )
        for n in (99_000, 98_999)
    )
    assert (raw_df.count(), aggregated_df.count()) == (152, 53)

    network = LogBilinear.untrained(N_SUFFIX_BUCKETS, 4, 0)
    mass = np.ones(N_SUFFIX_BUCKETS)
    raw_weights, aggregated_weights = (
        language_model._train_and_average(
            df.withColumn("shard", lit(0)), network, mass, 0
        ).weights
        for df in (raw_df, aggregated_df)
    )
    assert (raw_weights == aggregated_weights).all() and (
        raw_weights != network.weights
    ).any()


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    model = LanguageModel.fit(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).isEmpty()
    assert collect_rows(model.score(make_documents_df(spark, [(1, "a b")])))[0][:4] == (
        1,
        3,
        0,
        pytest.approx(0),
    )


def test_probabilities_sum_to_one_for_every_context():
    network = make_random_network()
    mass = np.arange(7) + 0.5
    normalisers = network.log_normalisers(mass)
    for context in np.ndindex(8, 8):
        energies = network.energies(np.tile(context, (7, 1)), np.arange(7))
        assert (mass * np.exp(energies - normalisers[context])).sum() == pytest.approx(
            1, rel=1e-5
        )


def test_contexts_do_not_cross_text_boundaries():
    contexts = make_random_network().contexts_of(
        np.array([1, 2, 3, 4, 5, 6]), np.array([0, 3, 4, 6])
    )
    assert contexts.tolist() == [[7, 7], [7, 1], [1, 2], [7, 7], [7, 7], [7, 5]]


def test_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(3)
    contexts, slots, noise = (
        rng.integers(0, 7, shape) for shape in ((2, 4, 2), (2, 4), (2, 3))
    )
    counts = rng.integers(0, 3, (2, 4)).astype(float)

    def objective(weights) -> float:
        model, total = LogBilinear(weights, 7, 3), 0.0
        for index in np.ndindex(2, 4):
            energies = model.energies(
                np.tile(contexts[index], (4, 1)),
                np.append(slots[index], noise[index[0]]),
            )
            data_probs = np.exp(energies) / (np.exp(energies) + 3)
            total += counts[index] * (
                np.log(data_probs[0]) + np.log(1 - data_probs[1:]).sum()
            )
        return total

    steps = 1e-6 * np.eye(len(network.weights))
    numeric_gradient = [
        (objective(network.weights + step) - objective(network.weights - step)) / 2e-6
        for step in steps
    ]
    assert np.allclose(
        network.nce_gradient(contexts, slots, counts, noise),
        numeric_gradient,
        atol=1e-5,
    )


def test_scores_match_per_token_softmax(spark):
    train_texts = [prose(n, 200) for n in range(20)]
    test_texts = [prose(0, 30), prose(99, 30) + " Unseen unseen", None]
    model = LanguageModel.fit(
        make_documents_df(spark, enumerate(train_texts)),
        TrainingConfig(own_vectors=20, listed_words=30),
    )
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(lowercase_ascii(text)), ""]
    )
    top_tokens = sorted(counts, key=lambda token: (-counts[token], token))[:20]

    def get_slot(token: str) -> int:
        return (
            N_SUFFIX_BUCKETS + top_tokens.index(token)
            if token in top_tokens
            else int.from_bytes(token.encode()[-2:]) % N_SUFFIX_BUCKETS
        )

    network = model.network
    mass = np.r_[np.full(N_SUFFIX_BUCKETS, 0.5), np.zeros(len(top_tokens))]
    for token, n in counts.items():
        mass[get_slot(token)] += n + 0.5

    def expected_score(text: str | None) -> float:
        context, total = [len(mass)] * 2, 0.0
        for token in [*split_words(lowercase_ascii(text)), ""]:
            energies = (
                network.target @ (network.context[context].ravel() @ network.positions)
                + network.bias
            )
            total += math.log10(
                (counts[token] + 0.5)
                * math.exp(energies[get_slot(token)])
                / (mass @ np.exp(energies))
            )
            context = [context[1], get_slot(token)]
        return total

    actual = sorted(
        collect_rows(
            model.score(make_documents_df(spark, enumerate(test_texts))).select(
                "doc_id", "score"
            )
        )
    )
    assert [score for _, score in actual] == pytest.approx(
        list(map(expected_score, test_texts)), rel=1e-5
    )
