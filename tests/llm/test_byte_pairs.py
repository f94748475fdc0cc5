"""Test BPE encoding and decoding against the ``tokenizers`` library, and merge trees against a naive implementation."""

import hashlib
import os
import random
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corater.llm import merge_trees, queries
from corater.llm.batches import lengths_to_offsets
from corater.llm.byte_pairs import DEFAULT_VOCABULARY, BytePairCodec, _Encoder
from corater.llm.tokenizing import get_default_tokenizer_path
from tests.llm.support import make_documents_df, make_edge_case_rows, read_rows
from tests.support import assert_rows_equal

FRAGMENTS = [
    *"  \n\t\r\x1c\x85  ''.!<1½٣éS語😀́stmd",
    "re",
    "ve",
    "ll",
    "Word",
    "<|endoftext|>",
    "<|end",
]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@cache
def codec() -> BytePairCodec:
    return BytePairCodec.load()


@cache
def encoder() -> _Encoder:
    return _Encoder(codec())


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def ids_of(text: str | None) -> bytes:
    return pack_token_ids(library().encode(text or "", add_special_tokens=False).ids)


def assert_token_ids_match(texts: list[str]) -> None:
    assert encoder()(pa.array(texts, pa.string()))[1].to_pylist() == list(
        map(ids_of, texts)
    )


def test_sample_corpus_matches_reference_tokenizer(spark, medium_dir):
    def expected_row(doc_id: int, text: str) -> tuple:
        ids = ids_of(text)
        return (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = [expected_row(row["doc_id"], row["text"]) for row in read_rows(medium_dir)]
    assert_rows_equal(queries.token_round_trips(spark, medium_dir), rows)


def test_edge_case_rows_round_trip(spark):
    encoded_df = codec().encode(make_documents_df(spark, make_edge_case_rows()))
    assert_rows_equal(
        encoded_df.drop("n_tokens"),
        [(row[0], ids_of(row[1])) for row in make_edge_case_rows()],
    )
    decoded_df = codec().decode(encoded_df.selectExpr("*", "0 AS text", "1 AS words"))
    assert_rows_equal(
        decoded_df.select("doc_id", "text"),
        [(row[0], row[1] or "") for row in make_edge_case_rows()],
    )
    assert codec().decode(codec().encode(make_documents_df(spark, []))).isEmpty()


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(n % 9)]
        for n in range(600)
    ]
    id_lists += [[50_256, 2**32 - 1, 64]]
    rows = [
        *((n, pack_token_ids(ids)) for n, ids in enumerate(id_lists)),
        (-1, None),
        (-2, pack_token_ids([64]) + b"\x01"),
    ]
    expected = [
        (n, library().decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    assert_rows_equal(
        codec().decode(spark.createDataFrame(rows, "n long, ids binary")),
        [*expected, (-1, ""), (-2, "a")],
    )


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=15).map(
            "".join
        ),
        max_size=5,
    )
)
def test_pre_tokenization_matches_reference_tokenizer(texts):
    assert_token_ids_match(texts)


def test_pre_tokenization_does_not_cross_text_boundaries():
    assert_token_ids_match(
        [
            "it'",
            "s ",
            "a  ",
            "b<|endof",
            "text|>",
            "'r",
            "e",
            "<|endoftext|><|endoftext|>",
            "'s <|endoftext|> x",
        ]
    )


def test_encodes_characters_across_unicode_range():
    code_points = [
        code
        for code in [*range(0x3100), *range(0x3100, 0x110000, 97)]
        if not 0xD800 <= code < 0xE000
    ]
    assert_token_ids_match(
        [f"a{chr(code)}1{chr(code)}. {chr(code)}{chr(code)}'s" for code in code_points]
    )


def test_encodes_very_long_words():
    rng = random.Random(2)
    assert_token_ids_match(
        [
            "a" * 100_001,
            " " * 70_000 + "x",
            "".join(rng.choices("etaoinshré", k=100_000)),
            "=-" * 4096,
        ]
    )


@pytest.mark.parametrize("words_in_step", [1, 10**9], ids=["in step", "in turn"])
def test_merges_leftmost_lowest_rank_pair_first(monkeypatch, words_in_step):
    monkeypatch.setattr(merge_trees, "WORDS_IN_STEP", words_in_step)
    rules = [
        (3, 0, 6),
        (0, 0, 3),
        (1, 0, 4),
        (3, 3, 5),
        (0, 1, 7),
        (4, 4, 0),
        (2, 7, 1),
    ]
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}

    def merge_naively(word: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], rules[rank][2], *word[pos + 2 :]]
        return word

    rng = random.Random(3)
    words = [rng.choices([0, 0, 1, 2], k=1 + n % 40) for n in range(500)]
    word_offsets = lengths_to_offsets([len(word) for word in words])
    ids, offsets = merge_trees.MergeRules(np.array(rules)).apply(
        np.concatenate(words), word_offsets[:-1], np.diff(word_offsets)
    )
    assert [word.tolist() for word in np.split(ids, offsets[1:-1])] == list(
        map(merge_naively, words)
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        BytePairCodec.load(get_default_tokenizer_path())
