"""Test that sequence packing round-trips exactly and that placement matches a brute-force sum of squares."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corater.llm import queries, tokenizing
from corater.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_sequences,
    explode_pieces,
)
from corater.llm.tokenizing import TextEncoder, get_default_tokenizer_path
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    make_edge_case_texts,
    prose,
    read_rows,
)
from tests.support import assert_rows_equal

FRAGMENTS = [
    *" \n\t\u00a0.,!'<1éÉßΣİK😀\u030c\u0301",
    "Word",
    "it",
    "'s",
    "'LL",
    "J",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_default_tokenizer_path())


@cache
def encoder() -> TextEncoder:
    return TextEncoder(Path(get_default_tokenizer_path()).read_text())


def ids_of(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def assert_valid_packing(pieces, texts: dict, max_length: int) -> list[int]:
    """Assert that every token is packed exactly once and sequences have no gaps. Return the sequence lengths."""
    documents = defaultdict(list)
    sequences = defaultdict(list)
    for piece in pieces:
        documents[piece.doc_id].append(
            (piece.start, piece.length, piece.doc_tokens, piece.ids_crc32)
        )
        sequences[piece.sequence_id].append((piece.offset, piece.length))

    def get_contiguous_length(spans) -> int:
        starts, lengths, *_ = zip(*sorted(spans), strict=True)
        assert starts == tuple(accumulate(lengths[:-1], initial=0)) and min(lengths) > 0
        return sum(lengths)

    assert documents.keys() == texts.keys()
    for doc_id, spans in documents.items():
        ids = np.array([*ids_of(texts[doc_id]), 2], "<u4")
        assert get_contiguous_length(spans) == len(ids)
        assert all(
            (n, crc) == (len(ids), zlib.crc32(ids[start : start + size]))
            for start, size, n, crc in spans
        )
    lengths = [get_contiguous_length(spans) for spans in sequences.values()]
    assert max(lengths) <= max_length
    return lengths


def test_sample_corpus_round_trips_with_little_padding(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir)}
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    lengths = assert_valid_packing(pieces, texts, 4096)
    assert sum(lengths) >= 0.99 * 4096 * len(lengths)
    assert len(
        {piece.doc_id for piece in pieces if piece.length < piece.doc_tokens <= 4096}
    ) < 0.05 * len(texts)


def test_packs_edge_case_texts_across_partitions(spark):
    texts = dict(
        enumerate([*make_edge_case_texts(), *(prose(n, n % 50) for n in range(200))])
    )
    docs = make_documents_df(spark, texts.items()).repartition(3, "doc_id")
    assert_valid_packing(
        explode_pieces(pack_sequences(docs, length=100)).collect(), texts, 100
    )

    unsplit_pieces = explode_pieces(
        pack_sequences(docs, length=100, max_padding=1.0)
    ).collect()
    assert_valid_packing(unsplit_pieces, texts, 100)
    assert all(
        piece.length == piece.doc_tokens
        for piece in unsplit_pieces
        if piece.doc_tokens <= 100
    )


def test_null_ids_and_duplicate_rows_are_all_packed(spark):
    rows = [row for row in make_edge_case_rows() if row[0] in (None, 100)]
    pieces = explode_pieces(pack_sequences(make_documents_df(spark, rows))).collect()
    actual = [
        (str(piece.doc_id), np.frombuffer(piece.ids, "<u4").tolist())
        for piece in pieces
    ]
    assert sorted(actual) == sorted((str(row[0]), [*ids_of(row[1]), 2]) for row in rows)
    assert len({piece.row_id for piece in pieces}) == len(rows)
    assert pack_sequences(make_documents_df(spark, [])).isEmpty()


def test_thousands_of_partial_sequences_stay_open_until_filled(spark):
    rows = [(n, "a " * (2999 if n < 5000 else 1095)) for n in range(10_000)]
    docs = make_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    assert_rows_equal(
        pack_sequences(docs).groupBy("pieces.length").count(), [([3000, 1096], 5000)]
    )


@pytest.mark.parametrize(("text", "n_padding"), [("a b", 5), ("a b c", 0)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, n_padding):
    (sequence,) = pack_sequences(
        make_documents_df(spark, [(1, text)]), length=8, pad_id=9
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *ids_of(text),
        2,
        *[9] * n_padding,
    ]
    assert sequence.n_tokens == len(ids_of(text)) + 1


def test_every_placement_minimises_sum_of_squares():
    def sum_of_squares_after(level: int, length: int) -> int:
        levels = packer.levels.copy()
        levels[level] -= 1
        levels[level + length] += 1
        return (levels[1:-1] ** 2).sum()

    packer = SumOfSquaresPacker(12)
    rng = random.Random(4)
    n_full = 0
    for length in rng.choices([2, 3, 5, 7], k=2000):
        candidates = [
            level for level in range(13 - length) if level == 0 or packer.levels[level]
        ]
        assert sum_of_squares_after(packer.best_level(length), length) == min(
            sum_of_squares_after(h, length) for h in candidates
        )
        n_full += len(list(packer.add(Piece(0, 0, length, 0, np.zeros(length, int)))))
    assert packer.levels.sum() < 0.05 * n_full


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=15).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    assert encoder().by_word
    assert encoder().encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


def test_word_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 80)
    for text in map(prose, range(10)):
        assert encoder().encode(pa.array([text])).to_pylist() == [ids_of(text)]
        assert len(encoder()._words) <= 80


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    byte_bpe_encoder = TextEncoder(path.read_text())
    texts = ["", prose(1)]
    expected = [
        Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert not byte_bpe_encoder.by_word
    assert byte_bpe_encoder.encode(pa.array(texts)).to_pylist() == expected
