"""Cutting batches and splitting texts inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from corater.llm.batches import (
    get_utf8_buffers,
    encode_words,
    sum_segments,
    iter_text_chunks,
)
from tests.llm.support import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é😀\t\n\v\f\r\x00\x1c\x85\xa0", max_size=12), max_size=8
)


@given(TEXTS_STRATEGY, st.integers(1, 40))
def test_chunks_hold_every_word_of_every_row_in_order(texts, chunk_bytes):
    batch = pa.record_batch(
        {
            "n": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    seen = []
    for others, chunk in iter_text_chunks([batch], chunk_bytes):
        distinct, codes, offsets = encode_words(chunk)
        words = (
            distinct.take(run).to_pylist() for run in np.split(codes, offsets[1:-1])
        )
        seen += zip(others["n"].to_pylist(), words, strict=True)
        assert (
            get_utf8_buffers(chunk)[0].tobytes() == "".join(chunk.to_pylist()).encode()
        )
        assert get_utf8_buffers(chunk)[1][-2] < chunk_bytes
    assert seen == [(n, split_words(text)) for n, text in enumerate(texts)]


def test_empty_runs_sum_to_zero():
    assert sum_segments(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
