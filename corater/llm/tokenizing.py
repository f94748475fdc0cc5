"""Encode texts with a ``tokenizers`` file, caching token ids per distinct word when that gives identical results."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from corater.llm.batches import encode_words, lengths_to_offsets, sum_segments

DEFAULT_TOKENIZER = "word_bpe_49k.json"
REMEMBERED_WORDS = 400_000
WORDS_PER_CALL = 500

_LATIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:;?]*)$"
_PROBE_TEXT = "It's  the\tSAME, Étude...\n\nStraße!! (x) 2024; naïve' a.b ΟΔΟΣ 語 é ́ <|endoftext|> end. "


def get_default_tokenizer_path() -> str:
    """Return the path of the default vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that drops whitespace, lowercases and splits letters from punctuation encodes a word the same way
    in any context. A probe text checks for this. If it holds, the ids of up to ``REMEMBERED_WORDS`` words are kept
    in an LRU cache, which is several times faster; otherwise each text is encoded in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([_PROBE_TEXT])
        self.by_word = self._encode_by_word(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            self._word_ids.type,
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        distinct_words, codes, offsets = encode_words(texts)
        letters, punctuation = pc.extract_regex(
            distinct_words, _LATIN_WORD_PATTERN
        ).flatten()
        parts = pa.concat_arrays(
            [
                pc.coalesce(pc.utf8_lower(letters), distinct_words),
                punctuation.fill_null(""),
            ]
        )
        parts = parts.dictionary_encode()
        interleaved = self._recall(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        word_offsets = interleaved.offsets.to_numpy()[::2]
        ids = (
            pa.ListArray.from_arrays(word_offsets, interleaved.values)
            .take(codes)
            .values
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sum_segments(np.diff(word_offsets)[codes], offsets)), ids
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding cache misses and marking all as most recently used."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._word_ids, self._encode_each(words.take(misses))]
        ).take(cache_indices)
        retained = np.flatnonzero(positions < 0)[
            : max(0, REMEMBERED_WORDS - len(words))
        ]
        self._words = pa.concat_arrays([words, self._words.take(retained)])
        self._word_ids = pa.concat_arrays([ids, self._word_ids.take(retained)])
        return ids

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        lengths = np.zeros(len(words), np.int64)

        def encode_chunk(start: int) -> list[int]:
            chunk = words[start : start + WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            lengths[start : start + len(chunk)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(chunk)
            )
            return encoding.ids

        ids = np.fromiter(
            chain.from_iterable(
                map(encode_chunk, range(0, len(words), WORDS_PER_CALL))
            ),
            np.uint32,
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)
