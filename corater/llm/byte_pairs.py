"""Byte-level BPE encoding and decoding of DataFrames, with the same results as the ``tokenizers`` library.

No shuffle is needed. Each task splits a few megabytes of text into words, applies the merges once per distinct word
using the segment trees in :mod:`corater.llm.merge_trees`, and reassembles the token ids in order.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from corater.llm.batches import (
    get_utf8_buffers,
    map_texts,
    lengths_to_offsets,
    sum_segments,
)
from corater.llm.merge_trees import MergeRules
from corater.llm.word_boundaries import WordSplitter

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Bytes that represent themselves in a vocabulary file. All others map to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE vocabulary: id-to-bytes and byte-to-id lookups, merge rules, and added tokens, which are never split.

    Token ids are stored as one binary value per row of little-endian unsigned 32-bit integers, as in packed sequences.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    rules: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairCodec":
        """Load a ``tokenizers`` file, by default ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory.

        Truncation, padding and post-processing settings are ignored. Other tokenizer types raise ``ValueError``.
        """
        file = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_settings(config):
            raise ValueError(
                f"{file} is not plain byte-level BPE: it sets {', '.join(unsupported)}"
            )
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        merges = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        id_to_bytes = {
            token_id: _token_to_bytes(token)
            for token, token_id in (vocab | added_tokens).items()
        }
        return cls(
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 2)
                ],
                pa.binary(),
            ),
            np.array(
                [vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)],
                np.int32,
            ),
            np.array(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in merges
                ],
                np.int32,
            ).reshape(-1, 3),
            {token.encode(): token_id for token, token_id in added_tokens.items()},
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize each row of ``docs_df(doc_id, text)`` into ``doc_id, n_tokens, ids``, without BOS or EOS tokens.

        A null or empty text has no tokens. Duplicate rows and null ``doc_id`` values are preserved, other columns are
        ignored, and empty input returns no rows. Each text is encoded whole, using about 30 bytes of memory per input
        byte, or up to 200 if it is a single word.
        """
        return map_texts(
            docs_df.select("doc_id", "text"),
            _Encoder(self),
            "n_tokens bigint, ids binary",
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Replace ``ids`` with the decoded ``text``, overwriting any existing ``text`` column.

        Added tokens are included in the output. Null ``ids`` decode to an empty string, out-of-vocabulary ids and a
        truncated final id are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids_df = encoded_df.drop("text").withColumnRenamed("ids", "text")
        return map_texts(ids_df, self._spell, "text string", text_type=pa.binary())

    def _spell(self, packed_ids: pa.Array) -> list[list[str]]:
        sequences = [
            np.frombuffer(row, ID_TYPE, len(row) // ID_TYPE.itemsize)
            for row in packed_ids.to_pylist()
        ]
        # The last token is an empty sentinel that all out-of-range ids map to.
        data, offsets = get_utf8_buffers(
            self.tokens.take(
                np.minimum(np.concatenate(sequences), len(self.tokens) - 1)
            )
        )
        texts = np.split(
            data, offsets[lengths_to_offsets([len(ids) for ids in sequences])[1:-1]]
        )
        return [[str(text, "utf-8", "replace") for text in texts]]


class _Encoder:
    """Encodes arrays of texts. Lookup tables are built lazily on the executor."""

    def __init__(self, codec: BytePairCodec):
        self.byte_ids = codec.byte_ids
        self.rules = codec.rules
        self.added = codec.added

    @cached_property
    def tools(self) -> tuple[WordSplitter, MergeRules]:
        return WordSplitter(), MergeRules(self.rules)

    def __call__(self, texts: pa.Array) -> list:
        splitter, rules = self.tools
        data, offsets = get_utf8_buffers(texts)
        added_spans = self._added_spans(data, offsets)
        starts = splitter.word_starts(data, np.r_[offsets, added_spans])
        if len(added_spans):
            starts = np.union1d(
                starts[added_spans.searchsorted(starts, "right") % 2 == 0],
                added_spans[0::2],
            )
        words = _to_binary_array(data, np.r_[starts, len(data)]).dictionary_encode()

        word_bytes, byte_offsets = get_utf8_buffers(words.dictionary)
        symbols = self.byte_ids[word_bytes]
        lengths = np.diff(byte_offsets)
        added_indices = (
            pc.index_in(pa.array(list(self.added), pa.binary()), words.dictionary)
            if len(added_spans)
            else []
        )
        for index, token_id in zip(added_indices, self.added.values(), strict=False):
            if index.is_valid:
                symbols[byte_offsets[index.as_py()]], lengths[index.as_py()] = (
                    token_id,
                    1,
                )
        word_ids, word_offsets = rules.apply(symbols, byte_offsets[:-1], lengths)

        ids = (
            pa.ListArray.from_arrays(word_offsets, word_ids)
            .take(words.indices)
            .values.to_numpy()
        )
        n_tokens = sum_segments(
            np.diff(word_offsets)[words.indices.to_numpy()],
            starts.searchsorted(offsets),
        )
        return [
            n_tokens,
            _to_binary_array(
                ids.astype(ID_TYPE, copy=False),
                ID_TYPE.itemsize * lengths_to_offsets(n_tokens),
            ),
        ]

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return alternating start and end offsets of the added tokens in the texts, preferring the longest match."""
        if not self.added:
            return np.empty(0, np.int64)
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        )
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        return np.array(
            [
                match.span()
                for span in text_spans
                for match in pattern.finditer(data, *span)
            ],
            np.int64,
        ).ravel()


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _find_unsupported_settings(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    settings = {
        "model": model.get("type") != "BPE",
        "normalizer": config["normalizer"],
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in model_options},
        **{
            key: any(token[key] for token in config["added_tokens"])
            for key in ("single_word", "lstrip", "rstrip")
        },
    }
    return [name for name, is_set in settings.items() if is_set]
