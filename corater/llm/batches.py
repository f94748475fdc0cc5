"""Helpers for applying NumPy and Arrow functions to whole texts in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 1024**2
BATCH_BYTES = 8 * 1024**2
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    text_type: pa.DataType = pa.string(),
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``schema``, which ``func`` computes from an array of texts.

    Null texts are passed to ``func`` as empty texts. Produces one output row per input row, without a shuffle.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(computed_schema).types
    output_schema = StructType([*df.drop("text").schema, *computed_schema])
    output_names = output_schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, texts in iter_text_chunks(batches, chunk_bytes, text_type):
            columns = (
                pa.array(values, dtype)
                for values, dtype in zip(func(texts), arrow_types, strict=True)
            )
            yield pa.RecordBatch.from_arrays(
                [*passthrough.columns, *columns], names=output_names
            )

    return map_batches(df, process_batches, output_schema)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size limit suited to text data."""
    return limit_arrow_batch_size(df).mapInArrow(func, schema)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size to ``BATCH_BYTES`` unless already configured, and return ``df`` unchanged.

    Each task holds several copies of a batch outside the JVM heap, which is hundreds of megabytes at Spark's default.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    text_type: pa.DataType = pa.string(),
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches at row boundaries, so that working memory scales with ``chunk_bytes`` and the longest text.

    Yields each chunk's other columns and its texts, with nulls replaced by empty texts.
    """
    for batch in batches:
        texts = batch["text"]
        passthrough = batch.drop_columns(["text"])
        byte_offsets = lengths_to_offsets(
            pc.binary_length(texts).fill_null(0).to_numpy()
        )[:-1]
        chunk_starts = np.flatnonzero(
            np.diff(byte_offsets // chunk_bytes, prepend=-1)
        ).tolist()
        for start, end in pairwise([*chunk_starts, len(texts)]):
            yield passthrough[start:end], texts[start:end].fill_null("").cast(text_type)
            # Python workers are reused and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    if is_word.all():
        return tokens.values, offsets
    return tokens.values.filter(is_word), lengths_to_offsets(is_word)[offsets]


def encode_words(texts: pa.Array) -> EncodedWords:
    """Dictionary-encode the words of the texts, so that expensive steps run only once per distinct word."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums
