"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., JACM 2006).

Each task packs its own documents as they stream in, so there is no shuffle and no sequence spans two tasks.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    crc32,
    inline,
    monotonically_increasing_id,
    substring,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corater.llm.batches import map_batches, iter_text_chunks
from corater.llm.tokenizing import TextEncoder, get_default_tokenizer_path

SEQUENCE_LENGTH = 4096
END_ID = 2
PAD_ID = 0
ID_TYPE = np.dtype("<u4")
MAX_PADDING = 0.01

_CHUNK_BYTES = 4 * 1024**2
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of token ids, beginning at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: Any
    row_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` token ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer that keeps the number of open windows (bins) per fill level small and balanced.

    ``levels[h]`` is the number of windows holding exactly ``h`` tokens. Each document is placed to minimize the sum
    of squares of these counts, with ties going to the fullest window. Empty and full windows are not counted.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level of the best window for ``length`` tokens, or 0 to open a new window."""
        old_levels = np.append(
            np.flatnonzero(self.levels[: self.capacity - length + 1] > 0)[::-1], 0
        )
        new_levels = old_levels + length
        removal_cost = np.where(old_levels > 0, 1 - 2 * self.levels[old_levels], 0)
        insertion_cost = np.where(
            new_levels < self.capacity, 1 + 2 * self.levels[new_levels], 0
        )
        return int(old_levels[np.argmin(removal_cost + insertion_cost)])

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any windows it fills. Only documents longer than a window are split."""
        while len(piece.ids) > self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        # Copy to the narrowest dtype, so the tail of a long document does not keep its whole id array in memory.
        window.append(
            piece._replace(ids=piece.ids.astype(np.min_scalar_type(piece.ids.max())))
        )
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._windows[level].append(window)
            self.levels[level] += 1

    def close(self, max_gap: int) -> Iterator[list[Piece]]:
        """Flush all open windows, filling gaps larger than ``max_gap`` by splitting up the emptiest windows."""
        levels = np.repeat(np.arange(len(self.levels)), self.levels).tolist()
        windows = deque(self._take(level) for level in levels)
        while windows:
            window = windows.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while gap > max_gap and windows:
                piece, remainder = windows[0].pop().cut(gap)
                window.append(piece)
                gap -= len(piece.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            yield window

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self._windows[level].pop()


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    pad_id: int = PAD_ID,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and pack the tokens into sequences of at most ``length``.

    Returns ``sequence_id, n_tokens, ids, pieces``. ``ids`` holds little-endian uint32 token ids, padded to ``length``
    unless ``n_tokens`` is a power of two. ``pieces`` maps each part of the sequence to its source document. Every
    document ends with ``end_id``, and each of its tokens belongs to exactly one piece.

    A window stays open until it is full or the partition ends, with no limit on the number of open windows. At that
    point, windows whose unused fraction exceeds ``max_padding`` are filled from the emptiest ones; with 1.0, a document
    that fits in one sequence is never split. Buffered tokens take two bytes each, or four beyond 65,536 ids. So even if
    no window ever fills, a task buffers less than the text of its input split, whose size is set by
    ``spark.sql.files.maxPartitionBytes``.

    Null or empty text produces only ``end_id``. Long texts are tokenized whole, using about 20x their size in memory.
    Duplicate rows are packed separately and distinguished by ``row_id``. Null ids are passed through, other columns are
    ignored, and empty input returns no rows. Packing depends on row order, so pass a materialized table to ensure that
    retried tasks produce the same sequences.
    """
    tokenizer_definition = Path(
        tokenizer_path or get_default_tokenizer_path()
    ).read_text(encoding="utf-8")
    # Broadcast values outlive the task, so each Python worker reuses its encoder and the encoder's word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    numeric_fields = "row_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint"
    schema = StructType.fromDDL(
        f"n_tokens bigint, ids binary, pieces array<struct<doc_id: {id_type}, {numeric_fields}>>"
    )
    arrow_schema = to_arrow_schema(schema)
    max_gap = int(max_padding * length)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = TextEncoder(state["definition"])
        windows = _pack_windows(
            _tokenize(batches, state["encoder"], end_id), length, max_gap
        )
        while window_batch := list(islice(windows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(
                [
                    _build_sequence_record(window, length, pad_id)
                    for window in window_batch
                ],
                arrow_schema,
            )

    packed_df = map_batches(
        docs.select("doc_id", monotonically_increasing_id().alias("row_id"), "text"),
        pack_partition,
        schema,
    )
    return packed_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, row_id, ids`` for each piece."""
    bytes_per_id = ID_TYPE.itemsize

    def with_ids(piece: Column) -> Column:
        byte_start = piece["offset"] * bytes_per_id + 1
        byte_length = piece["length"] * bytes_per_id
        return piece.withField(
            "ids", substring("ids", byte_start.cast("int"), byte_length.cast("int"))
        )

    pieces_df = sequences.select("sequence_id", inline(transform("pieces", with_ids)))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], ID_TYPE)
    for key_columns, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        encoded = encoder.encode(texts)
        ids_per_doc = np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
        )
        for *keys, ids in zip(
            key_columns["doc_id"].to_pylist(),
            key_columns["row_id"].to_pylist(),
            ids_per_doc,
            strict=True,
        ):
            yield Piece(*keys, len(ids) + 1, 0, np.concatenate([ids, end_token]))


def _pack_windows(
    documents: Iterable[Piece], length: int, max_gap: int
) -> Iterator[list[Piece]]:
    packer = SumOfSquaresPacker(length)
    for document in documents:
        yield from packer.add(document)
    yield from packer.close(max_gap)


def _build_sequence_record(
    window: list[Piece], length: int, pad_id: int
) -> dict[str, Any]:
    pieces, offset = [], 0
    for piece in window:
        pieces.append(
            (
                piece.doc_id,
                piece.row_id,
                piece.start,
                len(piece.ids),
                piece.doc_tokens,
                offset,
            )
        )
        offset += len(piece.ids)
    padding = np.full(
        0 if offset.bit_count() == 1 else length - offset, pad_id, ID_TYPE
    )
    ids = np.concatenate([*(piece.ids for piece in window), padding], dtype=ID_TYPE)
    return {"n_tokens": offset, "ids": ids.tobytes(), "pieces": pieces}
