"""Compressed columnar blocks for shuffling rows to the logical partitions of :mod:`corater.operators.lanes`."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``n_bytes``, so that task memory does not grow with partition size."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= n_bytes:
            yield pa.Table.from_batches(buffered).combine_chunks()
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def pack(rows: pa.Table) -> bytes:
    """Serialize rows into one Arrow IPC block, byte-shuffling numeric columns for better compression."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    columns = [
        _byte_shuffle(pa.concat_arrays(column.chunks), back=False)
        for column in rows.columns
    ]
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(pa.record_batch(columns, schema=rows.schema))
    return sink.getvalue().to_pybytes()


def unpack_blocks(
    blocks: Iterable[bytes], select: Callable[[pa.Table], pa.Table] | None = None
) -> pa.Table | None:
    """Deserialize and concatenate blocks in order, applying ``select`` to each if given; None if there are no blocks."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    decoded = (
        pa.table(
            [_byte_shuffle(column, back=True) for column in batch.columns],
            schema=batch.schema,
        )
        for block in blocks
        for batch in pa.ipc.open_stream(block, options=options)
    )
    tables = list(map(select, decoded) if select else decoded)
    return pa.concat_tables(tables).combine_chunks() if tables else None


def to_listed_lanes(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Replicate each row to every partition listed in its ``lanes`` column."""
    partition_ids = rows["lanes"].combine_chunks()
    payload = rows.drop_columns("lanes")
    parent_idx = pc.list_parent_indices(partition_ids).to_numpy()
    return (
        (partition_id, payload.take(parent_idx[idx]))
        for partition_id, idx in group_indices_by_value(
            partition_ids.flatten().to_numpy()
        )
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    boundaries = [*find_run_starts(values[order]), len(order)]
    return (
        (int(values[order[start]]), order[start:stop])
        for start, stop in pairwise(boundaries)
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.diff(values, prepend=values[:1] - 1))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def _byte_shuffle(values: pa.Array, back: bool) -> pa.Array:
    """Group the bytes of numeric values by byte position, or undo that if ``back``. The array must not be sliced."""
    dtype = values.type
    buffers = values.buffers()[: values.type.num_buffers]
    if pa.types.is_struct(dtype) or pa.types.is_list(dtype):
        children = (
            map(values.field, range(dtype.num_fields))
            if pa.types.is_struct(dtype)
            else [values.values]
        )
        return pa.Array.from_buffers(
            dtype,
            len(values),
            buffers,
            children=[_byte_shuffle(child, back) for child in children],
        )
    if not len(values) or not (
        pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
    ):
        return values
    shape = (dtype.byte_width, len(values)) if back else (len(values), dtype.byte_width)
    transposed = (
        np.frombuffer(buffers[1], np.uint8, len(values) * dtype.byte_width)
        .reshape(shape)
        .T.tobytes()
    )
    return pa.Array.from_buffers(
        dtype, len(values), [buffers[0], pa.py_buffer(transposed)]
    )
