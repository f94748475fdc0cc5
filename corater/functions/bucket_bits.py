"""Bitmap-based detection of LSH bucket collisions within a tile, processing 64 pairs of sets per word.

Each set has a ``buckets`` list with one entry per band, where 0 means no bucket.
"""

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from corater.functions.blocks import SparseSets, jaccard_of, owner_pairs

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMNS_PER_BATCH = 2048


def compute_shared_bucket_bitmaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return, for each left row, a packed bitmap of the right rows that share a bucket with it in any band."""
    bitmaps = np.zeros((len(left), (len(right) + 63) // 64), "<u8")
    positions = np.arange(len(right), dtype=np.uint64)
    for left_buckets, right_buckets in zip(left.T, right.T, strict=True):
        bucket_keys, bucket_codes = np.unique(right_buckets, return_inverse=True)
        bucket_bitmaps = np.zeros((len(bucket_keys) + 1, bitmaps.shape[1]), "<u8")
        np.bitwise_or.at(
            bucket_bitmaps, (bucket_codes, positions // 64), 1 << positions % 64
        )
        idx = bucket_keys.searchsorted(left_buckets)
        bitmaps |= bucket_bitmaps[
            np.where(
                (bucket_keys.take(idx, mode="clip") == left_buckets)
                & (left_buckets != 0),
                idx,
                -1,
            )
        ]
    return bitmaps


def weigh_sharers(rows: pa.Table, columns: pa.Table, _: pa.Table) -> Iterator[list]:
    """Yield ``banding, total``: the sum of row ``copies`` times column ``weight`` over pairs that share a bucket."""
    for banding in pc.unique(rows["banding"]).to_pylist():
        left, right = (
            side.filter(pc.field("banding") == banding).sort_by("weight")
            for side in (rows, columns)
        )
        buckets = _to_matrix(left["buckets"])
        copies = left["copies"].to_numpy()
        total = 0
        for start in range(0, len(right), _COLUMNS_PER_BATCH):
            batch = right[start : start + _COLUMNS_PER_BATCH]
            bitmaps = compute_shared_bucket_bitmaps(
                buckets, _to_matrix(batch["buckets"])
            )
            weights = np.pad(batch["weight"].to_numpy(), (0, -len(batch) % 64))
            for bit in range(int(weights.max()).bit_length()):
                bit_plane = np.packbits(weights >> bit & 1, bitorder="little").view(
                    "<u8"
                )
                total += (
                    int(
                        copies
                        @ np.bitwise_count(bitmaps & bit_plane).sum(
                            axis=1, dtype=np.int64
                        )
                    )
                    << bit
                )
        yield [[banding], [total]]


def tally_true_pairs(
    rows: pa.Table, columns: pa.Table, _: pa.Table, threshold: float
) -> Iterator[list]:
    """Yield ``similarity, n_true, n_found`` for owner pairs whose similarity on listed members meets the threshold.

    ``bandings`` holds a set's buckets for each banding scheme. ``n_found`` counts, per scheme, the pairs that share a
    bucket, and is emitted in a separate row.
    """
    bandings = range(len(rows["bandings"][0]))
    buckets = [
        [
            _to_matrix(pc.list_element(side["bandings"], banding))
            for side in (rows, columns)
        ]
        for banding in bandings
    ]
    (row_sets, col_sets), n_true, n_found = (
        SparseSets.of(rows, columns),
        Counter(),
        [0] * len(bandings),
    )
    for col_slice, right in col_sets.blocks():
        bitmaps = [
            compute_shared_bucket_bitmaps(row_keys, col_keys[col_slice]).view(np.uint8)
            for row_keys, col_keys in buckets
        ]
        for row_slice, left in row_sets.blocks():
            similarity = jaccard_of(
                left.count_common(right), rows[row_slice], columns[col_slice]
            )
            n_pairs = owner_pairs(rows[row_slice], columns[col_slice]) * (
                similarity >= threshold
            )
            true_pairs = pa.table(
                {"similarity": similarity[n_pairs > 0], "n": n_pairs[n_pairs > 0]}
            )
            totals = (
                true_pairs.group_by("similarity", use_threads=False)
                .aggregate([("n", "sum")])
                .to_pydict()
            )
            n_true.update(dict(zip(totals["similarity"], totals["n_sum"], strict=True)))
            for banding, bitmap in enumerate(bitmaps):
                shares_bucket = np.unpackbits(
                    bitmap[row_slice], axis=1, count=right.n_sets, bitorder="little"
                )
                n_found[banding] += int(np.vdot(n_pairs, shares_bucket))
    yield [[None, *n_true], [0, *n_true.values()], [n_found, *[None] * len(n_true)]]


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)
