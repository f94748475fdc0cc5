"""Range-partitioned aggregation of ratings by pair and by business, for :mod:`corater.operators.matrix`.

``cuts`` is a sorted table of range boundaries: the inclusive lower bound of every id range except the first.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from corater.functions.parcels import group_indices_by_value, find_run_starts

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEM_TOTALS_FIELDS = "item bigint, size bigint, all_stars double, n_repeats bigint"
KEYS_PER_RANGE = 2**32

_PAIR_KEY_COLUMNS = ["user_id", "business_id"]
_SUM_COLUMNS = ["n_ratings", "sum_stars"]


def to_ranges(rows: pa.Table, cuts: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Partition rows by id range. Sorting keeps equal ids adjacent, so repeated ids compress well."""
    rows = sort_rows(rows, cuts.column_names)
    return (
        (range_id, rows.take(indices))
        for range_id, indices in group_indices_by_value(_assign_range_ids(rows, cuts))
    )


def pairs_to_ranges(
    ratings: pa.Table, cuts: pa.Table
) -> Iterator[tuple[int, pa.Table]]:
    """Like :func:`to_ranges`, but pre-aggregate by pair so that a hot pair cannot skew its partition."""
    return to_ranges(_merge_duplicate_ratings(ratings), cuts)


def whole_pairs(ratings: pa.Table) -> Iterator[list]:
    """Yield the :func:`corater.operators.matrix.aggregate_by_pair` rows for one range.

    A row with a null ``line_no`` never counts as the latest rating.
    """
    pairs = _merge_duplicate_ratings(ratings)
    stars = pc.if_else(pairs["line_no"].is_valid(), pairs["stars"], None)
    yield [
        *pairs.select(_PAIR_KEY_COLUMNS).columns,
        stars,
        *pairs.select(_SUM_COLUMNS).columns,
    ]


def with_totals(pairs: pa.Table, cuts: pa.Table) -> Iterator[list]:
    """Append ``ITEM_TOTALS_FIELDS`` to all pairs in a range, keeping ``business_id`` only on each business's first row.

    ``item`` is a surrogate key that preserves the id order. A range's first key is reserved for its lower boundary.
    """
    pairs = sort_rows(pairs, ["business_id", "user"])
    encoded_ids = pairs["business_id"].combine_chunks().dictionary_encode()
    codes = encoded_ids.indices.to_numpy().astype(np.int64)
    starts = find_run_starts(codes)
    sizes = np.bincount(codes)
    n_ratings, all_stars = (
        np.add.reduceat(pairs[name].to_numpy(), starts) for name in _SUM_COLUMNS
    )
    item_keys = _assign_range_ids(pairs[:1], cuts)[0] * KEYS_PER_RANGE + 1 + codes
    first_row_ids = encoded_ids.dictionary.take(
        pa.array(codes, mask=starts[codes] != np.arange(len(codes)))
    )
    pairs = pairs.set_column(
        pairs.column_names.index("business_id"), "business_id", first_row_ids
    )
    yield [
        *pairs.columns,
        item_keys,
        sizes[codes],
        all_stars[codes],
        (n_ratings - sizes)[codes],
    ]


def sort_rows(rows: pa.Table, sort_cols: list[str]) -> pa.Table:
    """Sort rows in Spark's default order: ascending, nulls first."""
    return rows.take(_sort_indices(rows, sort_cols))


def _merge_duplicate_ratings(ratings: pa.Table) -> pa.Table:
    """Keep each pair's latest row by ``line_no``, with ``_SUM_COLUMNS`` summed over all of the pair's rows."""
    ratings = sort_rows(ratings, [*_PAIR_KEY_COLUMNS, "line_no"])
    key_changes = (
        pc.not_equal(ratings[name][1:], ratings[name][:-1]).to_numpy()
        for name in _PAIR_KEY_COLUMNS
    )
    last_indices = np.flatnonzero(np.r_[np.logical_or(*key_changes), True])
    pairs = ratings.drop_columns(_SUM_COLUMNS).take(last_indices)
    for name in _SUM_COLUMNS:
        pairs = pairs.append_column(
            name,
            [
                np.add.reduceat(
                    ratings[name].to_numpy(), np.r_[0, last_indices[:-1] + 1]
                )
            ],
        )
    return pairs


def _assign_range_ids(rows: pa.Table, cuts: pa.Table) -> np.ndarray:
    """Return each row's range id, the number of boundaries at or below it. ``rows`` must be sorted."""
    ids = rows.select(cuts.column_names)
    is_boundary = _sort_indices(
        pa.concat_tables([cuts.cast(ids.schema), ids]), cuts.column_names
    ).to_numpy() < len(cuts)
    return np.cumsum(is_boundary)[~is_boundary]


def _sort_indices(rows: pa.Table, sort_cols: list[str]) -> pa.Array:
    return pc.sort_indices(
        rows.combine_chunks(),
        [(name, "ascending") for name in sort_cols],
        null_placement="at_start",
    )
