"""Candidate pair generation for the sets owned by one partition, for :mod:`corater.operators.lane_products`."""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from corater.functions.parcels import (
    group_indices_by_value,
    concat_ranges,
    find_run_starts,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_LANE = -1
TERMS_PER_BATCH = 2**17


def to_owning_lanes(cells: pa.Table, n_turns: int) -> Iterator[tuple[int, pa.Table]]:
    """Send each member's sorted posting list once to each owning partition, starting at that partition's first entry.

    ``cells`` must contain every entry of its members. ``slot`` encodes an entry's partition and pass (``turn``).
    Members with no ``in_focus`` entry are skipped.
    """
    entries = cells.filter(
        pc.is_in(cells["member"], cells["member"].filter(cells["in_focus"]).unique())
    )
    if not len(entries):
        return
    entries = entries.sort_by(
        [(name, "ascending") for name in ("member", "is_large", "size", "item")]
    )
    starts = find_run_starts(
        entries["member"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    lengths = np.diff(starts, append=len(entries))
    (partition_ids, pass_ids), payload = np.divmod(
        entries["slot"].to_numpy(), n_turns
    ), entries.drop_columns(["member", "slot"])
    ends = np.repeat(starts + lengths, lengths)
    for partition_id, owner_idx in group_indices_by_value(partition_ids):
        if partition_id != NO_LANE:
            indices = _get_owner_suffix_indices(owner_idx, ends[owner_idx])
            turn = pa.array(
                pass_ids[indices].astype(np.int8),
                mask=partition_ids[indices] != partition_id,
            )
            is_last = pa.array(indices + 1 == ends[indices])
            yield partition_id, payload.take(indices).append_column(
                "turn", turn
            ).append_column("is_last", is_last)


def in_turn(entries: pa.Table, turn: int) -> pa.Table:
    """Flag the entries that own pairs in this pass as ``owns``, and trim each posting list to start at its first one."""
    is_owner = pc.equal(entries["turn"], turn).fill_null(False)
    owner_idx, last_idx = (
        np.flatnonzero(flags.to_numpy()) for flags in (is_owner, entries["is_last"])
    )
    return entries.append_column("owns", is_owner).take(
        _get_owner_suffix_indices(
            owner_idx, last_idx[last_idx.searchsorted(owner_idx)] + 1
        )
    )


def hopeful_pairs(
    entries: pa.Table,
    carried: list[str],
    min_common: int,
    share: float,
    only_asked: bool = False,
) -> Iterator[list]:
    """Yield candidate pairs of an owner and a later set: their ``carried`` columns, overlap and common members' values.

    A pair is pruned if its overlap upper bound, which includes ``n_withheld`` members, is below ``min_common`` or below
    ``share`` of the two sizes combined. With ``only_asked``, it is also pruned unless some common member has a null
    value on exactly one side.
    """
    codes = entries["item"].combine_chunks().dictionary_encode().indices.to_numpy()
    sizes = entries["size"].to_numpy()
    n_withheld = entries["n_withheld"].to_numpy()
    payload = entries.select(carried)
    is_request = entries["value"].is_null().to_numpy() if only_asked else None
    for left_idx, right_idx in _iter_pair_indices(entries, codes):
        pair_keys = codes[left_idx].astype(np.int64) << 32 | codes[right_idx]
        order = np.argsort(pair_keys)
        starts = find_run_starts(pair_keys[order])
        n_common = np.diff(starts, append=len(pair_keys))
        left = left_idx[order[starts]]
        right = right_idx[order[starts]]
        min_overlap = np.maximum(
            min_common, np.floor(share * (sizes[left] + sizes[right]))
        )
        is_candidate = (
            n_common + np.minimum(n_withheld[left], n_withheld[right]) >= min_overlap
        )
        if only_asked:
            is_candidate &= np.logical_or.reduceat(
                (is_request[left_idx] != is_request[right_idx])[order], starts
            )
        columns = [
            *payload.take(left[is_candidate]).columns,
            *payload.take(right[is_candidate]).columns,
            n_common[is_candidate],
        ]
        if "value" in entries.column_names:
            term_idx, offsets = order[np.repeat(is_candidate, n_common)], np.r_[
                0, np.cumsum(n_common[is_candidate])
            ].astype(np.int32)
            values = (
                entries["value"].take(side[term_idx]).combine_chunks()
                for side in (left_idx, right_idx)
            )
            columns += [pa.ListArray.from_arrays(offsets, side) for side in values]
        yield columns


def sum_runs(
    batches: Iterable[pa.RecordBatch], terms: list[str]
) -> Iterator[pa.RecordBatch]:
    """Reduce each run of rows to its ``is_last`` row, summing the ``terms`` columns. A run may span batches."""
    carry_over: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*carry_over, batch])
        ends = np.flatnonzero(np.r_[rows["is_last"].to_numpy()[:-1], True])
        aggregated = rows.take(ends)
        for name in terms:
            sums = np.add.reduceat(
                rows[name].fill_null(0).to_numpy(), np.r_[0, ends[:-1] + 1]
            )
            aggregated = aggregated.set_column(
                rows.column_names.index(name), rows.field(name), pa.array(sums)
            )
        carry_over = aggregated.filter(pc.invert(aggregated["is_last"])).to_batches()
        yield from aggregated.filter(aggregated["is_last"]).to_batches()


def _get_owner_suffix_indices(
    owner_idx: np.ndarray, list_ends: np.ndarray
) -> np.ndarray:
    """Return the indices from each posting list's first owner to its end, given every owner's index and list end."""
    first_owners = find_run_starts(list_ends)
    return concat_ranges(owner_idx[first_owners], (list_ends - owner_idx)[first_owners])


def _iter_pair_indices(
    entries: pa.Table, codes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices pairing each owning entry with itself and every later entry in its posting list.

    An owner is never split across batches.
    """
    owner_idx, last_idx = (
        np.flatnonzero(entries[flag].to_numpy()) for flag in ("owns", "is_last")
    )
    order = np.argsort(codes[owner_idx], kind="stable")
    owner_idx, lengths = (
        owner_idx[order],
        (last_idx[last_idx.searchsorted(owner_idx)] + 1 - owner_idx)[order],
    )
    owner_starts = find_run_starts(codes[owner_idx])
    batch_starts = owner_starts[
        find_run_starts((np.cumsum(lengths) - lengths)[owner_starts] // TERMS_PER_BATCH)
    ]
    for start, stop in pairwise([*batch_starts, len(owner_idx)]):
        yield np.repeat(owner_idx[start:stop], lengths[start:stop]), concat_ranges(
            owner_idx[start:stop], lengths[start:stop]
        )
