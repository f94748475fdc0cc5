"""Per-partition solver for one alternating update step, for :mod:`corater.operators.alternating`."""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from corater.functions.parcels import find_run_starts, unpack_blocks

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOLUTION_SCHEMA = (
    "id bigint, n bigint, vector array<double>, lanes array<int>, is_split boolean"
)
CELLS_PER_BATCH = 2**14


class UpdateRule(NamedTuple):
    """Functions that compute an id's vector from its matrix cells. Both take and return one row per cell or id.

    ``terms`` takes the cells' counts, their totals and the other side's vectors. ``solve`` takes the ids' counts and
    their summed terms.
    """

    terms: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    solve: Callable[[np.ndarray, np.ndarray], np.ndarray]


def solve_partition(
    cell_blocks: pa.Table, vector_blocks: pa.Table, rule: UpdateRule
) -> pa.Table:
    """Solve for the vectors of one partition's ids, returning ``SOLUTION_SCHEMA`` rows.

    An id that spans several partitions (``is_split``) gets its partial sums in place of a vector.
    """
    cells, fixed_vectors = (
        unpack_blocks(blocks["parcel"].to_pylist())
        for blocks in (cell_blocks, vector_blocks)
    )
    cells = cells.sort_by([("id", "ascending"), ("other", "ascending")])
    row_ids, n, total, other_partition, is_split = (
        cells[name].to_numpy()
        for name in ("id", "n", "total", "other_lane", "is_split")
    )
    vectors = _to_matrix(fixed_vectors["vector"])
    vector_idx = pc.index_in(cells["other"], fixed_vectors["id"]).to_numpy()
    id_starts, results = find_run_starts(row_ids), []
    batch_starts = id_starts[find_run_starts(id_starts // CELLS_PER_BATCH)]
    for batch_idx in np.split(np.arange(len(row_ids)), batch_starts[1:]):
        ids, starts, id_codes = np.unique(
            row_ids[batch_idx], return_index=True, return_inverse=True
        )
        partial_ids, partial_sums = [], []
        for chunk_idx in np.split(
            batch_idx, range(CELLS_PER_BATCH, len(batch_idx), CELLS_PER_BATCH)
        ):
            run_starts = find_run_starts(row_ids[chunk_idx])
            partial_ids.append(row_ids[chunk_idx[run_starts]])
            partial_sums.append(
                np.add.reduceat(
                    rule.terms(
                        n[chunk_idx], total[chunk_idx], vectors[vector_idx[chunk_idx]]
                    ),
                    run_starts,
                )
            )
        sums = np.add.reduceat(
            np.concatenate(partial_sums), find_run_starts(np.concatenate(partial_ids))
        )
        counts = np.add.reduceat(n[batch_idx], starts)
        routes = np.unique(id_codes << 32 | other_partition[batch_idx])
        offsets = np.r_[find_run_starts(routes >> 32), len(routes)].astype(np.int32)
        target_partitions = pa.ListArray.from_arrays(offsets, routes.astype(np.int32))
        split_mask = is_split[batch_idx[starts]]
        solved_vectors = rule.solve(counts[~split_mask], sums[~split_mask])
        results.append(
            _build_solution_table(
                ids[~split_mask],
                counts[~split_mask],
                solved_vectors,
                target_partitions.filter(~split_mask),
                False,
            )
        )
        results.append(
            _build_solution_table(
                ids[split_mask],
                counts[split_mask],
                sums[split_mask],
                target_partitions.filter(split_mask),
                True,
            )
        )
    return pa.concat_tables(table for table in results if len(table))


def solve_split_id(partials: pa.Table, rule: UpdateRule) -> pa.Table:
    """Merge one split id's partial sums from all its partitions and solve, returning one ``SOLUTION_SCHEMA`` row."""
    n = partials["n"].to_numpy().sum(keepdims=True)
    sums = _to_matrix(partials["vector"]).sum(axis=0, keepdims=True)
    target_partitions = pa.array(
        [pc.list_flatten(partials["lanes"]).unique().to_pylist()], pa.list_(pa.int32())
    )
    return _build_solution_table(
        partials["id"].to_numpy()[:1], n, rule.solve(n, sums), target_partitions, False
    )


def _build_solution_table(
    ids: np.ndarray,
    n: np.ndarray,
    vectors: np.ndarray,
    target_partitions: pa.Array,
    is_split: bool,
) -> pa.Table:
    vector_column = pa.ListArray.from_arrays(
        np.arange(len(ids) + 1, dtype=np.int32) * vectors.shape[1], vectors.ravel()
    )
    return pa.table(
        {
            "id": ids,
            "n": n,
            "vector": vector_column,
            "lanes": target_partitions,
            "is_split": np.full(len(ids), is_split),
        }
    )


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)
