"""Per-user statistics over rated pairs whose rows are contiguous by user, for :mod:`corater.operators.matrix`."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from corater.functions.parcels import rebatch_by_size

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN_FIELDS = "user bigint, degree bigint, user_mean double, is_edge boolean"


def with_run_figures(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Replace the unique ``row`` column with the ``RUN_FIELDS`` of each ``user_id`` run, per chunk of ``n_bytes``.

    ``user`` is the run's first ``row`` value, and ``user_mean`` is set only on that row. A run at a chunk boundary may
    continue in another chunk, so its statistics are provisional.
    """
    for chunk in rebatch_by_size(batches, n_bytes):
        user_ids = chunk["user_id"].combine_chunks()
        is_run_start = np.r_[
            True,
            pc.not_equal(user_ids[1:], user_ids[:-1]).to_numpy(zero_copy_only=False),
        ]
        starts, run_ids = np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1
        sum_stars, n_ratings = (
            np.add.reduceat(chunk[name].to_numpy(), starts)
            for name in ("sum_stars", "n_ratings")
        )
        run_stats = {
            "user": pa.array(chunk["row"].to_numpy()[starts][run_ids]),
            "degree": pa.array(np.bincount(run_ids)[run_ids]),
            "user_mean": pa.array((sum_stars / n_ratings)[run_ids], mask=~is_run_start),
            "is_edge": pa.array((run_ids == 0) | (run_ids == run_ids[-1])),
        }
        for name, column in run_stats.items():
            chunk = chunk.append_column(name, column)
        yield from chunk.drop_columns("row").to_batches()
