"""Top-k neighbour selection for the requests in one partition, for :mod:`corater.operators.neighbourhoods`."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from corater.functions.measures import ZERO_TOLERANCE
from corater.functions.parcels import group_indices_by_value, concat_ranges
from corater.functions.validity import MAX_STARS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEIGHTS_PER_BATCH = 2**17


def to_asking_lanes(
    histories: pa.Table | None, askers: pa.Table | None
) -> Iterator[tuple[int, pa.Table]]:
    """Replicate each user's ratings, stored contiguously, to every partition that requests them.

    ``askers`` holds the distinct ``lane, user`` pairs, where ``lane`` is the requesting partition.
    """
    if histories is None or askers is None:
        return
    histories = histories.sort_by([("user", "ascending"), ("neighbour", "ascending")])
    rater, (partition_ids, user) = histories["user"].to_numpy(), _get_sorted_columns(
        askers, ["lane", "user"], ["user"]
    )
    starts = rater.searchsorted(user)
    stops = rater.searchsorted(user, "right")
    for partition_id, user_idx in group_indices_by_value(partition_ids):
        if len(
            history_idx := concat_ranges(
                starts[user_idx], stops[user_idx] - starts[user_idx]
            )
        ):
            yield partition_id, histories.take(history_idx)


def heaviest_neighbours(
    requests: pa.Table | None,
    histories: pa.Table | None,
    links: pa.Table | None,
    k: int,
    min_commons: Sequence[int],
) -> Iterator[list]:
    """Yield ``user, item, min_common, rank_no, neighbour, stars, weight`` for each request's top ``k`` neighbours.

    Weights and ranking match :func:`corater.operators.item_cf.weight` and ``select_top_neighbours``.
    """
    if requests is None or histories is None:
        return
    user, item, mean = _get_sorted_columns(requests, ["user", "item", "mean"], ["item"])
    rater, neighbour, stars, all_stars, n_rated = _get_sorted_columns(
        histories,
        ["user", "neighbour", "stars", "all_stars", "n_rated"],
        ["user", "neighbour"],
    )
    neighbour_mean = all_stars / n_rated
    item_keys, neighbour_keys, link_keys, n_common, correlation, is_dropped = (
        _index_links(links, item, neighbour)
    )
    for request_idx, history_idx in _iter_history_blocks(
        rater.searchsorted(user), rater.searchsorted(user, "right")
    ):
        lookup_keys = item_keys[request_idx, None] | neighbour_keys[history_idx]
        link_idx = link_keys.searchsorted(lookup_keys)
        n_shared = np.where(link_keys[link_idx] == lookup_keys, n_common[link_idx], -1)
        fallback_weights = (
            MAX_STARS - np.abs(mean[request_idx, None] - neighbour_mean[history_idx])
        ) / MAX_STARS
        fallback_weights[np.abs(fallback_weights) <= ZERO_TOLERANCE] = 0.0
        for min_common in min_commons:
            is_linked = n_shared >= min_common
            weights = np.where(is_linked, correlation[link_idx], fallback_weights)
            dropped = is_linked & is_dropped[link_idx]
            # Rank NaN weights highest, as Spark does. NumPy sorts NaN last, so use it as the key for dropped neighbours.
            sort_keys = np.where(
                dropped,
                np.nan,
                np.where(np.isnan(weights), -np.inf, -np.rint(weights * 1e9)),
            )
            top_k = np.argsort(sort_keys, axis=1, kind="stable")[:, :k]
            row_idx, rank = np.nonzero(~np.take_along_axis(dropped, top_k, axis=1))
            request = request_idx[row_idx]
            selected = (row_idx, top_k[row_idx, rank])
            rank_columns = [
                user[request],
                item[request],
                np.full(len(row_idx), min_common),
                rank + 1,
            ]
            yield [
                *rank_columns,
                neighbour[history_idx[selected]],
                stars[history_idx[selected]],
                weights[selected],
            ]


def heaviest_links(
    requests: pa.Table | None,
    histories: pa.Table | None,
    links: pa.Table | None,
    k: int,
) -> Iterator[list]:
    """Yield ``user, item, stars, weight`` for each request's top ``k`` linked neighbours by unrounded weight."""
    if requests is None or histories is None or links is None:
        return
    user, item = _get_sorted_columns(requests, ["user", "item"], ["item"])
    rater, neighbour, stars = _get_sorted_columns(
        histories, ["user", "neighbour", "stars"], ["user", "neighbour"]
    )
    item_keys, neighbour_keys, link_keys, _, weight, _ = _index_links(
        links.rename_columns({"weight": "correlation"}), item, neighbour
    )
    for request_idx, history_idx in _iter_history_blocks(
        rater.searchsorted(user), rater.searchsorted(user, "right")
    ):
        lookup_keys = item_keys[request_idx, None] | neighbour_keys[history_idx]
        link_idx = link_keys.searchsorted(lookup_keys)
        is_linked = link_keys[link_idx] == lookup_keys
        top_k = np.argsort(
            np.where(is_linked, -weight[link_idx], np.inf), axis=1, kind="stable"
        )[:, :k]
        row_idx, rank = np.nonzero(np.take_along_axis(is_linked, top_k, axis=1))
        selected = row_idx, top_k[row_idx, rank]
        yield [
            user[request_idx[row_idx]],
            item[request_idx[row_idx]],
            stars[history_idx[selected]],
            weight[link_idx[selected]],
        ]


def _get_sorted_columns(
    rows: pa.Table, select_cols: list[str], sort_cols: list[str]
) -> list[np.ndarray]:
    order = np.lexsort([rows[name].to_numpy() for name in reversed(sort_cols)])
    return [rows[name].to_numpy()[order] for name in select_cols]


def _iter_history_blocks(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch requests by history length, yielding their indices and a matrix with one row of history indices each."""
    for history_length, requests in group_indices_by_value(stops - starts):
        batch_size = max(1, WEIGHTS_PER_BATCH // max(1, history_length))
        for request_idx in np.split(
            requests, range(batch_size, len(requests), batch_size)
        ):
            yield request_idx, starts[request_idx, None] + np.arange(history_length)


def _index_links(
    links: pa.Table | None, item: np.ndarray, neighbour: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the item and neighbour halves of the composite join key, then the sorted link keys and their measures.

    The last link is a sentinel that matches no pair.
    """
    dtypes = {
        "item": np.int64,
        "neighbour": np.int64,
        "n_common": np.int64,
        "correlation": np.float64,
    }
    links = links or pa.table(
        {name: np.empty(0, dtype) for name, dtype in dtypes.items()}
    )

    def encode_ids(ids: np.ndarray, name: str) -> list[np.ndarray]:
        return np.split(
            np.unique(np.r_[ids, links[name].to_numpy()], return_inverse=True)[1],
            [len(ids)],
        )

    (row, link_row), (column, link_column) = encode_ids(item, "item"), encode_ids(
        neighbour, "neighbour"
    )
    link_keys = np.r_[link_row << 32 | link_column, np.iinfo(np.int64).max]
    order = np.argsort(link_keys)
    measures = (links["n_common"], links["correlation"], links["correlation"].is_null())
    return (
        row << 32,
        column,
        link_keys[order],
        *(np.pad(measure.to_numpy(), (0, 1))[order] for measure in measures),
    )
