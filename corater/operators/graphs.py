"""Connected components and k-cores of graphs with 64-bit node ids. Both algorithms iterate until convergence."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from corater.functions.kernels import label_connected_components, peel
from corater.functions.parcels import rebatch_by_size
from corater.sources.workspace import materialize

# Size in bytes of each batch of arcs that a task processes, regardless of partition size.
BYTES_AT_ONCE = 16 * 1024**2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node of a two-column edge list. A component's id is one of its node ids.

    Each iteration merges the nodes connected within a task and then contracts the graph. The graph shrinks by a
    constant factor, so even a path graph needs only logarithmically many iterations (randomised contraction:
    Bögeholz, Brand and Todor, ICDE 2020).
    """
    edges = materialize(edges.toDF("node", "other").where(col("node") != col("other")))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = materialize(_merge_within_partitions(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping, "node")
            .join(mapping.toDF("other", "other_component"), "other")
            .where(col("component") != col("other_component"))
            .select(
                least("component", "other_component"),
                greatest("component", "other_component"),
            )
            .toDF("node", "other")
            .distinct()
        )
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = materialize(
            mapping.join(
                components.toDF("component", "final"), "component", "left"
            ).select("node", coalesce("final", "component").alias("component"))
        )
    return components


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node that it is connected to within any single batch of arcs."""

    def label_batch(arcs: pd.DataFrame) -> dict[str, np.ndarray]:
        nodes, first_idx, endpoints = np.unique(
            np.concatenate([arcs.node, arcs.other]),
            return_index=True,
            return_inverse=True,
        )
        hash_order = np.argsort(
            np.concatenate([arcs.node_hash, arcs.other_hash])[first_idx], kind="stable"
        )
        src, dst = np.split(np.argsort(hash_order)[endpoints], 2)
        nodes = nodes[hash_order]
        return {
            "node": nodes,
            "component": nodes[label_connected_components(len(nodes), src, dst)],
        }

    def hash_col(name: str) -> Column:
        return xxhash64(lit(seed), name)

    arcs = _rebalance_by_node(_to_directed_arcs(edges)).withColumns(
        {"node_hash": hash_col("node"), "other_hash": hash_col("other")}
    )
    return (
        _map_arc_batches(arcs, label_batch, "node bigint, component bigint")
        .groupBy("node")
        .agg(min_by("component", hash_col("component")).alias("component"))
    )


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return ``node, degree`` for the k-core, the largest subgraph in which every degree is at least ``k``.

    ``edges`` must be distinct. In each iteration, every task peels as many nodes as its local edges allow, and all
    peeled nodes are then removed from the graph. A cascade of removals therefore needs another iteration only when
    it crosses from one task to another.
    """
    edges = materialize(edges.toDF("node", "other"))
    while True:
        degrees = materialize(
            _to_directed_arcs(edges).groupBy("node").agg(count("*").alias("degree"))
        )
        if degrees.where(col("degree") < k).isEmpty():
            return degrees
        peeled = materialize(_peel_within_partitions(edges, degrees, k))
        edges = materialize(
            edges.join(peeled.toDF("other"), "other", "left_anti").join(
                peeled, "node", "left_anti"
            )
        )


def _peel_within_partitions(edges: DataFrame, degrees: DataFrame, k: int) -> DataFrame:
    def peel_batch(arcs: pd.DataFrame) -> dict[str, np.ndarray]:
        nodes, first_idx, endpoints = np.unique(
            np.r_[arcs.node, arcs.other], return_index=True, return_inverse=True
        )
        low, high = np.sort(endpoints.reshape(2, -1), axis=0)
        distinct_edges = np.divmod(np.unique(low * len(nodes) + high), len(nodes))
        return {
            "node": nodes[
                peel(
                    np.r_[arcs.degree, arcs.other_degree][first_idx], *distinct_edges, k
                )
            ]
        }

    arcs = (
        _to_directed_arcs(edges)
        .join(degrees.toDF("other", "other_degree"), "other")
        .join(degrees, "node")
    )
    return _map_arc_batches(
        _rebalance_by_node(arcs), peel_batch, "node bigint"
    ).distinct()


def _rebalance_by_node(arcs: DataFrame) -> DataFrame:
    """Co-locate each node's arcs, while letting the rebalance hint split partitions skewed by high-degree nodes."""
    return arcs.hint("rebalance", "node").sortWithinPartitions("node")


def _map_arc_batches(
    arcs: DataFrame,
    batch_fn: Callable[[pd.DataFrame], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to size-bounded batches of arcs. It must be correct for any subset of the arcs."""
    batch_bytes = BYTES_AT_ONCE

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, batch_bytes):
            result = batch_fn(batch.to_pandas(use_threads=False))
            yield pa.record_batch(
                {name: nodes.astype(np.int64) for name, nodes in result.items()}
            )

    return arcs.mapInArrow(process_partition, schema)


def _to_directed_arcs(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )
