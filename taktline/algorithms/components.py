"""Connected components by iterative graph contraction.

In each iteration, every task computes the components of its own edge partition, and every node is
assigned the lowest-hash representative found for it in any partition. Edges between different
representatives form the next, smaller graph. The hash is salted per iteration, so even a long chain
shrinks by a constant factor each time (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). No component has to fit in a single task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from taktline.execution import materialize

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def update_component_roots(
    roots: np.ndarray, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return a copy of ``roots``, the smallest node in each node's component, updated with the given edges."""
    roots = roots.copy()
    while (roots_differ := roots[source] != roots[target]).any():
        source = roots[source[roots_differ]]
        target = roots[target[roots_differ]]
        np.minimum.at(roots, np.maximum(source, target), np.minimum(source, target))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in an edge partition to the lowest-hash node of its component within that partition."""
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    edges = pa.Table.from_batches(non_empty_batches)
    endpoints = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    endpoint_ids = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoint_ids] = np.concatenate(
        [edges["source_hash"].to_numpy(), edges["target_hash"].to_numpy()]
    )
    hash_order = np.argsort(hashes, kind="stable")
    roots = update_component_roots(
        np.arange(len(hashes)), *np.argsort(hash_order)[endpoint_ids].reshape(2, -1)
    )
    nodes = endpoints.dictionary.take(hash_order)
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(roots),
            "root_hash": hashes[hash_order][roots],
        }
    )


def _compute_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` that has an edge to a representative node it is connected to, as ``component``."""
    node_type = edges.schema["source"].dataType.simpleString()
    hashed = edges.selectExpr(
        "*",
        *(
            f"xxhash64({iteration}, {col}) AS {col}_hash"
            for col in ("source", "target")
        ),
    )
    local_roots = hashed.mapInArrow(
        _contract_partition, f"node {node_type}, root {node_type}, root_hash bigint"
    )
    return local_roots.groupBy("node").agg(
        min_by("root", "root_hash").alias("component")
    )


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    mapping = representatives.toDF(column, "moved_to")
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("moved_to", column))
        .select(*df.columns)
    )


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Label the connected components of an undirected graph with string or integer ``source`` and ``target``.

    Returns ``node`` and ``component``, a representative node shared by all members of the component.
    Nodes that have only self-loops are excluded. Edges are counted before each iteration; once at most
    ``edges_per_task`` remain, contraction stops and the graph is solved in a single partition.
    """
    mappings: list[DataFrame] = []
    remaining = materialize(edges.select("source", "target").filter("source != target"))
    while remaining.count() > edges_per_task:
        bidirectional = remaining.selectExpr(
            "stack(2, source, target, target, source) AS (source, target)"
        )
        # Rebalancing co-locates a node's edges, unless there are too many for one task.
        mappings.append(
            materialize(
                _compute_representatives(
                    bidirectional.hint("rebalance", "source"), len(mappings)
                )
            )
        )
        contracted = _relabel(
            _relabel(remaining, "source", mappings[-1]), "target", mappings[-1]
        )
        remaining = materialize(contracted.filter("source != target").distinct())

    # Apply the mappings in reverse order so that each join is only as large as that iteration's graph.
    labels = materialize(_compute_representatives(remaining.coalesce(1), len(mappings)))
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels
