"""Connected components of a graph of any size, diameter and degree.

Each iteration range-partitions the edges, which colocates a node's neighbours but spreads a
high-degree node over several tasks. Each task contracts its edges, in bounded chunks, into stars
centred on the node with the minimum hash. Stars that share a node form the next iteration's graph,
which is smaller by a constant factor in expectation (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). The hash seed is reused while the graph shrinks quickly, since
the stars around a high-degree node then merge in one step; reseeding breaks up long chains. Every
iteration is materialized to shared storage, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    xxhash64,
)

from wellmart.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_EDGES = 1_000_000
# Reseed the hash after an iteration that leaves more than this fraction of the edges.
_SLOW_CONTRACTION_RATIO = 0.5


def with_connected_components(
    df: DataFrame, node_col: str, edges_df: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's node.

    ``edges_df`` must have two non-null columns of the same type as ``node_col``. Each component
    is labelled with one of its nodes.
    """
    labels_df = None
    for mapping_df in reversed(list(_iter_contractions(edges_df, chunk_edges))):
        labels_df = mapping_df if labels_df is None else _relabel(mapping_df, labels_df)
    return _relabel(df.withColumn("component", col(node_col)), labels_df)


def _relabel(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        labels_df.toDF("component", "_merged_into"), "component", "left"
    )
    return joined_df.withColumn(
        "component", coalesce("_merged_into", "component")
    ).select(df.columns)


def _iter_contractions(edges_df: DataFrame, chunk_edges: int) -> Iterator[DataFrame]:
    """Yield each iteration's mapping from every remaining ``node`` to its ``component``."""
    node_type = edges_df.dtypes[0][1]
    seed, prev_edge_count = 0, math.inf
    while True:
        stars_df = (
            edges_df.toDF("a", "b")
            .filter("a != b")
            .selectExpr("stack(2, a, b, b, a) AS (node, other)")
            .repartitionByRange("node", "other")
            .sortWithinPartitions("node", "other")
            .withColumn("node_hash", xxhash64("node", lit(seed)))
            .withColumn("other_hash", xxhash64("other", lit(seed)))
            .mapInArrow(
                partial(_contract_partition, chunk_edges=chunk_edges),
                f"node {node_type}, centre {node_type}, centre_hash bigint",
            )
        )
        # A node has one centre for each chunk in which it occurs.
        contracted_df = materialize(
            stars_df.groupBy("node").agg(
                min_by("centre", "centre_hash").alias("component"),
                collect_set("centre").alias("centres"),
            )
        )
        yield contracted_df.select("node", "component")
        edges_df = contracted_df.select("component", explode("centres").alias("centre"))
        edges_df = edges_df.filter("component != centre")
        if not (edge_count := edges_df.count()):
            return
        seed += edge_count > prev_edge_count * _SLOW_CONTRACTION_RATIO
        edges_df = edges_df.distinct()
        prev_edge_count = edge_count


def _contract_partition(
    batches: Iterable[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        while num_rows >= chunk_edges:
            table = pa.Table.from_batches(buffer)
            yield _contract(table.slice(0, chunk_edges))
            buffer = table.slice(chunk_edges).to_batches()
            num_rows = num_rows - chunk_edges
    if num_rows:
        yield _contract(pa.Table.from_batches(buffer))


def _contract(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to the centre of its chunk-local component."""
    num_edges = edges.num_rows
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [edges["node_hash"].to_numpy(), edges["other_hash"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    ranks = np.argsort(hash_order)[codes]
    centres = _min_component_labels(ranks[:num_edges], ranks[num_edges:], len(nodes))
    return pa.record_batch(
        {
            "node": nodes,
            "centre": nodes.take(centres),
            "centre_hash": hashes[hash_order][centres],
        }
    )


def _min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return each node's smallest reachable node index, using hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent
