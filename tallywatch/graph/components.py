"""Connected components, for arbitrary edge lists and for the message graph.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). It needs a logarithmic number of iterations even on a long path, and the graph
shrinks with every iteration.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.graph.links import build_message_edges
from tallywatch.operators.skew import KeySalter, salted_join
from tallywatch.storage import materialize


def message_graph_components(
    messages: DataFrame, chunk_size: int = 1_000_000
) -> DataFrame:
    """Return each user's ``component``, identified by its smallest user id, and its size."""
    edges = build_message_edges(messages).select("user_id", "peer")
    return connected_components(edges, chunk_size).withColumnRenamed("node", "user_id")


def connected_components(edges: DataFrame, chunk_size: int = 1_000_000) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node id) and ``component_size``.

    ``edges`` must have two integer columns and is scanned multiple times. A self-loop or an edge
    to null adds the node without connecting it to anything. Each task holds about ``chunk_size``
    edges in memory at a time.
    """
    edges = edges.toDF("one", "other")
    nodes = (
        edges.select(F.explode(F.array("one", "other")).alias("node"))
        .dropna()
        .distinct()
    )
    labels = materialize(
        _label_components(nodes, _drop_self_loops(edges), chunk_size), "labels"
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(labels, components, "label").drop("label")


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in the component of each of the ``num_nodes`` nodes.

    Vectorized union-find: attach each root to a smaller one, then apply path compression.
    """
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        endpoint_roots = parent[src], parent[dst]
        np.minimum.at(parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _label_components(nodes: DataFrame, edges: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each node a ``label``: the id of a representative node of its component."""
    label_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        label_mappings.append(
            materialize(
                _assign_local_labels(edges, len(label_mappings), chunk_size), "labels"
            )
        )
        edges = materialize(_contract_graph(edges, label_mappings[-1]), "contracted")
    if not label_mappings:
        return nodes.withColumn("label", F.col("node"))

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = salted_join(
            mapping, labels.toDF("label", "final"), "label", "left"
        ).select("node", F.coalesce("final", "label").alias("label"))
    return nodes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _assign_local_labels(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Label each node with the minimum-hash node reachable within any single chunk of edges.

    A node's component within a chunk includes its neighbours there and often many more nodes, so
    each iteration contracts at least as much as considering only direct neighbours would.
    """

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            next_batches = itertools.islice(
                batches, chunk_size // max(len(first_batch), 1)
            )
            buffered = pa.Table.from_batches(
                [first_batch, *next_batches]
            ).combine_chunks()
            yield from map(_label_chunk, buffered.to_batches(chunk_size))

    def hash_node(column_name: str) -> Column:
        return F.xxhash64(F.lit(seed), column_name)

    return (
        edges.select("one", "other", hash_node("one"), hash_node("other"))
        .mapInArrow(label_chunks, "node bigint, label bigint")
        .groupBy("node")
        .agg(F.min_by("label", hash_node("label")).alias("label"))
    )


def _label_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate(chunk.columns[:2])
    hashes = np.concatenate(chunk.columns[2:])
    # xxhash64 is collision-free on 64-bit integers, so this indexes the nodes in hash order.
    _, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = find_component_roots(*np.split(node_indices, 2), len(nodes))
    return pa.record_batch({"node": nodes, "label": nodes[roots]})


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge nodes that share a label, then drop self-loops and deduplicate the edges."""
    relabelled = edges
    for endpoint in ("one", "other"):
        relabelled = KeySalter.detect(edges, endpoint).join(
            relabelled, labels.toDF(endpoint, f"{endpoint}_label")
        )
    label_cols = "one_label", "other_label"
    contracted = relabelled.select(
        F.least(*label_cols).alias("one"), F.greatest(*label_cols).alias("other")
    )
    return _drop_self_loops(contracted).distinct()


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("one") != F.col("other"))
