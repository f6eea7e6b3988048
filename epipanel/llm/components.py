"""Distributed connected components for graphs too large for a single task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from epipanel.operators.joins import LookupTable
from epipanel.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node long, parent long"


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` is an edge list with two long columns. Edge direction, duplicates, self-loops and
    edges with a null endpoint are ignored.

    Alternates per-partition edge contraction with pointer jumping until every node points to its
    root. Each task emits at most one row per node, so a high-degree node's edges are never all
    shuffled to one task. Each step is materialized in the shared scratch directory.
    """
    oriented_df = links.select(
        greatest(*links).alias("node"), least(*links).alias("parent")
    )
    edge_table = materialize(oriented_df.filter("node != parent"), "links")
    n_tasks = max(math.ceil(edge_table.n_rows / links_per_task), 1)
    edges_df = edge_table.frame.coalesce(n_tasks).mapInArrow(
        _contract_local_edges, _EDGE_SCHEMA
    )
    while True:
        contracted_df = edges_df.repartition(n_tasks, "node").mapInArrow(
            _contract_local_edges, _EDGE_SCHEMA
        )
        trees_df = materialize(contracted_df, "trees").frame
        grandparents = trees_df.toDF("parent", "above").groupBy("parent")
        parent_lookup = LookupTable(
            grandparents.agg(
                F.min("above").alias("root"), F.max("above").alias("rival")
            ),
            ["parent"],
            n_forks=count_if(col("root") != col("rival")),
        )
        joined = materialize(
            parent_lookup.attach_to(trees_df), "climbed", n_deep=count("root")
        )
        if not parent_lookup.observed["n_forks"] and not joined.observed["n_deep"]:
            return parent_lookup.table.select(col("parent").alias("node"), "root")
        edges_df = joined.frame.select(
            "node", coalesce("root", "parent").alias("parent")
        )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one edge from each non-root node to the smallest node reachable within the partition."""
    edges = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != node_indices
    yield pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[root[is_non_root]]}
    )
