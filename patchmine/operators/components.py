"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): in each pass every
node merges into the neighbour with the lowest random priority, so the graph shrinks by a constant factor and even
long chains take a logarithmic number of passes. Like a map-side combine, each task first contracts its local
edges, which resolves most components in the first pass.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, xxhash64

from patchmine.operators.skew import salted_join
from patchmine.sources.scratch import Scratch

_EDGES_PER_CHUNK = 500_000


def connected_components_by_group(
    memberships: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Return ``node_col`` and ``component`` for nodes connected directly or transitively through shared groups.

    The component ID is an arbitrary node of the component. Each group becomes a star graph around its smallest
    node, so a group of n nodes needs n - 1 edges rather than all pairs.
    """
    hubs = memberships.groupBy(group_col).agg(
        F.min(node_col).alias("hub"), F.max(node_col).alias("last")
    )
    multi_node_groups = hubs.where(F.col("hub") != F.col("last"))
    members = salted_join(
        memberships.select(node_col, group_col), multi_node_groups, group_col
    )
    edges = members.select(F.col(node_col).alias("a"), F.col("hub").alias("b"))
    return connected_components(edges).withColumnRenamed("node", node_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge (``a``, ``b``) to another node."""
    scratch = Scratch(edges.sparkSession)
    edges, edge_count = scratch.stage_and_count(_normalize_edges(edges))
    contractions = []
    while edge_count:
        coalesced_edges = edges.coalesce(math.ceil(edge_count / _EDGES_PER_CHUNK))
        representatives = scratch.stage(
            _choose_representatives(coalesced_edges, seed=len(contractions))
        )
        contractions.append(representatives)
        if edge_count <= _EDGES_PER_CHUNK:
            break
        contracted = _relabel(
            _relabel(edges, "a", representatives), "b", representatives
        )
        edges, edge_count = scratch.stage_and_count(_normalize_edges(contracted))
    if not contractions:
        return edges.toDF("node", "component")
    # Compose the mappings in reverse, starting from the smallest, so the largest table is joined only once.
    return reduce(
        lambda acc, mapping: _relabel(mapping, "component", acc), reversed(contractions)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace nodes with their representatives. Both sides are reshuffled, so Spark can split skewed partitions."""
    lookup = representatives.select(
        F.col("node").alias("_node"), F.col("component").alias("_leader")
    )
    joined = df.join(lookup, F.col(column) == F.col("_node"), "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop(
        "_node", "_leader"
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {
        f"{endpoint}_priority": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = edges.withColumns(priorities).mapInPandas(
        _contract_edge_chunks, f"node {node_type}, leader {node_type}, priority long"
    )
    return candidates.groupBy("node").agg(
        F.min(struct("priority", "leader"))["leader"].alias("component")
    )


def _contract_edge_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply ``_find_local_representatives`` to a bounded number of edges at a time."""
    chunk: list[pd.DataFrame] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _EDGES_PER_CHUNK:
            yield _find_local_representatives(pd.concat(chunk))
            chunk = []
    if chunk:
        yield _find_local_representatives(pd.concat(chunk))


def _find_local_representatives(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-priority node reachable through these edges."""
    endpoints = [
        edges[[col, f"{col}_priority"]].set_axis(["node", "priority"], axis=1)
        for col in ("a", "b")
    ]
    nodes = (
        pd.concat(endpoints).drop_duplicates("node").sort_values(["priority", "node"])
    )
    node_ids = pd.Index(nodes["node"])
    a = node_ids.get_indexer(edges["a"])
    b = node_ids.get_indexer(edges["b"])

    parent = np.arange(len(node_ids))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pd.DataFrame(
        {
            "node": node_ids,
            "leader": node_ids[parent],
            "priority": nodes["priority"].to_numpy()[parent],
        }
    )
