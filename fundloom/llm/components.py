"""Connected components over edges produced by many tasks from possibly overlapping node groups."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.batches import ColumnBatch, map_groups, checkpoint_and_cleanup
from fundloom.operators.skew import skew_join

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_GROUP = 250_000


def connected_components(
    edges: DataFrame, edges_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return (node, component) for each endpoint of (node, parent) ``edges``, ignoring self-loops.

    A component's ID is its smallest node. Each iteration contracts bounded groups of edges into
    stars, then points every node at its grandparent. Edges are grouped by their larger endpoint, so
    the root of a huge component never has all its edges in one task. ``edges`` is read twice.
    """
    forest = edges.where("node != parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    num_groups = max(1, math.ceil(forest.count() / edges_per_group))
    while True:
        grouped = forest.withColumn(
            "group", F.pmod(F.xxhash64("node"), F.lit(num_groups))
        )
        stars = checkpoint_and_cleanup(
            map_groups(grouped, ["group"], _contract_group, EDGE_SCHEMA)
        )
        labels = checkpoint_and_cleanup(
            stars.selectExpr("explode(array(node, parent)) AS node", "parent")
            .groupBy("node")
            .agg(F.min("parent").alias("component"), F.max("parent").alias("rival"))
        )
        if labels.where("component != rival").isEmpty():
            return labels.drop("rival")
        grandparents = labels.selectExpr("node AS parent", "component")
        joined = skew_join(stars, grandparents, ["parent"], ["node"])
        forest = joined.selectExpr("node", "component AS parent")


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``num_nodes - 1`` of an in-memory graph."""
    roots = np.arange(num_nodes)
    while len(left):
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = (
            np.maximum(left, right)[unmerged],
            np.minimum(left, right)[unmerged],
        )
        np.minimum.at(roots, left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def shares_earlier_group(memberships: pa.ListArray, group_id: int) -> np.ndarray:
    """Return a boolean matrix marking the node pairs that share a group below ``group_id``.

    ``memberships`` lists each node's groups. Counting an edge only in the first group that holds
    both endpoints deduplicates the count without materialising the edge list.
    """
    node_indices = pc.list_parent_indices(memberships).to_numpy()
    group_ids = memberships.flatten().to_numpy()
    group_indices, earlier_groups = pd.factorize(group_ids[group_ids < group_id])
    incidence = np.zeros((len(memberships), len(earlier_groups)), np.float32)
    incidence[node_indices[group_ids < group_id], group_indices] = 1
    return incidence @ incidence.T > 0


def _contract_group(edges: pa.RecordBatch) -> ColumnBatch:
    endpoints = np.stack([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[find_component_roots(*node_indices.reshape(2, -1), len(nodes))]
    return {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
