"""Cluster near-duplicate vectors within each label using a sharded proximity graph.

1. Deduplicate identical vectors.
2. Recursively partition each label with k-means into overlapping shards of bounded size. Beam
   search keeps only a vector's best cells, so its replication factor does not grow with depth.
3. Build a robust-pruned graph per shard and merge each vector's adjacency lists.
4. In each shard, search for every vector starting from the medoid, then expand by range search.
5. Estimate recall by comparing sampled vectors against all others by brute force.

Shards return link counts and a spanning forest, so no step materialises all pairs in a cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.llm.batches import (
    ColumnBatch,
    to_list_array,
    quoted_col,
    map_batches,
    map_groups,
    checkpoint_and_cleanup,
)
from fundloom.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    connected_components,
    shares_earlier_group,
)
from fundloom.llm.proximity_graph import RangeSearch, build_graph, cosine_to_distance
from fundloom.operators.skew import repartition_by_key, skew_join

_MAX_CENTROIDS = 128
_KMEANS_STEPS = 8
_MAX_ATTEMPTS = 3
_POINT_COLUMNS = ("id", "copies", "vector")

# A cell holding more than this fraction of its parent is a dense cluster that k-means can't split.
_DENSE_CLUSTER_FRACTION = 0.8

# Number of vectors that one task assigns to their cell's centroids.
_ASSIGNMENT_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class GraphIndexConfig:
    """Settings for the sharded graph index.

    A shard holds at most about ``shard_size`` vectors. A vector near a cell boundary is assigned to
    up to ``overlap`` cells in total, and centroids are fitted on about ``sample_size`` vectors.
    ``degree`` is a vector's out-degree within each shard. The recall check samples ``audit_size``
    vectors and requires at least ``min_recall``.
    """

    shard_size: int = 2048
    overlap: int = 3
    sample_size: int = 4096
    degree: int = 24
    audit_size: int = 1000
    min_recall: float = 0.95


def cluster_duplicate_embeddings(
    embeddings: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    threshold: float = 0.98,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Return one row per vector: integer ``key_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``threshold``; ``label_col=None`` ignores labels. ``component_id`` is the smallest
    key in the connected component, and ``kept`` flags that vector. A final column,
    ``audited_recall``, is the fraction of the sampled vectors' true links that were found. A failed
    recall check retries with double the overlap, and the third failure raises ``RuntimeError``.

    A vector has no links if its label is null, or if it is null, empty, all zeros or has a null or
    non-finite element. Rows with a null key are dropped, and duplicate keys keep the row with the
    smallest hash. Other columns are ignored, and empty input returns no rows.
    """
    vectors = checkpoint_and_cleanup(
        _fingerprint_vectors(embeddings, key_col, vector_col, label_col)
    )
    points = checkpoint_and_cleanup(
        vectors.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min(F.struct("id", "cell", "vector")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("fingerprint", "first.*", "copies")
    )
    matches, recall = _search_with_recall_check(points, threshold, index)
    duplicates = checkpoint_and_cleanup(
        points.selectExpr("id AS node", "fingerprint", "copies")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(matches.select("node", "parent")), "node", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
        .where("n_links > 0")
    )
    fingerprints = vectors.select("id", "fingerprint")
    return skew_join(fingerprints, duplicates, ["fingerprint"], ["id"], "left").select(
        F.col("id").alias(key_col),
        F.expr("coalesce(n_links, 0) AS n_links"),
        F.expr("coalesce(component, id) AS component_id"),
        F.expr("coalesce(component, id) = id AS kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _fingerprint_vectors(
    embeddings: DataFrame, key_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Return (id, fingerprint, cell, vector) per key, with a null fingerprint for invalid rows."""
    df = embeddings.select(
        quoted_col(key_col).cast("long").alias("id"),
        quoted_col(vector_col).alias("vector"),
        (quoted_col(label_col) if label_col else F.lit(0)).alias("label"),
    )
    is_valid = """label IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    fingerprint = F.array(F.xxhash64("label", "vector"), F.xxhash64("vector", "label"))
    record = F.struct(
        F.xxhash64("label", "vector").alias("version"),
        F.when(F.expr(is_valid), fingerprint).alias("fingerprint"),
        F.xxhash64("label", F.size("vector")).alias("cell"),
        "vector",
    )
    deduplicated = (
        df.where("id IS NOT NULL").groupBy("id").agg(F.min(record).alias("first"))
    )
    return deduplicated.select("id", "first.*").drop("version")


def _search_with_recall_check(
    points: DataFrame, threshold: float, index: GraphIndexConfig
) -> tuple[DataFrame, float]:
    for _ in range(_MAX_ATTEMPTS):
        sharded = assign_overlapping_shards(points, threshold, index)
        matches = _search_shards(sharded, threshold, index.degree)
        recall = _estimate_recall(points, matches, threshold, index.audit_size)
        if recall >= index.min_recall:
            return matches, recall
        index = replace(index, overlap=2 * index.overlap)
    raise RuntimeError(
        f"The audited recall is {recall:.3f}; raise the degree or the shard size."
    )


def assign_overlapping_shards(
    points: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Assign the points of each ``cell`` to one or more shards, as (shard, id, copies, vector).

    A dense cluster too large for one shard is hashed into blocks, and each pair of blocks forms a
    shard, so every pair of its points still shares a shard.
    """
    df = points.selectExpr(
        "cell", *_POINT_COLUMNS, "0D AS detour", "double('inf') AS parent_size"
    )
    should_split = F.expr(
        f"size > {index.shard_size} AND size <= {_DENSE_CLUSTER_FRACTION} * parent_size"
    )
    nearest_first = Window.partitionBy("id").orderBy("detour", "cell")
    while True:
        cells = df.groupBy("cell").agg(
            *alias_columns(size="count(*)", parent_size="min(parent_size)")
        )
        cells = checkpoint_and_cleanup(
            cells.select("cell", "size", should_split.alias("splits"))
        )
        counts = cells.selectExpr("cell", "size AS count")
        df = skew_join(df, cells, ["cell"], ["id"], counts=counts)
        if cells.where("splits").isEmpty():
            break
        reassigned = _split_cells(df.where("splits"), threshold, index)
        df = checkpoint_and_cleanup(
            reassigned.union(df.where("NOT splits").select(*reassigned.columns))
            .withColumn("choice", F.row_number().over(nearest_first))
            .where(F.col("choice") <= index.overlap)
            .drop("choice")
        )
    num_blocks = f"greatest(2, ceil(2 * size / {index.shard_size}))"
    sharded = (
        df.withColumn("block", F.expr(f"pmod(xxhash64(id), {num_blocks})"))
        .withColumn("other", F.expr(f"explode(sequence(0, {num_blocks} - 1))"))
        .where("other != block")
        .withColumn(
            "shard",
            F.expr("xxhash64(cell, least(block, other), greatest(block, other))"),
        )
    )
    return sharded.select("shard", "id", "copies", "vector")


def _split_cells(df: DataFrame, threshold: float, index: GraphIndexConfig) -> DataFrame:
    """Reassign rows of oversized cells to child cells, using a salted cogroup with the centroids.

    A row's ``detour`` is the sum of its squared distances to the cell boundaries it has crossed.
    """
    sample = df.where(f"pmod(xxhash64(cell, id), size) < {index.sample_size}")
    fit = partial(_fit_centroids, threshold=threshold, index=index)
    centroid_schema = "cell long, size long, centroids array<double>"
    centroids_df = map_groups(
        repartition_by_key(sample, "cell"), ["cell"], fit, centroid_schema
    )
    num_salts = f"ceil(size / {_ASSIGNMENT_BATCH_SIZE})"
    salted = df.withColumn("slice", F.expr(f"pmod(xxhash64(id), {num_salts})"))
    replicated = centroids_df.withColumn(
        "slice", F.expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    passthrough_cols = ["cell", "size", *_POINT_COLUMNS, "detour"]

    def assign_to_centroids(points: pa.Table, centroid_table: pa.Table) -> pa.Table:
        vectors = _normalize_vectors(points["vector"].combine_chunks())
        centroids = (
            centroid_table["centroids"][0]
            .values.to_numpy()
            .reshape(-1, vectors.shape[1])
        )
        row_indices, children, distances = _find_nearby_centroids(
            vectors, centroids, threshold, index.overlap
        )
        assigned = points.select(passthrough_cols).take(row_indices)
        return assigned.append_column("child", [children]).append_column(
            "beyond", [distances]
        )

    schema = df.selectExpr(*passthrough_cols, "id AS child", "detour AS beyond").schema
    keys = ["cell", "slice"]
    reassigned = (
        salted.groupBy(*keys)
        .cogroup(replicated.groupBy(*keys))
        .applyInArrow(assign_to_centroids, schema)
    )
    return reassigned.selectExpr(
        "xxhash64(cell, child) AS cell",
        *_POINT_COLUMNS,
        "detour + beyond * beyond AS detour",
        "double(size) AS parent_size",
    )


def _fit_centroids(
    sample: pa.RecordBatch, threshold: float, index: GraphIndexConfig
) -> ColumnBatch:
    """Fit spherical k-means, merging centroids within a dense cluster so no boundary splits it.

    A centroid is in a dense cluster if at least a quarter of its vectors meet the similarity
    threshold with it.
    """
    vectors = _normalize_vectors(sample.sort_by("id")["vector"])
    num_centroids = math.ceil(
        2 * index.overlap * sample["size"][0].as_py() / index.shard_size
    )
    centroids = np.random.default_rng(0).permutation(vectors)[
        : min(num_centroids, _MAX_CENTROIDS)
    ]
    for _ in range(_KMEANS_STEPS):
        assignments = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        sums = assignments @ vectors + 1e-9 * centroids
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        is_dense = (assignments & (centroids @ vectors.T >= threshold)).sum(
            axis=1
        ) >= assignments.sum(axis=1) / 4
        within_two_radii = (
            centroids @ centroids.T > 1 - 2 * cosine_to_distance(threshold) ** 2
        )
        centroids = centroids[
            ~np.tril(within_two_radii & np.outer(is_dense, is_dense), -1).any(axis=1)
        ]
    return {
        "cell": sample["cell"][:1],
        "size": sample["size"][:1],
        "centroids": [centroids.ravel()],
    }


def _find_nearby_centroids(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float, overlap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (vector index, centroid index, boundary distance) for the nearest and nearby cells.

    If two linked vectors lie on opposite sides of a boundary, one is within half the search radius
    of that boundary.
    """
    cosines = vectors @ centroids.T
    ranked = np.argsort(-cosines, kind="stable")[:, :overlap]
    margins = cosines.max(axis=1, keepdims=True) - np.take_along_axis(
        cosines, ranked, 1
    )
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[
        ranked[:, :1], ranked
    ]
    is_near = margins <= centroid_distances * cosine_to_distance(threshold) / 2
    return (
        np.nonzero(is_near)[0],
        ranked[is_near],
        margins[is_near] / np.maximum(centroid_distances[is_near], 1e-12),
    )


def _search_shards(sharded: DataFrame, threshold: float, degree: int) -> DataFrame:
    """Return (node, parent, links, partners) per shard. ``links`` includes neighbours' copies."""
    build = partial(_build_adjacency_lists, degree=degree)
    adjacency_lists = map_groups(
        repartition_by_key(sharded, "shard"),
        ["shard"],
        build,
        "shard long, id long, targets array<long>",
    )
    graph = adjacency_lists.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("targets"))).alias("targets"),
        F.collect_list("shard").alias("shards"),
    )
    search = partial(_search_shard, threshold=threshold)
    schema = f"{EDGE_SCHEMA}, links long, partners long"
    return checkpoint_and_cleanup(
        map_groups(
            repartition_by_key(sharded.join(graph, "id"), "shard"),
            ["shard"],
            search,
            schema,
        )
    )


def _build_adjacency_lists(shard: pa.RecordBatch, degree: int) -> ColumnBatch:
    shard = shard.sort_by("id")
    sources, targets = build_graph(_normalize_vectors(shard["vector"]), degree)
    adjacency_lists = to_list_array(
        shard["id"].take(targets), np.bincount(sources, minlength=len(shard))
    )
    return {"shard": shard["shard"], "id": shard["id"], "targets": adjacency_lists}


def _search_shard(shard: pa.RecordBatch, threshold: float) -> ColumnBatch:
    """Search the merged graph within a shard. A pair is counted only in its first shared shard."""
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    sources = pc.list_parent_indices(shard["targets"]).to_numpy()
    targets = pd.Index(ids).get_indexer(shard["targets"].flatten().to_numpy())
    edges = sources[targets >= 0], targets[targets >= 0]
    linked = RangeSearch(_normalize_vectors(shard["vector"]), *edges, threshold).links()
    nodes = np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(nodes, nodes)]
    parents = nodes[find_component_roots(*np.nonzero(np.triu(linked)), len(nodes))]
    linked &= ~shares_earlier_group(
        shard["shards"].take(nodes), shard["shard"][0].as_py()
    )
    return {
        "node": ids[nodes],
        "parent": ids[parents],
        "links": linked @ shard["copies"].to_numpy()[nodes],
        "partners": linked.sum(axis=1),
    }


def _estimate_recall(
    points: DataFrame, matches: DataFrame, threshold: float, sample_size: int
) -> float:
    """Estimate recall on about ``sample_size`` points; return 1 if they have no true neighbours."""
    points = points.select("cell", "id", "vector")
    sample = points.where(
        f"pmod(xxhash64(id), {max(points.count(), 1)}) < {sample_size}"
    ).toArrow()
    queries = dict(_group_by_cell(sample))

    def count_true_neighbours(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        candidates = batch.filter(
            pc.is_in(batch["cell"], pa.array(queries, pa.int64()))
        )
        for cell, (ids, vectors) in _group_by_cell(pa.table(candidates)):
            query_ids, query_vectors = queries[cell]
            linked = (vectors @ query_vectors.T >= threshold) & (
                ids[:, None] != query_ids
            )
            yield {"partners": [linked.sum()]}

    ground_truth = map_batches(points, count_true_neighbours, "partners long")
    query_nodes = points.sparkSession.createDataFrame(pa.table({"node": sample["id"]}))
    query_matches = matches.join(F.broadcast(query_nodes), "node", "left_semi")
    expected, actual = (
        df.agg(F.sum("partners")).first()[0] or 0
        for df in (ground_truth, query_matches)
    )
    return min(1.0, actual / expected) if expected else 1.0


def _group_by_cell(
    points: pa.Table,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    cells = points["cell"].to_numpy()
    for cell in np.unique(cells).tolist():
        cell_points = points.filter(cells == cell)
        yield cell, (
            cell_points["id"].to_numpy(),
            _normalize_vectors(cell_points["vector"].combine_chunks()),
        )


def _normalize_vectors(list_array: pa.ListArray) -> np.ndarray:
    """L2-normalise equal-length vectors into matrix rows, rescaling first to avoid overflow."""
    vectors = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
