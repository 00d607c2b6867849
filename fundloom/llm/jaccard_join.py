"""Find near-duplicate documents with a Chosen Path similarity join on word n-gram sets.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). This
implementation has four steps:

1. Deduplicate identical shingle sets and compute a 128-value MinHash sketch for each.
2. Over several runs, recursively partition the sets on sampled shingles: first in Spark, until a
   bucket fits in one task, and then within that task until the bucket is small.
3. Compare all sketches within each small bucket. Sets connected by candidate pairs form a *star*,
   a candidate group centered on the first of them.
4. Compute exact similarities within each star, in tiles that return link counts and a spanning
   forest. In oversized stars, typical of templated text, a rare-shingle filter prunes most pairs
   first.

Stars overlap rather than merge, so a long chain of similar documents is handled as many small
comparisons. No step materializes all pairs of a group or caps the size of a bucket or star.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.llm.batches import (
    ColumnBatch,
    quoted_col,
    map_batches,
    map_groups,
    disable_broadcast,
    checkpoint_and_cleanup,
    text_or_empty,
    with_computed_columns,
)
from fundloom.llm.chosen_paths import (
    MAX_SPLITS,
    SKETCH_SIZE,
    ChosenPathConfig,
    count_sketch_matches,
)
from fundloom.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    connected_components,
    shares_earlier_group,
)
from fundloom.llm.rare_shingles import find_sparse_sets
from fundloom.llm.words import TokenizedTexts, sum_segments, splitmix64
from fundloom.operators.skew import repartition_by_key, skew_join

# Maximum number of cells per membership matrix chunk in the exact comparison.
_MATRIX_CELLS = 4 << 20


def cluster_near_duplicates(
    docs_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    paths: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Return one row per document with the integer ``key``, ``class_id``, ``n_links`` and ``kept``.

    Two documents are linked if the exact Jaccard similarity of their hashed shingle sets meets the
    threshold. ``n_links`` counts a document's direct links, including exact duplicates.
    ``class_id`` is the smallest key in its connected component, and ``kept`` is true for the
    document with that key.

    A text shorter than the shingle width is treated as one shingle. Null and blank texts never
    match. Rows with a null key are dropped, and rows sharing a key are deduplicated to the text
    with the smallest hash. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_clusters(docs_df, key, text, paths).select(
        F.col("id").alias(key), "class_id", "n_links", F.expr("id = class_id AS kept")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    paths: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Keep one row per cluster, as chosen by ``cluster_near_duplicates``, and all null-key rows."""
    representatives_df = (
        _assign_clusters(docs_df, key, text, paths)
        .where("id = class_id")
        .drop("n_links")
    )
    rows_df = docs_df.select(
        *_row_identity_columns(key, text), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("id", "version").orderBy("id"))
    return (
        rows_df.join(representatives_df, ["id", "version"], "left")
        .withColumn("copy", row_number)
        .where("id IS NULL OR (id = class_id AND copy = 1)")
        .select("row.*")
    )


def _row_identity_columns(key: str, text: str) -> list[Column]:
    """Return the key as ``id`` and a text hash, ``version``, to distinguish rows sharing a key."""
    return [
        quoted_col(key).cast("long").alias("id"),
        F.xxhash64(text_or_empty(text)).alias("version"),
    ]


def _assign_clusters(
    docs_df: DataFrame, key: str, text: str, paths: ChosenPathConfig
) -> DataFrame:
    rows_df = docs_df.select(
        *_row_identity_columns(key, text), text_or_empty(text).alias("text")
    )
    texts = rows_df.where("id IS NOT NULL")
    unique_docs_df, sets_df = _deduplicate_sets(texts, paths.shingle_words)
    edges_df = _compare_stars(
        _find_candidate_stars(sets_df.select("id", "sketch"), paths),
        sets_df,
        texts,
        paths,
    )
    components_df = connected_components(edges_df.select("node", "parent"))
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_sets_df = checkpoint_and_cleanup(
        sets_df.selectExpr("id AS node", "fingerprint", "copies")
        .join(link_counts_df, "node", "left")
        .join(components_df, "node", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(component, node) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .where("n_links > 0")
    )
    fingerprints_df = unique_docs_df.select("id", "version", "fingerprint")
    return skew_join(
        fingerprints_df, linked_sets_df, ["fingerprint"], ["id"], "left"
    ).selectExpr(
        "id",
        "version",
        "coalesce(class_id, id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _deduplicate_sets(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return the sketched documents and the distinct shingle sets.

    Each set is represented by its first document and carries its document count in ``copies``.
    """
    schema = "size long, fingerprint binary, sketch binary"
    sketched_df = with_computed_columns(
        texts, F.col("text"), partial(_compute_sketches, width=width), schema
    )
    first_row = F.min(F.struct("version", "size", "fingerprint", "sketch")).alias(
        "first"
    )
    unique_docs_df = checkpoint_and_cleanup(
        sketched_df.groupBy("id").agg(first_row).select("id", "first.*")
    )
    first_row = F.min(F.struct("id", "version", "size", "sketch")).alias("first")
    copy_count = F.count("*").alias("copies")
    sets_df = (
        unique_docs_df.where("size > 0")
        .groupBy("fingerprint")
        .agg(first_row, copy_count)
    )
    return unique_docs_df, checkpoint_and_cleanup(
        sets_df.select("fingerprint", "first.*", "copies")
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the text index of each hash."""
    words = TokenizedTexts.of(texts)
    is_short = (words.sizes > 0) & (words.sizes < width)
    starts = np.sort(
        np.r_[words.window_starts(width), words.offsets[:-1][is_short]], kind="stable"
    )
    text_indices = words.owners[starts]
    shingles = splitmix64(
        words.hashes(starts, np.minimum(words.sizes, width)[text_indices])
    )
    is_duplicate = pd.Index(shingles + text_indices.view(np.uint64)).duplicated()
    return shingles[~is_duplicate], text_indices[~is_duplicate]


def _compute_sketches(texts: pa.Array, width: int) -> ColumnBatch:
    shingles, text_indices = _build_shingle_sets(texts, width)
    sizes = np.bincount(text_indices, minlength=len(texts))
    offsets = np.r_[0, np.cumsum(sizes)]
    fingerprints = np.c_[
        sum_segments(shingles, offsets), sum_segments(splitmix64(shingles), offsets)
    ]
    tokens = shingles.astype(np.uint32) | 1
    min_hashes = np.zeros((len(texts), SKETCH_SIZE), np.uint64)
    multipliers = (
        splitmix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for i, multiplier in enumerate(multipliers):
        min_hashes[sizes > 0, i] = np.minimum.reduceat(
            tokens * multiplier, offsets[:-1][sizes > 0]
        )
    return {
        "size": sizes,
        "fingerprint": [row.tobytes() for row in fingerprints],
        "sketch": [row.tobytes() for row in splitmix64(min_hashes).astype(np.uint16)],
    }


def _find_candidate_stars(sets_df: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return (node, parent) edges such that every candidate pair found shares a parent.

    A parent counts as its own parent. ``agreement`` is the number of positions at which the node's
    and the parent's sketches match.
    """
    edge_dfs = []
    pending_df = sets_df.withColumn("path", F.lit(0).cast("long"))
    for depth in range(1, MAX_SPLITS + 1):
        members = _extend_paths(
            pending_df, paths.runs if depth == 1 else paths.branches, paths.stride
        )
        buckets_df = checkpoint_and_cleanup(_find_shared_buckets(members, paths))
        pivots_df = disable_broadcast(buckets_df.drop("count"))
        shared_members_df = skew_join(
            members, pivots_df, ["path"], ["id"], counts=buckets_df
        )
        bucketed_df = shared_members_df.join(sets_df, "id")
        all_buckets_fit = buckets_df.where("pivot IS NOT NULL").isEmpty()
        bucketed_df = (
            bucketed_df if all_buckets_fit else checkpoint_and_cleanup(bucketed_df)
        )
        edge_dfs.append(
            _search_small_buckets(bucketed_df.where("pivot IS NULL"), paths, depth)
        )
        if all_buckets_fit:
            break
        pivot_edges_df, pending_df = _compare_with_pivots(
            bucketed_df.where("pivot IS NOT NULL"), paths
        )
        edge_dfs.append(pivot_edges_df)
    else:
        edge_dfs.append(
            pending_df.selectExpr("id AS node", "pivot AS parent", "agreement")
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _extend_paths(sets_df: DataFrame, num_branches: int, stride: int) -> DataFrame:
    """Extend each set's path once per branch, using sketch values sampled by hashing the path."""
    samples_sql = ", ".join(
        f"substring(sketch, 1 + 2 * pmod(hash(path, branch, {i}), {SKETCH_SIZE}), 2)"
        for i in range(stride)
    )
    branched_df = sets_df.withColumn(
        "branch", F.expr(f"explode(sequence(1, {num_branches}))")
    )
    return branched_df.selectExpr(
        "id", f"xxhash64(path, branch, {samples_sql}) AS path"
    )


def _find_shared_buckets(members: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return paths shared by multiple sets, with a ``count`` and, if too big for a task, a pivot.

    Small buckets with identical members are deduplicated, since most runs produce the same bucket
    for a pair of near-duplicates.
    """
    buckets_df = members.groupBy("path").agg(
        F.count("*").alias("count"),
        F.bit_xor(F.xxhash64("id")).alias("membership"),
        F.min("id").alias("first"),
    )
    dedup_key = F.expr(f"if(count > {paths.bucket_size}, path, membership)")
    return (
        buckets_df.where("count > 1")
        .groupBy("first", "count", dedup_key)
        .agg(F.min("path").alias("path"))
        .selectExpr(
            "path", "count", f"if(count > {paths.task_sets}, first, NULL) AS pivot"
        )
    )


def _search_small_buckets(
    bucketed_df: DataFrame, paths: ChosenPathConfig, depth: int
) -> DataFrame:
    """Search each bucket that fits in one task and group its candidate pairs into stars."""

    def search_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        members = batch["members"].flatten()
        ids = members.field("id").to_numpy()
        sketches = _to_sketch_matrix(members.field("sketch"))
        bounds = pairwise(np.r_[0, np.cumsum(batch["members"].value_lengths())])
        parents = np.arange(len(ids))
        for path, (start, end) in zip(batch["path"].to_pylist(), bounds):
            parents[start:end] = start + paths.hubs(sketches[start:end], path, depth)
        nodes = np.flatnonzero(ids != ids[parents])
        match_counts = count_sketch_matches(sketches[nodes], sketches[parents[nodes]])
        yield {
            "node": ids[nodes],
            "parent": ids[parents[nodes]],
            "agreement": match_counts,
        }

    sorted_members = F.sort_array(F.collect_list(F.struct("id", "sketch")))
    buckets_df = bucketed_df.groupBy("path").agg(sorted_members.alias("members"))
    return map_batches(buckets_df, search_batch, f"{EDGE_SCHEMA}, agreement long")


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    buffer = b"".join(sketches.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint16).reshape(-1, SKETCH_SIZE)


def _compare_with_pivots(
    large_buckets_df: DataFrame, paths: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Return edges from sets in large buckets to similar pivots, and the sets to split further.

    Uses the same stopping rules as the in-task search: a bucket is finished when all its sets are
    candidate matches for the pivot, and a set is finished when it is a close match for the pivot.
    """

    @F.arrow_udf("long")
    def count_matches(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            count_sketch_matches(_to_sketch_matrix(left), _to_sketch_matrix(right)),
            pa.int64(),
        )

    pivots_df = large_buckets_df.where("id = pivot").selectExpr(
        "path", "sketch AS pivot_sketch"
    )
    scored_df = checkpoint_and_cleanup(
        skew_join(large_buckets_df, pivots_df, ["path"], ["id"])
        .withColumn("agreement", count_matches("sketch", "pivot_sketch"))
        .drop("pivot_sketch")
    )
    is_candidate, is_close = (
        F.col("agreement") >= threshold for threshold in (paths.likely, paths.close)
    )
    pending_paths_df = scored_df.where(~is_candidate).select("path").distinct()
    return (
        scored_df.where(is_candidate).selectExpr(
            "id AS node", "pivot AS parent", "agreement"
        ),
        checkpoint_and_cleanup(
            skew_join(
                scored_df.where(~is_close),
                pending_paths_df,
                ["path"],
                ["id"],
                "left_semi",
            )
        ),
    )


def _compare_stars(
    stars_df: DataFrame, sets_df: DataFrame, texts: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Compare the sets in each star exactly and return (node, parent, links) per set and tile.

    Each star is split into blocks, and a tile pairs a block with another block or with itself.
    Blocks of sparse sets are numbered after the dense blocks and are paired only with dense blocks.
    """
    candidates_df = stars_df.selectExpr(
        "explode(array(node, parent)) AS id",
        f"{_star_id_sql('parent')} AS star",
        f"agreement >= {paths.threshold * SKETCH_SIZE} AS seems_linked",
    )
    members = checkpoint_and_cleanup(
        _apply_sparse_set_filter(
            checkpoint_and_cleanup(candidates_df.distinct()), sets_df, texts, paths
        )
        .groupBy("id")
        .agg(F.collect_set(F.struct("star", "dense")).alias("places"))
        .join(sets_df.select("id", "version", "size", "copies"), "id")
        .selectExpr(
            "id", "version", "size", "copies", "places.star AS stars", "inline(places)"
        )
    )

    def count_blocks(condition: str) -> Column:
        count_sql = f"count_if({condition})"
        size_sql = f"sum(if({condition}, size, 0))"
        load_sql = f"greatest({count_sql} / {paths.tile_sets}, {size_sql} / {paths.tile_shingles})"
        return F.ceil(F.expr(load_sql))

    block_counts_df = members.groupBy("star").agg(
        count_blocks("dense").alias("of_dense"),
        count_blocks("NOT dense").alias("of_sparse"),
    )
    block_sql = "if(dense, pmod(xxhash64(id), of_dense), of_dense + pmod(xxhash64(id), of_sparse))"
    tile_keys = ["star", "low", "high"]
    tiled_df = (
        skew_join(members, block_counts_df.where("of_dense > 0"), ["star"], ["id"])
        .join(disable_broadcast(texts), ["id", "version"])
        .withColumn("block", F.expr(block_sql))
        .withColumn(
            "other",
            F.expr("explode(sequence(0, of_dense + if(dense, of_sparse, 0) - 1))"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*tile_keys, "block", "id", "copies", "stars", "text")
    )
    compare = partial(_compare_tile, paths=paths)
    return checkpoint_and_cleanup(
        map_groups(
            repartition_by_key(tiled_df, *tile_keys),
            tile_keys,
            compare,
            f"{EDGE_SCHEMA}, links long",
        )
    )


def _star_id_sql(parent: str) -> str:
    """Return a SQL expression that hashes ``parent`` to a non-negative star ID."""
    return f"shiftrightunsigned(xxhash64({parent}), 1)"


def _apply_sparse_set_filter(
    members: DataFrame, sets_df: DataFrame, texts: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Return (id, star, dense) rows. Pairs of non-``dense`` sets can be skipped within a star.

    If such a pair is linked, it shares one of the stars added here, whose negative IDs give them
    precedence when counting links. An oversized star is not filtered if at least a quarter of its
    sets appear linked to its center, because too few tiles would be pruned to justify the cost.
    """
    star_sizes_df = members.groupBy("star").agg(
        *alias_columns(count="count(*)", linked="count_if(seems_linked)")
    )
    is_oversized = f"count > greatest({paths.tile_sets}, 4 * linked)"
    oversized_stars_df = star_sizes_df.where(is_oversized).selectExpr(
        "star", "true AS crowded"
    )
    if oversized_stars_df.isEmpty():
        return members.withColumn("dense", F.lit(True))

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        shingles, text_indices = _build_shingle_sets(batch["text"], paths.shingle_words)
        yield {"id": batch["id"].take(text_indices), "shingle": shingles.view(np.int64)}

    members = skew_join(
        members, oversized_stars_df, ["star"], ["id"], "left", counts=star_sizes_df
    )
    member_sets_df = checkpoint_and_cleanup(
        sets_df.drop("sketch").join(members.where("crowded"), "id", "semi")
    )
    member_texts_df = repartition_by_key(
        texts.join(member_sets_df, ["id", "version"], "semi"), "id"
    ).dropDuplicates(["id"])
    shingles_df = checkpoint_and_cleanup(
        map_batches(member_texts_df, explode_shingles, "id long, shingle long")
    )
    sparse_df, groups_df = find_sparse_sets(
        shingles_df, member_sets_df, paths.threshold, paths.bucket_size
    )
    flagged_df = members.join(sparse_df.withColumn("sparse", F.lit(True)), "id", "left")
    return flagged_df.selectExpr(
        "id", "star", "(crowded AND sparse) IS NOT TRUE AS dense"
    ).union(groups_df.selectExpr("id", f"~{_star_id_sql('star')}", "true"))


def _compare_tile(tile: pa.RecordBatch, paths: ChosenPathConfig) -> ColumnBatch:
    ids, unique_indices = np.unique(tile["id"].to_numpy(), return_index=True)
    tile = tile.take(unique_indices)
    blocks = tile["block"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    shingles, set_indices = _build_shingle_sets(tile["text"], paths.shingle_words)
    sizes = np.bincount(set_indices, minlength=len(ids))
    intersections = _count_common_shingles(shingles, set_indices, left, right, len(ids))
    is_linked = (
        intersections / (sizes[left, None] + sizes[right] - intersections)
        >= paths.threshold
    )
    counted_elsewhere = shares_earlier_group(tile["stars"], tile["star"][0].as_py())[
        np.ix_(left, right)
    ]
    is_linked &= (left[:, None] != right) & ~counted_elsewhere
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left], link_counts[right] = (
        is_linked @ copy_counts[right],
        copy_counts[left] @ is_linked,
    )
    rows, columns = np.nonzero(is_linked)
    roots = find_component_roots(left[rows], right[columns], len(ids))
    return {
        "node": ids[link_counts > 0],
        "parent": ids[roots][link_counts > 0],
        "links": link_counts[link_counts > 0],
    }


def _count_common_shingles(
    shingles: np.ndarray,
    set_indices: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    num_sets: int,
) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each other set in ``right``."""
    codes, _ = pd.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    set_indices = set_indices[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    num_shared = np.count_nonzero(is_shared)
    chunk_size = _MATRIX_CELLS // num_sets
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        membership = np.zeros(
            (num_sets, min(chunk_size, num_shared - start)), np.float32
        )
        membership[set_indices[in_chunk], columns[in_chunk] - start] = 1
        intersections += membership[left] @ membership[right].T
    return intersections
