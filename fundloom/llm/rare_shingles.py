"""Exact prefix filter for large groups of texts that share a template but are not near-duplicates.

If two sets have Jaccard similarity at least t, at least 2t / (1 + t) of the smaller set's shingles
are in the other set. Any subset just larger than the remaining fraction, called a *prefix*, must
therefore overlap the other set (Xiao, Wang, Lin and Yu, 2008). A set is *sparse* if its prefix can
consist entirely of rare shingles. Every larger set that matches it must contain one of those
shingles, so there are few candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.batches import disable_broadcast, checkpoint_and_cleanup
from fundloom.operators.skew import skew_join


def find_sparse_sets(
    shingles: DataFrame, sizes: DataFrame, threshold: float, max_doc_freq: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``id`` of each sparse set and the (id, star) candidate groups.

    The groups cover every matching pair of sparse sets. ``shingles`` contains the distinct
    (id, shingle) rows of all sets, and ``sizes`` contains each set's ``size``. A shingle is rare
    if it occurs in at most ``max_doc_freq`` sets.
    """
    doc_freq_df = checkpoint_and_cleanup(
        shingles.groupBy("shingle").agg(
            F.count("*").alias("count"), F.min("id").alias("first")
        )
    )
    singleton_counts_df = (
        doc_freq_df.filter("count = 1").groupBy(F.col("first").alias("id")).count()
    )
    prefix_length_expr = f"size - floor(size * {2 * threshold / (1 + threshold)}D) + 1"
    shortfall_df = sizes.join(
        disable_broadcast(singleton_counts_df), "id", "left"
    ).selectExpr("id", f"{prefix_length_expr} - zeroifnull(count) AS lacking")
    rare_shingles_df = disable_broadcast(
        doc_freq_df.filter(f"count BETWEEN 2 AND {max_doc_freq}")
    )
    postings_df = checkpoint_and_cleanup(
        skew_join(shingles, rare_shingles_df, ["shingle"], ["id"], counts=doc_freq_df)
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("count", "shingle")
    )
    rare_shingle_count = F.count("shingle").over(Window.partitionBy("id"))
    prefixes_df = checkpoint_and_cleanup(
        shortfall_df.join(disable_broadcast(postings_df), "id", "left")
        .withColumns({"place": rarity_rank, "supply": rare_shingle_count})
        .filter("supply >= lacking AND place <= greatest(lacking, 1)")
        .selectExpr("id", "if(place <= lacking, shingle, NULL) AS shingle")
    )
    prefix_shingles_df = disable_broadcast(
        prefixes_df.select("shingle").dropna().distinct()
    )
    groups_df = (
        postings_df.join(prefix_shingles_df, "shingle")
        .selectExpr("id", "first AS star")
        .distinct()
    )
    return prefixes_df.select("id").distinct(), groups_df
