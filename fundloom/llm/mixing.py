"""Mix sources by target weight and partition the result into equal-sized, shuffled output shards.

Each source's documents are concatenated in random order and split into blocks with a fixed word
count, and its target is converted to an exact block quota. The range of output shards is then
bisected recursively. Each tree node splits its quotas between its children with a multivariate
hypergeometric draw, which matches the distribution of a global shuffle of all blocks. Each shard
takes its own range of every source's permuted blocks and shuffles them locally. All steps are Spark
expressions, and document text is not shuffled until it is requested.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions import with_columns_no_pushdown, alias_columns
from fundloom.functions.arrays import scan
from fundloom.llm.batches import (
    quoted_col,
    disable_broadcast,
    checkpoint_and_cleanup,
    text_or_empty,
)
from fundloom.llm.draws import hypergeometric_quantile, permute_index, uniform
from fundloom.operators.skew import with_running_total, repartition_by_key, skew_join

MAX_REPEATS = 3
BLOCK_WORDS, BLOCKS_PER_SHARD = 2_048, 4_096

_WORD = r"[^\x20\x09-\x0D]+"
_WHITESPACE = " \t\n\v\f\r"

# Tree nodes are checkpointed and repartitioned across more tasks after this many levels.
_LEVELS_PER_STAGE = 4

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A weighted mixture of documents.

    ``sources`` holds each source's ``weight``, and its ``source_size`` and ``target`` in words.
    ``pieces`` holds the sampled spans: in a given ``epoch`` of the source, ``n_words`` words of a
    document, starting at ``first_word``, are placed at ``offset`` in the block at ``position`` of a
    ``shard``. All indices are zero-based, and ``row`` distinguishes duplicate documents.
    """

    sources: DataFrame
    pieces: DataFrame
    _layout: DataFrame
    _documents: DataFrame

    def per_document(self) -> DataFrame:
        """Return each input row's ``size``, source size, source target and words ``taken``."""
        sampled_counts = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        return (
            self._layout.join(disable_broadcast(sampled_counts), "row", "left")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken")
        )

    def texts(self) -> DataFrame:
        """Return ``pieces`` with a ``text`` column, trimmed but with inner whitespace preserved.

        This rereads the input, which must not have changed. Each document is split into words only
        once, regardless of how many pieces it produces.
        """
        span_cols = self.pieces.drop("row").columns
        spans = self.pieces.groupBy("row").agg(
            F.collect_list(F.struct(*span_cols)).alias("spans")
        )
        sampled_docs = checkpoint_and_cleanup(
            self._layout.select("row", "digest").join(disable_broadcast(spans), "row")
        )
        distinct_texts = disable_broadcast(
            self._documents.select("digest", "text").distinct()
        )
        joined_df = skew_join(sampled_docs, distinct_texts, ["digest"], ["row"])
        words_with_whitespace = F.regexp_extract_all(
            "text", F.lit(f"{_WORD}[{_WHITESPACE}]*"), 0
        )

        def with_text(span: Column) -> Column:
            words = F.slice(
                "text", span["first_word"].cast("int") + 1, span["n_words"].cast("int")
            )
            return span.withField(
                "text", F.rtrim(F.array_join(words, ""), F.lit(_WHITESPACE))
            )

        return (
            with_columns_no_pushdown(joined_df, text=words_with_whitespace)
            .select("row", F.inline(F.transform("spans", with_text)))
            .select(*self.pieces.columns, "text")
        )

    def write_shards(self, path: str) -> None:
        """Write ``texts`` to a new directory, one Parquet file per shard, in reading order."""
        sorted_df = repartition_by_key(self.texts(), "shard").sortWithinPartitions(
            "shard", "position", "offset"
        )
        sorted_df.write.parquet(path, partitionBy="shard")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_words: int = BLOCK_WORDS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> Mixture:
    """Sample ``share`` times the total word count, allocated across sources by weight.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    that is cycled over the sources sorted by name, nulls last. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed. Each source contributes
    exactly its rounded target, sampled without replacement within each epoch.

    A null source is treated as a separate source. Null or empty text has size 0, and long texts
    span multiple blocks. Duplicate rows and rows with null keys are treated as ordinary documents,
    other columns are ignored, and empty input yields an empty mixture. The result is deterministic
    for the same rows and seed. The per-source table is processed in a single task, while
    document-level data stays distributed.
    """
    text_col = text_or_empty(text)
    documents = docs.select(
        quoted_col(key).alias("doc_id"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(quoted_col(source).cast("string").alias("name")).alias("source"),
        F.regexp_count(text_col, F.lit(_WORD)).cast("long").alias("size"),
        F.struct(
            quoted_col(key).alias("key"), F.xxhash64(text_col).alias("hash")
        ).alias("digest"),
        text_col.alias("text"),
    )
    doc_sizes = checkpoint_and_cleanup(
        documents.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_and_cleanup(
        _compute_quotas(
            _compute_targets(source_sizes, weights, share, max_repeats), block_words
        )
    )
    source_metadata = sources.select(
        "source", "source_no", "source_size", "source_start", "target"
    )
    joined_df = skew_join(doc_sizes, source_metadata, ["source"], ["row"]).drop(
        "source"
    )
    sort_keys = [
        "source_no",
        F.xxhash64(F.lit(seed), "doc_id"),
        "doc_id",
        "size",
        "digest.hash",
    ]
    layout = checkpoint_and_cleanup(
        with_running_total(joined_df, sort_keys, "size", "end")
    )
    draw_ranges = split_quotas(sources, blocks_per_shard, seed)
    pieces = _pieces(
        layout,
        _map_draws_to_blocks(draw_ranges, sources, block_words, seed),
        block_words,
    )
    source_summary = sources.selectExpr(
        "source.name AS source", "source_size", "weight", "target"
    )
    return Mixture(source_summary, pieces, layout, documents)


def split_quotas(quotas: DataFrame, blocks_per_shard: int, seed: int = 0) -> DataFrame:
    """Partition the ``quota`` of each ``source_no`` across shards that differ in size by at most 1.

    Each output row assigns a ``shard`` ``count`` draws from one source, starting at draw ``first``.
    """
    num_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    shards = max(1, math.ceil(num_blocks / blocks_per_shard))
    allocation = "struct(source_no, 0L AS first, quota AS count)"
    nodes = quotas.filter("quota > 0").agg(
        *alias_columns(
            low="0L",
            high=f"{shards}L",
            holdings=f"sort_array(collect_list({allocation}))",
        )
    )
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = repartition_by_key(checkpoint_and_cleanup(nodes), "low")
        nodes = _bisect_shard_ranges(nodes, num_blocks, shards, seed)
    return nodes.selectExpr("low AS shard", "inline(holdings)")


def _compute_targets(
    source_sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Number the sources and set each target to ``min(cap, weight * level)`` by water-filling.

    Sources reach their caps in ascending order of size / weight. Assuming that the first k sources
    are capped gives a lower bound on the level, which is exact for the correct k. The true level is
    therefore the maximum over all k.
    """
    name_window = Window.orderBy(F.col("source.name").asc_nulls_last())
    numbered_df = source_sizes.withColumn(
        "source_no", F.row_number().over(name_window) - 1
    )
    sources = numbered_df.withColumn("weight", _lookup_source_weight(weights))
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ratio_key = F.struct(F.try_divide("source_size", "weight"), "source_no")
    asc_window = Window.orderBy(ratio_key)
    desc_window = Window.orderBy(ratio_key.desc())
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_repeats).otherwise(0)
    capped_words = F.zeroifnull(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_budget = share * F.sum("source_size").over(global_window) - capped_words
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, F.sum("weight").over(desc_window))
    )
    return levels.withColumns(
        {
            "target": F.least(
                cap, F.col("weight") * F.max("level").over(global_window)
            ),
            "source_start": F.sum("source_size").over(name_window)
            - F.col("source_size"),
        }
    ).drop("level")


def _lookup_source_weight(weights: Weights) -> Column:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(0 <= weight < math.inf for weight in weight_values):
        raise ValueError(
            "Give at least one weight, and none that is negative or infinite."
        )
    weight_array = F.lit([float(weight) for weight in weight_values])
    if not isinstance(weights, Mapping):
        return F.get(weight_array, F.col("source_no") % len(weight_values))
    names = F.array(
        *[F.struct(F.lit(name).cast("string").alias("name")) for name in weights]
    )
    return F.zeroifnull(
        F.get(weight_array, F.array_position(names, F.col("source")).cast("int") - 1)
    )


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add ``words`` (rounded target), ``blocks`` (per epoch) and ``quota`` (blocks to sample)."""
    num_blocks_sql = f"({{}} + {block_words - 1}) DIV {block_words}".format
    size = "greatest(source_size, 1)"
    return targets.selectExpr(
        "*",
        "bigint(round(target)) AS words",
        f"{num_blocks_sql('source_size')} AS blocks",
    ).selectExpr(
        "*", f"words DIV {size} * blocks + {num_blocks_sql(f'words % {size}')} AS quota"
    )


def _bisect_shard_ranges(
    nodes: DataFrame, num_blocks: int, shards: int, seed: int
) -> DataFrame:
    """Split each node, a shard range with per-source allocations (``holdings``), into two children.

    The lower child receives exactly as many blocks as its shards hold. Each source's contribution
    is a hypergeometric draw conditioned on the preceding sources, so the joint distribution is
    multivariate hypergeometric.
    """
    midpoint = "((low + high) DIV 2)"
    block_offset_sql = (
        f"(CAST({{}} AS decimal(19, 0)) * {num_blocks}L DIV {shards}L)".format
    )

    def sample_source(state: Column, allocation: Column) -> Column:
        probability = uniform(
            F.lit(seed), F.col("low"), F.col("high"), allocation["source_no"]
        )
        num_sampled = hypergeometric_quantile(
            allocation["count"], state["left"], state["wanted"], probability
        )
        return F.struct(
            *alias_columns(
                left=state["left"] - allocation["count"],
                wanted=state["wanted"] - num_sampled,
            )
        )

    initial_state = F.expr(
        f"""struct({block_offset_sql("high")} - {block_offset_sql("low")} AS left,
        {block_offset_sql(midpoint)} - {block_offset_sql("low")} AS wanted)"""
    )
    lower_count = "(wanted[i] - wanted[i + 1])"

    def build_child_sql(low: str, high: str, first: str, count: str) -> str:
        allocation = f"struct(h.source_no, {first} AS first, {count} AS count)"
        child_allocations = (
            f"filter(transform(holdings, (h, i) -> {allocation}), h -> h.count > 0)"
        )
        return f"struct({low} AS low, {high} AS high, {child_allocations} AS holdings)"

    lower_child = build_child_sql("low", midpoint, "h.first", lower_count)
    upper_child = build_child_sql(
        midpoint, "high", f"h.first + {lower_count}", f"h.count - {lower_count}"
    )
    sampled_df = with_columns_no_pushdown(
        nodes, wanted=scan("holdings", initial_state, sample_source)["wanted"]
    )
    return sampled_df.selectExpr(f"inline(array({lower_child}, {upper_child}))").filter(
        "low < high"
    )


def _map_draws_to_blocks(
    draw_ranges: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Map each draw to its source ``block``, used ``length`` and ``position`` within its shard.

    Each epoch uses a new permutation of the source's full blocks and ends with the partial block,
    if any. The source's final draw is truncated to match its target.
    """
    source_metadata = sources.select("source_no", "source_size", "words", "blocks")
    num_full_blocks = F.expr(f"source_size DIV {block_words}")
    permuted_block = permute_index(
        F.col("turn"), num_full_blocks, F.lit(seed), F.col("source_no"), F.col("epoch")
    )
    remaining_words = f"words - epoch * source_size - turn * {block_words}"
    draw_keys = ["source_no", "draw"]
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), *draw_keys), *draw_keys
    )
    return (
        repartition_by_key(
            skew_join(
                checkpoint_and_cleanup(draw_ranges),
                source_metadata,
                ["source_no"],
                ["shard"],
            ),
            "shard",
        )
        .selectExpr("*", "explode(sequence(first, first + count - 1)) AS draw")
        .selectExpr("*", "int(draw DIV blocks) AS epoch", "draw % blocks AS turn")
        .select(
            "shard",
            "source_no",
            "epoch",
            *alias_columns(
                position=F.row_number().over(shuffle_window) - 1,
                block=F.when(F.col("turn") < num_full_blocks, permuted_block).otherwise(
                    F.col("turn")
                ),
                length=f"least({block_words}, {remaining_words})",
            ),
        )
    )


def _pieces(
    layout: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    """Return the document spans that overlap the used portion of each sampled block."""
    block_range = (
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    spans = (
        layout.filter("size > 0")
        .selectExpr(
            "row", "doc_id", "source_no", "size", "end - size - source_start AS start"
        )
        .selectExpr("*", f"explode({block_range}) AS block")
    )
    block_start = f"block * {block_words}"
    piece_start = f"greatest(start, {block_start})"
    return (
        spans.join(disable_broadcast(sampled_blocks), ["source_no", "block"])
        .selectExpr(
            "shard",
            "position",
            f"{piece_start} - {block_start} AS offset",
            "doc_id",
            f"{piece_start} - start AS first_word",
            f"least(start + size, {block_start} + length) - {piece_start} AS n_words",
            "epoch",
            "row",
        )
        .filter("n_words > 0")
    )
