"""Mine collocations by sort-merging n-gram counts in two sort orders.

In *prefix order* a phrase sorts directly before the phrases that start with it, and in *suffix
order* before those that end with it. N-grams of all lengths are sorted together and scanned in one
pass: the most recent shorter row is a phrase's prefix (or suffix), and the next row is its most
frequent extension. This avoids per-phrase lookups (Heafield et al., 2013).
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.batches import quoted_col, checkpoint_and_cleanup, text_or_empty
from fundloom.llm.phrase_counts import MAX_WORDS, count_frequent_phrases

MIN_COUNT = 10
PHRASES_PER_LANGUAGE = 2_000

# Drop a phrase if a longer one accounts for at least this percentage of its occurrences.
ABSORBED_PERCENT = 50

SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"

# Fan-in of the top-k merge: one task merges the top phrases of this many range partitions.
RANGES_PER_MERGE = 256


def mine_collocations(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    min_count: int = MIN_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
    top: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """Return the ``top`` bigrams and trigrams per language, as ranked by ``rank_collocations``.

    ASCII letters are lowercased. Texts of any length are split into segments on ``.,;:!?`` and line
    breaks, then into words on spaces and tabs. Every occurrence within a segment counts, including
    overlapping ones and those in duplicate rows. Null or empty text has no words, a null language
    becomes ``und``, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.coalesce(
            quoted_col(language_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)
        ).alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    return rank_collocations(
        checkpoint_and_cleanup(count_frequent_phrases(texts, min_count)),
        absorbed_percent,
        top,
    )


def rank_collocations(
    counts: DataFrame,
    absorbed_percent: int = ABSORBED_PERCENT,
    top: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """Rank ``count_frequent_phrases`` output as ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a`` times, split into parts that occur ``l`` and ``r`` times, scores
    ``floor(1000000 * a * a / (l * r))`` in exact arithmetic. The lowest-scoring split is used, or
    the first of them on a tie. ``n`` is the language's total word count. Phrases with equal scores
    are ordered by descending frequency, then by byte order.
    """
    by_suffix = _sort_merge_part_counts(
        counts, F.reverse("words"), "suffixes", "left_extension"
    )
    by_prefix = _sort_merge_part_counts(
        by_suffix.drop("range"), F.col("words"), "prefixes", "right_extension"
    )
    to_decimal = "CAST({} AS decimal(19, 0))".format
    left = "prefixes[k]"
    right = "suffixes[size(words) - k]"
    score = f"{to_decimal('count')} * count * {SCORE_SCALE} DIV ({to_decimal(left)} * {right})"
    split = f"struct({score} AS score, k, {left} AS l, {right} AS r)"
    min_split = f"array_min(transform(sequence(1, size(words) - 1), k -> {split}))"
    max_extension_count = to_decimal("greatest(left_extension, right_extension)")
    scored = (
        by_prefix.filter("size(words) > 1")
        .filter(
            f"{max_extension_count} * 100 < {to_decimal('count')} * {absorbed_percent}"
        )
        .withColumn("cut", F.expr(min_split))
        .selectExpr(
            "lang",
            "range",
            "array_join(words, ' ') AS phrase",
            "count AS a",
            "cut.l",
            "cut.r",
            "prefixes[0] AS n",
            "cut.score",
        )
    )
    return _top_k_per_language(scored, top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _sort_merge_part_counts(
    counts: DataFrame, sort_words: Column, parts_col: str, extension_col: str
) -> DataFrame:
    """Sort phrases by ``sort_words`` and attach their prefix and extension counts in one pass.

    ``parts_col`` is an array of the counts of a phrase's first 0, 1 and 2 words. For a bigram,
    ``extension_col`` is the highest count of any trigram that starts with it. Rows are evenly
    range-partitioned regardless of word boundaries, so a frequent word cannot cause skew. Each
    partition needs only four values from its neighbours.
    """
    length = F.size("words")
    prefix = [F.get(sort_words, position) for position in range(MAX_WORDS - 1)]
    sort_keys = [
        F.col("lang"),
        *prefix,
        length,
        -F.col("count"),
        F.get(sort_words, MAX_WORDS - 1),
    ]
    sorted_df = checkpoint_and_cleanup(
        counts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    trigram_count = F.when(length == MAX_WORDS, F.col("count")).otherwise(0)
    counts_by_length = [
        F.when(length == size, F.col("count")) for size in range(MAX_WORDS)
    ]
    last_counts = [
        F.max_by("count", F.when(count.isNotNull(), F.col("place")))
        for count in counts_by_length
    ]
    summary = sorted_df.groupBy("range").agg(
        F.min_by(trigram_count, "place"), F.array(*last_counts)
    )
    boundaries = {
        range_id: (first, lasts) for range_id, first, lasts in summary.collect()
    }
    empty_boundary = (None, [None] * MAX_WORDS)
    firsts, lasts = zip(
        *(
            boundaries.get(range_id, empty_boundary)
            for range_id in range(max(boundaries, default=0) + 1)
        )
    )

    window = Window.partitionBy("range").orderBy("place")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    part_counts = [
        F.coalesce(
            F.last(count, ignorenulls=True).over(running_window),
            _lookup_by_range(_exclusive_forward_fill(last_by_range)),
        )
        for count, last_by_range in zip(counts_by_length, zip(*lasts))
    ]
    next_range_count = _lookup_by_range(_exclusive_forward_fill(firsts[::-1])[::-1])
    next_count = F.coalesce(F.lead(trigram_count).over(window), next_range_count)
    extension_count = F.when(length == MAX_WORDS - 1, next_count).otherwise(0)
    return sorted_df.withColumns(
        {parts_col: F.array(*part_counts), extension_col: extension_count}
    ).drop("place")


def _exclusive_forward_fill(values: tuple[int | None, ...]) -> list[int]:
    """Return the last non-``None`` value before each position, or 0 if there is none."""
    return list(
        accumulate(values[:-1], lambda acc, x: acc if x is None else x, initial=0)
    )


def _lookup_by_range(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[range]")


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return each language's ``top`` rows with ``rank``, selected per range, then tree-merged."""
    window = Window.partitionBy("range", "lang").orderBy(
        F.desc("score"), F.desc("a"), "phrase"
    )
    rank = F.row_number().over(window).cast("long")
    num_ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_df = scored.withColumn("rank", rank).filter(f"rank <= {top}")
    while num_ranges:
        num_ranges //= RANGES_PER_MERGE
        merged_range = (
            F.expr(f"range DIV {RANGES_PER_MERGE}") if num_ranges else F.lit(0)
        )
        top_df = (
            top_df.withColumn("range", merged_range)
            .withColumn("rank", rank)
            .filter(f"rank <= {top}")
        )
    return top_df
