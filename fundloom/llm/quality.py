"""Score document quality from text statistics, using two fixed rules and gradient-boosted trees."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.batches import (
    ColumnBatch,
    balanced_sample,
    quoted_col,
    text_or_empty,
    with_computed_columns,
)
from fundloom.llm.boosting import BoostedTrees, Features, fit_trees
from fundloom.llm.words import (
    WHITESPACE_BYTES,
    TokenizedTexts,
    build_byte_lookup,
    sum_segments,
    splitmix64,
    get_utf8_buffers,
)

SAMPLE_SIZE = 20_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The score is non-increasing (-1) or non-decreasing (1) in each of these features.
MONOTONE_CONSTRAINTS = {
    "words": 1,
    "symbol_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "exclamation_share": -1,
    "duplicate_line_share": -1,
    "repeat_share": -1,
    "top_word_share": -1,
}

# Byte lookup table for each character count. 0x80 to 0xBF are UTF-8 continuation bytes.
_CHARACTER_CLASSES = {
    "word_chars": ~build_byte_lookup(WHITESPACE_BYTES + bytes(range(0x80, 0xC0))),
    "n_symbols": build_byte_lookup(b"#*$%&|<>"),
    "n_capitals": build_byte_lookup(string.ascii_uppercase.encode()),
    "n_digits": build_byte_lookup(string.digits.encode()),
    "n_exclamations": build_byte_lookup(b"!?"),
    "n_stops": build_byte_lookup(b".,;:"),
}
_OUTPUT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_STATISTICS = sorted(
    {*_OUTPUT_STATISTICS, *_CHARACTER_CLASSES, "n_lines", "n_distinct", "n_top_word"}
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_size: int = SAMPLE_SIZE,
) -> BoostedTrees:
    """Fit the quality model on at most ``sample_size`` documents labelled 1 (good) or 0 (bad).

    The sample is class-balanced. Null keys and labels are ignored, and if no document is labelled
    the model accepts everything. Each row of ``labels`` is one training example, so duplicate
    labels add weight and conflicting labels cancel out.
    """
    texts_df = docs.select(
        quoted_col(key).alias("id"), text_or_empty(text).alias("text")
    )
    labels_df = labels.select(
        quoted_col(key).alias("id"), quoted_col(label).cast("boolean").alias("label")
    )
    sampled_df = balanced_sample(
        labels_df.join(texts_df, "id", "left_semi"), sample_size
    )
    schema = ", ".join(f"{name} long" for name in _STATISTICS)
    stats_df = with_computed_columns(
        texts_df.join(sampled_df, "id"), F.col("text"), document_statistics, schema
    )
    columns = ["label", *_STATISTICS]
    sample = (
        stats_df.drop("text")
        .orderBy(F.xxhash64("id"), *columns)
        .limit(sample_size)
        .toArrow()
    )
    train_data = {name: sample[name].to_numpy() for name in columns}
    return fit_trees(
        _build_features(train_data),
        train_data["label"].astype(float),
        MONOTONE_CONSTRAINTS,
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, text: str = "text"
) -> DataFrame:
    """Add text statistics and the ``base_failed``, ``kept`` and ``quality_score`` columns.

    The statistics are ``n_words``; ``word_chars``, the number of code points in words;
    ``n_symbols``, the number of ``#*$%&|<>`` characters; ``n_dup_lines``, the number of non-blank
    lines that duplicate an earlier line; and ``n_repeat_words``, the number of words in 8-word
    windows that occur more than once in the text. A row fails the base rules if it has fewer than
    20 words or more than 30% repeated words. It is kept if it passes the base rules and its score,
    the predicted probability that it is good, is at least 0.5.

    Null and empty texts get zero for every statistic and fail. Rows are scored independently, so
    duplicates get the same result, and empty input gives empty output. The added columns overwrite
    existing columns with the same names.
    """

    def score_batch(texts: pa.Array) -> ColumnBatch:
        stats = document_statistics(texts)
        n_words = stats["n_words"]
        n_repeat_words = stats["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        score = model.probability(_build_features(stats))
        predictions = {
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= 0.5),
            "quality_score": score,
        }
        return {name: stats[name] for name in _OUTPUT_STATISTICS} | predictions

    stats_schema = ", ".join(f"{name} long" for name in _OUTPUT_STATISTICS)
    schema = f"{stats_schema}, base_failed boolean, kept boolean, quality_score double"
    return with_computed_columns(docs, text_or_empty(text), score_batch, schema)


def filter_quality_documents(
    docs: DataFrame, model: BoostedTrees, text: str = "text"
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their original columns."""
    wrapped_df = docs.select(
        text_or_empty(text).alias("text"), F.struct("*").alias("row")
    )
    return score_quality(wrapped_df, model).where("kept").select("row.*")


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character, line and word counts over the full text of each document."""
    data, offsets = get_utf8_buffers(texts)
    char_counts = {
        name: sum_segments(lookup[data], offsets)
        for name, lookup in _CHARACTER_CLASSES.items()
    }
    return (
        char_counts
        | _compute_line_counts(texts)
        | _compute_word_counts(TokenizedTexts.of(texts))
    )


def _compute_line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_doc = pc.split_pattern(texts, "\n")
    lines = lines_per_doc.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    doc_indices = pc.list_parent_indices(lines_per_doc).filter(has_word).to_numpy()
    line_ids = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(doc_indices << 32 | line_ids).duplicated()
    return {
        "n_lines": np.bincount(doc_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(doc_indices[is_duplicate], minlength=len(texts)),
    }


def _compute_word_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    doc_indices = words.owners
    doc_word_keys, word_counts = np.unique(
        doc_indices << 32 | words.codes, return_counts=True
    )
    top_word_counts = np.zeros_like(words.sizes)
    np.maximum.at(top_word_counts, doc_word_keys >> 32, word_counts)
    starts = words.window_starts(REPEAT_WINDOW)
    doc_window_keys = splitmix64(words.hashes(starts, REPEAT_WINDOW)) + doc_indices[
        starts
    ].view(np.uint64)
    repeated_starts = starts[pd.Index(doc_window_keys).duplicated(keep=False)]
    return {
        "n_words": words.sizes,
        "n_distinct": np.bincount(doc_word_keys >> 32, minlength=len(top_word_counts)),
        "n_top_word": top_word_counts,
        "n_repeat_words": sum_segments(
            words.covered(repeated_starts, REPEAT_WINDOW), words.offsets
        ),
    }


def _build_features(counts: Features) -> Features:
    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    return {
        "words": counts["n_words"],
        "word_length": ratio("word_chars", "n_words"),
        "line_length": ratio("n_words", "n_lines"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "exclamation_share": ratio("n_exclamations", "n_words"),
        "stop_share": ratio("n_stops", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "distinct_share": ratio("n_distinct", "n_words"),
        "top_word_share": ratio("n_top_word", "n_words"),
    }
