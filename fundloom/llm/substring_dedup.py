"""Substring deduplication: remove passages that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fundloom.llm.batches import BATCH_BYTES, ColumnBatch, to_list_array, quoted_col
from fundloom.llm.window_counts import FAN_OUT, PackedBlocks, BlockWindows
from fundloom.llm.words import WHITESPACE_BYTES, TokenizedTexts, build_byte_lookup

WINDOW_WORDS = 35

_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)
_IS_BLANK = build_byte_lookup(WHITESPACE_BYTES)


def remove_repeated_passages(
    docs: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BATCH_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across rows.

    The Rabin-Karp hashes of all windows are counted across the corpus, and repeated windows are
    merged into maximal spans. Repeats are detected on the original input, and every occurrence is
    removed, including the first.

    Returns every row with the spans removed from ``text``, plus ``n_words`` (before removal),
    ``n_removed`` and ``removed``, the spans as zero-based, end-exclusive word positions. These
    overwrite existing columns with the same names. Whitespace after a span is removed with it; all
    other whitespace is preserved. Null texts stay null, texts shorter than a window are unchanged,
    and duplicate rows count as repeats of each other. Empty input gives empty output.
    ``block_bytes`` and ``fan_out`` control task size and do not affect the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    input_df = docs.drop(*added_schema.names).withColumn(
        text, quoted_col(text).cast("string")
    )
    blocks = PackedBlocks.pack(input_df, text, block_bytes, fan_out)
    shards = blocks.shards

    def tokenize(block: pa.RecordBatch) -> tuple[TokenizedTexts, np.ndarray]:
        words = TokenizedTexts.of(block[text])
        return words, np.ones(len(words.codes), bool)

    def deduplicate_block(
        block: pa.RecordBatch, count_responses: list[bytes]
    ) -> ColumnBatch:
        words = TokenizedTexts.of(block[text])
        windows = BlockWindows(words, window, shards)
        repeated_starts = windows.starts[
            windows.totals(count_responses)[windows.kinds] > 1
        ]
        doc_indices, starts, ends = _merge_windows(words, repeated_starts, window)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        span_counts = np.bincount(doc_indices, minlength=len(block))
        return {
            **dict(zip(block.column_names, block.columns)),
            text: _remove_spans_from_texts(block[text], span_counts, starts, ends),
            "n_words": words.sizes,
            "n_removed": np.bincount(doc_indices, ends - starts, len(block)).astype(
                np.int64
            ),
            "removed": to_list_array(spans, span_counts),
        }

    output_schema = StructType(input_df.schema.fields + added_schema.fields)
    return blocks.resolve(
        [blocks.count(window, tokenize)], deduplicate_block, output_schema
    )


def _merge_windows(
    words: TokenizedTexts, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted windows that overlap or are adjacent into (document index, start, end) spans."""
    doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (np.diff(starts) > width) | (np.diff(doc_indices) > 0)
    is_span_end = np.roll(is_span_start, -1)
    doc_offsets = words.offsets[doc_indices[is_span_start]]
    return (
        doc_indices[is_span_start],
        starts[is_span_start] - doc_offsets,
        starts[is_span_end] + width - doc_offsets,
    )


def _remove_spans_from_texts(
    texts: pa.Array, span_counts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    cumulative_counts = np.cumsum(span_counts)
    for row in np.flatnonzero(span_counts):
        row_spans = slice(
            cumulative_counts[row] - span_counts[row], cumulative_counts[row]
        )
        encoded[row] = _remove_spans(encoded[row], starts[row_spans], ends[row_spans])
    return pa.array(encoded, pa.binary()).view(pa.string())


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    is_whitespace = _IS_BLANK[np.frombuffer(b" " + text, np.uint8)]
    word_offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    retained_ranges = zip([0, *word_offsets[ends]], [*word_offsets[starts], len(text)])
    return b"".join(text[start:end] for start, end in retained_ranges)
