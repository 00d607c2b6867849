"""Language identification with a byte-level recurrent network."""

from __future__ import annotations

import string
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.batches import (
    ColumnBatch,
    balanced_sample,
    quoted_col,
    text_or_empty,
    with_computed_columns,
)
from fundloom.llm.byte_gru import LANES_PER_STEP, STRETCH_BYTES, ByteGru, train_gru
from fundloom.llm.words import build_byte_lookup, sum_segments, get_utf8_buffers

UNDETERMINED = "und"
SAMPLE_SIZE = 8_000
MIN_SCORE = 0.5

# Familiarity is positive when a language's bigram model predicts a text's letters better than a
# uniform distribution over this many symbols.
BASELINE_ALPHABET_SIZE = 48

_LETTER = r"\p{L}"

# Normalizes bytes for the bigram model: lowercases A-Z and maps ASCII non-letters to 0.
_BYTE_TO_LETTER = np.frombuffer(
    bytes(range(256)).lower(), np.uint8
) * build_byte_lookup(string.ascii_letters.encode() + bytes(range(128, 256)))


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages and their classifier network, which is None if there are no languages.

    The network always predicts a known language, so ``spelling`` is used to check that the
    prediction is plausible. For each language and byte bigram, it holds the log2 likelihood ratio
    of the second byte against a uniform baseline.
    """

    languages: tuple[str, ...]
    network: ByteGru | None
    spelling: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> ColumnBatch:
        """Return each text's most likely language, its probability and a familiarity score."""
        if self.network is None:
            zero_scores = dict.fromkeys(("score", "familiarity"), np.zeros(len(texts)))
            return {"lang_pred": [UNDETERMINED] * len(texts), **zero_scores}
        data, offsets = get_utf8_buffers(texts)
        probabilities = self.network.pool(data, offsets)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = probabilities.argmax(axis=1)
        bigrams = _bigram_indices(data, offsets, predictions)
        letter_counts = np.maximum(sum_segments(bigrams % 256 > 0, offsets), 1)
        return {
            "lang_pred": np.where(
                has_letter, np.take(self.languages, predictions), UNDETERMINED
            ),
            "score": probabilities.max(axis=1) * has_letter,
            "familiarity": sum_segments(self.spelling.take(bigrams), offsets)
            / letter_counts
            * has_letter,
        }


def fit_language_model(
    docs_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    sample_size: int = SAMPLE_SIZE,
    hidden_size: int = 8,
    steps: int = 300,
) -> LanguageModel:
    """Train on byte spans sampled from the full texts of at most ``sample_size`` rows.

    The sample is balanced across languages, and ``key`` is used only for sampling. Rows with a
    null key, a null language or no letters are ignored, and duplicate rows count once. The
    defaults suit a handful of languages; for more, increase ``hidden_size`` (units per direction)
    and ``steps``.
    """
    labeled_df = docs_df.select(
        quoted_col(key).alias("id"),
        quoted_col(language).cast("string").alias("label"),
        text_or_empty(text).alias("text"),
    )
    sample = sample_training_spans(
        labeled_df, sample_size, steps * LANES_PER_STEP
    ).toArrow()
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    data, offsets = get_utf8_buffers(sample["stretch"].combine_chunks())
    network = train_gru(data, offsets, labels, hidden_size, steps)
    return LanguageModel(
        tuple(languages), network, _fit_bigram_model(data, offsets, labels)
    )


def sample_training_spans(
    labeled_df: DataFrame, sample_size: int, count: int
) -> DataFrame:
    """Draw about ``count`` byte spans, balanced across labels, from a sample of the rows.

    Start offsets are uniformly distributed within each sampled text. Spans are extracted map-side,
    so long texts are never shuffled.
    """
    rows_per_label = F.count("*").over(Window.partitionBy("label"))
    num_labels = F.size(F.collect_set("label").over(Window.partitionBy()))
    sample_df = balanced_sample(labeled_df, sample_size).distinct()
    span_counts_df = F.broadcast(
        sample_df.withColumn("draws", F.ceil(count / (num_labels * rows_per_label)))
    )
    start_sql = f"1 + pmod(xxhash64(id, draw), greatest(1, octet_length(text) - {STRETCH_BYTES - 1}))"
    spans_sql = f"transform(sequence(1, draws), draw -> substr(binary(text), {start_sql}, {STRETCH_BYTES}))"
    spans = F.when(F.col("text").rlike(_LETTER), F.expr(spans_sql))
    return (
        labeled_df.join(span_counts_df, ["id", "label"])
        .select("id", "label", F.explode(spans).alias("stretch"))
        .distinct()
        .orderBy(F.xxhash64("id", "stretch"), "label", "stretch")
        .limit(count + sample_size)
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` pooled over every byte of the text, and ``familiarity``.

    Familiarity is measured in bits per letter and is negative when the text's spelling does not
    fit the predicted language. Null texts and texts without letters get ``und`` with both values
    set to 0, as do all texts if the model is untrained. Ties are broken by language name. Rows are
    scored independently, so duplicates get the same result up to rounding, and empty input produces
    empty output. Existing columns with the same names are overwritten.
    """
    prediction_schema = "lang_pred string, score double, familiarity double"
    return with_computed_columns(
        docs_df, text_or_empty(text), model.predict, prediction_schema
    )


def filter_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    text: str = "text",
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows, unchanged, that score at least ``min_score`` in one of ``languages``.

    ``languages`` defaults to all the model's languages. Texts in an unknown language or script
    fail the familiarity check and are dropped regardless of the network's confidence. An untrained
    model cannot classify texts, so it keeps every text that contains a letter.
    """
    if model.network is None:
        return docs_df.filter(text_or_empty(text).rlike(_LETTER))
    rows_df = docs_df.select(
        text_or_empty(text).alias("text"), F.struct("*").alias("row")
    )
    is_target_language = F.col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    scored_df = identify_languages(rows_df, model).filter("familiarity > 0")
    return scored_df.filter(is_target_language & (F.col("score") >= min_score)).select(
        "row.*"
    )


def _bigram_indices(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each byte's flat index into a (language, previous symbol, current symbol) table."""
    symbols = _BYTE_TO_LETTER[data].astype(np.int32)
    previous_symbols = np.r_[np.int32(0), symbols]
    previous_symbols[offsets] = 0
    language_ids = np.repeat(labels.astype(np.int32), np.diff(offsets))
    return language_ids << 16 | previous_symbols[:-1] << 8 | symbols


def _fit_bigram_model(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit a letter bigram model for each language, smoothed with unigram frequencies."""
    flat_counts = np.bincount(
        _bigram_indices(data, offsets, labels), minlength=labels.max() + 1 << 16
    )
    bigram_counts = flat_counts.reshape(-1, 256, 256)[..., 1:]
    unigram_counts = bigram_counts.sum(axis=1, keepdims=True) + 0.5
    smoothed = bigram_counts + unigram_counts / unigram_counts.sum(
        axis=2, keepdims=True
    )
    log_ratios = np.log2(
        BASELINE_ALPHABET_SIZE * smoothed / smoothed.sum(axis=2, keepdims=True)
    )
    return np.pad(log_ratios, [(0, 0), (0, 0), (1, 0)]).ravel()
