"""Score texts with a corpus-wide n-gram model, evaluated as a weighted backoff automaton.

The full model is never loaded on a single machine. The n-gram counts stay sharded and unpruned,
and each block of texts fetches only the part of the automaton reachable from its own tokens.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundloom.llm.batches import BATCH_BYTES, ColumnBatch, quoted_col, text_or_empty
from fundloom.llm.window_counts import FAN_OUT, PackedBlocks, BlockWindows
from fundloom.llm.words import TokenizedTexts, sum_segments

# Start/end-of-text token. It is hashed from whitespace, which cannot appear in a word.
_BOUNDARY_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
_ROOT_STATE = 0
_LANE_TOKENS = 128
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class DirichletSmoothing:
    """Dirichlet smoothing: p(w | h) = (c(hw) + a p(w | shorter h)) / (c(h) + a).

    The prior weight a = ``strength`` * c(h) ** ``growth`` scales with the number of distinct words
    that follow a history (Heaps' law). The probabilities given any history sum to 1.
    """

    strength: float = 8.0
    growth: float = 0.7

    def prior_weight(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


def score_documents(
    docs: DataFrame,
    train_filter: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    order: int = 3,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
    block_bytes: int = BATCH_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on ``train_filter`` rows and score every row.

    Tokens are the ASCII-lowercased words followed by one end token. Returns one row per input row
    with ``key``; ``n_tokens``; ``n_known``, the number of tokens seen in training;
    ``train_tokens``; ``score``, the log10 probability of the text under the model; and
    ``base_score``, its log10 probability under the unigram model, where a token has probability
    (count + 0.5) / (train_tokens + 0.5 * (distinct tokens + 1)).

    Null text is treated as empty and has only the end token. Keys may be null or duplicated,
    duplicate rows are counted individually, and other columns are ignored. If the training set is
    empty, scores are 0. ``block_bytes`` and ``fan_out`` affect task size only, not the results.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    is_train = (
        F.lit(True) if train_filter is None else F.coalesce(train_filter, F.lit(False))
    )
    input_df = docs.select(
        quoted_col(key).alias("key"),
        text_or_empty(text).alias("text"),
        is_train.alias("learned"),
    )
    blocks = PackedBlocks.pack(input_df, "text", block_bytes, fan_out)
    counts = [
        blocks.count(n, partial(_tokenize_block, width=n)) for n in range(1, order + 1)
    ]
    train_tokens, vocab_size = (
        n or 0 for n in counts[0].agg(F.sum("windows"), F.sum("kinds")).first()
    )
    score_fn = partial(
        _score_block,
        shards=blocks.shards,
        mass=train_tokens + 0.5 * (vocab_size + 1),
        smoothing=smoothing,
    )
    schema = StructType([input_df.schema["key"], *StructType.fromDDL(_SCORES_SCHEMA)])
    return blocks.resolve(counts, score_fn, schema).select(
        F.col("key").alias(key),
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


@dataclass(frozen=True)
class BackoffAutomaton:
    """Weighted automaton with a state per observed history and an arc per observed n-gram.

    Weights are log10 probabilities. If a state has no arc for a token, its failure arc moves to the
    next shorter history and adds the backoff weight. The root state (the empty history) has an arc
    for every token.
    """

    alphabet: int
    arcs: pd.Index
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray
    order: int

    @classmethod
    def build(
        cls,
        tokens: TokenizedTexts,
        unigram_counts: np.ndarray,
        higher_order_counts: Iterable[tuple[BlockWindows, np.ndarray]],
        mass: float,
        smoothing: DirichletSmoothing,
    ) -> BackoffAutomaton:
        """Build a block's automaton from corpus-wide unigram and higher-order n-gram counts.

        Arc ``i`` represents an n-gram, and state ``i + 1`` represents that n-gram as a history.
        """
        vocab_size = len(unigram_counts)
        labels = np.arange(vocab_size)
        counts = np.r_[1, unigram_counts]
        probs = np.r_[1, (unigram_counts + 0.5) / mass]
        suffixes = np.full(vocab_size + 1, _ROOT_STATE)
        state_at = tokens.codes.astype(np.int64) + 1
        order, top_order_start = 1, 1
        for order, (windows, totals) in enumerate(higher_order_counts, start=2):
            seen = totals > 0
            starts = windows.examples[seen]
            history = state_at[starts]
            suffix = state_at[starts + 1]
            prior = smoothing.prior_weight(counts[history])
            ngram_probs = (totals[seen] + prior * probs[suffix]) / (
                counts[history] + prior
            )
            top_order_start = len(counts)
            state_at[windows.starts] = (top_order_start - 1 + np.cumsum(seen))[
                windows.kinds
            ]
            labels = np.r_[
                labels, history * vocab_size + tokens.codes[starts + order - 1]
            ]
            counts = np.r_[counts, totals[seen]]
            probs = np.r_[probs, ngram_probs]
            suffixes = np.r_[suffixes, suffix]
        # Highest-order n-grams are never used as histories, so their arcs point to their suffixes.
        targets = np.r_[np.arange(1, top_order_start), suffixes[top_order_start:]]
        prior = smoothing.prior_weight(counts[:top_order_start])
        backoff = np.log10(prior / (counts[:top_order_start] + prior))
        weights = np.log10(probs[1:])
        return cls(
            vocab_size, pd.Index(labels), targets, weights, suffixes, backoff, order
        )

    def step(
        self, states: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token and return the next states and accumulated weights."""
        next_states = np.empty_like(states)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(states * self.alphabet + codes[pending])
            found = arcs >= 0
            next_states[pending[found]] = self.arc_target[arcs[found]]
            weights[pending] += np.where(
                found, self.arc_weight[arcs], self.failure_weight[states]
            )
            pending = pending[~found]
            states = self.failure_target[states[~found]]
        return next_states, weights

    def traverse(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each token's log10 probability, scanning each text left to right from the root.

        Tokens are split into fixed-size lanes that advance in one vectorized step. A state depends
        only on the last ``order - 1`` tokens, so each lane replays those to recover its exact
        initial state.
        """
        num_tokens = len(tokens.codes)
        is_text_start = np.zeros(num_tokens, bool)
        is_text_start[tokens.offsets[:-1]] = True
        lane_starts = np.arange(0, num_tokens, _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = np.empty((len(lane_starts), _LANE_TOKENS))
        for offset in range(1 - self.order, _LANE_TOKENS):
            positions = np.clip(lane_starts + offset, 0, num_tokens - 1)
            states[is_text_start[positions]] = _ROOT_STATE
            states, weights[:, max(offset, 0)] = self.step(
                states, tokens.codes[positions]
            )
        return weights.ravel()[:num_tokens]


def _tokens(block: pa.RecordBatch) -> TokenizedTexts:
    """Tokenize each text into lowercased words, with a boundary token at each end."""
    words = TokenizedTexts.of(pc.ascii_lower(block["text"]))
    offsets = words.offsets + 2 * np.arange(len(words.offsets))
    codes = np.full(offsets[-1], len(words.vocabulary), np.int32)
    codes[np.arange(len(words.codes)) + 2 * words.owners + 1] = words.codes
    return TokenizedTexts(codes, offsets, np.append(words.vocabulary, _BOUNDARY_HASH))


def _tokenize_block(
    block: pa.RecordBatch, width: int
) -> tuple[TokenizedTexts, np.ndarray]:
    tokens = _tokens(block)
    train_mask = np.repeat(
        block["learned"].to_numpy(zero_copy_only=False), tokens.sizes
    )
    if width == 1:
        # Skip the start token: it is only used as a history, and its count equals the end token's.
        train_mask[tokens.offsets[:-1]] = False
    return tokens, train_mask


def _score_block(
    block: pa.RecordBatch,
    *replies: list[bytes],
    shards: int,
    mass: float,
    smoothing: DirichletSmoothing,
) -> ColumnBatch:
    tokens = _tokens(block)

    def get_ngram_counts(width: int) -> tuple[BlockWindows, np.ndarray]:
        windows = BlockWindows(tokens, width, shards)
        return windows, windows.totals(replies[width - 1])

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[tokens.offsets[:-1]] = 0
        return sum_segments(values, tokens.offsets)

    unigram_windows, totals = get_ngram_counts(1)
    unigram_counts = np.zeros(len(tokens.vocabulary), np.int64)
    unigram_counts[tokens.codes[unigram_windows.examples]] = totals
    higher_order_counts = map(get_ngram_counts, range(2, len(replies) + 1))
    automaton = BackoffAutomaton.build(
        tokens, unigram_counts, higher_order_counts, mass, smoothing
    )
    return {
        "key": block["key"],
        "n_tokens": tokens.sizes - 1,
        "n_known": sum_per_text(unigram_counts[tokens.codes] > 0),
        "base_score": sum_per_text(
            np.log10((unigram_counts + 0.5) / mass)[tokens.codes]
        ),
        "score": sum_per_text(automaton.traverse(tokens)),
    }
