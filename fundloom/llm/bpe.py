"""Byte-level BPE encoding and decoding, with divide-and-conquer encoding of long texts.

A long text is recursively split in half, ignoring word boundaries, until its chunks (leaves) are
short enough. The leaves are encoded in parallel and then merged pairwise. Splitting can change
nearby tokens, so each merge re-encodes a window around the boundary, doubling the window until the
new tokens match the old ones at both ends. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from fundloom.llm.batches import (
    ColumnBatch,
    to_list_array,
    to_strings,
    quoted_col,
    prepare_for_udf,
    map_batches,
    text_or_empty,
)
from fundloom.operators.skew import repartition_by_key

LEAF_CHARS = 32_768

# Number of tokens that must match at each end of a window. They span more characters than the word
# pattern's lookahead or any special token, so the split cannot affect word boundaries beyond them.
# Within a word, a token sequence is correct if every adjacent pair is correct.
_MARGIN = 64

# The ByteLevel pre-tokenizer regex. Its `\s+(?!\S)` is rewritten to match in blocks of 256, which
# is equivalent but avoids a regex stack overflow on millions of whitespace characters.
_WORD_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:\s{256})*\s{1,256}(?!\S)|\s"
)

# ByteLevel files map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_IDS_FIELD = StructField("ids", ArrayType(IntegerType()))


class BpeVocabulary(NamedTuple):
    """A byte-level BPE vocabulary, with a mask of tokens that start on a character boundary."""

    merger: tiktoken.Encoding
    opens_character: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> BpeVocabulary:
        """Load a ``tokenizers`` JSON file. It must be plain ByteLevel BPE, IDs in merge order."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        byte_decoder = dict(enumerate(non_printable, start=256))
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=_WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
            explicit_n_vocab=len(ranks) + len(special_tokens),
        )
        is_char_start = np.ones(encoding.n_vocab, bool)
        is_char_start[
            [rank for token, rank in ranks.items() if token[0] & 0xC0 == 0x80]
        ] = False
        return cls(encoding, is_char_start)

    def encode(self, text: str) -> np.ndarray:
        """Encode a text to token IDs. Special tokens are recognized but never added."""
        return self.merger.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text. Unknown IDs are skipped and invalid UTF-8 becomes U+FFFD."""
        return self.merger.decode(
            ids[(ids >= 0) & (ids < self.merger.n_vocab)].tolist()
        )

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token IDs of consecutive chunks into the token IDs of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        mid = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:mid]), self.concatenate(chunks[mid:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        radius = 2 * _MARGIN
        while True:
            start = max(len(left) - radius, 0)
            end = min(radius, len(right))
            while start > 0 and not self.opens_character[left[start]]:
                start -= 1
            while end < len(right) and not self.opens_character[right[end]]:
                end += 1
            old_ids = np.r_[left[start:], right[:end]]
            new_ids = self.encode(self.decode(old_ids))
            left_matches = start == 0 or np.array_equal(
                new_ids[:_MARGIN], old_ids[:_MARGIN]
            )
            right_matches = end == len(right) or np.array_equal(
                new_ids[-_MARGIN:], old_ids[-_MARGIN:]
            )
            if left_matches and right_matches:
                return np.r_[left[:start], new_ids, right[end:]]
            radius *= 2


class Tokenizer:
    """Encodes and decodes DataFrame columns using a broadcast vocabulary of about 1 MB."""

    def __init__(self, spark: SparkSession, path: str | Path):
        # Broadcast a plain tuple: pickles reference classes by name, and this package may not be
        # installed on the executors.
        broadcast_vocab = spark.sparkContext.broadcast(tuple(BpeVocabulary.load(path)))
        self._pairs = lambda: BpeVocabulary(*broadcast_vocab.value)

    def encode(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        leaf_chars: int = LEAF_CHARS,
    ) -> DataFrame:
        """Return ``key`` and ``ids`` for every row, without truncation, padding or added tokens.

        Only texts longer than ``leaf_chars`` are split and shuffled. Null and empty texts yield
        empty ID lists. Keys may be null or non-unique, duplicate rows are preserved, and other
        columns are ignored. Empty input yields no rows.
        """
        df = prepare_for_udf(
            docs.select(quoted_col(key).alias("key"), text_or_empty(text).alias("text"))
        )
        is_long = (F.octet_length("text") > leaf_chars) & (
            F.length("text") > leaf_chars
        )
        short_df = self._encode_pieces(df.filter(~is_long))
        leaves_df = repartition_by_key(
            _split_into_leaves(df.filter(is_long), leaf_chars), "key", "digest", "leaf"
        )
        long_df = self._join_leaves(self._encode_pieces(leaves_df))
        return short_df.unionByName(long_df).withColumnRenamed("key", key)

    def decoded(self, ids: Column | str) -> Column:
        """Decode a token ID column, keeping special tokens. Null lists and IDs decode as empty."""
        get_vocab = self._pairs

        @F.arrow_udf("string")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                [get_vocab().decode(ids) for ids in to_id_arrays(id_lists)], pa.string()
            )

        return decode_udf(ids)

    def _encode_pieces(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with its token IDs in ``ids``."""
        get_vocab = self._pairs
        passthrough_schema = df.drop("text").schema

        def encode_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            ids = _to_id_lists(
                [get_vocab().encode(text) for text in to_strings(batch["text"])]
            )
            yield {
                **{name: batch[name] for name in passthrough_schema.names},
                "ids": ids,
            }

        return map_batches(
            df, encode_batch, StructType([*passthrough_schema, _IDS_FIELD])
        )

    def _join_leaves(self, leaves_df: DataFrame) -> DataFrame:
        """Merge leaves into one row per text. Duplicate rows are merged once, then replicated."""
        get_vocab = self._pairs

        def merge_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            ids = [
                get_vocab().concatenate(to_id_arrays(leaves.values))
                for leaves in batch["leaves"]
            ]
            yield {
                "key": batch["key"],
                "count": batch["count"],
                "ids": _to_id_lists(ids),
            }

        sorted_leaves = F.sort_array(F.collect_list(F.struct("leaf", "ids")))["ids"]
        grouped_df = leaves_df.groupBy("key", "digest", "count").agg(
            sorted_leaves.alias("leaves")
        )
        merged_df = map_batches(
            grouped_df,
            merge_batch,
            StructType([*grouped_df.select("key", "count").schema, _IDS_FIELD]),
        )
        return merged_df.withColumn(
            "copy", F.expr("explode(sequence(1, count))")
        ).select("key", "ids")


def to_id_arrays(id_lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each ID list to a NumPy array. Null lists become empty and null IDs become -1."""
    end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0))
    return np.split(id_lists.flatten().fill_null(-1).to_numpy(), end_offsets)[:-1]


def _to_id_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(arrays), [len(ids) for ids in arrays])


def _split_into_leaves(df: DataFrame, leaf_chars: int) -> DataFrame:
    """Split each distinct row into numbered leaves, with its number of occurrences in ``count``."""

    def split_text(text: str) -> list[str]:
        mid = len(text) // 2
        return (
            [text]
            if len(text) <= leaf_chars
            else split_text(text[:mid]) + split_text(text[mid:])
        )

    @F.arrow_udf("array<string>")
    def split_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_text(text) for text in to_strings(texts)], pa.list_(pa.string())
        )

    split_df = df.select(
        "key", F.sha2("text", 256).alias("digest"), split_udf("text").alias("leaves")
    )
    exploded_df = split_df.select(
        "key", "digest", F.posexplode_outer("leaves").alias("leaf", "text")
    )
    return exploded_df.groupBy(*exploded_df.columns).count()


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    merged_ids = [model["vocab"].get("".join(pair), -1) for pair in merges]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        model.get("dropout"),
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        *(len(token["content"].encode()) > _MARGIN for token in added_tokens),
    ]
    return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))
