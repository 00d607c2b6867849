"""Exact counts of phrases of up to three words, computed with an external merge sort.

Each task counts a few megabytes of text at a time and writes the counts as sorted, compressed runs,
one per shard of phrases. Each shard merges its runs and keeps the frequent phrases. A phrase that
makes up a third of the corpus therefore costs one entry per block of text. Large corpora also get
intermediate merge passes, so that runs stay long and no task reads from every block.

An entry is encoded as the language, a line feed, and the words, each prefixed with a space. Words
never contain either character. The entry with no words holds the language's total word count.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.batches import (
    ColumnBatch,
    prepare_for_udf,
    map_groups,
    map_partitions,
    slice_by_bytes,
)
from fundloom.llm.words import (
    PRIMARY_HASH_BASE,
    build_byte_lookup,
    splitmix64,
    get_utf8_buffers,
)
from fundloom.operators.skew import get_task_count

MAX_WORDS = 3

# Target bytes of input text per block and per shard.
BLOCK_BYTES, SHARD_BYTES = 2 << 20, 4 << 20

# Maximum number of runs that a block or an intermediate merge is split into.
FAN_OUT = 2048

_SHARDS_PER_TASK = 4

# Phrases never cross a segment delimiter. Segment delimiters also end a word.
_IS_SEGMENT_DELIMITER = build_byte_lookup(b".,;:!?\n\v\f\r")
_IS_WORD_DELIMITER = _IS_SEGMENT_DELIMITER | build_byte_lookup(b" \t")

_RUNS_SCHEMA = "target long, salt long, size int, run binary"


def count_frequent_phrases(
    texts: DataFrame,
    min_count: int,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``(lang, words, count)`` for phrases that occur at least ``min_count`` times.

    ``texts`` has the columns ``(lang, text)``. ASCII letters are lowercased before counting. The
    count of the empty phrase is the total number of words in its language.
    """
    if fan_out < 2:
        raise ValueError("The fan-out must be at least 2.")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_shards = max(math.ceil(total_bytes / SHARD_BYTES), get_task_count(texts))
    num_passes = next(n for n in itertools.count(1) if fan_out**n >= min_shards)
    num_splits = next(n for n in itertools.count(1) if n**num_passes >= min_shards)
    shards = num_splits**num_passes
    num_tasks = max(get_task_count(texts), shards // _SHARDS_PER_TASK)

    def count_block_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for block in _blocks(batches, block_bytes):
            yield _count_block_phrases(block["lang"], block["text"], shards).runs(
                shards // num_splits
            )

    def merge_and_filter(runs: pa.RecordBatch) -> ColumnBatch:
        merged = _PhraseCounts.merged(runs)
        is_frequent = merged.counts >= min_count
        return {
            "entry": merged.entries.filter(is_frequent),
            "count": merged.counts[is_frequent],
        }

    terminated_df = prepare_for_udf(texts).selectExpr(
        "lang", r"concat(text, '\n') AS text"
    )
    runs_df = map_partitions(terminated_df, count_block_phrases, _RUNS_SCHEMA)
    for passes_left in range(num_passes - 1, 0, -1):
        runs_df = _merge_intermediate_runs(
            runs_df, num_splits**passes_left, num_splits, num_tasks
        )
    sharded_df = runs_df.repartition(num_tasks, "target")
    counts_df = map_groups(
        sharded_df, ["target"], merge_and_filter, "entry binary, count long"
    )
    phrase_expr = r"substring_index(string(entry), '\n', -1)"
    return counts_df.selectExpr(
        f"string(substring(entry, 1, length(entry) - octet_length({phrase_expr}) - 1)) AS lang",
        f"slice(split({phrase_expr}, ' '), 2, {MAX_WORDS}) AS words",
        "count",
    )


def _merge_intermediate_runs(
    runs_df: DataFrame, span: int, num_splits: int, num_tasks: int
) -> DataFrame:
    """Merge the runs of each ``span``-shard range in ``span`` salted groups, then split further."""

    def merge_group(group: pa.RecordBatch) -> ColumnBatch:
        return _PhraseCounts.merged(group).runs(span // num_splits)

    salted_df = runs_df.withColumn("salt", F.col("salt") % span).repartition(
        num_tasks, "target", "salt"
    )
    return map_groups(salted_df, ["target", "salt"], merge_group, _RUNS_SCHEMA)


@dataclass(frozen=True)
class _PhraseCounts:
    """Distinct entries with their counts and shard IDs."""

    entries: pa.Array
    counts: np.ndarray
    shards: np.ndarray

    @classmethod
    def merged(cls, runs: pa.RecordBatch) -> _PhraseCounts:
        """Merge runs by sorting their entries and summing the counts of equal entries."""
        decompress = zstandard.ZstdDecompressor().decompress
        entry_buffers = []
        metadata = []
        for num_entries, run in zip(runs["size"].to_pylist(), runs["run"]):
            payload = np.frombuffer(decompress(run.as_buffer()), np.uint8)
            itemsize = int(payload[0])
            header_end = 1 + 3 * num_entries * itemsize
            metadata.append(
                payload[1:header_end].view(f"<u{itemsize}").reshape(3, num_entries)
            )
            entry_buffers.append(payload[header_end:])
        lengths, counts, shard_ids = np.concatenate(metadata, axis=1)
        entries = _to_binary_array(np.concatenate(entry_buffers), lengths)
        order = pc.sort_indices(entries).to_numpy()
        entries = entries.take(order)
        is_new_entry = pc.not_equal(entries[1:], entries[:-1]).to_numpy(
            zero_copy_only=False
        )
        group_starts = np.flatnonzero(np.r_[True, is_new_entry])
        totals = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
        return cls(
            entries.take(group_starts),
            totals,
            shard_ids[order[group_starts]].astype(np.int64),
        )

    def runs(self, span: int) -> ColumnBatch:
        """Serialize one run per range of ``span`` shards. Shard IDs are zeroed if ``span`` is 1."""
        targets = self.shards // span
        order = np.argsort(
            targets.astype(np.min_scalar_type(targets.max())), kind="stable"
        )
        data, offsets = get_utf8_buffers(self.entries.take(order))
        metadata = np.stack(
            [np.diff(offsets), self.counts[order], self.shards[order] * (span > 1)]
        )
        run_targets, starts, sizes = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed_runs = []
        for start, end in zip(starts, starts + sizes):
            itemsize = np.min_scalar_type(metadata[:, start:end].max()).itemsize
            metadata_bytes = metadata[:, start:end].astype(f"<u{itemsize}").tobytes()
            entry_bytes = data[offsets[start] : offsets[end]].tobytes()
            compressed_runs.append(
                compress(bytes([itemsize]) + metadata_bytes + entry_bytes)
            )
        salts = [xxhash.xxh32_intdigest(run) for run in compressed_runs]
        return {
            "target": run_targets,
            "salt": salts,
            "size": sizes,
            "run": compressed_runs,
        }


def _blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about ``block_bytes`` of text. Longer texts are not split."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max(1, block_bytes // 4)):
            buffered.append(batch[row_slice])
            buffered_bytes += buffered[-1]["text"].nbytes
            if buffered_bytes >= block_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _count_block_phrases(
    langs: pa.Array, texts: pa.Array, shards: int
) -> _PhraseCounts:
    """Count a block's phrases, sorted within each length. Every text must end in a line feed."""
    vocabulary, word_ids, doc_indices, segment_ids = _words(texts)
    word_hashes = _hash_strings(vocabulary)
    prefixed_words = _concat_binary(_binary_scalar(b" "), vocabulary)
    encoded_langs = langs.cast(pa.large_binary()).dictionary_encode()
    entries = _concat_binary(encoded_langs.dictionary, _binary_scalar(b"\n"))
    hashes = _hash_strings(entries)

    # Encode the phrase at each start position as an integer ID and extend it one word at a time.
    starts = np.arange(len(word_ids))
    phrase_ids = encoded_langs.indices.to_numpy()[doc_indices].astype(np.int64)
    levels = [(entries, np.bincount(phrase_ids, minlength=len(entries)), hashes)]
    for offset in range(MAX_WORDS):
        in_same_segment = segment_ids[starts + offset] == segment_ids[starts]
        starts = starts[in_same_segment]
        phrase_keys = (
            phrase_ids[in_same_segment] * len(vocabulary) + word_ids[starts + offset]
        )
        unique_keys, phrase_ids, counts = np.unique(
            phrase_keys, return_inverse=True, return_counts=True
        )
        prefix_ids, last_word_ids = np.divmod(unique_keys, max(1, len(vocabulary)))
        entries = _concat_binary(
            entries.take(prefix_ids), prefixed_words.take(last_word_ids)
        )
        hashes = splitmix64(
            hashes[prefix_ids] * np.uint64(PRIMARY_HASH_BASE)
            + word_hashes[last_word_ids]
        )
        levels.append((entries, counts, hashes))
    entries, counts, hashes = zip(*levels)
    shard_ids = (np.concatenate(hashes) % np.uint64(shards)).astype(np.int64)
    return _PhraseCounts(pa.concat_arrays(entries), np.concatenate(counts), shard_ids)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and each word's vocabulary ID, document index and segment ID.

    The segment IDs end with an extra -1 sentinel that matches no word.
    """
    data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    in_word = ~_IS_WORD_DELIMITER[data]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    encoded = _to_binary_array(data[in_word], ends - starts).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    segment_ids = np.searchsorted(np.flatnonzero(_IS_SEGMENT_DELIMITER[data]), starts)
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    word_ids = np.argsort(order)[encoded.indices.to_numpy()]
    return encoded.dictionary.take(order), word_ids, doc_indices, np.r_[segment_ids, -1]


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _binary_scalar(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())


def _concat_binary(left: pa.Array | pa.Scalar, right: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(left, right, _binary_scalar(b""))


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash strings for shard assignment only. Entries are compared by their bytes, not by hash."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
