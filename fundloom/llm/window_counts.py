"""Count word windows (n-grams) across a corpus and join the counts back to the source texts.

Rows are packed into blocks of a few megabytes. Each block pre-aggregates its windows and sends each
distinct window once to a shard chosen by hash. The shard sums the counts and replies with the
totals, so positions are never shuffled. A block's entries for one target are packed into a single
row, at about nine bytes each.

A hot key, such as a passage repeated in a third of the corpus, costs one entry per block. To avoid
task skew, a large corpus is aggregated through *relays*: salted groups that each sum the entries
from a bounded number of senders for a range of shards, and forward the partial sums.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundloom.llm.batches import (
    BATCH_BYTES,
    ColumnBatch,
    to_list_array,
    prepare_for_udf,
    map_batches,
    map_groups,
    disable_broadcast,
    checkpoint_and_cleanup,
    slice_by_bytes,
)
from fundloom.llm.words import SECONDARY_HASH_BASE, TokenizedTexts
from fundloom.operators.skew import get_task_count

# Bytes of text per shard (about a million windows). The shard count scales with the corpus, so
# shard size stays bounded.
SHARD_BYTES = 8 << 20

# Maximum number of targets per block or relay. More than 64 GB of text requires one layer of
# relays, and more than 512 TB requires a second.
FAN_OUT = 8192

# The task count scales with the shard count, regardless of the session's shuffle partitions.
_SHARDS_PER_TASK = 4

_REQUESTS = (
    "sender long, target long, keys array<long>, counts array<{}>, shards array<int>"
)
_REPLIES = "sender long, target long, totals binary, windows long, kinds long"


class WindowHashCounts:
    """Deduplicates window hashes and routes them to shards, sending each distinct hash once.

    ``kinds`` maps each entry of ``keys`` to the index of its distinct hash. ``get_shards`` returns
    the shard IDs for the given indices into ``keys``.
    """

    def __init__(
        self, keys: np.ndarray, get_shards: Callable[[np.ndarray], np.ndarray]
    ):
        self.kinds, self._keys = pd.factorize(keys)
        self._places = np.empty(len(self._keys), np.int64)
        self._places[self.kinds] = np.arange(len(keys))
        shards = get_shards(self._places)
        self._by_shard = np.argsort(shards, kind="stable")
        self._shards = shards[self._by_shard]

    def requests(self, sender: pa.Scalar, counts: np.ndarray, span: int) -> ColumnBatch:
        """Build one row of distinct hashes and counts per target (a range of ``span`` shards)."""
        sums = np.bincount(self.kinds, counts, len(self._keys)).astype(np.int64)
        sizes = np.bincount(self._shards // span)
        targets = np.flatnonzero(sizes)
        return {
            "sender": pa.repeat(sender, len(targets)),
            "target": targets,
            "keys": to_list_array(
                self._keys[self._by_shard].view(np.int64), sizes[targets]
            ),
            "counts": to_list_array(sums[self._by_shard], sizes[targets]),
            "shards": (
                to_list_array(self._shards, sizes[targets])
                if span > 1
                else [None] * len(targets)
            ),
        }

    def totals(self, replies: Sequence[bytes]) -> np.ndarray:
        """Decode the corpus-wide count of each distinct hash from replies sorted by target."""
        totals = np.empty(len(self._keys), np.int64)
        decompressed = b"".join(map(zstandard.ZstdDecompressor().decompress, replies))
        totals[self._by_shard] = np.frombuffer(decompressed, "<i8")
        return totals


class BlockWindows(WindowHashCounts):
    """The hashed windows of a given width in one block.

    Windows in different blocks are treated as equal if their 64-bit hashes match and a second hash
    routes them to the same group. The collision probability per window is about 1e-13, regardless
    of corpus size.
    """

    def __init__(self, words: TokenizedTexts, width: int, shards: int):
        def get_shards(indices: np.ndarray) -> np.ndarray:
            routing_hashes = (
                words.hashes(self.starts[indices], width, SECONDARY_HASH_BASE) >> 32
            )
            return (routing_hashes % shards).astype(np.min_scalar_type(shards))

        self.starts = words.window_starts(width)
        super().__init__(words.hashes(self.starts, width), get_shards)

    @property
    def examples(self) -> np.ndarray:
        """The start position of one occurrence of each distinct window."""
        return self.starts[self._places]


@dataclass(frozen=True)
class PackedBlocks:
    """Rows packed into numbered blocks, checkpointed so that retried tasks read the same data.

    A window reaches its shard in ``hops`` shuffles, each with a fan-out of ``ways``.
    """

    table: DataFrame
    ways: int
    hops: int

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        text: str,
        block_bytes: int = BATCH_BYTES,
        fan_out: int = FAN_OUT,
    ) -> PackedBlocks:
        """Pack whole rows into blocks that hold about ``block_bytes`` of the column ``text``."""
        if fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")

        def pack_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            for row_slice in slice_by_bytes(batch[text], block_bytes):
                yield {
                    "size": [batch[text][row_slice].nbytes],
                    "rows": [_serialize_batch(batch[row_slice])],
                }

        packed = map_batches(
            prepare_for_udf(rows), pack_batch, "size long, rows binary"
        )
        table = checkpoint_and_cleanup(
            packed.withColumn("block", F.monotonically_increasing_id())
        )
        total_bytes = table.agg(F.sum("size")).first()[0] or 0
        shards = max(
            math.ceil(total_bytes / SHARD_BYTES),
            _SHARDS_PER_TASK * get_task_count(rows),
        )
        hops = next(n for n in itertools.count(1) if fan_out**n >= shards)
        return cls(
            table, next(n for n in itertools.count(1) if n**hops >= shards), hops
        )

    @property
    def shards(self) -> int:
        return self.ways**self.hops

    def count(
        self,
        width: int,
        tokenize: Callable[[pa.RecordBatch], tuple[TokenizedTexts, np.ndarray]],
    ) -> DataFrame:
        """Count the windows of ``width`` tokens across all blocks and return each block's replies.

        ``tokenize`` returns a block's tokens and a mask of the start positions whose windows are
        counted; other windows are only looked up. The ``windows`` and ``kinds`` columns sum to the
        total and distinct numbers of counted windows, respectively.
        """
        shards = self.shards
        span = self.shards // self.ways

        def build_requests(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            for block_id, rows in zip(batch["block"], batch["rows"]):
                words, count_mask = tokenize(_deserialize_batch(rows))
                windows = BlockWindows(words, width, shards)
                yield windows.requests(block_id, count_mask[windows.starts], span)

        requests_df = map_batches(self.table, build_requests, _REQUESTS.format("int"))
        return _route_count_requests(
            requests_df, span, self.ways, shards // _SHARDS_PER_TASK
        )

    def resolve(
        self,
        counts: Sequence[DataFrame],
        process_block: Callable[..., ColumnBatch],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``process_block`` to each block's rows and its replies from each of ``counts``."""
        reply_cols = [f"replies_{i}" for i in range(len(counts))]
        sorted_totals = F.sort_array(F.collect_list(F.struct("target", "totals")))[
            "totals"
        ]

        def process_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            for rows, *replies in zip(
                batch["rows"], *(batch[name] for name in reply_cols)
            ):
                yield process_block(
                    _deserialize_batch(rows),
                    *(reply.as_py() or [] for reply in replies),
                )

        joined = self.table
        for name, replies in zip(reply_cols, counts):
            block_replies = replies.groupBy(F.col("sender").alias("block")).agg(
                sorted_totals.alias(name)
            )
            joined = joined.join(disable_broadcast(block_replies), "block", "left")
        return map_batches(joined.select("rows", *reply_cols), process_batch, schema)


def _route_count_requests(
    requests_df: DataFrame, span: int, fan_out: int, num_tasks: int
) -> DataFrame:
    """Return one reply per request, using ``span`` relays per target when ``span`` exceeds 1."""
    if span == 1:
        by_shard = requests_df.repartition(num_tasks, "target")
        return checkpoint_and_cleanup(
            map_groups(by_shard, ["target"], _count_shard, _REPLIES)
        )

    def forward_requests(requests: pa.RecordBatch) -> ColumnBatch:
        requests, hash_counts = _merge_relay_requests(requests)
        return hash_counts.requests(
            requests["relay"][0],
            _flatten_list_column(requests, "counts"),
            span // fan_out,
        )

    def build_relay_replies(group: pa.Table, replies: pa.Table) -> pa.Table:
        requests, hash_counts = _merge_relay_requests(
            pa.concat_batches(group.to_batches())
        )
        totals = hash_counts.totals(replies.sort_by("target")["totals"].to_pylist())
        sums = (replies[name].to_numpy().sum() for name in ("windows", "kinds"))
        return pa.table(_build_replies(requests, totals[hash_counts.kinds], *sums))

    relay_id = F.expr(f"target * {span} + pmod(xxhash64(sender), {span})")
    by_relay = checkpoint_and_cleanup(
        requests_df.withColumn("relay", relay_id)
    ).repartition(num_tasks, "relay")
    forwarded = map_groups(
        by_relay, ["relay"], forward_requests, _REQUESTS.format("long")
    )
    grouped_replies = _route_count_requests(
        forwarded, span // fan_out, fan_out, num_tasks
    ).groupBy("sender")
    return checkpoint_and_cleanup(
        by_relay.groupBy("relay")
        .cogroup(grouped_replies)
        .applyInArrow(build_relay_replies, _REPLIES)
    )


def _merge_relay_requests(
    requests: pa.RecordBatch,
) -> tuple[pa.RecordBatch, WindowHashCounts]:
    """Merge a relay's requests, sorted so that the forward and reply passes index keys identically."""
    requests = requests.sort_by("sender")
    return requests, WindowHashCounts(
        _flatten_list_column(requests, "keys"),
        _flatten_list_column(requests, "shards").take,
    )


def _count_shard(requests: pa.RecordBatch) -> ColumnBatch:
    codes, keys = pd.factorize(_flatten_list_column(requests, "keys"))
    totals = np.bincount(
        codes, _flatten_list_column(requests, "counts"), len(keys)
    ).astype(np.int64)
    return _build_replies(
        requests, totals[codes], totals.sum(), np.count_nonzero(totals)
    )


def _build_replies(
    requests: pa.RecordBatch, totals: np.ndarray, windows: int, kinds: int
) -> ColumnBatch:
    """Reply to each request with its keys' ``totals``. Only row 0 holds ``windows`` and ``kinds``."""
    end_offsets = np.cumsum(requests["keys"].value_lengths().to_numpy())
    chunks = np.split(totals.astype("<i8", copy=False), end_offsets[:-1])
    compress = zstandard.ZstdCompressor(level=1).compress
    is_first_row = np.arange(len(requests)) == 0
    return {
        "sender": requests["sender"],
        "target": requests["target"],
        "totals": [compress(chunk.tobytes()) for chunk in chunks],
        "windows": is_first_row * windows,
        "kinds": is_first_row * kinds,
    }


def _flatten_list_column(requests: pa.RecordBatch, name: str) -> np.ndarray:
    return requests[name].flatten().to_numpy()


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(rows: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(rows.as_py(), options=options).read_next_batch()
