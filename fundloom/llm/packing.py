"""Pack documents into training sequences of several allowed lengths using best-fit decreasing."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundloom.llm.batches import (
    ColumnBatch,
    quoted_col,
    map_groups,
    checkpoint_and_cleanup,
)
from fundloom.operators.skew import repartition_by_key

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

# Approximate size of the hash-partitioned pools that are packed independently. Only the last few
# bins of each pool are left partially filled.
PIECES_PER_POOL = 20_000

_PLACEMENT_SCHEMA = "piece long, doc_offset long, n_tokens long, bin_id long, bin_offset long, capacity long"


def compute_sequence_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of one sequence of each length.

    The cost is a fixed ``overhead`` plus the token count plus a quadratic attention term, which
    equals the token count at a length of ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    key: str = "doc_id",
    length: str = "n_tokens",
    costs: Mapping[int, float] | None = None,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack documents into bins. ``costs`` maps each allowed bin capacity to its cost.

    A document is split only if it exceeds the largest capacity, into full-size pieces and a
    remainder. Pieces are assigned, longest first, to the bin with the tightest fit. If no bin fits,
    a new one is opened using the capacity with the lowest expected cost per token. Finally, each
    bin is resized to the cheapest capacity that holds its contents.

    Returns one row per piece with ``key``, ``piece`` (zero-based), ``doc_offset``, ``n_tokens``,
    ``bin_id``, ``bin_offset`` and ``capacity``. A document with a null or non-positive length gets
    one row with 0 tokens and no bin. Ties are broken by key, so the result is independent of input
    partitioning. Keys may be null or duplicated, duplicate rows are packed individually, other
    columns are ignored, and empty input yields empty output.
    """
    costs = dict(sorted((compute_sequence_costs() if costs is None else costs).items()))
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one capacity, and only positive ones.")
    max_capacity = max(costs)
    doc_length = F.greatest(quoted_col(length).cast("long"), F.lit(0))
    pieces = checkpoint_and_cleanup(
        docs.select(quoted_col(key).alias("key"), doc_length.alias("total"))
        .withColumn(
            "piece",
            F.expr(f"explode(sequence(0, greatest(total - 1, 0) DIV {max_capacity}))"),
        )
        .withColumn("doc_offset", F.col("piece") * max_capacity)
        .withColumn("n_tokens", F.expr(f"least(total - doc_offset, {max_capacity})"))
        .drop("total")
    )
    num_pools = max(1, math.ceil(pieces.count() / pieces_per_pool))
    pooled_df = repartition_by_key(_assign_pools(pieces, num_pools), "pool")
    schema = StructType([pieces.schema["key"], *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    packed_df = map_groups(
        pooled_df, ["pool"], partial(_pack_pool, costs=costs), schema
    )
    return packed_df.withColumnRenamed("key", key)


def pack_best_fit(
    lengths: list[int], costs: Mapping[int, float]
) -> tuple[list[int], ...]:
    """Pack ``lengths`` by best fit and return per-piece bins and offsets, and per-bin capacities.

    ``lengths`` must be positive and sorted in descending order.
    """
    ascending_lengths = lengths[::-1]
    prefix_sums = list(accumulate(ascending_lengths, initial=0))
    bin_ids, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    total_free_space = 0

    def estimate_cost_per_token(
        capacity: int, length: int, num_remaining: int
    ) -> float:
        """Estimate a new bin's cost per token.

        Assumes the bin is filled with pieces of this length, and the leftover gap with smaller
        pieces that exceed the free space in existing bins.
        """
        gap = capacity % length
        filler_tokens = (
            prefix_sums[bisect_right(ascending_lengths, gap)] - total_free_space
        )
        return costs[capacity] / min(
            capacity - gap + max(0, min(gap, filler_tokens)), prefix_sums[num_remaining]
        )

    for num_packed, length in enumerate(lengths):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            cost_fn = partial(
                estimate_cost_per_token,
                length=length,
                num_remaining=len(lengths) - num_packed,
            )
            free_space = min((c for c in costs if c >= length), key=cost_fn)
            bin_id = len(bin_loads)
            bin_loads.append(0)
            total_free_space += free_space
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        total_free_space -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return (
        bin_ids,
        offsets,
        [min((c for c in costs if c >= load), key=costs.get) for load in bin_loads],
    )


def _assign_pools(pieces: DataFrame, num_pools: int) -> DataFrame:
    """Assign each piece to a pool by hash, spreading duplicates round-robin to avoid skew."""
    return (
        pieces.groupBy(*pieces.columns)
        .count()
        .withColumn("turn", F.expr(f"explode(sequence(1, least(count, {num_pools})))"))
        .withColumn("copy", F.expr(f"explode(sequence(turn, count, {num_pools}))"))
        .select(
            *pieces.columns,
            F.expr(f"pmod(hash(key, piece) + turn, {num_pools}) AS pool"),
        )
    )


def _pack_pool(pool: pa.RecordBatch, costs: Mapping[int, float]) -> ColumnBatch:
    pool = pool.sort_by(
        [("n_tokens", "descending"), ("key", "ascending"), ("piece", "ascending")]
    )
    lengths = pool["n_tokens"].to_numpy()
    bin_ids, offsets, capacities = pack_best_fit(lengths[lengths > 0].tolist(), costs)
    base_bin_id = pool["pool"][0].as_py() << 32
    null_padding = [None] * np.count_nonzero(lengths == 0)
    return {
        **{name: pool[name] for name in ("key", "piece", "doc_offset", "n_tokens")},
        "bin_id": [base_bin_id + bin_id for bin_id in bin_ids] + null_padding,
        "bin_offset": offsets + null_padding,
        "capacity": [capacities[bin_id] for bin_id in bin_ids] + null_padding,
    }
