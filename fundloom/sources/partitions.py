"""Partitioning of time series tables: by month, then by a hash shard of the series code."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions import optional_isin
from fundloom.operators.skew import repartition_by_key
from fundloom.session import has_small_inputs, iter_table_sizes
from fundloom.sources.schemas import TableSpec

PARTITION_COLUMNS = ("month", "shard")
PARTITION_GLOB = "month=*/shard=*"

# The on-disk size of about a million rows, which one task can sort without spilling.
BYTES_PER_TASK = 16 << 20

# Shard names include the shard count, as in ``2of4``, so the count can be increased later.
_PARTITION_PATH = re.compile(r"/month=(-?\d+)/shard=(\d+)of(\d+)$")


class Partition(NamedTuple):
    """A partition directory within a single write."""

    folder: str
    month: int
    shard: int
    shards: int

    @classmethod
    def at(cls, path: str) -> Partition:
        return cls(path, *map(int, _PARTITION_PATH.search(path).groups()))


@dataclass(frozen=True)
class RowFilter:
    """A filter on series ``codes`` and dates from ``start`` to ``end``. ``None`` means no limit."""

    codes: Collection[str] | None = None
    start: date | None = None
    end: date | None = None

    def reaches(self, partition: Partition) -> bool:
        """Return whether the partition may contain matching rows, for partition pruning."""
        start_month, end_month = (
            _month(day) if day else partition.month for day in (self.start, self.end)
        )
        if not start_month <= partition.month <= end_month:
            return False
        return self.codes is None or any(
            zlib.crc32(code.encode()) % partition.shards == partition.shard
            for code in self.codes
        )

    def applied_to(self, df: DataFrame, table: TableSpec) -> DataFrame:
        """Filter ``df``. Files are sorted by key, so predicate pushdown skips most of their pages."""
        if self.codes is not None:
            df = df.filter(optional_isin(table.key[0], self.codes))
        if self.start is not None:
            df = df.filter(F.col(table.date) >= self.start)
        return df if self.end is None else df.filter(F.col(table.date) <= self.end)


def month_partition_column(table: TableSpec) -> Column:
    """Return the month partition value of a time series table's rows, such as 202401."""
    return F.year(table.date) * 100 + F.month(table.date)


def repartition_by_series(df: DataFrame, table: TableSpec) -> DataFrame:
    """Repartition a large table scan by series, scaling the partition count to bound task size."""
    if has_small_inputs(df):
        return df
    num_partitions = math.ceil(sum(iter_table_sizes(df)) / BYTES_PER_TASK)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_partitions, parallelism), table.key[0])


def repartition_for_write(
    df: DataFrame, table: TableSpec, rebalance: bool = True
) -> DataFrame:
    """Add the partition columns and repartition by them, splitting oversized partitions.

    If ``rebalance`` is false, only small inputs are repartitioned.
    """
    shard = F.concat(
        F.zeroifnull(F.crc32(table.key[0])) % table.shards, F.lit(f"of{table.shards}")
    )
    output_df = df.withColumns(
        {"month": F.zeroifnull(month_partition_column(table)), "shard": shard}
    )
    if has_small_inputs(df):
        return repartition_by_key(output_df, *PARTITION_COLUMNS)
    return output_df.hint("rebalance", *PARTITION_COLUMNS) if rebalance else output_df


def _month(day: date) -> int:
    return day.year * 100 + day.month
