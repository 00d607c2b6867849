"""Versioned table storage for job output, so that any job can be interrupted and rerun.

The input directory is read-only. Each write goes to a new numbered directory under its table, such
as ``fund_navs/000000003-merge``, and is committed once Spark writes ``_SUCCESS`` there. Interrupted
writes are therefore invisible, and a small load writes only its own rows regardless of table size.

Tables with a date column are partitioned, and reads prune the partitions they don't need. Merges
are applied at read time (merge-on-read) while they are small enough to broadcast. Beyond that, the
affected months are overwritten, so a read never shuffles the table. Small appends are compacted as
they accumulate, so even years of daily loads leave few directories to scan. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import calendar
import logging
from collections import deque
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.operators.merge import keep_last_per_key, apply_patch, upsert
from fundloom.operators.series import filter_by_dates
from fundloom.session import (
    make_unique_path,
    get_last_modified,
    glob_paths,
    has_small_inputs,
    iter_table_sizes,
)
from fundloom.sources import partitions
from fundloom.sources.partitions import (
    PARTITION_COLUMNS,
    PARTITION_GLOB,
    Partition,
    RowFilter,
)
from fundloom.sources.schemas import INPUT_TABLES, TABLES
from fundloom.sources.tables import conform_to_schema, create_empty_table, read_table

log = logging.getLogger(__name__)

# Once this many merges accumulate, they are compacted into one, or applied to the base table if
# they have reached this fraction of its size.
MERGES_PER_FOLD, COMPACTION_SHARE = 8, 0.2

# Once a table has this many trailing appends, the small ones are compacted into one.
APPENDS_PER_BUNDLE = 16

# Reads broadcast merge keys up to this merge size. Larger merges are applied to the base table.
MERGE_BYTES = 8 << 20

# Maximum number of codes to push down in a scan filter.
CODES_PER_FILTER = 50

MAX_RETAINED_REPORTS = 1_000

# Set inside ``Warehouse.folding_once``: the warehouse root and the tables with deferred compaction.
_DEFERRED_TABLES: ContextVar[tuple[str, set[str]] | None] = ContextVar(
    "postponed", default=None
)


class TableWrite(NamedTuple):
    """A single write to a table, stored as a numbered directory.

    Jobs write the kinds ``append``, ``merge`` and ``replace``. The other kinds are maintenance
    writes that change no data: ``fold`` rewrites the pending merges, ``overwrite`` the months they
    affect, ``bundle`` the appends starting at the number in its label, and ``compaction`` all rows.
    """

    number: int
    kind: str
    label: str
    folder: str

    @classmethod
    def at(cls, folder: str) -> TableWrite:
        number, _, suffix = folder.rpartition("/")[2].partition("-")
        kind, _, label = suffix.partition("-")
        return cls(int(number), kind, label, folder)

    @property
    def is_merge(self) -> bool:
        return self.kind in ("merge", "fold")

    @property
    def is_whole(self) -> bool:
        return self.kind in ("replace", "compaction")

    @property
    def is_change(self) -> bool:
        return self.kind in ("append", "merge", "replace")

    @property
    def is_append(self) -> bool:
        return self.kind in ("append", "bundle")

    @property
    def first_number(self) -> int:
        """The number of the first append in a bundle, or this write's number for other kinds."""
        return (
            int(self.label.removeprefix("from"))
            if self.kind == "bundle"
            else self.number
        )


class WriteMetrics(NamedTuple):
    """Metrics observed while writing a date-partitioned table. ``last_date`` ignores tombstones."""

    table: str
    kind: str
    rows: int
    last_date: date | None


class Warehouse:
    """The input tables in ``data_dir`` combined with all changes written under ``root``.

    Without a ``root``, changes go to a new directory under ``spark.checkpoint.dir`` (a dry run).
    Write methods return the written rows, read back from storage. The result includes columns
    outside the table's schema, which ``read`` never exposes. Writes to date-partitioned tables
    record their metrics in ``reports``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.reports: deque[WriteMetrics] = deque(maxlen=MAX_RETAINED_REPORTS)
        self._root = root

    @property
    def root(self) -> str:
        """The root directory of the written tables. For a dry run, it is assigned lazily."""
        self._root = self._root or make_unique_path(self.spark, "warehouse")
        return self._root

    def read(
        self,
        name: str,
        matching: DataFrame | None = None,
        *,
        codes: Collection[str] | None = None,
        start: date | None = None,
        end: date | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read a snapshot of a table, current or as of ``version``. Later writes don't affect it.

        ``matching`` restricts the result to the given values of some key columns, and is applied
        before any changes are merged. For date-partitioned tables, ``codes`` and the date range
        from ``start`` to ``end`` also prune partitions.
        """
        table = TABLES[name]
        row_filter = RowFilter(codes, start, end)

        def apply_filters(df: DataFrame) -> DataFrame:
            df = row_filter.applied_to(df, table)
            if matching is None:
                return df
            matched_df = df.join(matching.distinct(), matching.columns, "left_semi")
            return matched_df.select(*df.columns)

        writes = self._current_writes(name, version)
        merge_paths = [write.folder for write in writes if write.is_merge]
        base_writes = [write for write in writes if not write.is_merge]
        base_df = apply_filters(self._unmerged(name, base_writes, row_filter))
        if not merge_paths:
            return base_df.drop("_write", "_deleted")

        # A merge supersedes the rows written before it, so appends never add to the join's cost.
        merges_df = self.scan(name, merge_paths)
        changes_df = apply_filters(merges_df)
        hinted_df = (
            F.broadcast(changes_df)
            if _estimate_size(merges_df) <= MERGE_BYTES
            else changes_df
        )
        key_conditions = [base_df[column] == changes_df[column] for column in table.key]
        is_later = changes_df["_write"] > F.zeroifnull(base_df["_write"])
        unchanged_df = base_df.join(hinted_df, [*key_conditions, is_later], "left_anti")
        latest_df = (
            keep_last_per_key(changes_df, table.key, "_write")
            if len(merge_paths) > 1
            else changes_df
        )
        return unchanged_df.unionByName(latest_df.filter("_deleted IS NOT TRUE")).drop(
            "_write", "_deleted"
        )

    def read_series(
        self, name: str, series_df: DataFrame, **date_range: date | None
    ) -> DataFrame:
        """Read the rows for the codes in ``series_df``, pruning shards if there are few codes."""
        codes_df = series_df.select(TABLES[name].key[0]).dropna()
        df = self.read(name, codes_df, **date_range)
        if has_small_inputs(df):
            return df
        codes = _collect_filter_values(codes_df)
        return df if codes is None else self.read(name, codes=codes, **date_range)

    def read_around(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Read a superset of the rows with the keys in ``batch_df``, pruned to its date range."""
        if has_small_inputs(df := self.read(name)):
            return df
        key_cols = list(TABLES[name].key)
        date_col = TABLES[name].date
        start, end = batch_df.agg(F.min(date_col), F.max(date_col)).first()
        codes = _collect_filter_values(batch_df.select(key_cols[0]).dropna())
        df = self.read(name, codes=codes, start=start or date.max, end=end)
        if codes is not None:
            return df
        # One old date can make a batch span the full history, so filter by date before any shuffle.
        filtered_df = filter_by_dates(df, batch_df, date_col)
        return filtered_df.join(
            batch_df.select(*key_cols).distinct(), key_cols, "left_semi"
        ).select(*df.columns)

    def writes(self, name: str) -> list[TableWrite]:
        """Return all committed writes to a table, oldest first."""
        success_markers = self.paths(name, "[0-9]*/_SUCCESS")
        return [
            TableWrite.at(marker.removesuffix("/_SUCCESS"))
            for marker in success_markers
        ]

    def scan(self, name: str, paths: list[str]) -> DataFrame:
        """Read the raw rows in ``paths``, including the ``_write`` and ``_deleted`` columns."""
        table = TABLES[name]
        schema = f"{table.schema}, _write bigint, _deleted boolean"
        return self.spark.read.load(
            paths, table.format, schema, recursiveFileLookup=True
        )

    def paths(self, name: str, pattern: str) -> list[str]:
        """Return the sorted paths under a table's directory that match a glob pattern."""
        if self._root is None:
            return []
        return glob_paths(self.spark, f"{self.root}/{name}/{pattern}")

    def has_written(self, name: str) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self.writes(name))

    def is_newer(self, name: str, *sources: str) -> bool:
        """Return whether the table has a commit later than the last commit to any of ``sources``."""

        def get_last_commit_time(table_name: str) -> int:
            return get_last_modified(self.spark, f"{self.root}/{table_name}/*/_SUCCESS")

        return self.has_written(name) and get_last_commit_time(name) > max(
            map(get_last_commit_time, sources)
        )

    def append(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows. Their keys must not already exist in the table."""
        written_df = self._write(name, df, "append", label)
        self._bundle(name)
        return written_df

    def append_once(self, name: str, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` idempotently by ``label``, and return the rows written under that label."""
        committed_paths = [
            write.folder for write in self.writes(name) if write.label == label
        ]
        if committed_paths:
            return self.scan(name, committed_paths).drop("_write", "_deleted")
        return self.append(name, df, label)

    def replace(self, name: str, df: DataFrame, gather: bool = True) -> DataFrame:
        """Overwrite the entire table with ``df``.

        With ``gather=False``, each task writes its own file to every partition of a large
        date-partitioned table. This avoids a shuffle when the input tasks are already well sized.
        """
        return self._write(name, df, "replace", "", gather)

    def merge(
        self, name: str, df: DataFrame, delete_if: str | None = None, label: str = ""
    ) -> DataFrame:
        """Upsert ``df`` (one row per key), deleting the keys whose ``delete_if`` column is true."""
        changes_df = df.withColumn("_deleted", F.col(delete_if)) if delete_if else df
        written_df = self._write(name, changes_df, "merge", label)
        root, deferred_tables = _DEFERRED_TABLES.get() or (None, None)
        if root == self.root:
            deferred_tables.add(name)
        else:
            self._fold(name)
        return written_df

    @contextmanager
    def folding_once(self) -> Iterator[None]:
        """Defer merge compaction on this root until exit, so each table is rewritten at most once.

        Merges are still visible immediately because they are applied at read time. If the block is
        interrupted, reads keep applying them until the table's next merge.
        """
        deferred_tables: set[str] = set()
        token = _DEFERRED_TABLES.set((self.root, deferred_tables))
        try:
            yield
        finally:
            _DEFERRED_TABLES.reset(token)
        for name in sorted(deferred_tables):
            self._fold(name)

    def merge_changed(
        self, name: str, df: DataFrame, existing_df: DataFrame, label: str = ""
    ) -> DataFrame:
        """Upsert the rows of ``df`` that differ from ``existing_df``, their stored counterparts."""
        changed_df = (
            conform_to_schema(df, name)
            .select(*existing_df.columns)
            .subtract(existing_df)
        )
        return self.merge(name, changed_df, label=label)

    def replace_groups(
        self, name: str, df: DataFrame, groups_df: DataFrame | None
    ) -> DataFrame:
        """Atomically replace the rows that match ``groups_df`` on its columns with ``df``.

        If ``groups_df`` is None, replace the entire table.
        """
        if groups_df is None:
            return self.replace(name, df)
        stale_df = self.read(name).join(groups_df, groups_df.columns, "left_semi")
        changes_df = upsert(self._deletions(name, stale_df), df, TABLES[name].key)
        return self.merge(name, changes_df).filter("_deleted IS NULL").drop("_deleted")

    def patch(self, name: str, patch_df: DataFrame) -> DataFrame:
        """Update the columns in ``patch_df`` on existing rows by key. No rows are inserted."""
        return self.merge(
            name, apply_patch(self.read(name), patch_df, TABLES[name].key)
        )

    def delete(self, name: str, keys_df: DataFrame, label: str = "") -> None:
        """Delete the rows whose keys are in ``keys_df``."""
        self.merge(name, self._deletions(name, keys_df), label=label)

    def compact(self, name: str) -> list[str]:
        """Rewrite a table as one directory sorted by key, and return the ``superseded`` paths."""
        df, table = self.read(name), TABLES[name]
        sorted_df = df.orderBy(*table.key) if table.key and not table.date else df
        self._write(name, sorted_df, "compaction")
        return self.superseded(name)

    def superseded(self, name: str, version: int | None = None) -> list[str]:
        """Return the directories not needed to read the current table, or ``version`` and later.

        They are safe to delete once no job is running.
        """
        active_writes = self._current_writes(name, version)
        all_writes = (
            [TableWrite.at(path) for path in self.paths(name, "[0-9]*")]
            if active_writes
            else []
        )
        return [
            write.folder
            for write in all_writes
            if write < active_writes[-1] and write not in active_writes
        ]

    def _bundle(self, name: str) -> None:
        """Compact accumulated appends into one. Rows keep ``_write``, so merges apply as before.

        A leading append that is larger than all later ones combined is skipped. A row is therefore
        rewritten only when its directory at least doubles, and a large initial load is left as is.
        """
        base_writes = [
            write for write in self._current_writes(name) if not write.is_merge
        ]
        appends = list(takewhile(lambda write: write.is_append, reversed(base_writes)))[
            ::-1
        ]
        if len(appends) < APPENDS_PER_BUNDLE:
            return
        sizes = [_estimate_size(self.scan(name, [write.folder])) for write in appends]
        while len(appends) > 2 and sizes[0] > sum(sizes[1:]):
            appends, sizes = appends[1:], sizes[1:]
        df = self.scan(name, [write.folder for write in appends]).drop("_deleted")
        output_df = df if TABLES[name].date else df.hint("rebalance")
        self._write(name, output_df, "bundle", f"from{appends[0].first_number}")

    def _fold(self, name: str) -> None:
        """Compact accumulated merges, or apply them if they are large or the table is small."""
        table = TABLES[name]
        merge_paths = [
            write.folder for write in self._current_writes(name) if write.is_merge
        ]
        changes_df = self.scan(name, merge_paths)
        size_bytes = _estimate_size(changes_df)
        if size_bytes <= MERGE_BYTES and len(merge_paths) < MERGES_PER_FOLD:
            return
        if (
            size_bytes <= MERGE_BYTES
            and size_bytes < COMPACTION_SHARE * _estimate_size(self.read(name))
        ):
            self._write(
                name, keep_last_per_key(changes_df, table.key, "_write"), "fold"
            )
        elif table.date:
            self._overwrite_months(name, changes_df)
        else:
            self.compact(name)

    def _overwrite_months(self, name: str, changes_df: DataFrame) -> None:
        """Rewrite the month partitions affected by ``changes_df``.

        Tombstones are kept so that an emptied month still has a directory to supersede older ones.
        """
        table = TABLES[name]
        month_col = partitions.month_partition_column(TABLES[name])
        dates_df = changes_df.select(table.date).distinct()
        date_range_df = dates_df.agg(
            F.collect_set(month_col), F.min(table.date), F.max(table.date)
        )
        months, min_date, max_date = date_range_df.first()
        output_df = changes_df.filter("_deleted").drop("_write")
        if months:
            affected_df = self.read(
                name, start=min_date.replace(day=1), end=_get_month_end(max_date)
            )
            output_df = output_df.unionByName(
                affected_df.filter(month_col.isin(months)), allowMissingColumns=True
            )
        self._write(name, output_df, "overwrite")

    def _write(
        self, name: str, df: DataFrame, kind: str, label: str = "", gather: bool = True
    ) -> DataFrame:
        existing_paths = self.paths(name, "[0-9]*")
        version = TableWrite.at(existing_paths[-1]).number + 1 if existing_paths else 1
        write = TableWrite.at(
            f"{self.root}/{name}/{version:09d}-{kind}{'-' if label else ''}{label}"
        )
        output_df = df = conform_to_schema(df, name)
        table, observation = TABLES[name], Observation()
        partition_cols = (
            list(PARTITION_COLUMNS) if table.date and not write.is_merge else None
        )
        if kind in ("append", "merge"):
            output_df = output_df.selectExpr("*", f"{version}L AS _write")
        if partition_cols:
            output_df = _observe_write_metrics(
                partitions.repartition_for_write(output_df, table, gather),
                table.date,
                observation,
            )
            output_df = output_df.sortWithinPartitions(*partition_cols, *table.key)
        elif table.date:
            output_df = _observe_write_metrics(output_df, table.date, observation)
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(write.folder, table.format, partitionBy=partition_cols)
        if table.date:
            self.reports.append(metrics := WriteMetrics(name, kind, **observation.get))
            log.info(
                "Wrote %s: %d rows up to %s",
                write.folder,
                metrics.rows,
                metrics.last_date,
            )
        else:
            log.info("Wrote %s", write.folder)
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return reader.load(write.folder, table.format, df.schema)

    def _current_writes(
        self, name: str, version: int | None = None
    ) -> list[TableWrite]:
        """Return the committed writes that no later write has fully superseded, oldest first."""
        writes = []
        for write in self.writes(name):
            if version is not None and write.number > version:
                break
            if write.is_whole:
                writes.clear()
            elif write.kind == "bundle":
                writes = [
                    prior
                    for prior in writes
                    if prior.is_merge or prior.number < write.first_number
                ]
            elif not write.is_change:
                writes = [prior for prior in writes if not prior.is_merge]
            writes.append(write)
        return writes

    def _unmerged(
        self, name: str, writes: list[TableWrite], row_filter: RowFilter
    ) -> DataFrame:
        """Read the base rows: the last full write (or the input table) and later non-merge writes."""
        table = TABLES[name]
        if name in INPUT_TABLES and not any(write.is_whole for write in writes):
            input_df = read_table(self.spark, self.data_dir, name)
        else:
            input_df = create_empty_table(self.spark, name)
        paths = [write.folder for write in writes]
        overwritten_months = set()
        if table.date:
            paths, overwritten_months = self._partitions(writes, row_filter)
        if overwritten_months:
            input_df = input_df.filter(
                ~partitions.month_partition_column(table).isin(overwritten_months)
            )
        input_df = input_df.selectExpr("*", "0L AS _write", "false AS _deleted")
        if not paths:
            return input_df
        return input_df.union(self.scan(name, paths).filter("_deleted IS NOT TRUE"))

    def _partitions(
        self, writes: list[TableWrite], row_filter: RowFilter
    ) -> tuple[list[str], set[int]]:
        """Return the partition paths to scan and the months that have been overwritten."""
        paths, overwritten_months = [], set()
        for write in reversed(writes):
            partition_paths = glob_paths(self.spark, f"{write.folder}/{PARTITION_GLOB}")
            active_partitions = [
                part
                for part in map(Partition.at, partition_paths)
                if part.month not in overwritten_months
            ]
            paths += [
                part.folder for part in active_partitions if row_filter.reaches(part)
            ]
            if write.kind == "overwrite":
                overwritten_months |= {part.month for part in active_partitions}
        return paths, overwritten_months

    @staticmethod
    def _deletions(name: str, keys_df: DataFrame) -> DataFrame:
        return keys_df.select(*TABLES[name].key, F.lit(True).alias("_deleted"))


def _observe_write_metrics(
    df: DataFrame, date_col: str, observation: Observation
) -> DataFrame:
    not_deleted = "_deleted IS NOT TRUE" if "_deleted" in df.columns else "true"
    return df.observe(
        observation,
        *alias_columns(
            rows="count(*)", last_date=f"max(if({not_deleted}, {date_col}, NULL))"
        ),
    )


def _collect_filter_values(codes: DataFrame) -> list[str] | None:
    """Collect a single column's distinct values, or return None if too many for a scan filter."""
    values = [code for (code,) in codes.distinct().take(CODES_PER_FILTER + 1)]
    return values if len(values) <= CODES_PER_FILTER else None


def _estimate_size(df: DataFrame) -> int:
    return sum(iter_table_sizes(df))


def _get_month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
