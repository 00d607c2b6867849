"""Table change feeds, with a separate offset for each consumer.

The feed is derived from the warehouse's versioned writes, so jobs and streams don't have to publish
their changes. Delivery is at least once: a consumer commits its offset only after its own writes,
and receives the same changes again if it stops before that. Consumers must therefore be idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators.merge import compute_changeset, keep_last_per_key
from fundloom.session import create_file
from fundloom.sources.schemas import TABLES
from fundloom.sources.tables import create_empty_table
from fundloom.sources.warehouse import Warehouse

_OFFSETS_DIR = "_offsets"


class ChangeFeed:
    """Changes to a time series table between the last commit of ``consumer`` and now.

    Writes labelled with the consumer's name are its own and are excluded from its feed.
    If the consumer has deferred the rows after a cutoff date, ``horizon`` is that date.
    """

    def __init__(self, warehouse: Warehouse, name: str, consumer: str):
        self._store = warehouse
        self._name = name
        self._table = TABLES[name]
        self._folder = f"{_OFFSETS_DIR}/{consumer}"
        commits = [
            path.rpartition("/")[2]
            for path in warehouse.paths(name, f"{self._folder}/[0-9]*")
        ]
        commit_count, offset, *horizon = max(commits, default="0-0").split("-", 2)
        writes = warehouse.writes(name)
        self._commits = int(commit_count)
        self._offset = int(offset)
        self.is_started = bool(commits)
        self.horizon = date.fromisoformat(*horizon) if horizon else None
        self._version = writes[-1].number if writes else 0
        self._pending = [
            write
            for write in writes
            if write.number > self._offset
            and write.is_change
            and write.label != consumer
        ]

    @property
    def has_changes(self) -> bool:
        """Whether any write is pending, even an empty one."""
        return bool(self._pending)

    def rows(self) -> DataFrame:
        """Return the latest row for each changed key, with deletes flagged by ``is_gone``."""
        changes = self._changes()
        if len(self._pending) > 1:
            changes = keep_last_per_key(changes, self._table.key, "_write")
        return changes.drop("_write")

    def first_dates(self) -> DataFrame:
        """Return each changed series with ``since``, the date of its earliest changed row."""
        by_series = self._changes().groupBy(self._table.key[0])
        return by_series.agg(F.min(self._table.date).alias("since"))

    def commit(self, horizon: date | None = None) -> None:
        """Commit the consumer's offset, marking these changes as processed."""
        if self.is_started and (self._version, horizon) == (self._offset, self.horizon):
            return
        commit_file = f"{self._commits + 1:09d}-{self._version}" + (
            f"-{horizon}" if horizon else ""
        )
        create_file(
            self._store.spark,
            f"{self._store.root}/{self._name}/{self._folder}/{commit_file}",
        )

    def _changes(self) -> DataFrame:
        warehouse, name = self._store, self._name
        if not self._pending:
            return create_empty_table(warehouse.spark, name).selectExpr(
                "*", "0 AS _write", "false AS is_gone"
            )
        if all(write.kind != "replace" for write in self._pending):
            pending_rows = warehouse.scan(
                name, [write.folder for write in self._pending]
            )
            return pending_rows.withColumn("is_gone", F.expr("_deleted IS TRUE")).drop(
                "_deleted"
            )
        # A full overwrite records no row-level changes, so diff against the earlier table version.
        previous_snapshot = warehouse.read(name, version=self._pending[0].number - 1)
        changes = compute_changeset(
            previous_snapshot,
            warehouse.read(name, version=self._version),
            self._table.key,
        )
        return changes.drop("is_new").withColumn("_write", F.lit(0))

    @classmethod
    def oldest_needed(cls, warehouse: Warehouse, name: str) -> int | None:
        """Return the oldest table version a consumer still needs, or ``None`` if all are caught up."""
        consumers = [
            path.rpartition("/")[2]
            for path in warehouse.paths(name, f"{_OFFSETS_DIR}/*")
        ]
        feeds = [cls(warehouse, name, consumer) for consumer in consumers]
        required_versions = [
            feed._pending[0].number - 1 for feed in feeds if feed.has_changes
        ]
        return min(required_versions, default=None)
