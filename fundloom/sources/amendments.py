"""Detect master data changes made since a stored result was computed.

Terms and holdings are often edited externally and arrive as full replacement files, so they have
no change feed. Instead, each result keeps a snapshot of the *clauses* it depends on: ``(code,
clause, since, value)``, a fact about one series with an effective date. Diffing the snapshot
against the current clauses shows which series to recompute, and from which date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators.merge import compute_changeset
from fundloom.session import materialize
from fundloom.sources.schemas import TABLES
from fundloom.sources.warehouse import Warehouse


class AmendmentTracker:
    """Diff ``clauses`` against ``snapshot_table`` and expose the changeset as ``rows``.

    Clause values must not be null. Call ``begin`` before writing anything that depends on the new
    clauses, and ``commit`` afterwards. In between, the snapshot holds null for the amended clauses,
    so an interrupted job detects them again on retry, even if the edit has since been reverted.
    """

    def __init__(self, warehouse: Warehouse, snapshot_table: str, clauses: DataFrame):
        self._store = warehouse
        self._record = snapshot_table
        self._key = TABLES[snapshot_table].key
        self.rows = materialize(
            compute_changeset(warehouse.read(snapshot_table), clauses, self._key)
        )
        self.has_changes = not self.rows.isEmpty()

    def first_dates(self) -> DataFrame:
        """Return each amended series with ``since``, the earliest date its amendments affect."""
        return self.rows.groupBy(self._key[0]).agg(F.min("since").alias("since"))

    def begin(self) -> None:
        """Invalidate the amended clauses in the snapshot, as the result may use either version."""
        if self.has_changes:
            self._store.merge(self._record, self.rows.select(*self._key))

    def commit(self) -> None:
        """Update the snapshot to record that the result reflects the current clauses."""
        if self.has_changes:
            self._store.merge(self._record, self.rows, "is_gone")
