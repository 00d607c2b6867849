"""Incremental updates that use one state row per series to avoid rescanning history.

Rows appended to a series are merged into its state. A change to a date that the state already
covers triggers a full recompute of that series only.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.functions.dates import OPEN_END_DATE
from fundloom.operators import factors, performance
from fundloom.operators.merge import keep_last_per_key, upsert, anti_join
from fundloom.operators.series import get_high_water_marks
from fundloom.session import materialize, materialize_if_expensive
from fundloom.sources.changes import ChangeFeed
from fundloom.sources.partitions import repartition_by_series
from fundloom.sources.schemas import TABLES
from fundloom.sources.tables import create_empty_table
from fundloom.sources.warehouse import Warehouse

# NAVs rarely arrive later than this, so older postings are treated as settled and carried forward.
SETTLED_AFTER = timedelta(45)

_FACTOR_KEY = list(TABLES["stock_factors"].key)
_HIGH_WATER_MARK_TABLES = {
    "fund_navs": "latest_nav_dates",
    "security_daily": "latest_bar_dates",
}


class IncrementalBatch:
    """The ``rows`` of a time series table not yet processed into the state table ``state_name``.

    ``state`` holds the stored state of the series that these rows extend. Series with a change
    matching ``restart_if`` are listed in ``restarted`` and reloaded with their full history instead.
    On the first run, or on a full refresh (``afresh``), all rows are treated as new; otherwise
    ``first_date`` is the date of the earliest changed row.

    Rows normally come from the change feed alone. Rows dated after ``until`` are deferred to a
    later run, which reads them from the partitions after that date.
    """

    def __init__(
        self,
        store: Warehouse,
        name: str,
        state_name: str,
        until: date = OPEN_END_DATE,
        restart_if: str = "first_changed <= last_date",
        afresh: bool = False,
    ):
        self._store, self._state_name = store, state_name
        self._feed = feed = ChangeFeed(store, name, state_name)
        key_col = TABLES[name].key[0]
        date_col = TABLES[name].date
        self.is_first = afresh or not feed.is_started
        self.is_empty = False
        self.restarted: DataFrame | None = None
        self.state = create_empty_table(store.spark, state_name)
        self._until = until if self.is_first else max(until, feed.horizon or until)
        unprocessed = store.read(name) if self.is_first else self._arrived(name)
        is_within_cutoff = F.col(date_col) <= self._until
        self._waiting = unprocessed.filter(~is_within_cutoff).select(date_col)
        if self.is_first:
            self.rows = unprocessed.filter(is_within_cutoff)
            return

        changes = materialize_if_expensive(unprocessed.filter(is_within_cutoff))
        change_bounds = changes.groupBy(key_col).agg(
            *alias_columns(
                first_changed=f"min({date_col})",
                last_gone=f"max({date_col}) FILTER (WHERE is_gone)",
            )
        )
        self.state = store.read(state_name, matching=changes.select(key_col))
        changed_series = change_bounds.join(
            self.state.select(key_col, "last_date"), key_col, "left"
        )
        self.first_date, needs_recompute = changed_series.selectExpr(
            "min(first_changed)", f"any({restart_if})"
        ).first()
        self.is_empty = self.first_date is None
        self.rows = changes.filter("NOT is_gone").drop("is_gone")
        if needs_recompute:
            self.restarted = materialize(
                changed_series.filter(restart_if).select(key_col)
            )
            history = store.read_series(name, self.restarted)
            incremental_rows = anti_join(self.rows, self.restarted, [key_col])
            self.rows = incremental_rows.unionByName(history.filter(is_within_cutoff))
            self.state = anti_join(self.state, self.restarted, [key_col])
            self._waiting = self._waiting.union(
                history.filter(~is_within_cutoff).select(date_col)
            )

    def save(self, state: DataFrame) -> DataFrame:
        """Write and return the updated state of the series in ``rows``."""
        store, state_name = self._store, self._state_name
        if self.is_first:
            return store.replace(state_name, state)
        if self.restarted is not None:
            return store.replace_groups(
                state_name, materialize_if_expensive(state), self.restarted
            )
        return state if self.is_empty else store.merge(state_name, state)

    def commit(self) -> None:
        """Advance the change feed checkpoint. Call after writing the state and all derived outputs."""
        is_complete = self._until == OPEN_END_DATE or self._waiting.isEmpty()
        self._feed.commit(None if is_complete else self._until)

    def _arrived(self, name: str) -> DataFrame:
        changes = self._feed.rows()
        horizon = self._feed.horizon
        if horizon is None:
            return changes
        rows_after_horizon = self._store.read(name, start=horizon + timedelta(1))
        changes_within_horizon = changes.filter(F.col(TABLES[name].date) <= horizon)
        return changes_within_horizon.unionByName(
            rows_after_horizon.withColumn("is_gone", F.lit(False))
        )


def update_statistics(store: Warehouse) -> None:
    """Update the statistics in the fund master for funds whose NAVs have changed.

    The first call only initializes the state; later calls update it incrementally.
    """
    batch = IncrementalBatch(store, "fund_navs", "statistics_state")
    state = performance.update_statistics_state(batch.state, batch.rows)
    if not batch.is_first and not batch.is_empty:
        # Write the master first: a fund with all NAVs deleted is only detected while its state exists.
        state = materialize(state)
        statistics = performance.compute_statistics_from_state(
            upsert(batch.state, state, ["fund_id"])
        )
        if batch.restarted is not None:
            statistics = upsert(batch.restarted, statistics, ["fund_id"])
        store.patch("funds", statistics)
    batch.save(state)
    batch.commit()


def update_drawdowns(store: Warehouse, until: date = OPEN_END_DATE) -> DataFrame:
    """Update the stored peaks and drawdowns through ``until`` and return the affected rows."""
    batch = IncrementalBatch(store, "fund_navs", "drawdown_state", until)
    state = batch.save(performance.update_drawdown_state(batch.state, batch.rows))
    batch.commit()
    return state


def get_latest_dates(store: Warehouse, name: str) -> DataFrame:
    """Return the key of each series' latest row, from stored high-water marks and later changes."""
    batch, high_water_marks = _compute_high_water_marks(store, name)
    key_cols = high_water_marks.columns[:1]
    stored_marks = store.read(_HIGH_WATER_MARK_TABLES[name])
    if batch.restarted is not None:
        stored_marks = anti_join(stored_marks, batch.restarted, key_cols)
    return (
        high_water_marks
        if batch.is_first
        else upsert(stored_marks, high_water_marks, key_cols)
    ).toDF(*TABLES[name].key)


def update_latest_dates(store: Warehouse, name: str) -> DataFrame:
    """Update the stored high-water marks and return the same result as ``get_latest_dates``."""
    batch, high_water_marks = _compute_high_water_marks(store, name)
    batch.save(high_water_marks)
    batch.commit()
    return store.read(_HIGH_WATER_MARK_TABLES[name]).toDF(*TABLES[name].key)


def _compute_high_water_marks(
    store: Warehouse, name: str
) -> tuple[IncrementalBatch, DataFrame]:
    """Return the batch and the new high-water marks of the changed series.

    A series' history is only rescanned if its latest row was deleted.
    """
    key_col, date_col = TABLES[name].key
    batch = IncrementalBatch(
        store, name, _HIGH_WATER_MARK_TABLES[name], restart_if="last_gone >= last_date"
    )
    return batch, get_high_water_marks(
        batch.rows.select(key_col, date_col).union(batch.state), key_col, date_col
    )


def read_postings_from(store: Warehouse, start: date) -> DataFrame:
    """Read the postings after ``start`` and each tranche's latest posting on or before it.

    The result includes market values and may contain older postings too. For the settled period,
    only one carried-forward posting per tranche is read. If ``start`` falls within that period, the
    full table is returned.
    """
    table_name = "tranche_valuations"
    key_cols = ["tranche_id", "nav_date"]
    columns = [*key_cols, "market_value"]
    feed = ChangeFeed(store, table_name, "carried_postings")
    settled_until = feed.horizon
    if start < (settled_until or date.min + SETTLED_AFTER):
        return store.read(table_name).select(*columns)
    until = max(start - SETTLED_AFTER, settled_until or date.min)
    postings = store.read(
        table_name, start=settled_until and settled_until + timedelta(1), end=until
    ).select(*columns)
    if settled_until:
        carried_postings = store.read("carried_postings")
        changes = feed.rows().filter(F.col("nav_date") <= settled_until)
        # A run that failed before committing can leave postings past the feed's horizon, which may be stale.
        uncommitted = carried_postings.filter(F.col("nav_date") > settled_until)
        invalidated = materialize(
            carried_postings.join(
                changes.filter("is_gone"), key_cols, "left_semi"
            ).union(uncommitted)
        )
        merged_postings = upsert(
            carried_postings, changes.filter("NOT is_gone").select(*columns), key_cols
        )
        postings = postings.union(anti_join(merged_postings, invalidated, key_cols[:1]))
        if not invalidated.isEmpty():
            postings = postings.union(
                store.read_series(table_name, invalidated, end=settled_until).select(
                    *columns
                )
            )
    carried_postings = store.replace(
        "carried_postings", keep_last_per_key(postings, key_cols[:1], "nav_date")
    )
    feed.commit(until)
    return carried_postings.union(
        store.read(table_name, start=until + timedelta(1)).select(*columns)
    )


def update_factors(store: Warehouse, until: date, afresh: bool = False) -> DataFrame:
    """Extend the factor table through ``until`` from each stock's latest bars; return the new rows.

    Stocks whose historical bars have changed are fully recomputed. ``afresh`` recomputes all stocks.
    """
    batch = IncrementalBatch(
        store, "security_daily", "factor_marks", until, afresh=afresh
    )
    bars = (
        repartition_by_series(batch.rows, TABLES["security_daily"])
        if batch.is_first
        else batch.rows
    )
    new_factors = factors.new_stock_factors(batch.state, bars)
    if batch.is_first:
        new_factors = store.replace("stock_factors", new_factors, gather=False)
    elif not batch.is_empty:
        new_factors = materialize(new_factors)
        if batch.restarted is not None:
            recomputed_factors = new_factors.join(batch.restarted, "sec_id")
            store.replace_groups("stock_factors", recomputed_factors, batch.restarted)
        recent_factors = new_factors.filter(F.col("trade_date") >= batch.first_date)
        stored_factors = store.read("stock_factors", start=batch.first_date)
        store.append(
            "stock_factors", anti_join(recent_factors, stored_factors, _FACTOR_KEY)
        )
    batch.save(factors.advance_marks(batch.state, batch.rows))
    batch.commit()
    return new_factors


def get_current_factors(store: Warehouse) -> DataFrame:
    """Return the factors for all current bars: the stored rows with pending updates applied."""
    batch = IncrementalBatch(store, "security_daily", "factor_marks", OPEN_END_DATE)
    if batch.is_first:
        return factors.stock_factors(batch.rows)
    stored_factors = store.read("stock_factors")
    if batch.is_empty:
        return stored_factors
    if batch.restarted is not None:
        stored_factors = anti_join(stored_factors, batch.restarted, ["sec_id"])
    return upsert(
        stored_factors,
        materialize(factors.new_stock_factors(batch.state, batch.rows)),
        _FACTOR_KEY,
    )
