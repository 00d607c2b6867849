"""Streaming queries that ingest NAVs, publish notifications and maintain fund statistics.

No watermarks are used, since late NAVs must always be processed. State is stored in warehouse
tables shared with the batch jobs, and replaying a micro-batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundloom.operators import intake
from fundloom.operators.merge import keep_last_per_key
from fundloom.operators.navs import (
    NAV_KEY,
    filter_dated_feed,
    deduplicate_feed,
    select_reports_to_upsert,
)
from fundloom.operators.registry import get_code_names
from fundloom.plans.increments import update_statistics
from fundloom.sources.warehouse import Warehouse
from fundloom.streaming.batches import run_batches

_NOTICE_COLUMNS = ("fund_id", "nav_date", "display_name", "nav_acc")


def ingest_feed(
    feed_df: DataFrame, store: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of ``nav_feed`` rows into the NAV table, deduplicated by fund and date.

    The earliest feed report of each NAV is kept, regardless of arrival order. Rows from other
    sources are never modified.
    """

    def merge_batch(batch_df: DataFrame, _label: str) -> None:
        existing_df = store.read_around("fund_navs", filter_dated_feed(batch_df))
        store.merge(
            "fund_navs",
            select_reports_to_upsert(deduplicate_feed(batch_df), existing_df),
        )

    return run_batches(feed_df, merge_batch, store, "nav_ingest", interval)


def maintain_statistics(
    navs_df: DataFrame, store: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of NAV rows and update statistics for the funds in each micro-batch.

    In-order NAVs update their fund's state incrementally, without reading history. A backdated NAV
    affects every later peak, so it triggers a full recompute of that fund only. For duplicate keys
    within a micro-batch, the row with the highest ``nav_acc``, then ``nav``, is kept.
    """

    def upsert_batch(batch_df: DataFrame, _label: str) -> None:
        store.merge("fund_navs", keep_last_per_key(batch_df, NAV_KEY, "nav_acc", "nav"))
        update_statistics(store)

    update_statistics(store)
    return run_batches(navs_df, upsert_batch, store, "fund_statistics", interval)


def publish_nav_notices(
    navs_df: DataFrame, store: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append a notification for each inserted NAV in the stream, using its code's current name."""

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        names_df = get_code_names(store.read("funds"), store.read("tranches"))
        store.append_once(
            "nav_notices",
            intake.build_notifications(batch_df, names_df).select(*_NOTICE_COLUMNS),
            label,
        )

    return run_batches(navs_df, publish_batch, store, "nav_notices", interval)


def read_notices(store: Warehouse) -> DataFrame:
    """Return all published notifications."""
    return store.read("nav_notices").select(*_NOTICE_COLUMNS)
