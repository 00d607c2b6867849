"""Streaming NAV ingestion that combines fund registrations, uploads and the vendor feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundloom.operators import intake
from fundloom.operators.merge import keep_first_per_key, keep_last_per_key, anti_join
from fundloom.operators.navs import NAV_KEY, filter_dated_feed
from fundloom.operators.registry import get_code_names
from fundloom.plans import steps
from fundloom.plans.increments import update_statistics
from fundloom.session import materialize, materialize_if_expensive
from fundloom.sources import replies, uploads
from fundloom.sources.warehouse import Warehouse
from fundloom.streaming.batches import run_batches

_FILE_KINDS = ("fund_info", "statement", "workbook")
_FILE_COLUMNS = (
    "file_id",
    "kind",
    "subject",
    "write_mode",
    "business_date",
    "landed_at",
    "body",
)


def run_intake(
    files_df: DataFrame,
    feed_df: DataFrame,
    store: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest the ``landed_files`` and ``nav_feed`` streams in arrival order.

    A ``fund_info`` response registers funds missing from the fund master. Each statement or
    workbook is imported as if processed individually. A feed row is inserted only if its NAV is
    missing at that point. Every written NAV produces a notification with its code's name at that
    time. As long as rows arrive in time order, the result is independent of micro-batch boundaries
    and restarts.
    """
    update_statistics(store)
    supported_files_df = files_df.filter(F.col("kind").isin(*_FILE_KINDS))
    stream_df = supported_files_df.unionByName(
        filter_dated_feed(feed_df), allowMissingColumns=True
    )
    return run_batches(
        stream_df, partial(_process_batch, store), store, "nav_intake", interval
    )


def _process_batch(store: Warehouse, batch: DataFrame, label: str) -> None:
    """Apply one micro-batch to the warehouse.

    Only the notifications depend on the pre-batch table state, so they are written first and
    exactly once. All subsequent writes are idempotent.
    """
    files_df = batch.filter("kind IS NOT NULL").select(*_FILE_COLUMNS)
    (file_kinds,) = files_df.agg(F.collect_set("kind")).first()
    candidates_df = intake.build_feed_events(batch.filter("kind IS NULL"))
    delete_ranges_df = None
    new_funds_df = None

    def add_arrival_time(df: DataFrame) -> DataFrame:
        return df.join(
            files_df.selectExpr("file_id", "landed_at AS arrived_at"), "file_id"
        )

    if "statement" in file_kinds:
        statement_lines_df = steps.quarantine_invalid_statements(store, files_df)
        candidates_df = candidates_df.unionByName(
            intake.build_upload_events(add_arrival_time(statement_lines_df))
        )
        delete_ranges_df = add_arrival_time(
            uploads.get_statement_delete_ranges(statement_lines_df)
        )
    if "workbook" in file_kinds:
        workbook_rows_df = steps.quarantine_invalid_workbooks(store, files_df)
        latest_df = keep_last_per_key(
            workbook_rows_df, ["file_id", *NAV_KEY], "sheet", "row_no"
        )
        candidates_df = candidates_df.unionByName(
            intake.build_upload_events(add_arrival_time(latest_df))
        )
    if "fund_info" in file_kinds:
        store.merge(
            "rejected_files", replies.find_unreadable_replies(files_df, "fund_info")
        )
        unregistered_df = anti_join(
            steps.parse_fund_descriptions(files_df), store.read("funds"), ["fund_id"]
        )
        new_funds_df = materialize_if_expensive(
            keep_first_per_key(
                add_arrival_time(unregistered_df), ["fund_id"], "arrived_at", "file_id"
            )
        )

    candidates_df = materialize(candidates_df)
    read_existing = store.read_around if delete_ranges_df is None else store.read_series
    events_df = materialize(
        intake.resolve_effective_events(
            candidates_df, delete_ranges_df, read_existing("fund_navs", candidates_df)
        )
    )
    names_df = get_code_names(store.read("funds"), store.read("tranches"))
    notifications_df = intake.build_notifications(
        events_df.filter("NOT is_cleared"), names_df, new_funds_df
    )
    store.append_once(
        "nav_notices", notifications_df.select(*intake.NOTIFICATION_COLUMNS), label
    )
    if new_funds_df is not None:
        store.append("funds", new_funds_df)
    store.merge("fund_navs", intake.get_net_changes(events_df), delete_if="is_cleared")
    update_statistics(store)
