"""Compute NAV table changes from a batch of uploads and feed rows, as if applied in arrival order.

Each input is converted to events keyed by fund and date. The result for a key depends only on that
key's events, so the batch can be processed without a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.operators.merge import keep_last_per_key
from fundloom.operators.navs import FROM_FEED, NAV_COLUMNS, NAV_KEY, UPLOADED
from fundloom.operators.skew import fan_out_join, skew_join

NOTIFICATION_COLUMNS = (
    "fund_id",
    "nav_date",
    "arrived_at",
    "file_id",
    "display_name",
    "nav_acc",
)

# Tie-break for equal timestamps: files by ID (deletes before uploads in each), then feed reports.
_EVENT_ORDER = (
    "arrived_at",
    "action = 'report'",
    "file_id",
    "action = 'upload'",
    "trade_date",
    "nav IS NULL",
    "nav",
    "nav_acc IS NULL",
    "nav_acc",
)


def build_feed_events(feed: DataFrame) -> DataFrame:
    """Convert dated feed rows to events that insert a NAV only if its key is absent on arrival."""
    return feed.selectExpr(
        *NAV_KEY,
        "nav",
        "nav_acc",
        "trade_date",
        "received_at AS arrived_at",
        "0L AS file_id",
        "'report' AS action",
    )


def build_upload_events(navs: DataFrame) -> DataFrame:
    """Convert uploaded NAVs, unique per file and key, to unconditional upsert events."""
    metadata_exprs = (
        "date(NULL) AS trade_date",
        "arrived_at",
        "file_id",
        "'upload' AS action",
    )
    return navs.selectExpr(*NAV_KEY, "nav", "nav_acc", *metadata_exprs)


def resolve_effective_events(
    incoming_events: DataFrame, deletions: DataFrame | None, existing_navs: DataFrame
) -> DataFrame:
    """Return the events that write or delete a NAV, with their per-key sequence number ``turn``.

    Deletes are flagged ``is_cleared``. ``incoming_events`` holds feed and upload events.
    ``deletions`` has the columns ``(fund_id, arrived_at, file_id, date_from, date_to)``, where null
    dates delete the fund's entire history.
    """
    existing_events = existing_navs.selectExpr(*NAV_KEY, "'stored' AS action")
    events = incoming_events.unionByName(existing_events, allowMissingColumns=True)
    if deletions is not None:
        delete_events = (
            fan_out_join(
                deletions, events.select(*NAV_KEY).distinct(), ["fund_id"], ["file_id"]
            )
            .filter("nav_date BETWEEN date_from AND date_to OR date_from IS NULL")
            .selectExpr(*NAV_KEY, "arrived_at", "file_id", "'clear' AS action")
        )
        events = events.unionByName(delete_events, allowMissingColumns=True)
    window = Window.partitionBy(*NAV_KEY).orderBy(*map(F.expr, _EVENT_ORDER))
    was_absent = F.lag("action", 1, "clear").over(window) == "clear"
    return (
        events.withColumns(
            {"turn": F.row_number().over(window), "was_absent": was_absent}
        )
        .filter("action = 'upload' OR action = if(was_absent, 'report', 'clear')")
        .selectExpr(
            *NAV_KEY,
            "nav",
            "nav_acc",
            f"if(action = 'report', {FROM_FEED}, {UPLOADED}) AS source_mark",
            "arrived_at",
            "file_id",
            "turn",
            "action = 'clear' AS is_cleared",
        )
    )


def get_net_changes(events: DataFrame) -> DataFrame:
    """Return the last event per fund and date from the output of ``resolve_effective_events``."""
    return keep_last_per_key(events, NAV_KEY, "turn").select(*NAV_COLUMNS, "is_cleared")


def build_notifications(
    written_navs: DataFrame, code_names: DataFrame, new_funds: DataFrame | None = None
) -> DataFrame:
    """Build one notification per written NAV, using the display name as of the write.

    ``code_names`` is the output of ``registry.get_code_names`` before the batch. ``new_funds`` holds
    the funds registered during the batch, whose names apply only to writes ordered after the
    registering file's ``arrived_at`` and ``file_id``.
    """
    name_lookup = code_names.selectExpr("code AS fund_id", "staff_name AS display_name")
    named_navs = skew_join(written_navs, name_lookup, ["fund_id"], ["nav_date"], "left")
    if new_funds is None:
        return named_navs
    registrations = new_funds.selectExpr(
        "fund_id", "struct(arrived_at, file_id, fund_name) AS entry"
    )
    is_registered_sql = f"""entry.arrived_at < arrived_at OR entry.arrived_at = arrived_at
        AND (source_mark = {FROM_FEED} OR entry.file_id < file_id)"""
    return (
        skew_join(named_navs, registrations, ["fund_id"], ["nav_date"], "left")
        .withColumn(
            "display_name",
            F.expr(f"if({is_registered_sql}, entry.fund_name, display_name)"),
        )
        .drop("entry")
    )
