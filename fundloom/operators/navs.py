"""NAV table transformations: vendor feed ingestion, upload merges and unit break repair."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.dates import UNKNOWN_DATE
from fundloom.functions.numeric import positive_or_null
from fundloom.operators.merge import (
    keep_first_per_key,
    with_latest_deletion,
    keep_last_per_key,
    anti_join,
)
from fundloom.operators.series import NAV_SERIES, filter_by_dates
from fundloom.session import materialize_if_expensive

NAV_KEY = ["fund_id", "nav_date"]
NAV_COLUMNS = ("fund_id", "nav_date", "nav", "nav_acc", "source_mark")

# Values of the source_mark column.
FROM_FEED, UPLOADED = 0, 2

# A drop to less than half the previous NAV means that earlier NAVs were quoted per 100 units.
BREAK_RATIO, UNIT_FACTOR = 0.5, 100


def filter_dated_feed(feed: DataFrame) -> DataFrame:
    """Return the feed rows with a known ``nav_date``."""
    return feed.filter(F.col("nav_date") > UNKNOWN_DATE)


def _report_sort_key() -> Column:
    """Return the sort key for duplicate feed reports: earliest first, then by value, nulls last."""
    return F.expr("""struct(feed_trade_date, feed_received_at,
        isnull(nav) AS no_nav, nav, isnull(nav_acc) AS no_nav_acc, nav_acc)""")


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Keep the earliest report per fund and NAV date, as the feed repeats a NAV until the next."""
    reports = filter_dated_feed(feed).withColumnsRenamed(
        {"trade_date": "feed_trade_date", "received_at": "feed_received_at"}
    )
    return keep_first_per_key(reports, NAV_KEY, _report_sort_key()).withColumn(
        "source_mark", F.lit(FROM_FEED)
    )


def get_new_navs(feed: DataFrame, navs: DataFrame) -> DataFrame:
    """Return the feed NAVs whose key is not in the NAV table, regardless of the stored values."""
    existing = filter_by_dates(navs, feed, "nav_date")
    return anti_join(deduplicate_feed(feed), existing, NAV_KEY).select(*NAV_COLUMNS)


def select_reports_to_upsert(reports: DataFrame, navs: DataFrame) -> DataFrame:
    """Return the reports that have a new key or sort before the existing streamed row.

    ``reports`` is the output of ``deduplicate_feed``. Existing rows without a ``feed_trade_date``
    were not streamed and are never overwritten.
    """
    existing = filter_by_dates(navs, reports, "nav_date").select(
        *NAV_KEY, _report_sort_key().alias("_stored")
    )
    should_replace = F.isnotnull("_stored.feed_trade_date") & (
        _report_sort_key() < F.col("_stored")
    )
    return (
        reports.join(existing, NAV_KEY, "left")
        .filter(F.isnull("_stored") | should_replace)
        .drop("_stored")
    )


def compute_upload_changes(
    existing: DataFrame, incoming: DataFrame, deletions: DataFrame, *order_by: str
) -> DataFrame:
    """Return the upserts and deletes (``is_cleared``) equivalent to applying files sequentially.

    In ``file_id`` order, each file applies its ``deletions`` (see ``merge.with_latest_deletion``)
    and then upserts its ``incoming`` rows, keeping the highest ``order_by`` value per key.
    """
    deletions = materialize_if_expensive(deletions)
    affected_keys = existing.select(*NAV_KEY).join(
        deletions.select("fund_id").distinct(), "fund_id"
    )
    candidates = incoming.select(*NAV_KEY, "nav", "nav_acc", "file_id", *order_by)
    combined = candidates.unionByName(affected_keys, allowMissingColumns=True)
    latest = keep_last_per_key(combined, NAV_KEY, "file_id", *order_by)
    is_deleted_sql = (
        "cleared_by IS NOT NULL AND (file_id IS NULL OR file_id < cleared_by)"
    )
    return (
        with_latest_deletion(latest, deletions, *NAV_KEY)
        .filter("file_id IS NOT NULL OR cleared_by IS NOT NULL")
        .selectExpr(*NAV_KEY, "nav", "nav_acc", f"{is_deleted_sql} AS is_cleared")
    )


def with_replaced_flag(df: DataFrame, navs: DataFrame) -> DataFrame:
    """Add ``replaced``: whether the row's fund and date already exist in the NAV table."""
    existing = filter_by_dates(navs, df, "nav_date").selectExpr(
        *NAV_KEY, "true AS replaced"
    )
    return df.join(existing, NAV_KEY, "left").fillna({"replaced": False})


def repair_unit_breaks(navs: DataFrame, cut_dates: Sequence[date] = ()) -> DataFrame:
    """Rescale the NAVs that precede a unit change (break), once for each such change.

    A break lies between two consecutive positive NAVs and takes the earlier date. ``breaks`` counts
    the fund's breaks on or after each row, and ``unit_break`` holds the details on the break's row.
    All dates are checked unless ``cut_dates`` lists the dates a change may have taken effect on.
    """
    valid_point = F.when(
        F.isnotnull(positive_or_null("nav_acc")), F.struct("nav_date", "nav_acc")
    )
    later_window = NAV_SERIES.newest_first.rowsBetween(Window.unboundedPreceding, -1)
    current_and_later_window = NAV_SERIES.newest_first.rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_break_sql = f"_next.nav_acc < nav_acc * {BREAK_RATIO}D"
    if cut_dates:
        cut_conditions = [
            f"nav_date < DATE '{cut}' AND DATE '{cut}' <= _next.nav_date"
            for cut in cut_dates
        ]
        is_break_sql += f" AND ({' OR '.join(cut_conditions)})"
    unit_break_sql = """struct(nav_date AS break_date, nav_acc AS nav_acc_before,
        _next.nav_date AS next_date, _next.nav_acc AS nav_acc_after)"""
    return (
        navs.withColumn(
            "_next", F.last(valid_point, ignorenulls=True).over(later_window)
        )
        .withColumn("unit_break", F.expr(f"if({is_break_sql}, {unit_break_sql}, NULL)"))
        .withColumn(
            "breaks", F.count("unit_break").over(current_and_later_window).cast("int")
        )
        .selectExpr(
            *NAV_KEY,
            f"nav / pow({UNIT_FACTOR}, breaks) AS nav",
            f"nav_acc / pow({UNIT_FACTOR}, breaks) AS nav_acc",
            "source_mark",
            "breaks",
            "unit_break",
        )
    )


def extract_unit_breaks(repaired_navs: DataFrame) -> DataFrame:
    """Return the breaks found by ``repair_unit_breaks``, with dates and values before and after."""
    return repaired_navs.filter("unit_break IS NOT NULL").select(
        "fund_id", "unit_break.*"
    )
