"""Jobs that ingest vendor replies for stocks, futures, indices and the trading calendar.

Bar loads are append-only: a stored bar is not updated, even if a reply restates it. Nightly loads
resume from stored high-water marks and do not scan older bars.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.dates import OPEN_END_DATE, UNKNOWN_DATE, day_before
from fundloom.operators import coverage, market
from fundloom.operators.calendar import TradingCalendar
from fundloom.operators.market import filter_by_kind
from fundloom.operators.merge import apply_patch, anti_join
from fundloom.operators.series import filter_after_high_water_mark
from fundloom.plans import increments, steps
from fundloom.session import materialize, materialize_if_expensive
from fundloom.settings import MARKET_ZONE, RUN_DATE
from fundloom.sources import replies, scores
from fundloom.sources.replies import day, number, text
from fundloom.sources.warehouse import Warehouse

BAR_KEY = ("sec_id", "trade_date")

# Mappings from bar column name to vendor field name.
STOCK_FIELDS = {
    "close_price": "CLOSE",
    "volume": "VOLUME",
    "turnover": "TURNOVER",
    "pe_ttm": "PE_TTM",
    "float_cap": "FLOAT_CAP",
    "ev_to_ebitda": "EV_TO_EBITDA",
}
CONTRACT_FIELDS = {
    "close_price": "CLOSE",
    "settle_price": "SETTLE",
    "volume": "VOLUME",
    "open_interest": "OI",
}
INDEX_FIELDS = {"close_price": "CLOSE", "turnover": "TURNOVER"}


def nightly_stock_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Refresh the stock master, append each stock's missing bars and extend the factor table.

    Returns the appended bars.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    files = steps.quarantine_unreadable_replies(
        store, "stock_list", "stock_info", "stock_bars"
    )
    stocks = steps.refresh_stock_master(store, files)
    calendar = TradingCalendar.of(store.read("index_daily"))
    latest_dates = increments.get_latest_dates(store, "security_daily")
    load_ranges = coverage.get_stock_incremental_ranges(
        stocks, latest_dates, calendar, as_of
    )
    appended_bars = _append_bars(
        store, "stock", _get_due_bars(files, "stock_bars", STOCK_FIELDS, load_ranges)
    )
    increments.update_factors(store, day_before(as_of))
    return appended_bars


def nightly_futures_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Append and return every registered contract's missing bars up to its last trading date."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    files = steps.quarantine_unreadable_replies(store, "contract_bars")
    contracts = filter_by_kind(store.read("securities"), "future")
    latest_dates = increments.get_latest_dates(store, "security_daily")
    load_ranges = coverage.get_contract_incremental_ranges(
        contracts, latest_dates, as_of, unknown_start=UNKNOWN_DATE
    )
    return _append_bars(
        store,
        "future",
        _get_due_bars(files, "contract_bars", CONTRACT_FIELDS, load_ranges),
    )


def nightly_index_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Append each index's bars after its high-water mark, or the full history for a new index.

    Returns the appended bars, with ``first_import`` flagging those of a new index.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    vendor_bars = _parse_vendor_bars(
        steps.quarantine_unreadable_replies(store, "index_bars"),
        "index_bars",
        "index_id",
        INDEX_FIELDS,
    )
    bars = replies.keep_latest_by_file(
        vendor_bars.filter(F.col("trade_date") < as_of), "index_id", "trade_date"
    )
    new_bars = filter_after_high_water_mark(
        bars, store.read("index_daily"), "index_id", "trade_date"
    )
    return store.append("index_daily", new_bars).selectExpr(
        *bars.columns, "last_date IS NULL AS first_import"
    )


def weekly_contract_registration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add newly listed futures contracts to the master, with product root, tick size and index."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    contract_info = replies.snapshot_rows(
        steps.quarantine_unreadable_replies(store, "contract_info"),
        "contract_info",
        "sec_id",
        sec_name=text("NAME"),
        list_date=day("LIST_DATE"),
        end_date=day("END_DATE"),
        tick=text("TICK"),
    )
    new_contracts = anti_join(
        replies.keep_latest_by_file(contract_info, "sec_id"),
        store.read("securities"),
        ["sec_id"],
    )
    return store.append(
        "securities",
        market.enrich_contracts(new_contracts).withColumn("kind", F.lit("future")),
    ).drop("kind")


def stock_master_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the stock master from the constituent lists of all dates, retaining delisted stocks."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    master = steps.refresh_stock_master(
        store, steps.quarantine_unreadable_replies(store, "stock_list", "stock_info")
    )
    return master.select("sec_id", "sec_name", "list_date", "end_date", "outcome")


def stock_history_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return the bars between each stock's listing date and its first stored date.

    ``ev_to_ebitda`` is left null for ``stock_ratio_backfill``, which looks for leading nulls. If the
    factor table has been written, the factors of the backfilled stocks are recomputed.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    stocks = filter_by_kind(store.read("securities"), "stock")
    gaps = store.replace(
        "history_gaps",
        coverage.get_bar_backfill_ranges(stocks, store.read("security_daily")),
    )
    fields = {
        column: field
        for column, field in STOCK_FIELDS.items()
        if column != "ev_to_ebitda"
    }
    missing_bars = _get_due_bars(store.read("landed_files"), "stock_bars", fields, gaps)
    appended_bars = _append_bars(store, "stock", missing_bars)
    if store.has_written("stock_factors"):
        increments.update_factors(store, OPEN_END_DATE)
    return appended_bars


def stock_ratio_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    column: str = "ev_to_ebitda",
) -> DataFrame:
    """Backfill each stock's leading nulls in a column that was added later, without inserting rows.

    Returns the column for every stock bar, with ``patched`` flagging the rows this run updated.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    bars = filter_by_kind(store.read("security_daily"), "stock")
    gaps = store.replace(
        "ratio_gaps", coverage.get_column_backfill_ranges(bars, column)
    )
    files = steps.quarantine_unreadable_replies(store, "stock_ratios")
    vendor_ratios = _parse_vendor_bars(
        files, "stock_ratios", "sec_id", {column: STOCK_FIELDS[column]}
    ).dropna()
    patches = materialize_if_expensive(
        coverage.filter_bars_in_ranges(
            replies.keep_latest_by_file(vendor_ratios, *BAR_KEY), gaps
        )
    )
    patched_bars = store.merge("security_daily", apply_patch(bars, patches, BAR_KEY))
    unchanged_bars = anti_join(bars, patched_bars, BAR_KEY).selectExpr(
        *BAR_KEY, column, "false AS patched"
    )
    return unchanged_bars.union(patched_bars.selectExpr(*BAR_KEY, column, "true"))


def dividend_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new dividends for the stocks listed on each report date, and return the full table."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    reported_dividends = replies.snapshot_rows(
        steps.quarantine_unreadable_replies(store, "dividends"),
        "dividends",
        "sec_id",
        report_date=F.col("business_date"),
        **{column: number(column) for column in market.DIVIDEND_AMOUNTS},
        **{column: day(column) for column in market.DIVIDEND_DATES},
    )
    paid_dividends = market.get_paid_dividends(
        reported_dividends, filter_by_kind(store.read("securities"), "stock")
    )
    store.append("dividends", paid_dividends.subtract(store.read("dividends")))
    return store.read("dividends")


def sector_membership_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Append each sector's members as of the last trading day of every week not yet loaded."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    week_ends = TradingCalendar.of(store.read("index_daily")).week_ends()
    week_end_files = steps.quarantine_unreadable_replies(store, "sector_list").filter(
        F.isnotnull("subject")
        & (F.col("business_date") <= as_of)
        & week_ends.contains("business_date")
    )
    members = (
        replies.parse_list_replies(week_end_files, "sector_list", sec_id=text("CODE"))
        .selectExpr("subject AS sector", "business_date AS trade_date", "sec_id")
        .distinct()
    )
    new_members = filter_after_high_water_mark(
        members, store.read("sector_members"), "sector", "trade_date"
    )
    return store.append("sector_members", new_members.drop("last_date"))


def vendor_reply_cells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten replies of every kind into typed cells, and quarantine unreadable replies."""
    return replies.flatten_reply_cells(
        steps.quarantine_unreadable_replies(Warehouse(spark, data_dir, warehouse_dir))
    )


def dated_score_documents(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = date(2024, 12, 23),
    end: date | None = None,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Return the exported style scores for the business days from ``start`` to ``end``.

    Malformed lines are quarantined in ``rejected_lines``.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    lines = materialize(scores.parse_score_lines(store.read("landed_files"), zone))
    store.merge("rejected_lines", scores.get_malformed_score_lines(lines))
    return scores.get_latest_scores_between(lines, start, end)


def _parse_vendor_bars(
    files: DataFrame, kind: str, key: str, fields: dict[str, str]
) -> DataFrame:
    return replies.parse_series_replies(
        files, kind, key, **{column: number(field) for column, field in fields.items()}
    )


def _get_due_bars(
    files: DataFrame, kind: str, fields: dict[str, str], load_ranges: DataFrame
) -> DataFrame:
    return coverage.filter_bars_in_ranges(
        replies.keep_latest_by_file(
            _parse_vendor_bars(files, kind, "sec_id", fields), *BAR_KEY
        ),
        load_ranges,
    )


def _append_bars(store: Warehouse, kind: str, bars: DataFrame) -> DataFrame:
    appended_bars = store.append("security_daily", bars.withColumn("kind", F.lit(kind)))
    increments.update_latest_dates(store, "security_daily")
    return appended_bars.select(*bars.columns)
