"""Jobs that load the trading calendar, do trading-day arithmetic and plan vendor requests."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions import alias_columns
from fundloom.functions.dates import week_attributes
from fundloom.operators import coverage
from fundloom.operators.calendar import TradingCalendar, extend_calendar
from fundloom.operators.factors import WINDOW_ROWS
from fundloom.operators.market import get_listed_universe, filter_by_kind
from fundloom.operators.merge import anti_join
from fundloom.plans import steps
from fundloom.settings import RUN_DATE
from fundloom.sources import replies
from fundloom.sources.warehouse import Warehouse


def trading_calendar_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Extend the trading calendar 310 days ahead, and return it with each day's week attributes."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    stored_days = store.read("trading_calendar")
    announced_days = replies.parse_list_replies(
        steps.quarantine_unreadable_replies(store, "calendar"),
        "calendar",
        trade_date=replies.day("DATE"),
    )
    extended_days = extend_calendar(
        stored_days.union(store.read("index_daily").select("trade_date")),
        announced_days,
        as_of,
    )
    new_days = store.append(
        "trading_calendar", anti_join(extended_days, stored_days, ["trade_date"])
    )
    return (
        stored_days.selectExpr("trade_date", "false AS is_new")
        .union(new_days)
        .withColumns(week_attributes("trade_date"))
    )


def trading_day_shift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Snap each NAV date to the calendar, and find its next trading day and factor window start."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    calendar = TradingCalendar.of(store.read("index_daily"))
    return store.read("fund_navs").select(
        "fund_id",
        "nav_date",
        *alias_columns(
            on_or_before=calendar.on_or_before("nav_date"),
            on_or_after=calendar.on_or_after("nav_date"),
            next_day=calendar.shift("nav_date", 1),
            warmup_start=calendar.shift("nav_date", 1 - WINDOW_ROWS),
        ),
    )


def conversion_countdown(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of trading days left until each structured fund's next conversion."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    calendar = TradingCalendar.of(store.read("index_daily"))
    countdown = (
        filter_by_kind(store.read("security_daily"), "structured")
        .select("sec_id", "trade_date", "next_conversion_date", "close_price")
        .dropna()
        .withColumn(
            "days_to_conversion",
            calendar.count_between("trade_date", "next_conversion_date"),
        )
    )
    return store.replace("conversion_countdown", countdown)


def missing_tail_ranges(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Return the date range to request from the vendor for each stock, contract, index and fund."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    securities, bars, index_daily = map(
        store.read, ("securities", "security_daily", "index_daily")
    )
    calendar = TradingCalendar.of(index_daily)
    ranges_by_kind = {
        "stock": coverage.get_stock_incremental_ranges(
            filter_by_kind(securities, "stock"), bars, calendar, as_of
        ),
        "future": coverage.get_contract_incremental_ranges(
            filter_by_kind(securities, "future"), bars, as_of
        ),
        "index": coverage.get_index_incremental_ranges(index_daily, calendar, as_of),
        "fund": coverage.get_fund_incremental_ranges(
            store.read("funds"), store.read("nav_feed"), as_of
        ),
    }
    labelled_ranges = [
        ranges.selectExpr(f"'{kind}'", "*") for kind, ranges in ranges_by_kind.items()
    ]
    return reduce(DataFrame.union, labelled_ranges).toDF(
        "kind", "code", "date_from", "date_to"
    )


def dividend_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
    years: int = 10,
) -> DataFrame:
    """Return the stocks listed at each past year end, for requesting vendor dividend records."""
    stocks = filter_by_kind(
        Warehouse(spark, data_dir, warehouse_dir).read("securities"), "stock"
    )
    year_ends = [date(year, 12, 31) for year in range(as_of.year - years, as_of.year)]
    return get_listed_universe(stocks, year_ends)
