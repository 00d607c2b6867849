"""Incremental and backfill date ranges per instrument, from ``date_from`` to ``date_to`` inclusive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.functions.dates import day_before, null_if_unknown_date
from fundloom.operators.calendar import TradingCalendar
from fundloom.operators.series import get_high_water_marks

# Earliest dates for stock bars and backfilled ratios, respectively.
FIRST_STOCK_DAY = date(2005, 1, 1)
FIRST_RATIO_DAY = date(1998, 12, 31)


def _select_date_ranges(
    df: DataFrame, key_col: str, date_from: Column, date_to: Column
) -> DataFrame:
    return df.select(
        key_col, *alias_columns(date_from=date_from, date_to=date_to)
    ).filter("date_from <= date_to")


def _day_after_last_date() -> Column:
    return F.date_add("last_date", 1)


def _last_due_day(as_of: date) -> Column:
    return F.least(null_if_unknown_date("end_date"), F.lit(day_before(as_of)))


def get_stock_incremental_ranges(
    stocks: DataFrame, bars: DataFrame, calendar: TradingCalendar, as_of: date
) -> DataFrame:
    """Return each stock's range of trading days after its last bar, while listed, before ``as_of``."""
    start_date = F.greatest(F.lit(FIRST_STOCK_DAY), "list_date", _day_after_last_date())
    return _select_date_ranges(
        stocks.join(
            get_high_water_marks(bars, "sec_id", "trade_date"), "sec_id", "left"
        ),
        "sec_id",
        calendar.on_or_after(start_date),
        calendar.on_or_before(_last_due_day(as_of)),
    )


def get_contract_incremental_ranges(
    contracts: DataFrame,
    bars: DataFrame,
    as_of: date,
    unknown_start: date | None = None,
) -> DataFrame:
    """Return each contract's range after its last bar, up to its expiry and before ``as_of``.

    A contract without bars starts at its listing date, falling back to ``unknown_start``. If neither
    is available, the contract is omitted.
    """
    return _select_date_ranges(
        contracts.join(
            get_high_water_marks(bars, "sec_id", "trade_date"), "sec_id", "left"
        ),
        "sec_id",
        F.coalesce(
            _day_after_last_date(),
            null_if_unknown_date("list_date"),
            F.lit(unknown_start),
        ),
        _last_due_day(as_of),
    )


def get_index_incremental_ranges(
    bars: DataFrame, calendar: TradingCalendar, as_of: date
) -> DataFrame:
    """Return each index's range of trading days after its last bar and before ``as_of``."""
    return _select_date_ranges(
        get_high_water_marks(bars, "index_id", "trade_date"),
        "index_id",
        calendar.on_or_after(_day_after_last_date()),
        calendar.on_or_before(F.lit(day_before(as_of))),
    )


def get_fund_incremental_ranges(
    funds: DataFrame, feed: DataFrame, as_of: date
) -> DataFrame:
    """Return each fund's range since the last date requested from the vendor, or since inception."""
    return _select_date_ranges(
        funds.join(
            get_high_water_marks(feed, "fund_id", "trade_date"), "fund_id", "left"
        ),
        "fund_id",
        F.coalesce(_day_after_last_date(), null_if_unknown_date("inception_date")),
        F.lit(day_before(as_of)),
    )


def get_bar_backfill_ranges(stocks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each stock's range from listing to the day before its first bar, if at least two days."""
    end_dates = bars.groupBy("sec_id").agg(
        F.expr("date_sub(min(trade_date), 1) AS date_to")
    )
    start_dates = stocks.selectExpr("sec_id", "list_date AS date_from")
    return start_dates.join(end_dates, "sec_id").filter("date_from < date_to")


def get_column_backfill_ranges(
    bars: DataFrame, column: str, min_date: date = FIRST_RATIO_DAY
) -> DataFrame:
    """Return each stock's range from its first bar to its first non-null ``column``, else last bar."""
    first_non_null_date = f"min(trade_date) FILTER (WHERE {column} IS NOT NULL)"
    ranges = bars.groupBy("sec_id").agg(
        *alias_columns(
            date_from=F.greatest(F.min("trade_date"), F.lit(min_date)),
            date_to=f"coalesce({first_non_null_date}, max(trade_date))",
        )
    )
    return ranges.filter("date_from < date_to")


def filter_bars_in_ranges(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the bars that fall within their security's date range."""
    matched = bars.join(ranges, "sec_id").filter(
        "trade_date BETWEEN date_from AND date_to"
    )
    return matched.drop("date_from", "date_to")
