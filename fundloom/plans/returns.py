"""Reports on the return and risk of funds, strategies and proposed schemes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.dates import (
    resolve_report_period,
    week_end,
    week_start,
    in_date_range,
)
from fundloom.operators import panels, performance, series
from fundloom.operators.calendar import TradingCalendar
from fundloom.operators.series import (
    NAV_SERIES,
    WEEKLY_NAV_SERIES,
    points,
    resample_navs_weekly,
)
from fundloom.plans import fund_loads, steps
from fundloom.session import materialize
from fundloom.settings import MARKET_INDEX, RUN_DATE, STRATEGY_LABELS
from fundloom.sources.warehouse import Warehouse


def performance_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
    weeks_per_year: int = performance.WEEKS_PER_YEAR,
    risk_free_rate: float = performance.REPORT_RISK_FREE_RATE,
) -> DataFrame:
    """Compute eighteen return and risk statistics per fund from its weekly NAVs in a period."""
    full_week_range = {
        "start": start and week_start(start),
        "end": end and week_end(end),
    }
    navs = Warehouse(spark, data_dir, warehouse_dir).read(
        "fund_navs", **full_week_range
    )
    weekly_df = resample_navs_weekly(navs).filter(
        in_date_range("week_date", start, end)
    )
    report = performance.compute_performance_statistics(
        weekly_df, WEEKLY_NAV_SERIES, weeks_per_year, risk_free_rate
    )
    return report.drop("periods", "end_date")


def weekly_navs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each fund's last row per week, labelled by its Friday, with the week's highest NAV."""
    navs = Warehouse(spark, data_dir, warehouse_dir).read("fund_navs")
    return series.summarize_by_week(navs, NAV_SERIES, ["nav", "nav_acc", "source_mark"])


def nav_extents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the dates and values of each fund's first and last positive cumulative NAV."""
    navs = Warehouse(spark, data_dir, warehouse_dir).read("fund_navs")
    return series.get_series_endpoints(points(navs), NAV_SERIES)


def nav_returns(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    lag: int = 1,
) -> DataFrame:
    """Compute each fund's trailing and forward returns over ``lag`` NAVs, and its NAV rebased to 1."""
    navs = Warehouse(spark, data_dir, warehouse_dir).read("fund_navs")
    return series.with_returns(points(navs), NAV_SERIES, lag).select(
        "fund_id",
        "nav_date",
        "past_return",
        "next_return",
        NAV_SERIES.rebased().alias("rebased_value"),
    )


def drawdown_curve(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each fund's running peak, drawdown and maximum drawdown to date on every NAV date."""
    navs = Warehouse(spark, data_dir, warehouse_dir).read("fund_navs")
    return series.with_drawdowns(points(navs), NAV_SERIES).select(
        "fund_id", "nav_date", "peak", "drawdown", "max_drawdown"
    )


def monthly_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each fund's return for every calendar month in which it has a NAV."""
    navs = Warehouse(spark, data_dir, warehouse_dir).read("fund_navs")
    return series.compute_monthly_returns(points(navs), NAV_SERIES)


def stale_nav_removal(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the weekly NAVs, dropping stale values that are unchanged from the previous week."""
    navs = Warehouse(spark, data_dir, warehouse_dir).read("fund_navs")
    return series.drop_consecutive_duplicates(
        resample_navs_weekly(navs), WEEKLY_NAV_SERIES
    )


def recent_navs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 5,
) -> DataFrame:
    """Return each fund's latest ``count`` NAVs with their returns, or all NAVs if ``count`` is 0."""
    navs = Warehouse(spark, data_dir, warehouse_dir).read("fund_navs")
    # Keep one extra row to compute the oldest NAV's return; the rest are dropped before the shuffle.
    latest_navs = series.with_returns(
        series.get_latest_rows(points(navs), NAV_SERIES, count and count + 1),
        NAV_SERIES,
    )
    limited_navs = latest_navs.filter(f"recency <= {count}") if count else latest_navs
    return limited_navs.select(
        "fund_id", "nav_date", "recency", "nav", "nav_acc", "past_return"
    )


def nav_gap_filling(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Align each NAV series to the trading calendar, with forward-filled and interpolated values."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    return panels.on_trading_days(
        store.read("fund_navs"), TradingCalendar.of(store.read("index_daily"))
    )


def fund_vs_benchmark(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
    as_of: date = RUN_DATE,
    years: int = 2,
    index_id: str = MARKET_INDEX,
) -> DataFrame:
    """Compare each fund's NAV with a benchmark rebased to 1, by default over the last ``years``."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    start, end = resolve_report_period(start, end, as_of, years)
    navs = store.read("fund_navs", start=start, end=end)
    return panels.beside_benchmark(
        navs, store.read("index_daily"), start, end, index_id
    )


def strategy_vs_benchmark(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compare the alpha and fixed income strategy indices with their benchmarks over a period."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    strategy_index = steps.get_current_strategy_index(store).filter(
        in_date_range("week_date", start, end)
    )
    return panels.strategies_beside_benchmarks(
        strategy_index, store.read("index_daily")
    )


def market_review(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = date(2024, 3, 13),
    end: date | None = date(2024, 12, 31),
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Compare the return and risk of all strategies between two dates, using the stored index.

    The nightly fund load runs first only if no index is stored. Each strategy is forward-filled
    over weeks where only other strategies have data. Its series, rebased to 1, is written to
    ``strategy_courses``.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    index_series = performance.STRATEGY_INDEX_SERIES
    if not store.has_written("strategy_index"):
        fund_loads.nightly_fund_load(spark, data_dir, store.root, as_of=as_of)
    aligned_index = panels.on_shared_dates(store.read("strategy_index"), index_series)
    period_index = aligned_index.filter(in_date_range("week_date", start, end))
    rebased_index = period_index.withColumn("rebased_value", index_series.rebased())
    report = performance.compute_performance_statistics(
        store.replace("strategy_courses", rebased_index), index_series
    )
    metric_cols = ("period_return", "cagr", "ann_vol", "max_drawdown", "sharpe")
    return report.selectExpr(
        "strategy", "periods AS weeks", "start_date", "end_date", *metric_cols
    )


def strategy_index_panel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Pivot the ten main strategy indices into a wide weekly table, forward-filling gaps."""
    strategy_index = materialize(
        steps.get_current_strategy_index(Warehouse(spark, data_dir, warehouse_dir))
    )
    return panels.wide_panel(
        strategy_index, performance.STRATEGY_INDEX_SERIES, list(STRATEGY_LABELS)
    )


def scheme_rebased_panel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Align each scheme's funds on common weeks, rebased to 1 at the start of the scheme's period."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    return panels.rebased_members(store.read("schemes"), store.read("fund_navs"))


def scheme_backtest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backtest every scheme as a buy-and-hold portfolio, and save the statistics on the scheme."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    return (
        steps.backtest_schemes(store, store.read("schemes"))
        .filter("weeks IS NOT NULL")
        .drop("sharpe")
    )
