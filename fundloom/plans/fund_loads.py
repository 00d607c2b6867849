"""Jobs that update the fund master, the NAV table and their derived tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.operators import performance, registry
from fundloom.operators.merge import upsert
from fundloom.operators.navs import (
    NAV_COLUMNS,
    NAV_KEY,
    filter_dated_feed,
    get_new_navs,
)
from fundloom.operators.series import WEEKLY_NAV_SERIES, resample_navs_weekly
from fundloom.plans import increments, steps
from fundloom.session import materialize_if_expensive
from fundloom.settings import RUN_DATE
from fundloom.sources.warehouse import Warehouse


def nightly_fund_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Register new funds, load the vendor's NAVs, refresh managers and rebuild the strategy index.

    Only feed records for registered funds with a trade date before ``as_of`` are loaded. Returns
    one row per fund with its new-fund flag, added and total NAV counts, latest NAV date and latest
    vendor trade date.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    new_funds = steps.register_funds(store)
    feed = filter_dated_feed(store.read("nav_feed")).filter(F.col("trade_date") < as_of)
    new_navs = get_new_navs(feed, store.read_around("fund_navs", feed))
    added_navs = store.append(
        "fund_navs", new_navs.join(store.read("funds"), "fund_id", "left_semi")
    )
    store.patch(
        "funds",
        feed.groupBy("fund_id").agg(
            *alias_columns(latest_trade_date="max(trade_date)")
        ),
    )
    steps.refresh_managers(store, as_of)
    steps.rebuild_strategy_index(store)

    added_counts = added_navs.groupBy("fund_id").agg(
        *alias_columns(navs_added="count(*)")
    )
    totals = (
        store.read("fund_navs")
        .groupBy("fund_id")
        .agg(*alias_columns(navs_total="count(*)", latest_nav_date="max(nav_date)"))
    )
    return (
        store.read("funds")
        .select("fund_id", "latest_trade_date")
        .join(new_funds.selectExpr("fund_id", "true AS is_new"), "fund_id", "left")
        .join(added_counts, "fund_id", "left")
        .join(totals, "fund_id", "left")
        .fillna({"is_new": False, "navs_added": 0, "navs_total": 0})
        .select(
            "fund_id",
            "is_new",
            "navs_added",
            "navs_total",
            "latest_nav_date",
            "latest_trade_date",
        )
    )


def fund_registration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add the vendor's new funds to the fund master and return them.

    Each fund's strategy comes from the latest strategy list that includes it.
    """
    new_funds = steps.register_funds(Warehouse(spark, data_dir, warehouse_dir))
    return new_funds.select(
        "fund_id", "fund_name", "strategy", "manager", "inception_date", "maturity_date"
    )


def feed_promotion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append and return the earliest feed record for each NAV missing from the NAV table."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    feed = filter_dated_feed(store.read("nav_feed"))
    new_navs = get_new_navs(feed, store.read_around("fund_navs", feed))
    return store.append("fund_navs", new_navs).select(*NAV_COLUMNS)


def manager_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Count each firm's total, live and active funds, register new firms and link their funds."""
    firms = steps.refresh_managers(Warehouse(spark, data_dir, warehouse_dir), as_of)
    return firms.select(
        "manager",
        "manager_id",
        "is_new",
        "review_status",
        "funds_total",
        "funds_live",
        "funds_active",
    )


def fund_stats_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    force: bool = False,
) -> DataFrame:
    """Refresh and return fund master statistics for funds with a newer NAV, or all if ``force``."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    funds = store.read("funds")
    funds_to_refresh = (
        funds if force else performance.find_stale_funds(funds, store.read("fund_navs"))
    )
    return steps.refresh_statistics(
        store, materialize_if_expensive(funds_to_refresh.select("fund_id"))
    )


def drawdown_update(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_cut: date = date(2024, 6, 30),
) -> DataFrame:
    """Incrementally update each fund's stored peak and maximum drawdown from its new NAVs.

    The first run initializes the state as of ``first_cut``. A fund is recomputed if its historical
    NAVs have changed. Returns the drawdown before and after the update.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    if not store.has_written("drawdown_state"):
        increments.update_drawdowns(store, first_cut)
    previous_drawdowns = store.read("drawdown_state").selectExpr(
        "fund_id", "max_drawdown AS stored_drawdown"
    )
    updated_funds = increments.update_drawdowns(store).select("fund_id", "new_points")
    rounded_cols = {
        name: F.round(name, performance.STORED_DECIMALS)
        for name in ("stored_drawdown", "max_drawdown")
    }
    return (
        store.read("drawdown_state")
        .join(previous_drawdowns, "fund_id", "left")
        .join(updated_funds, "fund_id", "left")
        .withColumns(rounded_cols | {"new_points": F.zeroifnull("new_points")})
        .select("fund_id", "stored_drawdown", "new_points", "peak", "max_drawdown")
    )


def nav_unit_break_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect NAV unit changes by a factor of 100 and rescale each fund's preceding history.

    Returns the full NAV table, with the number of unit ``breaks`` each row was rescaled for.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    stored_navs = store.read("fund_navs").selectExpr(*NAV_COLUMNS, "0 AS breaks")
    return upsert(
        stored_navs, steps.repair_navs(store).select(*stored_navs.columns), NAV_KEY
    )


def repaired_performance_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new NAVs from the raw feed, repair unit breaks and compute every fund's performance."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    added_navs = store.append(
        "fund_navs", get_new_navs(store.read("nav_feed"), store.read("fund_navs"))
    )
    rescaled_navs = steps.repair_navs(store)
    report = (
        performance.compute_performance_statistics(
            resample_navs_weekly(store.read("fund_navs")), WEEKLY_NAV_SERIES
        )
        .withColumnRenamed("periods", "weeks")
        .join(
            added_navs.groupBy("fund_id").agg(*alias_columns(navs_added="count(*)")),
            "fund_id",
            "left",
        )
        .join(
            rescaled_navs.groupBy("fund_id").agg(*alias_columns(breaks="max(breaks)")),
            "fund_id",
            "left",
        )
        .fillna({"navs_added": 0, "breaks": 0})
    )
    metric_cols = ("period_return", "cagr", "ann_vol", "max_drawdown", "sharpe")
    return store.replace("fund_performance", report).select(
        "fund_id", "navs_added", "breaks", "weeks", "end_date", *metric_cols
    )


def strategy_index_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the weekly index of every strategy from the equally weighted returns of its funds."""
    return steps.rebuild_strategy_index(Warehouse(spark, data_dir, warehouse_dir))


def strategy_mix_seeding(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    rank: int = registry.SEEDED_RANK,
) -> DataFrame:
    """Seed a rank and a 100% allocation at inception for classified funds with no strategy mix."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    seed_rows = registry.seed_mixes(
        store.read("funds"), store.read("strategy_mix"), rank
    )
    # Write ranks first: a rerun after a failure skips funds that already have a strategy mix row.
    store.patch("funds", seed_rows.select("fund_id", "fund_rank"))
    return store.append("strategy_mix", seed_rows).drop("derived")
