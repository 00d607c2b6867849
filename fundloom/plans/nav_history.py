"""Jobs that store NAV history as a partitioned table and query it by fund and date range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.dates import in_date_range
from fundloom.operators.holdings import explode_scheme_members
from fundloom.operators.navs import NAV_COLUMNS
from fundloom.operators.skew import fan_out_join
from fundloom.plans import fund_loads, increments, uploads
from fundloom.sources.warehouse import Warehouse


def nav_history_store(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Partition the NAV table, load the feed and workbooks, and return each scheme's NAV history.

    The first run rewrites the input table partitioned by month and fund; subsequent loads write
    only their own rows. Returns the stored NAVs of every scheme member within the scheme's period,
    with the fund's ``latest_nav_date`` across the whole table.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    if not any(write.is_whole for write in store.writes("fund_navs")):
        store.compact("fund_navs")
    fund_loads.feed_promotion(spark, data_dir, store.root)
    uploads.workbook_nav_import(spark, data_dir, store.root)

    scheme_members = explode_scheme_members(
        store.read("schemes"), "start_date", "end_date"
    )
    start, end = scheme_members.selectExpr(
        "if(count(start_date) = count(*), min(start_date), NULL)",
        "if(count(end_date) = count(*), max(end_date), NULL)",
    ).first()
    navs = store.read_series("fund_navs", scheme_members, start=start, end=end).select(
        *NAV_COLUMNS
    )
    navs_with_latest_date = navs.join(
        latest_nav_dates(spark, data_dir, store.root), "fund_id"
    )
    return (
        fan_out_join(scheme_members, navs_with_latest_date, ["fund_id"], ["scheme_id"])
        .filter(in_date_range("nav_date", F.col("start_date"), F.col("end_date")))
        .select("scheme_id", *NAV_COLUMNS, "latest_nav_date")
    )


def latest_nav_dates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the table of each fund's latest NAV date."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    return increments.update_latest_dates(store, "fund_navs").toDF(
        "fund_id", "latest_nav_date"
    )


def read_nav_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    *,
    fund_ids: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the stored NAVs, optionally filtered by fund and by an inclusive date range.

    Once ``nav_history_store`` has run, partition pruning limits the scan to those funds and months.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    return store.read("fund_navs", codes=fund_ids, start=start, end=end).select(
        *NAV_COLUMNS
    )
