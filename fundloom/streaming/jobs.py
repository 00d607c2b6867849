"""Entry points for streaming jobs that watch a directory for new Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators.navs import NAV_COLUMNS
from fundloom.operators.performance import FUND_STATISTICS
from fundloom.sources.tables import stream_table
from fundloom.sources.warehouse import Warehouse
from fundloom.streaming import intake, navs


def watch_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    inbox: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load the vendor feed files in ``inbox`` into the NAV table as they arrive."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    stream_df = stream_table(spark, inbox, "nav_feed", files_per_batch)
    navs.ingest_feed(stream_df, store, interval).awaitTermination()
    return store.read("fund_navs").select(*NAV_COLUMNS)


def watch_notices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    inbox: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write a notification for every NAV row that arrives in ``inbox``."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    stream_df = stream_table(spark, inbox, "fund_navs", files_per_batch)
    navs.publish_nav_notices(stream_df, store, interval).awaitTermination()
    return navs.read_notices(store)


def watch_statistics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    inbox: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the NAV rows that arrive in ``inbox`` and update the affected funds' statistics."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    stream_df = stream_table(spark, inbox, "fund_navs", files_per_batch)
    navs.maintain_statistics(stream_df, store, interval).awaitTermination()
    return store.read("funds").select("fund_id", *FUND_STATISTICS)


def watch_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_inbox: str,
    feed_inbox: str,
    interval: str | None = None,
) -> DataFrame:
    """Ingest fund registrations, uploads and the feed, writing a notification for each NAV.

    ``files_inbox`` receives ``landed_files`` rows, and ``feed_inbox`` receives ``nav_feed`` rows.
    Each micro-batch processes all new data from both in time order. Returns all notifications.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    files_df = stream_table(spark, files_inbox, "landed_files")
    feed_df = stream_table(spark, feed_inbox, "nav_feed")
    intake.run_intake(files_df, feed_df, store, interval).awaitTermination()
    return store.read("nav_notices")
