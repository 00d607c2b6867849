"""Reports that look up funds, firms, names, quotes and entitlements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators import market, registry
from fundloom.operators.attribution import LONG
from fundloom.sources import replies
from fundloom.sources.warehouse import Warehouse

SEARCHED_COLUMNS = ("fund_id", "fund_name", "alias_name", "manager")
QUOTE_FIELDS = ("pre_close", "price", "volume", "amount")


def fund_search_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    term: str = "growth",
    page_size: int = 10,
    page_no: int | None = None,
) -> DataFrame:
    """Paginate the funds matching ``term``, newest first; return only page ``page_no`` if given."""
    funds = Warehouse(spark, data_dir, warehouse_dir).read("funds")
    matches = registry.search(funds, SEARCHED_COLUMNS, term).select(
        "fund_id", "fund_name", "inception_date"
    )
    sort_order = [F.desc_nulls_last("inception_date"), F.asc("fund_id")]
    if page_no is None:
        return registry.paginate(funds, matches, sort_order, page_size)
    return registry.get_page(funds, matches, sort_order, page_no, page_size)


def display_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the staff and guest display names for every fund, tranche and held code."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    held_codes = store.read("holdings").selectExpr("tranche_id AS code")
    return registry.build_name_directory(
        held_codes, store.read("funds"), store.read("tranches")
    )


def user_entitlements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the fund and tranche codes that each user is authorized to view."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    return registry.resolve_entitlements(
        store.read("funds"), store.read("holdings"), store.read("tranches")
    )


def manager_strategy_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each firm's funds by strategy, including the strategy's display label."""
    return registry.count_funds_by_strategy(
        Warehouse(spark, data_dir, warehouse_dir).read("funds")
    )


def manager_pools(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    review_status: int | None = None,
) -> DataFrame:
    """Return the registered firms in each review pool, with the pool size and in-house funds."""
    return registry.get_review_pools(
        Warehouse(spark, data_dir, warehouse_dir).read("funds"), review_status
    )


def quotes_with_fallback(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a quote for every held stock, preferring the primary source over the fallback."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    files = store.read("landed_files")
    fields = {name: replies.number(name) for name in QUOTE_FIELDS}
    return market.select_quotes_by_priority(
        store.read("positions").filter(F.col("sec_type") == LONG),
        primary=replies.snapshot_rows(files, "quotes", "sec_id", **fields),
        fallback=replies.snapshot_rows(files, "fallback_quotes", "sec_id", **fields),
    )
