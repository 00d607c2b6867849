"""Steps shared by several jobs. Each derives its work from the tables, so it is safe to rerun."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from fundloom.operators import (
    alignment,
    bootstrap,
    factors,
    market,
    panels,
    performance,
    registry,
    valuation,
)
from fundloom.operators.documents import entities, entity_columns
from fundloom.operators.merge import keep_last_per_key, anti_join
from fundloom.operators.navs import repair_unit_breaks, extract_unit_breaks
from fundloom.plans.increments import get_current_factors
from fundloom.session import materialize, materialize_if_expensive
from fundloom.sources import replies, uploads
from fundloom.sources.replies import day, text
from fundloom.sources.warehouse import Warehouse


def quarantine_unreadable_replies(store: Warehouse, *kinds: str) -> DataFrame:
    """Quarantine unreadable vendor replies of the given kinds, and return all landed files."""
    files = store.read("landed_files")
    store.merge("rejected_files", replies.find_unreadable_replies(files, *kinds))
    return files


def quarantine_invalid_statements(store: Warehouse, files: DataFrame) -> DataFrame:
    """Quarantine invalid statements and lines, and return the valid lines."""
    lines = validate_statement_lines(store, files)
    store.merge("rejected_files", uploads.get_rejected_statements(files, lines))
    return uploads.get_statement_navs(lines)


def validate_statement_lines(store: Warehouse, files: DataFrame) -> DataFrame:
    """Quarantine invalid lines, and return all lines with their validation results."""
    lines = materialize(uploads.parse_statement_lines(files))
    store.merge("rejected_lines", uploads.get_rejected_statement_lines(lines))
    return lines


def quarantine_invalid_workbooks(
    store: Warehouse, files: DataFrame, skip_rows: int = uploads.SHEET_HEADER_ROWS
) -> DataFrame:
    """Quarantine malformed workbooks and invalid sheet rows, and return the valid rows."""
    sheet_funds = (
        store.read("tranches").selectExpr("tranche_id AS sheet", "fund_id").dropna()
    )
    store.merge("rejected_files", uploads.get_malformed_workbooks(files))
    sheet_rows = materialize_if_expensive(
        uploads.parse_sheet_rows(files, sheet_funds, skip_rows)
    )
    invalid_rows = sheet_rows.select(
        "file_id", "sheet", "row_no", "reason", "cells"
    ).dropna(subset="reason")
    store.merge("rejected_sheet_rows", invalid_rows)
    return sheet_rows.filter("reason IS NULL").drop("cells")


def parse_fund_descriptions(files: DataFrame) -> DataFrame:
    """Parse the vendor's fund descriptions into one row per fund and ``file_id``."""
    return replies.snapshot_rows(
        files,
        "fund_info",
        "fund_id",
        fund_name=text("NAME"),
        manager=text("MANAGER"),
        inception_date=day("INCEPTION_DATE"),
        maturity_date=day("MATURITY_DATE"),
    )


def register_funds(store: Warehouse) -> DataFrame:
    """Append the funds in the vendor's descriptions that are missing from the fund master."""
    files = quarantine_unreadable_replies(store, "fund_info", "fund_list")
    descriptions = parse_fund_descriptions(files)
    listings = replies.parse_list_replies(files, "fund_list", fund_id=text("CODE"))
    strategies = keep_last_per_key(listings, ["fund_id"], "file_id").selectExpr(
        "fund_id", "subject AS strategy"
    )
    new_funds = anti_join(
        replies.keep_latest_by_file(descriptions, "fund_id"),
        store.read("funds"),
        ["fund_id"],
    )
    return store.append("funds", new_funds.join(strategies, "fund_id", "left"))


def refresh_managers(store: Warehouse, as_of: date) -> DataFrame:
    """Update the managers table, then link the funds that have no manager ID yet."""
    funds = store.read("funds")
    recent_navs = store.read("fund_navs", start=as_of - timedelta(registry.ACTIVE_DAYS))
    activity = registry.compute_manager_activity(funds, recent_navs, as_of)
    managers = store.merge(
        "managers", registry.sync_managers(store.read("managers"), activity, funds)
    )
    store.patch("funds", registry.get_missing_manager_links(funds, managers))
    return managers


def rebuild_strategy_index(store: Warehouse) -> DataFrame:
    """Recompute the strategy index from the current NAVs and overwrite the stored table."""
    index = performance.strategy_index(store.read("fund_navs"), store.read("funds"))
    return store.replace("strategy_index", index)


def get_current_strategy_index(store: Warehouse) -> DataFrame:
    """Return the stored strategy index, or recompute it if NAVs or funds have changed since."""
    if store.is_newer("strategy_index", "fund_navs", "funds"):
        return store.read("strategy_index")
    return performance.strategy_index(store.read("fund_navs"), store.read("funds"))


def get_current_postings(store: Warehouse) -> DataFrame:
    """Return the stored tranche postings, or compute them if nothing has been posted yet."""
    if store.has_written("tranche_valuations"):
        return store.read("tranche_valuations")
    return valuation.compute_tranche_postings(
        store.read("tranches"), store.read("fund_navs")
    )


def refresh_statistics(store: Warehouse, funds: DataFrame) -> DataFrame:
    """Recompute the stored statistics for ``funds``, skipping any that aren't registered."""
    nav_history = store.read_series("fund_navs", funds)
    refreshed = store.patch("funds", performance.compute_fund_statistics(nav_history))
    return refreshed.select("fund_id", *performance.FUND_STATISTICS)


def repair_navs(store: Warehouse) -> DataFrame:
    """Record the unit breaks, rewrite only the rows before them, and return those rows."""
    rescaled = materialize(
        repair_unit_breaks(store.read("fund_navs")).filter("breaks > 0")
    )
    store.merge("nav_breaks", extract_unit_breaks(rescaled))
    return store.merge("fund_navs", rescaled.drop("unit_break"))


def refresh_stock_master(store: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert the details of every stock that appears in any constituent list."""
    details = replies.snapshot_rows(
        files,
        "stock_info",
        "sec_id",
        sec_name=text("NAME"),
        list_date=day("LIST_DATE"),
        end_date=day("END_DATE"),
    )
    stock_master = market.upsert_stock_master(
        market.filter_by_kind(store.read("securities"), "stock"),
        replies.parse_list_replies(files, "stock_list", sec_id=text("CODE")),
        replies.keep_latest_by_file(details, "sec_id"),
    )
    return store.merge("securities", stock_master.selectExpr("*", "'stock' AS kind"))


def backtest_schemes(store: Warehouse, schemes: DataFrame) -> DataFrame:
    """Upsert ``schemes`` with their backtest statistics, which are null without a backtest."""
    statistics = panels.backtest(schemes, store.read("fund_navs"))
    stat_columns = [column for column in statistics.columns if column != "scheme_id"]
    backtested = schemes.drop(*stat_columns).join(statistics, "scheme_id", "left")
    return store.merge("schemes", backtested).select(*statistics.columns)


def compute_fund_exposures(
    store: Warehouse, funds: DataFrame | None, **options
) -> DataFrame:
    """Compute the factor exposure history for ``funds``, or for all funds if it is ``None``."""
    navs = store.read(
        "fund_navs", matching=None if funds is None else funds.select("fund_id")
    )
    bars = store.read("security_daily")
    index_daily = store.read("index_daily")
    return factors.exposure_history(
        navs, get_current_factors(store), bars, index_daily, **options
    )


def load_copula_returns(
    store: Warehouse, members: DataFrame, key: str, as_of: date
) -> DataFrame:
    """Run ``alignment.prepare_copula_returns`` for the groups, reading only the months needed."""
    start = as_of - timedelta(alignment.COPULA_HISTORY_DAYS)
    navs = store.read("fund_navs", start=start, end=as_of)
    return alignment.prepare_copula_returns(members, navs, key, as_of)


def fit_volatility_and_record_failures(
    store: Warehouse, members: DataFrame, key: str
) -> DataFrame:
    """Fit the volatility of each group's funds, and replace the groups' rows in ``failed_fits``."""
    returns = alignment.prepare_bootstrap_returns(members, store.read("fund_navs"), key)
    fits = materialize(bootstrap.fit_volatility(returns, key))
    failures = fits.filter("NOT fit_ok").selectExpr(
        *entity_columns(key), "fund_id", "size(weeks) AS weeks", "failure AS reason"
    )
    store.replace_groups("failed_fits", failures, entities(members, key))
    return fits
