"""Reports and jobs for portfolio holdings and their strategy allocation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.dates import resolve_report_period
from fundloom.operators import holdings, lookthrough, panels, registry
from fundloom.operators.merge import upsert
from fundloom.operators.series import filter_by_funds
from fundloom.plans import steps
from fundloom.session import materialize
from fundloom.settings import MARKET_INDEX, RUN_DATE
from fundloom.sources.warehouse import Warehouse


def holding_spells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the continuous holding periods for each portfolio and tranche."""
    return holdings.compute_holding_periods(
        Warehouse(spark, data_dir, warehouse_dir).read("holdings")
    )


def holdings_overview(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    user_id: str | None = None,
) -> DataFrame:
    """Return each portfolio's current tranches, with name, start date, amount and latest NAV.

    If ``user_id`` is given, only the portfolios that user has access to are included.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    holdings_df = store.read("holdings")
    if user_id is not None:
        grants = registry.get_grants(store.read("funds"))
        holdings_df = registry.filter_visible_to_user(
            holdings_df, "portfolio_id", grants, user_id
        )
    return holdings.build_holdings_overview(
        holdings_df, store.read("tranches"), steps.get_current_postings(store)
    )


def holdings_timeline(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the amounts each portfolio held on every rebalance date, by tranche and by fund."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    return holdings.build_holdings_timeline(
        store.read("holdings"), store.read("tranches")
    )


def holding_weights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each fund's portfolio weight on every rebalance date."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    return holdings.compute_fund_weights(store.read("holdings"), store.read("tranches"))


def portfolio_panel(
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
    """Align each portfolio's NAV with the benchmark and its tranches over their holding periods."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    period = resolve_report_period(start, end, as_of, years)
    return panels.holdings_panel(*_read_panel_tables(store), *period, index_id)


def portfolio_return_panel(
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
    """Rebase each portfolio, its current tranches and the benchmark on the portfolio's NAV dates."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    period = resolve_report_period(start, end, as_of, years)
    return panels.return_panel(*_read_panel_tables(store), *period, index_id)


def strategy_mix_timeline(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the strategy mix of every fund and tranche, as one list per date."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    return lookthrough.build_mix_timeline(
        store.read("strategy_mix"), store.read("funds"), store.read("tranches")
    )


def strategy_lookthrough(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute and store each portfolio's strategy mix over time from its underlying funds.

    The results are flagged as ``derived`` and overwrite the portfolio's rows in ``strategy_mix``;
    other funds' rows are unchanged. Only reported mixes are used as input, even for nested
    portfolios. Overwritten reported mixes are archived in ``superseded_mixes``, which keeps the job
    idempotent.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    weights = materialize(
        holdings.compute_fund_weights(store.read("holdings"), store.read("tranches"))
    )
    portfolio_ids = weights.selectExpr("portfolio_id AS fund_id").distinct()
    current_reported_mixes = (
        store.read("strategy_mix").filter("derived IS NOT TRUE").drop("derived")
    )
    all_reported_mixes = upsert(
        store.read("superseded_mixes"),
        current_reported_mixes,
        ["fund_id", "mix_date", "strategy"],
    )
    portfolio_mixes = materialize(
        lookthrough.compute_portfolio_mixes(weights, all_reported_mixes)
    )
    store.merge(
        "superseded_mixes", filter_by_funds(current_reported_mixes, portfolio_ids)
    )
    derived_mixes = portfolio_mixes.withColumnRenamed(
        "portfolio_id", "fund_id"
    ).selectExpr("*", "true AS derived")
    store.replace_groups("strategy_mix", derived_mixes, portfolio_ids)
    return portfolio_mixes


def _read_panel_tables(store: Warehouse) -> tuple[DataFrame, ...]:
    return (
        store.read("fund_navs"),
        store.read("holdings"),
        steps.get_current_postings(store),
        store.read("index_daily"),
    )
