"""Schemas and primary keys of all tables. Readers never infer a schema."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's DDL schema, primary key and file format.

    A time series table sets ``date`` to its date column and has the series code as its first key
    column. It is partitioned by month, and each month is split into ``shards`` by code.
    """

    schema: str
    key: tuple[str, ...] = ()
    format: str = "parquet"
    date: str | None = None
    shards: int = 1


def _columns_ddl(data_type: str, column_names: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in column_names.split())


_PERFORMANCE_DDL = "longest_underwater bigint, " + _columns_ddl(
    "double",
    """period_return cagr ann_vol downside_vol final_value min_value max_drawdown sharpe sortino
    calmar profit_loss_ratio win_ratio best_period worst_period best_month worst_month""",
)

_DOCUMENTS_TABLE = TableSpec(
    """entity_type string, entity_id string, analysis string, entries bigint, document string,
    failed_funds bigint""",
    ("entity_type", "entity_id", "analysis"),
    "json",
)

_DATE_RANGES_TABLE = TableSpec(
    "sec_id string, date_from date, date_to date", ("sec_id",)
)

# Source tables read from the data directory. Columns after a blank line are populated by jobs and
# may be missing from the input files.
INPUT_TABLES = {
    "funds": TableSpec(
        """fund_id string, fund_name string, alias_name string, strategy string, manager string,
        manager_id bigint, review_status int, fund_rank int, in_house boolean,
        inception_date date, maturity_date date, viewers array<string>,

        latest_trade_date date, latest_nav_date date, latest_nav_acc double,
        annual_return double, max_drawdown double, sharpe double""",
        ("fund_id",),
    ),
    "fund_navs": TableSpec(
        """fund_id string, nav_date date, nav double, nav_acc double, source_mark int,

        feed_trade_date date, feed_received_at timestamp""",
        ("fund_id", "nav_date"),
        date="nav_date",
        shards=4,
    ),
    "nav_feed": TableSpec(
        """fund_id string, trade_date date, nav_date date, nav double, nav_acc double,
        received_at timestamp"""
    ),
    "tranches": TableSpec(
        """tranche_id string, fund_id string, tranche_name string, start_date date, end_date date,
        day_count int, invest_amount double, shares_confirmed double,
        manage_fee_rate double, manage_fee_mode int,
        custodian_fee_rate double, custodian_fee_mode int,
        admin_fee_rate double, admin_fee_mode int,
        storage_fee_rate double, storage_fee_mode int,
        adjustments array<struct<entry_date date, shares double, cash double, other_fee double>>,
        terms string""",
        ("tranche_id",),
    ),
    "holdings": TableSpec(
        """holding_id bigint, portfolio_id string, rebalance_date date, tranche_id string,
        amount double""",
        ("holding_id",),
    ),
    "strategy_mix": TableSpec(
        """fund_id string, mix_date date, strategy string, pct double,

        derived boolean""",
        ("fund_id", "mix_date", "strategy"),
    ),
    "schemes": TableSpec(
        f"""scheme_id bigint, scheme_name string, created_at timestamp, portfolio_id string,
        start_date date, end_date date, members array<struct<fund_id string, amount double>>,
        fund_request string, strategy_request string,

        weeks bigint, {_PERFORMANCE_DDL}""",
        ("scheme_id",),
    ),
    "positions": TableSpec(
        """position_id bigint, fund_id string, nav_date date, sec_id string, sec_type int,
        cost_value double, market_value double, weight double""",
        ("position_id",),
    ),
    "securities": TableSpec(
        """sec_id string, kind string, sec_name string, list_date date, end_date date,

        product_root string, tick_size double, index_id string""",
        ("sec_id", "kind"),
    ),
    "security_daily": TableSpec(
        """sec_id string, trade_date date, kind string, close_price double, volume double,
        turnover double, pe_ttm double, float_cap double, ev_to_ebitda double, industry string,
        scores struct<momentum double, reversal double, size double>,
        settle_price double, open_interest double, next_conversion_date date""",
        ("sec_id", "trade_date"),
        date="trade_date",
    ),
    "index_daily": TableSpec(
        """index_id string, trade_date date, close_price double, day_return double,
        turnover double, industry_weights array<struct<industry string, weight double>>""",
        ("index_id", "trade_date"),
    ),
    "landed_files": TableSpec(
        """file_id bigint, kind string, subject string, write_mode string, business_date date,
        landed_at timestamp, body string""",
        ("file_id",),
    ),
    "valuation_requests": TableSpec(
        """request_id bigint, requested_at timestamp, portfolio_id string, nav_date date,
        shares double, cash double, other_fee double""",
        ("request_id",),
    ),
}

# Tables that exist only once a job has written them.
OUTPUT_TABLES = {
    # Rejected or skipped records, and the reasons.
    "rejected_files": TableSpec(
        "file_id bigint, kind string, subject string, reason string", ("file_id",)
    ),
    "landed_paths": TableSpec("path string", ("path",)),
    "retired_files": TableSpec(
        "file_id bigint, kind string, subject string", ("file_id",)
    ),
    "rejected_lines": TableSpec(
        "file_id bigint, line_no int, reason string, line string",
        ("file_id", "line_no"),
    ),
    "rejected_sheet_rows": TableSpec(
        "file_id bigint, sheet string, row_no int, reason string, cells array<string>",
        ("file_id", "sheet", "row_no"),
    ),
    "rejected_requests": TableSpec(
        "scheme_id bigint, request_type string, verdict string",
        ("scheme_id", "request_type"),
    ),
    "failed_fits": TableSpec(
        "entity_type string, entity_id string, fund_id string, weeks int, reason string",
        ("entity_type", "entity_id", "fund_id"),
    ),
    "rejected_scenarios": TableSpec(
        "portfolio_id string, reason string", ("portfolio_id",)
    ),
    "untested_schemes": TableSpec(
        "scheme_id bigint, analysis string, reason string", ("scheme_id", "analysis")
    ),
    # Funds and their NAVs.
    "managers": TableSpec(
        """manager string, manager_id bigint, review_status int,
        funds_total bigint, funds_live bigint, funds_active bigint""",
        ("manager",),
    ),
    "staged_navs": TableSpec(
        "fund_id string, nav_date date, nav double, nav_acc double",
        ("fund_id", "nav_date"),
    ),
    "withdrawn_navs": TableSpec(
        "fund_id string, nav_date date, nav_acc double", ("fund_id", "nav_date")
    ),
    "latest_nav_dates": TableSpec("fund_id string, last_date date", ("fund_id",)),
    "statistics_state": TableSpec(
        """fund_id string, last_date date, latest_nav_acc double,
        first_point struct<day date, value double>, last_point struct<day date, value double>,
        peak double, drawdown double, gains bigint, mean_gain double, squared_gaps double""",
        ("fund_id",),
    ),
    "nav_notices": TableSpec(
        """fund_id string, nav_date date, arrived_at timestamp, file_id bigint, display_name string,
        nav_acc double"""
    ),
    "superseded_mixes": TableSpec(
        "fund_id string, mix_date date, strategy string, pct double",
        ("fund_id", "mix_date", "strategy"),
    ),
    "nav_breaks": TableSpec(
        """fund_id string, break_date date, nav_acc_before double,
        next_date date, nav_acc_after double""",
        ("fund_id", "break_date"),
    ),
    "drawdown_state": TableSpec(
        "fund_id string, last_date date, peak double, max_drawdown double", ("fund_id",)
    ),
    "strategy_index": TableSpec(
        """strategy string, week_date date, fund_count bigint, mean_return double,
        index_value double""",
        ("strategy", "week_date"),
    ),
    "strategy_courses": TableSpec(
        "strategy string, week_date date, index_value double, rebased_value double",
        ("strategy", "week_date"),
    ),
    "fund_performance": TableSpec(
        f"""fund_id string, navs_added bigint, breaks bigint, weeks bigint,
        start_date date, end_date date, {_PERFORMANCE_DDL}""",
        ("fund_id",),
    ),
    # Market data.
    "trading_calendar": TableSpec("trade_date date", ("trade_date",)),
    "latest_bar_dates": TableSpec("sec_id string, last_date date", ("sec_id",)),
    "history_gaps": _DATE_RANGES_TABLE,
    "ratio_gaps": _DATE_RANGES_TABLE,
    "dividends": TableSpec(
        """sec_id string, cash_before_tax double, cash_after_tax double, stock_ratio double,
        disclosure_date date, proposal_date date, meeting_date date, implementation_date date,
        record_date date, ex_date date, pay_date date, listing_date date"""
    ),
    "sector_members": TableSpec(
        "sector string, trade_date date, sec_id string",
        ("sector", "trade_date", "sec_id"),
    ),
    "conversion_countdown": TableSpec(
        """sec_id string, trade_date date, next_conversion_date date, close_price double,
        days_to_conversion bigint""",
        ("sec_id", "trade_date"),
    ),
    "stock_factors": TableSpec(
        """sec_id string, trade_date date,
        momentum double, size double, pe double, turnover double, volatility double""",
        ("sec_id", "trade_date"),
        date="trade_date",
    ),
    "factor_marks": TableSpec(
        """sec_id string, last_date date, bars array<struct<trade_date date, close_price double,
        turnover double, pe_ttm double, float_cap double>>""",
        ("sec_id",),
    ),
    # Valuation.
    "tranche_valuations": TableSpec(
        """tranche_id string, nav_date date, tranche_nav double, shares double, unit_nav double,
        market_value double""",
        ("tranche_id", "nav_date"),
        date="nav_date",
    ),
    "portfolio_valuations": TableSpec(
        """portfolio_id string, nav_date date, shares double, market_value double, cash double,
        manage_fee double, custodian_fee double, admin_fee double, storage_fee double,
        other_fee double, gross_assets double, net_assets double, nav double""",
        ("portfolio_id", "nav_date"),
        date="nav_date",
    ),
    "opening_navs": TableSpec(
        "fund_id string, nav_date date, nav_acc double", ("fund_id", "nav_date")
    ),
    "carried_postings": TableSpec(
        "tranche_id string, nav_date date, market_value double", ("tranche_id",)
    ),
    "posting_clauses": TableSpec(
        "tranche_id string, clause string, since date, value string",
        ("tranche_id", "clause", "since"),
    ),
    "valuation_clauses": TableSpec(
        "portfolio_id string, clause string, since date, value string",
        ("portfolio_id", "clause", "since"),
    ),
    # Attribution.
    "daily_exposure": TableSpec(
        """fund_id string, nav_date date, long_value double, short_value double,
        long_weight double, short_weight double, net_weight double,
        momentum double, reversal double, size double""",
        ("fund_id", "nav_date"),
    ),
    "industry_exposure": TableSpec(
        "fund_id string, nav_date date, industry string, long_weight double, net_exposure double",
        ("fund_id", "nav_date", "industry"),
    ),
    "industry_contribution": TableSpec(
        "fund_id string, nav_date date, top_industries array<string>, contribution double",
        ("fund_id", "nav_date"),
    ),
    "style_regression": TableSpec(
        """fund_id string, term string, coefficient double, std_error double, t_value double,
        p_value double, days bigint, sigma double, r_squared double, adj_r_squared double,
        f_statistic double""",
        ("fund_id", "term"),
    ),
    "style_residuals": TableSpec(
        "fund_id string, nav_date date, fitted double, residual double",
        ("fund_id", "nav_date"),
    ),
    # Scenarios.
    "scenario_paths": TableSpec(
        "portfolio_id string, fund_id string, path_no int, step int, value double",
        ("portfolio_id", "fund_id", "path_no", "step"),
    ),
    "scenario_fund_bands": TableSpec(
        "portfolio_id string, fund_id string, step int, "
        + _columns_ddl("double", "q05 q15 q25 q50 q75 q85 q95"),
        ("portfolio_id", "fund_id", "step"),
    ),
    # Allocation.
    "request_lines": TableSpec(
        """scheme_id bigint, request_type string, line_type string, position int, fund_id string,
        strategy string, percent double, operator string"""
    ),
    "fund_weights": TableSpec(
        """scheme_id bigint, variant string, fund_id string, weight double, solved boolean,
        objective double, failure string""",
        ("scheme_id", "variant", "fund_id"),
    ),
    "strategy_weights": TableSpec(
        """scheme_id bigint, strategy string, chosen boolean, weight double, solved boolean,
        objective double, failure string""",
        ("scheme_id", "strategy"),
    ),
    "scheme_decisions": TableSpec(
        """scheme_id bigint, outcome string, variant string, fund_count bigint, objective double,
        weeks bigint, cagr double, ann_vol double, max_drawdown double, sharpe double,
        median_drawdown double, tail_drawdown double,
        final_q05 double, final_q50 double, final_q95 double""",
        ("scheme_id",),
    ),
    # Published results, one JSON line per document.
    "bootstrap_documents": _DOCUMENTS_TABLE,
    "copula_documents": _DOCUMENTS_TABLE,
    "exposure_documents": _DOCUMENTS_TABLE,
    "scenario_documents": _DOCUMENTS_TABLE,
    "scheme_bootstrap_documents": _DOCUMENTS_TABLE,
    "scheme_copula_documents": _DOCUMENTS_TABLE,
}

TABLES = INPUT_TABLES | OUTPUT_TABLES
