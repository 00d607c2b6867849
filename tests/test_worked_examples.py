"""Test report jobs on small inputs against hand-calculated results."""

import json

import pytest

from fundloom.plans import (
    attribution,
    directory,
    market_loads,
    portfolios,
    returns,
    trading_days,
    valuation,
)
from fundloom.sources.warehouse import Warehouse
from tests.support import (
    day,
    fridays,
    make_landed_file,
    collect_sorted_rows,
    write_tables,
)

W0, W1, W2, W3 = map(str, fridays(4))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects sorted, rounded rows."""

    def run_job(job, options=None, **tables):
        data_dir = write_tables(tmp_path / "data", **tables)
        return collect_rounded_rows(
            job(spark, data_dir, str(tmp_path / "written"), **(options or {}))
        )

    return run_job


def collect_rounded_rows(rows) -> list[tuple]:
    return [
        tuple(round(x, 9) if isinstance(x, float) else x for x in row)
        for row in collect_sorted_rows(rows)
    ]


def make_nav_rows(fund_id: str, navs_by_date: dict[str, float]) -> list[tuple]:
    return [(fund_id, nav_date, nav, nav) for nav_date, nav in navs_by_date.items()]


def reply(file_id: int, kind: str, rows: dict) -> dict:
    return make_landed_file(file_id, kind, json.dumps(rows))


POSITION_TABLES = {
    "positions": [
        (row_id, "f", *position)
        for row_id, position in enumerate(
            [
                (W0, "s", 0, 0, 20, 0.2),
                (W0, "s", 0, 0, 20, 0.2),
                (W0, "unlisted", 0, 0, 10, 0.1),
                (W0, "IF2401", 1, 0, 30, -0.3),
                (W0, "bond", 2, 0, 99, 0.9),
                (W1, "s", 0, 0, None, 0.4),
                (W2, "bond", 2, 0, 99, 0.9),
                (W3, "s", 0, 0, 50, 0.5),
            ]
        )
    ],
    "fund_navs": make_nav_rows("f", {W0: 1, W1: 1.1, W2: 0.99, W3: 0}),
    "security_daily": [
        {
            "sec_id": "s",
            "trade_date": W0,
            "industry": "IND01",
            "scores": {"momentum": 75, "size": 50},
        }
    ],
    "index_daily": [
        ("LARGE", W0, 1, 0.01, 0, [("IND01", 0.25), ("IND02", 0.5)]),
        ("LARGE", W1, 1, -0.01),
        ("LARGE", W2, 1, None),
        ("LARGE", W3, 1, 0.5),
        ("IND01", W0, 1, 0.02),
        ("IND02", W0, 1, 0.01),
    ],
}


def test_capital_exposure_requires_positive_nav_but_not_stock_positions(run):
    assert run(attribution.capital_exposure, **POSITION_TABLES) == [
        ("f", W0, 50, 30, 0.5, -0.3, 0.2),
        ("f", W1, 0, 0, 0.4, 0, 0.4),
        ("f", W2, 0, 0, 0, 0, 0),
    ]


def test_attribution_report_returns_summary_and_writes_detail_tables(
    run, spark, tmp_path
):
    # Net exposures of 0.2, 0.4 and 0 are paired with returns of 0, 10% and -10%.
    assert run(attribution.position_attribution_report, **POSITION_TABLES) == [
        ("f", 3, W0, W2, 1, -1)
    ]
    read_table = Warehouse(
        spark, str(tmp_path / "data"), str(tmp_path / "written")
    ).read
    assert collect_rounded_rows(
        read_table("daily_exposure").select("nav_date", "momentum", "reversal", "size")
    ) == [
        (W0, 0.4 * 75 / 0.5 - 50, -50, -10),
        (W1, -50, -50, -50),
        (W2, None, None, None),
    ]
    assert collect_rounded_rows(read_table("industry_exposure"))[:3] == [
        ("f", W0, "IND01", 0.4, 0.325),
        ("f", W0, "IND02", 0, -0.15),
        ("f", W1, "IND01", 0, 0),
    ]
    assert collect_rounded_rows(read_table("industry_contribution"))[0] == (
        "f",
        W0,
        ["IND01", "IND02"],
        0.005,
    )


HOLDING_TABLES = {
    "holdings": [
        (row_id, "p", *holding)
        for row_id, holding in enumerate(
            [
                (W0, "a1", 10),
                (W0, "a1", 10),
                (W0, "a2", 10),
                (W0, "b1", 10),
                (W0, "CASH", 5),
                (W0, "lost", 2),
                (W0, None, 1),
                (W1, "b1", None),
                (None, "b1", 99),
            ]
        )
    ],
    "tranches": [("a1", "a"), ("a2", "a"), ("b1", "b")],
}


def test_holding_weights_exclude_cash_and_unknown_tranches(run):
    assert run(portfolios.holding_weights, **HOLDING_TABLES) == [
        ("p", W0, "a", 30, 0.75),
        ("p", W0, "b", 10, 0.25),
        ("p", W1, "b", 0, None),
    ]


def test_holdings_timeline_aggregates_all_amounts_at_fund_and_tranche_level(run):
    first_day_rows = [
        row[2:]
        for row in run(portfolios.holdings_timeline, **HOLDING_TABLES)
        if row[1] == W0
    ]
    amounts_by_fund = {"CASH": 5, "a": 30, "b": 10, "p": 3}
    amounts_by_tranche = {"CASH": 5, "a1": 20, "a2": 10, "b1": 10, "lost": 2, "p": 1}
    assert first_day_rows[:4] == [("fund", *item) for item in amounts_by_fund.items()]
    assert first_day_rows[4:] == [
        ("tranche", *item) for item in amounts_by_tranche.items()
    ]


def test_return_panel_fills_only_interior_gaps(run):
    panel = run(
        portfolios.portfolio_return_panel,
        holdings=[(1, "p", W0, "t")],
        tranches=[("t", "a", "T", W1)],
        fund_navs=make_nav_rows("p", {W0: 2, W1: 2, W2: 2, W3: 3})
        + make_nav_rows("a", {W1: 4, "2024-01-24": 8}),
        index_daily=[("LARGE", W1, 50), ("LARGE", "2024-01-18", 70)],
    )
    assert [row[1] for row in panel[::4]] == ["benchmark", "portfolio", "tranche"]
    assert [row[4] for row in panel] == [
        None,
        1,
        None,
        None,
        2,
        2,
        2,
        3,
        None,
        1,
        1.5,
        2,
    ]
    assert [row[5] for row in panel[::4]] == [0, 0.5, round(1 / 3, 9)]


def test_scheme_panel_uses_navs_from_before_and_after_its_period(run):
    members = [{"fund_id": fund_id} for fund_id in ("a", "b", "without_navs")]
    panel = run(
        returns.scheme_rebased_panel,
        schemes=[{"scheme_id": 1, "start_date": W1, "members": members}],
        fund_navs=make_nav_rows("a", {W0: 2, W3: 3})
        + make_nav_rows("b", {W2: 4, "2024-01-28": 5}),
    )
    assert panel == [
        (1, "a", W2, 1),
        (1, "a", W3, 1.5),
        (1, "b", W2, 1),
        (1, "b", W3, 1.25),
    ]


COMPARISON_TABLES = {
    "funds": [{"fund_id": "a", "strategy": "alpha"}],
    "fund_navs": make_nav_rows(
        "a", {"2023-12-22": 1, "2023-12-29": 1, W0: 2, W1: 2, W2: 3}
    ),
    "index_daily": [("LARGE", W0, 50), ("LARGE", "2024-01-11", 99), ("LARGE", W2, 60)],
}


def test_benchmark_is_forward_filled_on_holiday_friday(run):
    assert run(returns.strategy_vs_benchmark, **COMPARISON_TABLES) == [
        ("alpha", "2023-12-29", 1, "LARGE", None),
        ("alpha", W0, 2, "LARGE", 1),
        ("alpha", W1, 2, "LARGE", 1),
        ("alpha", W2, 3, "LARGE", 1.2),
    ]


def test_benchmark_comparison_is_rebased_at_requested_start(run):
    actual = run(
        returns.fund_vs_benchmark,
        {"start": day(W1), "end": day(W3)},
        **COMPARISON_TABLES,
    )
    assert actual == [("a", W2, 3, 1, W2)]


def test_display_names_prefer_fund_over_tranche_and_use_aliases_for_guests(run):
    assert run(
        directory.display_names,
        funds=[("a", "Fund A", "Alias A"), ("b", "Fund B")],
        tranches=[("b", "a", "Hidden"), ("ta", "a", "In A"), ("tb", "b", "In B")],
        holdings=[(1, "p", W0, "CASH"), (2, "p", W0, None)],
    ) == [
        ("CASH", "unknown", None, None),
        ("a", "fund", "Fund A", "Alias A"),
        ("b", "fund", "Fund B", "Fund B"),
        ("ta", "tranche", "In A", "Alias A"),
        ("tb", "tranche", "In B", None),
    ]


def test_null_primary_quote_takes_precedence_over_fallback(run):
    assert run(
        directory.quotes_with_fallback,
        positions=[
            (row_id, "f", W0, code, int(code == "h"))
            for row_id, code in enumerate("aabch")
        ],
        landed_files=[
            reply(1, "quotes", {"a": {"PRICE": "1"}, "h": {"PRICE": "1"}}),
            reply(2, "quotes", {"a": {"PRICE": None}}),
            reply(
                3,
                "fallback_quotes",
                {"a": {"PRICE": "3"}, "b": {"price": "4", "VOLUME": "--"}},
            ),
        ],
    ) == [
        ("a", "primary", None, None, None, None),
        ("b", "fallback", None, 4, None, None),
        ("c", "none", None, None, None, None),
    ]


def test_stock_master_upserts_only_codes_in_stock_list(run):
    stock_info = {"NAME": "New", "END_DATE": "1899-12-30"}
    assert run(
        market_loads.stock_master_upsert,
        securities=[
            ("a", "stock", "Old", W0),
            ("b", "stock", "Old", "1900-01-01"),
            ("f", "future"),
        ],
        landed_files=[
            reply(
                1,
                "stock_list",
                {"0": {"CODE": "a"}, "1": {"CODE": "c"}, "2": {"CODE": "e"}},
            ),
            reply(2, "stock_info", dict.fromkeys("abcd", stock_info)),
        ],
    ) == [
        ("a", "New", None, None, "replaced"),
        ("b", "Old", None, None, "kept"),
        ("c", "New", None, None, "inserted"),
    ]


def test_only_stock_and_index_requests_align_to_trading_days(run):
    assert run(
        trading_days.missing_tail_ranges,
        index_daily=[
            *(("X", f"2024-12-{day_of_month}") for day_of_month in (20, 23, 30)),
            ("Y", "2024-12-20"),
        ],
        securities=[
            ("s", "stock"),
            ("ended", "stock", None, None, "2024-12-22"),
            ("c", "future", None, "2024-12-21", "2024-12-28"),
            ("undated", "future", None, "1900-01-01"),
        ],
        security_daily=[("s", "2024-12-20", "stock"), ("ended", "2024-12-20", "stock")],
        funds=[("a",), {"fund_id": "b", "inception_date": "2024-06-01"}, ("z",)],
        nav_feed=[("a", "2024-12-27")],
    ) == [
        ("fund", "a", "2024-12-28", "2024-12-31"),
        ("fund", "b", "2024-06-01", "2024-12-31"),
        ("future", "c", "2024-12-21", "2024-12-28"),
        ("index", "Y", "2024-12-23", "2024-12-30"),
        ("stock", "s", "2024-12-23", "2024-12-30"),
    ]


def test_valuation_returns_one_result_per_request(run):
    # A 3.65% annual fee on 100 shares accrues 0.01 per day; cash is adjusted to 200 on 3 January.
    terms = {"shares_confirmed": 100, "invest_amount": 100, "manage_fee_rate": 0.0365}
    adjustments = [{"entry_date": day("2024-01-03"), "cash": 200}]
    requests = [
        ("p", "2024-01-10"),
        ("p", "2024-01-10", 50, -10, 1),
        ("p", "2024-01-01"),
        ("p", "2023-12-31"),
        ("P", "2024-01-10"),
        ("p", None),
    ]
    results = run(
        valuation.requested_valuations,
        tranches=[
            {
                "tranche_id": "p",
                "start_date": "2024-01-01",
                "adjustments": adjustments,
                **terms,
            }
        ],
        holdings=[(1, "p", "2024-01-01", "CASH")],
        valuation_requests=[
            (request_id, None, *request) for request_id, request in enumerate(requests)
        ],
    )
    assert [(row[1], row[-2], row[-1]) for row in results] == [
        ("valued", 199.9, 1.999),
        ("valued", -11.1, -0.222),
        ("valued", 99.99, 0.9999),
        ("before_start", None, None),
        ("no_terms", None, None),
        ("no_date", None, None),
    ]
