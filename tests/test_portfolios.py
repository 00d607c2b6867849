import pytest

from fundloom.operators import holdings, lookthrough, registry, valuation
from fundloom.plans.directory import fund_search_pages
from fundloom.plans.portfolios import holdings_overview
from fundloom.plans.valuation import (
    adjustment_valuation_preview,
    portfolio_valuation_history,
)
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    fridays,
    collect_sorted_rows,
    write_tables,
)

WEEKS = fridays(4)


def make_repeat_purchase_holdings():
    rows = [("p", rebalance_date, "CASH", 1) for rebalance_date in WEEKS] + [
        ("p", WEEKS[i], "t", amount) for i, amount in enumerate([5, 0, None, 5])
    ]
    return make_df("holdings", [(row_id, *row) for row_id, row in enumerate(rows)])


def test_repurchased_tranche_has_two_holding_periods():
    periods_df = holdings.compute_holding_periods(
        make_repeat_purchase_holdings()
    ).filter("tranche_id = 't'")
    assert collect_sorted_rows(periods_df, "start_date", "end_date") == [
        ("2024-01-05", "2024-01-19"),
        ("2024-01-26", "9999-12-31"),
    ]


def test_new_strategy_mix_zeroes_omitted_strategies():
    schema = "portfolio_id string, rebalance_date date, fund_id string, weight double"
    weights_df = make_df(schema, [("p", WEEKS[1], "a", 0.6), ("p", WEEKS[1], "b", 0.4)])
    fund_mixes = [
        ("a", WEEKS[0], "alpha", 100),
        ("b", WEEKS[0], "alpha", 50),
        ("b", WEEKS[0], "cta", 50),
        ("b", WEEKS[2], "cta", 100),
    ]
    portfolio_mixes_df = lookthrough.compute_portfolio_mixes(
        weights_df, make_df("strategy_mix", fund_mixes)
    )
    assert collect_sorted_rows(portfolio_mixes_df, "mix_date", "strategy", "pct") == [
        ("2024-01-12", "alpha", 80),
        ("2024-01-12", "cta", 20),
        ("2024-01-19", "alpha", 60),
        ("2024-01-19", "cta", 40),
    ]


@pytest.mark.parametrize(("shares", "nav"), [(None, 1.017596), (2_000_000, 0.508798)])
def test_fees_accrue_on_prior_balances_regardless_of_share_changes(shares, nav):
    fee_terms = {
        "manage_fee_rate": 0.01,
        "custodian_fee_rate": 0.002,
        "custodian_fee_mode": 1,
    }
    tranches_df = make_df(
        "tranches", [{"tranche_id": "p", "start_date": "2017-01-01", **fee_terms}]
    )
    holdings_df = make_df("holdings", [(1, "p", "2017-01-01", "t", 1)])
    postings_df = make_df(
        "tranche_valuations",
        [{"tranche_id": "t", "nav_date": "2017-03-10", "market_value": 900_000}],
    )
    balances = {
        "portfolio_id": "p",
        "shares": 1_000_000,
        "cash": 120_000,
        "net_assets": 1_010_000,
    }
    stored_valuations = [
        balances | {"nav_date": "2017-03-13"},
        balances | {"nav_date": "2017-03-14", "cash": 0},
    ]
    valuations_df = valuation.value_requested_dates(
        make_df(
            "portfolio_id string, nav_date date, shares double, cash double, other_fee double",
            [("p", "2017-03-14", shares)],
        ),
        valuation.get_portfolio_terms(tranches_df, holdings_df),
        valuation.compute_market_value_steps(holdings_df, postings_df),
        make_df("portfolio_valuations", stored_valuations),
    )
    (row,) = collect_sorted_rows(
        valuations_df, "manage_fee", "custodian_fee", "net_assets", "nav"
    )
    assert row == pytest.approx((2_000, 404, 1_017_596, nav))


def test_resumed_history_matches_full_run_and_single_date_valuations(
    spark, sample_dir, tmp_path
):
    portfolio_valuation_history(
        spark, sample_dir, str(tmp_path), as_of=day("2023-09-01")
    )
    resumed_df = portfolio_valuation_history(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        resumed_df.toArrow(), portfolio_valuation_history(spark, sample_dir).toArrow()
    )

    join_keys = ["portfolio_id", "nav_date"]
    previews = (
        adjustment_valuation_preview(spark, sample_dir)
        .join(resumed_df, join_keys, "left_semi")
        .toArrow()
    )
    assert previews.num_rows > 20
    assert_same_rows(
        previews,
        resumed_df.toArrow().join(
            previews.select(join_keys), join_keys, join_type="left semi"
        ),
    )


def test_entitlements_filter_any_dataframe():
    funds_df = make_df(
        "funds",
        [
            {"fund_id": "p", "viewers": ["ann", "ann"]},
            {"fund_id": "q", "viewers": ["bo"]},
        ],
    )
    entitlements_df = registry.resolve_entitlements(
        funds_df, make_repeat_purchase_holdings(), make_df("tranches", [("t", "f")])
    )
    codes_df = make_df(
        "code string", [(code,) for code in ("p", "q", "t", "f", "CASH", None)]
    )
    assert collect_sorted_rows(
        registry.filter_visible_to_user(codes_df, "code", entitlements_df, "ann")
    ) == [("f",), ("p",), ("t",)]


def test_holdings_overview_shows_only_authorized_portfolios(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        funds=[{"fund_id": "p", "viewers": ["ann"]}, {"fund_id": "q"}],
        tranches=[("in_q", "q"), ("in_f", "f")],
        holdings=[(1, "p", WEEKS[0], "in_q"), (2, "q", WEEKS[0], "in_f")],
    )
    overview_df = holdings_overview(spark, data_dir, user_id="ann")
    assert collect_sorted_rows(overview_df, "portfolio_id", "tranche_id") == [
        ("p", "in_q")
    ]


def test_single_page_matches_same_page_of_full_result(spark, sample_dir):
    page_df = fund_search_pages(spark, sample_dir, term="", page_no=3)
    expected_df = fund_search_pages(spark, sample_dir, term="").filter("page_no = 3")
    assert collect_sorted_rows(page_df) == collect_sorted_rows(
        expected_df, *page_df.columns
    )
    assert page_df.count() == 10
