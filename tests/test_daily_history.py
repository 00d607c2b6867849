"""Daily portfolio valuations are computed in date order without a sort."""

from fundloom.operators import valuation
from tests.support import day, make_df, physical_plan, collect_sorted_rows


def test_forward_fills_adjustments_and_market_values_without_a_window():
    adjustments = [
        {"entry_date": day("2024-01-04"), "cash": 7},
        {"entry_date": day("2024-01-03"), "shares": 20, "other_fee": 1},
        {"entry_date": day("2024-01-03"), "shares": 1, "cash": 99},
        {"entry_date": day("2024-01-01"), "cash": 99},
        {"entry_date": day("2024-02-01"), "cash": 99},
        {"cash": 99},
    ]
    base_terms = {
        "start_date": "2024-01-02",
        "shares_confirmed": 10,
        "invest_amount": 5,
    }
    tranches = [
        base_terms | {"tranche_id": "p", "adjustments": adjustments},
        base_terms | {"tranche_id": "q", "start_date": "2024-01-05"},
        base_terms | {"tranche_id": "r", "start_date": "2024-01-06"},
    ]
    holdings_df = make_df(
        "holdings",
        [(i, portfolio_id, "2024-01-01", "t") for i, portfolio_id in enumerate("pqr")],
    )
    terms_df = valuation.get_portfolio_terms(make_df("tranches", tranches), holdings_df)
    market_values_df = make_df(
        "portfolio_id string, nav_date date, market_value double",
        [("p", "2023-12-01", 1), ("p", "2024-01-01", 100), ("p", "2024-01-05", 200)],
    )
    resume_points_df = valuation.with_resume_points(
        terms_df, make_df("portfolio_valuations", [])
    )
    history_df = valuation.compute_valuation_history(
        resume_points_df, market_values_df, day("2024-01-05")
    )
    columns = ("portfolio_id", "nav_date", "shares", "cash", "other_fee", "net_assets")
    assert collect_sorted_rows(history_df, *columns) == [
        ("p", "2024-01-02", 10, 5, 0, 105),
        ("p", "2024-01-03", 20, 5, 1, 104),
        ("p", "2024-01-04", 20, 7, 0, 107),
        ("p", "2024-01-05", 20, 7, 0, 207),
        ("q", "2024-01-05", 10, 5, 0, 5),
    ]
    assert "Window" not in physical_plan(history_df)
