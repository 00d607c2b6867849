"""Postings are grouped into one row per tranche before being joined to portfolio holdings."""

import re

from fundloom.operators import valuation
from tests.support import make_df, physical_plan, collect_sorted_rows


def test_market_value_uses_only_holding_period_postings_without_a_tranche_window():
    holdings = [(2, "t"), (2, "t"), (4, "t"), (4, "unposted"), (6, "CASH"), (8, "t")]
    postings = [
        (1, 10),
        (3, 11),
        (3, 11),
        (5, None),
        (6, 13),
        (7, 14),
        (8, 15),
        (9, 15),
    ]
    market_values_df = valuation.compute_market_value_steps(
        make_df(
            "holdings",
            [
                (i, "p", f"2024-01-0{day}", tranche_id)
                for i, (day, tranche_id) in enumerate(holdings)
            ],
        ),
        make_df(
            "tranche_id string, nav_date date, market_value double",
            [("t", f"2024-01-0{day}", value) for day, value in postings],
        ),
    )
    assert collect_sorted_rows(
        market_values_df, "nav_date", "tranches_held", "market_value"
    ) == [
        ("2024-01-02", 1, 10),
        ("2024-01-03", 1, 11),
        ("2024-01-04", 2, 11),
        ("2024-01-05", 2, 0),
        ("2024-01-06", 0, 0),
        ("2024-01-08", 1, 15),
    ]
    assert not re.search(r"Window .*tranche_id", physical_plan(market_values_df))
