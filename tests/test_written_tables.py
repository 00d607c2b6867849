"""Test the warehouse tables that jobs write in addition to the rows they return."""

import json
import os

import pytest
from fundloom.plans import fund_loads, market_loads, portfolios, uploads, valuation
from fundloom.sources.warehouse import Warehouse
from tests.support import make_df, make_landed_file, collect_sorted_rows, write_tables


@pytest.fixture
def store_of(spark, tmp_path):
    return lambda **tables: Warehouse(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path / "written")
    )


def run_job(job, warehouse, **options):
    return job(warehouse.spark, warehouse.data_dir, warehouse.root, **options)


def test_invalid_statements_and_lines_are_quarantined_with_reason(store_of):
    # The malformed statements are synthetic test data.
    statement_csv = "date,nav\n2024-01-05,1\nsoon,1\n2024-01-12,--\n\n2024-01-05,2"
    files = [
        make_landed_file(1, "statement", statement_csv, "a"),
        make_landed_file(2, "statement", "date,nav\n2024-01-05,1"),
        make_landed_file(
            3, "statement", "date,nav\n2024-01-05,1", "a", write_mode="append"
        ),
        make_landed_file(4, "statement", "date,nav", "a", write_mode="remove_insert"),
    ]
    warehouse = store_of(
        landed_files=files,
        funds=[("a",), ("b",)],
        fund_navs=[("b", "2024-01-05", 1, 1)],
    )
    run_job(uploads.nav_statement_import, warehouse)
    assert collect_sorted_rows(
        warehouse.read("rejected_files"), "file_id", "reason"
    ) == [
        (2, "no_subject"),
        (3, "unknown_mode"),
        (4, "no_valid_line"),
    ]
    assert collect_sorted_rows(warehouse.read("rejected_lines")) == [
        (1, 2, "superseded", "2024-01-05,1"),
        (1, 3, "bad_date", "soon,1"),
        (1, 4, "no_nav", "2024-01-12,--"),
    ]
    assert collect_sorted_rows(
        warehouse.read("funds"), "fund_id", "latest_nav_acc"
    ) == [("a", 2), ("b", None)]


def test_malformed_responses_are_quarantined(store_of):
    # The malformed responses are synthetic test data.
    response_bodies = [
        '{"2024-12-30": {"CLOSE": "1"}}',
        '{"2024-12-31": {"CLOSE": 1}}',
        '{"2024-12-31": {"CL',
        "{}",
    ]
    warehouse = store_of(
        landed_files=[
            make_landed_file(file_id, "index_bars", body, "X")
            for file_id, body in enumerate(response_bodies)
        ]
    )
    assert collect_sorted_rows(run_job(market_loads.nightly_index_load, warehouse)) == [
        ("X", "2024-12-30", 1, None, True)
    ]
    assert collect_sorted_rows(warehouse.read("rejected_files"), "file_id") == [
        (1,),
        (2,),
    ]


def test_ratio_backfill_leaves_other_columns_unchanged(store_of):
    response_body = json.dumps(
        {
            f"2024-07-0{day_of_month}": {"EV_TO_EBITDA": "8"}
            for day_of_month in range(1, 6)
        }
    )
    bars = [
        ("s", f"2024-07-0{day_of_month}", "stock", 10, 1, 1, 1, 1, ratio)
        for day_of_month, ratio in [(1, None), (3, 5), (4, None)]
    ]
    warehouse = store_of(
        security_daily=bars,
        landed_files=[make_landed_file(1, "stock_ratios", response_body, "s")],
    )
    before_df = warehouse.read("security_daily").drop("ev_to_ebitda")
    run_job(market_loads.stock_ratio_backfill, warehouse)
    assert collect_sorted_rows(warehouse.read("ratio_gaps")) == [
        ("s", "2024-07-01", "2024-07-03")
    ]
    assert collect_sorted_rows(
        warehouse.read("security_daily"), *before_df.columns
    ) == collect_sorted_rows(before_df)
    assert [
        row[1]
        for row in collect_sorted_rows(
            warehouse.read("security_daily"), "trade_date", "ev_to_ebitda"
        )
    ] == [8, 8, None]


def test_statistics_are_refreshed_only_for_newer_navs_unless_forced(store_of):
    warehouse = store_of(
        funds=[("a", "A"), ("b", "B")],
        fund_navs=[(fund_id, "2024-01-05", 1, 1) for fund_id in "abc"],
    )
    assert collect_sorted_rows(
        run_job(fund_loads.fund_stats_refresh, warehouse), "fund_id"
    ) == [("a",), ("b",)]
    warehouse.append("fund_navs", make_df("fund_navs", [("b", "2024-01-12", 1, 0.9)]))
    assert collect_sorted_rows(
        run_job(fund_loads.fund_stats_refresh, warehouse), "fund_id"
    ) == [("b",)]
    assert run_job(fund_loads.fund_stats_refresh, warehouse, force=True).count() == 2
    assert collect_sorted_rows(
        warehouse.read("funds"), "fund_name", "max_drawdown"
    ) == [("A", 0), ("B", 0.1)]


def test_manager_sync_fills_only_missing_manager_ids(store_of):
    managers_by_fund = {
        "a": ("Old", 5),
        "b": ("Old", 3),
        "c": ("Old", None),
        "d": ("New", None),
        "e": ("M*", 9),
        "f": ("M*", None),
    }
    warehouse = store_of(
        funds=[
            {"fund_id": fund_id, "manager": manager_name, "manager_id": manager_id}
            for fund_id, (manager_name, manager_id) in managers_by_fund.items()
        ]
    )
    run_job(fund_loads.manager_sync, warehouse)
    assert dict(
        collect_sorted_rows(warehouse.read("funds"), "fund_id", "manager_id")
    ) == {
        "a": 5,
        "b": 3,
        "c": 3,
        "d": 10,
        "e": 9,
        "f": None,
    }
    assert collect_sorted_rows(
        warehouse.read("managers"), "manager", "manager_id", "review_status"
    ) == [
        ("New", 10, 0),
        ("Old", 3, None),
    ]


def test_retraction_deletes_tranche_nav_from_both_tables(store_of):
    warehouse = store_of(
        tranches=[
            {
                "tranche_id": "t",
                "fund_id": "a",
                "start_date": "2024-01-05",
                "shares_confirmed": 10,
            }
        ],
        fund_navs=[("a", "2024-01-05", 1, 2, 0), ("a", "2024-01-12", 1.5, 3, 0)],
        landed_files=[
            make_landed_file(1, "retraction", "wrong", "a", business_date="2024-01-05")
        ],
    )
    run_job(valuation.tranche_nav_posting, warehouse)
    assert collect_sorted_rows(
        run_job(valuation.tranche_nav_retraction, warehouse)
    ) == [("t", "2024-01-12", 1.5, 10, 15)]
    assert collect_sorted_rows(
        warehouse.read("fund_navs"), "fund_id", "nav_date", "nav_acc", "source_mark"
    ) == [
        ("a", "2024-01-05", 2, 0),
        ("a", "2024-01-12", 3, 0),
        ("t", "2024-01-12", 1.5, 2),
    ]


def test_lookthrough_overwrites_only_portfolio_rows(store_of):
    warehouse = store_of(
        holdings=[(1, "p", "2024-01-05", "t", 10)],
        tranches=[("t", "a")],
        strategy_mix=[
            ("a", "2024-01-01", "cta", 80),
            ("p", "2020-01-01", "macro", 100),
        ],
    )
    run_job(portfolios.strategy_lookthrough, warehouse)
    assert collect_sorted_rows(warehouse.read("strategy_mix")) == [
        ("a", "2024-01-01", "cta", 80, None),
        ("p", "2024-01-05", "cta", 80, True),
    ]


def test_lookthrough_is_idempotent_for_nested_and_empty_portfolios(store_of):
    holding_rows = [
        ("inner", "in_a", 10),
        ("outer", "in_inner", 10),
        ("empty", "in_a", 0),
    ]
    warehouse = store_of(
        holdings=[
            (row_id, portfolio_id, "2024-01-05", *holding)
            for row_id, (portfolio_id, *holding) in enumerate(holding_rows)
        ],
        tranches=[("in_a", "a"), ("in_inner", "inner")],
        strategy_mix=[
            ("a", "2024-01-01", "cta", 80),
            ("inner", "2024-01-01", "macro", 60),
            ("empty", "2020-01-01", "macro", 100),
        ],
    )
    expected = [
        ("inner", "2024-01-05", "cta", 80),
        ("outer", "2024-01-05", "macro", 60),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(run_job(portfolios.strategy_lookthrough, warehouse))
            == expected
        )
        assert (
            collect_sorted_rows(warehouse.read("strategy_mix").drop("derived"))[1:]
            == expected
        )


def test_dividend_load_preserves_earlier_batches_and_is_idempotent(store_of):
    response_body = json.dumps({"s": {"EX_DATE": "2024-06-03"}})
    files = [
        make_landed_file(1, "dividends", response_body, business_date="2023-12-31")
    ]
    warehouse = store_of(
        securities=[("s", "stock", "S", "2020-01-01")], landed_files=files
    )
    warehouse.append(
        "dividends", make_df("dividends", [{"sec_id": "s", "ex_date": "2023-06-01"}])
    )
    for _ in range(2):
        dividends_df = run_job(market_loads.dividend_load, warehouse)
        assert collect_sorted_rows(dividends_df, "ex_date") == [
            ("2023-06-01",),
            ("2024-06-03",),
        ]
