"""Stored postings and valuations must match a full recompute, whichever job changed the NAVs."""

from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest

from fundloom.operators.navs import NAV_COLUMNS
from fundloom.plans import fund_loads, increments, sql, uploads, valuation
from fundloom.sources.changes import ChangeFeed
from fundloom.sources.warehouse import Warehouse
from fundloom.streaming import jobs
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    fridays,
    make_landed_file,
    collect_sorted_rows,
    count_written_rows,
    run_sql,
    run_concurrently,
    unreadable,
    override_tables,
    write_tables,
)

STATEMENTS = sql.load_sql_statements()
REPAIRED_NAVS_SQL = (
    f"SELECT * EXCLUDE (breaks) FROM ({STATEMENTS['nav_unit_break_repair']})"
)
UPSERTED_NAVS_SQL = f"""
    WITH upserts AS (SELECT * EXCLUDE (replaced) FROM ({STATEMENTS["workbook_nav_import"]}))
    FROM upserts UNION ALL FROM fund_navs ANTI JOIN upserts USING (fund_id, nav_date)"""
LOADED_NAVS_SQL = f"""FROM fund_navs UNION ALL FROM ({STATEMENTS["feed_promotion"]})
    WHERE fund_id IN (SELECT fund_id FROM ({STATEMENTS["nightly_fund_load"]}))"""
UNRETRACTED_NAVS_SQL = """FROM fund_navs ANTI JOIN landed_files
    ON kind = 'retraction' AND subject = fund_id AND business_date = nav_date"""


def stream_feed(spark, data_dir, root):
    Warehouse(spark, data_dir).read("nav_feed").write.parquet(f"{root}-inbox")
    jobs.watch_feed(spark, data_dir, root, inbox=f"{root}-inbox")


JOB_ORDERINGS = {
    "retraction_first": [
        valuation.tranche_nav_retraction,
        stream_feed,
        uploads.nav_statement_import,
        valuation.tranche_nav_posting,
        fund_loads.nav_unit_break_repair,
        valuation.portfolio_valuation_history,
    ],
    "revalued_in_between": [
        fund_loads.nav_unit_break_repair,
        valuation.revalue_portfolios,
        uploads.workbook_nav_import,
        valuation.revalue_portfolios,
        valuation.tranche_nav_retraction,
    ],
    "load_before_the_nightly_run": [
        valuation.tranche_nav_retraction,
        fund_loads.nightly_fund_load,
        valuation.nightly_valuation_run,
    ],
}


def assert_equals_full_computation(store: Warehouse, scratch_dir) -> None:
    navs = store.read("fund_navs").select(*NAV_COLUMNS).toArrow()
    unretracted_navs = run_sql(
        UNRETRACTED_NAVS_SQL.replace("fund_navs", "navs"), store.data_dir, navs=navs
    )
    final_dir = override_tables(store.data_dir, scratch_dir, fund_navs=unretracted_navs)
    postings = run_sql(STATEMENTS["tranche_nav_posting"], final_dir).drop_columns(
        "tranche_nav"
    )
    assert_same_rows(
        store.read("tranche_valuations").drop("tranche_nav").toArrow(), postings
    )
    valuations = run_sql(STATEMENTS["portfolio_valuation_history"], final_dir)
    assert_same_rows(store.read("portfolio_valuations").toArrow(), valuations)


@pytest.fixture(scope="module")
def runs(spark, sample_dir, awkward_dir, tmp_path_factory, request):
    def run_scenario(name):
        data_dir = sample_dir if name == "sample_dir" else awkward_dir
        store = Warehouse(
            spark, data_dir, str(tmp_path_factory.mktemp(name) / "written")
        )
        if name not in JOB_ORDERINGS:
            return (
                store,
                valuation.revalue_changed_navs(spark, data_dir, store.root).toArrow(),
            )
        for job in (valuation.portfolio_valuation_history, *JOB_ORDERINGS[name]):
            result_df = job(spark, data_dir, store.root)
        return store, result_df.toArrow()

    yield from run_concurrently(request, run_scenario)


@pytest.mark.parametrize("name", ["sample_dir", "awkward_dir"])
def test_single_revaluation_applies_changes_from_all_jobs(spark, runs, tmp_path, name):
    store, actual = runs[name].result()
    feed = run_sql("FROM nav_feed WHERE trade_date < DATE '2025-01-01'", store.data_dir)
    current_dir = override_tables(store.data_dir, tmp_path / "due", nav_feed=feed)
    update_queries = (
        LOADED_NAVS_SQL,
        STATEMENTS["nav_statement_import"],
        UPSERTED_NAVS_SQL,
        REPAIRED_NAVS_SQL,
        UNRETRACTED_NAVS_SQL,
    )
    for i, query in enumerate(update_queries):
        previous_dir = current_dir
        navs = run_sql(query, current_dir)
        current_dir = override_tables(current_dir, tmp_path / str(i), fund_navs=navs)
    history_sql = STATEMENTS["portfolio_valuation_history"]
    expected = run_sql(
        f"""
        SELECT portfolio_id, nav_date, v.market_value, v.net_assets, v.nav, was.nav AS stored_nav
        FROM ({history_sql}) v JOIN was USING (portfolio_id, nav_date)""",
        current_dir,
        was=run_sql(history_sql, store.data_dir),
    )
    assert_same_rows(actual, expected)
    assert actual["nav"] != actual["stored_nav"]
    postings = store.read("tranche_valuations").drop("unit_nav").toArrow()
    assert_same_rows(
        postings, run_sql(STATEMENTS["tranche_nav_retraction"], previous_dir)
    )

    rows_written = count_written_rows(store.root)
    assert valuation.revalue_portfolios(spark, store.data_dir, store.root).isEmpty()
    assert count_written_rows(store.root) == rows_written


@pytest.mark.parametrize("name", JOB_ORDERINGS)
def test_any_job_order_matches_full_recompute(runs, tmp_path, name):
    store, last_result = runs[name].result()
    assert last_result.num_rows > 0
    assert_equals_full_computation(store, tmp_path / "final")


@pytest.fixture
def store(spark, tmp_path):
    """Return a warehouse where portfolio p holds fund a until December and q holds fund b."""
    fee_terms = {"manage_fee_rate": 0.02, "manage_fee_mode": 1}
    terms = {
        "start_date": "2024-11-01",
        "shares_confirmed": 10,
        "invest_amount": 5,
        **fee_terms,
    }
    fund_by_tranche = {
        "p": "p",
        "q": "q",
        "a": "a",
        "in_a": "a",
        "in_b": "b",
        "in_in_b": "in_b",
    }
    data_dir = write_tables(
        tmp_path / "data",
        tranches=[
            {"tranche_id": tranche_id, "fund_id": fund_id, **terms}
            for tranche_id, fund_id in fund_by_tranche.items()
        ],
        holdings=[
            (1, "p", "2024-11-01", "in_a"),
            (2, "p", "2024-12-10", "CASH"),
            (3, "q", "2024-11-01", "in_b"),
        ],
        fund_navs=[
            (f, d, d.day, d.day) for f in "ab" for d in fridays(9, "2024-11-01")
        ],
        landed_files=[
            make_landed_file(1, "retraction", "", "a", business_date="2024-11-01")
        ],
    )
    store = Warehouse(spark, data_dir, str(tmp_path / "written"))
    valuation.tranche_nav_retraction(spark, data_dir, store.root)
    valuation.portfolio_valuation_history(spark, data_dir, store.root)
    return store


def test_writes_only_affected_postings_and_valuation_dates(spark, store, tmp_path):
    def merge_and_revalue(*navs):
        store.merge("fund_navs", make_df("fund_navs", list(navs)))
        count_before = count_written_rows(f"{store.root}/tranche_valuations")
        restated_df = valuation.revalue_portfolios(spark, store.data_dir, store.root)
        restated_keys = collect_sorted_rows(restated_df, "portfolio_id", "nav_date")
        return (
            count_written_rows(f"{store.root}/tranche_valuations") - count_before,
            restated_keys,
        )

    assert merge_and_revalue(("a", "2024-12-13", 7, 7), ("b", "2024-11-08", 8, 8)) == (
        2,
        [],
    )
    posting_count, restated_keys = merge_and_revalue(("a", "2024-11-20", 40, 40))
    assert (
        posting_count == 2
        and restated_keys[0] == ("p", "2024-11-20")
        and {portfolio_id for portfolio_id, _ in restated_keys} == {"p"}
    )
    rebased_df = store.read("tranche_valuations").filter("tranche_id = 'in_a'")
    assert collect_sorted_rows(rebased_df, "nav_date", "tranche_nav")[:3] == [
        ("2024-11-08", 8),
        ("2024-11-15", 15),
        ("2024-11-20", 40),
    ]
    assert_equals_full_computation(store, tmp_path / "final")


def test_revaluation_recovers_from_failure_at_any_write_or_commit(
    spark, store, tmp_path
):
    store.delete(
        "fund_navs", make_df("fund_navs", [("a", "2024-11-15"), ("b", "2024-11-01")])
    )
    store.append("fund_navs", make_df("fund_navs", [("b", "2024-12-30", 2, 2)]))
    for max_calls in count(1):
        remaining_calls = iter(range(max_calls))

        def limit_calls(func, remaining_calls=remaining_calls):
            return lambda *args: (next(remaining_calls), func(*args))[1]

        with pytest.MonkeyPatch.context() as patch, suppress(StopIteration):
            patch.setattr(Warehouse, "_write", limit_calls(Warehouse._write))
            patch.setattr(ChangeFeed, "commit", limit_calls(ChangeFeed.commit))
            valuation.revalue_portfolios(spark, store.data_dir, store.root)
            break
    assert max_calls > 2
    assert_equals_full_computation(store, tmp_path / "final")


def test_recent_change_skips_old_nav_posting_and_valuation_partitions(
    spark, tmp_path, configure
):
    terms = {"start_date": "2024-01-05", "shares_confirmed": 10, "invest_amount": 5}
    fund_by_tranche = {"p": "p", "in_a": "a", "in_dormant": "dormant"}
    weeks_by_fund = {"a": 50, "dormant": 6}
    data_dir = write_tables(
        tmp_path / "data",
        tranches=[
            {"tranche_id": tranche_id, "fund_id": fund_id, **terms}
            for tranche_id, fund_id in fund_by_tranche.items()
        ],
        holdings=[(1, "p", "2024-01-05", "in_a"), (2, "p", "2024-01-05", "in_dormant")],
        fund_navs=[
            (fund_id, d, d.day, d.day)
            for fund_id in weeks_by_fund
            for d in fridays(weeks_by_fund[fund_id])
        ],
    )
    store = Warehouse(spark, data_dir, str(tmp_path / "written"))
    store.compact("fund_navs")
    valuation.tranche_nav_posting(spark, data_dir, store.root)
    valuation.portfolio_valuation_history(spark, data_dir, store.root)
    increments.read_postings_from(store, day("2024-12-13"))

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    store.append("fund_navs", make_df("fund_navs", [("a", "2024-12-20", 40, 40)]))
    with unreadable(*Path(store.root).glob("*/*/month=20240?")):
        assert valuation.revalue_portfolios(spark, data_dir, store.root).count() == 12
    latest_postings_df = store.read("tranche_valuations", start=day("2024-12-20"))
    assert collect_sorted_rows(latest_postings_df, "tranche_nav") == [(8,)]
    assert_equals_full_computation(store, tmp_path / "final")


def test_carried_forward_postings_reflect_backdated_changes_after_missed_commit(
    spark, tmp_path
):
    store = Warehouse(spark, write_tables(tmp_path / "data"), str(tmp_path / "written"))
    table = "tranche_valuations"
    dates = ["2024-01-05", "2024-02-02", "2024-07-05"]
    store.append(
        table,
        make_df(
            table,
            [(tranche_id, d, 1, 1, 1, 1) for tranche_id in "abc" for d in dates[:2]],
        ),
    )
    store.append(table, make_df(table, [("c", dates[2], 1, 1, 1, 3)]))
    increments.read_postings_from(store, day("2024-06-01"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ChangeFeed, "commit", lambda *_: None)
        increments.read_postings_from(store, day("2024-12-01"))

    store.delete(table, make_df(table, [("a", dates[1]), ("c", dates[2])]))
    store.merge(table, make_df(table, [("b", dates[1], 1, 1, 1, None)]))
    assert collect_sorted_rows(
        increments.read_postings_from(store, day("2024-12-01"))
    ) == [
        ("a", dates[0], 1),
        ("b", dates[1], None),
        ("c", dates[1], 1),
    ]
    assert increments.read_postings_from(store, day(dates[0])).count() == 5
