"""Incremental jobs must produce the same results as a full recompute."""

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from fundloom.operators.navs import NAV_COLUMNS
from fundloom.plans import factors as factor_jobs
from fundloom.plans import fund_loads, returns, sql, steps, valuation
from fundloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    fridays,
    collect_sorted_rows,
    count_written_rows,
    run_sql,
    unreadable,
    override_tables,
    write_tables,
)

PORTFOLIO_DATE_KEY = ["portfolio_id", "nav_date"]


@pytest.fixture
def as_if_large(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_nightly_valuation_run_matches_full_recompute(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    statements = sql.load_sql_statements()
    navs = run_sql(
        f"FROM fund_navs UNION ALL ({statements['feed_promotion']})", data_dir
    )
    promoted_dir = override_tables(data_dir, tmp_path / "enlarged", fund_navs=navs)
    (postings_before, postings), (valuations_before, valuations) = (
        [run_sql(statements[name], input_dir) for input_dir in (data_dir, promoted_dir)]
        for name in ("tranche_nav_posting", "portfolio_valuation_history")
    )
    store = Warehouse(spark, data_dir, str(tmp_path / "written"))
    restated = valuation.nightly_valuation_run(spark, data_dir, store.root).toArrow()
    assert_same_rows(store.read("tranche_valuations").toArrow(), postings)
    assert_same_rows(store.read("portfolio_valuations").toArrow(), valuations)

    expected = run_sql(
        f"""WITH marked AS (
            SELECT tranche_id, nav_date, was.tranche_id IS NULL AS is_new
            FROM posted LEFT JOIN posted_before was USING (tranche_id, nav_date)
        ), held AS (
            SELECT DISTINCT m.portfolio_id, nav_date, tranche_id
            FROM ({statements["portfolio_market_value"]}) m
            JOIN holdings h ON h.portfolio_id = m.portfolio_id AND rebalance_date = snapshot_date
            WHERE tranche_id != 'CASH'
        ), counted AS (
            SELECT portfolio_id, held.nav_date, count(*) FILTER (is_new) AS count
            FROM held ASOF JOIN marked USING (tranche_id, nav_date) GROUP BY ALL
        )
        SELECT portfolio_id, nav_date, coalesce(count, 0) AS new_postings,
            v.market_value, v.net_assets, v.nav, valued_before.nav AS stored_nav
        FROM valued v JOIN valued_before USING (portfolio_id, nav_date)
        LEFT JOIN counted USING (portfolio_id, nav_date)
        QUALIFY max(count) OVER (PARTITION BY portfolio_id ORDER BY nav_date) > 0""",
        data_dir,
        posted=postings,
        posted_before=postings_before,
        valued=valuations,
        valued_before=valuations_before,
    )
    assert expected.num_rows > 0
    assert_same_rows(restated, expected)

    rows_written = count_written_rows(store.root)
    assert valuation.nightly_valuation_run(spark, data_dir, store.root).isEmpty()
    assert count_written_rows(store.root) == rows_written


def test_posting_writes_only_changed_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        tranches=[{"tranche_id": "t", "fund_id": "a", "start_date": "2024-01-05"}],
        fund_navs=[("a", nav_date, 1, 2) for nav_date in fridays(9)],
    )
    store = Warehouse(spark, data_dir, str(tmp_path / "written"))
    clause_and_opening_rows = 3
    for _ in range(2):
        assert valuation.tranche_nav_posting(spark, data_dir, store.root).count() == 9
        assert count_written_rows(store.root) == 18 + clause_and_opening_rows
    store.append("fund_navs", make_df("fund_navs", [("a", "2024-06-07", 1, 3)]))
    new_postings_df = valuation.tranche_nav_posting(
        spark, data_dir, store.root, start=day("2024-06-01")
    )
    assert collect_sorted_rows(new_postings_df, "nav_date", "tranche_nav") == [
        ("2024-06-07", 1.5)
    ]
    assert count_written_rows(store.root) == 21 + clause_and_opening_rows


def test_drawdown_update_scans_historical_navs_only_when_they_change(
    spark, tmp_path, as_if_large
):
    rows = [
        (fund_id, nav_date, 1, 2)
        for fund_id in "ab"
        for nav_date in fridays(9 if fund_id == "a" else 40)
    ]
    data_dir = write_tables(tmp_path / "data", fund_navs=rows)
    store = Warehouse(spark, data_dir, str(tmp_path / "written"))

    def merge_and_update_drawdowns(*navs):
        store.merge("fund_navs", make_df("fund_navs", list(navs)))
        drawdowns_df = fund_loads.drawdown_update(spark, data_dir, store.root)
        return collect_sorted_rows(
            drawdowns_df, "fund_id", "new_points", "max_drawdown"
        )

    assert merge_and_update_drawdowns() == [("a", 0, 0), ("b", 14, 0)]
    with unreadable(tmp_path / "data" / "fund_navs.parquet"):
        lagging_nav = ("a", "2024-03-08", 1, 1)
        current_nav = ("b", "2024-12-06", 1, 1.5)
        actual = merge_and_update_drawdowns(
            lagging_nav, current_nav, ("c", "2023-01-06", 1, 1)
        )
    assert actual == [("a", 1, 0.5), ("b", 1, 0.25), ("c", 1, 0)]
    assert merge_and_update_drawdowns(("b", "2024-01-05", 1, 6)) == [
        ("a", 0, 0.5),
        ("b", 41, 0.75),
        ("c", 0, 0),
    ]


def test_load_and_attribute_funds_matches_full_recompute(spark, sample_dir, tmp_path):
    store = Warehouse(spark, sample_dir, str(tmp_path / "written"))
    statements = sql.load_sql_statements()
    exposures = factor_jobs.load_and_attribute_funds(
        spark, sample_dir, store.root
    ).toArrow()
    loaded_tables = {
        name: store.read(name).toArrow() for name in ("security_daily", "index_daily")
    }
    navs = store.read("fund_navs").select(*NAV_COLUMNS).toArrow()
    loaded_dir = override_tables(
        sample_dir, tmp_path / "loaded", fund_navs=navs, **loaded_tables
    )
    held_fund_exposures_sql = f"""FROM ({statements["fund_exposure_history"]}) WHERE fund_id IN (
        SELECT fund_id FROM ({statements["snapshot_rows"]}) JOIN tranches USING (tranche_id)
        WHERE is_latest)"""
    assert_same_rows(exposures, run_sql(held_fund_exposures_sql, loaded_dir))
    assert max(exposures["end_date"].to_pylist()) > day("2024-12-20")
    stored_factors = store.read("stock_factors").toArrow()
    assert_same_rows(stored_factors, run_sql(statements["stock_factors"], loaded_dir))
    documents = store.read("exposure_documents").collect()
    assert sum(len(json.loads(row.document)) for row in documents) == exposures.num_rows


def test_stored_strategy_index_is_reused_until_navs_change(
    spark, awkward_dir, tmp_path
):
    def reads_stored_index():
        files = steps.get_current_strategy_index(store).inputFiles()
        return any("/strategy_index/" in path for path in files)

    store = Warehouse(spark, awkward_dir, str(tmp_path))
    fund_loads.strategy_index_build(spark, awkward_dir, store.root)
    assert reads_stored_index()
    fund_loads.feed_promotion(spark, awkward_dir, store.root)
    assert not reads_stored_index()


def test_market_reviews_share_one_index_build_and_match_pandas(
    spark, awkward_dir, tmp_path
):
    store = Warehouse(spark, awkward_dir, str(tmp_path))
    for start, end in [
        (day("2024-03-13"), day("2024-12-31")),
        (None, day("2024-11-01")),
    ]:
        period = {"start": start, "end": end}
        review_rows = returns.market_review(
            spark, awkward_dir, store.root, **period
        ).collect()
        index_pdf = store.read("strategy_index").toPandas()
        panel = index_pdf.pivot(
            index="week_date", columns="strategy", values="index_value"
        ).ffill()
        panel = panel.loc[start:end].dropna(axis=1, how="all")
        rebased_pdf = store.read("strategy_courses").toPandas().sort_values("week_date")
        assert sorted(row.strategy for row in review_rows) == list(panel)
        for row in review_rows:
            index_values: pd.Series = panel[row.strategy].dropna()
            assert row[1:4] == (
                len(index_values),
                index_values.index[0],
                index_values.index[-1],
            )
            assert row.max_drawdown == pytest.approx(
                (index_values / index_values.cummax()).min() - 1
            )
            assert row.ann_vol == pytest.approx(
                index_values.pct_change().fillna(0).std() * 50**0.5
            )
            rebased_values = rebased_pdf[
                rebased_pdf.strategy == row.strategy
            ].rebased_value
            assert list(rebased_values) == pytest.approx(
                list(index_values / index_values.iloc[0])
            )
    assert len(list((tmp_path / "strategy_index").iterdir())) == 1
