import random

import pytest

from fundloom.operators import performance, series
from fundloom.operators.navs import repair_unit_breaks, extract_unit_breaks
from fundloom.operators.series import NAV_SERIES
from tests.support import day, make_df, fridays, collect_sorted_rows

TEN_WEEK_NAVS = [1.00, 1.02, 1.01, 0.99, 1.03, 1.03, 1.05, 1.00, 1.02, 1.04]


def make_navs_df(**navs_by_fund):
    return make_df(
        "fund_navs",
        [
            (fund_id, nav_date, nav, nav)
            for fund_id, navs in navs_by_fund.items()
            for nav_date, nav in zip(fridays(99, "2017-01-06"), navs)
        ],
    )


def collect_by_fund(df):
    return {row.fund_id: row.asDict() for row in df.collect()}


def test_performance_statistics_match_worked_example_at_any_scale():
    expected = {
        "period_return": 0.04,
        "cagr": 0.255120,
        "ann_vol": 0.179067,
        "downside_vol": 0.138556,
        "max_drawdown": -0.047619,
        "longest_underwater": 2,
        "sharpe": 1.313030,
        "sortino": 1.696930,
        "calmar": 5.357518,
        "profit_loss_ratio": 0.927908,
        "win_ratio": 0.7,
        "min_value": 0.99,
        "final_value": 1.04,
        "best_period": 0.040404,
        "worst_period": -0.047619,
        "best_month": 0.04,
        "worst_month": -0.01,
    }
    stats = collect_by_fund(
        performance.compute_performance_statistics(
            make_navs_df(a=TEN_WEEK_NAVS, b=[7 * v for v in TEN_WEEK_NAVS]), NAV_SERIES
        )
    )
    for fund_id in "ab":
        assert {name: stats[fund_id][name] for name in expected} == pytest.approx(
            expected, abs=1e-6
        )


def test_undefined_statistics_are_null():
    navs_df = make_navs_df(
        lone=[2], flat=[1, 1, 1], rising=[1, 2, 3], falling=[3, 2, 1], soaring=[1, 1e30]
    )
    stats = collect_by_fund(
        performance.compute_performance_statistics(navs_df, NAV_SERIES)
    )
    assert (
        stats["lone"]["cagr"],
        stats["lone"]["ann_vol"],
        stats["lone"]["longest_underwater"],
    ) == (None, None, 1)
    assert (stats["flat"]["sharpe"], stats["flat"]["longest_underwater"]) == (None, 0)
    assert (stats["rising"]["sortino"], stats["rising"]["calmar"]) == (None, None)
    assert (
        stats["falling"]["profit_loss_ratio"],
        stats["falling"]["longest_underwater"],
    ) == (None, 3)
    assert stats["soaring"]["cagr"] is None


def test_compute_fund_statistics():
    navs_df = make_navs_df(
        a=TEN_WEEK_NAVS, lone=[None, 2], broke=[1, 2, 0], blank=[None]
    )
    stats = collect_by_fund(performance.compute_fund_statistics(navs_df))
    assert set(stats) == {"a", "lone", "broke"}
    assert (stats["a"]["sharpe"], stats["a"]["max_drawdown"]) == (
        pytest.approx(3.696550, abs=1e-6),
        0.0476,
    )
    for fund_id in ("lone", "broke"):
        assert [
            stats[fund_id][name] for name in ("annual_return", "max_drawdown", "sharpe")
        ] == [0, 0, 0]
    gross_stats = collect_by_fund(
        performance.compute_fund_statistics(navs_df, gross_return=True)
    )
    assert gross_stats["a"]["annual_return"] == pytest.approx(1.255120, abs=1e-6)


def test_incremental_drawdown_uses_stored_peak():
    navs_df = make_navs_df(a=[1, 2, 1.8, 1.5])
    state_df = performance.update_drawdown_state(
        make_df("drawdown_state", []), navs_df.filter("nav_date < '2017-01-27'")
    )
    updated_df = performance.update_drawdown_state(state_df, navs_df)
    assert collect_sorted_rows(
        updated_df, "stored_drawdown", "new_points", "peak", "max_drawdown"
    ) == [(pytest.approx(0.1), 1, 2, 0.25)]


def test_weekly_resampling_assigns_weekend_to_preceding_friday():
    navs_by_date = {
        "2017-01-04": 1.00,
        "2017-01-06": 1.01,
        "2017-01-08": 1.02,
        "2017-01-09": 1.03,
        "2017-01-10": 0,
    }
    weekly_df = series.resample_navs_weekly(
        make_df(
            "fund_navs",
            [("a", nav_date, None, nav) for nav_date, nav in navs_by_date.items()],
        )
    )
    assert collect_sorted_rows(weekly_df) == [
        ("a", "2017-01-06", 1.02),
        ("a", "2017-01-13", 1.03),
    ]


def test_monthly_returns_group_by_year_and_month():
    navs_df = make_df(
        "fund_navs", [("a", "2022-03-31", 1, 1), ("a", "2023-03-01", 2, 2)]
    )
    assert collect_sorted_rows(
        series.compute_monthly_returns(navs_df, NAV_SERIES),
        "month_start",
        "month_return",
    ) == [
        ("2022-03-01", 0),
        ("2023-03-01", 1),
    ]


def test_interpolation_uses_row_position_and_does_not_extrapolate():
    navs_by_day = {1: None, 2: 1.0, 3: None, 20: None, 21: 1.3, 22: None}
    navs_df = make_df(
        "fund_navs",
        [
            ("a", f"2024-01-{day_of_month:02d}", None, nav)
            for day_of_month, nav in navs_by_day.items()
        ],
    )
    filled_df = series.fill_gaps(
        series.interpolate(navs_df, NAV_SERIES, "line"),
        NAV_SERIES,
        "step",
        backward=True,
    )
    _, interpolated, filled = zip(
        *collect_sorted_rows(filled_df, "nav_date", "line", "step")
    )
    assert interpolated == pytest.approx((None, 1.0, 1.1, 1.2, 1.3, None))
    assert filled == (1.0, 1.0, 1.0, 1.0, 1.3, 1.3)


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force_lookup(strict):
    rng = random.Random(2)
    left_rows = [
        (i, rng.choice(["a", "b", "c", None]), rng.choice([None, *range(12)]))
        for i in range(80)
    ]
    right_rows = [
        (key, ts, rng.choice([None, ts]))
        for key in ("a", "b", None)
        for ts in rng.sample(range(12), 4)
    ]

    def lookup_asof_value(key, ts):
        if key is None or ts is None:
            return None
        candidates = [
            (right_ts, value)
            for right_key, right_ts, value in right_rows
            if right_key == key and right_ts <= ts - strict
        ]
        return max(candidates, default=(None, None))[1]

    joined_df = series.asof_join(
        make_df("i int, k string, at int", left_rows),
        make_df("k string, at int, v int", right_rows),
        ["k"],
        "at",
        strict,
    )
    assert collect_sorted_rows(joined_df) == [
        (*row, lookup_asof_value(*row[1:])) for row in left_rows
    ]


def test_each_unit_break_is_repaired_once():
    navs_df = make_navs_df(a=[10400, 105, None, 1.06], b=[1.0, 0.5])
    repaired_df = repair_unit_breaks(navs_df)
    assert [
        row[2:]
        for row in collect_sorted_rows(
            repaired_df, "fund_id", "nav_date", "nav_acc", "breaks"
        )
    ] == [(1.04, 2), (1.05, 1), (None, 0), (1.06, 0), (1.0, 0), (0.5, 0)]
    cut_date_breaks_df = extract_unit_breaks(
        repair_unit_breaks(navs_df, cut_dates=[day("2017-01-20")])
    )
    assert collect_sorted_rows(cut_date_breaks_df) == [
        ("a", "2017-01-13", 105, "2017-01-27", 1.06)
    ]
