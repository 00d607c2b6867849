import random
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from fundloom.operators.performance import compute_fund_statistics
from fundloom.sources.warehouse import Warehouse
from fundloom.streaming import jobs
from tests.support import (
    assert_same_rows,
    make_df,
    fridays,
    parse_utc_timestamp,
    collect_sorted_rows,
    count_written_rows,
    unreadable,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Return a function that appends rows to the inbox and runs a streaming job to completion.

    Automatic broadcast joins are disabled so that queries are planned as for large tables.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = write_tables(
        tmp_path / "data",
        funds=[("a", "Fund A"), ("b", None)],
        tranches=[("b", "b", "hidden"), ("t", "a", "Tranche T")],
        fund_navs=[("a", "2024-01-05", None, None, 2)],
    )

    def append_and_run(job, table_name, rows):
        make_df(table_name, rows).write.mode("append").parquet(str(tmp_path / "inbox"))
        return job(
            spark, data_dir, str(tmp_path / "written"), inbox=str(tmp_path / "inbox")
        )

    return append_and_run


def make_feed_row(request_date, nav_date, nav, hour=0):
    return (
        "a",
        request_date,
        nav_date,
        nav,
        nav,
        parse_utc_timestamp(f"2024-02-01 0{hour}:00"),
    )


BATCHES = [
    [
        make_feed_row("2024-01-15", "2024-01-12", 1.3),
        make_feed_row("2024-01-05", "2024-01-05", 9),
        make_feed_row("2024-01-01", "1899-12-30", 9),
    ],
    [
        make_feed_row("2024-01-12", "2024-01-12", None),
        make_feed_row("2024-01-12", "2024-01-12", 1.0, hour=1),
    ],
    [
        make_feed_row("2024-01-12", "2024-01-12", 1.2),
        make_feed_row("2020-01-03", "2020-01-03", 0.5),
    ],
]


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0)])
def test_feed_keeps_earliest_record_regardless_of_arrival_order(deliver, order):
    for batch_index in order:
        navs_df = deliver(jobs.watch_feed, "nav_feed", BATCHES[batch_index])
    assert collect_sorted_rows(navs_df) == [
        ("a", "2020-01-03", 0.5, 0.5, 0),
        ("a", "2024-01-05", None, None, 2),
        ("a", "2024-01-12", 1.2, 1.2, 0),
    ]


def test_replaying_written_but_uncommitted_batch_is_idempotent(deliver):
    original_merge = Warehouse.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "merge", merge_then_fail)
        deliver(jobs.watch_feed, "nav_feed", BATCHES[2])
    assert deliver(jobs.watch_feed, "nav_feed", []).count() == 3


def test_late_arriving_nav_corrects_statistics(deliver):
    initial_rows = [("a", "2024-02-02", 1, 1.0), ("a", "2024-08-02", 1, 1.1)]
    late_rows = [("a", "2024-05-03", 1, 2.2)]
    assert (
        deliver(jobs.watch_statistics, "fund_navs", initial_rows)
        .filter("fund_id = 'a'")
        .first()
        .max_drawdown
        == 0
    )
    stats = collect_sorted_rows(
        deliver(jobs.watch_statistics, "fund_navs", late_rows + initial_rows)
    )
    assert (
        stats[0]
        == collect_sorted_rows(
            compute_fund_statistics(make_df("fund_navs", initial_rows + late_rows))
        )[0]
    )
    assert stats[0][4] == 0.5 and stats[1] == ("b", *[None] * 5)


def test_each_nav_emits_exactly_one_notice_across_restarts(deliver):
    deliver(
        jobs.watch_notices,
        "fund_navs",
        [("a", "2024-01-05", 1, 1), ("b", "2024-01-05", 1, None)],
    )
    notices_df = deliver(
        jobs.watch_notices,
        "fund_navs",
        [("t", "2024-01-05", 1, 2), ("x", "2024-01-05", 1, 3)],
    )
    assert collect_sorted_rows(notices_df.drop("nav_date")) == [
        ("a", "Fund A", 1),
        ("b", None, None),
        ("t", "Tranche T", 2),
        ("x", None, 3),
    ]


def test_in_order_navs_skip_history_scan_and_late_nav_recomputes_only_its_fund(
    deliver, tmp_path
):
    rng = random.Random(2)
    nav_dates = fridays(30, "2024-02-02")
    nav_values = [None, 0.0, -1.0, *(rng.uniform(0.8, 1.4) for _ in range(20))]
    rows = [
        (fund_id, nav_date, 1, rng.choice(nav_values))
        for nav_date in nav_dates
        for fund_id in "ab"
    ]
    rows += [(fund_id, "2024-12-06", 1, 1.2) for fund_id in "ab"]

    def assert_matches_full_recompute(batch_rows, cumulative_rows):
        actual_df = deliver(jobs.watch_statistics, "fund_navs", batch_rows)
        assert_same_rows(
            actual_df.toArrow(),
            compute_fund_statistics(make_df("fund_navs", cumulative_rows)).toArrow(),
        )

    assert_matches_full_recompute(rows[:20], rows[:20])
    for start, end in pairwise((20, 22, 50, 62)):
        with unreadable(
            tmp_path / "data/fund_navs.parquet", tmp_path / "written/fund_navs"
        ):
            assert_matches_full_recompute(rows[start:end], rows[:end])
    state_row_count = count_written_rows(tmp_path / "written" / "statistics_state")
    assert_matches_full_recompute(
        [late_row := ("b", "2024-01-12", 1, 3.0)], [*rows, late_row]
    )
    assert (
        count_written_rows(tmp_path / "written" / "statistics_state")
        == state_row_count + 1
    )


def test_statistics_reflect_external_changes_and_recover_from_failure(
    spark, deliver, tmp_path
):
    rows = [
        (fund_id, nav_date, 1, 1 + nav_date.day / 50)
        for fund_id in "ab"
        for nav_date in fridays(12)[4:]
    ]
    deliver(jobs.watch_statistics, "fund_navs", rows[:4] + rows[8:])
    warehouse = Warehouse(spark, str(tmp_path / "data"), str(tmp_path / "written"))
    warehouse.delete("fund_navs", make_df("fund_navs", rows[8:]))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "patch", lambda *_: 1 / 0)
        deliver(jobs.watch_statistics, "fund_navs", rows[4:6])
    actual_df = deliver(jobs.watch_statistics, "fund_navs", rows[6:8])
    expected_df = compute_fund_statistics(make_df("fund_navs", rows[:8]))
    assert collect_sorted_rows(actual_df) == [
        pytest.approx(*collect_sorted_rows(expected_df)),
        ("b", *[None] * 5),
    ]


def test_notices_resolve_fund_registered_mid_stream_and_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data")
    warehouse_root = str(tmp_path / "w")
    inbox = tmp_path / "in"
    for nav_date in fridays(2):
        make_df("fund_navs", [("n", nav_date, 1, 1)]).coalesce(1).write.parquet(
            str(inbox), "append"
        )
    original_append_once = Warehouse.append_once

    def append_then_register_fund_or_fail(warehouse, table_name, df, label):
        original_append_once(warehouse, table_name, df, label)
        if warehouse.has_written("funds"):
            raise RuntimeError("stopped")
        warehouse.append("funds", make_df("funds", [("n", "New")]))

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "append_once", append_then_register_fund_or_fail)
        jobs.watch_notices(
            spark, data_dir, warehouse_root, inbox=str(inbox), files_per_batch=1
        )
    notices_df = jobs.watch_notices(
        spark, data_dir, warehouse_root, inbox=str(inbox), files_per_batch=1
    )
    assert collect_sorted_rows(notices_df, "nav_date", "display_name") == [
        ("2024-01-05", None),
        ("2024-01-12", "New"),
    ]
