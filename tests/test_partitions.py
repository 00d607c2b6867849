"""Date-partitioned tables: partition pruning, write scope, write metrics and change feeds."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pytest

from fundloom.plans import nav_history, returns
from fundloom.sources.changes import ChangeFeed
from fundloom.sources.warehouse import Warehouse
from tests.support import (
    day,
    make_df,
    fridays,
    physical_plan,
    collect_sorted_rows,
    unreadable,
    write_tables,
)

FUNDS = [f"F{i}" for i in range(12)]
WEEKS = fridays(26)


@pytest.fixture
def store(spark, tmp_path):
    rows = [(fund_id, nav_date, 1.0) for fund_id in FUNDS for nav_date in WEEKS]
    return Warehouse(
        spark, write_tables(tmp_path / "data", fund_navs=rows), str(tmp_path / "w")
    )


def make_navs_df(*rows):
    return make_df("fund_navs", list(rows))


def run_job(job, store, **options):
    return job(store.spark, store.data_dir, store.root, **options)


def get_scanned_partitions(df, partition_col: str) -> set[str]:
    return {re.search(f"/{partition_col}=(\\w+)/", path)[1] for path in df.inputFiles()}


def test_week_filter_prunes_to_one_month_and_fund_filter_to_one_shard(store):
    store.compact("fund_navs")
    week_df = run_job(
        nav_history.read_nav_history,
        store,
        start=day("2024-03-04"),
        end=day("2024-03-10"),
    )
    assert get_scanned_partitions(week_df, "month") == {
        "202403"
    } and week_df.count() == len(FUNDS)
    for fund_id in ("F1", "F7"):
        fund_df = run_job(nav_history.read_nav_history, store, fund_ids=[fund_id])
        assert len(
            get_scanned_partitions(fund_df, "shard")
        ) == 1 and fund_df.count() == len(WEEKS)
    fund_week_df = run_job(
        nav_history.read_nav_history, store, fund_ids=["F1"], start=WEEKS[-1]
    )
    assert len(fund_week_df.inputFiles()) == 1 and collect_sorted_rows(
        fund_week_df, "nav_date"
    ) == [("2024-06-28",)]
    assert store.read("fund_navs", codes=[]).isEmpty()
    assert store.read("fund_navs", start=WEEKS[9], end=WEEKS[0]).isEmpty()


def test_small_batch_reads_only_its_date_range_and_large_batch_reads_all_its_funds(
    store, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("fundloom.sources.warehouse.CODES_PER_FILTER", 3)
    store.compact("fund_navs")
    date_range_df = store.read_around(
        "fund_navs", make_navs_df(*[("F1", WEEKS[n]) for n in (4, 6, 6)])
    )
    assert len(date_range_df.inputFiles()) == 1 and date_range_df.count() == 3
    series_df = store.read_series(
        "fund_navs", make_navs_df(*[(fund_id,) for fund_id in FUNDS[:5]])
    )
    assert series_df.count() == 5 * len(WEEKS)
    assert store.read_around("fund_navs", make_navs_df()).isEmpty()


def test_writes_report_max_date_without_an_extra_spark_job(spark, store):
    tracker = spark.sparkContext.statusTracker()
    changes_df = make_navs_df(
        ("F1", "2024-02-02", 2.0), ("F1", "2024-03-01")
    ).selectExpr("*", "isnull(nav) x")
    spark.sparkContext.setJobGroup("reported", "")
    store.merge("fund_navs", changes_df, delete_if="x")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(tracker.getJobIdsForGroup("reported")) == 1
    store.append("fund_navs", make_navs_df(("F1", "2024-08-02"), ("F2", "2024-07-05")))
    store.append("fund_navs", make_navs_df())
    assert [report[1:] for report in store.reports] == [
        ("merge", 2, day("2024-02-02")),
        ("append", 2, day("2024-08-02")),
        ("append", 0, None),
    ]


def test_large_merge_overwrites_only_affected_partitions_and_reads_need_no_shuffle(
    store, monkeypatch
):
    store.compact("fund_navs")
    store.merge("fund_navs", make_navs_df(("F1", "2024-02-02", 2.0)))
    assert "BroadcastHashJoin" in physical_plan(store.read("fund_navs"))
    monkeypatch.setattr("fundloom.sources.warehouse.MERGE_BYTES", 0)
    store.delete("fund_navs", store.read("fund_navs", start=day("2024-06-01")))

    (overwrite_dir,) = Path(store.root).glob("fund_navs/*-overwrite")
    assert {path.name for path in overwrite_dir.glob("month=*")} == {
        "month=202402",
        "month=202406",
    }
    navs_df = store.read("fund_navs")
    assert not re.search("Exchange|Join", physical_plan(navs_df))
    assert collect_sorted_rows(navs_df.selectExpr("count(*)", "sum(nav)")) == [
        (12 * 22, 12 * 22 + 1)
    ]


@pytest.mark.parametrize("merge_bytes", [0, 9_000, 10**9])
def test_random_writes_and_change_feed_match_in_memory_model(
    store, monkeypatch, merge_bytes
):
    monkeypatch.setattr("fundloom.sources.warehouse.MERGE_BYTES", merge_bytes)
    monkeypatch.setattr("fundloom.sources.warehouse.MERGES_PER_FOLD", 3)
    monkeypatch.setattr("fundloom.sources.warehouse.COMPACTION_SHARE", 2)

    rng = random.Random(merge_bytes)
    expected = {
        (fund_id, str(nav_date)): 1.0 for fund_id in FUNDS for nav_date in WEEKS
    }
    operations = "merge delete append merge compact delete append replace merge".split()
    keys = [
        (fund_id, str(WEEKS[0] + timedelta(weeks=n)))
        for fund_id in FUNDS[:2]
        for n in (0, 1, 9, 30)
    ]
    replicas = {"quick": dict(expected), "slow": dict(expected)}
    for step, operation in enumerate(operations):
        batch_keys = (
            [k for k in keys if k not in expected]
            if operation == "append"
            else rng.sample(keys, 4)
        )
        batch = dict.fromkeys(batch_keys, step + 2.0)
        if operation == "compact":
            store.compact("fund_navs")
        else:
            getattr(store, operation)(
                "fund_navs", make_navs_df(*[(*key, nav) for key, nav in batch.items()])
            )
            expected = (
                {}
                if operation == "replace"
                else {k: v for k, v in expected.items() if k not in batch}
            )
            expected |= {} if operation == "delete" else batch
        assert collect_sorted_rows(
            store.read("fund_navs"), "fund_id", "nav_date", "nav"
        ) == sorted((*key, nav) for key, nav in expected.items())
        for consumer in ["quick", "slow"][: 1 + (step % 3 == 2)]:
            feed = ChangeFeed(store, "fund_navs", consumer)
            replica = replicas[consumer]
            for *key, nav, is_deleted in collect_sorted_rows(
                feed.rows(), "fund_id", "nav_date", "nav", "is_gone"
            ):
                replica.pop(tuple(key), None)
                replica |= {} if is_deleted else {tuple(key): nav}
            feed.commit()
            assert (
                replica == expected
                and not ChangeFeed(store, "fund_navs", consumer).has_changes
            )


def test_latest_nav_dates_scans_history_only_when_latest_row_is_deleted(
    store, tmp_path
):
    def get_latest_dates():
        return dict(collect_sorted_rows(run_job(nav_history.latest_nav_dates, store)))

    expected = dict.fromkeys(FUNDS, "2024-06-28")
    assert get_latest_dates() == expected
    store.merge("fund_navs", make_navs_df(("F1", "2024-09-06"), ("F2", "2023-01-06")))
    store.append("fund_navs", make_navs_df(("new", "2020-01-03")))
    store.delete("fund_navs", make_navs_df(("F3", WEEKS[5])))
    expected |= {"F1": "2024-09-06", "new": "2020-01-03"}
    with unreadable(tmp_path / "data" / "fund_navs.parquet"):
        assert get_latest_dates() == expected
    store.delete("fund_navs", make_navs_df(("F4", WEEKS[-1]), ("new", "2020-01-03")))
    del expected["new"]
    assert get_latest_dates() == expected | {"F4": "2024-06-21"}


def test_period_report_scans_only_required_month_partitions(store):
    store.compact("fund_navs")
    report_df = run_job(
        returns.performance_report,
        store,
        start=day("2024-03-01"),
        end=day("2024-04-12"),
    )
    assert get_scanned_partitions(report_df, "month") == {"202402", "202403", "202404"}


def test_append_compaction_preserves_rows_and_change_feeds(store, monkeypatch):
    monkeypatch.setattr("fundloom.sources.warehouse.APPENDS_PER_BUNDLE", 4)
    store.append(
        "fund_navs",
        make_navs_df(
            *[(f"{fund_id}b", nav_date, 1.0) for fund_id in FUNDS for nav_date in WEEKS]
        ),
    )
    ChangeFeed(store, "fund_navs", "reader").commit()
    dates = [f"2024-07-0{day_number}" for day_number in range(1, 6)]
    with unreadable(Path(store.root, "fund_navs", "000000001-append")):
        store.append(
            "fund_navs", make_navs_df(("F1", dates[0], 9.0), ("F2", dates[0], 9.0))
        )
        store.delete("fund_navs", make_navs_df(("F1", dates[0]), ("F2", dates[0])))
        for nav_date in dates * 2:
            store.append_once(
                "fund_navs", make_navs_df(("F1", nav_date, 2.0)), nav_date
            )

    july_df = store.read("fund_navs", start=day(dates[0]))
    assert collect_sorted_rows(july_df, "fund_id", "nav_date", "nav") == [
        ("F1", nav_date, 2.0) for nav_date in dates
    ]
    scanned_dirs = set(
        re.findall(r"/(\d{9})-(append|bundle)", " ".join(july_df.inputFiles()))
    )
    assert {kind for _, kind in scanned_dirs} == {"bundle"} and len(scanned_dirs) <= 2
    assert store.read("fund_navs").count() == 2 * len(FUNDS) * len(WEEKS) + len(dates)
    changes = collect_sorted_rows(
        ChangeFeed(store, "fund_navs", "reader").rows(), "fund_id", "is_gone"
    )
    assert changes == [("F1", False)] * len(dates) + [("F2", True)]
    assert not store.superseded(
        "fund_navs", ChangeFeed.oldest_needed(store, "fund_navs")
    )


def test_append_compaction_does_not_restore_an_overwritten_partition(
    store, monkeypatch
):
    monkeypatch.setattr("fundloom.sources.warehouse.APPENDS_PER_BUNDLE", 2)
    monkeypatch.setattr("fundloom.sources.warehouse.MERGE_BYTES", 0)
    store.append("fund_navs", make_navs_df(("F1", "2024-07-01", 1.0)))
    store.merge("fund_navs", make_navs_df(("F1", "2024-07-01", 2.0)))
    for fund_id in ("F2", "F3"):
        store.append("fund_navs", make_navs_df((fund_id, "2024-07-01", 3.0)))
    assert store.writes("fund_navs")[-1].kind == "bundle"
    july_df = store.read("fund_navs", start=day("2024-07-01"))
    assert collect_sorted_rows(july_df, "fund_id", "nav") == [
        ("F1", 2.0),
        ("F2", 3.0),
        ("F3", 3.0),
    ]
