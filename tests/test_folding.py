"""A batch of jobs compacts its merges in one table rewrite, however many large merges it makes."""

import pytest

from fundloom.plans import valuation
from fundloom.sources.warehouse import Warehouse
from tests.support import make_df, physical_plan, collect_sorted_rows, write_tables


@pytest.fixture
def store(spark, tmp_path, monkeypatch) -> Warehouse:
    """Return a warehouse that treats every merge as large."""
    monkeypatch.setattr("fundloom.sources.warehouse.MERGE_BYTES", 0)
    data_dir = write_tables(
        tmp_path / "data",
        fund_navs=[("f", "2024-12-20", 100, 100), ("f", "2024-12-27", 1, 1)],
        tranches=[
            {"tranche_id": "p", "start_date": "2024-12-20", "shares_confirmed": 10},
            {
                "tranche_id": "t",
                "fund_id": "f",
                "start_date": "2024-12-20",
                "shares_confirmed": 10,
            },
        ],
        holdings=[(1, "p", "2024-12-20", "t")],
    )
    return Warehouse(spark, data_dir, str(tmp_path / "warehouse"))


def count_overwrites(store: Warehouse) -> int:
    return sum(write.kind == "overwrite" for write in store.writes("fund_navs"))


def test_nav_update_jobs_share_one_overwrite_after_initial_posting(spark, store):
    revalued_df = valuation.revalue_changed_navs(spark, store.data_dir, store.root)
    assert collect_sorted_rows(revalued_df, "nav_date", "nav", "stored_nav")[0] == (
        "2024-12-20",
        1,
        100,
    )
    assert count_overwrites(store) == 2
    assert "Join" not in physical_plan(store.read("fund_navs"))


def test_merges_before_a_failure_are_visible_and_compacted_with_the_next_merge(store):
    with pytest.raises(InterruptedError), store.folding_once():
        store.merge("fund_navs", make_df("fund_navs", [("f", "2024-12-20", 2, 2)]))
        raise InterruptedError
    assert (
        count_overwrites(store),
        collect_sorted_rows(store.read("fund_navs"), "nav"),
    ) == (0, [(1,), (2,)])
    store.merge("fund_navs", make_df("fund_navs", [("f", "2024-12-27", 3, 3)]))
    assert (
        count_overwrites(store),
        collect_sorted_rows(store.read("fund_navs"), "nav"),
    ) == (1, [(2,), (3,)])
