"""Jobs must be idempotent: retrying after a failure produces the same tables as one clean run."""

from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest

from fundloom.cli import get_commands
from fundloom.sources.warehouse import Warehouse
from tests.support import assert_same_rows, run_concurrently

JOBS = [
    "nightly_fund_load",
    "nightly_stock_load",
    "nightly_index_load",
    "nightly_futures_load",
    "weekly_contract_registration",
    "nav_statement_import",
    "wide_nav_import",
    "workbook_nav_import",
    "feed_promotion",
    "nav_unit_break_repair",
    "drawdown_update",
    "strategy_mix_seeding",
    "sector_membership_load",
    "trading_calendar_load",
    "stock_factor_update",
    "tranche_nav_posting",
    "tranche_nav_retraction",
    "portfolio_valuation_history",
    "dividend_load",
    "strategy_lookthrough",
    "nightly_valuation_run",
    "book_requested_balances",
    "load_and_attribute_funds",
    "nav_history_store",
]

# This job chains loads that are already tested at every write, so a few failure points suffice.
STRIDES = {"load_and_attribute_funds": 6}


class SimulatedFailure(Exception):
    pass


@pytest.fixture(scope="module")
def warehouses(spark, awkward_dir, tmp_path_factory, request):
    """Yield two warehouses per job: one run cleanly, one with failures at successive writes."""
    remaining_writes = {}
    original_write = Warehouse._write
    base_dir = tmp_path_factory.mktemp("restarts")

    def write_or_fail(store, *args):
        if store.root in remaining_writes:
            if remaining_writes[store.root] == 0:
                raise SimulatedFailure
            remaining_writes[store.root] -= 1
        return original_write(store, *args)

    def run_with_and_without_failures(name):
        job = get_commands()[name]
        roots = [str(base_dir / name / scenario) for scenario in ("clean", "bumpy")]
        for max_writes in count(1, STRIDES.get(name, 1)):
            remaining_writes[roots[1]] = max_writes
            with suppress(SimulatedFailure):
                job(spark, awkward_dir, roots[1])
                break
        del remaining_writes[roots[1]]
        for root in roots:
            job(spark, awkward_dir, root)
        return [Warehouse(spark, awkward_dir, root) for root in roots]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "_write", write_or_fail)
        yield from run_concurrently(request, run_with_and_without_failures)


@pytest.mark.parametrize("name", JOBS)
def test_retries_and_reruns_match_clean_run(warehouses, name):
    clean_store, retried_store = warehouses[name].result()
    tables = [table_dir.name for table_dir in Path(clean_store.root).iterdir()]
    assert tables
    for table in tables:
        assert_same_rows(
            retried_store.read(table).toArrow(), clean_store.read(table).toArrow()
        )
