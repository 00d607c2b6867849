"""Jobs and reports for the style factor model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.dates import OPEN_END_DATE, day_before
from fundloom.operators import documents, factors
from fundloom.operators.calendar import TradingCalendar
from fundloom.operators.holdings import get_current_funds, explode_scheme_members
from fundloom.operators.skew import fan_out_join
from fundloom.plans import fund_loads, increments, market_loads, steps
from fundloom.session import materialize
from fundloom.settings import RUN_DATE
from fundloom.sources.warehouse import Warehouse


def stock_factors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of every stock's five daily style factors."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    return increments.update_factors(store, OPEN_END_DATE, afresh=True)


def stock_factor_update(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
    first_cut: date = date(2024, 11, 29),
) -> DataFrame:
    """Append factors for the dates missing from the factor table and return the new rows.

    The first run backfills the table up to ``first_cut``. Later runs read only the new bars and
    ``factor_marks``, which stores each stock's last 20 bars. A stock is recomputed if its
    historical bars have changed.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    if not store.has_written("stock_factors"):
        increments.update_factors(store, min(first_cut, day_before(as_of)))
    return increments.update_factors(store, day_before(as_of))


def factor_zscores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each stock's clipped weekly cross-sectional z-scores and next week's return."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    calendar = TradingCalendar.of(store.read("index_daily"))
    return factors.standardise(
        materialize(
            factors.weekly_cross_sections(store.read("security_daily"), calendar)
        )
    )


def factor_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate weekly returns of the five style factors by cross-sectional regression."""
    return factors.factor_returns(factor_zscores(spark, data_dir, warehouse_dir))


def fund_exposure_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    periods: int = factors.EXPOSURE_PERIODS,
) -> DataFrame:
    """Estimate each fund's latest factor exposures from stocks whose returns match the fund's."""
    return steps.compute_fund_exposures(
        Warehouse(spark, data_dir, warehouse_dir), None, periods=periods
    )


def load_and_attribute_funds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Run the nightly index, stock and fund loads, then publish the exposures of every held fund.

    The attribution reads the factors, bars and NAVs written by the loads. One JSON document is
    upserted for each fund with exposures. Returns the exposures.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    market_loads.nightly_index_load(spark, data_dir, store.root, as_of=as_of)
    market_loads.nightly_stock_load(spark, data_dir, store.root, as_of=as_of)
    fund_loads.nightly_fund_load(spark, data_dir, store.root, as_of=as_of)
    held_funds = get_current_funds(store.read("holdings"), store.read("tranches"))
    exposures = materialize(steps.compute_fund_exposures(store, held_funds))
    # A large merge rewrites the table, which is unnecessary for the initial load.
    publish = store.merge if store.has_written("exposure_documents") else store.replace
    publish("exposure_documents", documents.exposure_documents(exposures))
    return exposures


def scheme_factor_exposures(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the factor exposure history of the funds in each proposed scheme."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    members = explode_scheme_members(store.read("schemes")).drop("amount")
    exposures = steps.compute_fund_exposures(store, members)
    history = fan_out_join(members, exposures, ["fund_id"], ["scheme_id"])
    return history.select("scheme_id", *exposures.columns)
