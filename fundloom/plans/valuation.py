"""Jobs that value tranches and portfolios."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions import optional_isin
from fundloom.functions.dates import day_before, in_date_range
from fundloom.operators import valuation
from fundloom.operators.skew import skew_join
from fundloom.operators.terms import (
    BALANCE_COLUMNS,
    upsert_adjustments,
    get_requested_balances,
)
from fundloom.plans import fund_loads, revaluation, steps, uploads
from fundloom.session import materialize, materialize_if_expensive
from fundloom.settings import RUN_DATE
from fundloom.sources.warehouse import Warehouse

_PORTFOLIO_DAY_KEY = ["portfolio_id", "nav_date"]
_VALUE_COLUMNS = ("market_value", "net_assets", "nav", "stored_nav")


def tranche_nav_posting(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Post each fund NAV to the fund's active tranches, in the NAV table and the valuation table.

    Only new and changed postings are written. ``start`` and ``end`` limit the NAV dates posted,
    except on the first run. Returns all postings in that date range.
    """
    postings = revaluation.post_navs(
        Warehouse(spark, data_dir, warehouse_dir), start, end
    )
    return postings.filter(in_date_range("nav_date", start, end))


def tranche_nav_retraction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the postings of retracted NAVs from both the NAV table and the valuation table.

    Runs the initial posting first if needed. Withdrawn NAVs are never reposted, and stored
    portfolio valuations are restated immediately. Returns the remaining postings.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    revaluation.ensure_posted(store)
    revaluation.apply_retractions(store)
    revaluation.restate_valuations(store)
    return store.read("tranche_valuations").drop("unit_nav")


def portfolio_market_value(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Return each portfolio's market value for every calendar day before ``as_of``."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    postings = revaluation.get_postings_for_report(store)
    value_steps = valuation.compute_market_value_steps(store.read("holdings"), postings)
    return valuation.forward_fill_market_values(value_steps, day_before(as_of))


def portfolio_valuation_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Extend each portfolio's daily fees, net assets and NAV up to the day before ``as_of``.

    Stored rows are first synced with the current NAVs, terms and holdings, and each portfolio
    then resumes after its last stored valuation. Returns the full valuation table.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    if revaluation.may_be_stale(store):
        revaluation.revalue(store)
    revaluation.append_daily_valuations(store, as_of)
    return store.read("portfolio_valuations")


def revalue_portfolios(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Propagate every change since the last revaluation to postings and valuations.

    Covers inserted, updated, rescaled and deleted NAVs of any date, whichever job or stream wrote
    them. Also covers changed tranches, fee terms and holdings, even if an input file was replaced.
    Only changed postings and valuations are written, so a rerun is a no-op.
    Returns the restated valuations.
    """
    return revaluation.revalue(Warehouse(spark, data_dir, warehouse_dir))


def revalue_changed_navs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Run every job that changes NAVs, then restate the affected portfolio valuations.

    Baseline postings and valuations are stored first. The fund load, statement and workbook
    imports, unit break repair and retractions run next, followed by a single revaluation.
    Returns all daily portfolio valuations, with the previous NAV as ``stored_nav``.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    baseline = _ensure_baseline_valuations(store, as_of).selectExpr(
        *_PORTFOLIO_DAY_KEY, "nav AS stored_nav"
    )
    with store.folding_once():
        fund_loads.nightly_fund_load(spark, data_dir, store.root, as_of=as_of)
        uploads.nav_statement_import(spark, data_dir, store.root)
        uploads.workbook_nav_import(spark, data_dir, store.root)
        steps.repair_navs(store)
        revaluation.apply_retractions(store)
        revaluation.revalue(store)
    return (
        store.read("portfolio_valuations")
        .join(baseline, _PORTFOLIO_DAY_KEY)
        .select(*_PORTFOLIO_DAY_KEY, *_VALUE_COLUMNS)
    )


def nightly_valuation_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Load the feed, post only the new NAVs to their tranches, and restate affected valuations.

    Baseline postings and valuations are stored first. A NAV counts as new until it is posted,
    whichever job loaded it. Returns each portfolio's valuations from the first date on which a held
    tranche's latest posting is new, with the count of such ``new_postings`` and the ``stored_nav``.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    baseline = _ensure_baseline_valuations(store, as_of)
    fund_loads.feed_promotion(spark, data_dir, store.root)
    new_posting_keys = revaluation.sync_postings(store)
    revaluation.restate_valuations(store)

    holdings = store.read("holdings")
    affected_tranches = new_posting_keys.select("tranche_id").distinct()
    postings = store.read("tranche_valuations", matching=affected_tranches)
    affected_holdings = skew_join(
        holdings, affected_tranches, ["tranche_id"], ["holding_id"], "left_semi"
    )
    affected_baseline = baseline.join(
        affected_holdings.select("portfolio_id").distinct(), "portfolio_id", "left_semi"
    )
    affected_days = valuation.find_days_to_restate(
        affected_baseline, holdings, postings, new_posting_keys
    )
    restated = store.read("portfolio_valuations").join(
        affected_days, _PORTFOLIO_DAY_KEY
    )
    return restated.select(*_PORTFOLIO_DAY_KEY, "new_postings", *_VALUE_COLUMNS)


def requested_valuations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    portfolio_ids: Sequence[str] | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Value portfolios on the dates that users requested, applying each request's overrides.

    Each request is valued independently, from the portfolio's last daily valuation before the date,
    or else its opening balances; the daily history ends before ``as_of``. A request's ``outcome``
    is ``valued`` or a rejection reason: ``no_date``, ``no_terms`` or ``before_start``.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    requests = store.read("valuation_requests").filter(
        optional_isin("portfolio_id", portfolio_ids)
    )
    holdings = store.read("holdings").filter(
        optional_isin("portfolio_id", portfolio_ids)
    )
    terms = valuation.get_portfolio_terms(store.read("tranches"), holdings)
    start_dates = terms.select("portfolio_id", "start_date")
    outcome_expr = """CASE WHEN nav_date IS NULL THEN 'no_date' WHEN start_date IS NULL THEN 'no_terms'
        WHEN nav_date < start_date THEN 'before_start' ELSE 'valued' END AS outcome"""
    requests_with_start = skew_join(
        requests, start_dates, ["portfolio_id"], ["request_id"], "left"
    )
    validated = materialize_if_expensive(
        requests_with_start.selectExpr(*requests.columns, outcome_expr)
    )
    passthrough_columns = ("request_id", "outcome")
    valued = _value_days(
        store,
        validated.filter("outcome = 'valued'"),
        holdings,
        as_of,
        *passthrough_columns,
    )
    rejected = validated.filter("outcome != 'valued'").select(
        *passthrough_columns, *_PORTFOLIO_DAY_KEY
    )
    return valued.unionByName(rejected, allowMissingColumns=True)


def book_requested_balances(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    request_ids: Sequence[int] | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Persist the shares, cash and other fees of valuation requests, and restate from their dates.

    If several requests share a date, each balance comes from the latest one that provides it.
    Requests are ignored if the portfolio has no terms, or if they are dated before its start or on
    or after ``as_of``. The job is idempotent. Returns all daily portfolio valuations, with the
    previous NAV as ``stored_nav``.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    baseline = _ensure_baseline_valuations(store, as_of).selectExpr(
        *_PORTFOLIO_DAY_KEY, "nav AS stored_nav"
    )
    requests = store.read("valuation_requests").filter(
        optional_isin("request_id", request_ids)
    )
    adjustments = get_requested_balances(
        requests.filter(in_date_range("nav_date", None, day_before(as_of)))
    )
    portfolio_keys = store.read("holdings").selectExpr("portfolio_id AS tranche_id")
    store.patch(
        "tranches",
        upsert_adjustments(store.read("tranches", portfolio_keys), adjustments),
    )
    revaluation.revalue(store)
    valuations = store.read("portfolio_valuations").join(
        baseline, _PORTFOLIO_DAY_KEY, "left"
    )
    return valuations.select(*_PORTFOLIO_DAY_KEY, *BALANCE_COLUMNS, *_VALUE_COLUMNS)


def adjustment_valuation_preview(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Preview each portfolio's valuation on the dates of its manual balance adjustments.

    Each date is valued from the preceding daily valuation, which is computed if it isn't stored.
    Nothing is written, so adjustments can be reviewed before they are applied to the history.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    holdings = store.read("holdings")
    adjustments = valuation.get_portfolio_terms(
        store.read("tranches"), holdings
    ).selectExpr("portfolio_id", "inline(adjustments)")
    return _value_days(
        store, adjustments.withColumnRenamed("entry_date", "nav_date"), holdings, as_of
    )


def _ensure_baseline_valuations(store: Warehouse, as_of: date) -> DataFrame:
    revaluation.ensure_posted(store)
    revaluation.append_daily_valuations(store, as_of)
    return store.read("portfolio_valuations")


def _value_days(
    store: Warehouse,
    requests: DataFrame,
    holdings: DataFrame,
    as_of: date,
    *passthrough_columns: str,
) -> DataFrame:
    """Value the requested dates from the stored history, extended on the fly if it ends early."""
    terms = valuation.get_portfolio_terms(store.read("tranches"), holdings)
    postings = revaluation.get_postings_for_report(store)
    value_steps = materialize(valuation.compute_market_value_steps(holdings, postings))
    stored_valuations = store.read(
        "portfolio_valuations", matching=terms.select("portfolio_id")
    )
    resume_points = valuation.with_resume_points(terms, stored_valuations)
    history = stored_valuations.union(
        valuation.compute_valuation_history(
            resume_points, value_steps, day_before(as_of)
        )
    )
    return valuation.value_requested_dates(
        requests, terms, value_steps, history, *passthrough_columns
    )
