"""Steps that keep stored postings and valuations in sync with NAVs, terms and holdings.

Postings consume the NAV change feed, and valuations consume the postings change feed. Both also
snapshot the clauses of the terms and holdings they depend on, to detect amendments. Each step
recomputes the affected series from their first changed date and writes only the rows that differ
from the stored ones. It doesn't matter which job made a change, or when these steps run.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import day_before
from fundloom.operators import valuation
from fundloom.operators.merge import compute_changeset, upsert, anti_join
from fundloom.operators.navs import NAV_KEY
from fundloom.operators.skew import skew_join
from fundloom.operators.terms import (
    OWN_CODE_CLAUSE,
    build_posting_clauses,
    build_valuation_clauses,
)
from fundloom.plans import increments, steps
from fundloom.session import materialize, has_small_inputs, materialize_if_expensive
from fundloom.sources.amendments import AmendmentTracker
from fundloom.sources.changes import ChangeFeed
from fundloom.sources.tables import create_empty_table
from fundloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

POSTING_KEY = ["tranche_id", "nav_date"]
VALUATION_KEY = ["portfolio_id", "nav_date"]

# Consumer names for the two change feeds. Posting also tags its NAV table writes with its name.
_POSTING, _VALUATION = "posting", "valuation"


def post_navs(
    store: Warehouse, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Post the NAVs in a date range, or all NAVs on the first run, and return those postings."""
    feed = ChangeFeed(store, "fund_navs", _POSTING)
    is_first_run = not store.has_written("tranche_valuations")
    date_range = {} if is_first_run else {"start": start, "end": end}
    tranches = store.read("tranches")
    opening_navs = _get_opening_navs(store, tranches, store.read("fund_navs"))
    if is_first_run:
        opening_navs = store.replace("opening_navs", opening_navs)
        store.replace("posting_clauses", build_posting_clauses(tranches))
        _invalidate_valuations(store)
    else:
        _begin_posting(store)
    postings = materialize(
        _compute_active_postings(
            store, tranches, store.read("fund_navs", **date_range), opening_navs
        )
    )
    posted_navs = valuation.get_posted_navs(postings, tranches)
    stored_navs = store.read(
        "fund_navs",
        valuation.get_tranches_with_own_code(tranches).toDF("fund_id"),
        **date_range,
    )
    store.merge_changed("fund_navs", posted_navs, stored_navs, _POSTING)
    # Write tranche_valuations last: other jobs treat its presence as the sign that posting is done.
    if is_first_run:
        store.append("tranche_valuations", postings)
        feed.commit()
    else:
        stored_postings = store.read("tranche_valuations", **date_range)
        store.merge_changed("tranche_valuations", postings, stored_postings)
    return postings


def ensure_posted(store: Warehouse) -> None:
    """Post all NAVs, unless postings are already stored."""
    if not store.has_written("tranche_valuations"):
        post_navs(store)


def sync_postings(store: Warehouse) -> DataFrame:
    """Insert, update and delete the postings affected by changed NAVs and terms.

    Returns the keys of the inserted postings.
    """
    ensure_posted(store)
    amendments = _begin_posting(store)
    feed = ChangeFeed(store, "fund_navs", _POSTING)
    tranches = store.read("tranches")
    inserted = create_empty_table(store.spark, "tranche_valuations")
    tranche_funds = tranches.select("tranche_id", "fund_id")
    repriced = skew_join(tranche_funds, feed.first_dates(), ["fund_id"], ["tranche_id"])
    affected_tranches, first_date = _get_affected_series(
        feed, repriced.drop("fund_id"), amendments
    )
    if first_date:
        terms = tranches.join(affected_tranches, "tranche_id")
        # Materialize for accurate size statistics, so Spark avoids shuffling the whole NAV table.
        funds = materialize(terms.groupBy("fund_id").agg(F.min("since").alias("since")))
        navs = _filter_since(
            store.read_series("fund_navs", funds, start=first_date), funds
        )
        stale_postings = _filter_since(
            store.read("tranche_valuations", start=first_date), affected_tranches
        )
        affected_from_start = terms.filter("since <= start_date")
        if not affected_from_start.isEmpty():
            store.merge(
                "opening_navs", _get_opening_navs(store, affected_from_start, navs)
            )
        target_postings = _filter_since(
            _compute_active_postings(store, terms, navs, store.read("opening_navs")),
            affected_tranches,
        )
        changes = materialize(
            compute_changeset(stale_postings, target_postings, POSTING_KEY)
        )
        posted_navs = valuation.get_posted_navs(changes, tranches, "is_gone")
        store.merge("fund_navs", posted_navs, "is_gone", _POSTING)
        inserted = store.merge("tranche_valuations", changes, "is_gone").filter(
            "is_new"
        )
    amendments.commit()
    feed.commit()
    return inserted.select(*POSTING_KEY)


def apply_retractions(store: Warehouse) -> None:
    """Delete the postings named by landed retraction files, and record their NAVs as withdrawn.

    The record retains the NAV value, because it may still be a tranche's opening NAV.
    """
    files = store.read("landed_files").filter("kind = 'retraction'")
    retractions = files.selectExpr(
        "subject AS fund_id", "business_date AS nav_date"
    ).dropna()
    new_retractions = anti_join(
        retractions.distinct(), store.read("withdrawn_navs"), NAV_KEY
    )
    nav_values = store.read_around("fund_navs", retractions).select(*NAV_KEY, "nav_acc")
    store.append("withdrawn_navs", new_retractions.join(nav_values, NAV_KEY, "left"))

    posting_keys = materialize_if_expensive(
        valuation.get_retracted_posting_keys(retractions, store.read("tranches"))
    )
    nav_keys = posting_keys.withColumnRenamed("tranche_id", "fund_id")
    for table_name, keys in (
        ("fund_navs", nav_keys),
        ("tranche_valuations", posting_keys),
    ):
        rows_to_delete = store.read_around(table_name, keys).join(
            keys, keys.columns, "left_semi"
        )
        store.delete(table_name, rows_to_delete, _POSTING)


def restate_valuations(store: Warehouse) -> DataFrame:
    """Recompute each portfolio from the first date affected by a changed posting or clause.

    Valuation resumes from the previous stored day and ends on the last stored day. Days before a
    postponed start date are deleted, as are all days of a portfolio left without terms or holdings.
    Returns the changed valuations, excluding deleted ones.
    """
    feed = ChangeFeed(store, "tranche_valuations", _VALUATION)
    holdings = store.read("holdings")
    restated = create_empty_table(store.spark, "portfolio_valuations")
    if not store.has_written("portfolio_valuations"):
        return restated
    amendments = _detect_valuation_amendments(store)
    amendments.begin()
    repriced = valuation.find_first_affected_dates(holdings, feed.first_dates())
    affected_portfolios, first_date = _get_affected_series(feed, repriced, amendments)
    if first_date:
        recent_valuations = store.read_series(
            "portfolio_valuations", affected_portfolios, start=day_before(first_date)
        )
        stale_valuations = _filter_since(recent_valuations, affected_portfolios)
        prior_day_valuations = recent_valuations.join(
            affected_portfolios, "portfolio_id"
        ).filter("nav_date = date_sub(since, 1)")
        end_dates = stale_valuations.groupBy("portfolio_id").agg(
            F.max("nav_date").alias("last_day")
        )
        terms = valuation.get_portfolio_terms(store.read("tranches"), holdings)
        resume_points = valuation.with_resume_points(
            terms.join(end_dates, "portfolio_id"), prior_day_valuations
        )
        target_valuations = _compute_history_from(
            store, resume_points, F.col("last_day")
        )
        changes = compute_changeset(stale_valuations, target_valuations, VALUATION_KEY)
        restated = store.merge("portfolio_valuations", changes, "is_gone").filter(
            "NOT is_gone"
        )
    amendments.commit()
    feed.commit()
    return restated.select(*valuation.VALUATION_COLUMNS)


def revalue(store: Warehouse) -> DataFrame:
    """Propagate all changes to the stored valuations, and return the restated rows."""
    sync_postings(store)
    return restate_valuations(store)


def may_be_stale(store: Warehouse) -> bool:
    """Return whether ``revalue`` could change any stored posting or valuation."""
    if store.has_written("tranche_valuations"):
        return True
    return store.has_written("portfolio_valuations") and (
        store.has_written("fund_navs")
        or _detect_posting_amendments(store).has_changes
        or _detect_valuation_amendments(store).has_changes
    )


def append_daily_valuations(store: Warehouse, as_of: date) -> None:
    """Append the daily valuations after each portfolio's last stored one and before ``as_of``."""
    feed = ChangeFeed(store, "tranche_valuations", _VALUATION)
    is_first_run = not store.has_written("portfolio_valuations")
    tranches = store.read("tranches")
    holdings = store.read("holdings")
    if is_first_run:
        store.replace("valuation_clauses", build_valuation_clauses(tranches, holdings))
        if not store.has_written("tranche_valuations"):
            store.replace("posting_clauses", build_posting_clauses(tranches))
    else:
        _detect_valuation_amendments(store).begin()
    terms = valuation.get_portfolio_terms(tranches, holdings)
    resume_points = valuation.with_resume_points(
        terms, store.read("portfolio_valuations")
    )
    pending = resume_points.filter(F.col("next_date") < as_of)
    store.append(
        "portfolio_valuations", _compute_history_from(store, pending, day_before(as_of))
    )
    if is_first_run:
        feed.commit()


def get_postings_for_report(store: Warehouse) -> DataFrame:
    """Return ``steps.get_current_postings``, warning if NAVs changed after the last posting."""
    has_stored_postings = store.has_written("tranche_valuations")
    if has_stored_postings and ChangeFeed(store, "fund_navs", _POSTING).has_changes:
        log.warning(
            "NAVs were written after the last posting. Run revalue_portfolios first."
        )
    return steps.get_current_postings(store)


def _detect_posting_amendments(store: Warehouse) -> AmendmentTracker:
    return AmendmentTracker(
        store, "posting_clauses", build_posting_clauses(store.read("tranches"))
    )


def _detect_valuation_amendments(store: Warehouse) -> AmendmentTracker:
    clauses = build_valuation_clauses(store.read("tranches"), store.read("holdings"))
    return AmendmentTracker(store, "valuation_clauses", clauses)


def _invalidate_valuations(store: Warehouse) -> None:
    """Force a recheck of all stored valuations, as no change feed covers unpersisted postings."""
    if store.has_written("valuation_clauses"):
        store.replace(
            "valuation_clauses", store.read("valuation_clauses").drop("value")
        )


def _begin_posting(store: Warehouse) -> AmendmentTracker:
    """Detect amended terms, and reconcile which tranches have postings in the NAV table.

    When a tranche is removed, or another tranche uses its code as a fund ID, its posted rows are
    deleted from that table so they aren't mistaken for fund NAVs. They are reinserted if the
    tranche regains its code.
    """
    amendments = _detect_posting_amendments(store)
    amendments.begin()
    tranche_ids = amendments.rows.filter(F.col("clause") == OWN_CODE_CLAUSE).select(
        "tranche_id"
    )
    if amendments.has_changes and not tranche_ids.isEmpty():
        postings = store.read_series("tranche_valuations", tranche_ids)
        posted_navs = valuation.postings_to_navs(postings)
        stored_navs = (
            store.read_series("fund_navs", posted_navs)
            .select(*posted_navs.columns)
            .intersect(posted_navs)
        )
        target_navs = valuation.get_posted_navs(postings, store.read("tranches"))
        store.merge(
            "fund_navs",
            compute_changeset(stored_navs, target_navs, NAV_KEY),
            "is_gone",
            _POSTING,
        )
    return amendments


def _get_affected_series(
    feed: ChangeFeed, repriced: DataFrame, amendments: AmendmentTracker
) -> tuple[DataFrame, date | None]:
    """Return the repriced or amended series, and the earliest ``since`` date among them."""
    if not (feed.has_changes or amendments.has_changes):
        return repriced, None
    combined = repriced.unionByName(amendments.first_dates())
    series = materialize(
        combined.groupBy(combined.columns[0]).agg(F.min("since").alias("since"))
    )
    return series, series.agg(F.min("since")).first()[0]


def _filter_since(df: DataFrame, series: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in ``series (key, since)``, each from its ``since`` date onward."""
    return df.join(series, series.columns[0]).filter("nav_date >= since").drop("since")


def _get_opening_navs(
    store: Warehouse, tranches: DataFrame, navs: DataFrame
) -> DataFrame:
    """Look up the tranches' start-date NAVs in ``navs``, then in the withdrawn NAVs, else null."""
    opening_keys = (
        tranches.selectExpr("fund_id", "start_date AS nav_date").dropna().distinct()
    )
    matched_navs = navs.select(*NAV_KEY, "nav_acc").join(
        opening_keys, NAV_KEY, "left_semi"
    )
    return opening_keys.join(
        upsert(store.read("withdrawn_navs"), matched_navs, NAV_KEY), NAV_KEY, "left"
    )


def _compute_active_postings(
    store: Warehouse, tranches: DataFrame, navs: DataFrame, opening_navs: DataFrame
) -> DataFrame:
    """Compute the postings for ``navs``, excluding withdrawn NAVs."""
    active_navs = anti_join(navs, store.read("withdrawn_navs"), NAV_KEY)
    return valuation.compute_tranche_postings(tranches, active_navs, opening_navs)


def _compute_history_from(
    store: Warehouse, resume_points: DataFrame, last_date: date | Column
) -> DataFrame:
    resume_points = materialize(resume_points)
    first_date = resume_points.agg(F.min("next_date")).first()[0]
    if first_date is None:
        return create_empty_table(store.spark, "portfolio_valuations")
    postings = steps.get_current_postings(store)
    if store.has_written("tranche_valuations") and not has_small_inputs(postings):
        postings = increments.read_postings_from(store, first_date)
    value_steps = valuation.compute_market_value_steps_from(
        resume_points, store.read("holdings"), postings
    )
    return valuation.compute_valuation_history(resume_points, value_steps, last_date)
