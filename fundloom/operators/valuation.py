"""Compute tranche values from fund NAVs, then each portfolio's fees, assets and NAV.

Fees are cumulative balances: each valuation recomputes the accrual since the portfolio's start
date using the latest fee base.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.functions.arrays import scan
from fundloom.functions.dates import date_sequence
from fundloom.operators.holdings import (
    SNAPSHOT_KEY,
    aggregate_snapshot_lines,
    get_snapshot_periods,
)
from fundloom.operators.merge import keep_last_per_key, anti_join
from fundloom.operators.navs import UPLOADED
from fundloom.operators.series import SeriesSpec, asof_join, pack
from fundloom.operators.skew import fan_out_join, repartition_by_key, skew_join
from fundloom.session import materialize, materialize_if_expensive
from fundloom.settings import CASH

FEES = ("manage_fee", "custodian_fee", "admin_fee", "storage_fee")
DEFAULT_DAY_COUNT = 365

VALUATION_COLUMNS = (
    "portfolio_id",
    "nav_date",
    "shares",
    "market_value",
    "cash",
    *FEES,
    "other_fee",
    "gross_assets",
    "net_assets",
    "nav",
)

# Sum value deltas as decimals so that selling every position leaves exactly 0.
_MONEY_TYPE = "decimal(26, 4)"

_FEE_TERMS = (
    "start_date",
    "day_count",
    *[f"{fee}_{term}" for fee in FEES for term in ("rate", "on_assets")],
)
_DAY_COLUMNS = (
    "nav_date",
    "shares",
    "prior_shares",
    "cash",
    "other_fee",
    "market_value",
)

_MARKET_VALUE_SERIES = SeriesSpec(("portfolio_id",), "nav_date", "market_value")
_POSTING_SERIES = SeriesSpec(("tranche_id",), "nav_date", "value")


def compute_tranche_postings(
    tranches: DataFrame, navs: DataFrame, nav_history: DataFrame | None = None
) -> DataFrame:
    """Compute each active tranche's NAV, shares and market value for every NAV of its fund.

    ``tranche_nav`` is 1 on the tranche's start date, and always null if the fund has no NAV on that
    exact date. A tranche whose ID equals its fund ID uses the fund's NAV without rebasing. Shares
    come from the latest manual adjustment, falling back to the confirmed shares. If ``navs`` is a
    subset of all NAVs, ``nav_history`` must include the NAVs on the start dates.
    """
    nav_history = navs if nav_history is None else nav_history
    navs = navs.select("fund_id", "nav_date", "nav", "nav_acc")
    terms = tranches.selectExpr(
        "tranche_id",
        "fund_id",
        "start_date",
        "end_date",
        "shares_confirmed",
        "filter(adjustments, entry -> entry.shares IS NOT NULL) AS entries",
    )
    opening_navs = nav_history.selectExpr(
        "fund_id", "nav_date AS start_date", "nav_acc AS opening"
    )
    terms_with_opening = skew_join(
        terms, opening_navs, ["fund_id", "start_date"], ["tranche_id"], "left"
    )
    manual_shares = (
        "array_max(filter(entries, entry -> entry.entry_date <= nav_date)).shares"
    )
    return (
        fan_out_join(
            materialize_if_expensive(terms_with_opening),
            navs,
            ["fund_id"],
            ["tranche_id"],
        )
        .filter("nav_date >= start_date AND (end_date IS NULL OR nav_date <= end_date)")
        .selectExpr(
            "tranche_id",
            "nav_date",
            "if(tranche_id = fund_id, nav_acc, try_divide(nav_acc, opening)) AS tranche_nav",
            f"coalesce({manual_shares}, shares_confirmed) AS shares",
            "nav AS unit_nav",
        )
        .selectExpr("*", "round(shares * unit_nav * 100) / 100 AS market_value")
    )


def get_tranches_with_own_code(tranches: DataFrame) -> DataFrame:
    """Return the ``tranche_id`` values that no tranche uses as its ``fund_id``.

    A code referenced as a ``fund_id`` belongs to that fund. Excluding these codes ensures that
    posted rows never overwrite a source NAV and are never treated as one.
    """
    fund_codes = tranches.selectExpr("fund_id AS tranche_id").distinct()
    return anti_join(tranches.select("tranche_id"), fund_codes, ["tranche_id"])


def get_posted_navs(
    postings: DataFrame, tranches: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the postings of tranches that have their own code, in the NAV table schema."""
    return postings_to_navs(
        postings.join(get_tranches_with_own_code(tranches), "tranche_id", "left_semi"),
        *extra_cols,
    )


def postings_to_navs(postings: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert postings to the NAV table schema, passing ``extra_cols`` through."""
    return postings.selectExpr(
        "tranche_id AS fund_id",
        "nav_date",
        "tranche_nav AS nav",
        "tranche_nav AS nav_acc",
        f"{UPLOADED} AS source_mark",
        *extra_cols,
    )


def get_retracted_posting_keys(requests: DataFrame, tranches: DataFrame) -> DataFrame:
    """The ``(tranche_id, nav_date)`` that requests ``(fund_id, nav_date)`` withdraw."""
    retracted_keys = requests.select("fund_id", "nav_date").dropna().distinct()
    tranche_funds = tranches.select("tranche_id", "fund_id")
    return fan_out_join(
        tranche_funds, retracted_keys, ["fund_id"], ["tranche_id"]
    ).drop("fund_id")


def compute_market_value_steps(holdings: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute each portfolio's ``market_value`` on every date on which it can change.

    A held tranche is valued at its latest posting, or 0 if it has none. Purchases, sales and the
    postings between them each produce a delta, and their running sum gives the market value.
    """
    snapshot_periods = get_snapshot_periods(holdings)
    ownership_periods = materialize_if_expensive(
        _get_ownership_periods(holdings, snapshot_periods)
    )
    trades = ownership_periods.selectExpr(
        "portfolio_id", "stack(2, bought_on, 1, sold_on, -1) AS (nav_date, bought)"
    )
    rebalances = snapshot_periods.selectExpr(
        "portfolio_id", "rebalance_date AS nav_date", "rebalance_date"
    )
    return (
        _compute_value_deltas(ownership_periods, postings)
        .unionByName(trades, allowMissingColumns=True)
        .unionByName(rebalances, allowMissingColumns=True)
        .filter("nav_date IS NOT NULL")
        .groupBy("portfolio_id", "nav_date")
        .agg(
            *alias_columns(
                rebalance_date="max(rebalance_date)",
                bought="coalesce(sum(bought), 0)",
                gain="coalesce(sum(gain), 0)",
            )
        )
        .select(
            "portfolio_id",
            "nav_date",
            *alias_columns(
                snapshot_date=_MARKET_VALUE_SERIES.carried("rebalance_date"),
                tranches_held=F.sum("bought").over(_MARKET_VALUE_SERIES.so_far),
                market_value=F.sum("gain")
                .over(_MARKET_VALUE_SERIES.so_far)
                .cast("double"),
            ),
        )
    )


def _get_ownership_periods(
    holdings: DataFrame, snapshot_periods: DataFrame
) -> DataFrame:
    """Return each position's purchase dates with the next sale date, or null if still held."""
    non_cash_holdings = holdings.filter(F.col("tranche_id") != CASH).select(
        *SNAPSHOT_KEY, "tranche_id"
    )
    boundaries = (
        "sort_array(array_except(starts, ends)), sort_array(array_except(ends, starts))"
    )
    position_key = ("portfolio_id", "tranche_id")
    return (
        skew_join(non_cash_holdings, snapshot_periods, SNAPSHOT_KEY, ["tranche_id"])
        .groupBy(*position_key)
        .agg(
            *alias_columns(
                starts="collect_set(rebalance_date)", ends="collect_set(next_date)"
            )
        )
        .selectExpr(
            *position_key, f"inline(arrays_zip({boundaries})) AS (bought_on, sold_on)"
        )
    )


def _compute_value_deltas(
    ownership_periods: DataFrame, postings: DataFrame
) -> DataFrame:
    """Compute value deltas within each ownership period, from 0 before purchase to 0 at sale.

    Each tranche's postings are packed into one row of arrays before the join. The array size is
    bounded by the number of calendar days.
    """
    values = postings.selectExpr(
        "tranche_id", "nav_date", "coalesce(market_value, 0D) AS value"
    )
    valid_values = values.filter("nav_date IS NOT NULL AND NOT isnan(value - value)")
    series = pack(valid_values, _POSTING_SERIES, "dates", "values")
    count_at_purchase = "size(filter(dates, day -> day <= bought_on))"
    count_before_sale = (
        "if(sold_on IS NULL, size(dates), size(filter(dates, day -> day < sold_on)))"
    )
    period_dates = "concat(array(bought_on), slice(dates, earlier + 1, unsold - earlier), array(sold_on))"
    period_values = (
        "slice(concat(array(0D), values), earlier + 1, unsold - earlier + 1)"
    )
    changes = "arrays_zip(days, concat(worths, array(0D)), concat(array(0D), worths))"
    delta = f"CAST(worth AS {_MONEY_TYPE}) - CAST(prior AS {_MONEY_TYPE})"
    return (
        fan_out_join(ownership_periods, series, ["tranche_id"], ["portfolio_id"])
        .select(
            "*", *alias_columns(earlier=count_at_purchase, unsold=count_before_sale)
        )
        .select("portfolio_id", *alias_columns(days=period_dates, worths=period_values))
        .selectExpr("portfolio_id", f"inline({changes}) AS (nav_date, worth, prior)")
        .filter("worth != prior")
        .select("portfolio_id", "nav_date", *alias_columns(gain=delta))
    )


def compute_market_value_steps_from(
    resume_points: DataFrame, holdings: DataFrame, postings: DataFrame
) -> DataFrame:
    """Compute market value steps for the portfolios in ``resume_points``, valid from ``next_date``.

    Snapshots superseded by that date, and all but the latest of each tranche's earlier postings,
    are dropped before any shuffle. The cost of adding a day therefore scales with current holdings.
    """
    resume_dates = resume_points.selectExpr("portfolio_id", "next_date AS since")
    active_snapshots = (
        get_snapshot_periods(holdings)
        .join(resume_dates, "portfolio_id")
        .filter("next_date <= since IS NOT TRUE")
    )
    active_holdings = skew_join(
        holdings, active_snapshots, SNAPSHOT_KEY, ["holding_id"]
    )
    effective_date = F.greatest("rebalance_date", "since").alias("rebalance_date")
    effective_holdings = materialize(
        active_holdings.select("portfolio_id", effective_date, "tranche_id")
    )
    first_day = F.lit(resume_dates.agg(F.min("since")).first()[0]).cast("date")
    values = postings.select("tranche_id", "nav_date", "market_value")
    opening_values = keep_last_per_key(
        values.filter(F.col("nav_date") < first_day), ["tranche_id"], "nav_date"
    )
    return compute_market_value_steps(
        effective_holdings,
        opening_values.union(values.filter(F.col("nav_date") >= first_day)),
    )


def find_first_affected_dates(
    holdings: DataFrame, changed_tranches: DataFrame
) -> DataFrame:
    """Find the first date, ``since``, on which changed postings affect each portfolio's holdings.

    ``changed_tranches`` gives the date ``since`` which each ``tranche_id`` has changed postings.
    """
    non_cash_holdings = holdings.filter(F.col("tranche_id") != CASH)
    return (
        skew_join(non_cash_holdings, changed_tranches, ["tranche_id"], ["holding_id"])
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min("since").alias("since"))
        .join(get_snapshot_periods(holdings), SNAPSHOT_KEY)
        .filter("next_date <= since IS NOT TRUE")
        .groupBy("portfolio_id")
        .agg(F.min(F.greatest("since", "rebalance_date")).alias("since"))
    )


def find_days_to_restate(
    valuations: DataFrame,
    holdings: DataFrame,
    postings: DataFrame,
    new_postings: DataFrame,
) -> DataFrame:
    """Return each portfolio's stored valuation dates, from the first affected by a new posting.

    The ``new_postings`` column counts the held tranches whose latest posting is new, and
    ``stored_nav`` is the currently stored NAV. The count reuses the market value calculation, with
    new postings valued at 1 and all others at 0.
    """
    new_flags = new_postings.selectExpr("tranche_id", "nav_date", "1D AS market_value")
    # The larger of two values for the same date is used, so a union is enough and avoids a join.
    flagged_postings = postings.selectExpr(
        "tranche_id", "nav_date", "0D AS market_value"
    ).union(new_flags)
    counts = materialize(
        compute_market_value_steps(holdings, flagged_postings).selectExpr(
            "portfolio_id", "nav_date", "bigint(market_value) AS new_postings"
        )
    )
    affected_days = counts.filter("new_postings > 0")
    first_affected = affected_days.groupBy("portfolio_id").agg(
        F.min("nav_date").alias("since")
    )
    stored_navs = valuations.selectExpr("portfolio_id", "nav_date", "nav AS stored_nav")
    candidate_days = (
        stored_navs.join(first_affected, "portfolio_id")
        .filter("nav_date >= since")
        .drop("since")
    )
    return (
        asof_join(candidate_days, counts, ["portfolio_id"], "nav_date")
        .withColumn(
            "reached", F.max("new_postings").over(_MARKET_VALUE_SERIES.so_far) > 0
        )
        .filter("reached")
        .drop("reached")
    )


def forward_fill_market_values(value_steps: DataFrame, last_day: date) -> DataFrame:
    """Forward-fill market value steps to every calendar day through ``last_day``."""
    step_end = F.least(
        F.date_sub(F.lead("nav_date").over(_MARKET_VALUE_SERIES.in_order), 1),
        F.lit(last_day),
    )
    days = F.explode(date_sequence("nav_date", "until"))
    return (
        value_steps.withColumn("until", step_end)
        .withColumn("nav_date", days)
        .drop("until")
    )


def get_portfolio_terms(tranches: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return each portfolio's fee terms and opening balances from the tranche with the same ID."""
    terms = tranches.filter("start_date IS NOT NULL").selectExpr(
        "tranche_id AS portfolio_id",
        "start_date",
        f"coalesce(nullif(day_count, 0), {DEFAULT_DAY_COUNT}) AS day_count",
        "coalesce(shares_confirmed, 0) AS opening_shares",
        "coalesce(invest_amount, 0) AS opening_cash",
        "adjustments",
        *[f"coalesce({fee}_rate, 0) AS {fee}_rate" for fee in FEES],
        *[f"coalesce({fee}_mode, 0) != 0 AS {fee}_on_assets" for fee in FEES],
    )
    return terms.join(
        holdings.select("portfolio_id").distinct(), "portfolio_id", "left_semi"
    )


def _select_prior_balances(valuations: DataFrame) -> DataFrame:
    return valuations.selectExpr(
        "portfolio_id",
        "nav_date",
        "shares AS prior_shares",
        "cash AS prior_cash",
        "net_assets AS prior_net_assets",
    )


def _default_to_opening_balances(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "prior_shares": F.coalesce("prior_shares", "opening_shares"),
            "prior_cash": F.coalesce("prior_cash", "opening_cash"),
            "prior_net_assets": F.coalesce("prior_net_assets", "opening_cash"),
        }
    )


def with_resume_points(terms: DataFrame, valuations: DataFrame) -> DataFrame:
    """Add the ``next_date`` to value, and its prior balances, to the portfolio terms.

    ``next_date`` is the calendar day after the last stored valuation, or the portfolio's start date
    if there is none.
    """
    latest_balances = keep_last_per_key(
        _select_prior_balances(valuations), ["portfolio_id"], "nav_date"
    )
    return (
        _default_to_opening_balances(
            terms.join(latest_balances, "portfolio_id", "left")
        )
        .withColumn("next_date", F.expr("coalesce(date_add(nav_date, 1), start_date)"))
        .drop("nav_date")
    )


def with_prior_balances(
    days: DataFrame, terms: DataFrame, valuations: DataFrame
) -> DataFrame:
    """Add the terms and the balances of the last valuation strictly before each ``nav_date``."""
    prior_balances = asof_join(
        days,
        _select_prior_balances(valuations),
        ["portfolio_id"],
        "nav_date",
        strict=True,
    )
    return _default_to_opening_balances(
        prior_balances.join(terms.drop("adjustments"), "portfolio_id")
    )


def _accrued_fee_sql(
    fee: str, asset_base: str, share_base: str, day: str = "nav_date"
) -> str:
    """Build SQL for a fee accrued since the start date, given SQL for its asset and share bases."""
    base = f"if({fee}_on_assets, {asset_base}, {share_base})"
    return f"{fee}_rate * {base} * (datediff({day}, start_date) + 1) / day_count"


def _fee_coefficients_sql(prefix: str = "") -> list[str]:
    """Build SQL for the two coefficients of the day-to-day linear recurrence for net assets.

    ``prefix`` qualifies the references to per-day columns.
    """

    def total_fees_sql(asset_base: str, share_base: str) -> str:
        return " + ".join(
            _accrued_fee_sql(fee, asset_base, share_base, f"{prefix}nav_date")
            for fee in FEES
        )

    assets = f"{prefix}market_value + {prefix}cash - {prefix}other_fee"
    return [
        f"{assets} - ({total_fees_sql('0', prefix + 'prior_shares')}) AS before_asset_fees",
        f"{total_fees_sql('1', '0')} AS asset_fee_share",
    ]


def _net_assets(prior: Column, day: Column | DataFrame) -> Column:
    return day["before_asset_fees"] - day["asset_fee_share"] * prior


def compute_valuations(days: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute valuations from each day's terms, prior balances, shares, cash and market value."""
    fee_exprs = [
        f"{_accrued_fee_sql(fee, 'prior_net_assets', 'prior_shares')} AS {fee}"
        for fee in FEES
    ]
    days = days.selectExpr(
        "*", *_fee_coefficients_sql(), *fee_exprs, "market_value + cash AS gross_assets"
    )
    return (
        days.withColumn("net_assets", _net_assets(F.col("prior_net_assets"), days))
        .selectExpr("*", "coalesce(try_divide(net_assets, shares), 0) AS nav")
        .select(*extra_cols, *VALUATION_COLUMNS)
    )


def value_requested_dates(
    requests: DataFrame,
    terms: DataFrame,
    value_steps: DataFrame,
    valuations: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Value portfolios on the requested dates, each based on the preceding stored valuation.

    A request is ``(portfolio_id, nav_date, shares, cash, other_fee)``. The last three override the
    prior balances unless they are null; overridden shares don't change that day's fees. Portfolio
    dates are deduplicated before the lookup, and ``extra_cols`` are passed through.
    """
    join_keys = ["portfolio_id", "nav_date"]
    market_values = value_steps.select(*join_keys, "market_value")
    distinct_days = requests.select(*join_keys).dropna().distinct()
    requested_values = asof_join(
        distinct_days, market_values, ["portfolio_id"], "nav_date"
    )
    days = skew_join(
        requests,
        with_prior_balances(requested_values, terms, valuations),
        join_keys,
        requests.columns,
    )
    balances = {name: F.coalesce(name, f"prior_{name}") for name in ("shares", "cash")}
    return compute_valuations(
        days.fillna(0, ["market_value", "other_fee"]).withColumns(balances), *extra_cols
    )


def compute_valuation_history(
    resume_points: DataFrame, value_steps: DataFrame, last_day: date | Column
) -> DataFrame:
    """Value each portfolio on every calendar day from its resume point through ``last_day``.

    Resuming from a stored valuation gives exactly the same results as a full recompute. Daily data
    is held in arrays, bounded by the number of calendar days, so it is never sorted or shuffled.
    """
    step_arrays = (
        value_steps.filter("nav_date IS NOT NULL")
        .groupBy("portfolio_id")
        .agg(
            *alias_columns(
                steps="sort_array(collect_list(struct(nav_date, market_value)))"
            )
        )
    )
    pending = resume_points.withColumn(
        "span", F.datediff(F.lit(last_day), "next_date") + 1
    ).filter("span > 0")
    portfolios = repartition_by_key(pending, "portfolio_id").join(
        step_arrays, "portfolio_id", "left"
    )
    return compute_valuations(
        _compute_recursive_net_assets(_build_daily_arrays(portfolios))
    )


def _build_daily_arrays(portfolios: DataFrame) -> DataFrame:
    """Return each portfolio's fee terms and a ``days`` array of daily balances and market values.

    The array has ``span`` elements. If a date has several adjustments, only the first is used.
    """
    sorted_entries = """sort_array(transform(coalesce(adjustments, array()), (entry, place) ->
        struct(datediff(entry.entry_date, next_date) AS day, place AS place, entry AS entered)))"""
    deduplicated_entries = "filter(entries, (e, i) -> e.day >= 0 AND NOT e.day <=> get(entries, i - 1).day)"
    market_values = """transform(coalesce(steps, array()), step -> struct(
        datediff(step.nav_date, next_date) AS day, coalesce(step.market_value, 0D) AS value))"""
    other_fees = """flatten(transform(entries, e -> array(
        struct(e.day AS day, coalesce(e.entered.other_fee, 0D) AS value),
        struct(e.day + 1 AS day, 0D AS value))))"""

    def daily_balance_sql(name: str) -> str:
        adjustments = (
            f"transform(entries, e -> struct(e.day AS day, e.entered.{name} AS value))"
        )
        return _forward_fill_sql(
            f"prior_{name}", f"filter({adjustments}, e -> e.value IS NOT NULL)"
        )

    daily_arrays = alias_columns(
        nav_date="transform(sequence(0, span - 1), i -> date_add(next_date, i))",
        shares=daily_balance_sql("shares"),
        cash=daily_balance_sql("cash"),
        other_fee=_forward_fill_sql("0D", other_fees),
        market_value=_forward_fill_sql("0D", market_values),
    )
    portfolio_cols = ("portfolio_id", *_FEE_TERMS, "prior_net_assets")
    return (
        portfolios.withColumn("entries", F.expr(sorted_entries))
        .withColumn("entries", F.expr(deduplicated_entries))
        .select(*portfolio_cols, "span", "prior_shares", *daily_arrays)
        .withColumn(
            "prior_shares",
            F.expr("slice(concat(array(prior_shares), shares), 1, span)"),
        )
        .select(*portfolio_cols, F.arrays_zip(*_DAY_COLUMNS).alias("days"))
    )


def _forward_fill_sql(initial_value: str, changes: str) -> str:
    """Build SQL that forward-fills sorted ``(day, value)`` changes over ``span`` days."""
    return f"""flatten(zip_with(
        concat(array(struct(0 AS day, {initial_value} AS value)), {changes}), {changes},
        (this, next) -> array_repeat(
            this.value, greatest(least(next.day, span) - greatest(this.day, 0), 0))))"""


def _compute_recursive_net_assets(portfolios: DataFrame) -> DataFrame:
    """Explode ``days`` into one row per day, with the previous day's net assets.

    ``prior_net_assets`` is computed by scanning the array. A window function won't work because
    the closed form of the recurrence divides by a product that underflows.
    """
    coefficients = (
        f"transform(days, day -> struct({', '.join(_fee_coefficients_sql('day.'))}))"
    )
    prior_net_assets = F.slice(
        scan("parts", F.col("prior_net_assets"), _net_assets), 1, F.size("days")
    )
    portfolio_cols = ("portfolio_id", *_FEE_TERMS)
    return (
        portfolios.withColumn("parts", F.expr(coefficients))
        .withColumn("prior_net_assets", prior_net_assets)
        .selectExpr(
            *portfolio_cols,
            "inline(arrays_zip(days, prior_net_assets)) AS (day, prior_net_assets)",
        )
        .select(*portfolio_cols, "prior_net_assets", "day.*")
    )
