"""Portfolio holdings transformations.

A snapshot is the set of holdings for one portfolio and rebalance date. Each snapshot fully replaces
the previous one, so a tranche missing from it has been sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.functions.dates import OPEN_END_DATE
from fundloom.operators.merge import keep_last_per_key
from fundloom.operators.series import SeriesSpec
from fundloom.operators.skew import skew_join
from fundloom.session import materialize_if_expensive
from fundloom.settings import CASH

SNAPSHOT_KEY = ["portfolio_id", "rebalance_date"]

_SNAPSHOT_SERIES = SeriesSpec(("portfolio_id",), "rebalance_date", "rebalance_date")
_POSITION_SERIES = SeriesSpec(
    ("portfolio_id", "tranche_id"), "rebalance_date", "amount"
)


def aggregate_snapshot_lines(holdings: DataFrame) -> DataFrame:
    """Return one row per snapshot and tranche, with the sum of its non-null amounts."""
    grouped = holdings.dropna(subset=SNAPSHOT_KEY).groupBy(*SNAPSHOT_KEY, "tranche_id")
    return grouped.agg(F.sum("amount").alias("amount"))


def get_snapshot_periods(holdings: DataFrame) -> DataFrame:
    """Return each snapshot with its ``snapshot_no`` and the next snapshot's date, ``next_date``."""
    window = _SNAPSHOT_SERIES.in_order
    return (
        holdings.select(*SNAPSHOT_KEY)
        .dropna()
        .distinct()
        .withColumns(
            {
                "snapshot_no": F.row_number().over(window),
                "next_date": F.lead("rebalance_date").over(window),
            }
        )
    )


def get_latest_snapshot(holdings: DataFrame) -> DataFrame:
    """Return the aggregated lines of each portfolio's latest snapshot."""
    latest = holdings.groupBy("portfolio_id").agg(
        F.max("rebalance_date").alias("rebalance_date")
    )
    return aggregate_snapshot_lines(
        skew_join(holdings, latest, SNAPSHOT_KEY, ["holding_id"], "left_semi")
    )


def with_fund_ids(
    lines: DataFrame, tranches: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``fund_id`` to each snapshot line. Unmatched lines are kept only in a left join."""
    fund_lookup = tranches.select("tranche_id", "fund_id").dropna()
    return skew_join(lines, fund_lookup, ["tranche_id"], SNAPSHOT_KEY, how)


def get_current_funds(holdings: DataFrame, tranches: DataFrame) -> DataFrame:
    """Return the distinct ``(portfolio_id, fund_id)`` pairs in the latest snapshots."""
    return (
        with_fund_ids(get_latest_snapshot(holdings), tranches)
        .select("portfolio_id", "fund_id")
        .distinct()
    )


def explode_scheme_members(schemes: DataFrame, *columns: str) -> DataFrame:
    """Explode proposed portfolios into ``(scheme_id, *columns, fund_id, amount)`` member rows."""
    return schemes.selectExpr("scheme_id", *columns, "inline(members)")


def compute_holding_periods(holdings: DataFrame) -> DataFrame:
    """Return the periods of consecutive snapshots in which a tranche has a non-null amount.

    An amount of 0 counts as held. ``start_date`` is inclusive and ``end_date`` is exclusive.
    """
    positions = aggregate_snapshot_lines(holdings).dropna()
    return (
        skew_join(
            positions, get_snapshot_periods(holdings), SNAPSHOT_KEY, ["tranche_id"]
        )
        .withColumn(
            "run", F.col("snapshot_no") - F.row_number().over(_POSITION_SERIES.in_order)
        )
        .groupBy("portfolio_id", "tranche_id", "run")
        .agg(
            *alias_columns(
                start_date="min(rebalance_date)",
                end_date=f"max(coalesce(next_date, DATE '{OPEN_END_DATE}'))",
            )
        )
        .drop("run")
    )


def build_holdings_overview(
    holdings: DataFrame, tranches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return each portfolio's current tranches with their details, amount and latest posted NAV."""
    current_positions = get_latest_snapshot(holdings).filter(
        F.col("tranche_id") != CASH
    )
    posted_navs = postings.selectExpr(
        "tranche_id", "nav_date AS latest_nav_date", "tranche_nav AS latest_nav"
    )
    details = tranches.select(
        "tranche_id", "fund_id", "tranche_name", "start_date"
    ).join(
        keep_last_per_key(posted_navs, ["tranche_id"], "latest_nav_date"),
        "tranche_id",
        "left",
    )
    return skew_join(
        current_positions, details, ["tranche_id"], ["portfolio_id"]
    ).select(
        "portfolio_id",
        "tranche_id",
        "rebalance_date",
        "fund_id",
        "tranche_name",
        "start_date",
        "amount",
        "latest_nav_date",
        "latest_nav",
    )


def build_holdings_timeline(holdings: DataFrame, tranches: DataFrame) -> DataFrame:
    """Aggregate each snapshot's amounts by tranche and by fund, as indicated by ``level``.

    Cash keeps its own code. Amounts with no tranche or fund code fall back to the portfolio ID.
    """
    fund_code_sql = f"if(tranche_id = '{CASH}', tranche_id, fund_id)"
    return (
        with_fund_ids(aggregate_snapshot_lines(holdings), tranches, "left")
        .selectExpr(
            "*",
            f"stack(2, 'tranche', tranche_id, 'fund', {fund_code_sql}) AS (level, code)",
        )
        .groupBy(*SNAPSHOT_KEY, "level", F.expr("coalesce(code, portfolio_id) AS code"))
        .agg(F.expr("coalesce(sum(amount), 0) AS amount"))
    )


def compute_fund_weights(holdings: DataFrame, tranches: DataFrame) -> DataFrame:
    """Compute each fund's ``amount`` and ``weight`` within every snapshot.

    Cash and unknown tranches are excluded from all sums. The weight is null if the total is 0.
    """
    amounts = materialize_if_expensive(
        with_fund_ids(aggregate_snapshot_lines(holdings), tranches)
        .groupBy(*SNAPSHOT_KEY, "fund_id")
        .agg(F.expr("coalesce(sum(amount), 0) AS amount"))
    )
    totals = amounts.groupBy(*SNAPSHOT_KEY).agg(F.sum("amount").alias("total"))
    return skew_join(amounts, totals, SNAPSHOT_KEY, ["fund_id"]).selectExpr(
        *SNAPSHOT_KEY, "fund_id", "amount", "try_divide(amount, total) AS weight"
    )
