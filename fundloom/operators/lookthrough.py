"""Strategy allocations (mixes) over time for funds and, by look-through, for portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.functions.dates import OPEN_END_DATE
from fundloom.operators.merge import anti_join
from fundloom.operators.skew import fan_out_join, skew_join
from fundloom.session import materialize_if_expensive


def build_mix_timeline(
    mixes: DataFrame, funds: DataFrame, tranches: DataFrame
) -> DataFrame:
    """Return the mix of each fund and tranche code per date, as an array sorted by strategy."""
    fund_codes = funds.selectExpr("fund_id AS code", "fund_id")
    tranche_codes = anti_join(
        tranches.selectExpr("tranche_id AS code", "fund_id"), fund_codes, ["code"]
    )
    mix_arrays = mixes.groupBy("fund_id", "mix_date").agg(
        F.expr("sort_array(collect_list(struct(strategy, pct))) AS mix")
    )
    timeline = fan_out_join(
        fund_codes.unionByName(tranche_codes), mix_arrays, ["fund_id"], ["code"]
    )
    return timeline.select("code", "mix_date", "fund_id", "mix")


def compute_share_periods(mixes: DataFrame) -> DataFrame:
    """Return each non-zero strategy share with its validity period ``[share_from, share_until)``.

    A share expires when the fund reports a new share for that strategy, or any mix with a
    non-zero total, which supersedes the shares of all its strategies.
    """
    date_desc_window = Window.partitionBy("fund_id").orderBy(
        F.desc(F.unix_date("mix_date"))
    )
    same_day_window = date_desc_window.rangeBetween(0, 0)
    later_days_window = date_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    strategy_window = Window.partitionBy("fund_id", "strategy").orderBy("mix_date")
    return (
        mixes.withColumn("total", F.sum("pct").over(same_day_window))
        .withColumn(
            "restated",
            F.expr("min(if(total != 0, mix_date, NULL))").over(later_days_window),
        )
        .filter("pct IS NOT NULL")
        .withColumn("replaced", F.lead("mix_date").over(strategy_window))
        .filter("pct != 0")
        .selectExpr(
            "fund_id",
            "strategy",
            "pct",
            "mix_date AS share_from",
            f"least(restated, replaced, DATE '{OPEN_END_DATE}' + 1) AS share_until",
        )
    )


def compute_portfolio_mixes(weights: DataFrame, mixes: DataFrame) -> DataFrame:
    """Compute each portfolio's mix as the weighted sum of its funds' strategy shares.

    ``weights`` is the output of ``holdings.compute_fund_weights``. The result covers every
    rebalance date and every mix date of any fund the portfolio ever holds, for every strategy
    those funds ever list. Dates whose shares sum to 0 are dropped.
    """
    grids = materialize_if_expensive(_build_portfolio_grids(weights, mixes))
    snapshot_dates = grids.selectExpr(
        "portfolio_id",
        "dates",
        "rebalances",
        "posexplode(rebalances) AS (position, rebalance_date)",
    ).selectExpr(
        "portfolio_id",
        "rebalance_date",
        """filter(dates, day -> day >= rebalance_date
            AND (day >= get(rebalances, position + 1)) IS NOT TRUE) AS dates""",
    )
    nonzero_weights = weights.filter("weight != 0").select(
        "portfolio_id", "rebalance_date", "fund_id", "weight"
    )
    dated_weights = skew_join(
        nonzero_weights, snapshot_dates, ["portfolio_id", "rebalance_date"], ["fund_id"]
    )
    weighted_shares = (
        fan_out_join(
            dated_weights,
            compute_share_periods(mixes),
            ["fund_id"],
            ["portfolio_id", "rebalance_date"],
        )
        .filter("share_from <= element_at(dates, -1) AND share_until > rebalance_date")
        .selectExpr(
            "portfolio_id",
            "explode(filter(dates, day -> day >= share_from AND day < share_until)) AS mix_date",
            "strategy",
            "weight * pct AS pct",
        )
    )
    zero_shares = grids.selectExpr(
        "portfolio_id", "explode(dates) AS mix_date", "strategies"
    ).selectExpr(
        "portfolio_id", "mix_date", "explode(strategies) AS strategy", "0D AS pct"
    )
    return (
        weighted_shares.unionByName(zero_shares)
        .groupBy("portfolio_id", "mix_date", "strategy")
        .agg(F.sum("pct").alias("pct"))
        .withColumn(
            "total", F.sum("pct").over(Window.partitionBy("portfolio_id", "mix_date"))
        )
        .filter("total != 0")
        .drop("total")
    )


def _build_portfolio_grids(weights: DataFrame, mixes: DataFrame) -> DataFrame:
    """Collect each portfolio's sorted ``rebalances`` and ``dates``, and its ``strategies``."""
    portfolio_funds = weights.select("portfolio_id", "fund_id").distinct()
    fund_mixes = fan_out_join(portfolio_funds, mixes, ["fund_id"], ["portfolio_id"])
    events = fund_mixes.select("portfolio_id", "mix_date", "strategy").unionByName(
        weights.select("portfolio_id", "rebalance_date"), allowMissingColumns=True
    )
    return events.groupBy("portfolio_id").agg(
        *alias_columns(
            rebalances="sort_array(collect_set(rebalance_date))",
            dates="sort_array(collect_set(coalesce(mix_date, rebalance_date)))",
            strategies="collect_set(strategy)",
        )
    )
