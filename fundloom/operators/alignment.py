"""Align the weekly returns of a group's funds on the weeks common to all of them.

A group is a portfolio, a scheme or an allocation request. ``group_col`` names its key column, and
``members`` has one ``(group_col, fund_id)`` row per fund in the group.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.functions.dates import in_date_range
from fundloom.functions.numeric import zero_if_null
from fundloom.operators.series import (
    WEEKLY_NAV_SERIES,
    SeriesSpec,
    filter_by_funds,
    resample_navs_weekly,
)
from fundloom.operators.skew import fan_out_join, skew_join
from fundloom.session import materialize_if_expensive

COPULA_HISTORY_DAYS = 365

# Minimum number of weekly observations per fund for the copula and bootstrap tests.
COPULA_MIN_POINTS, BOOTSTRAP_MIN_POINTS = 2, 11


def member_series(group_col: str) -> SeriesSpec:
    """Return the series spec for weekly returns, partitioned by group and fund."""
    return SeriesSpec((group_col, "fund_id"), "week_date", "week_return")


def compute_common_week_returns(
    members: DataFrame, navs: DataFrame, group_col: str, min_points: int = 1
) -> DataFrame:
    """Compute each member's ``week_return`` between its group's common weeks; null for the first.

    Members with fewer than ``min_points`` weekly observations are dropped before the common weeks
    are determined.
    """
    weekly_navs = (
        resample_navs_weekly(filter_by_funds(navs, members))
        .withColumns(
            {
                "points": F.count("*").over(WEEKLY_NAV_SERIES.whole),
                "point_no": F.row_number().over(WEEKLY_NAV_SERIES.in_order),
            }
        )
        .filter(f"points >= {min_points}")
    )
    member_navs = materialize_if_expensive(
        fan_out_join(
            members.select(group_col, "fund_id"), weekly_navs, ["fund_id"], [group_col]
        )
    )

    # Each member has exactly one row with point_no = 1, so counting those gives the member count.
    common_weeks = (
        member_navs.groupBy(group_col, "week_date")
        .agg(*alias_columns(present="count(*)", starting="count_if(point_no = 1)"))
        .withColumn("members", F.sum("starting").over(Window.partitionBy(group_col)))
        .filter("present = members")
    )
    week_return = (
        member_series(group_col).of("nav_acc").past_return().alias("week_return")
    )
    aligned = skew_join(
        member_navs, common_weeks, [group_col, "week_date"], ["fund_id"]
    )
    return aligned.select(group_col, "fund_id", "week_date", week_return)


def zero_first_week_returns(returns: DataFrame, series: SeriesSpec) -> DataFrame:
    """Fill the first week's null return with 0, and drop series that have no other week."""
    with_counts = returns.withColumn(
        "_returns", F.count(series.value).over(series.whole)
    )
    return (
        with_counts.filter("_returns > 0")
        .drop("_returns")
        .withColumn(series.value, zero_if_null(series.value))
    )


def prepare_copula_returns(
    members: DataFrame, navs: DataFrame, group_col: str, as_of: date
) -> DataFrame:
    """Build the copula test input: the trailing year's common-week returns, starting with 0."""
    recent_navs = navs.filter(
        in_date_range("nav_date", as_of - timedelta(COPULA_HISTORY_DAYS), as_of)
    )
    returns = compute_common_week_returns(
        members, recent_navs, group_col, COPULA_MIN_POINTS
    )
    return zero_first_week_returns(returns, member_series(group_col))


def prepare_bootstrap_returns(
    members: DataFrame, navs: DataFrame, group_col: str
) -> DataFrame:
    """Build the bootstrap test input: all common-week returns of members with a negative return."""
    return (
        compute_common_week_returns(members, navs, group_col, BOOTSTRAP_MIN_POINTS)
        .withColumn("worst", F.min("week_return").over(member_series(group_col).whole))
        .filter("worst < 0 AND week_return IS NOT NULL")
        .drop("worst")
    )
