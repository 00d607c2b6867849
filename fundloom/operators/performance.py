"""Return and risk statistics of NAV series, and the strategy indices built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.functions.numeric import (
    DAYS_PER_YEAR,
    simple_return,
    finite_or_null,
    zero_if_null,
    positive_or_null,
    annualized_return,
)
from fundloom.operators.series import (
    NAV_SERIES,
    SeriesSpec,
    points,
    get_last_row_per_week,
)

WEEKS_PER_YEAR = 50
REPORT_RISK_FREE_RATE = 0.02

# The fund master stores its statistics to four decimal places and uses its own risk-free rate.
STORED_RISK_FREE_RATE = 0.03
STORED_DECIMALS = 4
FUND_STATISTICS = (
    "latest_nav_date",
    "latest_nav_acc",
    "annual_return",
    "max_drawdown",
    "sharpe",
)

STRATEGY_INDEX_SERIES = SeriesSpec(("strategy",), "week_date", "index_value")


def compute_performance_statistics(
    df: DataFrame,
    series: SeriesSpec,
    periods_per_year: int = WEEKS_PER_YEAR,
    risk_free_rate: float = REPORT_RISK_FREE_RATE,
) -> DataFrame:
    """Compute return and risk statistics for each series of positive values.

    The first row counts as a period with a return of 0. ``longest_underwater`` is the maximum
    number of periods between two peaks or after the last one, or the total number of periods if
    the series never recovers to its first value. ``periods``, ``start_date`` and ``end_date``
    describe the range covered. Undefined statistics are null.
    """
    value_col = series.value
    annualization_factor = periods_per_year**0.5
    aggregates = (
        _with_period_metrics(df, series)
        .groupBy(*series.keys)
        .agg(
            *alias_columns(
                periods="count(*)",
                start_date=f"min({series.date})",
                end_date=f"max({series.date})",
                final_value=f"max_by({value_col} / opening, {series.date})",
                min_value=f"min({value_col} / opening)",
                ann_vol=f"stddev_samp(gain) * {annualization_factor}D",
                downside_vol=f"stddev_samp(gain) FILTER (WHERE gain < 0) * {annualization_factor}D",
                max_drawdown=f"min({value_col} / peak - 1)",
                peaks=f"count_if({value_col} = peak)",
                longest_gap=f"max(since_peak - 1) FILTER (WHERE {value_col} = peak OR is_last)",
                mean_gain="avg(gain) FILTER (WHERE gain > 0)",
                mean_loss="-avg(gain) FILTER (WHERE gain < 0)",
                win_ratio="count_if(gain >= 0) / count(*)",
                best_period="max(gain)",
                worst_period="min(gain)",
                best_month="greatest(max(month_gain), 0)",
                worst_month="least(min(month_gain), 0)",
            )
        )
        .withColumns(
            {
                "cagr": annualized_return(
                    "final_value", F.datediff("end_date", "start_date")
                ),
                **{
                    name: finite_or_null(name)
                    for name in ("final_value", "ann_vol", "downside_vol")
                },
            }
        )
    )
    excess_return = F.col("cagr") - risk_free_rate
    return aggregates.select(
        *series.keys,
        "periods",
        "start_date",
        "end_date",
        F.expr("final_value - 1 AS period_return"),
        "cagr",
        "ann_vol",
        "downside_vol",
        "final_value",
        "min_value",
        "max_drawdown",
        *alias_columns(
            longest_underwater="if(peaks = 1, periods, longest_gap)",
            sharpe=finite_or_null(F.try_divide(excess_return, "ann_vol")),
            sortino=finite_or_null(F.try_divide(excess_return, "downside_vol")),
            calmar=finite_or_null(F.expr("try_divide(cagr, -max_drawdown)")),
            profit_loss_ratio=finite_or_null(F.try_divide("mean_gain", "mean_loss")),
            win_ratio="win_ratio",
            best_period=finite_or_null("best_period"),
            worst_period="worst_period",
            best_month=finite_or_null("best_month"),
            worst_month="worst_month",
        ),
    )


def _with_period_metrics(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add each row's period return, running peak and, on month-end rows, the monthly return."""
    value_col = series.value
    window = series.in_order
    preceding_window = series.before
    period_metrics = df.select(
        *series.keys,
        series.date,
        value_col,
        *alias_columns(
            position=F.row_number().over(window),
            next_date=F.lead(series.date).over(window),
            opening=series.first_value(),
            peak=series.peak(),
            gain=zero_if_null(series.past_return()),
        ),
    )
    month_end = F.expr(
        f"if(trunc(next_date, 'MM') <=> trunc({series.date}, 'MM'), NULL, {value_col})"
    )
    month_base = F.coalesce(
        F.last(month_end, ignorenulls=True).over(preceding_window), "opening"
    )
    last_peak_position = F.expr(f"max(if({value_col} = peak, position, NULL))").over(
        preceding_window
    )
    return period_metrics.select(
        "*",
        *alias_columns(
            is_last="next_date IS NULL",
            since_peak=F.col("position") - last_peak_position,
            month_gain=simple_return(month_end, month_base),
        ),
    )


def compute_fund_statistics(
    navs: DataFrame,
    risk_free_rate: float = STORED_RISK_FREE_RATE,
    gross_return: bool = False,
) -> DataFrame:
    """Compute the statistics stored in the fund master for each fund with a cumulative NAV.

    ``annual_return`` assumes an initial NAV of 1; ``gross_return`` expresses it as a growth factor
    instead. ``max_drawdown`` is positive. ``sharpe`` scales volatility by the full date range
    rather than the sampling interval, so it differs from the one in the performance report.
    All three are 0 if there are fewer than two positive NAVs or the latest NAV is not positive.
    """
    series = NAV_SERIES.of("point")
    period_metrics = (
        navs.filter("nav_acc IS NOT NULL")
        .select(
            "fund_id", "nav_date", "nav_acc", positive_or_null("nav_acc").alias("point")
        )
        .withColumns(
            {
                "gain": simple_return(
                    "point", F.last("point", ignorenulls=True).over(series.before)
                ),
                "peak": series.peak(),
            }
        )
    )
    point_date_sql = "nvl2(point, nav_date, NULL)"
    aggregates = period_metrics.groupBy("fund_id").agg(
        *alias_columns(
            latest_nav_date="max(nav_date)",
            latest_nav_acc="max_by(nav_acc, nav_date)",
            days=f"datediff(max({point_date_sql}), min({point_date_sql}))",
            growth=f"max_by(point, {point_date_sql}) / min_by(point, {point_date_sql})",
            deviation=f"round(stddev_pop(gain), {STORED_DECIMALS})",
            drawdown=f"round(max(1 - point / peak), {STORED_DECIMALS})",
        )
    )
    return _finalize_statistics(aggregates, risk_free_rate, gross_return)


def update_statistics_state(state: DataFrame, navs: DataFrame) -> DataFrame:
    """Incrementally update the ``statistics_state`` of the funds in ``navs``.

    All NAVs must be newer than the fund's ``state``. The state holds the latest NAV, the first and
    last positive NAVs, the peak, the maximum drawdown and the moments of the returns. Moments are
    merged with a numerically stable algorithm (Chan, Golub and LeVeque, 1979).
    """
    series = NAV_SERIES.of("point")
    previous_state = state.select("fund_id", F.struct("*").alias("was"))
    previous_nav = F.coalesce(
        F.last("point", True).over(series.before), "was.last_point.value"
    )
    point_struct_sql = (
        "if(point IS NULL, NULL, struct(nav_date AS day, point AS value))"
    )
    batch_aggregates = (
        navs.filter("nav_acc IS NOT NULL")
        .select(
            "fund_id", "nav_date", "nav_acc", positive_or_null("nav_acc").alias("point")
        )
        .join(previous_state, "fund_id", "left")
        .withColumn("gain", simple_return("point", previous_nav))
        .withColumn("peak", F.greatest(series.peak(), "was.peak"))
        .groupBy("fund_id")
        .agg(
            *alias_columns(
                was="first(was)",
                last_date="max(nav_date)",
                latest_nav_acc="max_by(nav_acc, nav_date)",
                first_point=f"min({point_struct_sql})",
                last_point=f"max({point_struct_sql})",
                peak="max(peak)",
                drawdown="max(1 - point / peak)",
                added="count(gain)",
                shift="zeroifnull(avg(gain) - zeroifnull(first(was.mean_gain)))",
                squared_gaps="zeroifnull(var_pop(gain) * count(gain))",
                gains="count(gain) + zeroifnull(first(was.gains))",
            )
        )
    )
    batch_weight_sql = "added / greatest(gains, 1)"
    return batch_aggregates.selectExpr(
        "fund_id",
        "last_date",
        "latest_nav_acc",
        "coalesce(was.first_point, first_point) AS first_point",
        "coalesce(last_point, was.last_point) AS last_point",
        "peak",
        "greatest(drawdown, was.drawdown) AS drawdown",
        "gains",
        f"zeroifnull(was.mean_gain) + shift * ({batch_weight_sql}) AS mean_gain",
        f"""zeroifnull(was.squared_gaps) + squared_gaps + (gains - added) * {batch_weight_sql} * shift * shift
        AS squared_gaps""",
    )


def compute_statistics_from_state(
    state: DataFrame, risk_free_rate: float = STORED_RISK_FREE_RATE
) -> DataFrame:
    """Derive the same statistics as ``compute_fund_statistics`` from a ``statistics_state``."""
    aggregates = state.selectExpr(
        "fund_id",
        "last_date AS latest_nav_date",
        "latest_nav_acc",
        "datediff(last_point.day, first_point.day) AS days",
        "last_point.value / first_point.value AS growth",
        f"round(sqrt(try_divide(squared_gaps, gains)), {STORED_DECIMALS}) AS deviation",
        f"round(drawdown, {STORED_DECIMALS}) AS drawdown",
    )
    return _finalize_statistics(aggregates, risk_free_rate, gross_return=False)


def _finalize_statistics(
    aggregates: DataFrame, risk_free_rate: float, gross_return: bool
) -> DataFrame:
    volatility = F.expr(
        f"round(deviation * sqrt(try_divide({DAYS_PER_YEAR}, days)), {STORED_DECIMALS})"
    )
    excess_return = annualized_return("growth", "days") - risk_free_rate
    statistics = {
        "annual_return": annualized_return("latest_nav_acc", "days")
        + int(gross_return),
        "max_drawdown": F.col("drawdown"),
        "sharpe": finite_or_null(
            F.try_divide(excess_return, finite_or_null(volatility))
        ),
    }
    has_valid_history = F.expr("days > 0 AND latest_nav_acc > 0")
    return aggregates.select(
        "fund_id",
        "latest_nav_date",
        "latest_nav_acc",
        *[
            F.when(has_valid_history, value).otherwise(0.0).alias(name)
            for name, value in statistics.items()
        ],
    )


def find_stale_funds(funds: DataFrame, navs: DataFrame) -> DataFrame:
    """Return the funds that have a cumulative NAV newer than their stored statistics."""
    latest_dates = (
        navs.filter("nav_acc IS NOT NULL")
        .groupBy("fund_id")
        .agg(F.expr("max(nav_date) newest"))
    )
    return (
        funds.join(latest_dates, "fund_id")
        .filter("latest_nav_date IS NULL OR newest > latest_nav_date")
        .select("fund_id")
    )


def update_drawdown_state(state: DataFrame, navs: DataFrame) -> DataFrame:
    """Incrementally update the ``drawdown_state`` of funds with points newer than their ``state``.

    New points, counted in ``new_points``, are measured against the stored peak, so the result
    matches a full recomputation. Drawdowns are positive.
    """
    previous_state = state.selectExpr(
        "fund_id", "last_date", "peak AS stored_peak", "max_drawdown AS stored_drawdown"
    )
    return (
        points(navs)
        .join(previous_state, "fund_id", "left")
        .filter("last_date IS NULL OR nav_date > last_date")
        .withColumn("peak", F.greatest("stored_peak", NAV_SERIES.peak()))
        .groupBy("fund_id")
        .agg(
            *alias_columns(
                last_date="max(nav_date)",
                peak="max(peak)",
                max_drawdown="max(greatest(1 - nav_acc / peak, stored_drawdown))",
                stored_drawdown="max(stored_drawdown)",
                new_points="count(*)",
            )
        )
    )


def strategy_index(navs: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute a weekly index per strategy by compounding its funds' equal-weighted mean return."""
    strategies = funds.select("fund_id", "strategy").filter("strategy IS NOT NULL")
    return (
        get_last_row_per_week(points(navs), NAV_SERIES)
        .select("fund_id", "week_date", NAV_SERIES.past_return().alias("gain"))
        .filter("gain IS NOT NULL")
        .join(strategies, "fund_id")
        .groupBy("strategy", "week_date")
        .agg(*alias_columns(fund_count="count(*)", mean_return="avg(gain)"))
        .withColumn("index_value", STRATEGY_INDEX_SERIES.of("mean_return").compounded())
    )
