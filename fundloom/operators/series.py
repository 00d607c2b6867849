"""Operators on time series in long format.

A series has at most one row per date, so window sizes are bounded by the calendar and no series
can become a hot key. Operators on the same series share a partitioning, so chaining them costs a
single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundloom.functions import ColumnOrName, alias_columns
from fundloom.functions.dates import week_friday
from fundloom.functions.numeric import simple_return, zero_if_null
from fundloom.operators.skew import skew_join


@dataclass(frozen=True)
class SeriesSpec:
    """The key, date and value columns of a time series."""

    keys: tuple[str, ...]
    date: str
    value: str

    def of(self, value_col: str) -> SeriesSpec:
        """Return a copy of this spec with a different value column."""
        return replace(self, value=value_col)

    @property
    def whole(self) -> WindowSpec:
        """Window over all rows of the series."""
        return self.in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def in_order(self) -> WindowSpec:
        """Window ordered by ascending date, for ``lag``, ``lead`` and ranking functions."""
        return Window.partitionBy(*self.keys).orderBy(self.date)

    @property
    def newest_first(self) -> WindowSpec:
        """Window ordered by descending date."""
        return Window.partitionBy(*self.keys).orderBy(F.desc(self.date))

    @property
    def so_far(self) -> WindowSpec:
        """Cumulative window up to and including the current row."""
        return self.in_order.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def before(self) -> WindowSpec:
        """Window over all preceding rows, excluding the current row."""
        return self.in_order.rowsBetween(Window.unboundedPreceding, -1)

    def first_value(self) -> Column:
        """Return the first non-null value, or null for the rows that precede it."""
        return F.first(self.value, ignorenulls=True).over(self.so_far)

    def carried(self, column: ColumnOrName | None = None) -> Column:
        """Forward-fill ``column`` (default: the value column) with its latest non-null value."""
        return F.last(self.value if column is None else column, ignorenulls=True).over(
            self.so_far
        )

    def past_return(self, periods: int = 1) -> Column:
        """Compute the trailing return over ``periods`` rows; null at the start of the series."""
        return simple_return(self.value, F.lag(self.value, periods).over(self.in_order))

    def next_return(self, periods: int = 1) -> Column:
        """Compute the forward return over ``periods`` rows; null at the end of the series."""
        return simple_return(
            F.lead(self.value, periods).over(self.in_order), self.value
        )

    def rebased(self) -> Column:
        """Divide each value by the first non-null value of the series."""
        return F.try_divide(self.value, self.first_value())

    def compounded(self) -> Column:
        """Compute the cumulative growth factor, treating the values as returns."""
        return F.product(F.col(self.value) + 1).over(self.so_far)

    def peak(self) -> Column:
        """Compute the running maximum."""
        return F.max(self.value).over(self.so_far)


NAV_SERIES = SeriesSpec(("fund_id",), "nav_date", "nav_acc")
WEEKLY_NAV_SERIES = SeriesSpec(("fund_id",), "week_date", "nav_acc")


def points(df: DataFrame, series: SeriesSpec = NAV_SERIES) -> DataFrame:
    """Keep rows with a positive value, since returns are only defined between those."""
    return df.filter(f"{series.value} > 0")


def filter_by_funds(df: DataFrame, funds: DataFrame) -> DataFrame:
    """Keep rows whose ``fund_id`` appears in ``funds``, which may contain duplicates."""
    return df.join(funds.select("fund_id").distinct(), "fund_id", "left_semi")


def get_last_row_per_week(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return the last row of each Monday-Sunday week, adding its Friday as ``week_date``."""
    week = week_friday(series.date)
    with_next_week = df.select(
        "*", *alias_columns(week_date=week, _next=F.lead(week).over(series.in_order))
    )
    return with_next_week.filter("week_date IS DISTINCT FROM _next").drop("_next")


def resample_navs_weekly(navs: DataFrame) -> DataFrame:
    """Return each fund's latest positive ``nav_acc`` per week, dated that week's Friday."""
    return get_last_row_per_week(points(navs), NAV_SERIES).select(
        "fund_id", "week_date", "nav_acc"
    )


def summarize_by_week(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Aggregate each week to its ``last_date``, that date's ``columns`` and the maximum value."""
    return df.groupBy(*series.keys, week_friday(series.date).alias("week_date")).agg(
        F.max(series.date).alias("last_date"),
        *[F.max_by(column, series.date).alias(column) for column in columns],
        F.max(series.value).alias(f"max_{series.value}"),
    )


def get_series_endpoints(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return the first and last date and value of each series."""
    return df.groupBy(*series.keys).agg(
        *alias_columns(
            first_date=F.min(series.date),
            last_date=F.max(series.date),
            first_value=F.min_by(series.value, series.date),
            last_value=F.max_by(series.value, series.date),
        )
    )


def get_high_water_marks(df: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """Return each series' ``last_date``, the high-water mark for incremental loads."""
    return df.groupBy(key_col).agg(F.max(date_col).alias("last_date"))


def filter_after_high_water_mark(
    df: DataFrame, target: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Keep rows dated after their series' ``last_date`` in ``target``, and all of a new series."""
    with_last_date = skew_join(
        df,
        get_high_water_marks(target, key_col, date_col),
        [key_col],
        df.columns,
        "left",
    )
    return with_last_date.filter(f"last_date IS NULL OR {date_col} > last_date")


def filter_by_dates(df: DataFrame, other: DataFrame, date_col: str) -> DataFrame:
    """Keep rows whose date appears in ``other``, to prune a long history before a shuffle.

    The number of distinct dates is bounded by the calendar, so they are broadcast.
    """
    return df.join(
        F.broadcast(other.select(date_col).distinct()), date_col, "left_semi"
    )


def get_latest_rows(df: DataFrame, series: SeriesSpec, limit: int | None) -> DataFrame:
    """Return the latest ``limit`` rows per series (all if unset), with a 1-based ``recency``."""
    numbered = df.withColumn("recency", F.row_number().over(series.newest_first))
    return numbered.filter(f"recency <= {limit}") if limit else numbered


def with_drawdowns(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add the running ``peak``, the ``drawdown`` from it and the running ``max_drawdown``."""
    return (
        df.withColumn("peak", series.peak())
        .withColumn("drawdown", simple_return(series.value, "peak"))
        .withColumn("max_drawdown", F.min("drawdown").over(series.so_far))
    )


def compute_monthly_returns(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Compute returns between the last rows of successive calendar months.

    The first month is measured from the first value of the series.
    """
    month = F.trunc(series.date, "month")
    month_ends = df.select(
        *series.keys,
        series.date,
        series.value,
        *alias_columns(
            month_start=month,
            _next=F.lead(month).over(series.in_order),
            _first=series.first_value(),
        ),
    ).filter("month_start IS DISTINCT FROM _next")
    base_value = F.coalesce(F.lag(series.value).over(series.in_order), "_first")
    return month_ends.select(
        *series.keys,
        "month_start",
        F.col(series.date).alias("last_date"),
        series.value,
        simple_return(series.value, base_value).alias("month_return"),
    )


def with_returns(df: DataFrame, series: SeriesSpec, periods: int = 1) -> DataFrame:
    """Add ``past_return`` and ``next_return`` over ``periods`` rows, with 0 at the boundaries."""
    return df.withColumns(
        {
            "past_return": zero_if_null(series.past_return(periods)),
            "next_return": zero_if_null(series.next_return(periods)),
        }
    )


def drop_consecutive_duplicates(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Keep only the first row of every run of equal values."""
    with_previous = df.withColumn(
        "_previous", F.lag(series.value).over(series.in_order)
    )
    return with_previous.filter(f"{series.value} IS DISTINCT FROM _previous").drop(
        "_previous"
    )


def fill_gaps(
    df: DataFrame, series: SeriesSpec, output_col: str, backward: bool = False
) -> DataFrame:
    """Forward-fill the values into ``output_col``; ``backward`` also backfills leading nulls."""
    filled = series.carried()
    if backward:
        filled = F.coalesce(
            filled, F.first(series.value, ignorenulls=True).over(series.whole)
        )
    return df.withColumn(output_col, filled)


def interpolate(df: DataFrame, series: SeriesSpec, output_col: str) -> DataFrame:
    """Linearly interpolate interior nulls into ``output_col``, by row position, not by date."""
    value_col, window = series.value, series.in_order
    neighbour_exprs = {
        "_value_before": f"lag({value_col})",
        "_value_after": f"lead({value_col})",
        "_position_before": "lag(_known)",
        "_position_after": "lead(_known)",
    }
    interpolated = """_value_before + (_value_after - _value_before)
        * try_divide(_position - _position_before, _position_after - _position_before)"""
    return (
        df.withColumn("_position", F.row_number().over(window))
        .withColumn("_known", F.expr(f"nvl2({value_col}, _position, NULL)"))
        .withColumns(
            {
                name: F.expr(f"{expr} IGNORE NULLS").over(window)
                for name, expr in neighbour_exprs.items()
            }
        )
        .withColumn(output_col, F.expr(f"coalesce({value_col}, {interpolated})"))
        .drop("_position", "_known", *neighbour_exprs)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    date_col: str,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys on or before its date.

    With ``strict``, only earlier right rows match. The added columns are null where there is no
    match. Both sides are unioned and sorted once, which avoids a range join on dates.
    """
    value_cols = [column for column in right.columns if column not in (*keys, date_col)]
    candidates = right.select(
        *keys, date_col, F.struct(*value_cols).alias("_offer")
    ).dropna(subset=[*keys, date_col])
    combined = left.unionByName(candidates, allowMissingColumns=True)
    tie_break = F.isnotnull("_offer") if strict else F.isnull("_offer")
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, tie_break)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumn("_match", F.last("_offer", ignorenulls=True).over(window))
        .filter("_offer IS NULL")
        .select(*left.columns, "_match.*")
    )


def pack(
    df: DataFrame, series: SeriesSpec, dates_col: str, values_col: str
) -> DataFrame:
    """Collect each series into one row, with its dates and values as two arrays sorted by date."""
    history_expr = (
        f"sort_array(collect_list(struct({series.date}, {series.value}))) AS _history"
    )
    return (
        df.groupBy(*series.keys)
        .agg(F.expr(history_expr))
        .selectExpr(
            *series.keys,
            f"_history.{series.date} AS {dates_col}",
            f"_history.{series.value} AS {values_col}",
        )
    )
