"""Date, week and local time helpers, all independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.functions import ColumnOrName, as_column
from fundloom.settings import MARKET_ZONE

# The vendor uses this date, or any earlier one, as a sentinel for unknown dates.
UNKNOWN_DATE = date(1900, 1, 1)

# Sentinel end date for open-ended periods.
OPEN_END_DATE = date(9999, 12, 31)

# Epoch milliseconds that fall in the years 1 to 9999 in every time zone.
_EPOCH_MILLIS_RANGE = (-62_135_510_400_000, 253_402_214_399_999)


def day_before(day: date) -> date:
    """Return the previous day, which is the last complete day for a run on ``day``."""
    return day - timedelta(days=1)


def week_start(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - timedelta(day.weekday())


def week_end(day: date) -> date:
    """Return the Sunday of the week containing ``day``, capped at ``date.max``."""
    return day + min(timedelta(6 - day.weekday()), date.max - day)


def years_before(day: date, years: int) -> date:
    """Subtract whole years from a date; 29 February becomes the 28th in non-leap years."""
    year = day.year - years
    return date(year, day.month, min(day.day, calendar.monthrange(year, day.month)[1]))


def resolve_report_period(
    start: date | None, end: date | None, as_of: date, years: int
) -> tuple[date, date]:
    """Return a report's start and end dates.

    ``end`` defaults to ``as_of``, and ``start`` defaults to ``years`` years before ``end``.
    """
    end = end or as_of
    return start or years_before(end, years), end


def null_if_unknown_date(day: ColumnOrName) -> Column:
    """Replace sentinel dates on or before ``UNKNOWN_DATE`` with null."""
    day = as_column(day)
    return F.when(day > UNKNOWN_DATE, day)


def in_date_range(
    day: ColumnOrName,
    start: date | Column | None = None,
    end: date | Column | None = None,
) -> Column:
    """Check whether a date is in an inclusive range. A ``None`` or null bound is ignored."""
    day = as_column(day)
    in_range = day.isNotNull()
    if start is not None:
        in_range &= (day >= start) | F.isnull(F.lit(start))
    if end is not None:
        in_range &= (day <= end) | F.isnull(F.lit(end))
    return in_range


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from ``start`` to ``end``, inclusive; null for an empty range."""
    start, end = as_column(start), as_column(end)
    offsets = F.when(start <= end, F.sequence(F.lit(0), F.datediff(end, start)))
    return F.transform(offsets, lambda offset: F.date_add(start, offset))


def week_friday(day: ColumnOrName) -> Column:
    """Return the Friday of a date's Monday-Sunday week; weekends map to the preceding Friday."""
    return F.date_add(day, 4 - F.weekday(day))


def week_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Build the week columns of the trading calendar.

    ``day_of_week`` counts from Sunday as 0. ``week_of_year`` counts weeks that start on Sunday,
    with the days before a year's first Sunday in week 0. ``week_label`` is the ISO year and week.
    """
    thursday = F.date_sub(week_friday(day), 1)
    return {
        "day_of_week": F.dayofweek(day) - 1,
        "week_of_year": ((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int"),
        "week_friday": week_friday(day),
        "week_label": F.format_string(
            "%d-%02d", F.year(thursday), F.weekofyear(thursday)
        ),
    }


def epoch_millis_to_local_time(
    epoch_millis: ColumnOrName, zone: str = MARKET_ZONE
) -> Column:
    """Convert epoch milliseconds to wall-clock time in ``zone``, truncated to the second.

    Returns null outside the years 1 to 9999. Cast the result to ``date`` for the business date, or
    to ``string`` for ``yyyy-MM-dd HH:mm:ss``.
    """
    millis = as_column(epoch_millis)
    seconds = F.when(millis.between(*_EPOCH_MILLIS_RANGE), F.floor(millis / 1000))
    utc = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
