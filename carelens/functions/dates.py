"""Reporting calendar helpers. Weeks end on Fridays, and reports cover a 30-day window."""

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_sub,
    datediff,
    expr,
    floor,
    lit,
    next_day,
    sequence,
)

DAYS_PER_WEEK = 7

# A report covers its end date and this many days before it.
LOOKBACK_DAYS = 29

# Report end date used by jobs when none is given.
DEFAULT_END_DATE = datetime.date(2022, 10, 21)


def format_iso_date(date_col: Column | str) -> Column:
    """Format a date as `yyyy-MM-dd`."""
    return date_format(date_col, "yyyy-MM-dd")


def is_in_dates(col_name: str, dates: Collection[datetime.date | str]) -> Column:
    """Check whether a date is in `dates`. Enables partition pruning on a partition column."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{col_name} IN ({date_literals})") if dates else lit(False)


def window_start(end_date: Column | str) -> Column:
    """Return the first day of the report window ending on `end_date`."""
    return date_sub(end_date, LOOKBACK_DAYS)


def in_window(col_name: str, end_date: Column) -> Column:
    """Check whether a date is in the report window ending on `end_date` (bounds inclusive)."""
    return col(col_name).between(window_start(end_date), end_date)


def nearest_friday(date_col: Column | str) -> Column:
    """Return the nearest Friday, at most three days before or after the date."""
    return next_day(date_sub(date_col, 4), "Fri")


def fridays_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of the Fridays in [`start`, `end`]. The range must contain at least one."""
    return sequence(next_day(date_sub(start, 1), "Fri"), end, expr("INTERVAL 7 DAYS"))


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks from `start` to `end`."""
    return floor(datediff(end, start) / DAYS_PER_WEEK).cast("int")
