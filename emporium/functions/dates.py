"""Calendar expressions; the session zone is UTC, so dates are UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant (UTC session zone)."""
    return F.to_date(_c(ts))


def iso_weekday(d: Column | str) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(_c(d)) + 1).cast("int")


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    return F.date_sub(_c(d), F.weekday(_c(d)))


def iso_week_year(d: Column | str) -> Column:
    """ISO week-year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(week_start(d), 3)).cast("int")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (floor)."""
    micros = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    return F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
