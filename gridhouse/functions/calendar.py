"""Calendar attributes of a date, independent of the locale and the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def zero_pad(number: Column, width: int) -> Column:
    """Format an integer as a zero-padded, fixed-width string."""
    return F.lpad(number.cast("string"), width, "0")


def month_name(day: Column | str) -> Column:
    """Return the English month name, such as 'January'."""
    return F.element_at(F.lit(list(MONTH_NAMES)), F.month(day))


def short_month_name(day: Column | str) -> Column:
    """Return the three-letter month abbreviation, such as 'Jan'."""
    return F.left(month_name(day), F.lit(3))


def quarter_label(day: Column | str) -> Column:
    """Return the quarter as a string from 'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(day))


def year_label(day: Column | str) -> Column:
    """Return the year as a string, such as '2024'."""
    return zero_pad(F.year(day), 4)


def month_label(day: Column | str) -> Column:
    """Return the year and month as a string, such as '2024-03'."""
    return F.concat(year_label(day), F.lit("-"), zero_pad(F.month(day), 2))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the date's ISO week."""
    return F.date_sub(day, F.weekday(day))


def iso_week(day: Column | str) -> Column:
    """Return the ISO 8601 week number (1 to 53). The week may belong to an adjacent year."""
    return F.weekofyear(day)


def iso_year(day: Column | str) -> Column:
    """Return the ISO 8601 week-numbering year."""
    return F.date_part(F.lit("YEAROFWEEK"), day)


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= 5
