"""ISO 8601 weeks and the study period."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    extract,
    lit,
    make_date,
    regexp_replace,
    trunc,
    when,
)

# Onset dates outside these years are data entry errors, such as a birth date in the onset field.
STUDY_YEARS = range(2018, 2027)

_FIRST_WEEK_WITH_YEAR = 100_000


def within_years(date_col: Column, years: range = STUDY_YEARS) -> Column:
    """Check whether the date is in ``years``, using a range that allows Parquet filter pushdown."""
    return date_col.between(date(years[0], 1, 1), date(years[-1], 12, 31))


def monday_of(date_col: Column) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def iso_year(date_col: Column) -> Column:
    """Return the ISO week-numbering year; for example, 2021-01-01 is in week 53 of 2020."""
    return extract(lit("YEAROFWEEK"), date_col)


def iso_monday(year: Column, week: Column) -> Column:
    """Return the Monday of an ISO year and week, or null if that year has no such week."""
    monday = date_add(monday_of(make_date(year, lit(1), lit(4))), (week - 1) * 7)
    in_range = year.between(1, 9999) & week.between(1, 53)
    return when(in_range, when(iso_year(monday) == year, monday))


def is_bare_week(reported: Column) -> Column:
    """Check whether a reported week is a plain week number rather than YYYYWW."""
    return reported < _FIRST_WEEK_WITH_YEAR


def week_number(reported: Column) -> Column:
    """Extract the week of the year from a plain week number or a YYYYWW value."""
    return when(is_bare_week(reported), reported).otherwise(reported % 100)


def week_label(reported: Column) -> Column:
    """Format YYYYWW as an axis label (202601 -> '2026 - Sem 01'); other formats are unchanged."""
    return regexp_replace(reported.cast("string"), "^(.{4})(.{2})$", "$1 - Sem $2")
