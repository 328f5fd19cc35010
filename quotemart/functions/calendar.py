"""Calendar attributes of a date column.

Days of the week are numbered 0 for Sunday to 6 for Saturday, weeks are ISO
weeks, and names are three letters. Period-end flags mark the last calendar
day of the month, quarter and year, whether or not that day traded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(d: Column | str) -> Column:
    """0 = Sunday .. 6 = Saturday (Spark counts 1 = Sunday .. 7)."""
    return (F.dayofweek(_c(d)) - 1).cast("int")


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """year, quarter, month, month_name, week_of_year, day_of_week, day_name, is_weekday by name."""
    day = _c(d)
    dow = day_of_week(day)
    return {
        "year": F.year(day).cast("int"),
        "quarter": F.quarter(day).cast("int"),
        "month": F.month(day).cast("int"),
        "month_name": F.date_format(day, "MMM"),
        "week_of_year": F.weekofyear(day).cast("int"),
        "day_of_week": dow,
        "day_name": F.date_format(day, "EEE"),
        "is_weekday": ~dow.isin(0, 6),
    }


def calendar_attributes(d: Column | str) -> list[Column]:
    """The calendar parts of a date as aliased columns, in dimension order."""
    return [c.alias(name) for name, c in calendar_parts(d).items()]


def period_end_flags(d: Column | str) -> list[Column]:
    """is_month_end, is_quarter_end, is_year_end on calendar days."""
    day = _c(d)
    quarter_end = F.last_day(F.add_months(F.trunc(day, "quarter"), 2))
    return [
        (day == F.last_day(day)).alias("is_month_end"),
        (day == quarter_end).alias("is_quarter_end"),
        ((F.month(day) == 12) & (F.dayofmonth(day) == 31)).alias("is_year_end"),
    ]
