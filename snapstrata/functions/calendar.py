"""Calendar attributes derived from a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    date_sub,
    dayofmonth,
    dayofweek,
    format_string,
    weekday,
)

SUNDAY, SATURDAY = 1, 7


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (
        F.year(date_col).cast("bigint") * 10000
        + F.month(date_col) * 100
        + dayofmonth(date_col)
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def calendar_attributes(date_col: Column) -> list[Column]:
    """Return the date dimension columns. Names are in English, and Monday to Friday are always working days."""
    year = F.year(date_col)
    quarter = F.quarter(date_col)
    month = F.month(date_col)
    working_day = (~dayofweek(date_col).isin(SUNDAY, SATURDAY)).cast("int")
    attributes = {
        "date_key": date_key(date_col),
        "calendar_date": date_col,
        "year_number": year,
        "year_quarter": format_string("Q%d-%d", quarter, year),
        "year_quarter_number": year * 100 + quarter,
        "quarter_number": quarter,
        "year_month_name": format_string("%s %d", date_format(date_col, "MMMM"), year),
        "year_month_short": format_string("%s %d", date_format(date_col, "MMM"), year),
        "year_month_number": year * 100 + month,
        "month_name": date_format(date_col, "MMMM"),
        "month_short": date_format(date_col, "MMM"),
        "month_number": month,
        "day_of_week": date_format(date_col, "EEEE"),
        "day_of_week_short": date_format(date_col, "EEE"),
        "day_of_week_number": dayofweek(date_col),
        "working_day": working_day,
        "working_day_number": working_day,
    }
    return [value.alias(name) for name, value in attributes.items()]
