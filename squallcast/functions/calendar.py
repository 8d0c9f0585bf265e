"""Calendar features of an observation timestamp, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def season(timestamp: Column) -> Column:
    """Return the season from 1 (December to February) to 4, computed as the quarter of the following month."""
    return F.quarter(F.add_months(timestamp.cast("date"), 1))


def month_end(timestamp: Column) -> Column:
    """Return the last day of the month, which is used to label monthly aggregates."""
    return F.last_day(timestamp.cast("date"))


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return the calendar year (not the ISO week-based year), month, day of year, ISO week and season."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day_of_year": F.dayofyear(timestamp),
        "iso_week": F.weekofyear(timestamp),
        "season": season(timestamp),
    }
