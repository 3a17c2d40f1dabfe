"""Validation and calendar fields of connection-event times.

An event time is text of the exact form ``dd/MM/yyyy-HH:mm:ss.SSS``: two-digit
day and month, four-digit year, hour 00-23, minute and second 00-59, three
millisecond digits and no blanks, naming a real calendar date.  Everything is
derived from the text itself, so no session time zone can move an hour (the
spring daylight-saving night keeps hour '02').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "dd/MM/yyyy-HH:mm:ss.SSS"
DATE_FORMAT = "dd/MM/yyyy"

# The exact shape, digits only, with any clock values.
EVENT_TIME_SHAPE = r"^\d{2}/\d{2}/\d{4}-\d{2}:\d{2}:\d{2}\.\d{3}\z"
# The shape with a valid clock: hour 00-23, minute and second 00-59.
EVENT_TIME_CLOCK = r"^\d{2}/\d{2}/\d{4}-([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}\z"

# Quarantine reasons for a refused time.
REASON_MISSING = "missing"
REASON_CALENDAR = "calendar"
REASON_FORMAT = "format"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_event_time(c: Column | str = "date") -> Column:
    """True for a well-formed time naming a real date; never null."""
    c = _col(c)
    real_date = F.try_to_date(F.substring(c, 1, 10), DATE_FORMAT).isNotNull()
    return F.coalesce(c.rlike(EVENT_TIME_CLOCK) & real_date, F.lit(False))


def rejection_reason(c: Column | str = "date") -> Column:
    """Why a time is refused: 'missing', 'calendar' or 'format' (null if valid)."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(REASON_MISSING))
        .when(is_valid_event_time(c), F.lit(None).cast("string"))
        .when(c.rlike(EVENT_TIME_SHAPE), F.lit(REASON_CALENDAR))
        .otherwise(F.lit(REASON_FORMAT))
    )


def event_date(c: Column | str = "date") -> Column:
    """The calendar date of a valid time, as a DATE."""
    return F.try_to_date(F.substring(_col(c), 1, 10), DATE_FORMAT)


def iso_weekday(date_col: Column) -> Column:
    """ISO weekday of a DATE as an int, Monday 1 to Sunday 7."""
    return F.weekday(date_col) + F.lit(1)


def calendar_fields(c: Column | str = "date") -> list[Column]:
    """The text calendar fields of the events table, in stored order after the ids.

    ``date`` is the dd/MM/yyyy part and ``time`` the HH:mm:ss.SSS part; day,
    month, hour and minute are two-digit text, year four digits, dayofweek the
    ISO weekday digit and weekhour ``dayofweek-hour`` such as ``1-09``.
    """
    c = _col(c)
    dayofweek = iso_weekday(event_date(c)).cast("string")
    hour = F.substring(c, 12, 2)
    return [
        F.substring(c, 1, 10).alias("date"),
        F.substring(c, 12, 12).alias("time"),
        F.substring(c, 1, 2).alias("day"),
        F.substring(c, 4, 2).alias("month"),
        F.substring(c, 7, 4).alias("year"),
        dayofweek.alias("dayofweek"),
        hour.alias("hour"),
        F.substring(c, 15, 2).alias("minute"),
        F.concat(dayofweek, F.lit("-"), hour).alias("weekhour"),
    ]


def is_home_time(dayofweek: Column, hour: Column) -> Column:
    """Saturday or Sunday, or 20:00-07:59 on any day (ints)."""
    return (dayofweek >= 6) | (hour >= 20) | (hour <= 7)


def is_work_time(dayofweek: Column, hour: Column) -> Column:
    """Monday to Friday, 09:00-17:59 (ints)."""
    return (dayofweek <= 5) & (hour >= 9) & (hour <= 17)
