"""Cleaning of connection events.

A valid event is a data line whose time passes ``is_valid_event_time``.
Valid lines are kept with their repeats and null ids; the others are rejected,
counted and set aside in a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiscope.functions import eventtime as et
from mobiscope.sources.feeds import EVENTS, data_lines

EVENT_COLUMNS = [
    "clientid",
    "date",
    "antennaid",
    "time",
    "day",
    "month",
    "year",
    "dayofweek",
    "hour",
    "minute",
    "weekhour",
]


def valid_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a valid time, all feed columns kept."""
    return data_lines(lines, EVENTS).where(et.is_valid_event_time("date"))


def clean_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The events table: one row per valid line with its calendar fields.

    ``keep`` carries extra source columns (``src_file``, ``line_no``) along,
    after the table columns.
    """
    raw_date = F.col("date")
    fields = et.calendar_fields(raw_date)
    return valid_lines(lines).select(
        "clientid",
        fields[0],
        "antennaid",
        *fields[1:],
        *[F.col(k) for k in keep],
    )


def timed_events(lines: DataFrame, *extra: str) -> DataFrame:
    """Valid events with their zone-less timestamp ``ts`` and integer calendar
    parts, for analytics: clientid, antennaid, ts, date (dd/MM/yyyy text),
    dayofweek, hour, weekhour, plus ``extra`` source columns."""
    raw = F.col("date")
    day = et.event_date(raw)
    dow = et.iso_weekday(day)
    hour = F.substring(raw, 12, 2).cast("int")
    return valid_lines(lines).select(
        "clientid",
        "antennaid",
        F.to_timestamp_ntz(raw, F.lit(et.EVENT_TIME_FORMAT)).alias("ts"),
        F.substring(raw, 1, 10).alias("date"),
        day.alias("day"),
        dow.alias("dayofweek"),
        hour.alias("hour"),
        F.concat(dow.cast("string"), F.lit("-"), F.substring(raw, 12, 2)).alias("weekhour"),
        *[F.col(c) for c in extra],
    )


def load_audit_counts(lines: DataFrame) -> DataFrame:
    """One row: lines_read (non-header), lines_kept (valid), lines_rejected."""
    data = data_lines(lines, EVENTS)
    valid = et.is_valid_event_time("date")
    return data.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(valid).alias("lines_kept"),
    ).select(
        "lines_read",
        "lines_kept",
        (F.col("lines_read") - F.col("lines_kept")).alias("lines_rejected"),
    )


def audit_columns(valid: Column | None = None) -> list[Column]:
    """Aggregates of read, kept and rejected lines over a group of data lines."""
    valid = et.is_valid_event_time("date") if valid is None else valid
    return [
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(valid).alias("lines_kept"),
        F.count_if(~valid).alias("lines_rejected"),
    ]


def time_quarantine(lines: DataFrame) -> DataFrame:
    """Every refused data line with its source and the reason."""
    reason = et.rejection_reason("date")
    return (
        data_lines(lines, EVENTS)
        .where(~et.is_valid_event_time("date"))
        .select("src_file", "line_no", "clientid", "date", "antennaid", reason.alias("reason"))
    )
