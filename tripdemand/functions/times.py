"""Timestamp parsing, time windows and calendar features."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripdemand.settings import Period

# Values for the model's calendar flags. Days use Spark's numbering: 1 is Sunday and 7 is Saturday.
WEEKEND_DAYS = (1, 7)
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
LATE_NIGHT_HOURS = (0, 1, 2, 3, 22, 23)

# Timestamp formats for messages and map frames, the playback timeline, and monthly reports.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMELINE_FORMAT = "MM-dd HH:mm"
MONTH_FORMAT = "yyyy-MM"

# An ISO date, optionally followed by a time (minute precision or finer) and a UTC offset.
ISO_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)?"
)

CALENDAR_FEATURES = ("hour", "dayofweek", "is_weekend", "is_rush_hour", "is_late_night")


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp (space or ``T`` separator, surrounding spaces allowed), returning null if invalid.

    The entire string must match the pattern: a plain cast would parse ``2009`` as January 1,
    ``08:15`` as a time on the current date, and a trailing ``PST`` as a time zone.
    """
    return F.when(
        text.rlike(rf"\A *{ISO_TIME_PATTERN} *\z"), text.try_cast("timestamp")
    )


def in_period(timestamp: Column, period: Period) -> Column:
    return (timestamp >= F.lit(period.start)) & (timestamp < F.lit(period.end))


def on_days(date_col: Column | str, epoch_days: Iterable[int]) -> Column:
    """Check whether a date is in ``epoch_days``. Integers support years outside the range of Python dates."""
    return F.unix_date(date_col).isin(list(epoch_days))


def floor_time(timestamp: Column, duration: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its tumbling window of the given duration."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(int(duration.total_seconds())))
    )


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as a Spark interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def is_rush_hour(hour: Column) -> Column:
    return hour.isin(*RUSH_HOURS).cast("int")


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Return the hour, day of week and three binary flags, named and ordered as in ``CALENDAR_FEATURES``."""
    hour = F.hour(timestamp)
    day_of_week = F.dayofweek(timestamp)
    return {
        "hour": hour,
        "dayofweek": day_of_week,
        "is_weekend": day_of_week.isin(*WEEKEND_DAYS).cast("int"),
        "is_rush_hour": is_rush_hour(hour),
        "is_late_night": hour.isin(*LATE_NIGHT_HOURS).cast("int"),
    }
