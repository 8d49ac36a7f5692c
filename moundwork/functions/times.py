"""Helpers for timezone-naive timestamps (TIMESTAMP_NTZ).

Spark's date_format, date_trunc and unix_seconds interpret these in the session time zone, which shifts values
that fall in a daylight-saving gap. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)

# Length of the 'YYYY-MM-DD' prefix that identifies each period.
PERIOD_WIDTHS = {"year": 4, "month": 7, "day": 10}

# YYYY-MM-DDTHH:MM:SS with optional fractional seconds (up to six digits) and no time zone.
ISO_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)


def local_time(moment: datetime) -> Column:
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse a timezone-naive ISO 8601 timestamp, returning null for other formats or invalid values."""
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso_time(time: Column) -> Column:
    """Format as ISO 8601 with microseconds, e.g. '2025-07-01T18:00:00.000000'."""
    microseconds = (F.extract(F.lit("SECOND"), time) % 1 * 1_000_000).cast("int")
    iso_prefix = F.replace(format_timestamp(time), F.lit(" "), F.lit("T"))
    return F.concat(iso_prefix, F.lit("."), F.lpad(microseconds.cast("string"), 6, "0"))


def format_timestamp(time: Column) -> Column:
    """Format with second precision, e.g. '2025-07-01 18:00:00'."""
    return F.substring_index(time.cast("string"), ".", 1)


def format_long_date(time: Column) -> Column:
    """Like 'Tuesday, July 01, 2025', always in English."""
    return F.date_format(time.cast("date"), "EEEE, MMMM dd, yyyy")


def hour_start(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def format_period(time: Column, period: str) -> Column:
    """Format a date or timestamp as 'YYYY', 'YYYY-MM' or 'YYYY-MM-DD', depending on `period`."""
    return F.substring(time.cast("date").cast("string"), 1, PERIOD_WIDTHS[period])


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)").cast("double")


def is_fresh(time: Column, now: Column, max_age: timedelta = HOUR) -> Column:
    """Check whether `time` is less than `max_age` old. Future timestamps count as fresh."""
    return now < time + F.lit(max_age)
