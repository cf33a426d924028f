"""Column expressions for wall-clock dates and timestamps.

All timestamps are timezone-naive (TIMESTAMP_NTZ). `date_trunc`, `date_format` and `timestamp_diff`
convert such values through the session time zone, which shifts times in a daylight saving gap, so
these functions use interval arithmetic instead.
"""

from __future__ import annotations

import zoneinfo
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_US_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN}) \d\d?:\d\d:\d\d [AP]M"
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_literal(moment: date) -> Column:
    """Convert a Python date or naive datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def hours(count: int) -> Column:
    """Return an interval literal of `count` hours."""
    return F.expr(f"INTERVAL '{count:d}' HOUR")


def parse_timestamp(text: Column, separator: str = "T") -> Column:
    """Parse a timestamp in strict YYYY-MM-DD<separator>HH:MM:SS format; null if invalid."""
    is_well_formed = text.rlike(rf"^{_ISO_DATE_PATTERN}{separator}\d\d:\d\d:\d\d\z")
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))


def parse_flight_date(text: Column) -> Column:
    """Parse a date in YYYY-MM-DD or M/D/YYYY h:mm:ss AM/PM format; null if invalid."""
    iso_pattern = rf"^{_ISO_DATE_PATTERN}\z"
    us_pattern = rf"^{_US_DATE_PATTERN}\z"
    return (
        F.when(text.rlike(iso_pattern), text)
        .when(text.rlike(us_pattern), F.regexp_replace(text, us_pattern, "$3-$1-$2"))
        .try_cast("date")
    )


def minute_of_day(clock: Column) -> Column:
    """Convert an HHMM number to minutes since midnight; null if invalid. 2400 maps to 23:59."""
    minute = clock % 100
    is_valid = clock.between(0, 2359) & (minute < 60)
    return F.when(is_valid, (clock / 100).cast("int") * 60 + minute).when(
        clock == 2400, 1439
    )


def timestamp_at_minute(day: Column, minute: Column) -> Column:
    """Build a timestamp from a date and the number of minutes since midnight."""
    epoch_minutes = F.unix_date(day).cast("bigint") * 1440 + minute
    return F.expr(_UNIX_EPOCH) + epoch_minutes.cast("interval minute")


def schedule_timestamp(date_text: Column, clock: Column) -> Column:
    """Build a flight's scheduled timestamp; null if its date or HHMM time is invalid."""
    return timestamp_at_minute(parse_flight_date(date_text), minute_of_day(clock))


def _hours_since_origin(moment: Column) -> Column:
    return (moment - F.expr(_ORIGIN)).cast("interval hour")


def floor_hour(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(_ORIGIN) + _hours_since_origin(moment)


def hour_number(moment: Column) -> Column:
    """Return a sequential hour index: the number of wall-clock hours since 0001-01-01."""
    return _hours_since_origin(moment).cast("bigint")


def month_label(moment: Column) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    return F.substring(moment.cast("date").cast("string"), 1, 7)


def calendar_features(moment: Column | str) -> dict[str, Column]:
    """Extract the hour (0-23), month (1-12) and day of the week (Monday is 0)."""
    return {
        "hour": F.hour(moment),
        "month": F.month(moment),
        "day_of_week": F.weekday(moment),
    }


def is_zone_name(name: Column) -> Column:
    """Check whether `name` is a time zone name supported by Spark. Offsets are rejected."""
    zone_names = F.split(F.lit(",".join(sorted(zoneinfo.available_timezones()))), ",")
    zone_id = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), name)
    # The JVM recognizes these three only as short IDs, which Spark accepts.
    return F.array_contains(zone_names, name) & (
        zone_id.isNotNull() | name.isin("EST", "MST", "HST")
    )


def to_utc(local_time: Column, zone: Column) -> Column:
    """Convert local time to UTC. Times in a DST gap or overlap use the pre-transition offset."""
    return F.convert_timezone(zone, F.lit("UTC"), local_time)
