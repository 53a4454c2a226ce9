"""Column expressions for extracting and transforming event times.

A purchase's event time is the wall-clock time recorded by its sender: the first
``yyyy-MM-ddTHH:mm:ss.SSS`` match in the text, ignoring any suffix. Event times are ``timestamp_ntz`` values,
and no expression here depends on the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    from_utc_timestamp,
    greatest,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_substr,
    translate,
    unix_seconds,
    when,
)

from tillflow.functions.columns import ColumnOrName, to_column

# An ISO 8601 local time with milliseconds, and the zone offsets that may follow it.
TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
OFFSET_PATTERN = r"Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_ZONED_TIME_PATTERN = f"{TIME_PATTERN}(?:{OFFSET_PATTERN})"

_MICROSECOND = timedelta(microseconds=1)

# IANA zone names that Java resolves but omits from ZoneId.getAvailableZoneIds().
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def extract_time_text(text: ColumnOrName) -> Column:
    """Extract the first substring that matches ``TIME_PATTERN``, or null if there is none."""
    return regexp_substr(text, lit(TIME_PATTERN))


def event_time(text: ColumnOrName) -> Column:
    """Parse the event time, returning null if it is missing or invalid (e.g. year 0, month 13 or hour 24).

    Only the first match is considered.
    """
    return _try_parse_time(regexp_extract(text, TIME_PATTERN, 0), "timestamp_ntz")


def event_date(text: ColumnOrName) -> Column:
    """Return the date of the event time, without time zone conversion."""
    return event_time(text).cast("date")


def parse_zoned_time(text: ColumnOrName) -> Column:
    """Parse the entire text as a timestamp with a zone offset, returning null if it is invalid."""
    return _try_parse_time(
        regexp_extract(text, rf"\A{_ZONED_TIME_PATTERN}\z", 0), "timestamp_ltz"
    )


def event_instant(text: ColumnOrName) -> Column:
    """Parse the event time and the zone offset right after it as an instant; return null if there is no offset."""
    return _try_parse_time(
        regexp_extract(text, f"({_ZONED_TIME_PATTERN})|{TIME_PATTERN}", 1),
        "timestamp_ltz",
    )


def local_hour(instant: ColumnOrName, time_zone: ColumnOrName) -> Column:
    """Return the hour of day of an instant in the given time zone, accounting for daylight saving time."""
    local_seconds = unix_seconds(from_utc_timestamp(instant, to_column(time_zone)))
    return pmod(floor(local_seconds / 3600), 24).cast("int")


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL {duration // _MICROSECOND} MICROSECONDS")


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket that contains the timestamp, counting from the Unix epoch."""
    since_epoch = to_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    micros = call_function("div", since_epoch, interval(_MICROSECOND))
    width_micros = lit(width // _MICROSECOND)
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def epoch_millis(timestamp: ColumnOrName) -> Column:
    """Return milliseconds since the Unix epoch, interpreting the wall-clock time as UTC."""
    return time_bucket(timestamp, timedelta(milliseconds=1))


def recency_weight(age_days: Column, half_life_days: float) -> Column:
    """Return an exponential decay weight: 1 for yesterday, halving every half-life, and 0 for today or later."""
    return when(age_days > 0, F.pow(0.5, (age_days - 1) / half_life_days)).otherwise(
        0.0
    )


def day_path(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as a ``yyyy/MM/dd`` partition path."""
    return translate(to_column(timestamp).cast("date").cast("string"), "-", "/")


def get_supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA time zone names supported by the session's JVM."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return sorted(
        name
        for name in (*zone_ids, *_UNLISTED_ZONES)
        if not name.startswith("SystemV/")
    )


def _try_parse_time(time_text: Column, data_type: str) -> Column:
    # Null out empty matches and year 0000 (which Spark would accept); both sort before "0001".
    min_year = lit("0001")
    return nullif(greatest(time_text, min_year), min_year).try_cast(data_type)
