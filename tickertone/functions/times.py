"""UTC timestamp and date helpers.

``to_date``, ``date_trunc`` and ``date_format`` use the session time zone, so a cluster setting
could shift rows to a different date. These helpers use epoch arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tickertone.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# Inclusive bounds of the SQL timestamp range (years 1 to 9999).
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def is_valid_epoch(seconds: ColumnOrName) -> Column:
    """Check whether epoch seconds are within the supported timestamp range."""
    return as_column(seconds).between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return when(is_valid_epoch(seconds), timestamp_seconds(seconds))


def from_iso(text: ColumnOrName, tz: str = "UTC") -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` as local time in ``tz``, returning null if invalid.

    A time in a daylight saving gap shifts forward by the length of the gap; an ambiguous time
    resolves to the earlier timestamp.
    """
    text = as_column(text)
    timestamp = when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
    return timestamp if tz == "UTC" else to_utc_timestamp(timestamp, tz)


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``bucket_seconds``."""
    return timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp; ``seconds`` may be negative."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def is_within_seconds(start: ColumnOrName, end: ColumnOrName, seconds: int) -> Column:
    """Check whether ``end`` is at most ``seconds`` after ``start``, with microsecond precision."""
    return unix_micros(end) - unix_micros(start) <= seconds * MICROS_PER_SECOND


def to_local_date(timestamp: ColumnOrName, tz: str = "UTC") -> Column:
    """Return the calendar date of a timestamp in ``tz``."""
    if tz != "UTC":
        timestamp = from_utc_timestamp(timestamp, tz)
    return date_from_unix_date(
        time_bucket_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(to_local_date(timestamp), "week")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(to_local_date(timestamp), "month")


def start_of_day(date: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def format_time_of_day(timestamp: ColumnOrName, separator: str = ":") -> Column:
    """Format the UTC time of day as ``HH:MM:SS``, truncating fractional seconds."""
    seconds = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    parts = (
        floor(seconds / SECONDS_PER_HOUR),
        floor(seconds % SECONDS_PER_HOUR / 60),
        seconds % 60,
    )
    padded_parts = [lpad(part.cast("string"), 2, "0") for part in parts]
    return when(seconds.isNotNull(), concat_ws(separator, *padded_parts))


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC with no offset, and six fractional digits if nonzero."""
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        to_local_date(timestamp).cast("string"),
        lit("T"),
        format_time_of_day(timestamp),
        when(micros > 0, fraction).otherwise(""),
    )
