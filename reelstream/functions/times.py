"""Time arithmetic in epoch milliseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_millis,
    unix_millis,
    unix_seconds,
    when,
    year,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# A row is late if it arrives more than this long after its event time.
ALLOWED_LATENESS = timedelta(minutes=10)

_MILLISECOND = timedelta(milliseconds=1)

# ISO-8601 timestamp. Capture groups: date and time through the minute, seconds, and UTC offset.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(?:(:\d\d)(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"

# ISO-8601 basic format (no separators). The last group captures fractional seconds and UTC offset.
_ISO_BASIC_TIMESTAMP_PATTERN = (
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)?([.,Z+-].*|)\z"
)


def to_millis(time: timedelta | datetime) -> int:
    """Convert a duration to milliseconds or a datetime (UTC if naive) to epoch milliseconds."""
    if isinstance(time, datetime):
        time = time.replace(tzinfo=time.tzinfo or UTC) - EPOCH
    return time // _MILLISECOND


def from_millis(milliseconds: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return EPOCH + milliseconds * _MILLISECOND


def timestamp_literal(time: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are UTC; ``lit`` would use the system zone."""
    return timestamp_millis(lit(to_millis(time)))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_millis(duration)} milliseconds"


def floor_to(milliseconds: Column, unit: timedelta) -> Column:
    """Round epoch milliseconds down to a multiple of ``unit``."""
    return milliseconds - pmod(milliseconds, to_millis(unit))


def ceil_to(milliseconds: Column, unit: timedelta) -> Column:
    """Round epoch milliseconds up to a multiple of ``unit``."""
    return milliseconds + pmod(-milliseconds, to_millis(unit))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _utc_date(unix_seconds(timestamp))


def utc_year(epoch_seconds: Column) -> Column:
    """Extract the UTC year from epoch seconds."""
    return year(_utc_date(epoch_seconds))


def is_late_arrival(event_time_col: str, allowed_lateness: timedelta) -> Column:
    """Check whether ``received_at`` is more than ``allowed_lateness`` after the event time."""
    return unix_millis("received_at") - unix_millis(event_time_col) > to_millis(
        allowed_lateness
    )


def iso_to_epoch_seconds(text: Column) -> Column:
    """Parse an ISO-8601 timestamp to integer epoch seconds, or null if invalid. Defaults to UTC."""
    extended = regexp_replace(text, _ISO_BASIC_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6$7")
    is_basic = substring(text, 9, 1) == "T"
    text = when(is_basic, regexp_replace(extended, r"(T..:..):(?!\d)", "$1")).otherwise(
        text
    )

    def extract_group(group: int, default: str) -> Column:
        match = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group)
        return coalesce(nullif(match, lit("")), lit(default))

    normalized = concat(
        extract_group(1, "invalid"), extract_group(2, ":00"), extract_group(3, "Z")
    )
    return unix_seconds(normalized.try_cast("timestamp"))


def _utc_date(epoch_seconds: Column) -> Column:
    days = floor(epoch_seconds / timedelta(days=1).total_seconds())
    return date_from_unix_date(days.try_cast("int"))
