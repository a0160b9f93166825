"""Timestamp conversions. Timestamps are UTC in `timestamp_ntz`; nothing here depends on the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d"
_BASIC_FORMAT_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"
_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a naive UTC datetime to epoch milliseconds."""
    return (timestamp - _EPOCH) // timedelta(milliseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC datetime as a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def from_epoch_ms(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    is_in_range = millis.between(to_epoch_ms(datetime.min), to_epoch_ms(datetime.max))
    return F.when(
        is_in_range, F.timestamp_add("MILLISECOND", millis, timestamp_literal(_EPOCH))
    )


def from_epoch_us(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(_EPOCH))


def epoch_us(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return F.call_function(
        "div",
        timestamp - timestamp_literal(_EPOCH),
        F.expr("INTERVAL '0.000001' SECOND"),
    )


def epoch_ms(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return F.floor(
        (timestamp - timestamp_literal(_EPOCH)).cast("decimal(18,6)") * 1000
    ).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def minute_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_add("MINUTE", F.minute(timestamp), hour_start(timestamp))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp known to be UTC, with or without a trailing Z; null if invalid."""
    return F.when(
        text.rlike(rf"^\s*{_DATE_PATTERN}"),
        F.replace(text, F.lit("Z")).try_cast("timestamp_ntz"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date and time into a UTC timestamp, assuming UTC if it has no offset; null if invalid."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    normalized = F.regexp_replace(
        normalized, rf"{_BASIC_FORMAT_PATTERN}(\d\d)", "$1-$2-$3T$4:$5:$6"
    )
    normalized = F.regexp_replace(normalized, _BASIC_FORMAT_PATTERN, "$1-$2-$3T$4:$5")
    with_seconds = F.regexp_replace(normalized, rf"({_TIME_PATTERN})(?!:)", "$1:00")
    with_zone = F.regexp_replace(with_seconds, r"(:\d\d:\d\d(\.\d+)?)$", "$1Z")
    micros = F.unix_micros(with_zone.try_cast("timestamp"))
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}:\d\d(\.\d+)?Z\z"),
        text.try_cast("timestamp_ntz"),
    ).when(
        normalized.rlike(
            rf"^{_DATE_PATTERN}{_TIME_PATTERN}(:\d\d(\.\d+)?)?{_ZONE_PATTERN}?\z"
        ),
        from_epoch_us(micros),
    )
