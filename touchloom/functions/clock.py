"""Date and time helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY_TIME_PATTERN = "M/d/yyyy h:mm:ss a"

# Entry time formats used by producers, each mapped to the regex that the input must match.
_ENTRY_TIME_FORMATS = {
    ENTRY_TIME_PATTERN: r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d:\d\d [AP]M\z",
    "dd.MM.yyyy HH:mm:ss": r"\A\d\d\.\d\d\.(?!0000)\d{4} \d\d:\d\d:\d\d\z",
}


def timestamp_or_now(fixed_time: datetime | None) -> Column:
    """Return ``fixed_time`` as a literal (UTC if naive), or the current timestamp if it is None."""
    if fixed_time is None:
        return F.current_timestamp()
    return F.lit(fixed_time if fixed_time.tzinfo else fixed_time.replace(tzinfo=UTC))


def format_entry_time(instant: Column) -> Column:
    """An instant as touchpoints carry it, such as '2/26/2024 2:37:59 PM'."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    return F.to_csv(
        F.struct(instant), {"timestampFormat": ENTRY_TIME_PATTERN, "timeZone": "UTC"}
    )


def parse_entry_time(text: Column) -> Column:
    """Parse a month-first or day-first entry time; other formats and invalid dates return null."""
    utc_text = F.concat(text, F.lit(" Z"))
    return F.coalesce(
        *(
            F.when(
                text.rlike(regex), F.try_to_timestamp(utc_text, F.lit(f"{pattern} X"))
            )
            for pattern, regex in _ENTRY_TIME_FORMATS.items()
        )
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor_div(F.unix_micros(instant), to_microseconds(width))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(microseconds_between(start, end), 1_000_000)
