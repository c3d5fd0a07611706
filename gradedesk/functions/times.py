"""Strict ISO-8601 parsing and arithmetic on UTC `timestamp_ntz` values.

`date_trunc`, `timestampdiff` and `unix_micros` convert through the session time zone and shift timestamps
that fall in a daylight-saving gap. The functions here are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    regexp_extract,
    replace,
    when,
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR = r"(?:[01][0-9]|2[0-3])"
_TIME_OF_DAY = rf"{_HOUR}:[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
_OFFSET = rf"[+-]{_HOUR}:?[0-5][0-9]"
# Group 1 is the local date and time, group 2 a numeric UTC offset. Date-only values can't have an offset.
_ISO_TIME = rf"\A({_DATE}(?:\z|[T ]{_TIME_OF_DAY}))(?:Z|({_OFFSET}))?\z"


def iso_date(text: Column) -> Column:
    """Parse a strict `YYYY-MM-DD` date. Return null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def iso_time(text: Column) -> Column:
    """Parse `YYYY-MM-DD[(T| )hh:mm[:ss[.fraction]][Z|±hh[:]mm]]` as a UTC timestamp; return null if invalid.

    The time defaults to midnight and the offset to UTC. Fractional seconds are truncated to microseconds.
    """
    local_ts = regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    offset = replace(regexp_extract(text, _ISO_TIME, 2), lit(":"))
    hhmm = lpad(offset, 5, "0").cast("int")
    return local_ts - make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return make_dt_interval(hours=lit(count))


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def _to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(20,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded toward negative infinity."""
    return floor(_to_seconds(end - start)).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (_to_seconds(ts - lit("1970-01-01").cast("timestamp_ntz")) * 1_000_000).cast(
        "long"
    )


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in whole 365-day years on the date of `as_of`."""
    return floor(datediff(as_of.cast("date"), birth_date) / 365).cast("int")
