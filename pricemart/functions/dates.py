"""Date keys, calendar periods and UTC timestamps, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def date_key(day: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key, which is stable across loads."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert a :func:`date_key` value back to a date."""
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(day, "week")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def request_date(day: Column | str) -> Column:
    """Format the date as dd/MM/yyyy for feed requests."""
    return F.date_format(day, "dd/MM/yyyy")


def parse_request_date(text: Column) -> Column:
    """Parse a date in strict dd/MM/yyyy format, returning null if invalid."""
    pattern = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$2-$1").try_cast("date"),
    )


def utc_time(since_epoch: Column, unit: str = "SECOND") -> Column:
    """Convert an epoch time in the given unit to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(unit, since_epoch, _epoch())


def epoch_seconds(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to epoch seconds, rounding down."""
    return F.floor((time - _epoch()).cast("decimal(18, 6)")).cast("bigint")


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
