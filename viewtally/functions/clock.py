"""Calendar arithmetic on ``date`` (YYYYMMDD) and ``hour`` (0 to 23) columns.

Time differences are computed on *epoch days* and *epoch hours*, integer offsets from
1970-01-01. Nothing here depends on the session's time zone, so every day has 24 hours.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    date_from_unix_date,
    dayofmonth,
    explode,
    expr,
    floor,
    lit,
    make_date,
    pmod,
    sequence,
    timestamp_add,
    unix_date,
    weekday,
)

from viewtally.functions import ColumnOrName, as_column

HOURS_PER_DAY = 24

_DAY_OF_ANY_YEAR = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"

DATE_PATTERN = f"(?:(?!0000)[0-9]{{4}}(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})0229)"
"""Regex for a valid YYYYMMDD date. Matching is several times cheaper than trying to parse it."""


def epoch_day(date: ColumnOrName = "date") -> Column:
    """Convert a YYYYMMDD date to days since 1970-01-01."""
    date = as_column(date)
    year = (date / 10000).cast("int")
    month = (date / 100).cast("int") % 100
    return unix_date(make_date(year, month, date % 100))


def epoch_hour(date: ColumnOrName = "date", hour: ColumnOrName = "hour") -> Column:
    """Convert a YYYYMMDD date and an hour to hours since 1970-01-01 00:00."""
    return epoch_day(date) * HOURS_PER_DAY + as_column(hour)


def timestamp_to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the epoch hour containing a ``TIMESTAMP_NTZ`` value."""
    timestamp = as_column(timestamp)
    return unix_date(timestamp.cast("date")) * HOURS_PER_DAY + F.hour(timestamp)


def epoch_hour_to_epoch_day(epoch_hours: ColumnOrName) -> Column:
    """Return the epoch day containing an epoch hour."""
    return floor(as_column(epoch_hours) / HOURS_PER_DAY).cast("int")


def epoch_day_to_date(epoch_days: ColumnOrName) -> Column:
    """Convert an epoch day to a YYYYMMDD date."""
    date = date_from_unix_date(epoch_days)
    return F.year(date) * 10000 + F.month(date) * 100 + dayofmonth(date)


def epoch_hour_to_date_and_hour(epoch_hours: ColumnOrName) -> tuple[Column, Column]:
    """Split an epoch hour into ``date`` and ``hour`` columns."""
    return epoch_day_to_date(epoch_hour_to_epoch_day(epoch_hours)).alias("date"), pmod(
        epoch_hours, lit(HOURS_PER_DAY)
    ).alias("hour")


def epoch_hour_to_timestamp(epoch_hours: ColumnOrName) -> Column:
    """Return the start of an epoch hour as a ``TIMESTAMP_NTZ``."""
    return timestamp_add(
        "HOUR", as_column(epoch_hours), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def date_to_month(date: ColumnOrName = "date") -> Column:
    """Truncate a YYYYMMDD date to its YYYYMM month."""
    return (as_column(date) / 100).cast("int")


def is_weekend(date: ColumnOrName = "date") -> Column:
    """Check whether a YYYYMMDD date is a Saturday or a Sunday."""
    return weekday(date_from_unix_date(epoch_day(date))) >= 5


def hour_bit(hour: ColumnOrName = "hour") -> Column:
    """Encode an hour as a single bit. Aggregate with ``bit_or`` for a bitmask of a day's hours."""
    return call_function("shiftleft", lit(1), as_column(hour))


def has_hour(mask: ColumnOrName, hour: ColumnOrName = "hour") -> Column:
    """Check whether an hour is set in a bitmask built from :func:`hour_bit`."""
    return bit_get(mask, hour) == 1


def explode_hours_of_day() -> Column:
    """Generate one row for each hour from 0 to 23."""
    return explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
