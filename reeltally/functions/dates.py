"""Date and time expressions. Timestamps are timezone-naive, and no expression adds a time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    timestamp_add,
    trunc,
    when,
)

from reeltally.functions.numbers import integer_divide

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = datetime(1970, 1, 1)
_INT_RANGE = (-(2.0**31), 2.0**31 - 1)


def has_known_year(column: str = "year_of_release") -> Column:
    """Check that a year is not null, NaN or out of int range. Supports Parquet filter pushdown."""
    return col(column).between(*_INT_RANGE)


def known_year(column: str = "year_of_release") -> Column:
    """Return the year truncated to int, or null if it is unknown."""
    return when(has_known_year(column), col(column).cast("int"))


def decade_of(year: Column | str = "year_of_release") -> Column:
    """Truncate an integer year toward zero to its decade: 1999 gives 1990, and -15 gives -10."""
    return (integer_divide(year, 10) * 10).cast("int")


def day_of(column: str = "rating_date") -> Column:
    """Return the calendar date of a timestamp."""
    return col(column).cast("date")


def month_of(column: str = "rating_date") -> Column:
    """Return the first day of a timestamp's calendar month."""
    return trunc(day_of(column), "month")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal; `lit` would interpret `value` in the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_micros(column: str) -> Column:
    """Return wall-clock epoch microseconds. `timestamp_diff` would apply the session time zone."""
    return call_function(
        "div",
        col(column) - timestamp_ntz_literal(_EPOCH),
        lit(timedelta(microseconds=1)),
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `to_micros`."""
    return timestamp_add("MICROSECOND", micros, timestamp_ntz_literal(_EPOCH))


def time_bucket(column: str, width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    micros = to_micros(column)
    return integer_divide(micros - pmod(micros, lit(width_micros)), width_micros)
