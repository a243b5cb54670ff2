"""Arithmetic on exchange-local timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone and
give wrong results at DST transitions. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    extract,
    get,
    hour,
    lit,
    make_dt_interval,
    split,
)

MINUTES_PER_DAY = 24 * 60
MARKET_CLOSE_MINUTE = 15 * 60 + 30
SECONDS_PER_YEAR = 365 * 24 * 3600


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return make_dt_interval(mins=lit(count))


def date_of(ts: Column | str = "ts") -> Column:
    """Return the calendar date of a timestamp."""
    return (col(ts) if isinstance(ts, str) else ts).cast("date")


def at_minute(day: Column, minute: Column | int) -> Column:
    """Return the timestamp ``minute`` minutes after the start of ``day``."""
    return day.cast("timestamp_ntz") + minutes(minute)


def minute_of_day(ts: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(ts) * 60 + F.minute(ts)


def floor_to_minutes(ts: Column, step: int = 1) -> Column:
    """Round down to a multiple of ``step`` minutes since midnight."""
    minute = minute_of_day(ts)
    return at_minute(date_of(ts), minute - minute % step)


def ceil_to_minutes(ts: Column, step: int) -> Column:
    """Round up to a multiple of ``step`` minutes since midnight; exact multiples are unchanged."""
    return floor_to_minutes(ts - expr("INTERVAL 1 MICROSECOND"), step) + minutes(step)


def is_whole_minute(ts: Column) -> Column:
    """Return whether the timestamp falls exactly on a minute boundary."""
    return extract(lit("SECOND"), ts) == 0


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def time_to_expiry(ts: Column, expiry: Column) -> Column:
    """Return years (ACT/365) from ``ts`` to market close on ``expiry``; negative once expired."""
    return (
        seconds_between(ts, at_minute(expiry, MARKET_CLOSE_MINUTE)) / SECONDS_PER_YEAR
    )


def parse_minute_of_day(time_str: Column) -> Column:
    """Parse an ``HH:MM`` string into minutes since midnight; null if it cannot be parsed."""
    parts = split(time_str, ":")
    return get(parts, 0).try_cast("int") * 60 + get(parts, 1).try_cast("int")
