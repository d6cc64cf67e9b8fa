"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, timestamp_diff


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return timestamp_diff("MICROSECOND", start_of_day(date(1970, 1, 1)), timestamp)


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``duration`` that contains ``timestamp``."""
    micros = epoch_micros(timestamp)
    width = lit(to_micros(duration))
    return call_function("div", micros - pmod(micros, width), width)
