"""Conversions between UTC ``timestamp_ntz`` values and instants, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)
MAX_EPOCH_MILLIS = 9 * 10**15


def utc_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime. ``lit`` would interpret it in the local time zone."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def utc_to_instant(utc: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant, as required for watermarks."""
    return timestamp_seconds((utc - utc_literal(EPOCH)).cast("decimal(20, 6)"))


def instant_to_utc(instant: Column) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(instant), utc_literal(EPOCH))


def millis_to_instant(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to an instant, or null if outside the timestamp range."""
    return when(
        epoch_millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
        timestamp_millis(epoch_millis),
    )
