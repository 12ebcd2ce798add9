"""Time columns that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch_micros(c: Column, dtype: T.DataType) -> Column:
    """Microseconds since the epoch; a timestamp without time zone is read as UTC wall-clock time."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), c)
    return F.unix_micros(c)


def utc_instant(c: Column, dtype: T.DataType) -> Column:
    """The column as a timestamp instant; wall-clock values without time zone are taken as UTC."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_micros(epoch_micros(c, dtype))
    return c


def hour_of_epoch_millis(millis: Column) -> Column:
    """Start of the UTC hour holding an epoch-millisecond position, as a timestamp."""
    return F.timestamp_millis((F.floor(millis / F.lit(3_600_000.0)) * F.lit(3_600_000)).cast("long"))
