"""Time helpers for zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000


def epoch_micros(col: str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` column, with no zone shift."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{col}`)")


def bucket_of(micros: Column, width_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``micros``."""
    return F.floor(micros / F.lit(width_seconds * MICROS_PER_SECOND)).cast("bigint")


def as_instant(col: str) -> Column:
    """A zone-less timestamp as a ``timestamp`` instant with the same wall clock in UTC.

    Watermarks need ``timestamp`` columns; going through epoch microseconds
    keeps the event time independent of the session time zone.
    """
    return F.timestamp_micros(epoch_micros(col))


def ntz_from_micros(micros: Column) -> Column:
    """The zone-less timestamp ``micros`` microseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
