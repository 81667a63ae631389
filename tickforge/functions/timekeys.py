"""Time conversions that do not depend on the session time zone.

Epoch milliseconds become instants with ``timestamp_millis`` (exact to the
millisecond).  Calendar dates and hour floors are computed from epoch
arithmetic, so they are UTC dates and UTC hours whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_ts(ms: str | Column) -> Column:
    return F.timestamp_millis(_col(ms))


def ts_to_epoch_ms(ts: str | Column) -> Column:
    return F.unix_millis(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_millis(_col(ts)) / F.lit(MS_PER_DAY)).cast("int"))


def floor_ts(ts: str | Column, width_ms: int) -> Column:
    """Start of the aligned UTC bucket of ``width_ms`` holding the timestamp."""
    ms = F.unix_millis(_col(ts))
    return F.timestamp_millis(F.floor(ms / F.lit(width_ms)).cast("long") * F.lit(width_ms))
