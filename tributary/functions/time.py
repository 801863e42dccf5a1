"""Time helpers that never depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# ISO-8601 local time with an optional 1-6 digit fraction and no zone.
ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def utc_micros(value) -> int:
    """Epoch microseconds of a datetime or ISO string taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def ntz_from_micros(micros: Column) -> Column:
    """Epoch microseconds as TIMESTAMP_NTZ (wall time in UTC)."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def ntz_micros(ntz: Column) -> Column:
    """Epoch microseconds of a TIMESTAMP_NTZ read as UTC wall time."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ntz)


def ts_from_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def floor_ts(ts: Column, seconds: int, origin_micros: int = 0) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``; buckets start at ``origin``."""
    step = seconds * 1_000_000
    rel = F.unix_micros(ts) - F.lit(origin_micros)
    start = F.lit(origin_micros) + F.floor(rel / F.lit(step)).cast("long") * F.lit(step)
    return F.timestamp_micros(start)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_iso_utc(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.f]`` (1-6 fraction digits, no zone) read as UTC; else null."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")),
                                F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(text.rlike(ISO_LOCAL), parsed)
