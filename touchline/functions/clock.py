"""Explicit clocks: every operator takes ``as_of`` instead of reading the wall clock.

``as_of`` may be an aware ``datetime``, a naive ``datetime`` or an ISO string
(both read as UTC), or epoch microseconds. It becomes a timestamp literal built
from epoch microseconds, so the result does not depend on the session time
zone and comparisons against it push down to the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = datetime | str | int

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_utc(value: AsOf) -> datetime:
    """Normalise an ``as_of`` argument to an aware UTC datetime."""
    if isinstance(value, int):
        return _EPOCH + timedelta(microseconds=value)
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value: AsOf) -> int:
    delta = to_utc(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def at(value: AsOf, shift: timedelta = timedelta(0)) -> Column:
    """Timestamp literal for ``value + shift``."""
    return F.timestamp_micros(F.lit(epoch_micros(to_utc(value) + shift)))


def micros(col: Column | str) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)
