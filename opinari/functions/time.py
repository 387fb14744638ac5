"""Time expressions. All of them give the same answer whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time: date, ``T`` or a space, time, optional fraction, optional zone.
# ``\z`` also rejects a line break at the end.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?\z"
# The same with microseconds at most and a zone written ``Z`` or ``+HH:MM``.
PLAIN_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str, shape: str = ISO_DATETIME) -> Column:
    """Parse an ISO-8601 string to a timestamp; anything else gives null.

    Strings without a zone are read as UTC. Impossible values (month 13, hour 25)
    and other shapes (``yesterday``, epoch seconds, ``08/05/2026 11:02``) give null
    rather than failing, also under ANSI mode. ``shape`` may narrow what is accepted.
    """
    s = _col(c)
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(shape), zoned.try_cast("timestamp"))


def resolve_event_time(c: Column | str | None, now: Column | dt.datetime | None = None) -> Column:
    """Event time of a row: its parsed time when valid, else the run's clock.

    ``now`` defaults to ``current_timestamp()``, which is one value per query.
    """
    clock = (F.current_timestamp() if now is None
             else (F.lit(now) if isinstance(now, dt.datetime) else now))
    if c is None:
        return clock
    return F.coalesce(parse_event_time(c), clock)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as a DATE."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def day_string(c: Column | str) -> Column:
    """The UTC day of a timestamp as ``YYYY-MM-DD``."""
    return F.date_format(utc_date(c), "yyyy-MM-dd")


def iso_timestamp_string(c: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` in UTC, with ``.ffffff`` only when the microseconds are not zero."""
    micros = F.unix_micros(_col(c))
    day_micros = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    secs = F.floor(day_micros / 1_000_000).cast("long")
    frac = F.pmod(micros, F.lit(1_000_000))
    base = F.format_string("%sT%02d:%02d:%02d", day_string(c), (secs / 3600).cast("int"),
                           F.pmod(secs / 60, F.lit(60)).cast("int"), F.pmod(secs, F.lit(60)).cast("int"))
    return F.when(micros.isNull(), F.lit(None)).otherwise(
        F.concat(base, F.when(frac != 0, F.format_string(".%06d", frac)).otherwise(F.lit(""))))


def as_date(value: dt.date | str) -> dt.date:
    """A date from a date, a datetime or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_range_filter(c: Column | str, start_date: dt.date | str | None = None,
                     end_date: dt.date | str | None = None) -> Column:
    """Keep whole UTC days from ``start_date`` to ``end_date``, both included.

    Either bound may be absent. The bounds become timestamp literals, so the
    predicate reaches the Parquet scan; a null time fails any bound.
    """
    ts = _col(c)
    cond = F.lit(True)
    if start_date not in (None, ""):
        start = dt.datetime.combine(as_date(start_date), dt.time(), dt.timezone.utc)
        cond = cond & (ts >= F.lit(start))
    if end_date not in (None, ""):
        end = dt.datetime.combine(as_date(end_date) + dt.timedelta(days=1), dt.time(),
                                  dt.timezone.utc)
        cond = cond & (ts < F.lit(end))
    return cond
