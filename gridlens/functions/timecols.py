"""Time expressions: epoch-aligned buckets, local market days and wall times.

All functions return Columns evaluated inside whole-stage codegen.  They
assume the session time zone is UTC (see ``gridlens.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.session import MARKET_ZONE

MICROS = 1_000_000
SLOT_SECONDS = 15 * 60
HOUR_SECONDS = 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(c, seconds: int) -> Column:
    """Floor a timestamp to an epoch-aligned bucket of ``seconds`` (no date_bin in Spark)."""
    micros = F.unix_micros(_col(c))
    step = F.lit(seconds * MICROS)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def slot(c) -> Column:
    """The 15-minute UTC slot a time falls in; an hourly row falls in its starting slot."""
    return floor_time(c, SLOT_SECONDS)


def hour_bucket(c) -> Column:
    return floor_time(c, HOUR_SECONDS)


def seconds_between(later, earlier) -> Column:
    """Whole and fractional seconds between two timestamps as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS))


def add_seconds(c, seconds) -> Column:
    """Timestamp plus a (column or literal) number of seconds, microsecond exact."""
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(_col(c)) + (secs * MICROS).cast("long"))


def local_time(c, zone: str = MARKET_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant."""
    return F.from_utc_timestamp(_col(c), zone)


def local_date(c, zone: str = MARKET_ZONE) -> Column:
    """The true local calendar date of a UTC instant."""
    return F.to_date(local_time(c, zone))


def wall_to_utc(wall, zone: str = MARKET_ZONE, ambiguous: str = "first", nonexistent: str = "shift_forward") -> Column:
    """Convert a naive local wall time to a UTC instant with explicit DST rules.

    ``ambiguous``: ``first`` (earlier instant), ``second`` (later) or ``null``.
    ``nonexistent``: ``shift_forward`` (first valid instant after the skipped
    hour) or ``null``.  A wall time is ambiguous when the instant one hour
    after its first reading shows the same wall time; it does not exist when
    the round trip back to wall time differs.
    """
    w = _col(wall)
    first = F.to_utc_timestamp(w, zone)
    one_hour_later = first + F.expr("INTERVAL 1 HOUR")
    is_ambiguous = F.from_utc_timestamp(one_hour_later, zone) == w
    is_nonexistent = F.from_utc_timestamp(first, zone) != w
    if ambiguous == "first":
        amb = first
    elif ambiguous == "second":
        amb = one_hour_later
    elif ambiguous == "null":
        amb = F.lit(None).cast("timestamp")
    else:
        raise ValueError(f"unknown ambiguous policy {ambiguous!r}")
    if nonexistent == "shift_forward":
        gap_end = F.date_trunc("hour", w) + F.expr("INTERVAL 1 HOUR")
        non = F.to_utc_timestamp(gap_end, zone)
    elif nonexistent == "null":
        non = F.lit(None).cast("timestamp")
    else:
        raise ValueError(f"unknown nonexistent policy {nonexistent!r}")
    return F.when(w.isNull(), F.lit(None).cast("timestamp")).when(is_nonexistent, non).when(is_ambiguous, amb).otherwise(first)


def is_ambiguous_wall(wall, zone: str = MARKET_ZONE) -> Column:
    w = _col(wall)
    return F.from_utc_timestamp(F.to_utc_timestamp(w, zone) + F.expr("INTERVAL 1 HOUR"), zone) == w


def is_nonexistent_wall(wall, zone: str = MARKET_ZONE) -> Column:
    w = _col(wall)
    return F.from_utc_timestamp(F.to_utc_timestamp(w, zone), zone) != w


def resolution_hours(code) -> Column:
    """Hours per row of an ISO resolution code: PT15M 0.25, PT30M 0.5, else 1."""
    c = _col(code)
    return F.when(c == "PT15M", F.lit(0.25)).when(c == "PT30M", F.lit(0.5)).otherwise(F.lit(1.0))
