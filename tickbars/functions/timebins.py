"""Time arithmetic in whole microseconds, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 1440 * MICROS_PER_MINUTE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC."""
    return F.unix_micros(_col(ts))


def floor_time(ts, width_micros: int) -> Column:
    """Start of the half-open bin of ``width_micros`` holding ``ts``, counted from the epoch.

    ``pmod`` keeps the floor correct before 1970 as well.
    """
    u = micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(width_micros)))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    days = F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def elapsed_seconds(later, earlier) -> Column:
    """``later - earlier`` in seconds with all six decimals, computed in microseconds."""
    diff = (micros(later) - micros(earlier)).cast("decimal(20,0)")
    return (diff / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")


def order_key(ts="ts", seq="seq") -> Column:
    """One sortable decimal for the order ``(ts, seq)``, valid for ``0 <= seq < 10**19``.

    A single scalar key lets ``min_by``/``max_by`` run in a hash aggregate, which a
    struct key would turn into a sort aggregate.
    """
    shift = F.expr("CAST(10000000000000000000 AS DECIMAL(38,0))")
    return micros(ts).cast("decimal(38,0)") * shift + _col(seq).cast("decimal(38,0)")
