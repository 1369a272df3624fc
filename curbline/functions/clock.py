"""Dispatch round and timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUND_SECONDS = 2
MICROS_PER_SECOND = 1_000_000


def floor_div(value: Column, divisor: int) -> Column:
    """Divide, rounding toward negative infinity. The result is exact for any long."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def round_id(ts_col: str = "ts", seconds: int = ROUND_SECONDS) -> Column:
    """Return the ID of the epoch-aligned round that contains the timestamp."""
    if seconds < 1:
        raise ValueError(f"a round lasts at least one second, got {seconds}")
    micros = f"unix_micros({ts_col})"
    duration = seconds * MICROS_PER_SECOND
    return F.expr(f"({micros} - pmod({micros}, {duration})) div {duration}").alias(
        "round_id"
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1_000)


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def ntz_to_micros(ts_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since 1970-01-01 00:00:00."""
    seconds = (F.col(ts_col) - _ntz_epoch()).cast("decimal(20,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def micros_to_ntz(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; the inverse of :func:`ntz_to_micros`."""
    seconds = micros.cast("decimal(20,0)") / MICROS_PER_SECOND
    return _ntz_epoch() + seconds.cast("decimal(20,6)").cast("interval second")
