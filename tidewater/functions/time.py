"""Event-time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}


def micros(duration: str) -> int:
    """'5 minutes', '30 min', '2h', '10 s', '1 day' -> microseconds."""
    text = duration.strip().lower()
    num = ""
    while text and (text[0].isdigit() or text[0] == "."):
        num, text = num + text[0], text[1:]
    unit = text.strip()[:1] or "s"
    if text.strip().startswith("ms") or text.strip().startswith("milli"):
        return int(float(num) * 1000)
    return int(float(num) * MICROS[unit])


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_us(ts) -> Column:
    return F.unix_micros(col_of(ts))


def from_us(us) -> Column:
    return F.timestamp_micros(us)


def window_start_us(ts, size: str, offset_us: int = 0) -> Column:
    """Start (epoch microseconds) of the epoch-aligned tumbling window holding ts."""
    s = micros(size)
    return F.floor((epoch_us(ts) - F.lit(offset_us)) / F.lit(s)).cast("long") * F.lit(s) + F.lit(offset_us)


def tumble_start(ts, size: str) -> Column:
    return from_us(window_start_us(ts, size))


def whole_units_between(start, end, unit: str) -> Column:
    """Whole units (elapsed time floored) from start to end, e.g. minutes idle."""
    u = micros(f"1 {unit}")
    return F.floor((epoch_us(end) - epoch_us(start)) / F.lit(u)).cast("long")


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_us(ts) / F.lit(MICROS["d"])).cast("int"))


def utc_wall(ts) -> Column:
    """Shift so that formatting in the session zone prints UTC wall-clock time."""
    return F.to_utc_timestamp(col_of(ts), F.current_timezone())


def epoch_seconds(ts) -> Column:
    return F.floor(epoch_us(ts) / F.lit(MICROS["s"])).cast("long")
