"""Column expressions that must not depend on session settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_day_of_week(ts: str | Column) -> Column:
    """1 = Sunday ... 7 = Saturday, in UTC."""
    return F.dayofweek(utc_date(ts))


def utc_day_of_month(ts: str | Column) -> Column:
    return F.dayofmonth(utc_date(ts))


def parse_utc(text: str | Column, pattern: str) -> Column:
    """Parse text with a Spark datetime pattern as a UTC wall-clock time.

    The whole text must match; anything else gives null, never an error. An
    explicit ``+0000`` offset is appended so the result does not depend on the
    session time zone.
    """
    return F.try_to_timestamp(F.concat(_c(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is null or 0 (never raises under ANSI mode)."""
    return F.try_divide(num, F.when(den != 0, den))


def java_string_hash(s: str | Column) -> Column:
    """Java ``String.hashCode`` as a signed 32-bit int: h = 31*h + code unit, wrapping.

    Computed with built-in expressions over the UTF-16 code units, so it stays in
    whole-stage codegen (no Python).
    """
    text = _c(s)
    # UTF-16 code units: encode big-endian and read two bytes per unit.
    hexed = F.hex(F.encode(text, "UTF-16BE"))
    n_units = (F.length(hexed) / F.lit(4)).cast("int")
    units = F.transform(
        F.sequence(F.lit(0), n_units - 1),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"),
    )
    units = F.when(n_units > 0, units).otherwise(F.array().cast("array<bigint>"))
    h = F.aggregate(units, F.lit(0).cast("long"), lambda acc, u: F.pmod(acc * 31 + u, F.lit(4294967296)))
    signed = F.when(h >= F.lit(2147483648), h - F.lit(4294967296)).otherwise(h)
    return F.when(text.isNotNull(), signed.cast("int"))
