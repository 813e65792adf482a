"""Typing of raw text fields.

Every parser returns NULL for text it cannot type; `*_ok` companions say
whether present text typed cleanly, which the feed checks use.  Nothing is
trimmed: case and spaces are part of the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_MDY = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_TIME = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def text_or_null(c: Column) -> Column:
    return F.when(present(c), c)


def parse_int(c: Column) -> Column:
    """Optionally signed integer that fits 32 bits."""
    return F.when(c.rlike(_INT), c.try_cast("int"))


def parse_decimal(c: Column, precision: int, scale: int) -> Column:
    """Plain decimal text with at most `scale` places that fits the type."""
    plain = rf"\A[+-]?([0-9]+(\.[0-9]{{0,{scale}}})?|\.[0-9]{{1,{scale}}})\z"
    return F.when(c.rlike(plain), c.try_cast(T.DecimalType(precision, scale)))


def parse_rounded(c: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half away from zero to `scale` places."""
    wide = F.when(c.rlike(_DECIMAL), c.try_cast(T.DecimalType(38, 18)))
    return F.round(wide, scale).try_cast(T.DecimalType(precision, scale))


def parse_mdy_date(c: Column) -> Column:
    """Month/day/year with optional zero padding; impossible dates are NULL."""
    return F.when(c.rlike(_MDY), F.try_to_date(c, "M/d/yyyy"))


def parse_time_of_day(c: Column) -> Column:
    """H:mm or H:mm:ss with hour 0-23, written back as HH:mm:ss."""
    hour = F.when(F.substring(c, 2, 1) == ":", "0").otherwise("")
    seconds = F.when(F.length(c) <= 5, ":00").otherwise("")
    return F.when(c.rlike(_TIME), F.concat(hour, c, seconds))


def utc_date(ts: Column, session_time_zone: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, session_time_zone))
