"""Calendar parts: integer day keys, ISO week parts and month keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Day key such as 20190105."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(d: Column) -> Column:
    """Month key such as 201901, the physical partition of dated tables."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("int")


def iso_year(d: Column) -> Column:
    """ISO week-numbering year: 2019-12-30 is in 2020, 2010-01-01 in 2009."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def is_weekday(d: Column) -> Column:
    return (F.weekday(d) < 5).cast("int")
