"""Time parts, default partition dates and the region of a transaction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600
# The offset calendar has 30-day months and a 360-day year.
DAYS_PER_MONTH = 30
DEFAULT_YEAR = 2024

# Regions picked by id mod 3, in this order.
REGIONS = ("ap-south-1", "us-east-1", "eu-west-1")

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _floor_div(col: Column, divisor: int) -> Column:
    return F.floor(col / F.lit(divisor))


def offset_parts(t: Column) -> dict[str, Column]:
    """Hour, weekend, month and day from seconds since an arbitrary start.

    Day d = floor(t / 86400); weekend when d mod 7 >= 5; months have 30 days
    and repeat every 12. All remainders are non-negative.
    """
    d = _floor_div(t, SECONDS_PER_DAY)
    return {
        "transaction_hour": F.pmod(_floor_div(t, SECONDS_PER_HOUR), F.lit(24)).cast("int"),
        "is_weekend": (F.pmod(d, F.lit(7)) >= 5).cast("int"),
        "month": (F.pmod(_floor_div(d, DAYS_PER_MONTH), F.lit(12)) + 1).cast("int"),
        "day": (F.pmod(d, F.lit(DAYS_PER_MONTH)) + 1).cast("int"),
    }


def calendar_parts(ts: Column, dtype: T.DataType) -> dict[str, Column]:
    """Hour, weekend (Saturday or Sunday), year, month and day of a real time.

    Text is parsed leniently: what does not parse gives null parts.
    """
    if isinstance(dtype, T.StringType):
        ts = F.try_to_timestamp(ts)
    return {
        "transaction_hour": F.hour(ts).cast("int"),
        "is_weekend": F.dayofweek(ts).isin(1, 7).cast("int"),
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
    }


def epoch_parts(t: Column) -> dict[str, Column]:
    """Calendar parts of integer Unix seconds, in UTC whatever the session zone."""
    secs = t.cast("long")
    days = _floor_div(secs, SECONDS_PER_DAY)
    date = F.date_from_unix_date(days.cast("int"))
    return {
        "transaction_hour": F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int"),
        "is_weekend": F.dayofweek(date).isin(1, 7).cast("int"),
        "year": F.year(date).cast("int"),
        "month": F.month(date).cast("int"),
        "day": F.dayofmonth(date).cast("int"),
    }


def id_to_int(id_col: Column, dtype: T.DataType) -> Column:
    """An integer standing for the id: the id itself when integral, else a hash.

    The hash makes text ids usable for the modulo rules without failing casts.
    """
    if isinstance(dtype, INTEGRAL):
        return id_col.cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.floor(id_col).cast("long")
    return F.when(id_col.isNotNull(), F.xxhash64(id_col))


def default_partition_date(id_int: Column | None) -> dict[str, Column]:
    """Year, month and day for a source without a time column."""
    if id_int is None:
        return {"year": F.lit(DEFAULT_YEAR), "month": F.lit(1), "day": F.lit(1)}
    return {
        "year": F.lit(DEFAULT_YEAR),
        "month": (F.pmod(id_int, F.lit(12)) + 1).cast("int"),
        "day": (F.pmod(id_int, F.lit(DAYS_PER_MONTH)) + 1).cast("int"),
    }


def region_for_id(id_int: Column | None) -> Column:
    """One of the three regions, by id mod 3; the first one without an id."""
    if id_int is None:
        return F.lit(REGIONS[0])
    names = F.array(*[F.lit(r) for r in REGIONS])
    return F.element_at(names, (F.pmod(id_int, F.lit(3)) + 1).cast("int"))
