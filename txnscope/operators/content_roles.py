"""Roles told by what columns hold, for uploads whose names tell nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A column has a role if more than this share of its filled cells look like it.
FITTING_SHARE = 0.9
#: Text that starts as a date in ISO order; a plain number is no date, though Spark reads it as a year.
DATE_TEXT = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
#: Card numbers have 12 to 19 digits.
CARD_TEXT = r"^\s*[0-9]{12,19}\s*$"
WHOLE_NUMBERS = (T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_time(cell: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return cell.isNotNull()
    if isinstance(dtype, T.StringType):
        return cell.rlike(DATE_TEXT) & F.trim(cell).try_cast("timestamp_ntz").isNotNull()
    return F.lit(False)


def _is_card(cell: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return cell.rlike(CARD_TEXT)
    if isinstance(dtype, WHOLE_NUMBERS):
        # A decimal without its fraction shows all digits, where a double would show an exponent.
        whole = cell.try_cast("decimal(38,0)")
        return (whole == cell) & whole.cast("string").rlike(CARD_TEXT)
    return F.lit(False)


LOOKS_LIKE = {"timestamp": _is_time, "card_number": _is_card}


def roles_by_content(df: DataFrame) -> dict[str, list[str]]:
    """For time and card number the columns that hold such values, in schema order, and as
    product_code all filled text columns, which still have to pass the test for categories.

    One scan of the table answers for all columns.
    """
    cells = [(f.name, F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    filled = [F.count(cell) for _, cell, _ in cells]
    fits = [F.count_if(test(cell, dtype)) for test in LOOKS_LIKE.values() for _, cell, dtype in cells]
    counts = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(filled + fits)]).first()
    n = len(cells)
    found = {
        role: [name for i, (name, _, _) in enumerate(cells) if counts[n * k + i] > FITTING_SHARE * counts[i]]
        for k, role in enumerate(LOOKS_LIKE, 1)
    }
    found["product_code"] = [name for i, (name, _, dtype) in enumerate(cells) if counts[i] and isinstance(dtype, T.StringType)]
    return found


def read_time_text(df: DataFrame, column: str | None) -> DataFrame:
    """``df`` with the text of ``column`` read as times without a zone; other types stay."""
    if column is None or not isinstance(df.schema[column].dataType, T.StringType):
        return df
    return df.withColumn(column, F.trim(F.col(f"`{column}`")).try_cast("timestamp_ntz"))
