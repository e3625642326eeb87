"""Card masking, the address mismatch flag and the late-hour weight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CARD_MASK_PREFIX = "****-****-****-"

# Hours of day that carry the higher risk weight: 23:00 to 04:59.
LATE_HOURS = (23, 0, 1, 2, 3, 4)


def mask_card(card: Column, dtype: T.DataType) -> Column:
    """The prefix plus the last four characters of the card number.

    Numbers are written as plain integers first (no sign, no decimal point),
    so a double 13926.0 masks as '-3926', not '26.0'.
    """
    if isinstance(dtype, T.StringType):
        text = card
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = F.when(~F.isnan(card), F.abs(card).cast(T.DecimalType(38, 0)).cast("string"))
    elif isinstance(dtype, T.NumericType):
        text = F.abs(card.cast(T.DecimalType(38, 0))).cast("string")
    else:
        text = card.cast("string")
    return F.when(text.isNotNull(), F.concat(F.lit(CARD_MASK_PREFIX), F.right(text, F.lit(4))))


def geo_flag(a: Column, a_type: T.DataType, b: Column, b_type: T.DataType) -> Column:
    """1 if the two addresses differ, 0 if equal, null if either is null.

    Two numbers compare as numbers; anything else compares as text, which
    never fails under ANSI casts.
    """
    if isinstance(a_type, T.NumericType) and isinstance(b_type, T.NumericType):
        return (a.cast("double") != b.cast("double")).cast("int")
    return (a.cast("string") != b.cast("string")).cast("int")


def hour_risk_score(hour: Column) -> Column:
    return F.when(hour.isin(*LATE_HOURS), F.lit(1.5)).otherwise(F.lit(1.0))
