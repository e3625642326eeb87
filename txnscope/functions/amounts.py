"""Amount parsing, validity, bands and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is summed as a decimal so that totals do not depend on the order in
# which partitions are combined.
MONEY = T.DecimalType(38, 10)
#: Amounts from here on are no money; they would overflow an exact sum.
EXACT_BELOW = 1e15

# Amount bands: below LOW_LIMIT is low, below HIGH_LIMIT medium, else high.
LOW_LIMIT = 50.0
HIGH_LIMIT = 500.0


# A plain decimal number in text: sign, digits with an optional point, exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Words for the non-finite values, lower case; they parse and are removed later.
NON_FINITE_WORDS = ("nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")


def to_amount(col: Column, dtype: T.DataType) -> Column:
    """The amount as a double.

    Text is read as a number after trimming outer white space; anything that
    is not a plain number (thousands separators, digit-group underscores,
    type suffixes, 'n/a', empty text) becomes null. 'NaN' stays NaN and is
    removed later as not finite.
    """
    if isinstance(dtype, T.StringType):
        trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
        numeric = trimmed.rlike(NUMBER_TEXT) | F.lower(trimmed).isin(*NON_FINITE_WORDS)
        return F.when(numeric, trimmed.try_cast("double"))
    if isinstance(dtype, T.NumericType):
        return col.cast("double")
    return col.cast("string").try_cast("double")


def is_valid_amount(col: Column) -> Column:
    """True for a finite amount above 0; null, NaN, infinities and 0 fail."""
    return (
        col.isNotNull()
        & ~F.isnan(col)
        & (col > F.lit(0.0))
        & (col < F.lit(float("inf")))
    )


def amount_bucket(amount: Column) -> Column:
    return (
        F.when(amount < LOW_LIMIT, F.lit("low"))
        .when(amount < HIGH_LIMIT, F.lit("medium"))
        .when(amount.isNotNull(), F.lit("high"))
    )


def amount_bucket_enc(bucket: Column) -> Column:
    """low 0, medium 1, high 2; anything else, null included, 0."""
    return (
        F.when(bucket == "medium", F.lit(1.0))
        .when(bucket == "high", F.lit(2.0))
        .otherwise(F.lit(0.0))
    )


def round_half_up(col: Column, scale: int) -> Column:
    """Round half away from zero on the decimal value, returned as a double."""
    return F.round(col, scale).cast("double")


def money_parts(amount: Column) -> tuple[Column, Column]:
    """The amount as a decimal, which adds up exactly, or else, from EXACT_BELOW on, as it is; one of both is null."""
    fits = F.abs(amount) < F.lit(EXACT_BELOW)
    return F.when(fits, amount.try_cast(MONEY)), F.when(~fits, amount)


def _exact(amount: Column) -> tuple[Column, Column]:
    """The amounts that add up exactly as decimals, and the sum of the larger ones, null without any."""
    exact, large = money_parts(amount)
    return exact, F.sum(large)


def money_sum(amount: Column, scale: int = 2) -> Column:
    """Sum of a money column, rounded half up, as a double.

    It is exact and does not depend on the order of rows, unless amounts beyond
    EXACT_BELOW take part, which are added as doubles.
    """
    exact, large = _exact(amount)
    total = round_half_up(F.sum(exact), scale)
    return F.when(large.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + large)


def money_avg(amount: Column, scale: int = 2) -> Column:
    """Mean of a money column, as exact as ``money_sum``."""
    exact, large = _exact(amount)
    return F.when(large.isNull(), round_half_up(F.avg(exact), scale)).otherwise(money_sum(amount, scale) / F.count(amount))
