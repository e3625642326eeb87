"""Row filters and the deduplication of transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.functions.amounts import is_valid_amount, to_amount


def drop_incomplete(df: DataFrame, id_col: str = "transaction_id", amount_col: str = "amount") -> DataFrame:
    """Drop rows without an id or an amount (NaN is not null and stays).

    Written as null tests rather than ``dropna``, which also drops NaN.
    """
    cond = F.lit(True)
    for c in (id_col, amount_col):
        if c in df.columns:
            cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def drop_null_ids(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    return df.filter(F.col(id_col).isNotNull()) if id_col in df.columns else df


def cast_amount(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Replace the amount with its double value (text is parsed leniently)."""
    if amount_col not in df.columns:
        return df
    dtype = df.schema[amount_col].dataType
    if isinstance(dtype, T.DoubleType):
        return df
    return df.withColumn(amount_col, to_amount(F.col(amount_col), dtype))


def normalize_amount(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Amount as a double, keeping only finite amounts above 0."""
    if amount_col not in df.columns:
        return df
    df = cast_amount(df, amount_col)
    return df.filter(is_valid_amount(F.col(amount_col)))


def drop_null_partitions(df: DataFrame) -> DataFrame:
    """Drop rows with no region, month or day; the year is not checked."""
    return df.filter(F.col("region").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())


def _sortable(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.MapType):
        return F.to_json(col)
    return col


def survivor_key(df: DataFrame, id_col: str, time_col: str | None, amount_col: str | None) -> list[Column]:
    """Ordering keys of the row that survives deduplication (smallest wins).

    Earliest time first (null last), then the largest amount (null and NaN
    last), then every other column in schema order, ascending, nulls first.
    """
    parts: list[Column] = []
    if time_col:
        t = F.col(time_col)
        parts += [t.isNull(), t]
    if amount_col:
        a = F.col(amount_col)
        bad = a.isNull() | F.isnan(a)
        parts += [bad, F.when(~bad, -a)]
    for f in df.schema.fields:
        if f.name in (id_col, time_col, amount_col):
            continue
        parts.append(_sortable(F.col(f"`{f.name}`"), f.dataType))
    if amount_col:
        parts.append(F.col(amount_col).isNull())
    return parts


def dedup_transactions(
    df: DataFrame,
    id_col: str = "transaction_id",
    time_col: str | None = "timestamp",
    amount_col: str | None = "amount",
    row_col: str | None = None,
) -> DataFrame:
    """Keep exactly one row per id, the first in the order of ``survivor_key``.

    Written as ``row_number() == 1`` over the id, which Spark plans with a
    partial group limit before the shuffle: every map task keeps one
    candidate per id, so an id holding a large share of the rows never
    lands whole in one task. The key orders rows completely, so the
    survivor does not depend on row order or partitioning. Rows with a null
    id are dropped. ``row_col`` numbers the rows and decides only between copies.
    """
    if id_col not in df.columns:
        return df
    time_col = time_col if time_col in df.columns else None
    amount_col = amount_col if amount_col in df.columns else None
    df = drop_null_ids(df, id_col)
    cols = df.columns
    order = survivor_key(df.drop(row_col) if row_col else df, id_col, time_col, amount_col)
    order += [F.col(row_col)] if row_col else []
    first = F.row_number().over(Window.partitionBy(id_col).orderBy(*order))
    return df.withColumn("__rank", first).filter(F.col("__rank") == 1).select(*[F.col(f"`{c}`") for c in cols])
