"""How far a new upload has moved from the last one, column by column.

Both uploads are reduced to one row per column and distinct value, with its number
of cells in each. Numbers then need running totals in order of value. A sort by
ranges deals the values over tasks; each task adds up its own range, and a small
table holds what all ranges before it add up to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.workspace import materialize

#: A distinct value: a number and what a double cannot hold of it, or a text.
VALUE = ("number", "rest", "text")
WHOLE = T.DecimalType(20, 0)


def _value(name: str, dtype: T.DataType | None, numeric: bool) -> list[Column]:
    """VALUE of a cell; all null if the cell is missing (null or NaN) or its table lacks the column."""
    cell, none = F.col(f"`{name}`"), F.lit(None)
    number, rest, text = none.cast("double"), none.cast("long"), none.cast("string")
    if dtype is not None and numeric:
        number = F.nanvl(cell.cast("double"), number)
        if isinstance(dtype, T.LongType):
            rest = (cell.cast(WHOLE) - number.cast(WHOLE)).cast("long")
    elif dtype is not None:
        nested = isinstance(dtype, (T.StructType, T.ArrayType, T.MapType))
        text = F.when(cell.isNotNull(), F.to_json(cell)) if nested else cell.cast("string")
    return [c.alias(n) for c, n in zip((number, rest, text), VALUE, strict=True)]


def _cells(df: DataFrame, columns: list[tuple[str, bool]], after: int) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = [F.struct(F.lit(i).alias("position"), *_value(c, types.get(c), numeric)) for i, (c, numeric) in enumerate(columns)]
    return df.select(F.explode(F.array(*cells)).alias("cell")).select(
        "cell.*", F.lit(1 - after).alias("before"), F.lit(after).alias("after")
    )


def _largest_gap(values: DataFrame) -> DataFrame:
    """Per position the largest difference between the two shares of cells up to a number."""
    spark = values.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = values.filter("number IS NOT NULL").repartitionByRange(ranges, "position", "number", "rest")
    dealt = materialize(dealt.withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("position").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("position", "range").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    starts = sums.select("position", "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in ("before", "after")])
    inside = Window.partitionBy("position", "range").orderBy("number", "rest").rowsBetween(Window.unboundedPreceding, 0)
    upto = [F.try_divide(F.col(f"{c}_start") + F.sum(c).over(inside), F.col(f"{c}_filled")) for c in ("before", "after")]
    gaps = dealt.join(starts, ["position", "range"]).select("position", F.abs(upto[0] - upto[1]).alias("gap"))
    return gaps.groupBy("position").agg(F.max("gap").alias("distance"))


def upload_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """column_name, missing_before, missing_after, distance and new_values of each column of ``before``.

    distance is 0 for columns whose values are spread alike and 1 for those that
    share none: for numbers the largest gap between the cumulative shares, for all
    else, compared as text, half the summed differences of the shares. It is null if either
    upload has no filled cell there; shares of an upload without rows are null.
    new_values counts the distinct values that only ``after`` has. A column that
    ``after`` lacks is missing in all its rows.
    """
    there = {f.name: f.dataType for f in after.schema.fields}
    number = lambda dtype: isinstance(dtype, T.NumericType)
    columns = [(f.name, number(f.dataType) and number(there.get(f.name, f.dataType))) for f in before.schema.fields]
    cells = _cells(before, columns, 0).unionByName(_cells(after, columns, 1))
    counts = materialize(cells.groupBy("position", *VALUE).agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    filled = F.col("number").isNotNull() | F.col("text").isNotNull()

    totals = counts.groupBy("position").agg(
        *[F.sum(c).alias(f"{c}_rows") for c in ("before", "after")],
        *[F.coalesce(F.sum(F.when(filled, F.col(c))), F.lit(0)).alias(f"{c}_filled") for c in ("before", "after")],
        F.count_if(filled & (F.col("before") == 0)).alias("new_values"),
    )
    totals = materialize(totals)  # one row for each column
    values = counts.filter(filled).join(F.broadcast(totals.drop("new_values")), "position")
    shares = [F.try_divide(F.col(c), F.col(f"{c}_filled")) for c in ("before", "after")]
    texts = values.filter("text IS NOT NULL").groupBy("position").agg((F.sum(F.abs(shares[0] - shares[1])) / 2).alias("distance"))
    distances = reduce(DataFrame.unionByName, [_largest_gap(values), texts])

    names = before.sparkSession.createDataFrame([(i, c) for i, (c, _) in enumerate(columns)], "position int, column_name string")
    missing = [
        F.try_divide(F.col(f"{c}_rows") - F.col(f"{c}_filled"), F.col(f"{c}_rows")).alias(f"missing_{c}") for c in ("before", "after")
    ]
    found = names.join(totals, "position", "left").join(distances, "position", "left").orderBy("position")
    distance = F.when(F.col("distance").isNotNull(), F.least(F.lit(1.0), F.col("distance")))
    return found.select("column_name", *missing, distance.alias("distance"), F.coalesce("new_values", F.lit(0)).alias("new_values"))
