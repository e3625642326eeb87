"""Profiles of an upload: sizes, missing cells and column statistics.

Each profile is one aggregate over the table (a single scan with partial
aggregation on the executors); only the small per-column results are
unpivoted into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_CANDIDATES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)

# Share of rows that must be positive for a fallback amount column.
POSITIVE_SHARE = 0.9
# A category column needs fewer distinct values than min(CATEGORY_MAX, CATEGORY_SHARE * rows).
CATEGORY_MAX = 100
CATEGORY_SHARE = 0.1


def missing(col: Column, dtype: T.DataType) -> Column:
    """A cell is missing when null, or NaN in a floating column."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _orderable(col: Column, dtype: T.DataType) -> Column:
    """A groupable stand-in for a column: maps become their JSON text."""
    if isinstance(dtype, T.MapType):
        return F.to_json(col)
    return col


def column_null_counts(df: DataFrame, source_name: str) -> DataFrame:
    """source_name, column_name, position, null_count, filled_count per column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"__n{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"__n{i}").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return (
        one.select("__rows", F.explode(F.array(*entries)).alias("e"))
        .select(
            F.lit(source_name).alias("source_name"),
            F.col("e.column_name"),
            F.col("e.position").cast("int").alias("position"),
            F.col("e.null_count").cast("long").alias("null_count"),
            (F.col("__rows") - F.col("e.null_count")).cast("long").alias("filled_count"),
        )
    )


def profile_dataset(df: DataFrame, source_name: str) -> DataFrame:
    """One row: records, columns and missing cells of the table."""
    fields = df.schema.fields
    nulls = [F.count_if(missing(F.col(f"`{f.name}`"), f.dataType)) for f in fields]
    total = F.lit(0).cast("long")
    for n in nulls:
        total = total + n
    return df.agg(
        F.lit(source_name).alias("source_name"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.lit(len(fields)).cast("int").alias("columns"),
        total.cast("long").alias("null_cells"),
    )


def label_rate(df: DataFrame, label: str = "isFraud") -> DataFrame:
    """labelled rows, fraud rows and the fraud percentage (not rounded)."""
    lab = F.col(label)
    return df.agg(
        F.count(lab).cast("long").alias("labelled"),
        F.count_if(lab == 1).cast("long").alias("fraud_rows"),
        F.try_divide(F.count_if(lab == 1) * F.lit(100.0), F.count(lab)).alias("fraud_rate_pct"),
    )


def approx_distinct_by_column(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """column_name, approx_distinct: HyperLogLog estimate of distinct non-null values.

    Each row emits one (column, 64-bit value hash) pair per column and the
    sketch is grouped by column, so every group holds a single small sketch
    and the plan stays in generated code however wide the table is. Hashing
    keeps one NaN value and compares text exactly; nested values hash whole.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("k"),
                    F.when(F.col(f"`{f.name}`").isNotNull(), F.xxhash64(_orderable(F.col(f"`{f.name}`"), f.dataType))).alias("h"),
                )
                for f in df.schema.fields
            ]
        )
    )
    return (
        df.select(pairs.alias("p"))
        .groupBy(F.col("p.k").alias("column_name"))
        .agg(F.approx_count_distinct("p.h", rsd).cast("long").alias("approx_distinct"))
    )


def approx_column_cardinality(df: DataFrame, source_name: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-null values per column, in schema order, plus exact rows.

    rsd 0.02 puts the 10% error bound five standard errors away.
    """
    rows = df.count()
    order = df.sparkSession.createDataFrame(
        [(f.name, i) for i, f in enumerate(df.schema.fields)], "column_name string, pos int"
    )
    return (
        order.join(approx_distinct_by_column(df, rsd), "column_name", "left")
        .orderBy("pos")
        .select(
            F.lit(source_name).alias("source_name"),
            "column_name",
            F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"),
            F.lit(rows).cast("long").alias("row_count"),
        )
    )


def exact_distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, distinct_values for same-typed columns, null counted as a value.

    One scan: each row emits (column, value) pairs, partial aggregation keeps
    one pair per value on each executor before the shuffle.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_values long")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"`{c}`").cast("string").alias("v")) for c in columns])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.k", "p.v")
        .distinct()
        .groupBy("k")
        .agg(F.count(F.lit(1)).cast("long").alias("distinct_values"))
        .withColumnRenamed("k", "column_name")
    )


def check_category_cardinality(df: DataFrame, source_name: str) -> DataFrame:
    """Exact distinct values of each text column against the category limit."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    rows = df.count()
    threshold = float(min(CATEGORY_MAX, CATEGORY_SHARE * rows))
    counts = exact_distinct_counts(df, cols)
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
    return (
        order.join(counts, "column_name", "left")
        .orderBy("pos")
        .select(
            F.lit(source_name).alias("source_name"),
            "column_name",
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
            F.lit(threshold).alias("threshold"),
            (F.coalesce("distinct_values", F.lit(0)) < F.lit(threshold)).alias("accepted"),
        )
    )


def accepts_as_category(df: DataFrame, column: str, rows: int | None = None) -> bool:
    """True when the column has fewer distinct values than the category limit.

    A HyperLogLog estimate rejects high-cardinality columns (ids, notes)
    without shuffling their values; only a column the sketch puts near or
    under the limit gets an exact distinct count, which is then small.
    """
    c = _orderable(F.col(f"`{column}`"), df.schema[column].dataType)
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(c, 0.05).alias("estimate"),
    ).first()
    if rows is None:
        rows = stats["rows"]
    threshold = min(CATEGORY_MAX, CATEGORY_SHARE * rows)
    if threshold <= 0:
        return False
    if stats["estimate"] > 2 * threshold + 10:
        return False
    seen = df.select(c.alias("__v")).distinct().limit(int(CATEGORY_MAX)).count()
    return seen < threshold


def detect_unique_key(df: DataFrame, exclude: set[str] | frozenset = frozenset()) -> str | None:
    """First column, in schema order, in which no value (null included) repeats.

    A HyperLogLog pass shortlists the columns that could be unique; only
    those get the exact test, one shuffle each, in schema order, stopping at
    the first that passes.
    """
    fields = [f for f in df.schema.fields if f.name not in exclude]
    if not fields:
        return None
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"__z{i}") for i, f in enumerate(fields)]
    stats = df.agg(*aggs).first()
    rows = stats["__rows"]
    if rows == 0:
        return fields[0].name
    sketch = {r.column_name: r.approx_distinct for r in approx_distinct_by_column(df.select(*[f"`{f.name}`" for f in fields])).collect()}
    for i, f in enumerate(fields):
        nulls = stats[f"__z{i}"]
        if nulls > 1:
            continue
        estimate = sketch.get(f.name, 0) + (1 if nulls else 0)
        if estimate < 0.8 * rows:
            continue
        c = _orderable(F.col(f"`{f.name}`"), f.dataType).alias("__v")
        repeated = df.select(c).groupBy("__v").count().filter(F.col("count") > 1).limit(1).count()
        if repeated == 0:
            return f.name
    return None


def detect_amount_column(df: DataFrame, exclude: set[str] | frozenset = frozenset()) -> str | None:
    """First numeric column positive in more than 90% of all rows (one scan).

    NaN counts as positive, as in Spark's ordering of doubles.
    """
    cands = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_CANDIDATES) and f.name not in exclude]
    if not cands:
        return None
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{c}`") > 0).alias(f"__p{i}") for i, c in enumerate(cands)]
    stats = df.agg(*aggs).first()
    for i, c in enumerate(cands):
        if stats[f"__p{i}"] > POSITIVE_SHARE * stats["__rows"]:
            return c
    return None
