"""The datasets behind the anomaly dashboard's panels.

Each panel is a filter or a grouped aggregate over the scored rows, so its
result stays small whatever the number of transactions. The aggregated panels can
also be worked out from a cube of the scored rows, which ``dashboard_slice``
filters as it filters rows; ``panels_from_cube`` names them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 20
SCORE_MAX = 100.0


def score_bin(score: Column, bins: int = BINS) -> Column:
    """1-based equal-width bin of a 0-100 score; 100 falls in the last bin."""
    width = SCORE_MAX / bins
    return F.least(F.floor(score / F.lit(width)) + 1, F.lit(bins)).cast("int")


def amount_bin(amount: Column) -> Column:
    """The decade of the amount: 0 from 1 to below 10, 1 to below 100."""
    return F.floor(F.log10(amount)).cast("int")


def score_histogram(scored: DataFrame, bins: int = BINS) -> DataFrame:
    width = SCORE_MAX / bins
    return (
        scored.groupBy(score_bin(F.col("anomaly_score"), bins).alias("bin"))
        .agg(F.count(F.lit(1)).cast("long").alias("txn_count"))
        .select(
            "bin",
            ((F.col("bin") - 1) * F.lit(width)).cast("double").alias("bin_low"),
            (F.col("bin") * F.lit(width)).cast("double").alias("bin_high"),
            "txn_count",
        )
        .orderBy("bin")
    )


def anomalies_by_category(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy("product_code")
        .agg(
            F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("long").alias("anomalies"),
            F.count(F.lit(1)).cast("long").alias("txn_count"),
        )
        .orderBy(F.desc("anomalies"), F.asc_nulls_last("product_code"))
    )


def flagged_transactions(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("is_anomaly") == 1).select(
        "transaction_id", "amount", "anomaly_score", "product_code", "transaction_hour"
    )


def anomalies_by_region(scored: DataFrame) -> DataFrame:
    """Flagged rows per region and each region's share of all flagged rows.

    The share's total is a window over the grouped result, one row per
    region, never over the rows themselves.
    """
    per_region = scored.groupBy("region").agg(F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("long").alias("anomalies"))
    total = F.sum("anomalies").over(Window.partitionBy())
    return per_region.select(
        "region", "anomalies", F.try_divide(F.col("anomalies").cast("double"), F.nullif(total, F.lit(0))).alias("share")
    ).orderBy("region")


def amount_vs_score(scored: DataFrame, bins: int = BINS) -> DataFrame:
    """Rows per (decade of amount, score bin, flag)."""
    return (
        scored.groupBy(
            amount_bin(F.col("amount")).alias("amount_bin"),
            score_bin(F.col("anomaly_score"), bins).alias("score_bin"),
            F.col("is_anomaly").cast("int").alias("is_anomaly"),
        )
        .agg(F.count(F.lit(1)).cast("long").alias("txn_count"))
        .orderBy("amount_bin", "score_bin", "is_anomaly")
    )


def kpi_scorecard(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.avg("anomaly_score").alias("avg_score"),
        F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("long").alias("anomalies"),
        F.count(F.lit(1)).cast("long").alias("total_scored"),
    )


def dashboard_slice(
    scored: DataFrame,
    buckets: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    days: tuple[tuple[int, int, int], tuple[int, int, int]] | None = None,
) -> DataFrame:
    """Rows in the chosen amount bands, regions and (year, month, day) range.

    An empty or absent parameter does not filter. Region and year bounds are
    stated on the partition columns alone, so a zone scan prunes folders.
    """
    cond = F.lit(True)
    if buckets:
        cond = cond & F.col("amount_bucket").isin(list(buckets))
    if regions:
        cond = cond & F.col("region").isin(list(regions))
    if days:
        (y0, m0, d0), (y1, m1, d1) = days
        key = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
        cond = cond & F.col("year").between(y0, y1) & key.between(y0 * 10000 + m0 * 100 + d0, y1 * 10000 + m1 * 100 + d1)
        if y0 == y1:
            cond = cond & F.col("month").between(m0, m1)
    return scored.filter(cond)


#: Columns that a cube row stands for: those that filters use, then those that panels group by.
CUBE_KEYS = ("amount_bucket", "region", "year", "month", "day", "product_code", "amount_bin", "is_anomaly")


def dashboard_cube(scored: DataFrame, bins: int = BINS) -> DataFrame:
    """Rows, summed score and rows per score bin of each combination of CUBE_KEYS that occurs.

    The table grows with days and categories, not with transactions. Everything in
    it adds up, so cubes of separate days can be stored side by side.
    """
    in_bin = score_bin(F.col("anomaly_score"), bins)
    keyed = scored.withColumns({"amount_bin": amount_bin(F.col("amount")), "is_anomaly": F.col("is_anomaly").cast("int")})
    return keyed.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("anomaly_score").alias("score_sum"),
        F.array(*[F.count_if(in_bin == i) for i in range(1, bins + 1)]).alias("score_counts"),
    )


def _cube_by_score(cube: DataFrame) -> DataFrame:
    """One row for each filled score bin of each cube row, with its number of transactions as ``n``."""
    return cube.select("*", F.posexplode("score_counts").alias("bin", "n")).withColumn("bin", F.col("bin") + 1).filter("n > 0")


def _histogram_from_cube(cube: DataFrame) -> DataFrame:
    width = F.lit(SCORE_MAX) / F.max(F.size("score_counts"))
    return (
        _cube_by_score(cube).groupBy("bin")
        .agg(((F.col("bin") - 1) * width).alias("bin_low"), (F.col("bin") * width).alias("bin_high"), F.sum("n").alias("txn_count"))
        .orderBy("bin")
    )


def _categories_from_cube(cube: DataFrame) -> DataFrame:
    flagged = F.sum(F.col("is_anomaly") * F.col("txn_count"))
    return (
        cube.groupBy("product_code")
        .agg(F.coalesce(flagged, F.lit(0)).alias("anomalies"), F.sum("txn_count").alias("txn_count"))
        .orderBy(F.desc("anomalies"), F.asc_nulls_last("product_code"))
    )


def _regions_from_cube(cube: DataFrame) -> DataFrame:
    return anomalies_by_region(cube.withColumn("is_anomaly", F.col("is_anomaly") * F.col("txn_count")))


def _amounts_from_cube(cube: DataFrame) -> DataFrame:
    return (
        _cube_by_score(cube).groupBy("amount_bin", F.col("bin").alias("score_bin"), "is_anomaly")
        .agg(F.sum("n").alias("txn_count"))
        .orderBy("amount_bin", "score_bin", "is_anomaly")
    )


def _scorecard_from_cube(cube: DataFrame) -> DataFrame:
    total = F.coalesce(F.sum("txn_count"), F.lit(0))
    return cube.agg(
        F.try_divide(F.sum("score_sum"), total).alias("avg_score"),
        F.coalesce(F.sum(F.col("is_anomaly") * F.col("txn_count")), F.lit(0)).alias("anomalies"),
        total.alias("total_scored"),
    )


#: Each aggregated panel with the function that works it out from a cube, or from what dashboard_slice keeps of one.
panels_from_cube: dict[str, Callable[[DataFrame], DataFrame]] = {
    "score_histogram": _histogram_from_cube,
    "anomalies_by_category": _categories_from_cube,
    "anomalies_by_region": _regions_from_cube,
    "amount_vs_score": _amounts_from_cube,
    "kpi_scorecard": _scorecard_from_cube,
}


def score_drift_by_day(scored: DataFrame) -> DataFrame:
    """Per (year, month, day): rows, mean anomaly score, flagged rows and flag rate in percent.

    A day whose mean score or flag rate stands out from its neighbours
    points at a change in the traffic or in the scorer's inputs.
    """
    return (
        scored.groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).cast("long").alias("scored_rows"),
            F.avg("anomaly_score").alias("avg_score"),
            F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("long").alias("flagged_rows"),
        )
        .withColumn("flag_rate_pct", F.col("flagged_rows") * F.lit(100.0) / F.col("scored_rows"))
        .orderBy("year", "month", "day")
    )
