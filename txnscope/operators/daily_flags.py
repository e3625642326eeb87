"""Flags for a zone that grows by days, each day judged only by what was known up to it.

What has to be known of earlier days is small: rows and summed amount of each
category, and one sketch of all raw scores so far. Both add up, so new days are
flagged without reading an old row, and later days never change an old flag.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.functions.amounts import money_parts
from txnscope.operators.group_features import EPSILON, join_group_stats
from txnscope.operators.scoring import CONTAMINATION
from txnscope.versions import current_files, next_version, switch_to
from txnscope.workspace import materialize

#: Size of the score sketch. Its quantiles are off by under 0.0005 of the rows, in 99 of 100 cases.
SKETCH_SIZE = 16_384
DAY = "__day"


class OldDayError(ValueError):
    """Rows of a day up to which everything is already flagged."""


@dataclass
class Known:
    """All that later days need: ``categories`` (product_code, n, total) and ``scores`` (last_day, sketch)."""

    categories: DataFrame
    scores: DataFrame

    def save(self, path: str) -> None:
        """Replace what is stored at ``path``, as a whole or not at all."""
        spark = self.scores.sparkSession
        version = next_version(spark, path)
        self.categories.write.parquet(f"{version}/categories")
        self.scores.write.parquet(f"{version}/scores")
        switch_to(spark, path, version)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Known:
        folder = current_files(spark, path)
        return Known(spark.read.parquet(f"{folder}/categories"), spark.read.parquet(f"{folder}/scores"))


def flag_new_days(rows: DataFrame, known: Known | None = None, contamination: float = CONTAMINATION) -> tuple[DataFrame, Known]:
    """``rows`` with raw_score, threshold and is_anomaly, and what is known after them.

    ``rows`` are clean transactions of one or more whole days after all earlier
    ones; they are read three times, so they should be stored. The raw score is the distance from the
    category's mean amount up to that day, relative to that mean; the threshold is
    the (1 - contamination) quantile of all raw scores up to that day. Whether days
    come one by one or many at once makes no difference, but for the sketch's error.
    Without rows, nothing is flagged and ``known`` stays.
    """
    rows = rows.withColumn(DAY, F.col("year") * 10_000 + F.col("month") * 100 + F.col("day"))
    first = rows.agg(F.min(DAY)).first()[0]
    if first is None and known:
        return _flagged(rows, F.lit(None).cast("double"), F.lit(None).cast("double")), known
    if known and first <= (last := known.scores.first().last_day or 0):
        raise OldDayError(f"day {first} is not after {last}")

    exact, large = money_parts(F.col("amount"))
    total = F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(large), F.lit(0.0))
    daily = rows.groupBy("product_code", DAY).agg(F.count(F.lit(1)).alias("n"), total.alias("total"))
    if known:
        daily = daily.unionByName(known.categories.withColumn(DAY, F.lit(0)))
    up_to_day = Window.partitionBy("product_code").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    sums = materialize(daily.select("product_code", DAY, *[F.sum(c).over(up_to_day).alias(c) for c in ("n", "total")]))
    means = sums.select("product_code", DAY, (F.col("total") / F.col("n")).alias("__mean"))
    scored = join_group_stats(rows, means, ["product_code", DAY])
    deviation = F.abs(F.col("amount") - F.col("__mean")) / (F.col("__mean") + F.lit(EPSILON))
    scored = materialize(scored.withColumn("raw_score", deviation).drop("__mean"))

    sketches = scored.groupBy(DAY).agg(F.kll_sketch_agg_double("raw_score", SKETCH_SIZE).alias("sketch"))
    if known:
        sketches = sketches.unionByName(known.scores.select(F.lit(0).alias(DAY), "sketch").filter("sketch IS NOT NULL"))
    # One row for each day, so one task orders them all.
    days = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    so_far = materialize(sketches.select(DAY, F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(days).alias("sketch")))
    quantile = F.kll_sketch_get_quantile_double("sketch", F.lit(1.0 - contamination))
    thresholds = so_far.filter(F.col(DAY) > 0).select(DAY, quantile.alias("threshold"))
    flagged = join_group_stats(scored, thresholds, [DAY], bounded=True)

    newest = F.max_by(F.struct("n", "total"), DAY).alias("s")
    categories = sums.groupBy("product_code").agg(newest).select("product_code", "s.*")
    scores = so_far.agg(F.max(DAY).alias("last_day"), F.max_by("sketch", DAY).alias("sketch"))
    return _flagged(flagged, F.col("raw_score"), F.col("threshold")), Known(categories, scores)


def _flagged(rows: DataFrame, raw_score, threshold) -> DataFrame:
    above = F.coalesce((raw_score > threshold).cast("int"), F.lit(0))
    return rows.withColumns({"raw_score": raw_score, "threshold": threshold, "is_anomaly": above}).drop(DAY)
