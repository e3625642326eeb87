"""Why a flagged transaction stands out: what each model feature adds to its score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.operators.forest import isolation_forest_score
from txnscope.operators.quantiles import exact_quantile


def explain_scores(features: DataFrame, names: list[str], forest: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row per transaction of ``flagged`` and feature: feature_value, typical_value, contribution and rank.

    ``features`` holds the features ``names`` of all scored rows, one row for each
    transaction_id, and should be stored. A feature's typical value is its median. Its
    contribution is what the raw score loses when this feature alone is typical;
    it can be negative. Only flagged rows are scored again, once as they are
    and once for each feature.
    """
    typical = {name: exact_quantile(features, name, 0.5) for name in names}
    rows = features.join(flagged.select("transaction_id"), "transaction_id", "left_semi")

    def variant(changed: str | None):
        values = [F.lit(typical[n]).cast("double").alias(n) if n == changed else F.col(n) for n in names]
        own = F.col(changed) if changed else F.lit(None)
        order = names.index(changed) if changed else -1
        return F.struct(F.lit(order).alias("order"), own.cast("double").alias("feature_value"), *values)

    variants = F.explode(F.array(*[variant(name) for name in (None, *names)])).alias("v")
    scored = isolation_forest_score(rows.select("transaction_id", variants).select("transaction_id", "v.*"), names, forest)
    own_score = F.max(F.when(F.col("order") < 0, F.col("raw_score"))).over(Window.partitionBy("transaction_id"))
    scored = scored.withColumn("contribution", own_score - F.col("raw_score")).filter(F.col("order") >= 0)

    def by_feature(values):
        return F.element_at(F.array(*values), F.col("order") + 1)

    largest_first = Window.partitionBy("transaction_id").orderBy(F.desc("contribution"), "order")
    return scored.select(
        "transaction_id",
        by_feature([F.lit(n) for n in names]).alias("feature"),
        "feature_value",
        by_feature([F.lit(typical[n]).cast("double") for n in names]).alias("typical_value"),
        "contribution",
        F.row_number().over(largest_first).alias("rank"),
    )
