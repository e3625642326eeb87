"""How well the anomaly flags line up with the fraud labels.

The flag rate is fixed by the contamination setting, so it says nothing
about detection; where a label exists, precision and recall per product
code do. One grouped aggregate over the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fraud_capture_rate(scored: DataFrame, label: str = "isFraud", group: str = "product_code") -> DataFrame:
    """Per group: rows, flagged rows, labelled-fraud rows, their overlap, precision and recall.

    Rows with a null label count as scored and flagged but never as fraud.
    Precision is null without flagged rows, recall null without fraud rows.
    """
    flagged = F.col("is_anomaly") == 1
    fraud = F.coalesce(F.col(label) == 1, F.lit(False))
    per_group = scored.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("scored_rows"),
        F.count_if(flagged).cast("long").alias("flagged_rows"),
        F.count_if(fraud).cast("long").alias("fraud_rows"),
        F.count_if(flagged & fraud).cast("long").alias("flagged_fraud_rows"),
    )
    return per_group.select(
        "*",
        F.try_divide(F.col("flagged_fraud_rows").cast("double"), F.nullif("flagged_rows", F.lit(0))).alias("precision"),
        F.try_divide(F.col("flagged_fraud_rows").cast("double"), F.nullif("fraud_rows", F.lit(0))).alias("recall"),
    ).orderBy(F.asc_nulls_last(group))
