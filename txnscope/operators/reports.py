"""The four SQL reports over the clean zone, as DataFrame plans.

Money is summed as a decimal and rounded half up, so totals do not depend on
how partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions.amounts import money_avg, money_sum, round_half_up


def daily_volume(clean: DataFrame) -> DataFrame:
    """Count, total and mean amount per (year, month, day), in date order."""
    return (
        clean.groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).cast("long").alias("txn_count"),
            money_sum(F.col("amount")).alias("total_amount"),
            money_avg(F.col("amount")).alias("avg_amount"),
        )
        .orderBy("year", "month", "day")
    )


def fraud_merchants(clean: DataFrame, top: int = 20) -> DataFrame:
    """Categories with the most high-band rows whose addresses differ.

    The limit is the report's own: the 20 largest categories, ties by name.
    """
    return (
        clean.filter((F.col("geo_flag") == 1) & (F.col("amount_bucket") == "high"))
        .groupBy(F.col("product_code").alias("merchant_category"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("suspicious_txns"),
            money_sum(F.col("amount")).alias("total_suspicious_amount"),
            round_half_up(F.avg(F.col("amount_deviation").cast("decimal(38,18)")), 4).alias("avg_deviation"),
        )
        .orderBy(F.desc("suspicious_txns"), F.asc_nulls_last("merchant_category"))
        .limit(top)
    )


def peak_hours(clean: DataFrame) -> DataFrame:
    """Volume, mean amount and geo-flag count per hour of day."""
    return (
        clean.groupBy("transaction_hour")
        .agg(
            F.count(F.lit(1)).cast("long").alias("txn_volume"),
            money_avg(F.col("amount")).alias("avg_amount"),
            F.sum("geo_flag").cast("long").alias("geo_flagged_count"),
        )
        .orderBy(F.asc_nulls_last("transaction_hour"))
    )


def settlement_report(clean: DataFrame, label: str = "isFraud") -> DataFrame:
    """Amounts to settle per category over rows labelled 0 (null labels drop out)."""
    return (
        clean.filter(F.col(label) == 0)
        .groupBy(F.col("product_code").alias("merchant_category"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_txns"),
            money_sum(F.col("amount")).alias("settlement_amount"),
            money_avg(F.col("amount")).alias("avg_txn_value"),
        )
        .orderBy(F.desc("settlement_amount"), F.asc_nulls_last("merchant_category"))
    )
