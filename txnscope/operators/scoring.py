"""From raw anomaly scores to the 0-100 score, the flag and the scored rows.

Global statistics (minimum, maximum, the contamination quantile) are single
aggregates; only those few numbers reach the driver and return to the plan
as literals, so no row ever leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.quantiles import approx_quantile, exact_quantile

CONTAMINATION = 0.02
SCORED_COLUMNS = (
    "transaction_id",
    "amount",
    "anomaly_score",
    "is_anomaly",
    "geo_flag",
    "transaction_hour",
    "amount_bucket",
    "txn_velocity",
    "product_code",
    "year",
    "month",
    "day",
    "region",
)
TOP_COLUMNS = (
    "transaction_id",
    "amount",
    "anomaly_score",
    "geo_flag",
    "transaction_hour",
    "amount_bucket",
    "txn_velocity",
    "product_code",
)


def score_stats(df: DataFrame, raw_col: str = "raw_score") -> tuple:
    """(min, max, count of non-null) of the raw scores, in one scan."""
    return tuple(df.agg(F.min(raw_col), F.max(raw_col), F.count(raw_col)).first())


def rescale_scores(
    df: DataFrame, raw_col: str = "raw_score", out_col: str = "anomaly_score", stats: tuple | None = None
) -> DataFrame:
    """100 * (r - min r) / (max r - min r), rounded half up to 2 decimals.

    Every row scores 0 when all raw scores are equal (or there are none).
    """
    lo, hi, _ = stats if stats is not None else score_stats(df, raw_col)
    if lo is None or hi is None or hi == lo:
        return df.withColumn(out_col, F.lit(0.0))
    scaled = F.lit(100.0) * (F.col(raw_col) - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumn(out_col, F.round(scaled, 2))


def contamination_threshold(
    df: DataFrame, raw_col: str = "raw_score", contamination: float = CONTAMINATION, exact: bool = True, n: int | None = None
) -> float | None:
    """The (1 - contamination) quantile of the raw scores."""
    q = 1.0 - contamination
    return exact_quantile(df, raw_col, q, n=n) if exact else approx_quantile(df, raw_col, q)


def flag_anomalies(
    df: DataFrame,
    raw_col: str = "raw_score",
    contamination: float = CONTAMINATION,
    exact: bool = True,
    threshold: float | None = None,
    n: int | None = None,
) -> DataFrame:
    """threshold and is_anomaly = 1 where the raw score is strictly above it.

    Ties at the threshold stay unflagged, so at most ceil(c * (n - 1)) rows
    are flagged. ``exact=False`` uses a sketch quantile for very large tables.
    """
    if threshold is None:
        threshold = contamination_threshold(df, raw_col, contamination, exact, n)
    if threshold is None:
        return df.withColumns({"threshold": F.lit(None).cast("double"), "is_anomaly": F.lit(0)})
    return df.withColumns(
        {
            "threshold": F.lit(float(threshold)),
            "is_anomaly": (F.col(raw_col) > F.lit(float(threshold))).cast("int"),
        }
    )


def project_scored(df: DataFrame) -> DataFrame:
    """Keep whichever of the thirteen scored columns exist, in order."""
    return df.select(*[c for c in SCORED_COLUMNS if c in df.columns])


def score_rows(df: DataFrame, raw_col: str, contamination: float = CONTAMINATION, exact: bool = True) -> DataFrame:
    """Rescale and flag a raw score column, then keep the scored columns."""
    stats = score_stats(df, raw_col)
    scored = flag_anomalies(rescale_scores(df, raw_col, stats=stats), raw_col, contamination, exact, n=stats[2])
    return project_scored(scored)


def top_anomalies(scored: DataFrame, k: int = 1000) -> DataFrame:
    """The k flagged rows with the highest rounded score, ties by smaller id.

    Scores have two decimals, so counting the rows of each takes 10,001 groups at
    most. From these counts follows the lowest score that can be among the first
    k, and only rows from there up are ordered.
    """
    flagged = scored.filter(F.col("is_anomaly") == 1)
    found = 0
    for score, n in flagged.groupBy("anomaly_score").count().orderBy(F.desc("anomaly_score")).collect():
        found += n
        if found >= k and score is not None:
            flagged = flagged.filter(F.col("anomaly_score") >= F.lit(score))
            break
    return (
        flagged.orderBy(F.desc("anomaly_score"), F.asc("transaction_id"))
        .limit(k)
        .select(*[c for c in TOP_COLUMNS if c in scored.columns])
    )


def anomaly_summary(scored: DataFrame, source_file: str | None, features: list[str]) -> DataFrame:
    """Rows scored, rows flagged, flag rate (2 decimals, 0 when empty), source and features."""
    total = F.count(F.lit(1))
    flagged = F.coalesce(F.sum("is_anomaly"), F.lit(0))
    rate = F.coalesce(F.round(F.try_divide(flagged.cast("decimal(38,6)") * 100, total), 2).cast("double"), F.lit(0.0))
    return scored.agg(
        total.cast("long").alias("total_scored"),
        flagged.cast("long").alias("anomalies_detected"),
        rate.alias("anomaly_rate_pct"),
    ).select(
        "total_scored",
        "anomalies_detected",
        "anomaly_rate_pct",
        F.lit(source_file or "unknown").alias("source_file"),
        F.array(*[F.lit(f) for f in features]).cast("array<string>").alias("features_used"),
    )
