"""Pre-flight validation of an upload and the results-page preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.operators.profiling import profile_dataset
from txnscope.operators.roles import REQUIRED_ROLES, infer_column_roles

# Optional clean-zone features and the roles each needs, in report order.
FEATURE_NEEDS = (
    ("card_masked", ("card_number",)),
    ("transaction_hour", ("timestamp",)),
    ("is_weekend", ("timestamp",)),
    ("txn_velocity", ("transaction_id", "timestamp")),
    ("merchant_avg_amount", ("product_code",)),
    ("amount_deviation", ("product_code",)),
    ("geo_flag", ("address_1", "address_2")),
)
PREVIEW_ROWS = 100


class ValidationError(ValueError):
    """An upload without an id or an amount."""


def validate(df: DataFrame, source_name: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """One row: size, missing cells, whether the required roles exist, buildable features."""
    roles = infer_column_roles(df, overrides)
    missing = roles.missing_required()
    features = [f for f, needs in FEATURE_NEEDS if all(roles.has(r) for r in needs)]
    return profile_dataset(df, source_name).select(
        "source_name",
        "records",
        "columns",
        "null_cells",
        F.lit(not missing).alias("passed"),
        F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_roles"),
        F.array(*[F.lit(f) for f in features]).cast("array<string>").alias("available_features"),
    )


def require_valid(report: DataFrame) -> DataFrame:
    """Fail the run when any upload in the report lacks a required role."""
    failed = report.filter(~F.col("passed")).select("source_name", "missing_roles").limit(10).collect()
    if failed:
        detail = ", ".join(f"{r['source_name']} lacks {', '.join(r['missing_roles'])}" for r in failed)
        raise ValidationError(f"required roles {', '.join(REQUIRED_ROLES)} missing: {detail}")
    return report


def preview(top: DataFrame, summary: DataFrame | None, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` exported anomalies, ranked, each with the summary counts.

    The export is at most k rows, so ranking its first ``rows`` in a single
    window is bounded. A missing summary reads as zeros.
    """
    order = [F.desc("anomaly_score"), F.asc("transaction_id")]
    first = top.orderBy(*order).limit(rows).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    zero = {"total_scored": 0, "anomalies_detected": 0, "anomaly_rate_pct": 0.0}
    values = dict(zero)
    if summary is not None:
        got = summary.select(*zero).limit(1).collect()
        if got:
            values = {k: (got[0][k] if got[0][k] is not None else zero[k]) for k in zero}
    return first.select(
        "rank",
        "transaction_id",
        "amount",
        "anomaly_score",
        "geo_flag",
        "transaction_hour",
        "amount_bucket",
        "txn_velocity",
        "product_code",
        F.lit(int(values["total_scored"])).cast("long").alias("total_scored"),
        F.lit(int(values["anomalies_detected"])).cast("long").alias("anomalies_detected"),
        F.lit(float(values["anomaly_rate_pct"])).cast("double").alias("anomaly_rate_pct"),
    )
