"""Loading the upload tables of a data folder and their role overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.operators.roles import RoleMap, infer_column_roles, overrides_for

FEED = "payments"
RESEND = "payments_resend"
UPLOADS = "merchant_uploads"
UPLOADS_RESEND = "merchant_resend"
WIDE_UPLOADS = "wide_uploads"
OVERRIDES = "role_overrides"
SOURCES = (FEED, RESEND, UPLOADS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def source_overrides(spark: SparkSession, data_dir: str, source_name: str) -> dict[str, str]:
    return overrides_for(table(spark, data_dir, OVERRIDES), source_name)


def source_roles(spark: SparkSession, data_dir: str, source_name: str, df: DataFrame | None = None) -> RoleMap:
    """Roles of one source table, with that source's overrides applied first."""
    if df is None:
        df = table(spark, data_dir, source_name)
    return infer_column_roles(df, source_overrides(spark, data_dir, source_name))
