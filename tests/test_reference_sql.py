"""Jobs against their DuckDB reference SQL on the smallest data folder."""

import math

import duckdb
import pytest

from txnscope.plans import queries as q
from txnscope.plans import reference_sql as ref

CASES = {
    "clean_transactions": (q.clean_transactions, ref.CLEAN_TRANSACTIONS_SQL),
    "merge_resend_upload": (q.merge_resend_upload, ref.MERGE_RESEND_UPLOAD_SQL),
    "daily_volume": (q.daily_volume, ref.DAILY_VOLUME_SQL),
    "peak_hours": (q.peak_hours, ref.PEAK_HOURS_SQL),
    "settlement_report": (q.settlement_report, ref.SETTLEMENT_REPORT_SQL),
    "fraud_merchants": (q.fraud_merchants, ref.FRAUD_MERCHANTS_SQL),
    "dedup_transactions": (q.dedup_transactions_query, ref.DEDUP_TRANSACTIONS_SQL),
    "card_hour_velocity": (q.card_hour_velocity, ref.CARD_HOUR_VELOCITY_SQL),
    "merchant_avg_amount": (q.merchant_avg_amount, ref.MERCHANT_AVG_AMOUNT_SQL),
    "time_parts_epoch": (q.time_parts_epoch, ref.TIME_PARTS_EPOCH_SQL),
    "time_parts_calendar": (q.time_parts_calendar, ref.TIME_PARTS_CALENDAR_SQL),
    "project_scored": (q.project_scored, ref.PROJECT_SCORED_SQL),
    "flag_anomalies": (q.flag_anomalies, ref.FLAG_ANOMALIES_SQL),
    "top_anomalies": (q.top_anomalies, ref.TOP_ANOMALIES_SQL),
    "anomalies_by_region": (q.anomalies_by_region, ref.ANOMALIES_BY_REGION_SQL),
    "dashboard_cube": (q.dashboard_cube, ref.DASHBOARD_CUBE_SQL),
    "card_rolling_velocity": (q.card_rolling_velocity, ref.CARD_ROLLING_VELOCITY_SQL),
    "upload_drift": (q.upload_drift, ref.UPLOAD_DRIFT_SQL),
    "label_rate": (q.label_rate, ref.LABEL_RATE_SQL),
    "mask_card": (q.mask_card_query, ref.MASK_CARD_SQL),
    "feature_matrix": (q.feature_matrix, ref.FEATURE_MATRIX_SQL),
    "settlement_report_uploads": (q.settlement_report_uploads, ref.SETTLEMENT_REPORT_UPLOADS_SQL),
    "column_null_counts": (q.column_null_counts, ref.COLUMN_NULL_COUNTS_SQL),
    "check_category_cardinality": (q.check_category_cardinality, ref.CHECK_CATEGORY_CARDINALITY_SQL),
    "profile_dataset": (q.profile_dataset, ref.PROFILE_DATASET_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    got = _sorted(job(spark, small_dir).collect())
    con = duckdb.connect()
    for t in ("payments", "payments_resend", "merchant_uploads", "role_overrides"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    want = _sorted(con.sql(sql).fetchall())
    assert got == want
