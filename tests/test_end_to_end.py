"""The whole batch run on the smallest data folder: the scorer's laws and the outputs' agreement."""

import math

import pytest
from pyspark.sql import functions as F

from txnscope.plans import queries as q
from txnscope.plans.score_job import read_outputs, read_scored, run_scoring
from txnscope.plans.tables import FEED, source_roles, table
from txnscope.plans.zone_job import CleanZone
from txnscope.plans.validation import preview
from txnscope.workspace import run_folder

FEATURES = ["txn_velocity", "amount_z_score", "geo_jump_score", "hour_risk_score", "amount_bucket_enc", "is_weekend"]


@pytest.fixture(scope="module")
def run(spark, small_dir):
    raw = table(spark, small_dir, FEED)
    zone = CleanZone(spark, run_folder(spark, "e2e-test"))
    counts = zone.build(raw, source_roles(spark, small_dir, FEED, raw), source_file="payments.parquet", source_format="parquet")
    out = run_scoring(spark, zone.zone, zone.manifest_path, f"{zone.base}/results")
    scored = read_scored(spark, out)
    top, summary = read_outputs(spark, out)
    return counts, scored.collect(), top.collect(), summary.collect()


def test_scored_rows_follow_the_laws(run):
    counts, scored, _, _ = run
    n = len(scored)
    assert n == counts.clean_rows > 0
    assert len({r.transaction_id for r in scored}) == n
    assert all(0.0 <= r.anomaly_score <= 100.0 for r in scored)
    flagged = [r for r in scored if r.is_anomaly == 1]
    assert 0 < len(flagged) <= math.ceil(0.02 * (n - 1))
    assert max(r.anomaly_score for r in scored) == 100.0


def test_exports_agree_with_the_scored_zone(run):
    _, scored, top, summary = run
    flagged = sorted((r for r in scored if r.is_anomaly == 1), key=lambda r: (-r.anomaly_score, r.transaction_id))
    assert [r.transaction_id for r in top] == [r.transaction_id for r in flagged[:1000]]
    s = summary[0]
    assert s.total_scored == len(scored) and s.anomalies_detected == len(flagged)
    assert s.anomaly_rate_pct == round(100.0 * len(flagged) / len(scored) + 1e-12, 2)
    assert s.source_file == "payments.parquet" and s.features_used == FEATURES
    assert s.completed_at.endswith("Z")


def test_preview_ranks_the_first_hundred(spark, run):
    _, _, top, summary = run
    top_df = spark.createDataFrame(top)
    got = preview(top_df, spark.createDataFrame(summary)).collect()
    assert [r["rank"] for r in got] == list(range(1, min(100, len(top)) + 1))
    assert [r.transaction_id for r in got] == [r.transaction_id for r in top[:100]]
    empty = preview(top_df.limit(0), None).collect()
    assert empty == []


def test_approximate_flags_differ_only_near_the_threshold(spark, small_dir):
    exact = {r.transaction_id: r for r in q.flag_anomalies(spark, small_dir).collect()}
    approx = {r.transaction_id: r for r in q.flag_anomalies_approx(spark, small_dir).collect()}
    values = sorted(r.raw_score for r in exact.values())

    def quantile(p):
        pos = p * (len(values) - 1)
        k = math.floor(pos)
        return values[k] + (pos - k) * (values[min(k + 1, len(values) - 1)] - values[k])

    lo, hi = quantile(0.979), quantile(0.981)
    t = next(iter(approx.values())).threshold
    assert lo <= t <= hi
    for k, r in exact.items():
        if approx[k].is_anomaly != r.is_anomaly:
            assert lo <= r.raw_score <= hi


def test_standardized_features_have_zero_mean_and_unit_spread(spark, small_dir):
    df = q.standardize_features(spark, small_dir)
    for c in FEATURES:
        mean, sd = df.agg(F.avg(c), F.stddev_pop(c)).first()
        assert abs(mean) < 1e-9
        assert sd == pytest.approx(1.0) or sd == 0.0


def test_fraud_capture_rate_matches_brute_force(spark):
    from txnscope.operators.evaluation import fraud_capture_rate

    # Made-up scored rows with labels, including a null label and a code with no flags.
    rows = [
        (1, "W", 1, 1), (2, "W", 1, 0), (3, "W", 0, 1), (4, "W", 0, None),
        (5, "C", 0, 0), (6, "C", 0, 1), (7, None, 1, None),
    ]
    df = spark.createDataFrame(rows, "transaction_id long, product_code string, is_anomaly int, isFraud int")
    got = {r.product_code: r for r in fraud_capture_rate(df).collect()}
    w, c, n = got["W"], got["C"], got[None]
    assert (w.scored_rows, w.flagged_rows, w.fraud_rows, w.flagged_fraud_rows) == (4, 2, 2, 1)
    assert (w.precision, w.recall) == (0.5, 0.5)
    assert (c.flagged_rows, c.fraud_rows, c.precision, c.recall) == (0, 1, None, 0.0)
    assert (n.flagged_rows, n.fraud_rows, n.precision, n.recall) == (1, 0, 0.0, None)


def test_score_drift_by_day_matches_brute_force(spark):
    from txnscope.operators.dashboard import score_drift_by_day

    # Made-up scored rows over three days.
    rows = [(2024, 1, 1, 10.0, 0), (2024, 1, 1, 90.0, 1), (2024, 1, 2, 5.0, 0), (2024, 2, 1, 100.0, 1), (2024, 2, 1, 0.0, 0)]
    df = spark.createDataFrame(rows, "year int, month int, day int, anomaly_score double, is_anomaly int")
    got = [tuple(r) for r in score_drift_by_day(df).collect()]
    assert got == [
        (2024, 1, 1, 2, 50.0, 1, 50.0),
        (2024, 1, 2, 1, 5.0, 0, 0.0),
        (2024, 2, 1, 2, 50.0, 1, 50.0),
    ]


def test_merchant_export_scores_with_text_ids(spark, small_dir):
    rows = q.score_merchant_uploads(spark, small_dir).collect()
    n = len(rows)
    assert n > 0 and all(isinstance(r.transaction_id, str) for r in rows)
    assert len({r.transaction_id for r in rows}) == n
    assert all(0.0 <= r.anomaly_score <= 100.0 for r in rows)
    assert sum(r.is_anomaly for r in rows) <= math.ceil(0.02 * (n - 1))
