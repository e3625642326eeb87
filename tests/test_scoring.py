"""Rescaling, the contamination threshold and the exact quantile."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from txnscope.operators.quantiles import exact_quantile, order_statistic
from txnscope.operators.scoring import flag_anomalies, rescale_scores, top_anomalies


def linear_quantile(values, q):
    v = sorted(values)
    p = q * (len(v) - 1)
    k = math.floor(p)
    hi = min(k + 1, len(v) - 1)
    return v[k] + (p - k) * (v[hi] - v[k])


def test_exact_quantile_over_several_passes(spark):
    rng = np.random.default_rng(3)
    values = list(rng.exponential(1.0, 20000)) + [5.0] * 300
    df = spark.createDataFrame([(float(v),) for v in values], "r double")
    for q in (0.0, 0.3, 0.98, 1.0):
        assert exact_quantile(df, "r", q) == pytest.approx(linear_quantile(values, q), rel=1e-12)
    # A coarse sketch needs many passes.
    ordered, column = sorted(values), df.withColumnRenamed("r", "v")
    assert [order_statistic(column, k, 20300, accuracy=20) for k in (0, 777, 20299)] == [ordered[k] for k in (0, 777, 20299)]


def test_exact_quantile_with_heavy_ties(spark):
    values = [1.0] * 5000 + [2.0] * 50
    df = spark.createDataFrame([(v,) for v in values], "r double")
    assert exact_quantile(df, "r", 0.98) == linear_quantile(values, 0.98)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1000, allow_nan=False), min_size=1, max_size=60))
def test_flag_and_rescale_laws(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "transaction_id long, raw_score double")
    rows = flag_anomalies(rescale_scores(df, "raw_score"), "raw_score").collect()
    n = len(values)
    assert all(0.0 <= r.anomaly_score <= 100.0 for r in rows)
    flagged = [r for r in rows if r.is_anomaly == 1]
    assert len(flagged) <= math.ceil(0.02 * (n - 1))
    if flagged:
        assert min(r.raw_score for r in flagged) > max((r.raw_score for r in rows if r.is_anomaly == 0), default=-1)
    if max(values) > min(values):
        assert max(r.anomaly_score for r in rows) == 100.0
    else:
        assert {r.anomaly_score for r in rows} == {0.0}
    assert rows[0].threshold == pytest.approx(linear_quantile(values, 0.98))


def test_top_k_with_many_ties(spark):
    rows = [(i, round(float(i % 997) / 9.97, 2), 1 if i % 3 else 0) for i in range(30000)]
    df = spark.createDataFrame(rows, "transaction_id long, anomaly_score double, is_anomaly int").repartition(6)
    want = [i for _, i in sorted((-s, i) for i, s, f in rows if f == 1)]
    assert [r.transaction_id for r in top_anomalies(df, 50).collect()] == want[:50]
    assert top_anomalies(df, 25000).count() == len(want)
