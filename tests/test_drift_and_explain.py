"""Drift between uploads and explained scores, on rows made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnscope.operators.drift import upload_drift
from txnscope.operators.explain import explain_scores
from txnscope.operators.forest import isolation_forest_fit, isolation_forest_score

BIG = 2**60


def _brute(old, new, numeric):
    old, new = ([v for v in side if v is not None and v == v] for side in (old, new))
    if not old or not new:
        return None
    if numeric:
        return max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in old + new)
    a, b = Counter(old), Counter(new)
    return sum(abs(a[v] / len(old) - b[v] / len(new)) for v in a | b) / 2


def test_drift_equals_a_search_of_all_values(spark):
    rng = random.Random(5)
    nan = float("nan")

    def rows(n, low):
        return [(BIG + rng.randrange(low, 9), rng.choice((1.5, nan, None, -0.5 * low)), rng.choice(("a", "a ", "A", "", None)[low:]), None)
                for _ in range(n)]

    schema = "whole long, number double, text string, nothing string"
    old, new = rows(80, 0), rows(50, 2)
    a, b = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    got = {r.column_name: r for r in upload_drift(a, b).collect()}
    assert list(got) == a.columns
    for i, name in enumerate(a.columns):
        x, y = [r[i] for r in old], [r[i] for r in new]
        want = _brute(x, y, i < 2)
        assert got[name].distance == (want if want is None else pytest.approx(want))
        empty = lambda side: sum(v is None or v != v for v in side) / len(side)
        assert (got[name].missing_before, got[name].missing_after) == pytest.approx((empty(x), empty(y)))
        assert got[name].new_values == len({v for v in y if v is not None and v == v} - set(x))
    assert {r.distance for r in upload_drift(a, a).collect()} == {0.0, None}
    gone = upload_drift(a, b.drop("text").filter("false")).collect()
    assert all(r.missing_after is None and r.distance is None and r.new_values == 0 for r in gone)


def test_contributions_are_what_the_score_loses(spark):
    rng = random.Random(6)
    names = ["x", "y", "z"]
    rows = [(i, rng.gauss(0, 1) + 9 * (i == 0), rng.gauss(0, 1), 1.0) for i in range(301)]
    df = spark.createDataFrame(rows, "transaction_id long, x double, y double, z double")
    forest = isolation_forest_fit(df, names, trees=20)
    flagged = df.filter("transaction_id < 3")
    got = explain_scores(df, names, forest, flagged).collect()
    assert sorted((r.transaction_id, r["rank"]) for r in got) == [(i, k) for i in range(3) for k in (1, 2, 3)]
    typical = {n: sorted(r[i] for r in rows)[150] for i, n in enumerate(names, 1)}
    score = lambda t: {r.transaction_id: r.raw_score for r in isolation_forest_score(t, names, forest).collect()}
    own = score(flagged)
    for n in names:
        changed = score(flagged.withColumn(n, F.lit(typical[n])))
        for r in (r for r in got if r.feature == n):
            assert r.typical_value == typical[n] and r.feature_value == rows[r.transaction_id][names.index(n) + 1]
            assert r.contribution == pytest.approx(own[r.transaction_id] - changed[r.transaction_id], abs=1e-12)
    first = {r.transaction_id: r for r in got if r["rank"] == 1}
    assert first[0].feature == "x" and all(r.contribution == 0 for r in got if r.feature == "z")
