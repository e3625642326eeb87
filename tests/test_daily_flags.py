"""Days flagged by what was known up to them, against a search of all rows made up for the test."""

import math
import os
import random

import pytest

from txnscope.operators.daily_flags import Known, OldDayError, flag_new_days

SCHEMA = "transaction_id long, product_code string, amount double, year int, month int, day int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [(i, rng.choice(("W", "W", " W", None)), round(10 ** rng.uniform(0, 4), 2), 2024, 1 + i // 300, 1 + i % 300 // 100) for i in range(900)]


def _key(row):
    return row[3:]


def test_each_day_is_judged_by_the_days_up_to_it(spark, scratch, rows):
    df, known, got = spark.createDataFrame(rows, SCHEMA), None, {}
    state = os.path.join(scratch, "known")
    for part in ("month = 1 AND day = 1", "month = 1 AND day > 1", "month > 1"):
        flagged, after = flag_new_days(df.filter(part), known)
        after.save(state)
        known = Known.load(spark, state)
        got |= {r.transaction_id: r for r in flagged.collect()}
    assert len(got) == len(rows)
    for day in sorted({_key(r) for r in rows}):
        past = [r for r in rows if _key(r) <= day]
        for r in (r for r in rows if _key(r) == day):
            same = [p[2] for p in past if p[1] == r[1]]
            mean = sum(same) / len(same)
            assert got[r[0]].raw_score == pytest.approx(abs(r[2] - mean) / (mean + 1e-9))
        scores = sorted(got[p[0]].raw_score for p in past)
        low, high = (scores[f(q * (len(scores) - 1))] for f, q in ((math.floor, 0.979), (math.ceil, 0.981)))
        thresholds = {got[r[0]].threshold for r in rows if _key(r) == day}
        assert len(thresholds) == 1 and low <= thresholds.pop() <= high
    assert all(r.is_anomaly == int(r.raw_score > r.threshold) for r in got.values())
    with pytest.raises(OldDayError):
        flag_new_days(df.filter("month = 2"), known)
    nothing, same = flag_new_days(df.filter("false"), known)
    assert nothing.isEmpty() and same is known
    start, empty = flag_new_days(df.filter("false"))
    assert start.isEmpty() and start.columns == flagged.columns
    assert flag_new_days(df.filter("month = 1"), empty)[0].count() == 300
