"""Rejected rows, compared uploads and rolling velocity on rows made up for the tests."""

import collections
import random

from pyspark.sql import functions as F

from txnscope.operators.group_features import card_rolling_velocity
from txnscope.operators.reconcile import reconcile, rejected_rows

ROWS = "id long, at long, amt double, note string"
NAMES = ("id", "at", "amt")


def test_each_rejected_row_has_its_reason(spark):
    rows = [(None, 1, 5.0, "a"), (1, 5, 2.0, "x"), (1, 5, 2.0, "x"), (1, 4, -1.0, "y"), (2, None, 3.0, None),
            (3, 1, float("nan"), "n"), (4, 2, 7.0, "k"), (4, 2, 7.0, "k"), (4, 3, 9.0, "k"), (5, 1, None, "z")]
    found = rejected_rows(spark.createDataFrame(rows, ROWS).repartition(3), *NAMES).collect()
    got = collections.Counter((r.id, r.at, r.reason) for r in found)
    assert got == {(None, 1, "missing_id"): 1, (1, 5, "duplicate"): 2, (1, 4, "bad_amount"): 1, (2, None, "missing_time"): 1,
                   (3, 1, "bad_amount"): 1, (4, 2, "duplicate"): 1, (4, 3, "duplicate"): 1, (5, 1, "bad_amount"): 1}


def test_compared_uploads_name_what_changed(spark):
    nan = float("nan")
    before = spark.createDataFrame([(1, 1, nan, None), (2, 1, 5.0, "a"), (3, 1, 1.0, "b"), (None, 1, 1.0, "")], ROWS)
    after = spark.createDataFrame([(1, 1, nan, None), (2, 2, 5.0, None), (4, 1, 8.0, "b")], ROWS)
    got = {r[0]: tuple(r)[1:] for r in reconcile(before, after, *NAMES).collect()}
    assert got[1][:2] == ("same", [])
    assert got[2] == ("changed", ["at", "note"], 5.0, 5.0)
    assert got[3] == ("missing", [], 1.0, None) and got[4] == ("added", [], None, 8.0) and len(got) == 4


def test_rolling_velocity_equals_a_search_of_all_rows(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice((1, 1, 2)), rng.choice((0, 86_400, 90_000, rng.randrange(400_000))), float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "transaction_id long, card_number long, timestamp long, amount double")
    got = {r.transaction_id: (r.txns_24h, r.amount_24h) for r in card_rolling_velocity(df).collect()}
    for i, card, t, _ in rows:
        near = [a for _, c, u, a in rows if c == card and t - 86_400 < u <= t]
        assert got[i] == (len(near), sum(near))
    assert card_rolling_velocity(df.filter(F.lit(False))).isEmpty()


def test_only_rows_of_repeated_ids_are_compared(spark, monkeypatch):
    from txnscope.operators import reconcile as module

    compared = []
    dedup = module.dedup_transactions
    monkeypatch.setattr(module, "dedup_transactions", lambda rows, *a, **k: compared.append(rows.count()) or dedup(rows, *a, **k))
    rows = [(i, i, 5.0) for i in range(50)] + [(None, 1, 5.0), (60, None, 5.0), (61, 1, -1.0), (7, 1, 5.0), (8, 99, None)]
    out = module.rejected_rows(spark.createDataFrame(rows, "id long, at long, amount double"), "id", "at", "amount")
    found = {(r.id, r.at, r.reason) for r in out.collect()}
    expected = {(None, 1, "missing_id"), (60, None, "missing_time"), (61, 1, "bad_amount"), (7, 7, "duplicate"), (8, 99, "duplicate")}
    assert found == expected and compared == [4]
