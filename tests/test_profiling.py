"""Profiles, validation and deduplication against brute-force answers on made-up rows."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnscope.operators.cleaning import dedup_transactions
from txnscope.operators.profiling import (
    approx_column_cardinality,
    check_category_cardinality,
    column_null_counts,
    detect_unique_key,
    profile_dataset,
)
from txnscope.plans.validation import ValidationError, require_valid, validate

# Made-up upload rows: a struct, a list, NaN, empty and blank text.
ODD_SCHEMA = "id string, amt double, note string, dev struct<os:string>, tags array<string>"
ODD_ROWS = [
    ("a", 1.0, "", {"os": "web"}, ["x"]),
    ("b", float("nan"), " ", None, None),
    ("c", None, None, {"os": None}, []),
    ("c", 2.0, "NaN", {"os": "web"}, ["x"]),
]


def test_profile_counts_missing_cells(spark):
    df = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    row = profile_dataset(df, "odd").collect()[0]
    assert (row.records, row.columns, row.null_cells) == (4, 5, 5)
    per_col = {r.column_name: (r.position, r.null_count, r.filled_count) for r in column_null_counts(df, "odd").collect()}
    assert per_col == {"id": (1, 0, 4), "amt": (2, 2, 2), "note": (3, 1, 3), "dev": (4, 1, 3), "tags": (5, 1, 3)}


def test_category_counts_and_unique_key(spark):
    df = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    got = {r.column_name: (r.distinct_values, r.accepted) for r in check_category_cardinality(df, "odd").collect()}
    assert got == {"id": (3, False), "note": (4, False)}
    assert detect_unique_key(df) == "amt"
    assert detect_unique_key(df.select("id", "note")) == "note"
    assert detect_unique_key(df.select("id")) is None


def test_approx_cardinality_within_ten_percent(spark):
    df = spark.range(20000).select((F.col("id") % 7000).alias("k"), F.col("id").cast("string").alias("s"))
    got = {r.column_name: r.approx_distinct for r in approx_column_cardinality(df, "t").collect()}
    assert abs(got["k"] - 7000) <= 700 and abs(got["s"] - 20000) <= 2000


def test_validation_fails_without_an_amount(spark):
    ok = spark.createDataFrame([(1, 2.5)], "txn_id long, amount double")
    report = require_valid(validate(ok, "ok"))
    row = report.collect()[0]
    assert row.passed and row.missing_roles == [] and row.available_features == []
    bad = spark.createDataFrame([("x", "y")], "txn_id string, note string")
    with pytest.raises(ValidationError):
        require_valid(validate(bad, "bad"))


def _brute_force(rows):
    def key(r):
        _, t, a, x = r
        bad = a is None or math.isnan(a)
        return (t is None, t if t is not None else 0, bad, -a if not bad else 0, x is not None, x or "", a is None)

    best = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return best


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(0, 4)),
            st.one_of(st.none(), st.integers(0, 3)),
            st.one_of(st.none(), st.sampled_from([1.0, 2.0, -1.0, float("nan")])),
            st.one_of(st.none(), st.sampled_from(["p", "q"])),
        ),
        max_size=25,
    )
)
def test_dedup_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "transaction_id long, timestamp long, amount double, extra string")
    got = {r.transaction_id: tuple(r) for r in dedup_transactions(df).collect()}
    want = _brute_force(rows)
    assert set(got) == set(want)
    for k, r in want.items():
        g = got[k]
        assert g[1] == r[1] and g[3] == r[3]
        assert (g[2] is None and r[2] is None) or (g[2] is not None and r[2] is not None and (g[2] == r[2] or (math.isnan(g[2]) and math.isnan(r[2]))))
