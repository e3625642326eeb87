"""Cleaning and row features on hand-made rows with hand-worked answers."""

import math

import pytest
from pyspark.sql import functions as F

from txnscope.operators.roles import RoleMap, RoleError, infer_column_roles, rename_to_roles
from txnscope.plans.clean import clean_transactions

# Made-up transactions with hand-worked answers, covering each cleaning rule.
SCHEMA = (
    "transaction_id long, timestamp long, amount double, product_code string, card_number long, "
    "address_1 long, address_2 long"
)
ROWS = [
    (1, 0, 49.99, "A", 4111111111111111, 1, 1),
    (2, 86399, 50.0, "A", 123, 1, 2),
    (3, 432000, 499.99, "B", None, None, 2),
    (4, 2592000, 500.0, None, 13926, 3, 3),
    (4, 2592001, 10.0, "A", 1, 1, 1),
    (5, 10, 0.0, "A", 1, 1, 1),
    (6, 10, -1.0, "A", 1, 1, 1),
    (7, None, 20.0, "A", 1, 1, 1),
    (8, 10, float("nan"), "A", 1, 1, 1),
    (None, 10, 5.0, "A", 1, 1, 1),
]
IDENTITY = RoleMap(
    columns={r: r for r in ("transaction_id", "timestamp", "amount", "product_code", "card_number", "address_1", "address_2")},
    methods={},
)


@pytest.fixture(scope="module")
def clean(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    return {r["transaction_id"]: r for r in clean_transactions(raw, IDENTITY).rows.collect()}


def test_four_rows_survive(clean):
    assert sorted(clean) == [1, 2, 3, 4]


def test_row_features(clean):
    one, two, three, four = clean[1], clean[2], clean[3], clean[4]
    assert (one.amount_bucket, one.transaction_hour, one.geo_flag, one.region) == ("low", 0, 0, "us-east-1")
    assert one.card_masked == "****-****-****-1111"
    assert (two.amount_bucket, two.transaction_hour, two.geo_flag, two.region) == ("medium", 23, 1, "eu-west-1")
    assert two.card_masked == "****-****-****-123"
    assert (three.amount_bucket, three.is_weekend, three.day, three.region) == ("medium", 1, 6, "ap-south-1")
    assert three.geo_flag is None and three.card_masked is None
    assert (four.amount_bucket, four.month, four.day, four.amount) == ("high", 2, 1, 500.0)
    assert four.merchant_avg_amount == pytest.approx(500.0)
    assert "card_number" not in one.asDict()


def test_group_features_see_rows_without_time(clean):
    assert [clean[i].txn_velocity for i in (1, 2, 3, 4)] == [3, 1, 3, 3]
    assert clean[1].merchant_avg_amount == pytest.approx(119.99 / 3)
    assert clean[1].amount_deviation == pytest.approx(abs(49.99 - 119.99 / 3) / (119.99 / 3 + 1e-9))


def test_dedup_keeps_largest_amount_on_equal_time(spark):
    raw = spark.createDataFrame(
        [(1, 5, 10.0, "A", 1, 1, 1), (1, 5, 30.0, "A", 1, 1, 1), (1, 5, float("nan"), "A", 1, 1, 1), (1, 5, None, "A", 1, 1, 1)],
        SCHEMA,
    )
    rows = clean_transactions(raw, IDENTITY).rows.collect()
    assert [r.amount for r in rows] == [30.0]


def test_winner_with_bad_amount_removes_the_id(spark):
    raw = spark.createDataFrame([(1, 5, -3.0, "A", 1, 1, 1), (1, 9, 30.0, "A", 1, 1, 1)], SCHEMA)
    assert clean_transactions(raw, IDENTITY).rows.count() == 0


def test_text_ids_amounts_and_calendar_times(spark):
    """Made-up merchant rows: text amounts, calendar times and text addresses."""
    from datetime import datetime

    raw = spark.createDataFrame(
        [
            ("a1", " 12.50 ", datetime(2023, 12, 30, 23, 5), "4111111111111111", "Pune", "411001", "grocery"),
            ("a2", "1,200.00", datetime(2024, 1, 1, 1, 0), "4111", "Pune", "411001", "grocery"),
            ("a3", "n/a", datetime(2024, 1, 2, 1, 0), "4111", "Pune", "411001", "grocery"),
            ("a4", "NaN", datetime(2024, 1, 3, 1, 0), "4111", "Pune", "411001", "grocery"),
            ("A1", "7", datetime(2024, 1, 6, 2, 0), "4111", "Pune", "Pune", "GROCERY"),
        ],
        "id string, value string, created_at timestamp_ntz, card_account string, city string, zip_code string, cat string",
    )
    roles = infer_column_roles(raw, {"timestamp": "created_at", "product_code": "cat"})
    assert roles.columns["transaction_id"] == "id" and roles.columns["amount"] == "value"
    rows = {r.transaction_id: r for r in clean_transactions(raw, roles).rows.collect()}
    assert sorted(rows) == ["A1", "a1"]
    assert rows["a1"].amount == 12.5 and rows["a1"].year == 2023 and rows["a1"].is_weekend == 1
    assert rows["a1"].transaction_hour == 23 and rows["a1"].geo_flag == 1
    assert rows["A1"].geo_flag == 0 and rows["A1"].is_weekend == 1
    assert rows["a1"].region in ("ap-south-1", "us-east-1", "eu-west-1")


def test_roles_follow_column_order_and_reject_bad_overrides(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "id long, total double, amount double")
    assert infer_column_roles(df).columns["amount"] == "total"
    with pytest.raises(RoleError):
        infer_column_roles(df, {"amount": "missing_column"})
    with pytest.raises(RoleError):
        rename_to_roles(spark.createDataFrame([(1, 2)], "id long, transaction_id long"), RoleMap(columns={"transaction_id": "id"}))


def test_fallbacks_find_unique_key_and_positive_column(spark):
    df = spark.createDataFrame([(i % 3, i, float(i + 1), "c") for i in range(40)], "grp long, k long, v double, note string")
    roles = infer_column_roles(df.withColumnRenamed("note", "category"))
    assert roles.columns["transaction_id"] == "k" and roles.methods["transaction_id"] == "unique_key"
    assert roles.columns["amount"] == "v" and roles.methods["amount"] == "positive_share"
    assert roles.columns["product_code"] == "category"


def test_category_check_rejects_many_values(spark):
    df = spark.createDataFrame([(i, float(i + 1), f"t{i}") for i in range(30)], "txn long, amt double, type string")
    assert "product_code" not in infer_column_roles(df).columns


def test_amount_text_must_be_a_plain_number(spark):
    from txnscope.functions.amounts import to_amount
    from pyspark.sql import types as T

    # Made-up amount texts, as a merchant export might hold them.
    texts = [" 12.50 ", "1,200.00", "1_000", "12.5d", "n/a", "", "-3", ".5", "1e3", "NaN", "\t7\n"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(to_amount(F.col("v"), T.StringType())).collect()]
    assert got[:9] == [12.5, None, None, None, None, None, -3.0, 0.5, 1000.0]
    assert math.isnan(got[9]) and got[10] == 7.0
