"""Single steps and dashboard panels against answers worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from txnscope.functions import default_partition_date
from txnscope.operators import dashboard
from txnscope.operators.cleaning import drop_incomplete, normalize_amount
from txnscope.operators.model_features import amount_z_fallback
from txnscope.operators.roles import RoleMap
from txnscope.plans.zone_job import CleanZone
from txnscope.sinks.writers import register_tables
from txnscope.sources.readers import read_manifest


@pytest.fixture(scope="module")
def scored(spark):
    # Made-up scored transactions.
    return spark.createDataFrame(
        [(1, 5.0, 100.0, 1, "W", 3), (2, 50.0, 40.0, 0, "W", 4), (3, 500.0, 0.0, 0, None, 5), (4, 60.0, 97.5, 1, "C", 6)],
        "transaction_id long, amount double, anomaly_score double, is_anomaly int, product_code string, transaction_hour int",
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_score_histogram(scored):
    assert rows(dashboard.score_histogram(scored)) == [(1, 0.0, 5.0, 1), (9, 40.0, 45.0, 1), (20, 95.0, 100.0, 2)]


def test_anomalies_by_category(scored):
    assert rows(dashboard.anomalies_by_category(scored)) == [("C", 1, 1), ("W", 1, 2), (None, 0, 1)]


def test_flagged_transactions(scored):
    assert sorted(rows(dashboard.flagged_transactions(scored))) == [(1, 5.0, 100.0, "W", 3), (4, 60.0, 97.5, "C", 6)]


def test_amount_vs_score(scored):
    assert rows(dashboard.amount_vs_score(scored)) == [(0, 20, 1, 1), (1, 9, 0, 1), (1, 20, 1, 1), (2, 1, 0, 1)]


def test_kpi_scorecard(scored):
    assert rows(dashboard.kpi_scorecard(scored)) == [(59.375, 2, 4)]
    assert rows(dashboard.kpi_scorecard(scored.limit(0))) == [(None, 0, 0)]


def test_amount_filters(spark):
    table = spark.createDataFrame(
        [(1, 1.5), (2, 0.0), (3, -1.0), (4, math.nan), (5, math.inf), (6, None), (None, 2.0)],
        "transaction_id long, amount double",
    )
    assert rows(normalize_amount(table)) == [(1, 1.5), (None, 2.0)]
    assert [r[0] for r in rows(drop_incomplete(table))] == [1, 2, 3, 4, 5]


def test_amount_z_fallback(spark):
    table = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "amount double")
    got = [r[0] for r in table.select(amount_z_fallback(table)).collect()]
    assert got == pytest.approx([-1.0, 0.0, 1.0])
    one = table.limit(1)
    assert rows(one.select(amount_z_fallback(one))) == [(0.0,)]


def test_default_partition_date(spark):
    table = spark.createDataFrame([(25,), (-1,)], "i long")
    parts = default_partition_date(F.col("i"))
    assert rows(table.select(parts["year"], parts["month"], parts["day"])) == [(2024, 2, 26), (2024, 12, 30)]
    parts = default_partition_date(None)
    assert rows(table.limit(1).select(parts["year"], parts["month"], parts["day"])) == [(2024, 1, 1)]


def test_a_build_counts_rows_and_writes_its_manifest(spark, scratch):
    raw = spark.createDataFrame([(1, 5.0), (1, 7.0), (2, -3.0), (3, 9.0)], "ref long, paid double")
    zone = CleanZone(spark, f"{scratch}/zone")
    roles = RoleMap(columns={"transaction_id": "ref", "amount": "paid"}, methods={})
    counts = zone.build(raw, roles, source_file="a.csv", source_format="csv")
    assert (counts.raw_rows, counts.clean_rows, counts.written) == (4, 2, True)
    manifest = read_manifest(spark, zone.manifest_path)
    assert manifest["renamed_columns"] == {"ref": "transaction_id", "paid": "amount"}
    assert (manifest["detected_features"], manifest["record_count"]) == (["amount_bucket"], 2)


def test_registered_tables_answer_by_name(spark, scored):
    assert rows(register_tables(spark, {"panel_rows": scored, "no_rows": scored.limit(0)})) == [("panel_rows", 4), ("no_rows", 0)]
    assert spark.sql("SELECT max(amount) FROM panel_rows").first()[0] == 500.0


def test_reports_sum_amounts_of_any_size(spark):
    """Made-up amounts; one is far beyond what a decimal holds."""
    from txnscope.operators.reports import daily_volume

    table = spark.createDataFrame([(1, 0.1), (1, 0.2), (2, 1e30), (2, 5.0)], "day int, amount double")
    got = daily_volume(table.selectExpr("2024 as year", "1 as month", "day", "amount")).collect()
    assert [(r.txn_count, r.total_amount, r.avg_amount) for r in got] == [(2, 0.3, 0.15), (2, 1e30, 5e29)]


def test_roles_are_found_by_what_columns_hold(spark):
    """Made-up values: numbers of the length of card numbers, and years that are no dates."""
    from txnscope.operators.content_roles import read_time_text
    from txnscope.operators.roles import infer_column_roles

    rows = [
        (f"k{i}", None, "2024", f"2024-01-{1 + i % 28:02d}T10:00:00", 4.0e15 + i if i % 20 else None, "ab"[i % 2], float(i + 1))
        for i in range(200)
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e double, f string, g double")
    given = {"transaction_id": "a", "amount": "g"}
    assert set(infer_column_roles(df, given).columns) == set(given)
    found = infer_column_roles(df, given, by_content=True)
    assert found.columns == given | {"timestamp": "d", "card_number": "e", "product_code": "c"}
    assert found.methods["timestamp"] == "content" and found.methods["amount"] == "override"
    assert dict(read_time_text(df, "d").dtypes)["d"] == "timestamp_ntz"
    assert read_time_text(df, "g") is df and read_time_text(df, None) is df
    assert infer_column_roles(df.filter("false"), given, by_content=True).columns == given
