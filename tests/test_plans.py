"""Plan shape: no row-at-a-time Python, pre-aggregated dedup, pruned scans."""

import os

from txnscope.operators.cleaning import dedup_transactions
from txnscope.operators.dashboard import dashboard_slice
from txnscope.plans.clean import clean_transactions
from txnscope.plans.tables import source_roles, table
from txnscope.sinks.writers import write_zone
from txnscope.sources.readers import scan_partitioned


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_plan_has_no_python_and_no_global_window(spark, small_dir):
    raw = table(spark, small_dir, "payments")
    plan = _plan(clean_transactions(raw, source_roles(spark, small_dir, "payments", raw)).rows)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan


def test_dedup_combines_on_the_map_side(spark, small_dir):
    raw = table(spark, small_dir, "payments").withColumnsRenamed(
        {"TransactionID": "transaction_id", "TransactionDT": "timestamp", "TransactionAmt": "amount"}
    )
    plan = _plan(dedup_transactions(raw))
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_dashboard_slice_prunes_partitions(spark, scratch):
    # Made-up scored rows in three partitions.
    rows = spark.createDataFrame(
        [(1, "high", 2024, 2, 3, "us-east-1"), (2, "low", 2024, 2, 3, "us-east-1"), (3, "high", 2024, 5, 1, "eu-west-1")],
        "transaction_id long, amount_bucket string, year int, month int, day int, region string",
    )
    zone = os.path.join(scratch, "scored")
    write_zone(rows, zone)
    sliced = dashboard_slice(scan_partitioned(spark, zone), ["high"], ["us-east-1"], ((2024, 2, 1), (2024, 3, 30)))
    assert [r.transaction_id for r in sliced.collect()] == [1]
    scan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in scan and "region" in scan.split("PartitionFilters")[1][:400]


def test_registered_tables_come_from_one_clean_run(spark, small_dir, monkeypatch):
    from txnscope.plans import queries

    def again(*args, **kwargs):
        raise AssertionError("the feed was cleaned a second time")

    monkeypatch.setattr(queries, "build_clean", again)
    assert queries.register_tables(spark, small_dir).count() == 3


def test_files_are_read_in_small_parts_only_meanwhile(spark):
    from txnscope.workspace import SORTED_BYTES, small_parts

    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    with small_parts(spark):
        assert int(spark.conf.get(name)) == SORTED_BYTES
    assert spark.conf.get(name) == before


def test_shuffled_rows_are_sorted_in_small_parts(spark):
    from txnscope.workspace import SORTED_BYTES, small_parts

    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    with small_parts(spark):
        assert int(spark.conf.get(name)) == SORTED_BYTES
    assert spark.conf.get(name) == before


def _plans_of_writes(spark, run):
    """Names of the plan nodes of all that ``run`` writes."""
    from unittest import mock

    from pyspark.sql import DataFrameWriter

    seen, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        seen.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        return write(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", noted):
        run()
    return seen


def test_rows_are_sorted_before_the_shuffle_only_for_a_busy_id(spark, scratch, monkeypatch):
    from txnscope.operators.roles import RoleMap
    from txnscope.plans import clean
    from txnscope.plans.zone_job import CleanZone

    monkeypatch.setattr(clean, "TASK_ROWS", 100)
    roles = RoleMap(columns={c: c for c in ("transaction_id", "amount", "timestamp")}, methods={})
    for name, share in (("even", 0), ("busy", 2)):
        zone = CleanZone(spark, f"{scratch}/{name}")
        raw = spark.range(4000).selectExpr(f"if(id % 3 < {share}, 7, id) as transaction_id", "1D + id as amount", "id as timestamp")
        seen = _plans_of_writes(spark, lambda: zone.build(raw, roles, source_file="made-up", source_format="parquet"))
        (plan,) = [text for path, text in seen if "/clean_state/v=" in path]
        assert ("WindowGroupLimit" in plan) == (name == "busy")
        assert zone.read().count() == raw.select("transaction_id").distinct().count()


def test_large_zones_are_written_without_a_shuffle(spark, scratch, monkeypatch):
    from txnscope.sinks import writers
    from txnscope.sources.readers import scan_partitioned

    rows = spark.range(100).selectExpr("id as transaction_id", "2024 as year", "int(id % 12) + 1 as month", "string(id % 3) as region")
    for stored, shuffled in ((writers.LARGE_BYTES - 1, True), (writers.LARGE_BYTES, False)):
        ((_, plan),) = _plans_of_writes(spark, lambda: writers.write_zone(rows, f"{scratch}/zone", stored=stored))
        assert ("Exchange" in plan) == shuffled and "Sort" not in plan
        assert scan_partitioned(spark, f"{scratch}/zone").count() == 100


def test_rows_of_an_upload_without_ids_are_counted(spark, scratch):
    from txnscope.operators.roles import RoleMap
    from txnscope.plans.zone_job import CleanZone

    raw = spark.range(20).selectExpr("cast(null as long) as transaction_id", "1D + id as amount", "id as timestamp")
    roles = RoleMap(columns={c: c for c in raw.columns}, methods={})
    counts = CleanZone(spark, f"{scratch}/none").build(raw, roles, source_file="made-up", source_format="parquet")
    assert (counts.raw_rows, counts.clean_rows, counts.written) == (20, 0, False)
