"""Readers and writers: landing folders, zones, manifest, exports, summary."""

import json
import os

import pytest
from pyspark.sql import functions as F

from txnscope.sinks.writers import (
    export_top_csv,
    manifest_row,
    partition_counts,
    read_summary,
    read_top_csv,
    write_clean_zone,
    write_json_record,
    write_summary,
    write_zone,
)
from txnscope.sources.readers import (
    NoDataError,
    read_manifest,
    scan_by_manifest,
    scan_json,
    scan_landing_zone,
    scan_partitioned,
)

# Made-up upload rows with a null, a NaN and product codes that differ only in case and spaces.
ROWS = [(1, 10.5, "W"), (2, None, " W"), (3, float("nan"), "w")]
SCHEMA = "TransactionID long, TransactionAmt double, ProductCD string"


def _single_file(df, folder, name, fmt, scratch):
    tmp = os.path.join(scratch, "w-" + name)
    writer = df.coalesce(1).write
    if fmt == "csv":
        writer.option("header", True).csv(tmp)
    elif fmt == "json":
        writer.json(tmp)
    else:
        writer.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def test_landing_zone_reads_every_format_and_tags_files(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    folder = os.path.join(scratch, "landing")
    _single_file(df, folder, "a.parquet", "parquet", scratch)
    _single_file(df, folder, "B.PQ", "parquet", scratch)
    _single_file(df, folder, "c.CSV", "csv", scratch)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not data\n")
    os.makedirs(os.path.join(folder, "sub"))
    _single_file(df, os.path.join(folder, "sub"), "d.parquet", "parquet", scratch)
    got = scan_landing_zone(spark, folder, json_mode="lines")
    counts = {r.source_file: r["count"] for r in got.groupBy("source_file").count().collect()}
    assert counts == {"a.parquet": 3, "B.PQ": 3, "c.CSV": 3}
    assert got.columns[-1] == "source_file"


def test_landing_zone_errors(spark, scratch):
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(NoDataError):
        scan_landing_zone(spark, empty)
    with open(os.path.join(empty, "only.txt"), "w") as fh:
        fh.write("x")
    with pytest.raises(NoDataError):
        scan_landing_zone(spark, empty)
    with pytest.raises(ValueError):
        scan_landing_zone(spark, empty, fmt="avro")


def test_json_modes(spark, scratch):
    arr = os.path.join(scratch, "arr.json")
    with open(arr, "w") as fh:
        fh.write('[{"id": 1, "amt": 2.5}, {"id": 2, "amt": NaN},\n {"id": 3}]')
    lines = os.path.join(scratch, "rows.jsonl")
    with open(lines, "w") as fh:
        fh.write('{"id": 1, "amt": 2.5}\n{"id": 2}\n')
    a = scan_json(spark, arr, mode="array")
    assert a.count() == 3 and dict(a.dtypes) == {"id": "bigint", "amt": "double"}
    b = scan_json(spark, lines, mode="lines")
    assert b.count() == 2
    with pytest.raises(ValueError):
        scan_json(spark, lines, mode="xml")


def _zone_rows(spark):
    return spark.createDataFrame(
        [(1, 2024, 1, 5, "us-east-1", 1), (2, 2024, 2, 6, "eu-west-1", 0), (3, 2024, 2, 7, "eu-west-1", 1)],
        "transaction_id long, year int, month int, day int, region string, is_anomaly int",
    )


def test_zone_round_trip_replaces_and_keeps_on_empty(spark, scratch):
    zone = os.path.join(scratch, "zone")
    rows = _zone_rows(spark)
    write_zone(rows.withColumn("region", F.lit("old-region")), zone)
    assert write_clean_zone(rows, zone)
    back = scan_partitioned(spark, zone)
    assert sorted(r.transaction_id for r in back.collect()) == [1, 2, 3]
    assert dict(back.dtypes)["year"] == "int" and dict(back.dtypes)["region"] == "string"
    assert {r.region for r in back.collect()} == {"us-east-1", "eu-west-1"}
    assert not write_clean_zone(rows.filter("false"), zone)
    assert scan_partitioned(spark, zone).count() == 3
    counts = partition_counts(spark, zone, {"flagged": F.sum("is_anomaly")}).collect()
    assert [(r.month, r.region, r.row_count, r.flagged) for r in counts] == [(1, "us-east-1", 1, 1), (2, "eu-west-1", 2, 1)]
    with pytest.raises(NoDataError):
        scan_partitioned(spark, os.path.join(scratch, "missing"))


def test_manifest_drives_column_choice(spark, scratch):
    zone = os.path.join(scratch, "zone2")
    rows = _zone_rows(spark).withColumn("C1", F.lit(1.0)).withColumn("transaction_hour", F.lit(3))
    write_zone(rows, zone)
    manifest = os.path.join(scratch, "manifest")
    write_json_record(
        manifest_row(
            spark,
            source_file="up.csv",
            source_format="csv",
            column_roles={"transaction_id": "TxnId", "card_number": "card"},
            renamed_columns={"TxnId": "transaction_id"},
            detected_features=["transaction_hour"],
            record_count=3,
        ),
        manifest,
    )
    m = read_manifest(spark, manifest)
    assert m.record_count == 3 and m.column_roles["transaction_id"] == "TxnId"
    got = scan_by_manifest(spark, zone, manifest)
    assert got.columns == ["transaction_id", "transaction_hour", "year", "month", "day", "region"]
    assert "C1" in scan_by_manifest(spark, zone, os.path.join(scratch, "none")).columns


def test_top_csv_and_summary_round_trip(spark, scratch):
    top = spark.createDataFrame(
        [(2, 10.0, 99.5, 1, 3, "low", 5, " W"), (1, 20.0, 99.5, None, 4, "low", 5, None), (3, 1.0, 100.0, 0, 2, "low", 5, "C ")],
        "transaction_id long, amount double, anomaly_score double, geo_flag int, transaction_hour int, "
        "amount_bucket string, txn_velocity long, product_code string",
    )
    path = os.path.join(scratch, "top")
    export_top_csv(top, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = read_top_csv(spark, path).collect()
    assert [r.transaction_id for r in back] == [3, 1, 2]
    assert back[1].geo_flag is None and back[1].product_code is None
    assert back[0].product_code == "C " and back[2].product_code == " W"
    summary = spark.createDataFrame([(10, 1, 10.0, "x.csv", ["a"])], "total_scored long, anomalies_detected long, anomaly_rate_pct double, source_file string, features_used array<string>")
    spath = os.path.join(scratch, "summary")
    write_summary(summary, spath)
    row = read_summary(spark, spath).collect()[0]
    assert row.total_scored == 10 and row.features_used == ["a"] and row.completed_at.endswith("Z")


def test_zone_write_without_adaptive_execution(spark, scratch):
    zone = os.path.join(scratch, "zone_no_aqe")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_zone(_zone_rows(spark), zone)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(r.transaction_id for r in scan_partitioned(spark, zone).collect()) == [1, 2, 3]


def test_a_json_array_is_read_by_many_tasks(spark, scratch):
    """Made-up elements with braces, quotes and nested values, cut at every place where a part may begin."""
    path = os.path.join(scratch, "big array.json")
    rows = [{"id": i, "text": 'a } \\" ] { \\\\' * (i % 4), "n": {"x": [{"y": i}, {"y": 0}]}, "v": i / 8} for i in range(200)]
    with open(path, "w") as fh:
        fh.write(json.dumps(rows, indent=1))
    for size in ("997", "5001", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = scan_json(spark, path)
            assert dict(got.dtypes)["id"] == "bigint"
            assert sorted((r.asDict(True) for r in got.collect()), key=lambda r: r["id"]) == rows
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.source_file for r in scan_landing_zone(spark, scratch).collect()} == {"big array.json"}


def test_arrays_without_elements_and_single_objects(spark, scratch):
    for name, text, n in (("none.json", " [ ]\n", 0), ("one.json", '{"id": 1,\n "n": {"x": {"y": 2}}}', 1)):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
        assert scan_json(spark, os.path.join(scratch, name), schema="id long").count() == n


def test_landing_folder_loses_no_row_and_no_column(spark, scratch):
    def put(name, text):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)

    put("a.jsonl", '{"id": 1, "amt": 1.5}\n{"id": 2, "amt": 2.5}\n{"id": 3, "amt": 3.5}\n')
    put("b.json", '\n[{"id": 4, "amt": 4.5},\n {"id": 5, "amt": 5.5}]')
    put("c.csv", "id,amt\n6,6.5\n")
    put("d.csv", "amt,id,note\n7.5,7,seven\n")
    for i, extra in ((8, "e"), (9, "f")):
        tmp = os.path.join(scratch, f"tmp{i}")
        spark.range(i, i + 1).selectExpr("id", "id + 0.5D as amt", f"'x' as only_{extra}").coalesce(1).write.parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.startswith("part-"))
        os.rename(os.path.join(tmp, part), os.path.join(scratch, f"{extra}.parquet"))
    got = scan_landing_zone(spark, scratch)
    assert {"note", "only_e", "only_f"} <= set(got.columns)
    assert sorted((r.id, r.amt) for r in got.collect()) == [(i, i + 0.5) for i in range(1, 10)]


def test_a_zone_is_replaced_as_a_whole_or_not_at_all(spark, scratch):
    """Versions that other processes left half-written are passed over, failed writes change nothing."""
    zone, rows = os.path.join(scratch, "zone"), _zone_rows(spark)
    ids = lambda: sorted(r.transaction_id for r in scan_partitioned(spark, zone).collect())
    rows.filter("transaction_id = 2").write.partitionBy("year", "month", "region").parquet(zone)
    rows.write.partitionBy("year", "month", "region").parquet(f"{zone}/_versions/version=4")
    assert ids() == [2]
    broken = rows.withColumn("day", F.when(F.col("month") == 2, F.raise_error(F.lit("made up"))).otherwise(F.col("day")))
    with pytest.raises(Exception, match="made up"):
        write_zone(broken, zone)
    assert ids() == [2]
    assert write_zone(rows, zone) == 3
    before = scan_partitioned(spark, zone)
    assert write_zone(rows.filter("transaction_id < 3"), zone) == 2
    assert ids() == [1, 2] and before.count() == 3
    write_zone(rows.filter("transaction_id = 1"), zone)
    assert ids() == [1]
    assert len(os.listdir(f"{zone}/_versions")) == 3  # the half-written one, the current one and the one before
