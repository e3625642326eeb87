"""Merging a re-send and ingesting arriving files equal one batch clean of all rows."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from txnscope.operators.roles import RoleMap
from txnscope.plans.clean import clean_transactions
from txnscope.plans.zone_job import CleanZone
from txnscope.sources.readers import scan_partitioned
from txnscope.streaming import ingest_on_arrival

# Made-up first upload and re-send: later times, bad amounts, a missing time and new ids.
SCHEMA = "transaction_id long, timestamp long, amount double, product_code string, address_1 long, address_2 long"
ROLES = RoleMap(columns={c: c for c in ("transaction_id", "timestamp", "amount", "product_code", "address_1", "address_2")})
FIRST = [
    (1, 100, 10.0, "A", 1, 1),
    (2, 200, 20.0, "B", 1, 2),
    (3, 300, -5.0, "A", 1, 1),
    (4, None, 40.0, "A", 1, 1),
    (5, 500, 50.0, "B", 2, 2),
]
SECOND = [
    (1, 50, 99.0, "A", 1, 1),
    (2, 900, 1.0, "B", 1, 1),
    (3, 400, 30.0, "A", 1, 1),
    (5, 10, 0.0, "B", 1, 1),
    (6, 600, 60.0, "C", 1, 3),
]


def _rows(df):
    cols = [c for c in df.columns]
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_merge_equals_cleaning_both_uploads(spark, scratch):
    first = spark.createDataFrame(FIRST, SCHEMA)
    second = spark.createDataFrame(SECOND, SCHEMA)
    zone = CleanZone(spark, os.path.join(scratch, "z"))
    zone.build(first, ROLES, source_file="first.parquet", source_format="parquet")
    zone.merge(second)
    want = clean_transactions(first.unionByName(second), ROLES, checkpoint=False).rows
    got = zone.read().select(*want.columns)
    assert _rows(got) == _rows(want)
    ids = {r.transaction_id for r in got.collect()}
    assert ids == {1, 2, 6}
    zone.merge(second)
    assert _rows(zone.read().select(*want.columns)) == _rows(want)


def test_stream_survives_restarts_and_counts_each_file_once(spark, scratch):
    watch = os.path.join(scratch, "watch")
    os.makedirs(watch)
    first = spark.createDataFrame(FIRST, SCHEMA)
    second = spark.createDataFrame(SECOND, SCHEMA)
    for name, df in (("f1", first), ("f2", second)):
        tmp = os.path.join(scratch, "w" + name)
        df.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
        os.rename(os.path.join(tmp, part), os.path.join(scratch, name + ".parquet"))
    base, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    os.rename(os.path.join(scratch, "f1.parquet"), os.path.join(watch, "f1.parquet"))
    for _ in range(2):
        ingest_on_arrival(spark, watch, base, ckpt, schema=first.schema, roles=ROLES).awaitTermination()
    os.rename(os.path.join(scratch, "f2.parquet"), os.path.join(watch, "f2.parquet"))
    for _ in range(2):
        ingest_on_arrival(spark, watch, base, ckpt, schema=first.schema, roles=ROLES).awaitTermination()
    want = clean_transactions(first.unionByName(second), ROLES, checkpoint=False).rows
    got = CleanZone(spark, base).read().select(*want.columns)
    assert _rows(got) == _rows(want)


def test_scores_follow_each_file_across_a_stop(spark, scratch, monkeypatch):
    """Stopped between clean and scored zone, the stream repeats the file; copies and empty files add nothing."""
    from txnscope.streaming import score_on_arrival, scoring

    watch, base, ckpt = (os.path.join(scratch, n) for n in ("watch", "out", "ckpt"))
    os.makedirs(watch)
    first, second = spark.createDataFrame(FIRST, SCHEMA), spark.createDataFrame(SECOND, SCHEMA)
    unusable = first.selectExpr("cast(null as long) transaction_id", *first.columns[1:])

    def land(df, name):
        df.coalesce(1).write.parquet(os.path.join(scratch, "w" + name))
        part = next(f for f in os.listdir(os.path.join(scratch, "w" + name)) if f.startswith("part-"))
        os.rename(os.path.join(scratch, "w" + name, part), os.path.join(watch, name + ".parquet"))

    def run():
        query = score_on_arrival(spark, watch, base, ckpt, schema=first.schema, roles=ROLES, scoring={"trees": 5})
        query.awaitTermination()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    land(unusable, "a-unusable")
    run()
    assert not os.path.exists(os.path.join(base, "clean"))
    land(first, "b-first")
    run()
    land(second, "c-second")
    with monkeypatch.context() as patch:
        patch.setattr(scoring, "run_scoring", stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    land(second, "d-copy")
    land(unusable, "e-unusable")
    run()
    ids = [r.transaction_id for r in scan_partitioned(spark, os.path.join(base, "results", "scored")).collect()]
    assert sorted(ids) == [1, 2, 6] == sorted(r.transaction_id for r in CleanZone(spark, base).read().collect())
    summaries = sorted(os.listdir(os.path.join(base, "summaries")))
    assert summaries == ["batch=1", "batch=2"]
    assert spark.read.json(os.path.join(base, "summaries", "batch=2")).first().total_scored == 3
    assert len(os.listdir(os.path.join(base, "batches"))) == 5


def test_part_files_of_one_upload_are_scored_once(spark, scratch):
    from txnscope.streaming import score_on_arrival

    watch, base = os.path.join(scratch, "watch"), os.path.join(scratch, "out")
    rows = spark.createDataFrame(FIRST, SCHEMA)
    rows.repartition(3).write.parquet(watch)
    score_on_arrival(
        spark, watch, base, os.path.join(scratch, "ckpt"), schema=rows.schema, roles=ROLES, scoring={"trees": 5},
        max_files_per_trigger=None,
    ).awaitTermination()
    assert os.listdir(os.path.join(base, "summaries")) == ["batch=0"]
    assert sorted(r.transaction_id for r in scan_partitioned(spark, f"{base}/results/scored").collect()) == [1, 2, 5]


def test_a_state_write_cut_short_is_ignored(spark, scratch):
    first = spark.createDataFrame(FIRST, SCHEMA)
    zone = CleanZone(spark, os.path.join(scratch, "z2"))
    zone.build(first, ROLES, source_file="first.parquet", source_format="parquet")
    # Made up for the test: a state folder whose write stopped before completing.
    partial = os.path.join(zone.state_root, "v=2")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.parquet"), "wb") as fh:
        fh.write(b"cut short")
    assert zone.state_version() == 1
    zone.merge(spark.createDataFrame(SECOND, SCHEMA))
    assert zone.state_version() == 3
    want = clean_transactions(first.unionByName(spark.createDataFrame(SECOND, SCHEMA)), ROLES, checkpoint=False).rows
    assert _rows(zone.read().select(*want.columns)) == _rows(want)


def test_a_second_build_replaces_the_first(spark, scratch):
    zone = CleanZone(spark, os.path.join(scratch, "z3"))
    zone.build(spark.createDataFrame(FIRST, SCHEMA), ROLES, source_file="a", source_format="parquet")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        zone.build(spark.createDataFrame([(9, 90_000_000, 7.0, "A", 1, 1)], SCHEMA), ROLES, source_file="b", source_format="parquet")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.transaction_id for r in zone.read().collect()] == [9]
    zone.merge(spark.createDataFrame(FIRST, SCHEMA))
    assert {r.transaction_id for r in zone.read().collect()} == {1, 2, 5, 9}


def test_an_upload_without_ids_changes_nothing_and_blocks_nothing(spark, scratch):
    none = spark.createDataFrame([(None, 1, 2.0, "A", 1, 1)], SCHEMA)
    good = spark.createDataFrame(FIRST, SCHEMA)
    zone = CleanZone(spark, os.path.join(scratch, "z4"))
    assert not zone.build(none, ROLES, source_file="a", source_format="parquet").written
    assert zone.state_version() == 0
    zone.build(good, ROLES, source_file="b", source_format="parquet")
    before = _rows(zone.read())
    assert not zone.build(none, ROLES, source_file="c", source_format="parquet").written
    zone.merge(none)
    assert _rows(zone.read()) == before


def test_a_merge_keeps_columns_that_only_one_upload_has(spark, scratch):
    first = spark.createDataFrame(FIRST, SCHEMA).selectExpr("*", "'x' as first_only")
    second = spark.createDataFrame(SECOND, SCHEMA).selectExpr("*", "'y' as `second only`")
    zone = CleanZone(spark, os.path.join(scratch, "z5"))
    zone.build(first, ROLES, source_file="a", source_format="parquet")
    zone.merge(second)
    want = clean_transactions(first.unionByName(second, allowMissingColumns=True), ROLES, checkpoint=False).rows
    columns = [f"`{c}`" for c in want.columns]
    assert {"first_only", "second only"} <= set(zone.read().columns)
    key = lambda df: sorted(map(repr, df.select(*columns).collect()))
    assert key(zone.read()) == key(want)
