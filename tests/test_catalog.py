"""Zones as catalog tables, and folders whose files declare no common layout."""

import os

import pytest
from pyspark.sql import functions as F

from txnscope.plans.batch import clean_folder
from txnscope.plans.clean import clean_transactions
from txnscope.plans.zone_job import CleanZone
from txnscope.operators.roles import infer_column_roles
from txnscope.sinks.catalog import NotExternalError, describe_tables, publish_table
from txnscope.sinks.writers import write_zone
from txnscope.sources.readers import NoDataError


def test_a_published_zone_shows_every_partition_to_another_session(spark, scratch):
    rows = spark.range(12).select("id", F.lit(2024).alias("year"), (F.col("id") % 3).cast("int").alias("month"), F.lit("r").alias("region"))
    name, first, second = "default.published_for_test", os.path.join(scratch, "a'b"), os.path.join(scratch, "c")
    write_zone(rows, first)
    for _ in range(2):
        publish_table(spark, name, first)
        assert describe_tables(spark.newSession(), [name]).collect() == [("published_for_test", 12, ["year", "month", "region"])]
    write_zone(rows.where("month = 1"), second)
    publish_table(spark, name, second)
    assert describe_tables(spark.newSession(), [name]).first().row_count == 4
    assert os.path.isdir(first)
    spark.sql(f"DROP TABLE {name}")


def test_a_table_with_its_own_data_is_not_replaced(spark, scratch):
    name, path = "default.managed_for_test", os.path.join(scratch, "zone")
    rows = spark.range(3)
    rows.write.parquet(path)
    spark.sql(f"CREATE TABLE {name} (id long) USING parquet")
    try:
        with pytest.raises(NotExternalError):
            publish_table(spark, name, path)
        with pytest.raises(FileNotFoundError):
            publish_table(spark, name, path + "-none")
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_files_of_any_layout_clean_as_one_feed(spark, scratch):
    """Made-up rows; text that looks like numbers stays text, and absent columns are null."""
    schema = "TransactionID long, TransactionAmt double, ProductCD string, addr1 double, addr2 double"
    rows = [(1, 10.0, " 01", 1.0, 2.0), (2, float("nan"), "2", None, 2.0), (3, 30.5, "3", 3.0, 3.0), (4, 1.0, None, None, None), (3, 7.0, "3", 3.0, 3.0)]
    feed = spark.createDataFrame(rows, schema)
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    texts = {
        "a.csv": "ProductCD,TransactionAmt,TransactionID,addr1,addr2\n 01,10.0,1,1.0,2.0\n",
        "b.csv": "TransactionID,addr2,TransactionAmt,ProductCD,addr1\n2,2.0,NaN,2,\n",
        "c.json": '[{"TransactionID": 3, "TransactionAmt": 30.5, "ProductCD": "3", "addr1": 3.0, "addr2": 3}]',
        "d.jsonl": '{"TransactionAmt": 1.0, "TransactionID": 4}\n',
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)
    feed.where("TransactionAmt = 7").drop("addr1").withColumn("addr1", F.lit(3)).coalesce(1).write.parquet(os.path.join(scratch, "p"))
    part = next(f for f in os.listdir(os.path.join(scratch, "p")) if f.startswith("part-"))
    os.rename(os.path.join(scratch, "p", part), os.path.join(folder, "e.parquet"))
    zone = CleanZone(spark, os.path.join(scratch, "zone"))
    clean_folder(zone, folder, feed.schema)
    want = clean_transactions(feed, infer_column_roles(feed)).rows
    got = zone.read().select(*want.columns)
    assert got.dtypes == want.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(NoDataError):
        clean_folder(zone, empty, feed.schema)
