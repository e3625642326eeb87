"""Writing zones and the small files that describe a run.

Zones are Parquet folders partitioned by year, month and region. Before the
write, a rebalance on the partition columns lets adaptive execution split a
hot partition over several tasks and merge small ones, so each folder gets
a few well-sized files instead of one file per task. Rows of a large table that
are read from files are written by the tasks that read them: each has enough for
a fair file in every folder, and nothing is shuffled. A zone is replaced as a
whole or not at all (see ``txnscope.versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.versions import current_files, next_version, switch_to
from txnscope.workspace import remove_own, small_parts, unsorted_writes

ZONE_PARTITIONS = ("year", "month", "region")
MAX_RECORDS_PER_FILE = 5_000_000
#: Stored rows of at least so many bytes are written by the tasks that read them, in parts of ``PART_BYTES``.
LARGE_BYTES = 512 * 2**20
PART_BYTES = 64 * 2**20

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_format", T.StringType()),
        T.StructField("column_roles", T.MapType(T.StringType(), T.StringType())),
        T.StructField("renamed_columns", T.MapType(T.StringType(), T.StringType())),
        T.StructField("detected_features", T.ArrayType(T.StringType())),
        T.StructField("partition_columns", T.ArrayType(T.StringType())),
        T.StructField("record_count", T.LongType()),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("total_scored", T.LongType()),
        T.StructField("anomalies_detected", T.LongType()),
        T.StructField("anomaly_rate_pct", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("features_used", T.ArrayType(T.StringType())),
        T.StructField("completed_at", T.StringType()),
    ]
)


def _spread_by_partition(df: DataFrame, partitions: tuple[str, ...], stored: int = 0) -> DataFrame:
    """Group rows by output folder before writing, without hot tasks.

    Rows read from ``stored`` bytes of files stay where they are if that is much.
    With adaptive execution the rebalance hint splits a large folder over
    several tasks and merges small ones. Without it a plain repartition by
    the folder columns would give one task per folder, so a hash of the row
    spreads each folder over up to the shuffle partition count.
    """
    if stored >= LARGE_BYTES:
        return df
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return df.hint("rebalance", *partitions)
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashable = [F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]
    salt = F.pmod(F.xxhash64(*hashable), F.lit(spread)) if hashable else F.lit(0)
    return df.repartition(spread, *[F.col(c) for c in partitions], salt)


def write_zone(
    df: DataFrame,
    path: str,
    partitions: tuple[str, ...] = ZONE_PARTITIONS,
    *,
    keep_if_empty: bool = False,
    stored: int = 0,
) -> int:
    """Replace the zone at ``path`` with ``df``, partitioned by ``partitions``; returns its rows.

    Readers see the old zone until the last file is written, and keep it when the
    write fails or, with ``keep_if_empty``, when ``df`` has no rows. ``stored`` tells
    how many bytes of files ``df`` reads if it reads them without a shuffle.
    """
    spark = df.sparkSession
    version = next_version(spark, path)
    written = Observation("zone_rows")
    rows = _spread_by_partition(df, partitions, stored).observe(written, F.count(F.lit(1)).alias("rows"))
    try:
        with small_parts(spark, PART_BYTES), unsorted_writes(spark):
            rows.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partitions).parquet(version)
    except Exception:
        remove_own(spark, version)
        raise
    n = int(written.get["rows"])
    if n == 0 and keep_if_empty:
        remove_own(spark, version)
    else:
        switch_to(spark, path, version)
    return n


def write_clean_zone(clean: DataFrame, path: str, stored: int = 0) -> int:
    """Replace the clean zone and return its rows; without clean rows the old zone stays."""
    return write_zone(clean, path, keep_if_empty=True, stored=stored)


def partition_counts(spark: SparkSession, zone: str, extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Rows per partition of a written zone."""
    df = spark.read.option("pathGlobFilter", "*.parquet").parquet(current_files(spark, zone))
    aggs = [F.count(F.lit(1)).cast("long").alias("row_count")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return (
        df.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), F.col("region").cast("string").alias("region"))
        .agg(*aggs)
        .orderBy("year", "month", "region")
    )


def write_scored_zone(scored: DataFrame, path: str) -> None:
    """Replace the whole scored zone, so partitions of earlier runs disappear."""
    write_zone(scored, path)


def manifest_row(
    spark: SparkSession,
    *,
    source_file: str,
    source_format: str,
    column_roles: dict[str, str],
    renamed_columns: dict[str, str],
    detected_features: list[str],
    record_count: int,
    partition_columns: tuple[str, ...] = ZONE_PARTITIONS,
) -> DataFrame:
    return spark.createDataFrame(
        [
            (
                source_file,
                source_format,
                dict(column_roles),
                dict(renamed_columns),
                list(detected_features),
                list(partition_columns),
                int(record_count),
            )
        ],
        MANIFEST_SCHEMA,
    )


def write_json_record(record: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON object file in folder ``path``."""
    record.coalesce(1).write.mode("overwrite").json(path)


def export_top_csv(top: DataFrame, path: str) -> None:
    """Write the top anomalies as exactly one CSV file with a header.

    The export is bounded by its k, so one task writes it; the sort is
    repeated inside that task so the file keeps the report's order. Text is
    written untrimmed, so codes such as ' W' read back unchanged.
    """
    (
        top.coalesce(1)
        .sortWithinPartitions(F.desc("anomaly_score"), F.asc("transaction_id"))
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


TOP_CSV_SCHEMA = (
    "transaction_id {id_type}, amount double, anomaly_score double, geo_flag int, "
    "transaction_hour int, amount_bucket string, txn_velocity long, product_code string"
)


def read_top_csv(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """The exported top anomalies; ``id_type`` is the id column's type (long or string)."""
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(TOP_CSV_SCHEMA.format(id_type=id_type))
        .csv(path)
    )


def summary_record(summary: DataFrame) -> DataFrame:
    """The summary row with completed_at, the UTC completion time in ISO-8601 ending in Z."""
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return summary.withColumn("completed_at", now)


def write_summary(summary: DataFrame, path: str) -> None:
    write_json_record(summary_record(summary), path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).json(path)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Register each DataFrame as a temporary view and report its row count by name."""
    rows = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        rows.append(spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM `{name}`"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("table_name", F.col("row_count").cast("long"))
