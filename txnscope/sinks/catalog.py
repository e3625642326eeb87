"""Zones and exports as catalog tables that later sessions read by name.

Tables are external: the catalog holds their schema, location and partitions, the
files stay where the jobs wrote them. With a lasting catalog (a Hive metastore)
they remain when the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.plans.score_job import ScoreOutputs
from txnscope.sinks.writers import TOP_CSV_SCHEMA
from txnscope.versions import current_files
from txnscope.workspace import path_exists

#: How the export of the top anomalies is read.
CSV_OPTIONS = "header 'true', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'"


class NotExternalError(ValueError):
    """A table of that name holds its own data, which publishing would delete."""


def publish_table(spark: SparkSession, name: str, path: str, *, csv_schema: str | None = None) -> None:
    """Make the files at ``path`` the table ``name``, in place of what it showed before.

    Parquet with all its partitions, or CSV with a header if ``csv_schema`` is
    given. Publishing again changes nothing. The old table is dropped just
    before the new one is created; its files are not touched. A zone's table shows
    the version that is current now, so publish again after each run.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"nothing to publish at {path}")
    if spark.catalog.tableExists(name):
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if about.get("Type") != "EXTERNAL":
            raise NotExternalError(f"{name} is not an external table")
        spark.sql(f"DROP TABLE {name}")
    place = current_files(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    if csv_schema:
        spark.sql(f"CREATE TABLE {name} ({csv_schema}) USING csv OPTIONS ({CSV_OPTIONS}) LOCATION '{place}'")
        return
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{place}'")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def publish_run(spark: SparkSession, clean_zone: str, scored: ScoreOutputs, database: str = "default") -> list[str]:
    """Publish clean_transactions, scored_transactions and top_anomalies of one batch run."""
    base = f"spark_catalog.{database}"
    names = [f"{base}.{n}" for n in ("clean_transactions", "scored_transactions", "top_anomalies")]
    publish_table(spark, names[0], clean_zone)
    publish_table(spark, names[1], scored.scored_zone)
    publish_table(spark, names[2], scored.top_csv, csv_schema=TOP_CSV_SCHEMA.format(id_type=scored.id_type))
    return names


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """table_name, row_count and partition_columns of each table, as the session ``spark`` sees it."""
    out = None
    for name in names:
        parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
        row = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.rpartition(".")[2]).alias("table_name"),
            "row_count",
            F.array(*map(F.lit, parts)).cast("array<string>").alias("partition_columns"),
        )
        out = row if out is None else out.unionByName(row)
    return out
