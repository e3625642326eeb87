"""Reading uploads of any of three formats and the partitioned zones.

Readers stay lazy: Spark plans the scan, prunes columns and pushes filters.
Listing a landing folder reads file names only, through the cluster's file
system client.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from txnscope.sources.json_arrays import FILE, as_json_lines
from txnscope.versions import current_files
from txnscope.workspace import first_character, header_line, list_files, path_exists

# File extensions (lower case) and the reader each selects.
FORMATS_BY_EXTENSION = {
    ".csv": "csv",
    ".parquet": "parquet",
    ".pq": "parquet",
    ".json": "json",
    ".jsonl": "json",
    ".ndjson": "json",
}
KNOWN_FORMATS = ("csv", "parquet", "json")
ZONE_PARTITIONS = ("year", "month", "region")


class NoDataError(FileNotFoundError):
    """A folder or zone without any data file."""


def scan_csv(spark: SparkSession, path: str | list[str], schema=None) -> DataFrame:
    """CSV with a header row; column types inferred unless a schema is given.

    Text keeps its spaces; empty fields are null; 'NaN' reads as NaN.
    """
    reader = (
        spark.read.option("header", True)
        .option("nanValue", "NaN")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def scan_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def scan_json(spark: SparkSession, path: str | list[str], mode: str = "array", schema=None) -> DataFrame:
    """JSON as one whole-file array per file (``mode='array'``) or JSON Lines (``'lines'``).

    Whole numbers infer as bigint, other numbers as double; NaN tokens are
    accepted as numbers. Array files are first split into lines (see
    ``txnscope.sources.json_arrays``), so their size does not matter.
    """
    if mode not in ("array", "lines"):
        raise ValueError(f"unknown JSON mode {mode!r}")
    return _array_files(spark, path, schema).drop(FILE) if mode == "array" else _json_lines(spark, path, schema)


def _json_lines(spark: SparkSession, path: str | list[str], schema=None) -> DataFrame:
    reader = spark.read.option("allowNonNumericNumbers", True)
    return (reader if schema is None else reader.schema(schema)).json(path)


def _array_files(spark: SparkSession, path: str | list[str], schema=None) -> DataFrame:
    """The elements of JSON array files, with the name of each one's file as ``FILE``."""
    lines = as_json_lines(spark, path)
    if any(not is_file for _, _, is_file in list_files(spark, lines)):
        return _json_lines(spark, lines, schema)
    none = spark.createDataFrame([], schema if schema is not None else StructType())
    return none.withColumn(FILE, F.lit(""))


def _readers(
    spark: SparkSession, fmt: str, paths: list[str], json_mode: str, schema: StructType | None = None
) -> list[DataFrame]:
    """One table for each group of files that can be read together without losing anything.

    CSV is read by position, so only files with the same header go together.
    JSON files hold an array or one object on each line, which the extension or
    else the first character tells. With a ``schema``, CSV and JSON are read as text
    and then cast, so that no type is guessed from one file.
    """
    names = [f.name for f in schema.fields] if schema else []
    arrays: list[DataFrame] = []
    if fmt == "parquet":
        tables = [spark.read.option("mergeSchema", True).parquet(*paths)]
    elif fmt == "csv":
        by_header: dict[str, list[str]] = {}
        for path in paths:
            by_header.setdefault(header_line(spark, path), []).append(path)
        plain = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        tables = [
            spark.read.options(**plain).csv(group) if schema else scan_csv(spark, group) for group in by_header.values()
        ]
    elif fmt == "json":
        by_mode: dict[str, list[str]] = {}
        for path in paths:
            by_mode.setdefault(_json_mode(spark, path, json_mode), []).append(path)
        text = StructType([StructField(name, StringType()) for name in names]) if schema else None
        tables = [_json_lines(spark, group, text) for mode, group in by_mode.items() if mode == "lines"]
        arrays = [_array_files(spark, group, text) for mode, group in by_mode.items() if mode == "array"]
    else:
        raise ValueError(f"unknown format {fmt!r}")
    tables = [t.withColumn("source_file", F.col("_metadata.file_name")) for t in tables]
    tables += [t.withColumnRenamed(FILE, "source_file") for t in arrays]
    return [_as_declared(t, schema) for t in tables] if schema else tables


def _json_mode(spark: SparkSession, path: str, asked: str) -> str:
    if asked != "auto":
        return asked
    if not path.lower().endswith(".json"):
        return "lines"
    return "array" if first_character(spark, path) == "[" else "lines"


def _by_name(tables: list[DataFrame]) -> DataFrame:
    """All rows of ``tables``, columns matched by name; text where one of them has text."""
    text = {f.name for t in tables for f in t.schema.fields if f.dataType == StringType()}
    same = [
        t.withColumns({f.name: F.col(f"`{f.name}`").cast("string") for f in t.schema.fields if f.name in text})
        for t in tables
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), same)


def _as_declared(table: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` in its types; null where absent or where a value does not fit."""
    have = {c.lower(): c for c in table.columns}
    found = [
        (F.col(f"`{have[f.name.lower()]}`") if f.name.lower() in have else F.lit(None)).try_cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return table.select(*found, "source_file")


def landing_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Data files directly in ``folder`` by format; sub-folders and hidden files are skipped."""
    found: dict[str, list[str]] = {}
    for path, name, is_file in list_files(spark, folder):
        if not is_file or name.startswith(("_", ".")):
            continue
        dot = name.rfind(".")
        fmt = FORMATS_BY_EXTENSION.get(name[dot:].lower()) if dot >= 0 else None
        if fmt is not None:
            found.setdefault(fmt, []).append(path)
    return found


def scan_landing_zone(
    spark: SparkSession,
    folder: str,
    *,
    json_mode: str = "auto",
    fmt: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Every data file directly in ``folder``, reader chosen by extension.

    ``json_mode`` is ``array``, ``lines`` or, for each file by itself, ``auto``.

    Each row carries ``source_file``, the file name. Files of all
    formats and layouts combine by column name. No data file is an error; so is asking
    for a format no reader exists for. With a ``schema`` the rows have its columns
    in its types, whatever the files look like.
    """
    if fmt is not None and fmt not in KNOWN_FORMATS:
        raise ValueError(f"unknown format {fmt!r}")
    files = landing_files(spark, folder)
    if fmt is not None:
        files = {fmt: files.get(fmt, [])} if files.get(fmt) else {}
    if not files:
        raise NoDataError(f"no data file in {folder}")
    df = _by_name([t for f, paths in sorted(files.items()) for t in _readers(spark, f, sorted(paths), json_mode, schema)])
    cols = [c for c in df.columns if c != "source_file"] + ["source_file"]
    return df.select(*cols)


def scan_partitioned(spark: SparkSession, zone: str, columns: list[str] | None = None) -> DataFrame:
    """A zone written as year=/month=/region= folders, partition values from the paths.

    The newest complete version is read, also when a newer one is being written.
    Only Parquet files count; names starting with _ or . are skipped by the
    reader. A missing or empty zone is an error.
    """
    if not path_exists(spark, zone):
        raise NoDataError(f"zone {zone} does not exist")
    try:
        df = spark.read.option("pathGlobFilter", "*.parquet").parquet(current_files(spark, zone))
    except AnalysisException as err:
        raise NoDataError(f"zone {zone} holds no data") from err
    if not df.columns:
        raise NoDataError(f"zone {zone} holds no data")
    casts = {c: F.col(c).cast("int") for c in ("year", "month") if c in df.columns}
    if "region" in df.columns:
        casts["region"] = F.col("region").cast("string")
    df = df.withColumns(casts) if casts else df
    return df.select(*columns) if columns else df


def read_manifest(spark: SparkSession, manifest_path: str):
    """The manifest row, or None when there is no manifest."""
    from txnscope.sinks.writers import MANIFEST_SCHEMA

    if not path_exists(spark, manifest_path):
        return None
    rows = spark.read.schema(MANIFEST_SCHEMA).json(manifest_path).limit(1).collect()
    return rows[0] if rows else None


def scan_by_manifest(spark: SparkSession, zone: str, manifest_path: str | None) -> DataFrame:
    """Only the role, detected-feature and partition columns the manifest names.

    The card number is never stored, so it is never read. Without a
    manifest every column is read.
    """
    df = scan_partitioned(spark, zone)
    manifest = read_manifest(spark, manifest_path) if manifest_path else None
    if manifest is None:
        return df
    from txnscope.operators.roles import ROLES

    found = manifest["column_roles"] or {}
    roles = [r for r in ROLES if r in found]
    wanted = roles + list(manifest["detected_features"] or []) + ["year", "month", "day", "region"]
    cols = []
    for c in wanted:
        if c in df.columns and c not in cols and c != "card_number":
            cols.append(c)
    return df.select(*cols)
