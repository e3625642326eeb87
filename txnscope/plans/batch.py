"""Batch runs over one upload or a folder of files: clean zone, scored zone, exports and summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from txnscope.operators.roles import RoleMap, infer_column_roles
from txnscope.plans.score_job import ScoreOutputs, run_scoring
from txnscope.plans.zone_job import CleanZone, RunCounts
from txnscope.sources.readers import scan_landing_zone


def run_batch(
    zone: CleanZone, raw: DataFrame, roles: RoleMap, *, source_file: str, source_format: str
) -> tuple[RunCounts, ScoreOutputs | None]:
    """Replace all that the zone and its results hold by one upload.

    An upload without a usable row leaves clean zone, scored zone, exports and
    summary as they were; there are no outputs then.
    """
    counts = zone.build(raw, roles, source_file=source_file, source_format=source_format)
    if not counts.written:
        return counts, None
    return counts, run_scoring(zone.spark, zone.zone, zone.manifest_path, f"{zone.base}/results")


def clean_folder(
    zone: CleanZone, folder: str, schema: StructType, *, overrides: dict[str, str] | None = None
) -> RunCounts:
    """Clean all files of a landing folder, of any accepted format, into one zone.

    ``schema`` declares the feed's columns; files may order them as they like or
    lack some. Roles are inferred once, from the rows of all files. A folder
    without a data file is an error.
    """
    raw = scan_landing_zone(zone.spark, folder, schema=schema).drop("source_file")
    roles = infer_column_roles(raw, overrides)
    return zone.build(raw, roles, source_file=folder.rstrip("/").rpartition("/")[2], source_format="mixed")
