"""Folders that change as a whole: each write is a new version beside the old one.

A zone's data lies in ``<zone>/_versions/version=N/``. Readers take the newest
version that has its marker file, which is created after the last data file. A
write that fails or dies therefore leaves the old version readable, and the next
write starts afresh. Spark skips names with a leading underscore, so a plain
Parquet folder that becomes a zone stays readable until its first version is whole.

This process removes the versions it wrote itself once two newer ones exist;
those of earlier runs stay until their owner deletes them.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import SparkSession

from txnscope.workspace import create_empty, list_files, path_exists, remove_own

MARKER = "_COMPLETE"
#: Complete versions of this process that stay: the current one and the one that readers may still hold.
KEPT = 2
_WRITTEN: dict[str, list[str]] = defaultdict(list)


def _versions(spark: SparkSession, zone: str) -> dict[int, str]:
    found = {}
    for path, name, is_file in list_files(spark, f"{zone}/_versions"):
        if not is_file and (m := re.fullmatch(r"version=(\d+)", name)):
            found[int(m[1])] = path
    return found


def current_files(spark: SparkSession, zone: str) -> str:
    """The folder that holds the zone's newest complete data; ``zone`` itself if it has no version."""
    found = _versions(spark, zone.rstrip("/"))
    whole = (found[n] for n in sorted(found, reverse=True) if path_exists(spark, f"{found[n]}/{MARKER}"))
    return next(whole, zone)


def next_version(spark: SparkSession, zone: str) -> str:
    """A folder for the next write, after all versions begun so far."""
    zone = zone.rstrip("/")
    return f"{zone}/_versions/version={max(_versions(spark, zone), default=0) + 1}"


def switch_to(spark: SparkSession, zone: str, version: str) -> None:
    """Make ``version``, written by this process, what readers of the zone see from now on."""
    create_empty(spark, f"{version}/{MARKER}")
    mine = _WRITTEN[zone.rstrip("/")]
    mine.append(version)
    while len(mine) > KEPT:
        remove_own(spark, mine.pop(0))
