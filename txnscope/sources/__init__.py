"""Readers for uploads and zones."""

from txnscope.sources.readers import (
    scan_by_manifest,
    scan_csv,
    scan_json,
    scan_landing_zone,
    scan_parquet,
    scan_partitioned,
)

__all__ = ["scan_by_manifest", "scan_csv", "scan_json", "scan_landing_zone", "scan_parquet", "scan_partitioned"]
