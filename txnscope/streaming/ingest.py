"""Ingest on arrival: a file-source stream feeding the clean-zone merge.

Spark's file source records in its checkpoint which files each micro-batch
read, so every file counts once across stops and restarts. Each batch is
merged into the clean zone's dedup state (see ``CleanZone.merge``) and the
zone and manifest are rebuilt. A batch that runs again after a failure
merges the same rows again, which changes nothing.

Group features (hour velocity, category means, deviations) and the dedup
depend on every row seen so far, so they are recomputed from the state
rather than appended; no watermark or state store is involved.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnscope.operators.roles import RoleMap, infer_column_roles
from txnscope.plans.zone_job import CleanZone
from txnscope.sources.readers import read_manifest


@dataclass
class Uploads:
    """How the files of a watched folder are read and merged into one clean zone.

    Without ``roles`` they are inferred from the first file that has usable rows
    (with ``overrides``) and pinned in the manifest for every later one.
    """

    zone: CleanZone
    schema: StructType
    fmt: str = "parquet"
    roles: RoleMap | None = None
    overrides: dict[str, str] | None = None
    source_file: str = "stream"

    def merge(self, batch: DataFrame) -> None:
        zone, pinned = self.zone, self.roles
        if pinned is None and read_manifest(zone.spark, zone.manifest_path) is None:
            # Nothing so far, or the first batch stopped after its state but before its manifest.
            pinned = infer_column_roles(batch, self.overrides)
            if pinned.missing_required():
                return
        if zone.state_version() == 0:
            zone.build(batch, pinned, source_file=self.source_file, source_format=self.fmt)
        else:
            zone.merge(batch, roles=pinned, source_file=self.source_file, source_format=self.fmt)


def start_stream(
    uploads: Uploads,
    watch_dir: str,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    available_now: bool,
    max_files_per_trigger: int | None,
) -> StreamingQuery:
    """Pass each batch of arriving files that has rows to ``handle``."""
    reader = uploads.zone.spark.readStream.schema(uploads.schema).format(uploads.fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = reader.load(watch_dir).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_on_arrival(
    spark: SparkSession,
    watch_dir: str,
    base: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    **uploads,
) -> StreamingQuery:
    """Start the stream; returns the running query.

    ``uploads`` are the further fields of ``Uploads``; ``schema`` is fixed, as the
    file source requires.
    """
    files = Uploads(CleanZone(spark, base), **uploads)
    return start_stream(files, watch_dir, checkpoint, lambda batch, _: files.merge(batch), available_now, max_files_per_trigger)
