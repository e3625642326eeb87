"""Scores that follow each upload: clean zone, scored zone, exports and summary from one stream.

A micro-batch updates several outputs, each of which is replaced as a whole, and
then leaves a record of what the zone held. Spark repeats a batch that stopped
half-way; it does every step again, with the same result, unless its record is
there. Whether a batch changed the zone is told by comparing with the record
before it, not with the zone, which the stopped run may have changed already. A
file that arrives twice therefore adds no row and no summary.

Layout below the base folder: that of ``CleanZone``, ``results/`` (scored zone and
top anomalies), ``summaries/batch=N`` for each batch that changed the zone, and
``batches/batch=N``, the records.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnscope.plans.clean import kept_rows
from txnscope.plans.score_job import run_scoring
from txnscope.plans.zone_job import CleanZone
from txnscope.streaming.ingest import Uploads, start_stream
from txnscope.workspace import list_files, path_exists

RECORD = "rows long, content decimal(38,0)"


def zone_content(zone: CleanZone) -> tuple:
    """Number and summed hash of the rows behind the clean zone; it does not depend on their order."""
    state = zone.state()
    if state is None:
        return 0, None
    rows = kept_rows(state)
    hashed = [F.col(f"`{f.name}`") for f in sorted(rows.schema.fields, key=lambda f: f.name) if not isinstance(f.dataType, T.MapType)]
    # A null does not change a hash, so its place among the columns is hashed too.
    nulls = F.concat_ws(",", *[F.when(c.isNull(), F.lit(str(i))) for i, c in enumerate(hashed)])
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*hashed, nulls).cast("decimal(38,0)"))).first())


class ScoredUploads:
    """What each batch of uploads does to the zones below ``uploads.zone.base``."""

    def __init__(self, uploads: Uploads, **scoring) -> None:
        self.uploads, self.scoring = uploads, scoring
        self.spark, self.base = uploads.zone.spark, uploads.zone.base

    def record_path(self, batch_id: int) -> str:
        return f"{self.base}/batches/batch={batch_id}"

    def known_content(self) -> tuple:
        """What the zone held after the newest finished batch."""
        names = [name for _, name, _ in list_files(self.spark, f"{self.base}/batches")]
        done = [int(m[1]) for name in names if (m := re.fullmatch(r"batch=(\d+)", name))]
        done = [n for n in done if path_exists(self.spark, f"{self.record_path(n)}/_SUCCESS")]
        return tuple(self.spark.read.schema(RECORD).json(self.record_path(max(done))).first()) if done else (0, None)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch and bring scored zone, top anomalies and summary up to date."""
        if path_exists(self.spark, f"{self.record_path(batch_id)}/_SUCCESS"):
            return
        before = self.known_content()
        self.uploads.merge(batch)
        after = zone_content(self.uploads.zone)
        if after != before and path_exists(self.spark, self.uploads.zone.manifest_path):
            self.score(batch_id)
        record = self.spark.createDataFrame([after], RECORD)
        record.coalesce(1).write.mode("overwrite").json(self.record_path(batch_id))

    def score(self, batch_id: int) -> None:
        zone = self.uploads.zone
        summary = f"{self.base}/summaries/batch={batch_id}"
        run_scoring(self.spark, zone.zone, zone.manifest_path, f"{self.base}/results", summary_path=summary, **self.scoring)


def score_on_arrival(
    spark: SparkSession,
    watch_dir: str,
    base: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1,
    scoring: dict | None = None,
    **uploads,
) -> StreamingQuery:
    """Clean and score the files of ``watch_dir`` one by one as they arrive.

    Where an upload is a set of part files that land together, ``max_files_per_trigger=None``
    takes all that is there as one upload, so that zone and scores are renewed once for it.
    ``uploads`` are the further fields of ``Uploads``, ``scoring`` those of the forest.
    Returns the running query.
    """
    scored = ScoredUploads(Uploads(CleanZone(spark, base), **uploads), **(scoring or {}))
    return start_stream(scored.uploads, watch_dir, checkpoint, scored.handle, available_now, max_files_per_trigger)
