"""The clean-zone job: write the zone, its manifest and its dedup state.

Layout below a base folder:

- ``clean/``           the zone, Parquet by year=/month=/region=, replaced as a whole
- ``clean_manifest/``  one JSON object: source, roles, features, row count
- ``clean_state/v=N/__bucket=K/`` every dedup survivor so far (one row per
  id, before the amount filter), split into buckets by a hash of the id;
  version N holds the buckets that run N rewrote
- ``clean_state/start=N/``  the bucket count of the build that wrote version N;
  versions before the newest build are no longer read

The state makes later uploads exact: merging new rows is a dedup of the
buckets the new ids fall in together with the new rows; other buckets keep
their files untouched. The zone is then rebuilt from the newest version of
every bucket, since category means and hour counts change for all rows.
Replaying the same rows changes nothing, so a re-delivered file or a
repeated micro-batch is harmless.

The bucket is Spark's hash of the id modulo the shuffle partition count of
the newest build, the same function the dedup shuffle partitions by, so each
bucket is written by one task as one file without an extra shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnscope.operators.cleaning import dedup_transactions
from txnscope.operators.roles import RoleMap, rename_to_roles
from txnscope.plans.clean import CleanResult, clean_from_winners, dedup_winners, deduplication
from txnscope.sinks.writers import manifest_row, write_clean_zone, write_json_record
from txnscope.sources.readers import read_manifest, scan_partitioned
from txnscope.workspace import late_choice, list_files, materialize, path_exists, remove_own, stored_bytes, unsorted_writes

# Partition column of the dedup state's hash buckets.
BUCKET = "__bucket"


@dataclass
class RunCounts:
    raw_rows: int
    clean_rows: int
    written: bool


class CleanZone:
    """The clean zone of one source below ``base``."""

    def __init__(self, spark: SparkSession, base: str, *, time_mode: str = "offset"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.time_mode = time_mode
        self._own_states: dict[int, str] = {}

    @property
    def zone(self) -> str:
        return f"{self.base}/clean"

    @property
    def manifest_path(self) -> str:
        return f"{self.base}/clean_manifest"

    @property
    def state_root(self) -> str:
        return f"{self.base}/clean_state"

    def _versions(self) -> dict[int, bool]:
        """State versions present, each with whether its write completed."""
        found = {}
        for path, name, is_file in list_files(self.spark, self.state_root):
            m = re.fullmatch(r"v=(\d+)", name)
            if m and not is_file:
                found[int(m.group(1))] = path_exists(self.spark, f"{path}/_SUCCESS")
        return found

    def state_version(self) -> int:
        """The newest completely written state; a write cut short is ignored."""
        return max((v for v, done in self._versions().items() if done), default=0)

    def _starts(self) -> set[int]:
        """The versions that a build announced, completed or not."""
        names = [name for _, name, is_file in list_files(self.spark, self.state_root) if not is_file]
        return {int(m.group(1)) for name in names if (m := re.fullmatch(r"start=(\d+)", name))}

    def _start(self) -> int:
        """The version of the newest completed build, which hides all before it."""
        versions = self._versions()
        return max((v for v in self._starts() if versions.get(v)), default=0)

    def _bucket_paths(self) -> dict[int, str]:
        """Folder of the newest complete version of every bucket."""
        latest: dict[int, str] = {}
        start = self._start()
        for v, done in sorted(self._versions().items()):
            if not done or v < start:
                continue
            for path, name, is_file in list_files(self.spark, f"{self.state_root}/v={v}"):
                m = re.fullmatch(rf"{BUCKET}=(\d+)", name)
                if m and not is_file:
                    latest[int(m.group(1))] = path
        return latest

    def _stored_buckets(self) -> int:
        """Bucket count fixed by the newest build (a one-line text file)."""
        rows = self.spark.read.text(f"{self.state_root}/start={self._start()}").limit(1).collect()
        return int(rows[0][0])

    def state(self, buckets: set[int] | None = None) -> DataFrame | None:
        """Current survivors, optionally only those of some buckets; None if there are none."""
        paths = self._bucket_paths()
        chosen = [p for b, p in sorted(paths.items()) if buckets is None or b in buckets]
        if not chosen:
            return None
        return self.spark.read.option("mergeSchema", True).parquet(*chosen)

    def roles(self) -> RoleMap:
        """The roles pinned by the manifest of the first run."""
        m = read_manifest(self.spark, self.manifest_path)
        if m is None:
            raise FileNotFoundError(f"no manifest at {self.manifest_path}")
        cols = dict(m["column_roles"] or {})
        return RoleMap(columns=cols, methods={r: "manifest" for r in cols})

    def _next_version(self) -> int:
        return max([0, *self._versions(), *self._starts()]) + 1

    def _write_state(self, winners: DataFrame, buckets: int) -> None:
        version = self._next_version()
        path = self._own_states[version] = f"{self.state_root}/v={version}"
        bucket = F.pmod(F.hash(F.col("transaction_id")), F.lit(buckets))
        with late_choice(self.spark), unsorted_writes(self.spark):
            winners.withColumn(BUCKET, bucket).write.mode("errorifexists").partitionBy(BUCKET).parquet(path)

    def _publish(self, state: DataFrame, roles: RoleMap, source_file: str, source_format: str) -> RunCounts:
        result: CleanResult = clean_from_winners(state, roles, time_mode=self.time_mode)
        versions = {path.rpartition("/")[0] for path in self._bucket_paths().values()}
        clean_rows = write_clean_zone(result.rows, self.zone, stored_bytes(self.spark, versions))
        if clean_rows:
            manifest = manifest_row(
                self.spark,
                source_file=source_file,
                source_format=source_format,
                column_roles=roles.columns,
                renamed_columns=roles.rename_map(),
                detected_features=result.detected_features(),
                record_count=clean_rows,
            )
            write_json_record(manifest, self.manifest_path)
            self._remove_superseded()
        return RunCounts(raw_rows=-1, clean_rows=clean_rows, written=clean_rows > 0)

    def _remove_superseded(self) -> None:
        """Delete the state versions of this run of which no bucket is read any more."""
        live = {self._start(), *(int(re.search(r"/v=(\d+)/", p)[1]) for p in self._bucket_paths().values())}
        for version in self._own_states.keys() - live:
            remove_own(self.spark, self._own_states.pop(version))

    def build(self, raw: DataFrame, roles: RoleMap, *, source_file: str, source_format: str) -> RunCounts:
        """Replace everything by one upload: its state, zone and manifest.

        An upload without a usable row changes nothing. The raw row count is
        observed during the state write, so the upload is read once even when it
        is CSV or JSON.
        """
        seen = Observation("raw_rows")
        columnar, plain = source_format == "parquet", rename_to_roles(raw, roles)
        raw = raw.observe(seen, F.count(F.lit(1)).alias("rows"))
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        earlier, version = self._start(), self._next_version()
        start, path = f"{self.state_root}/start={version}", f"{self.state_root}/v={version}"
        self._own_states[version] = path
        self.spark.createDataFrame([(str(buckets),)], "value string").coalesce(1).write.text(start)
        bucket = F.pmod(F.hash(F.col("transaction_id")), F.lit(buckets))
        winners = dedup_winners(rename_to_roles(raw, roles)).withColumn(BUCKET, bucket)
        with deduplication(plain, columnar), unsorted_writes(self.spark):
            winners.write.partitionBy(BUCKET).parquet(path)
        rows = int(seen.get["rows"])
        filled = any(not is_file for _, name, is_file in list_files(self.spark, path) if name != "_SUCCESS")
        counts = RunCounts(rows, 0, False)
        if filled:
            counts = self._publish(self.state(), roles, source_file, source_format)
            counts.raw_rows = rows
        if not filled or (earlier and not counts.written):
            remove_own(self.spark, start)
            remove_own(self.spark, path)
        return counts

    def merge(self, raw: DataFrame, *, roles: RoleMap | None = None, source_file: str | None = None,
              source_format: str = "parquet") -> RunCounts:
        """Merge new raw rows into the zone, as if both uploads were cleaned together.

        Only buckets holding new ids are rewritten; their survivors and those of
        the new rows are deduplicated together, in one shuffle. The group features
        are then recomputed over the whole new state when the zone is rewritten.
        """
        if roles is None:
            roles = self.roles()
        old = read_manifest(self.spark, self.manifest_path)
        if source_file is None:
            source_file = old["source_file"] if old is not None else "unknown"
        if self.state() is None:
            return self.build(raw, roles, source_file=source_file, source_format=source_format)
        buckets = self._stored_buckets()
        seen = Observation("raw_rows")
        columnar, plain = source_format == "parquet", rename_to_roles(raw, roles)
        raw = raw.observe(seen, F.count(F.lit(1)).alias("rows"))
        with deduplication(plain, columnar):
            incoming = materialize(dedup_winners(rename_to_roles(raw, roles)))
        bucket = F.pmod(F.hash(F.col("transaction_id")), F.lit(buckets))
        # At most one row per bucket number: a small, bounded list.
        touched = {r[0] for r in incoming.select(bucket.alias("b")).distinct().collect()}
        if touched:
            old = self.state(touched)
            # Neither side has an id twice, so no id is busy.
            merged = incoming if old is None else dedup_transactions(old.unionByName(incoming, allowMissingColumns=True))
            self._write_state(merged, buckets)
        counts = self._publish(self.state(), roles, source_file, source_format)
        counts.raw_rows = int(seen.get["rows"])
        return counts

    def read(self) -> DataFrame:
        return scan_partitioned(self.spark, self.zone)
