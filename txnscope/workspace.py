"""Shared working folders and lineage cuts.

Intermediate tables and job outputs of a run live below the folder that the
cluster names in ``spark.checkpoint.dir``, or that was set with
``setCheckpointDir``. Only a local session with neither gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Folder for checkpoints and run outputs, shared by all executors."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    root = root or sc.getCheckpointDir()
    if not root:
        key = id(sc)
        if key not in _LOCAL_FALLBACK:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a folder shared by all executors"
                )
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="txnscope-")
        root = _LOCAL_FALLBACK[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, below the shared root."""
    return f"{shared_root(spark)}/txnscope-runs/{label}-{uuid.uuid4().hex[:12]}"


#: Bytes of a file that one task reads where it then sorts whole rows.
SORTED_BYTES = 16 * 2**20
#: Partitions that one task writes at the same time; from there on it sorts its rows by partition.
OPEN_WRITERS = 200


@contextmanager
def _changed(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@contextmanager
def small_parts(spark: SparkSession, size: int = SORTED_BYTES) -> Iterator[None]:
    """What is written meanwhile reads files and shuffled rows in parts of at most ``size`` bytes.

    A task that sorts the rows of its part holds them unpacked, which takes some twenty
    times the bytes of a Parquet file, and more if most columns are empty; with Spark's
    usual parts they would go to disk.
    """
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as settings:
        for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
            settings.enter_context(_changed(spark, name, str(min(to_bytes(spark.conf.get(name)), size))))
        yield


@contextmanager
def late_choice(spark: SparkSession) -> Iterator[None]:
    """What is written meanwhile chooses the first row of a group only after the shuffle.

    Spark otherwise sorts the rows of every task before it, to drop what cannot come first.
    """
    with _changed(spark, "spark.sql.optimizer.windowGroupLimitThreshold", "-1"):
        yield


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """What is written by partition meanwhile is not sorted by partition first.

    Each task keeps a file open for every partition it meets, instead of holding all
    its rows to write one file after another.
    """
    with _changed(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_WRITERS)):
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and return a DataFrame reading it.

    This cuts the lineage, so a lost executor never forces the upstream
    shuffles to run again, and every later read sees the same rows. Parquet,
    unlike an RDD checkpoint, lets later reads prune columns and push down
    filters.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/txnscope-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    """(full path, name, is_file) of the direct children of ``folder``."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        p = st.getPath()
        out.append((p.toString(), p.getName(), st.isFile()))
    return out


def stored_bytes(spark: SparkSession, folders: Iterable[str]) -> int:
    """Bytes of all files below ``folders``."""
    return sum(fs.getContentSummary(path).getLength() for fs, path in (_fs(spark, folder) for folder in folders))


def header_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file."""
    reader = _reader(spark, path)
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def first_character(spark: SparkSession, path: str) -> str:
    """The first character of a text file that is not white space; empty if there is none."""
    reader = _reader(spark, path)
    try:
        while (code := reader.read()) >= 0:
            if not chr(code).isspace() and code != 0xFEFF:
                return chr(code)
        return ""
    finally:
        reader.close()


def _reader(spark: SparkSession, path: str):
    fs, jpath = _fs(spark, path)
    java = spark.sparkContext._jvm.java.io
    return java.BufferedReader(java.InputStreamReader(fs.open(jpath), "UTF-8"))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file; readers see it at once or not at all."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
