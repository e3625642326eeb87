"""Removal of byte strings that occur more than once, by sorting suffixes on disk.

Equal strings of ``length`` bytes must meet in one shard to be sorted next to
each other, wherever they stand. So every such string is dealt by its anchor, the
smallest hash of a shorter string in it. Neighbouring strings with the same
anchor travel as one stretch of text. Stretches with the same text are counted
before they move, so a passage with any number of copies is sorted once, and an
anchor that only one stretch has needs no sorting at all.

Each shard is sorted by external induced sorting (see ``suffixes``), and common
prefixes of at least ``length`` bytes tell the strings that occur again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.suffixes import repeated_places
from txnscope.llm.text import slices
from txnscope.workspace import materialize

LENGTH, ANCHOR = 400, 128
#: Whole groups of one anchor are sorted together until they have so many bytes.
SHARD_BYTES = 6_000_000
#: Strings whose anchors are looked for at once, so long texts take bounded memory.
_CHUNK = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
_MIX, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
STRETCHES = "doc_id long, version long, first long, count long, anchor long, content long"


def string_hashes(text: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes (8 times a power of two) from each place on."""
    n = len(text)
    out = np.zeros(n, np.uint64)
    for i in range(8):
        many = (n - i) // 8
        out[i : i + 8 * many : 8] = np.frombuffer(text, np.uint64, many, i)
    size = 8
    while size < length:
        right = out[size : n - size + 1]
        out = (out[: n - 2 * size + 1] * _MIX + (right ^ right >> np.uint64(29))) * _TURN
        size *= 2
    return (out ^ out >> np.uint64(31)) * _MIX


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, from minima up to and from every width-th place."""
    n = len(values)
    rows = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    up = np.minimum.accumulate(rows, axis=1).ravel()
    down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[: n - width + 1], up[width - 1 : n])


def stretches(text: bytes, length: int, anchor: int) -> np.ndarray:
    """Rows (first string, number of strings, anchor hash, text hash) of each stretch."""
    found = [np.zeros((0, 4), np.int64)]
    for start in range(0, len(text) - length + 1, _CHUNK):
        part = text[start : start + _CHUNK + length - 1]
        hashes = string_hashes(part, anchor)
        # The place in the low bits makes the first of equal hashes the smallest.
        marked = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        at = (sliding_minimum(marked, length - anchor + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        count = np.diff(np.append(first, len(at)))
        ends = (first + count + length - 1).tolist()
        content = [xxhash.xxh64_intdigest(part[a:b]) for a, b in zip(first.tolist(), ends, strict=True)]
        columns = (first + start, count, hashes[at[first]].view(np.int64), np.array(content, np.uint64).view(np.int64))
        found.append(np.stack(columns, axis=1))
    return np.concatenate(found)


def _stretch_table(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    names = [f.split()[0] for f in STRETCHES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                found = [stretches(t, length, anchor) for t in texts]
                of = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                keys = [part.column(c).take(of) for c in ("doc_id", "version")]
                values = np.concatenate(found).T
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(np.ascontiguousarray(v)) for v in values)], names=names)

    return docs.where(F.octet_length("text") >= length).mapInArrow(run, STRETCHES)


def _same(a: DataFrame, b: DataFrame):
    return a.doc_id.eqNullSafe(b.id) & (a.version == b.of)


def _by_document(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each document with its ``rows``, under names that differ from the document's."""
    listed = F.collect_list(F.struct(*columns)).alias("rows")
    return rows.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of")).agg(listed)


def _texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` stretches with their bytes."""
    fields = "anchor long, doc_id long, version long, first long, count long, bytes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                texts = part.column("text").cast(pa.binary()).to_pylist()
                for text, *key, rows in zip(texts, *(part.column(c).to_pylist() for c in ("doc_id", "version", "rows"))):
                    for r in rows:
                        end = r["first"] + r["count"] + length - 1
                        out.append((r["anchor"], *key, r["first"], r["count"], text[r["first"] : end]))
                kinds = [pa.int64()] * 5 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), kinds, strict=True)],
                    names=[f.split()[0] for f in fields.split(", ")],
                )

    grouped = _by_document(wanted, ["anchor", "first", "count"])
    return docs.join(grouped, _same(docs, grouped)).select("doc_id", "version", "text", "rows").mapInArrow(run, fields)


def repeated_in_shards(texts: DataFrame, length: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Runs (doc_id, version, first, count) of strings that also start elsewhere in their shard.

    A partition is sorted in shards of whole anchor groups. A group of any size
    is one shard, whose queues then move to disk.
    """

    def judge(rows: list[tuple]) -> pa.RecordBatch:
        # The bytes FE and FF never stand in UTF-8: they part the stretches and end the text.
        text = np.frombuffer(b"\xfe".join([r[-1] for r in rows]) + b"\xff", np.uint8) + np.uint8(1)
        again = repeated_places(text, length)
        size = np.array([len(r[-1]) + 1 for r in rows])
        start, count = np.cumsum(size) - size, np.array([r[4] for r in rows])
        # Only the first ``count`` places of a stretch start one of its strings.
        edge = np.zeros(len(text) + 1, np.int8)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + count, -1)
        again &= np.cumsum(edge[:-1], dtype=np.int8) > 0
        step = np.diff(np.concatenate([[0], again.astype(np.int8), [0]]))
        begin, end = np.flatnonzero(step > 0), np.flatnonzero(step < 0)
        of = np.searchsorted(start, begin, side="right") - 1
        first = np.array([r[3] for r in rows])[of] + begin - start[of]
        keys = [pa.array([r[i] for r in rows], pa.int64()).take(pa.array(of)) for i in (1, 2)]
        return pa.RecordBatch.from_arrays([*keys, pa.array(first), pa.array(end - begin)], names=["doc_id", "version", "first", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if rows and row[:4] == rows[-1][:4]:
                    continue  # a repeated row is the same document
                if held >= shard_bytes and row[0] != rows[-1][0]:
                    yield judge(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[-1])
        if rows:
            yield judge(rows)

    sorted_ = texts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "version", "first")
    return sorted_.mapInArrow(run, "doc_id long, version long, first long, count long")


def repeated_strings(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """Runs of places of ``docs`` (doc_id, version, text) where a string starts that starts elsewhere too."""
    table = materialize(_stretch_table(docs, length, anchor))
    place = F.struct("doc_id", "version", "first", "count")
    known = table.groupBy("anchor", "content").agg(F.min(place).alias("one"), F.max(place).alias("other"))
    known = materialize(known.withColumn("copied", F.col("one") != F.col("other")).drop("other"))
    copied = known.where("copied").select("anchor", "content")
    whole = table.join(copied, ["anchor", "content"]).select("doc_id", "version", "first", "count")
    mixed = known.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b")
    wanted = known.join(mixed.select("anchor"), "anchor").select("anchor", "one.*")
    return whole.union(repeated_in_shards(_texts(docs, wanted, length), length))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Each document without the bytes of strings that occur more than once.

    ``docs`` needs doc_id and text; other columns are ignored. A byte goes if a
    string of ``length`` bytes over it also starts at another place of the same
    or another document, judged on the texts as given; every occurrence goes.
    Null texts count as empty, texts shorter than ``length`` stay as they are, and
    rows that are equal in id and text are one document and are returned each.
    ``anchor`` is 8 times a power of two and less than ``length``. Returns
    doc_id, n_bytes, n_removed, n_spans (stretches removed) and ``kept``, the
    bytes left, which may end inside a character.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.alias("text"))
    runs = _by_document(repeated_strings(docs, length, anchor), ["first", "count"])
    fields = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                removed, spans, kept = [], [], []
                texts = part.column("text").cast(pa.binary()).to_pylist()
                for text, rows in zip(texts, part.column("rows").to_pylist(), strict=True):
                    left, at, cuts = [], 0, 0
                    for first, count in sorted((r["first"], r["count"]) for r in rows or ()):
                        if first > at or not cuts:
                            left.append(text[at:first])
                            cuts += 1
                        at = max(at, first + count + length - 1)
                    left.append(text[at:])
                    kept.append(b"".join(left))
                    spans.append(cuts)
                    removed.append(len(text) - len(kept[-1]))
                size = pc.binary_length(part.column("text")).cast(pa.int64())
                columns = [part.column("doc_id"), size, pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(kept, pa.binary())], names=[f.split()[0] for f in fields.split(", ")]
                )

    return docs.join(runs, _same(docs, runs), "left").select("doc_id", "text", "rows").mapInArrow(run, fields)
