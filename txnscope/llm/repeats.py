"""Passages repeated across documents: seed, extend, remove.

Every sequence of ``window`` words has one seed in it: the smallest of its
short word hashes (winnowing). Equal sequences have equal seeds, wherever they
stand, so a document needs one row for each of its seeds and not for each word.
Neighbouring windows with the same seed form a stretch, the seed extended both
ways as far as it stays the smallest.

A stretch whose text also stands in an earlier document is repeated as a whole,
however many documents share it; one minimum over equal stretches finds that.
Only where a seed occurs in different stretches, at the edges of a repeat, are
the single windows compared. No pairs of documents are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import read_words, slices
from txnscope.workspace import materialize

WINDOW, SEED_WORDS = 50, 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Sequences:
    """Hashes of any run of words of one text, from one pass over its words."""

    _powers = np.ones((2, 1), np.uint64)

    def __init__(self, hashes: np.ndarray) -> None:
        n = len(hashes)
        if Sequences._powers.shape[1] <= n:
            steps = np.empty((2, 2 * n + 1), np.uint64)
            steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, _BASE, _INVERSE
            Sequences._powers = np.multiply.accumulate(steps, axis=1)
        up, self.down = Sequences._powers
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:n], dtype=np.uint64)])

    def hash(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        value = (self.total[starts + lengths] - self.total[starts]) * self.down[starts]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))


def _last_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values the place of its smallest, the last of equal ones."""
    best, at, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = best[:-step], best[step:]
        later = right <= left
        at = np.where(later, at[step:], at[:-step])
        best = np.where(later, right, left)
        size += step
    return at


def stretches(seq: Sequences, n: int, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Seed hash, text hash, first window and number of windows of each stretch."""
    grams = seq.hash(np.arange(n - seed + 1), seed)
    at = _last_smallest(grams, window - seed + 1)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(np.append(first, len(at)))
    text = seq.hash(first, count + window - 1) + count.astype(np.uint64)
    return grams[at[first]], text, first, count


def _stretch_table(docs: DataFrame, window: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                columns: list[list[np.ndarray]] = [[], [], [], [], []]
                words = read_words(pc.fill_null(part.column("text"), ""))
                texts = words.texts(words.hashes())
                for doc_id, hashes in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                    if len(hashes) < window or doc_id is None:
                        continue
                    found = stretches(Sequences(hashes), len(hashes), window, seed)
                    for column, values in zip(columns, (np.full(len(found[0]), doc_id), *found)):
                        column.append(values.view(np.int64))
                if columns[0]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in columns],
                        names=["doc_id", "seed", "stretch", "first", "count"],
                    )

    return docs.mapInArrow(run, "doc_id long, seed long, stretch long, first long, count long")


def _grouped(table: DataFrame) -> DataFrame:
    """The runs of windows of each document in one row."""
    return table.groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("runs"))


def _window_table(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """doc_id, first and hash of every window in the given runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                columns: list[list[np.ndarray]] = [[], [], []]
                words = read_words(part.column("text"))
                rows = zip(*(part.column(c).to_pylist() for c in ("doc_id", "runs")), words.texts(words.hashes()))
                for doc_id, found, hashes in rows:
                    at = np.concatenate([np.arange(r["first"], r["first"] + r["count"]) for r in found])
                    values_of = (np.full(len(at), doc_id), at, Sequences(hashes).hash(at, window))
                    for column, values in zip(columns, values_of, strict=True):
                        column.append(values.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in columns], names=["doc_id", "first", "hash"]
                )

    return docs.join(_grouped(runs), "doc_id").mapInArrow(run, "doc_id long, first long, hash long")


def repeated_runs(docs: DataFrame, window: int = WINDOW, seed: int = SEED_WORDS) -> DataFrame:
    """doc_id, first and count of runs of windows that also start in an earlier document."""
    table = materialize(_stretch_table(docs, window, seed))
    earliest = table.groupBy("seed", "stretch").agg(F.min("doc_id").alias("origin"))
    earliest = materialize(earliest)
    mixed = earliest.groupBy("seed").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b"))
    mixed = mixed.where("a != b").select("seed", F.lit(True).alias("mixed"))
    known = earliest.join(mixed, "seed", "left")
    judged = table.join(known, ["seed", "stretch"])
    whole = judged.where("doc_id > origin").select("doc_id", "first", "count")
    edge = judged.where("doc_id = origin and mixed").select("doc_id", "first", "count")
    windows = materialize(_window_table(docs, edge, window))
    origins = windows.groupBy("hash").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last"))
    single = windows.join(origins.where("origin < last"), "hash").where("doc_id > origin")
    return whole.union(single.select("doc_id", "first", F.lit(1).cast("long").alias("count")))


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED_WORDS) -> DataFrame:
    """Each document without the words of passages that an earlier document holds.

    ``docs`` needs doc_id and text; other columns are ignored. A word goes if a
    sequence of ``window`` words over it also starts in a document with a smaller
    doc_id, judged on the texts as given. Texts shorter than that, empty and null
    ones stay as they are; repeated rows of one id are one document and are
    returned each. Returns doc_id, n_words, n_removed and ``kept``, the words
    left, joined by one space.
    """
    docs = docs.select("doc_id", "text")
    runs = _grouped(repeated_runs(docs, window, seed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for row in part.to_pylist():
                    words = (row["text"] or "").encode().split()
                    edge = np.zeros(len(words) + 1, np.int64)
                    for r in row["runs"] or ():
                        edge[r["first"]] += 1
                        edge[r["first"] + r["count"] + window - 1] -= 1
                    stay = np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()
                    kept = words if len(stay) == len(words) else [words[i] for i in stay]
                    out.append((row["doc_id"], len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    names=["doc_id", "n_words", "n_removed", "kept"],
                )

    return docs.join(runs, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string"
    )

