"""Whole texts on the executors: batches in, columns out, with bounded memory.

A word is a run of characters other than ASCII white space, everywhere in this
package. ``bytes.split()`` and Arrow's ``ascii_split_whitespace`` split there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A batch is cut where its texts exceed this many bytes together.
SLICE_BYTES = 4_000_000

_UPPER = bytes(range(65, 91))
_LOWER_TABLE = bytes.maketrans(_UPPER, _UPPER.lower())


def lower_ascii(data: bytes) -> bytes:
    """``data`` with A-Z in lower case and every other byte unchanged."""
    return data.translate(_LOWER_TABLE)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in order, cut so that the texts of a part stay near ``size`` bytes.

    One text is never cut, so a part holds a longer text alone.
    """
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    part = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(start, end - start)


@dataclass
class Words:
    """The words of several texts: each different one once, and their numbers in order."""

    unique: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def texts(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """The part of each text in ``values``, which has one value for each word."""
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True):
            yield values[start:end]

    def hashes(self) -> np.ndarray:
        """XXH64 of each word, in order."""
        words = self.unique.cast(pa.binary()).to_pylist()
        found = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words))
        return found[self.codes]


def read_words(texts: pa.StringArray, separator: str | None = None) -> Words:
    """Words of ``texts``, or with a ``separator`` everything between two of it."""
    lists = pc.split_pattern(texts, separator) if separator else pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    if not separator:
        # White space at either end of a text leaves an empty string there.
        full = pc.greater(pc.binary_length(flat), 0)
        flat = flat.filter(full)
        mask = full.to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(mask)])[bounds.astype(np.int64)]
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return Words(coded.dictionary, codes, bounds.astype(np.int64))


class Remembered(dict):
    """What a worker has worked out for each word, in two generations.

    When the new generation is full, the old one is forgotten. Words that come
    again stay, so memory is bounded and little is worked out twice.
    """

    def __init__(self, limit: int) -> None:
        self.limit, self.old = limit, {}

    def missing(self, words: list) -> list:
        """Those of the different ``words`` that are not known; the others are kept."""
        if len(self) + len(words) > self.limit:
            self.old = dict(self)
            self.clear()
        out = []
        for word in words:
            if word not in self:
                value = self.old.get(word)
                if value is None:
                    out.append(word)
                else:
                    self[word] = value
        return out


def map_texts(
    df: DataFrame,
    text: str,
    make: Callable[[], Callable[[pa.StringArray], list]],
    fields: str,
    keep: bool = False,
) -> DataFrame:
    """``df`` with the columns of ``fields`` (a DDL string), ``text`` only if ``keep``.

    ``make()`` runs once for each task and returns a function from an array
    of whole texts to one sequence of values for each new column. A null text is
    passed on as an empty one.
    """
    kept = [f for f in df.schema.fields if keep or f.name != text]
    schema = T.StructType(kept + T.StructType.fromDDL(fields).fields)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        work = make()
        for batch in batches:
            for part in slices(batch, text):
                made = work(pc.fill_null(part.column(text), ""))
                kinds = [out.field(i).type for i in range(len(names), len(out))]
                arrays = [part.column(n).cast(out.field(i).type) for i, n in enumerate(names)]
                arrays += [pa.array(v, type=t) for v, t in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=out)

    return df.mapInArrow(run, schema)


def held_out(doc_id: str, fold: int, folds: int = 5):
    """Whether a document belongs to the held-out fold, by the CRC of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
