"""Packing documents into full sequences along a space-filling curve.

Each document's tokens are hashed to a vector of few dimensions, and the place
of that vector on a Hilbert curve is its key. Documents that are near on the
curve are alike, so sorting by the key puts related texts into one sequence. The
sort is by ranges: each task packs the documents of its stretch of the curve one
after the other and cuts them at the sequence length. What is left at the end of
a stretch is cut at powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from txnscope.llm.text import Remembered, read_words, slices
from txnscope.workspace import materialize

LENGTH = 4096
DIMENSIONS, DEPTH = 4, 12
#: Remembered parts of words of a worker. It bounds memory, not what is encoded.
MAX_REMEMBERED = 200_000

#: What a tokenizer's file says if it lower-cases text and splits it by kind of character.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_PRETOKENIZERS = [
    {"type": "Split", "pattern": _SPLIT, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]
#: Texts with other characters than these are not split here.
_OTHER = r"[^\t-\r -~À-ÖØ-öø-įı-ž]"
#: Where such a tokenizer splits lower-case words: around each of these.
_BETWEEN = r"('(?:s|t|re|ve|m|ll|d)|[0-9]|[!-/:-@\[-`{-~]+)"
_LOWER = "".join(c for c in map(chr, range(ord("a"), ord("ž") + 1)) if c.islower() and c not in "ªµº")
_PART = re.compile(f"{_BETWEEN}|[{_LOWER}]+")


def splits_by_kind(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    return config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS} and config[
        "pre_tokenizer"
    ] == {"type": "Sequence", "pretokenizers": _PRETOKENIZERS}


class WordTokens:
    """Token ids of texts from a tokenizer that drops white space.

    Such a tokenizer never joins characters across white space, so the ids of a
    text are those of its words, one after the other, and each word is encoded
    once. If it also splits words by kind of character, texts are split so first:
    parts recur far more often than words, and need only its merges. Ids are kept
    as bytes, two or four for each.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.type = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.splits = splits_by_kind(self.tokenizer) and not any(map(_PART.fullmatch, self.added))
        self.merges = self.tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): level.pre_tokenize_str(c)[0][0] for c in _LOWER}
        self.ids = Remembered(MAX_REMEMBERED)
        rng = np.random.default_rng(11)
        self.directions = rng.standard_normal((size, DIMENSIONS)).astype(np.float32)

    def split(self, texts: pa.StringArray) -> pa.StringArray:
        """``texts`` with spaces where the tokenizer splits their words, if that is known."""
        if not self.splits:
            return texts
        whole = pc.match_substring_regex(texts, _OTHER)
        for content in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, content))
        return pc.if_else(whole, texts, pc.replace_substring_regex(pc.utf8_lower(texts), _BETWEEN, r" \1 "))

    def learn(self, words: list[str]) -> None:
        whole = []
        for word in self.ids.missing(words):
            if self.splits and _PART.fullmatch(word):
                written = word if word.isascii() else word.translate(self.letters)
                self.ids[word] = array(self.type.char, [t.id for t in self.merges.tokenize(written)]).tobytes()
            else:
                whole.append(word)
        coded = self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)
        for word, e in zip(whole, coded, strict=True):
            self.ids[word] = array(self.type.char, e.ids).tobytes()

    def encode(self, texts: pa.StringArray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text closed by ``end``, and where each starts."""
        words = read_words(self.split(texts))
        unique = words.unique.to_pylist()
        self.learn(unique)
        known = pa.array([*map(self.ids.__getitem__, unique), array(self.type.char, [end]).tobytes()], pa.binary())
        codes = np.insert(words.codes, words.bounds[1:], len(unique))
        taken = known.take(pa.array(codes))
        places = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1) // self.type.itemsize
        bounds = words.bounds + np.arange(len(words.bounds))
        return np.frombuffer(taken.buffers()[2], self.type, places[-1]), places[bounds].astype(np.int64)

    def keys(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Place on the Hilbert curve of each document's direction."""
        sums = np.add.reduceat(self.directions[ids], bounds[:-1], axis=0)
        unit = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        cells = np.clip((unit + 1) * (1 << (DEPTH - 1)), 0, (1 << DEPTH) - 1).astype(np.int64)
        return hilbert_keys(cells, DEPTH)


def hilbert_keys(cells: np.ndarray, depth: int) -> np.ndarray:
    """Distance along the Hilbert curve of cells with ``depth`` bits in each dimension.

    From the highest bit down, each level reflects or swaps the lower bits so
    that the curve leaves one sub-cube where it enters the next; a Gray code then
    numbers the sub-cubes.
    """
    x = cells.T.copy()
    dims = len(x)
    for level in range(depth - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(depth - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(depth - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> level & 1)
    return key


@functools.lru_cache(maxsize=2)
def _words(path: str) -> WordTokens:
    return WordTokens(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, end: int) -> DataFrame:
    """doc_id, curve key and token ids (little-endian bytes) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = words.encode(pc.fill_null(part.column("text"), ""), end)
                offsets = pa.py_buffer((bounds * ids.itemsize).astype(np.int32))
                kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.keys(ids, bounds)), kept],
                    names=["doc_id", "key", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, key long, ids binary")


class Packer:
    """Cuts one document after the other into gapless sequences of ``length`` tokens."""

    def __init__(self, first_sequence: int, length: int) -> None:
        self.sequence, self.length, self.filled = first_sequence, length, 0
        self.open: list[tuple] = []  # pieces of the sequence that is not yet full

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            size = min(len(ids) - start, self.length - self.filled)
            self.open.append((doc_id, start, ids[start : start + size], len(ids)))
            self.filled += size
            start += size
            if self.filled == self.length:
                yield from self._close(self.open)
                self.open, self.filled = [], 0

    def end(self) -> Iterator[tuple]:
        """The rest, in sequences whose lengths are falling powers of two."""
        while self.filled:
            room = 1 << (self.filled.bit_length() - 1)
            now, later = [], []
            for doc_id, start, ids, total in self.open:
                size = min(room, len(ids))
                room -= size
                if size:
                    now.append((doc_id, start, ids[:size], total))
                if size < len(ids):
                    later.append((doc_id, start + size, ids[size:], total))
            yield from self._close(now)
            self.open, self.filled = later, sum(len(p[2]) for p in later)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, ids, total, self.sequence, offset
            offset += len(ids)
        self.sequence += 1


_PIECES = (
    "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end: int, length: int = LENGTH, with_ids: bool = True
) -> DataFrame:
    """The pieces of all documents in sequences of at most ``length`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored, repeated rows are
    packed each, and a null or empty text is the token ``end`` alone. Returns for
    each piece: doc_id, start (tokens of its document before it), length, ids
    (little-endian unsigned 32-bit numbers; null unless ``with_ids``), their
    CRC-32, doc_tokens, sequence_id and offset in the sequence. Sequences are
    full, or end at a power of two.
    """
    coded = materialize(encode_documents(docs, tokenizer_path, end))
    wide = Tokenizer.from_file(tokenizer_path).get_vocab_size(with_added_tokens=True) > 1 << 16
    kind = np.dtype("<u4" if wide else "<u2")
    names = [f.split()[0] for f in _PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            out = []
            for doc_id, start, ids, total, sequence, offset in pieces:
                data = ids.astype("<u4").tobytes()
                kept = data if with_ids else None
                out.append((doc_id, start, len(ids), kept, zlib.crc32(data), total, sequence, offset))
            kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), kinds, strict=True)], names=names
            )

        for batch in batches:
            for part in slices(batch, "ids"):
                if packer is None:
                    packer = Packer(part.column("part")[0].as_py() << 40, length)
                pieces = []
                for doc_id, ids in zip(*(part.column(c).to_pylist() for c in ("doc_id", "ids"))):
                    pieces += packer.add(doc_id, np.frombuffer(ids, kind))
                if pieces:
                    yield rows(pieces)
        if packer is not None and packer.filled:
            yield rows(list(packer.end()))

    along = coded.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    return along.withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(run, _PIECES)
