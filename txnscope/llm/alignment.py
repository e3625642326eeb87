"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut a text into tokens, and each token ends at some byte. The
shorter of the two lists of ends drives a galloping search in the longer one:
from where the text starts there, steps double until they pass the wanted end,
and a binary search finds it between the last two. Ends that both lists have cut
the text into groups; the differences of the ranks tell which tokens overlap.

Both tokenizers end a token before a single space between two words, so a text
is cut there and each different piece is encoded and aligned once in a batch.
How many documents link a pair of tokens is counted in each batch first. The
totals come back to each batch as one list for the pairs that it has, so no
document carries its pairs through a shuffle on them.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnscope.llm.text import Remembered, read_words, slices
from txnscope.workspace import materialize

#: A text with white space beside a space is one piece: tokens may join such a run.
_SPACE_IN_RUN = re.compile(r"(?:\A|\s) | (?:\s|\Z)")
#: Remembered pieces of a worker. It bounds memory, not what is aligned.
MAX_REMEMBERED = 100_000
#: Pieces that are encoded together. What the tokenizers return takes far more memory than the ids.
ENCODED_AT_ONCE = 2_000
#: Texts that are aligned together. Their tokens and links take many times these bytes.
ALIGNED_BYTES = 2_000_000
SPACE = "▁"
ALIGNED = (
    "batch long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links binary, pairs array<struct<a: int, b: int, documents: long>>"
)


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes are their own letters; the others follow in order from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def search_ends(wanted: np.ndarray, start: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of ``wanted`` the first place in ``ends`` whose value is not smaller.

    Each search gallops from ``start``, before which no end is as large. Such a
    place exists.
    """
    last = len(ends) - 1
    low, high = start - 1, start.copy()  # ends[low] < wanted; ends[high] is looked at next
    step = 1
    open_ = np.flatnonzero(ends[high] < wanted) if len(wanted) else np.zeros(0, np.int64)
    while len(open_):
        low[open_] = high[open_]
        high[open_] = np.minimum(high[open_] + step, last)
        step *= 2
        open_ = open_[ends[high[open_]] < wanted[open_]]
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < wanted[open_]
        low[open_[below]] = middle[below]
        high[open_[~below]] = middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


@dataclass
class Tokens:
    """The tokens of several pieces in a row: ids, ends in bytes, and where each piece starts."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def places_of(wanted: Tokens, other: Tokens) -> np.ndarray:
    """For each end of ``wanted`` the first place in ``other`` that is not before it.

    In each piece the side with fewer tokens searches. Counting its hits gives
    the places of the other side's ends.
    """
    size, against = np.diff(wanted.bounds), np.diff(other.bounds)
    drives = np.repeat(size <= against, size)
    out = np.zeros(len(wanted.ends), np.int64)
    first = np.repeat(other.bounds[:-1], size)
    out[drives] = search_ends(wanted.ends[drives], first[drives], other.ends)
    asked = np.repeat(size > against, against)
    found = search_ends(other.ends[asked], np.repeat(wanted.bounds[:-1], against)[asked], wanted.ends)
    # An end of ``other`` is before ``wanted``'s from the place after its own on, or from it if smaller.
    smaller = other.ends[asked] < wanted.ends[found]
    before = np.cumsum(np.bincount(found + ~smaller, minlength=len(wanted.ends) + 1))[:-1]
    searched = np.cumsum(np.where(size > against, against, 0)) - np.where(size > against, against, 0)
    counted = before - np.repeat(searched, size)
    out[~drives] = (first + counted)[~drives]
    return out


@dataclass
class Aligned:
    """Groups and links of several pieces: counts for each piece, pairs of ids, written groups."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    link_bounds: np.ndarray
    pairs: np.ndarray
    groups: list[str]
    same_bytes: np.ndarray


class Aligner:
    """Aligns the tokens of a byte-level BPE (a) and of a sentence-piece model (b)."""

    def __init__(self, path_a: str, path_b: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            known = all(c in letters for c in token)
            self.bytes_a[i] = bytes(letters[c] for c in token) if known else token.encode()
        self.bytes_b = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        ]
        self.sizes = [np.array([len(t) for t in table], np.int64) for table in (self.bytes_a, self.bytes_b)]

        self.known = Remembered(MAX_REMEMBERED)

    def encode(self, pieces: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids of each piece in both vocabularies; none where they are not the piece's own bytes."""
        out = []
        for start in range(0, len(pieces), ENCODED_AT_ONCE):
            some = pieces[start : start + ENCODED_AT_ONCE]
            coded = self.a.encode_batch_fast([" " + p for p in some], add_special_tokens=False)
            for piece, e, y in zip(some, coded, self.b.encode(some, num_threads=1), strict=True):
                x, own = e.ids, b" " + piece.encode()
                same = b"".join([self.bytes_a[i] for i in x]) == own == b"".join([self.bytes_b[i] for i in y])
                out.append((np.array(x, np.int32).tobytes(), np.array(y, np.int32).tobytes()) if same else (b"", b""))
        return out

    def _tokens(self, ids: list[bytes], side: int, starts: np.ndarray) -> Tokens:
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])
        flat = np.frombuffer(b"".join(ids), np.int32).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(self.sizes[side][flat])])
        shift = np.repeat(starts - total[bounds[:-1]], np.diff(bounds))
        return Tokens(flat, total[1:] + shift, bounds)

    def align(self, words: list[str], texts: list[str]) -> Aligned:
        """The alignment of each piece, which stands after a space: different words, then whole texts.

        A piece whose tokens are not its own bytes in both vocabularies has no tokens.
        """
        new = self.known.missing(words)
        self.known.update(zip(new, self.encode(new), strict=True))
        ids = [self.known[w] for w in words] + self.encode(texts)
        pieces = words + texts
        good = np.array([bool(x) for x, _ in ids], bool)
        size = np.fromiter((len(p.encode()) + 1 for p in pieces), np.int64, len(pieces))
        starts = np.cumsum(size) - size
        a, b = (self._tokens([i[side] for i in ids], side, starts) for side in (0, 1))
        place = places_of(a, b)
        common = b.ends[place] == a.ends if len(place) else np.zeros(0, bool)
        # A token overlaps the tokens from where the one before it ended to where it ends.
        first = np.empty_like(place)
        first[1:] = place[:-1] + common[:-1]
        head = a.bounds[:-1][np.diff(a.bounds) > 0]
        first[head] = b.bounds[:-1][np.diff(a.bounds) > 0]
        links = place - first + 1
        of = np.repeat(np.arange(len(links)), links)
        offset = np.arange(len(of)) - np.repeat(np.cumsum(links) - links, links)
        pairs = a.ids[of] << 32 | b.ids[first[of] + offset]
        totals = np.concatenate([[0], np.cumsum(links)])
        shared = np.concatenate([[0], np.cumsum(common)])
        return Aligned(
            np.diff(a.bounds), np.diff(b.bounds), np.diff(shared[a.bounds]), totals[a.bounds], pairs,
            written_groups(a, b, common, place), good,
        )


def written_groups(a: Tokens, b: Tokens, common: np.ndarray, place: np.ndarray) -> list[str]:
    """The groups of each piece as text: ids of a, a bar, ids of b; groups parted by semicolons."""
    cut_a = np.concatenate([[0], np.flatnonzero(common) + 1]).tolist()
    cut_b = np.concatenate([[0], place[common] + 1]).tolist()
    ids_a, ids_b = list(map(str, a.ids.tolist())), list(map(str, b.ids.tolist()))
    groups = [
        f"{','.join(ids_a[i:j])}|{','.join(ids_b[k:m])}"
        for i, j, k, m in zip(cut_a[:-1], cut_a[1:], cut_b[:-1], cut_b[1:], strict=True)
    ]
    bounds = np.concatenate([[0], np.cumsum(common)])[a.bounds].tolist()
    return [";".join(groups[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


@functools.lru_cache(maxsize=2)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def _spread(values: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each piece in ``codes`` one after the other, and their number for each."""
    size = np.diff(bounds)[codes]
    place = np.arange(size.sum()) + np.repeat(bounds[codes] - (np.cumsum(size) - size), size)
    return values[place], size


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row for each document with its groups, and one for each batch with its pairs.

    A document's row has ``links``, the place of each of its links in the
    batch's ``pairs`` (little-endian, two or four bytes for each). The row
    without a document's columns has ``pairs``: ids and number of documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner = _aligner(path_a, path_b)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", ALIGNED_BYTES):
                texts = pc.fill_null(part.column("text"), "")
                strings = texts.to_pylist()
                odd = [bool(_SPACE_IN_RUN.search(t)) for t in strings]
                words = read_words(pc.if_else(pa.array(odd), "", texts), " ")
                pieces = words.unique.to_pylist()
                whole = np.flatnonzero(odd)
                codes = words.codes.copy()
                codes[words.bounds[whole]] = len(pieces) + np.arange(len(whole))
                found = aligner.align(pieces, [strings[i] for i in whole.tolist()])
                start = words.bounds[:-1]
                good = np.minimum.reduceat(found.same_bytes[codes], start) & np.array([bool(t) for t in strings])
                counts = [np.where(good, np.add.reduceat(n[codes], start), 0)
                          for n in (found.n_a, found.n_b, found.n_groups)]
                pairs, at = np.unique(found.pairs, return_inverse=True)
                links, size = _spread(at, found.link_bounds, codes)
                links = links.astype("<u2" if len(pairs) <= 1 << 16 else "<u4")
                bounds = np.concatenate([[0], np.cumsum(np.add.reduceat(size, start))])
                documents = np.zeros(len(pairs), np.int64)
                rows = []
                for i, ok in enumerate(good.tolist()):
                    own = links[bounds[i] : bounds[i + 1]] if ok else links[:0]
                    documents[own] += 1  # once for a pair, however often it is in ``own``
                    rows.append(own.tobytes())
                groups = found.groups
                written = [
                    ";".join([groups[c] for c in codes[i:j].tolist()]) if ok else ""
                    for i, j, ok in zip(start.tolist(), words.bounds[1:].tolist(), good.tolist(), strict=True)
                ]
                n = len(strings)
                used = np.flatnonzero(documents)
                counted = pa.StructArray.from_arrays(
                    [pa.array((pairs[used] >> 32).astype(np.int32)), pa.array((pairs[used] & 0xFFFFFFFF).astype(np.int32)),
                     pa.array(documents[used])], names=["a", "b", "documents"])
                # Places in ``pairs`` count the used ones only.
                rank = (np.cumsum(documents > 0) - 1).astype(links.dtype)
                rows = [rank[np.frombuffer(r, links.dtype)].tobytes() for r in rows]
                empty = pa.ListArray.from_arrays(pa.array([0] * (n + 1), pa.int32()), counted[:0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, number)), part.column("doc_id").cast(pa.int64()),
                     *(pa.array(c) for c in counts), pa.array(np.where(good, np.diff(bounds), 0)),
                     pa.array(written, pa.string()), pa.array(rows, pa.binary()), empty], names=_NAMES)
                alone = pa.ListArray.from_arrays(pa.array([0, len(used)], pa.int32()), counted)
                nothing = [pa.nulls(1, pa.int64())] * 5 + [pa.nulls(1, pa.string()), pa.nulls(1, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array([number]), *nothing, alone], names=_NAMES)
                number += 1

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


_NAMES = [field.split()[0] for field in ALIGNED.split(", pairs")[0].split(", ")] + ["pairs"]


def count_links(aligned: DataFrame) -> DataFrame:
    """Each document of ``aligned`` with n_best and count_sum over its links.

    The count of a pair of ids is the number of documents that link it;
    count_sum adds it up over the links, and n_best counts the links whose pair
    has the highest count of its first id. ``aligned`` must be stored, since it
    is read several times.
    """
    listed = aligned.where("links is null")
    pairs = listed.select("batch", F.posexplode("pairs").alias("place", "pair")).select("batch", "place", "pair.*")
    counts = materialize(pairs.groupBy("a", "b").agg(F.sum("documents").alias("n")))
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    known = counts.join(best, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))
    back = pairs.join(known, ["a", "b"]).select(F.col("batch").alias("of"), "place", "n", "best")
    docs = aligned.where("links is not null").drop("pairs")
    kept = [f for f in docs.schema.fields if f.name not in ("batch", "links")]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"

    def run(rows: pa.Table, values: pa.Table) -> pa.Table:
        # Both are as large as one batch of texts.
        order = np.argsort(values.column("place").to_numpy())
        counted = values.column("n").to_numpy()[order]
        top = values.column("best").to_numpy()[order].astype(np.int64)
        kind = "<u2" if _short(rows) else "<u4"
        sums = []
        for links in rows.column("links").to_pylist():
            own = np.frombuffer(links, kind)
            sums.append((int(top[own].sum()), int(counted[own].sum())))
        out = rows.select([f.name for f in kept])
        for i, name in enumerate(("n_best", "count_sum")):
            out = out.append_column(name, pa.array([s[i] for s in sums], pa.int64()))
        return out

    return docs.groupBy("batch").cogroup(back.groupBy("of")).applyInArrow(run, fields)


def _short(rows: pa.Table) -> bool:
    """Whether the links of ``rows`` take two bytes each."""
    total = pc.sum(pc.binary_length(rows.column("links"))).as_py()
    return total == 2 * pc.sum(rows.column("n_links")).as_py()
