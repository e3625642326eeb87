"""Benchmark decontamination by latent semantic retrieval.

Passages and benchmark items are TF-IDF vectors over hashed words, projected to
a few latent dimensions by a randomised singular value decomposition. Passages
whose latent vector points the way of an item's are candidates, also when they
are reworded. Long items are searched in overlapping parts, whose hits at one
place are joined. A candidate is a leak when the longest common subsequence with
the item's words is long enough and the item's answer, its last sentence, is
there as well.

The decomposition is an index and is fitted on a bounded sample of documents
together with the benchmark; word frequencies come from all documents, and every
passage of every document is searched.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import Words, lower_ascii, map_texts, read_words, slices, unused
from txnscope.workspace import materialize

SLOTS = 1 << 14
DIMENSIONS, EXTRA = 72, 8
#: A passage is BLOCKS blocks of BLOCK words; passages start at every block.
BLOCK, BLOCKS = 16, 3
#: Documents that the decomposition is fitted on: those with the smallest id hashes.
SAMPLE_DOCUMENTS = 10_000
#: Tasks that share the sample; each makes one matrix.
SAMPLE_TASKS = 8
#: Parts of benchmark items searched in one pass over the documents.
PARTS_PER_PASS = 5_000
#: An item of up to LONGEST words is searched as a whole, a longer one in parts of PART words,
#: one from every STEP-th word on.
LONGEST, PART, STEP = 64, 48, 32
#: Passages that are compared with all parts at once.
PASSAGES = 2_048
#: Candidates that are compared with their items at once.
PAIRS = 128
LEAKS = "{} array<struct<item_id: long, cosine: double, common: double, first_word: long>>"
MIN_COSINE, MIN_COMMON, MIN_ANSWER = 0.42, 0.6, 0.5
#: Items of fewer words fill less of a passage, so a smaller cosine makes a candidate.
SHORT_ITEM = 32

#: Marks around a word that do not count as part of it.
MARKS = ".,;:!?\"'()[]"

_PLACE_KEYS = np.random.default_rng(2).integers(1 << 63, size=4096, dtype=np.uint64) * 2 + 1
_SENTENCE_END = re.compile(rb"[.!?]\s+")


def slots(words: Words) -> np.ndarray:
    """Slot of each word, by its hash in lower case and without the marks around it."""
    bare = pc.ascii_trim(pc.ascii_lower(words.unique), characters=MARKS)
    bare = pc.if_else(pc.equal(pc.binary_length(bare), 0), words.unique, bare)
    return (word_hashes(bare) % SLOTS).astype(np.int64)[words.codes]


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A hash of each word, none empty: its bytes times a key for each place, mixed."""
    if not len(words):
        return np.zeros(0, np.uint64)
    words = pa.concat_arrays([words.cast(pa.large_binary())])
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    starts = bounds[:-1] - bounds[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(bounds))
    sums = np.add.reduceat((data + np.uint64(1)) * _PLACE_KEYS[place % len(_PLACE_KEYS)], starts)
    return (sums ^ sums >> np.uint64(32)) * _PLACE_KEYS[0] >> np.uint64(32)


def bare_word(word: bytes) -> bytes:
    return lower_ascii(word).strip(MARKS.encode()) or word


def passage_sums(rows: np.ndarray) -> np.ndarray:
    """Sums of word vectors over each passage; a short text is one passage."""
    n, width = rows.shape
    padded = np.zeros((-(-n // BLOCK) * BLOCK, width), rows.dtype)
    padded[:n] = rows
    blocks = padded.reshape(-1, BLOCK, width).sum(axis=1)
    if len(blocks) <= BLOCKS:
        return blocks.sum(axis=0, keepdims=True)
    return sum(blocks[i : len(blocks) - BLOCKS + 1 + i] for i in range(BLOCKS))


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Logarithmic inverse document frequency of each slot over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                words = read_words(pc.fill_null(part.column("text"), ""))
                for ids in words.texts(slots(words)):
                    counts[ids] += 1  # once for a slot, however often it is in ``ids``
                texts += part.num_rows
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(counts[used], texts))], names=["slot", "n"]
        )

    counted = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    total, found = 0, np.zeros(SLOTS)
    for row in counted.collect():  # one row for each slot at most
        if row.slot < 0:
            total = row.n
        else:
            found[row.slot] = row.n
    return np.log((total + 1) / (found + 1)) + 0.1


def _partial_sums(sample: DataFrame, weights: np.ndarray, basis: np.ndarray, back: bool) -> np.ndarray:
    """Over all passages, A'(A basis) if ``back``, else the Gram matrix of A basis."""
    scaled = (weights[:, None] * basis).astype(np.float32)

    shape = SLOTS if back else basis.shape[1], basis.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32)
        for batch in batches:
            for part in slices(batch, "text"):
                words = read_words(pc.fill_null(part.column("text"), ""))
                for ids in words.texts(slots(words)):
                    if len(ids):
                        add_passages(total, ids)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["matrix"])

    def add_passages(total: np.ndarray, ids: np.ndarray) -> None:
        passages = passage_sums(scaled[ids])
        passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
        if back:
            # The middle block of a passage stands for it when words are summed.
            of = np.minimum(np.arange(len(ids)) // BLOCK, len(passages) - 1)
            order = np.argsort(ids, kind="stable")
            cut = np.flatnonzero(np.diff(ids[order], prepend=-1))
            total[ids[order][cut]] += np.add.reduceat(passages[of[order]], cut, axis=0)
        else:
            total += passages.T @ passages

    # SAMPLE_TASKS matrices of a fixed size, whatever the number of documents.
    total = np.zeros(shape)
    for row in sample.mapInArrow(run, "matrix binary").collect():
        total += np.frombuffer(row.matrix, np.float32).reshape(shape)
    return weights[:, None] * total if back else total


@dataclass
class LatentIndex:
    """Latent vector of each word slot, weighted and scaled to even dimensions."""

    words: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, items: DataFrame) -> LatentIndex:
        weights = inverse_frequencies(docs)
        ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
        sample = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text").union(items.select("text"))
        sample = materialize(sample).coalesce(SAMPLE_TASKS)
        rng = np.random.default_rng(5)
        start = rng.standard_normal((SLOTS, DIMENSIONS + EXTRA)) / DIMENSIONS**0.5
        basis, _ = np.linalg.qr(_partial_sums(sample, weights, start, back=True))
        values, turn = np.linalg.eigh(_partial_sums(sample, weights, basis, back=False))
        best = np.argsort(-values)[:DIMENSIONS]
        scale = 1 / np.sqrt(np.maximum(values[best], 1e-6 * max(values.max(), 1e-9)))
        return cls((weights[:, None] * (basis @ turn[:, best]) * scale).astype(np.float32))

    def unit(self, sums: np.ndarray) -> np.ndarray:
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def answer_words(item: bytes) -> list[bytes]:
    """Words of the item's last sentence that has at least three; all words if none has."""
    parts = [p.split() for p in _SENTENCE_END.split(item)]
    best = next((p for p in reversed(parts) if len(p) >= 3), item.split())
    return [bare_word(w) for w in best]


def part_starts(n: int) -> list[int]:
    """First words of the parts in which an item of ``n`` words is searched."""
    return [0] if n <= LONGEST else [*range(0, n - PART, STEP), n - PART]


def query_parts(benchmark: DataFrame) -> list[list[tuple[int, bytes]]]:
    """The benchmark, which is the query set, in groups that are searched together."""
    groups: list[list[tuple[int, bytes]]] = []
    held = PARTS_PER_PASS
    for row in benchmark.where("trim(text) <> ''").select("item_id", "text").toLocalIterator():
        text = row.text.encode()
        if held >= PARTS_PER_PASS:
            groups.append([])
            held = 0
        groups[-1].append((row.item_id, text))
        held += len(part_starts(len(text.split())))
    return groups


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id and item_id of each leak, with cosine, share of common words and first word.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Null, empty and blank texts and items leak nothing, and
    repeated rows are searched each. An item is reported once for each row that
    holds it, at its best place.
    """
    docs = docs.select("doc_id", "text")
    index = LatentIndex.fit(docs, benchmark)
    parts = [
        map_texts(docs, "text", leak_finder(index, part), LEAKS.format("leaks")).select(
            "doc_id", F.inline("leaks")
        )
        for part in query_parts(benchmark) or [[]]
    ]
    return functools.reduce(DataFrame.union, parts)


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no item of ``benchmark``."""
    index, name = LatentIndex.fit(docs, benchmark), unused(docs, "leaks")
    for part in query_parts(benchmark):
        found = map_texts(docs, "text", leak_finder(index, part), LEAKS.format(name), keep=True)
        docs = found.where(F.size(name) == 0).drop(name)
    return docs


def leak_finder(index: LatentIndex, items: list[tuple[int, bytes]]):
    """For map_texts: the leaks of ``items`` in each text."""
    read = read_words(pa.array([text.decode() for _, text in items], pa.string()))
    item_slots = list(read.texts(slots(read)))
    parts = [(i, start) for i, ids in enumerate(item_slots) for start in part_starts(len(ids))]
    part_slots = [item_slots[i][start:][: LONGEST if len(item_slots[i]) <= LONGEST else PART] for i, start in parts]
    sums = [index.words[ids].sum(axis=0, keepdims=True) for ids in part_slots]
    queries = index.unit(np.concatenate(sums)).T.copy() if items else np.zeros((index.words.shape[1], 0))
    queries = queries.astype(np.float32)
    wanted = [([bare_word(w) for w in text.split()], answer_words(text)) for _, text in items]
    sizes = np.array([len(ids) for ids in part_slots], np.int64)
    least = (MIN_COSINE * np.sqrt(np.minimum(1, sizes / SHORT_ITEM))).astype(np.float32)
    # The slots of each part, filled up with one that no text has.
    table = np.full((len(parts), int(sizes.max(initial=0))), SLOTS + 1)
    for row, ids in zip(table, part_slots, strict=True):
        row[: len(ids)] = ids
    around = LONGEST // 2
    span = np.arange(BLOCK * BLOCKS + 2 * around)
    margin = np.full(len(span), SLOTS)  # stands before and after each text
    here = np.zeros((PAIRS, SLOTS + 2), bool)

    def possible(cosine: np.ndarray, ids: np.ndarray, start: int) -> Iterator[tuple[int, int, float]]:
        """Candidates of which enough words are near the passage, in whatever order.

        A common subsequence is never longer than that, and one that holds enough
        of a long item holds as much of one of its parts. ``cosine`` has the
        passages from number ``start`` on.
        """
        passages, found = np.nonzero(cosine >= least)
        if not len(found):
            return
        near = cosine[passages, found]
        passages += start
        padded = np.concatenate([margin[:around], ids, margin])
        for cut in range(0, len(found), PAIRS):
            passage, part = passages[cut : cut + PAIRS], found[cut : cut + PAIRS]
            first = np.append(True, passage[1:] != passage[:-1])
            windows = padded[passage[first][:, None] * BLOCK + span]
            marked = np.arange(len(windows))[:, None], windows
            here[marked] = True
            shared = here[(np.cumsum(first) - 1)[:, None], table[part]].sum(axis=1)
            here[marked] = False
            enough = shared >= MIN_COMMON * sizes[part]
            yield from zip(passage[enough].tolist(), part[enough].tolist(), near[cut : cut + PAIRS][enough].tolist())

    def leaks(text: pa.StringScalar, ids: np.ndarray) -> Iterator[tuple]:
        if not len(ids) or not items:
            return
        sums = index.unit(passage_sums(index.words[ids]))
        words: list[bytes] = []
        best: dict[int, tuple] = {}
        compared: set[tuple[int, int]] = set()
        for cut in range(0, len(sums), PASSAGES):
            for passage, part, cosine in possible(sums[cut : cut + PASSAGES] @ queries, ids, cut):
                words = words or text.as_py().encode().split()
                item, offset = parts[part]
                whole, answer = wanted[item]
                begin, slack = passage * BLOCK - offset, len(whole) // 2
                if len(whole) > LONGEST:
                    # Parts that put the item at nearly the same place are one hit.
                    place = item, begin // (slack // 2)
                    if place in compared:
                        continue
                    compared.add(place)
                start = max(0, begin - slack)
                end = max(0, begin + max(len(whole), BLOCK * BLOCKS) + slack)
                near = [bare_word(w) for w in words[start:end]]
                share = common_words(whole, near) / len(whole)
                if share >= MIN_COMMON and common_words(answer, near) >= MIN_ANSWER * len(answer):
                    best[item] = max(best.get(item, (0.0,)), (share, cosine, start))
        for item, (share, near, start) in best.items():
            yield items[item][0], near, share, start

    def work(texts: pa.StringArray) -> list:
        words = read_words(texts)
        names = ("item_id", "cosine", "common", "first_word")
        each = zip(texts, words.texts(slots(words)), strict=True)
        return [[[dict(zip(names, leak)) for leak in leaks(*row)] for row in each]]

    return lambda: work
