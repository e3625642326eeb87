"""External induced sorting of suffixes with their common prefixes.

A suffix is of the smaller kind if it is less than the one after it, else of the
larger kind. Suffixes of the smaller kind behind a larger one are the seeds. They
are named by the symbols up to the next seed, the names make a text of at most
half the length, and sorting that in the same way puts the seeds in order. From
them all other suffixes are induced: the sorted suffixes are taken in order, and
each hands the one before it on to the bucket of its first symbol, first the
larger kind upwards, then the smaller kind downwards.

The buckets are a priority queue: what is handed on never lies before what is
being taken, and arrives in order. It holds tuples of a suffix and its common
prefix with its neighbour, and moves them to disk beyond a limit. A batch of
suffixes is handed on at once. Orders and common prefixes are right up to
``depth`` symbols, which is all that a search for repeats of that length needs.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

#: Names that are sorted without another round of induction.
BASE = 2_000_000
#: Bytes of tuples that a queue holds in memory.
QUEUE_BYTES = 96_000_000

Tuples = tuple[np.ndarray, np.ndarray]  # suffixes; common prefix of each with the one before it


class Buckets:
    """A queue of tuples for each first symbol, on disk from ``limit`` bytes on.

    The file belongs to the task that opened it and has no name, so it is gone
    with the task, as Spark's own spill files are.
    """

    def __init__(self, limit: int) -> None:
        self.limit, self.held, self.file = limit, 0, None
        self.parts: dict[int, list[Tuples]] = defaultdict(list)
        self.spilled: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def push(self, symbol: int, suffixes: np.ndarray, common: np.ndarray) -> None:
        self.parts[symbol].append((suffixes, common))
        self.held += suffixes.nbytes + common.nbytes
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        if self.file is None:
            local = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
            self.file = tempfile.TemporaryFile(dir=local if os.path.isdir(local) else None)
        self.file.seek(0, os.SEEK_END)
        for symbol, parts in self.parts.items():
            suffixes, common = _joined(parts)
            self.spilled[symbol].append((self.file.tell(), len(suffixes)))
            self.file.write(suffixes.tobytes() + common.tobytes())
        self.parts.clear()
        self.held = 0

    def pop(self, symbol: int) -> Tuples:
        """All tuples of ``symbol`` in the order they came."""
        out = []
        for place, n in self.spilled.pop(symbol, ()):
            self.file.seek(place)
            out.append((np.frombuffer(self.file.read(4 * n), np.int32), np.frombuffer(self.file.read(2 * n), np.int16)))
        held = self.parts.pop(symbol, [])
        self.held -= sum(s.nbytes + c.nbytes for s, c in held)
        return _joined(out + held)


def _joined(parts: list[Tuples]) -> Tuples:
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.zeros(0, np.int32), np.zeros(0, np.int16)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def smaller_kind(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is less than the next; the last symbol is the smallest and unique."""
    n = len(text)
    place = np.arange(n - 1, dtype=np.int32)
    place[text[:-1] == text[1:]] = n - 1
    decides = np.minimum.accumulate(place[::-1])[::-1]
    return np.append(text[decides] < text[np.minimum(decides + 1, n - 1)], True)


def _words(text: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, int]:
    """The next symbols from each place in one number, zeros behind the end, and how many they are."""
    wide = 8 if text.itemsize == 1 else 2
    padded = np.concatenate([text, np.zeros(wide, text.dtype)])
    rows = np.lib.stride_tricks.as_strided(padded, (len(text), wide), (text.itemsize,) * 2)[places]
    if wide == 8:
        return np.ascontiguousarray(rows).view(">u8").ravel().astype(np.uint64), wide
    return rows[:, 0].astype(np.uint64) << np.uint64(32) | rows[:, 1].astype(np.uint64), wide


def _filled(word: np.ndarray, left: np.ndarray, wide: int) -> np.ndarray:
    """``word`` with the highest value where no symbols are ``left``."""
    bits = 64 // wide
    fill = np.array([(1 << bits * (wide - k)) - 1 for k in range(wide + 1)], np.uint64)
    return word | fill[np.clip(left, 0, wide)]


def _starts(new: np.ndarray) -> np.ndarray:
    """For each place the last one at which ``new`` is set; it is set at the first."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def name_seeds(text: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """A number for each seed by its symbols up to the next seed, in their order."""
    left = np.append(np.diff(seeds) + 1, 1)
    word, wide = _words(text, seeds)
    word = _filled(word, left, wide)
    order = np.argsort(word)
    ranked = word[order]
    rank = np.empty(len(seeds), np.int64)
    rank[order] = _starts(np.append(True, ranked[1:] != ranked[:-1]))
    done = wide
    # Where no seed ended inside the word, the next symbols decide; a shorter name is the larger.
    active = np.flatnonzero(left >= done)
    while len(active) and done < depth:
        word, _ = _words(text, np.minimum(seeds[active] + done, len(text) - 1))
        word = _filled(word, left[active] - done, wide)
        order = np.lexsort((word, rank[active]))
        old, ranked = rank[active][order], word[order]
        group = np.append(True, old[1:] != old[:-1])
        part = group | np.append(True, ranked[1:] != ranked[:-1])
        rank[active[order]] = old + _starts(part) - _starts(group)
        done += wide
        active = active[left[active] >= done]
    present = np.zeros(len(seeds), np.int32)
    present[rank] = 1
    return (np.cumsum(present, dtype=np.int32) - 1)[rank]


def sort_names(names: np.ndarray, depth: int) -> Tuples:
    """The order of the suffixes of ``names`` by longer and longer names, without induction."""
    n = len(names)
    bits = n.bit_length()
    joined = 63 // bits
    levels, length = [(1, names)], 1
    rank, order = names, None
    while order is None or (length < depth and rank.max() < n - 1):
        key = np.zeros(n, np.int64)
        for i in range(joined):
            key <<= bits
            key[: max(0, n - i * length)] |= rank[i * length :]
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
        length *= joined
        levels.append((length, rank))
    common = np.zeros(n, np.int64)
    left, right = order[:-1], order[1:]
    for length, rank in reversed(levels):
        for _ in range(joined - 1):
            a, b = (np.minimum(p + common[1:], n - 1) for p in (left, right))
            common[1:] += length * ((rank[a] == rank[b]) & (a != b))
    return order.astype(np.int32), np.minimum(common, depth).astype(np.int16)


def _common_symbols(text: np.ndarray, a: np.ndarray, b: np.ndarray, found: np.ndarray, depth: int) -> np.ndarray:
    """How many symbols are equal from places ``a`` and ``b`` on, given that ``found`` are; ``depth`` or more count alike."""
    found, last = found.astype(np.int64), len(text) - 1
    active = np.flatnonzero(found < depth)
    while len(active):
        left, wide = _words(text, np.minimum(a[active] + found[active], last))
        right, _ = _words(text, np.minimum(b[active] + found[active], last))
        differ = left ^ right
        bits = 64 // wide
        same = sum((differ < np.uint64(1 << bits * k)).astype(np.int64) for k in range(1, wide)) + (differ == 0)
        found[active] += same
        active = active[same == wide]
        active = active[found[active] < depth]
    return found


def sort_seeds(text: np.ndarray, seeds: np.ndarray, depth: int, base: int, limit: int) -> Tuples:
    """The seeds in order, each with its common prefix with the one before."""
    names = name_seeds(text, seeds, depth)
    # A name stands for two symbols at least, of which the last is the next name's first.
    if len(names) <= base:
        order, common = sort_names(names, depth // 2 + 2)
    else:
        order, common = sorted_suffixes(names, depth // 2 + 2, base, limit)
    # What equal names cover, and then what the first different ones share.
    before = seeds[np.append(order[:1], order[:-1])]
    covered = seeds[np.minimum(order + common, len(seeds) - 1)] - seeds[order]
    covered[0] = depth
    shared = _common_symbols(text, seeds[order], before, covered, depth)
    shared[0] = 0
    return seeds[order].astype(np.int32), np.minimum(shared, depth).astype(np.int16)


class Induction:
    """Hands suffixes on to the buckets of the symbols before them."""

    def __init__(self, text: np.ndarray, small: np.ndarray, kind: bool, depth: int, limit: int) -> None:
        self.text, self.small, self.kind, self.depth = text, small, kind, depth
        self.buckets = Buckets(limit)
        # Least common prefix since a symbol was last handed a suffix of this bucket.
        self.least = np.zeros(int(text.max()) + 1, np.int16)
        self.touched = np.zeros(0, np.int64)

    def next_bucket(self) -> None:
        """Suffixes with different first symbols have nothing in common."""
        self.least[self.touched] = 0
        self.touched = self.touched[:0]

    def hand_on(self, suffixes: np.ndarray, common: np.ndarray) -> None:
        """``suffixes`` as they are taken; ``common`` is each one's prefix with the one taken before."""
        before = suffixes - 1
        to = np.flatnonzero((suffixes > 0) & (self.small[before] == self.kind))
        lowest = common.min()
        if not len(to):
            self.least[self.touched] = np.minimum(self.least[self.touched], lowest)
            return
        symbols = self.text[before[to]]
        order = np.argsort(symbols, kind="stable")
        symbols, to = symbols[order].astype(np.int64), to[order]
        first = np.append(True, symbols[1:] != symbols[:-1])
        heads = np.flatnonzero(first)
        since = np.append(0, to[:-1] + 1)
        since[first] = 0
        ranges = np.stack([since, to + 1], axis=1).ravel()
        padded = np.append(common, np.int16(self.depth))
        least = np.minimum.reduceat(padded, ranges)[::2]
        least[heads] = np.minimum(least[heads], self.least[symbols[heads]])
        shared = np.minimum(least + 1, self.depth).astype(np.int16)
        found, ends = symbols[heads], np.append(heads[1:], len(to))
        self.least[self.touched] = np.minimum(self.least[self.touched], lowest)
        # After the last of each symbol; the padding stands where nothing follows.
        tails = np.stack([to[ends - 1] + 1, np.full(len(ends), len(common))], axis=1)
        tails[:, 1] += tails[:, 0] == tails[:, 1]
        self.least[found] = np.minimum.reduceat(np.append(padded, padded[-1]), tails.ravel())[::2]
        self.touched = np.union1d(self.touched, found)
        handed = before[to]
        for symbol, a, b in zip(found.tolist(), heads.tolist(), ends.tolist(), strict=True):
            self.buckets.push(symbol, handed[a:b], shared[a:b])


def _border(text: np.ndarray, a: int, b: int, depth: int) -> int:
    """Common prefix of two suffixes of different kind: the shorter run of their first symbol."""
    runs = []
    for place in (a, b):
        other = np.flatnonzero(text[place : place + depth] != text[place])
        runs.append(int(other[0]) if len(other) else depth)
    return min(runs)


def induce(text: np.ndarray, depth: int, base: int, limit: int) -> Iterator[Tuples]:
    """The sorted suffixes of ``text`` from the last to the first, in parts.

    With each comes its common prefix with the one given before it.
    """
    small = smaller_kind(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    seeds, shared = sort_seeds(text, seeds, depth, base, limit)
    symbols = np.flatnonzero(np.bincount(text))
    bounds = np.searchsorted(text[seeds], np.append(symbols, symbols[-1] + 1)).tolist()
    up, larger = Induction(text, small, False, depth, limit), Buckets(limit)
    for symbol, a, b in zip(symbols.tolist(), bounds[:-1], bounds[1:], strict=True):
        up.next_bucket()
        last = None
        while len((now := up.buckets.pop(symbol))[0]):
            larger.push(symbol, *now)
            up.hand_on(*now)
            last = int(now[0][-1])
        if a < b:
            common = shared[a:b].copy()
            common[0] = 0 if last is None else _border(text, last, int(seeds[a]), depth)
            up.hand_on(seeds[a:b], common)
    down = Induction(text, small, True, depth, limit)
    for symbol in symbols[::-1].tolist():
        down.next_bucket()
        last = None
        while len((now := down.buckets.pop(symbol))[0]):
            if last is None:
                now = now[0], np.append(np.int16(0), now[1][1:])
            yield now
            down.hand_on(*now)
            last = int(now[0][-1])
        suffixes, common = larger.pop(symbol)
        if len(suffixes):
            suffixes = suffixes[::-1]
            top = 0 if last is None else _border(text, int(suffixes[0]), last, depth)
            common = np.append(np.int16(top), common[:0:-1])
            yield suffixes, common
            down.hand_on(suffixes, common)
    yield np.array([len(text) - 1], np.int32), np.zeros(1, np.int16)


def sorted_suffixes(text: np.ndarray, depth: int, base: int = BASE, limit: int = QUEUE_BYTES) -> Tuples:
    """All suffixes of ``text`` in order, each with its common prefix with the one before.

    The last symbol must be 0 and stand nowhere else.
    """
    if len(text) < 3:
        return np.arange(len(text) - 1, -1, -1, dtype=np.int32), np.zeros(len(text), np.int16)
    suffixes, common = _joined(list(induce(text, depth, base, limit)))
    return suffixes[::-1].copy(), np.append(np.int16(0), common[:0:-1])


def repeated_places(text: np.ndarray, depth: int, base: int = BASE, limit: int = QUEUE_BYTES) -> np.ndarray:
    """For each place whether its next ``depth`` symbols also start elsewhere."""
    out = np.zeros(len(text), bool)
    if len(text) < 3:
        return out
    previous = None
    for suffixes, common in induce(text, depth, base, limit):
        same = common >= depth
        out[suffixes[same]] = True
        out[suffixes[:-1][same[1:]]] = True
        if same[0] and previous is not None:
            out[previous] = True
        previous = suffixes[-1]
    return out
