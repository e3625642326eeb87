"""Periodic runs of words, found with a dictionary of basic factors.

The dictionary names every sequence of 1, 2, 4, 8, ... words of a text, equal
sequences with equal names. Where a sequence occurs again within twice its
length, the occurrences follow each other in arithmetic progressions, and their
difference is proposed as a period. Each proposal is extended both ways with the
dictionary itself, from its longest sequences down, and equal results are merged.

Sequences that occur once are left out of the longer lengths, so prose is done
after a few of them, and only text that does repeat is followed further. A whole
batch of texts is named at once; words of different texts never share a name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnscope.llm.text import map_texts, read_words

#: A run has at least so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
RUNS = "runs array<struct<start: long, length: long, period: long>>, n_words long, kept string"


@dataclass
class Factors:
    """All sequences of ``length`` words: a name at each place, -1 where one occurs once."""

    length: int
    names: np.ndarray


def name_factors(places: np.ndarray, keys: np.ndarray, length: int, n: int) -> tuple[Factors, np.ndarray, np.ndarray]:
    """The factors with the given keys, the places that have a successor, and how far it is.

    ``places`` ascend; the successor is the next place with the same key.
    """
    order = np.argsort(keys, kind="stable")
    ranked, where = keys[order], places[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(keys) + 1, bool)
    again[1:-1] = same
    again = again[1:] | again[:-1]  # equal to the one before or after it
    names = np.full(n + 1, -1, np.int32)
    names[where[again]] = np.cumsum(np.append(True, ~same))[again] if len(keys) else 0
    return Factors(length, names), where[:-1][same], (where[1:] - where[:-1])[same]


def common_length(factors: list[Factors], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words are equal from places ``a`` and ``b`` > ``a`` on, or before them."""
    found = np.zeros(len(a), np.int64)
    for level in reversed(factors):
        left, right = (a - found - level.length, b - found - level.length) if back else (a + found, b + found)
        names = level.names[np.clip(left, 0, None)]
        other = level.names[np.minimum(right, len(level.names) - 1)]
        found += level.length * ((left >= 0) & (names >= 0) & (names == other))
    return found


def periodic_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all maximal runs, by start and then period.

    ``words`` numbers the words of several texts in a row, ``text`` says which
    text each belongs to. The period of a run is its smallest.
    """
    n = len(words)
    if not n:
        return np.zeros((0, 3), np.int64)
    factors: list[Factors] = []
    proposed = [np.zeros((2, 0), np.int64)]
    places, length = np.arange(n), 1
    keys = text.astype(np.int64) * (int(words.max()) + 1) + words
    while len(places):
        level, at, step = name_factors(places, keys, length, n)
        factors.append(level)
        near = step <= 2 * length
        steps = np.zeros(n, np.int64)
        steps[at[near]] = step[near]
        # The first of neighbouring progressions with one difference stands for all.
        heads = np.flatnonzero(steps)
        before = np.where(heads > 0, steps[heads - 1], 0)
        heads = heads[before != steps[heads]]
        proposed.append(np.stack([heads, steps[heads]]))
        places = np.flatnonzero(level.names[:n] >= 0)
        places = places[places + length < n]
        places = places[level.names[places + length] >= 0]
        keys = level.names[places].astype(np.int64) << 32 | level.names[places + length]
        length *= 2
    start, period = np.concatenate(proposed, axis=1)
    end = start + period + common_length(factors, start, start + period, back=False)
    start = start - common_length(factors, start, start + period, back=True)
    size = end - start
    good = size >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    return np.unique(np.stack([start, size, period], axis=1)[good], axis=0)


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` words whether a run holds it after the run's first period."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edge[:-1]) > 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each text, and the text with one period left of each.

    A run is a stretch of words in which every word equals the one ``period``
    places before it, with the smallest such period, at least MIN_WORDS long and
    MIN_PERIODS periods, and that no neighbouring word continues. ``docs`` needs
    doc_id and text; other columns are ignored, repeated rows are read each, and
    null, empty and blank texts have no words and no runs. Returns doc_id, runs
    (start in words, length, period; by start, then period), n_words and
    ``kept``, the words that no run holds after its first period, joined by one
    space.
    """

    def work(texts: pa.StringArray) -> list:
        words = read_words(texts)
        sizes = np.diff(words.bounds)
        runs = periodic_runs(words.codes, np.repeat(np.arange(len(sizes)), sizes))
        again = repeated_words(runs, len(words.codes))
        first = np.searchsorted(runs[:, 0], words.bounds)
        found, kept = [], []
        for i, text in enumerate(texts.to_pylist()):
            start, end = words.bounds[i : i + 2]
            rows = runs[first[i] : first[i + 1]] - [start, 0, 0]
            found.append([dict(zip(("start", "length", "period"), row)) for row in rows.tolist()])
            split = text.encode().split()
            if len(rows):
                split = [split[k] for k in np.flatnonzero(~again[start:end]).tolist()]
            kept.append(b" ".join(split).decode())
        return [found, sizes, kept]

    return map_texts(docs.select("doc_id", "text"), "text", lambda: work, RUNS)
