"""Quality rules: word statistics and compression bands.

Text that repeats itself compresses far better than prose, and encoded or
random data hardly at all. Short texts compress less because the frame and the
first occurrence of each string weigh more, so the accepted band of the ratio
(compressed bytes / bytes) depends on the length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import map_texts, read_words

LEVEL = 3
#: From this many bytes on: smallest and largest accepted ratio of a text or chunk.
BANDS = (
    (0, 0.0, 9.0),
    (64, 0.40, 1.30),
    (128, 0.38, 1.10),
    (256, 0.37, 0.95),
    (512, 0.36, 0.85),
    (1024, 0.35, 0.75),
    (4096, 0.33, 0.72),
    (16384, 0.30, 0.70),
    (131072, 0.25, 0.70),
)
#: A text is judged in chunks of so many bytes, the last one as long as it is, and
#: rejected when more than this share of its bytes is in chunks outside their band.
CHUNK_BYTES, MAX_BAD_SHARE = 4096, 0.2

SYMBOLS = "#*$%&|<>"
MIN_WORDS, REPEAT_WORDS, MAX_REPEATED_PERCENT = 20, 8, 30


def repeated_words(ids: np.ndarray, window: int = REPEAT_WORDS) -> int:
    """Words that stand in a ``window``-word sequence found twice or more in ``ids``.

    ``ids`` are numbers that stand for the words.
    """
    n = len(ids) - window + 1
    if n < 2:
        return 0
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    key = np.zeros(n, np.uint64)
    for i in range(window):
        key = key * np.uint64(0xD6E8FEB86659FD93) + mixed[i : i + n]
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    if not len(same):
        return 0
    a, b = order[same], order[same + 1]
    equal = np.ones(len(a), bool)
    for i in range(window):  # equal keys are compared word by word
        equal &= ids[a + i] == ids[b + i]
    edge = np.zeros(len(ids) + 1, np.int64)
    starts = np.unique(np.concatenate([a[equal], b[equal]]))
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edge[:-1])))


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def in_band(ratio: float, size: int) -> bool:
    """Whether ``size`` bytes may compress to ``ratio``."""
    low, high = next(b[1:] for b in reversed(BANDS) if size >= b[0])
    return low <= ratio <= high


def within_bands(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its bytes in chunks outside their band, and the verdict."""
    if not data:
        return 1.0, 0.0, True
    ratio = len(compressor.compress(data)) / len(data)
    good = in_band(ratio, len(data))
    if len(data) <= CHUNK_BYTES:  # the text is its only chunk
        return ratio, float(not good), good
    view, bad = memoryview(data), 0
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = view[start : start + CHUNK_BYTES]
        if not in_band(len(compressor.compress(chunk)) / len(chunk), len(chunk)):
            bad += len(chunk)
    share = bad / len(data)
    return ratio, share, good and share <= MAX_BAD_SHARE


def quality_rules(docs: DataFrame) -> DataFrame:
    """Word statistics, base rules and compression verdict of each whole text.

    ``docs`` needs doc_id and text; other columns are ignored and repeated rows
    are judged each. A null text has no words and so fails the base rules, as
    an empty one does. Returns doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, ratio and bad_chunks.
    """

    def make():
        compressor = zstandard.ZstdCompressor(level=LEVEL)

        def judge(text: str, words: np.ndarray) -> tuple:
            spaces = sum(map(text.count, " \t\n\v\f\r"))
            return (
                len(words),
                len(text) - spaces,
                sum(map(text.count, SYMBOLS)),
                repeated_lines(text),
                repeated_words(words),
                *within_bands(text.encode(), compressor),
            )

        def work(texts: pa.StringArray) -> list:
            words = read_words(texts)
            return list(zip(*map(judge, texts.to_pylist(), words.texts(words.codes)), strict=True))

        return work

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, ratio double, bad_chunks double, in_band boolean"
    )
    judged = map_texts(docs.select("doc_id", "text"), "text", make, fields)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"),
        "ratio", "bad_chunks",
    )
