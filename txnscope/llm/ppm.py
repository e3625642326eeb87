"""Language-model scores by prediction by partial matching over bytes.

A text is spelled as its words in lower case, each closed by a space, and one
end mark. Every byte is predicted from the ORDER bytes before it, across word
boundaries: if the training texts never continued that context with the byte, the
model escapes to the context one byte shorter, and so on down to none and then to
equal chances. The chance of an escape follows the number of different
continuations (method C), and bytes that a longer context offered are excluded
below it.

A byte and its context make a window. The trie is a set of tables, one for each
context length, grown from the window counts of all training texts; each different
window is priced once, and a text has the sum over all its places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import read_words, slices
from txnscope.workspace import materialize

ORDER = 4
#: The end of a text, as a word and as a byte; no word holds white space.
END = "\n"
#: Frequent words and windows, at most so many, that every task knows; the others are joined.
KNOWN_WORDS, KNOWN_WINDOWS = 200_000, 1_000_000
#: Places of the running text whose windows are in memory together.
PLACES = 4_000_000

#: No UTF-8 text holds this byte.
_MARK = 0xFF
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def running_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte to predict: it and the ORDER bytes before it as one number, and its text.

    The byte to predict is the lowest of the number. Before a text stand spaces.
    """
    closed = pc.binary_join_element_wise(texts.cast(pa.binary()), bytes([32, _MARK]), b"")
    data = np.frombuffer(b"".join(closed.to_pylist()), np.uint8)
    space = _SPACE[data]
    # White space after white space or at the start of a text is no byte of its own.
    drop = space.copy()
    drop[1:] &= space[:-1] | (data[:-1] == _MARK)
    data = np.where(space, np.uint8(32), data)[~drop]
    ends = np.flatnonzero(data == _MARK)
    data[ends] = ord(END)
    starts = np.concatenate([[0], ends[:-1] + 1])
    owner = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=-1))
    for first in range(0, len(data), PLACES):
        last = min(first + PLACES, len(data))
        near = starts[(starts > first - ORDER) & (starts < last)] - first
        window = np.zeros(last - first, np.int64)
        for back in range(ORDER, -1, -1):
            byte = np.full(last - first, 32, np.uint8)
            skip = max(0, back - first)
            byte[skip:] = data[first + skip - back : last - back]
            for k in range(back):
                at = near + k
                byte[at[(at >= 0) & (at < len(byte))]] = 32
            window <<= 8
            window |= byte
        yield window, owner[first:last]


def count_words(docs: DataFrame) -> DataFrame:
    """word, ``n`` (in training texts) and ``total`` (in all) of ``docs`` (text, train)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = read_words(pc.ascii_lower(pc.fill_null(part.column("text"), "")))
                train = np.repeat(part.column("train").to_numpy(zero_copy_only=False), np.diff(words.bounds))
                size = len(words.unique)
                counts = (
                    np.bincount(words.codes, train, size).astype(np.int64),
                    np.bincount(words.codes, minlength=size),
                )
                yield pa.RecordBatch.from_arrays(
                    [words.unique.cast(pa.string()), *map(pa.array, counts)], names=["word", "n", "total"]
                )

    counted = docs.select("text", "train").mapInArrow(run, "word string, n long, total long")
    ends = docs.select(F.lit(END).alias("word"), F.col("train").cast("long").alias("n"), F.lit(1).alias("total"))
    return counted.union(ends).groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def count_windows(docs: DataFrame) -> DataFrame:
    """window, ``n`` (in training texts) and ``total`` (in all) of ``docs`` (text, train)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                train = part.column("train").to_numpy(zero_copy_only=False).astype(np.int64)
                for window, owner in running_windows(pc.ascii_lower(pc.fill_null(part.column("text"), ""))):
                    found, total = np.unique(window << 1 | train[owner], return_counts=True)
                    columns = [found >> 1, total * (found & 1), total]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["window", "n", "total"])

    counted = docs.select("text", "train").mapInArrow(run, "window long, n long, total long")
    return counted.groupBy("window").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def trie(windows: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """For each context length from 0: counts of (context, byte), and of the contexts.

    ``gram`` holds a context and, lowest, the byte after it. A context has the sum
    of its counts, the number of different bytes, and the sum of what these
    bytes count in the context one shorter, which is excluded there.
    """
    grams = [materialize(windows.where("n > 0").select(F.col("window").alias("gram"), "n"))]
    for order in range(ORDER - 1, -1, -1):
        short = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        grams.insert(0, materialize(grams[0].groupBy(short.alias("gram")).agg(F.sum("n").alias("n"))))
    out = []
    for order, table in enumerate(grams):
        if order:
            lower = grams[order - 1].select(F.col("gram").alias("shorter"), F.col("n").alias("below"))
            short = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
            table = table.join(_small(lower, order - 1), short == F.col("shorter"))
        else:
            table = table.withColumn("below", F.lit(0))
        contexts = table.groupBy(F.shiftright("gram", 8).alias("context")).agg(
            F.sum("n").alias("sum"), F.count("*").alias("kinds"), F.sum("below").alias("below")
        )
        out.append((grams[order], materialize(contexts)))
    return out


def _small(table: DataFrame, order: int) -> DataFrame:
    """Contexts of one byte and none have at most 65,536 rows, so every task gets them."""
    return F.broadcast(table) if order <= 1 else table


def window_prices(windows: DataFrame, levels: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``window`` and its log10 probability under the trie."""
    state = windows.select(
        "window", *(F.lit(0.0).alias(c) for c in ("price", "cut", "cut_kinds")), F.lit(False).alias("done")
    )
    for order in range(ORDER, -1, -1):
        grams, contexts = levels[order]
        gram = F.col("window").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        state = state.join(_small(grams, order), gram == F.col("gram"), "left")
        state = state.join(_small(contexts, order), F.shiftright(gram, 8) == F.col("context"), "left")
        left, kinds = F.col("sum") - F.col("cut"), F.col("kinds") - F.col("cut_kinds")
        seen = F.col("n").isNotNull()
        step = (
            F.when(F.col("done") | F.col("sum").isNull(), 0.0)
            .when(seen, F.log10(F.col("n") / (left + kinds)))
            .when(kinds > 0, F.log10(kinds / (left + kinds)))
            .otherwise(0.0)
        )
        state = state.select(
            "window",
            (F.col("price") + step).alias("price"),
            F.coalesce(F.col("below").cast("double"), "cut").alias("cut"),
            F.coalesce(F.col("kinds").cast("double"), "cut_kinds").alias("cut_kinds"),
            (F.col("done") | seen).alias("done"),
        )
    equal = F.when(F.col("done"), 0.0).otherwise(-F.log10(256 - F.col("cut_kinds")))
    return state.select("window", (F.col("price") + equal).alias("price"))


def _cut(counted: DataFrame, room: int) -> int:
    """The power of two from which on at most ``room`` rows have such a total."""
    power = F.floor(F.log2("total")).cast("int").alias("power")
    cut = 1 << 62
    for row in counted.groupBy(power).count().orderBy(F.desc("power")).collect():  # 63 rows at most
        room -= row["count"]
        if room < 0:
            break
        cut = 1 << row.power
    return cut


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text under the byte model and under word counts.

    ``docs`` needs doc_id, text and the boolean ``train``; other columns are
    ignored. The model learns from the texts with ``train`` and scores all. A null
    or empty text is the end mark alone, and repeated rows are scored each. Word
    counts are smoothed by half a count for each known word and one unknown.
    Returns doc_id, train, n_tokens (words and the end), n_known (those in the
    training texts), train_tokens, base_score and score.
    """
    docs = docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train"))
    words = materialize(count_words(docs))
    windows = materialize(count_windows(docs))
    priced = materialize(window_prices(windows.select("window"), trie(windows)).join(windows, "window"))
    sums = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("kinds")).first()
    tokens, scale = sums.n or 0, (sums.n or 0) + 0.5 * (sums.kinds + 1)
    often = words.where(F.col("total") >= _cut(words, KNOWN_WORDS)).collect()
    known = {r.word: i for i, r in enumerate(often)}
    counts = np.array([r.n for r in often], np.int64)
    table = priced.where(F.col("total") >= _cut(priced, KNOWN_WINDOWS)).select("window", "price").toArrow()
    table = table.sort_by("window")
    # The last entry is no window, so that every search ends at one.
    usual = np.append(table.column("window").to_numpy(), np.int64(-1))
    prices = np.append(table.column("price").to_numpy(), 0.0)

    def price(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Summed prices of the usual windows of each text, and its other windows."""
        total, rest = np.zeros(len(texts)), []
        for window, owner in running_windows(texts):
            at = np.searchsorted(usual[:-1], window)
            here = usual[at] == window
            total += np.bincount(owner, np.where(here, prices[at], 0.0), len(texts))
            rest.append((owner[~here], window[~here]))
        owner, window = (np.concatenate(c) for c in zip(*rest, strict=True))
        by = np.searchsorted(owner, np.arange(len(texts) + 1))
        return total, pa.ListArray.from_arrays(pa.array(by, pa.int32()), pa.array(window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.log10((counts + 0.5) / scale)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.ascii_lower(pc.fill_null(part.column("text"), ""))
                read, (priced_here, unusual) = read_words(texts), price(texts)
                found = np.array([known.get(w, -1) for w in read.unique.to_pylist()], np.int64)[read.codes]
                owner = np.repeat(np.arange(part.num_rows), np.diff(read.bounds))
                here = found >= 0

                def total(values: np.ndarray, owner=owner[here], n=part.num_rows) -> pa.Array:
                    return pa.array(np.bincount(owner, values, n))

                at = found[here]
                rare, times = np.unique(
                    owner[~here] * len(read.unique) + read.codes[~here], return_counts=True
                )
                by = np.searchsorted(rare // max(1, len(read.unique)), np.arange(part.num_rows + 1))
                entries = pa.StructArray.from_arrays(
                    [read.unique.take(pa.array(rare % max(1, len(read.unique)))), pa.array(times)], ["word", "times"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("train"), part.column("row"),
                        pa.array(np.diff(read.bounds)),
                        total(counts[at] > 0), total(base[at]), pa.array(priced_here),
                        pa.ListArray.from_arrays(pa.array(by, pa.int32()), entries), unusual,
                    ],
                    names=["doc_id", "train", "row", "words", "known", "base", "price", "rare", "unusual"],
                )

    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    kind = numbered.schema["doc_id"].dataType.simpleString()
    parts = materialize(
        numbered.mapInArrow(
            run,
            f"doc_id {kind}, train boolean, row long, words long, known double, base double, price double, "
            "rare array<struct<word: string, times: long>>, unusual array<long>",
        )
    )
    rest = parts.select("row", F.inline("rare")).join(words, "word")
    rest = rest.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((F.col("n") + 0.5) / F.lit(scale))).alias("more_base"),
    )
    others = parts.select("row", F.explode("unusual").alias("window")).join(priced, "window")
    others = others.groupBy("row").agg(F.sum("price").alias("more_price"))
    end = words.where(F.col("word") == END).first()
    ended = end.n if end else 0
    end_base = math.log10((ended + 0.5) / scale)

    def both(name: str, last: float):
        return F.col(name) + F.coalesce(f"more_{name}", F.lit(0)) + F.lit(last)

    parts = parts.drop("rare", "unusual").join(rest, "row", "left").join(others, "row", "left")
    return parts.select(
        "doc_id",
        "train",
        (F.col("words") + 1).alias("n_tokens"),
        both("known", int(ended > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        both("base", end_base).alias("base_score"),
        both("price", 0.0).alias("score"),
    )
