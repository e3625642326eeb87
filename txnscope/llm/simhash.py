"""SimHash fingerprints and near-duplicate groups by multi-index hashing.

Two fingerprints that differ in at most ``distance`` bits must be close in one
of a few segments: the allowed differences cannot all exceed the radii given to
the segments. So every fingerprint enumerates the small Hamming ball around each
of its segments and fetches the fingerprints with such a segment from the
table; the complete distance decides. Equal fingerprints are one row here,
however many documents share them.

Near copies of one text crowd together. They are first joined by a midpoint:
fingerprints with a common neighbour at one bit are at most two bits apart, so
one minimum over the neighbours links a crowd without comparing its pairs. Only
pairs from different groups are then searched.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import lower_ascii, map_texts
from txnscope.workspace import materialize

SEED = 42
BITS = 64


def fingerprint(text: str, shingle: int) -> int:
    """Signed 64-bit SimHash over the ``shingle``-word sequences of ``text``; 0 without words.

    A bit is 1 if it is set in more than half of the sequences' XXH64 values.
    """
    words = lower_ascii(text.encode()).split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    found = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, stops)])
    ones = _bit_counts(np.frombuffer(found, ">u8").astype(np.uint64))
    packed = np.packbits(2 * ones > n, bitorder="little").view(np.uint64)
    return int(packed.view(np.int64)[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of ``hashes`` have each bit set, lowest first.

    Eight bits at a time are counted in the bytes of one number, which holds for
    255 rows; such sums are then added up.
    """
    cuts = np.arange(0, len(hashes), 255)
    lanes = np.uint64(0x0101010101010101)
    ones = np.empty((8, 8), np.int64)  # byte, bit in the byte
    for i in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(i) & lanes, cuts)
        ones[:, i] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return ones.ravel()


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and ``fingerprint`` (signed long) of each whole text; a null text has no words."""

    def make():
        return lambda texts: [[fingerprint(t, shingle) for t in texts.to_pylist()]]

    return map_texts(docs.select("doc_id", "text"), "text", make, "fingerprint long")


def segments(distance: int) -> list[tuple[int, int, int]]:
    """(first bit, bits, radius) of three segments such that every pair is close in one.

    With radii r, a pair that is close in no segment differs in sum(r + 1) bits
    at least, so sum(r + 1) = distance + 1 is enough.
    """
    wide = [22, 21, 21]
    radius = [(distance + 1) // 3 + (i >= 3 - (distance + 1) % 3) - 1 for i in range(3)]
    return [(sum(wide[:i]), wide[i], r) for i, r in enumerate(radius) if r >= 0]


def _masks(bits: int, radius: int) -> list[int]:
    """Every value of ``bits`` bits with at most ``radius`` of them set."""
    ball = {0}
    for _ in range(radius):
        ball |= {m | 1 << i for m in ball for i in range(bits)}
    return sorted(ball)


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v - (1 << 64) if v >> 63 else v).cast("long") for v in values])


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` (node, label) with the smallest label that ``edges`` (a, b) reach from each.

    Each round gives a node the smallest label among its neighbours, and then
    moves whole groups that so far had one label to their best new one; the
    number of rounds follows the logarithm of the longest chain. Every round is
    written to the shared folder, so a lost executor repeats one round at most.
    """
    both = materialize(edges.union(edges.select("b", "a")).distinct())
    current = materialize(nodes.select("node", "label"))
    while True:
        seen = both.join(current, both.b == current.node).groupBy("a").agg(F.min("label").alias("near"))
        hop = current.join(seen, current.node == seen.a, "left").select(
            "node", "label", F.least("label", "near").alias("best")
        )
        hop = materialize(hop)
        moved = hop.where("best < label").groupBy("label").agg(F.min("best").alias("to"))
        moved = materialize(moved)
        if moved.isEmpty():
            return current
        # Labels that move to a label that moves too follow it at once.
        for _ in range(2):
            onward = moved.select(F.col("label").alias("via"), F.col("to").alias("end"))
            moved = moved.join(onward, F.col("to") == F.col("via"), "left").select(
                "label", F.coalesce("end", "to").alias("to")
            )
        current = materialize(
            hop.join(moved, "label", "left").select("node", F.coalesce("to", "label").alias("label"))
        )


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each document's SimHash and its near-duplicate group.

    ``docs`` needs doc_id and text; other columns are ignored and repeated rows
    are returned each. Texts whose fingerprints differ in at most ``distance``
    bits are linked; null and empty texts have fingerprint 0 and are linked like
    any other. Returns doc_id, fingerprint (signed long) and component_id, the
    smallest doc_id reachable over links.
    """
    marked = materialize(fingerprints(docs, shingle))
    nodes = materialize(
        marked.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("label"))
    )
    labels = components(nodes, links(nodes, distance)) if distance else nodes
    named = labels.select(F.col("node").alias("fingerprint"), F.col("label").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs``, all columns, with one document of each near-duplicate group.

    The document with the smallest doc_id stays, one row of it if the id is
    repeated. Rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicates(docs, shingle, distance)
    first = groups.where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.where("doc_id is null").unionByName(kept)


def crowds(nodes: DataFrame) -> DataFrame:
    """Edges (a, b) that join all fingerprints with a common neighbour at one bit."""
    ball = _longs([0, *(1 << i for i in range(BITS))])
    # One small file may hold all fingerprints; each becomes 65 rows in its task.
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = nodes.repartition(tasks, "node")
    around = nodes.select("node", F.explode(ball).alias("mask")).select(
        "node", F.expr("node ^ mask").alias("middle")
    )
    first = around.groupBy("middle").agg(F.min("node").alias("a"), F.max("node").alias("z"))
    first = first.where("a < z").select("middle", "a")
    return around.join(first, "middle").where("a < node").select("a", F.col("node").alias("b")).distinct()


def _ball(piece: Column, key: Column, masks: Column) -> Column:
    """``key`` and those near it for which this side asks.

    Of two segments that differ, the one without the lowest differing bit asks.
    """
    asked = F.filter(masks, lambda m: piece.bitwiseAND(m.bitwiseAND(-m)) == 0)
    return F.transform(asked, lambda m: key.bitwiseXOR(m))


def links(nodes: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect exactly what pairs within ``distance`` bits connect."""
    edges = None
    close = nodes.select("node", F.col("node").alias("crowd"))
    if distance >= 2:
        edges = materialize(crowds(nodes))
        centre = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("centre"))
        # Who has the same centre is linked to it, and so to each other.
        close = nodes.join(centre, "node", "left").select(
            "node", F.coalesce("centre", "node").alias("crowd")
        )
        close = materialize(close)
    probes, table = [], []
    for number, (first, bits, radius) in enumerate(segments(distance)):
        piece = F.shiftrightunsigned("node", first).bitwiseAND(F.lit((1 << bits) - 1))
        key = piece.bitwiseOR(F.lit(number << 60))
        table.append(F.array(key))
        probes.append(_ball(piece, key, _longs(_masks(bits, radius))))
    asking = close.select(F.col("node").alias("a"), F.col("crowd").alias("ca"), F.explode(F.concat(*probes)).alias("key"))
    stored = close.select(F.col("node").alias("b"), F.col("crowd").alias("cb"), F.explode(F.concat(*table)).alias("key"))
    found = asking.join(stored, "key").where((F.bit_count(F.expr("a ^ b")) <= distance) & (F.col("ca") != F.col("cb")))
    # One pair for each two crowds connects them.
    found = found.groupBy("ca", "cb").agg(F.min(F.struct("a", "b")).alias("e")).select("e.a", "e.b")
    return found if edges is None else edges.union(found)
