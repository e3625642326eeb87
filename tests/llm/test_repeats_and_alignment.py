"""Periodic runs, repeated byte strings and token alignment against plain versions, on made-up rows."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from txnscope.llm import alignment, periodic, queries, substrings, suffixes

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCS = "text string, runs string, doc_id long, score double"


def plain_runs(words):
    """(start, length, period) of every maximal run, period by period."""
    found, n = [], len(words)
    for p in range(1, n // 4 + 1):
        if sum(a == b for a, b in zip(words, words[p:])) < 3 * p:
            continue
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            size, run = i + p - start, words[start : i + p]
            if size >= max(6, 4 * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                found.append((start, size, p))
            i += i == start or i + p < n
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    words = [rng.randrange(rng.randrange(1, 5)) for _ in range(rng.randrange(30))]
    period = [rng.randrange(3) for _ in range(rng.randrange(1, 9))]
    return words[:9] + (period * 12)[: rng.randrange(70)] + words[9:]


def test_runs_of_many_texts_at_once():
    rng = random.Random(1)
    for _ in range(300):
        texts = [repetitive_words(rng) for _ in range(rng.randrange(1, 5))]
        sizes = [len(t) for t in texts]
        flat = np.array([w for t in texts for w in t], np.int64)
        got = periodic.periodic_runs(flat, np.repeat(np.arange(len(texts)), sizes))
        offsets = np.cumsum([0, *sizes])
        want = [(s + o, n, p) for t, o in zip(texts, offsets) for s, n, p in plain_runs(t)]
        assert [tuple(r) for r in got.tolist()] == want


@pytest.fixture(scope="module")
def rows():
    """Odd texts, repeated rows, one id with two texts, copies, long repeats and a very long text."""
    rng = random.Random(7)
    prose = [" ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(n)) for n in (300, 200, 150, 3000)]
    texts = [None, "", " \n\t ", "word", "a b " * 40, "- " * 900, "x" * 1000, prose[0], prose[0], prose[0] + "é",
             "é" * 450, prose[1] + prose[2][:450], "ü" + prose[2], "<|endoftext|> a  b ", "a▁b", prose[3]]
    rows = [(t, "clash", i, 1.0) for i, t in enumerate(texts)]
    return [*rows, rows[9], (prose[1], "clash", 9, 1.0), ("no id " + prose[2], "clash", None, 1.0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_collapsed_runs_and_their_digests(docs, rows):
    want, digests = [], []
    for text, _, doc_id, _ in rows:
        words = (text or "").encode().split()
        found = plain_runs(words)
        again = {i for s, n, p in found for i in range(s + p, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in again)
        want.append((doc_id, found, len(words), kept.decode()))
        best = max(found, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in found)
        milli = 1000 * best[1] // best[2] if found else None
        hashes = (hashlib.sha256(x).hexdigest() for x in (lines.encode(), kept))
        digests.append((doc_id, len(found), *best, milli, *hashes))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.n_words, r.kept) for r in periodic.collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sorted(map(tuple, queries.run_digests(docs).collect()), key=str) == sorted(digests, key=str)


def test_sorted_suffixes_and_common_prefixes():
    """With queues of a few bytes and no names sorted directly, all goes through disk and recursion."""
    rng = random.Random(5)
    for base, limit in [(1, 1), (1, 1 << 30), (1 << 30, 50), (3, 1)] * 40:
        text = [rng.randrange(1, rng.randrange(2, 6)) for _ in range(rng.randrange(60))]
        text = (text + text[:20]) * rng.randrange(1, 3) + [0]
        depth = rng.choice([2, 5, 9, 400])
        for kind in (np.uint8, np.int32):
            order, common = suffixes.sorted_suffixes(np.array(text, kind), depth, base, limit)
            assert sorted(order.tolist()) == list(range(len(text)))
            pairs = zip(order[:-1].tolist(), order[1:].tolist(), common[1:].tolist())
            for a, b, n in pairs:
                assert text[a : a + depth] <= text[b : b + depth]
                assert n == len(os.path.commonprefix([text[a : a + depth], text[b : b + depth]]))


def test_repeated_strings_go(docs, rows):
    texts = [(i, (t or "").encode()) for t, _, i, _ in rows]
    seen = collections.Counter(t[k : k + 400] for _, t in set(texts) for k in range(len(t) - 399))
    want = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if seen[t[k : k + 400]] > 1:
                gone[k : k + 400] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) > 0).sum())
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want.append((i, len(t), int(gone.sum()), spans, kept))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.remove_repeated_strings(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_shards_of_any_size_agree(spark):
    rng = random.Random(2)
    shared = bytes(rng.randrange(65, 70) for _ in range(90))
    texts = [(k % 3, k, 0, 0, 40, shared[k : k + 50] + bytes(rng.randrange(65, 70) for _ in range(29))) for k in range(30)]
    table = spark.createDataFrame(texts, "anchor long, doc_id long, version long, first long, count long, bytes binary")
    found = [
        sorted((r.doc_id, r.first + i) for r in substrings.repeated_in_shards(table, 40, size).collect() for i in range(r["count"]))
        for size in (1, 1 << 30)
    ]
    groups = collections.Counter((t[0], t[-1][k : k + 40]) for t in texts for k in range(40))
    want = sorted((t[1], k) for t in texts for k in range(40) if groups[t[0], t[-1][k : k + 40]] > 1)
    assert found[0] == want and set(want) <= set(found[1])


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_alignment(docs, rows):
    paths = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    aligner = alignment.Aligner(*paths)
    want, holders = {}, collections.Counter()
    for number, (text, _, doc_id, _) in enumerate(rows):
        a = aligner.a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = aligner.b.encode(text or "")
        parts = [[aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]]
        if not text or any(b"".join(p) != b" " + text.encode() for p in parts):
            want[number] = (doc_id, 0, 0, "", [])
            continue
        ends = [np.cumsum([len(t) for t in p]).tolist() for p in parts]
        common = sorted(set(ends[0]) & set(ends[1]))
        cuts = [[0] + [e.index(c) + 1 for c in common] for e in ends]
        groups = [
            f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:m]))}"
            for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])
        ]
        starts = [[0, *e[:-1]] for e in ends]
        first, links = 0, []
        for x, start, end in zip(a, starts[0], ends[0]):
            while ends[1][first] <= start:
                first += 1
            k = first
            while k < len(b) and starts[1][k] < end:
                links.append((x, b[k]))
                k += 1
        want[number] = (doc_id, len(a), len(b), ";".join(groups), links)
        holders.update(set(links))
    most = collections.defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    expected = [
        (i, n_a, n_b, len(g.split(";")) if g else 0, len(links), g,
         sum(holders[p] == most[p[0]] for p in links), sum(holders[p] for p in links))
        for i, n_a, n_b, g, links in want.values()
    ]
    stored = alignment.materialize(alignment.align_texts(docs, *paths))
    got = alignment.count_links(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_pieces_are_encoded_a_few_at_a_time():
    aligner = alignment.Aligner(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    pieces, library, sizes = [f"w{i}" for i in range(4500)], aligner.a, []

    class Counted:
        def encode_batch_fast(self, some, **options):
            sizes.append(len(some))
            return library.encode_batch_fast(some, **options)

    aligner.a = Counted()
    coded = aligner.encode(pieces)
    assert max(sizes) <= 2000 and sum(sizes) == len(coded) == 4500
    assert [coded[i] for i in (0, 1999, 2000, 4499)] == [aligner.encode([pieces[i]])[0] for i in (0, 1999, 2000, 4499)]


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert periodic.collapse_runs(none).count() == 0
    assert substrings.remove_repeated_strings(none).count() == 0
    if TOKENIZERS:
        paths = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
        assert alignment.count_links(alignment.materialize(alignment.align_texts(none, *paths))).count() == 0
