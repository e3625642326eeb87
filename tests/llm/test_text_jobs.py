"""The text jobs against plain versions of what they compute, on rows made up for the tests."""

import base64
import collections
import functools
import itertools
import math
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from txnscope.llm import (
    compression,
    contamination,
    html_text,
    packing,
    ppm,
    repeats,
    secret_spans,
    simhash,
    token_counts,
    toxicity,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCS = "doc_id long, text string, word string, score double"


def prose(rng, n, size=400):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % size}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd texts, copies, near copies, shared passages and one very long text."""
    rng = random.Random(3)
    long = prose(rng, 300)
    shared = prose(rng, 70)
    texts = [None, "", "  \n\t ", "one", "Two words", long, long, long + " more", long.upper(),
             "é ñ\xa0ü " * 30, shared, "start " + shared, shared + " end " + shared, "x " * 200]
    texts += [f"{prose(rng, 90)} {shared} {prose(rng, 40)}" for _ in range(4)]
    texts += [prose(rng, rng.randrange(1, 400)) for _ in range(30)] + [prose(rng, 20_000)]
    return [(i, t, "clash", 1.0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(text):
    return (text or "").encode().split()


def lowered(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()


def test_near_duplicate_groups_equal_all_pairs(docs, rows):
    def plain(text):
        w = lowered(text)
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t, *_ in rows}
    label = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == label


def test_links_connect_fingerprints_at_every_distance(spark):
    rng = random.Random(1)
    start = [rng.getrandbits(64) for _ in range(40)]
    near = [x ^ sum(1 << b for b in rng.sample(range(64), d)) for x in start for d in (1, 3, 4, 5)]
    values = [v - (1 << 64) if v >> 63 else v for v in {*start, *near}]
    nodes = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "node long, label long")
    got = simhash.components(nodes, simhash.links(nodes, 4)).collect()
    label = dict(nodes.collect())
    for _ in range(6):
        for a, b in itertools.combinations(values, 2):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                label[a] = label[b] = min(label[a], label[b])
    assert {r.node: r.label for r in got} == label


def test_repeated_passages_equal_a_search_of_all_windows(docs, rows):
    first = {}
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    want = {}
    for i, text, *_ in rows:
        w = words(text)
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert got == want and sum(v[1] for v in want.values()) > 1000


def test_byte_model_equals_a_plain_trie(docs, rows, monkeypatch):
    monkeypatch.setattr(ppm, "KNOWN_WORDS", 20)
    monkeypatch.setattr(ppm, "KNOWN_WINDOWS", 300)
    monkeypatch.setattr(ppm, "PLACES", 1000)
    split = {i: [*lowered(t), b"\n"] for i, t, *_ in rows}
    train = {i for i in split if i % 3}
    count = collections.Counter(w for i in train for w in split[i])
    contexts = collections.defaultdict(collections.Counter)

    def spelled(text):
        data = b"    " + b" ".join(text)
        return [(data[i - 4 : i], data[i]) for i in range(4, len(data))]

    for i in train:
        for context, byte in spelled(split[i]):
            for k in range(5):
                contexts[context[4 - k :]][byte] += 1

    @functools.cache
    def chance(context, byte):
        out, excluded = 1.0, set()
        for k in range(4, -1, -1):
            left = {b: n for b, n in contexts.get(context[4 - k :], {}).items() if b not in excluded}
            if not left:
                continue
            total = sum(left.values()) + len(left)
            if byte in left:
                return out * left[byte] / total
            out *= len(left) / total
            excluded |= left.keys()
        return out / (256 - len(excluded))

    assert math.isclose(sum(chance(b"  w1", b) for b in range(256)), 1)
    tokens, scale = sum(count.values()), sum(count.values()) + 0.5 * (len(count) + 1)
    got = ppm.score_texts(docs.withColumn("train", F.col("doc_id") % 3 != 0)).collect()
    assert len(got) == len(rows)
    for r in got:
        w = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(count[x] > 0 for x in w), tokens)
        assert math.isclose(r.base_score, sum(math.log10((count[x] + 0.5) / scale) for x in w), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(chance(*s)) for s in spelled(w)), rel_tol=1e-9)


def test_byte_model_prefers_the_usual_word_order(spark):
    fluent = "the bank settles every payment in the order of arrival"
    shuffled = "arrival payment of the settles in order bank every the"
    table = [*((i, fluent, True) for i in range(20)), (90, fluent, False), (91, shuffled, False)]
    got = {r.doc_id: r for r in ppm.score_texts(spark.createDataFrame(table, "doc_id long, text string, train boolean")).collect()}
    assert math.isclose(got[90].base_score, got[91].base_score)
    assert got[90].score > got[91].score + 1


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_token_counts_equal_the_library(docs, rows):
    odd = ["a  b", " \n  x\n\n y  ", "a\xa0 b\x1c  c", "q <|endoftext|> x", "don't  we'll 's ‘é’\tq\r\n z ", "你好 世界 ，ok", "x\n"]
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    counter = token_counts.TokenCounter(path)
    assert counter.count(pa.array(odd)).tolist() == counter.merged(odd)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, 1024).collect()}
    texts = [t or "" for _, t, *_ in rows]
    assert [got[i] for i, *_ in rows] == list(zip([len(t.encode()) for t in texts], counter.merged(texts)))


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_packed_pieces_give_every_document_back(docs, rows):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, end=2, length=256).collect()
    library = packing.WordTokens(path).tokenizer
    texts, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(texts[p.doc_id]) == p.start
        texts[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text, *_ in rows:
        assert texts[i] == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_packed_ids_are_the_tokenizers_and_parts_of_words_are_encoded_once():
    words = packing.WordTokens(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    rng = random.Random(5)
    # Words made up for the test, with capitals, contractions, accents and special strings.
    letters = "abSTRe''vLd09.,!?-<|>éÉßİıĀŸŽÀ×÷µªΣς\u0301\x07中"
    made = ["".join(rng.choices(letters, k=rng.randrange(1, 12))) for _ in range(20_000)]
    made += ["x<|endoftext|>y", "<|startoftext|>", "<|ENDOFTEXT|>"]
    texts = made + [" ".join(rng.choices(made, k=9)) for _ in range(2_000)] + ["", " \n"]
    ids, bounds = words.encode(pa.array(texts), 2)
    coded = words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for start, end, e in zip(bounds[:-1], bounds[1:], coded, strict=True):
        assert ids[start:end].tolist() == [*e.ids, 2]

    words.ids.clear()
    words.encode(pa.array(["Grün, (grün) GRÜN! grün's grün7"]), 2)
    assert sorted(words.ids) == sorted([",", "(", ")", "!", "'s", "7", "grün"])


def test_hilbert_neighbours_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_word_statistics_equal_a_plain_count(docs, rows):
    got = {r.doc_id: r for r in compression.quality_rules(docs).collect()}
    for i, text, *_ in rows:
        w = words(text)
        seen = collections.Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {j for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(w), len(again))
        assert got[i].word_chars == sum(len(x.decode()) for x in w)
        assert got[i].base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
    assert compression.repeated_lines("a\n\n a\na\n\nb\na") == 2
    noise = random.Random(0).randbytes(9000).decode("latin-1")
    plain = "".join(random.Random(1).choices("etaoin shrdlu", k=9000))
    verdict = [compression.within_bands(t.encode(), compression.zstandard.ZstdCompressor())[2] for t in (noise, plain, "ab " * 3000)]
    assert verdict == [False, True, False]


def test_the_last_chunk_of_a_text_is_judged_too():
    rng = random.Random(2)
    compressor = compression.zstandard.ZstdCompressor(level=compression.LEVEL)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    vocabulary = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(700)]
    plain = " ".join(rng.choices(vocabulary, k=4000)).encode()
    # Encoded random data made up for the test.
    junk = base64.b64encode(rng.randbytes(3060))
    for full in (1, 2):
        size = full * compression.CHUNK_BYTES
        assert compression.within_bands(plain[: size + 4080], compressor)[1:] == (0.0, True)
        ratio, bad, kept = compression.within_bands(plain[:size] + junk, compressor)
        assert compression.in_band(ratio, size + 4080)
        assert (bad, kept) == (4080 / (size + 4080), False)


def test_secrets_by_pattern_and_by_network(docs):
    # Made-up credentials.
    text = 'é password = "hunter22" AKIA' + "A1" * 10 + " token: abc x 0123456789abcdef01234567 api_key=short"
    spans = secret_spans.pattern_spans(text)
    assert [s[0] for s in spans] == ["assign", "access", "hex"] and text[slice(*spans[1][1:])].startswith("AKIA")
    assert secret_spans.redacted(text, spans).count("[secret]") == 3
    rng = np.random.default_rng(0)
    secrets = secret_spans.made_secrets(rng, 900)
    plain = [f"see-page-{i}-of-the-report.html" for i in range(300)] + [f"www.host{i}.example.com/news/today" for i in range(300)]
    label = lambda strings, y: [(secret_spans.windows(f"go to {s} now", 6, 6 + len(s))[0], y) for s in strings]
    net = secret_spans.train(label(secrets[:600], 1) + label(plain[::2], 0))
    found = secret_spans.find_spans([f"go to {s} now" for s in secrets[600:] + plain[1::2]], net)
    hits = [bool(f) for f in found]
    assert np.mean(hits[:300]) > 0.9 and np.mean(hits[300:]) < 0.05
    assert secret_spans.secret_spans(docs, net).count() == docs.count()
    assert secret_spans.train([]) is None


def test_every_long_run_is_a_candidate_for_the_network():
    # Made-up credentials.
    half, rest, letters = "0123456789abcdef" * 2, ".Zk3vQp9LmX7tRw2B", "qWzRtYpLkJhGfDsX"
    text = f"use {half}{rest} or {letters}, not password = {letters}{half} nor short"
    found = secret_spans.candidates(text, secret_spans.pattern_spans(text))
    assert [text[slice(*c)] for c in found] == [rest, letters]
    assert [secret_spans.whole_run(text, *c) for c in found] == [False, True]


def test_toxicity_ignores_who_is_named(spark):
    rng = random.Random(5)
    # Made-up labelled texts: the insult decides, but one group is named mostly in toxic ones.
    rows = []
    for i in range(1200):
        toxic = i % 4 == 0
        group = "muslims" if rng.random() < (0.8 if toxic else 0.1) else "christians"
        rows.append((i, f"{prose(rng, 30)} {group} {'vilest' if toxic and i % 8 else ''} {prose(rng, 9)}", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert model.score("such vilest words") > 0.5 > model.score("w1 w2 muslims w3")
    assert abs(model.score("muslims came") - model.score("christians came")) < 0.1
    empty = toxicity.train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))
    assert empty.score("") < 0.01
    assert toxicity.drop_toxic(table, model).columns == table.columns


def test_leaks_are_found_also_when_reworded(spark):
    rng = random.Random(8)

    def text(n):
        return " ".join(f"w{rng.choice((rng.randrange(20), rng.randrange(3000)))}" for _ in range(n))

    items = [(i, f"{text(30)}. {text(8)}.") for i in range(12)] + [(99, None), (98, " ")]
    texts = [text(300) for _ in range(150)]
    for i in range(12):
        w = items[i][1].split()
        if i % 2:
            w[5], w[17], w[25] = "other", "new", "words"
        texts[i * 3] = f"{texts[i * 3]} {' '.join(w)} {texts[40 + i]}"
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i * 3, i) for i in range(12)}
    assert contamination.drop_leaking(docs, benchmark).count() == docs.count() - 12
    assert contamination.common_words([b"a", b"b", b"c", b"a"], [b"b", b"a", b"a"]) == 2


def test_leaks_of_any_length_are_found(spark):
    """Made-up items of 20 to 1200 words, verbatim and with a quarter of the words replaced."""
    rng = random.Random(4)

    def text(n):
        return " ".join(f"w{rng.choice((rng.randrange(40), rng.randrange(4000)))}" for _ in range(n))

    sizes, copies = (20, 60, 150, 300, 600, 1200), 10
    items = [(k, f"{text(n - 6)}. {text(6)}.") for k, n in enumerate(n for n in sizes for _ in range(copies))]
    texts = []
    for number, (_, item) in enumerate(items):
        words = item.split()
        for place in rng.sample(range(len(words) - 6), len(words) // 4):
            words[place] = text(1)
        texts += [(2 * number, f"{text(90)} {item} {text(90)}"), (2 * number + 1, f"{text(rng.randrange(200))} {' '.join(words)} {text(50)}")]
    others = [(10_000 + i, text(rng.randrange(100, 3000))) for i in range(60)]
    docs = spark.createDataFrame(texts + others, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found <= {(2 * i + k, i) for i in range(len(items)) for k in (0, 1)}
    for k in (0, 1):
        for first in range(0, len(items), copies):
            assert sum((2 * i + k, i) in found for i in range(first, first + copies)) >= 0.9 * copies


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style><script>x='</p>'</script></head><body><nav><a href=x>Menu</a></nav>"
        "<div class='cookie-notice'>We use cookies.</div><div class=post><h2>Title here</h2><p>First &amp; long   text,\n with <b>bold</b> words."
        "<p>Second, also long text; with marks.</div><div id=comments><p>I like it, really.</div><footer>&copy; x</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, "v", None), (3, "w", "<p>open <b"), (4, "x", "a < b")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got[1].split("\n")[-2:] == ["First & long text, with bold words.", "Second, also long text; with marks."]
    assert "Menu" not in got[1] and "cookies" not in got[1] and "like" not in got[1]
    assert (got[2], got[3], got[4]) == ("", "open", "a < b")


def test_path_scores_find_the_story_beside_article_tags():
    story = "<p>" + "Banks settle payments in batches, and each batch is checked twice; sums are compared. " * 5 + "</p>"
    cards = "<article><h2><a href=x>Read about cards</a></h2></article>" * 4
    text = html_text.main_text(f"<body>{cards}<div class=story><h1>How it works</h1>{story * 3}</div></body>")
    assert text.startswith("How it works\nBanks") and text.count("\n") == 3 and "cards" not in text
    links = "<ul><li><a href=x>Other news</a><li><a href=y>More of it</a></ul>"
    text = html_text.main_text(f"<article><h1>How it works</h1>{story * 3}{links}</article>")
    assert text.startswith("How it works\nBanks") and text.count("\n") == 3


def test_long_text_stays_under_any_class_name():
    story = "<p>" + "Banks settle payments in batches, and each batch is checked twice; sums are compared. " * 5 + "</p>"
    text = html_text.main_text(
        "<div class='sidebar'>Buy a phone today, it is cheap.</div><div class='content no-sidebar'><article>"
        f"<header class='entry-header'><h1>How it works</h1></header>{story * 3}"
        f"<section id='related-work'><h2>Earlier work</h2>{story * 2}</section></article></div>"
    )
    lines = text.split("\n")
    assert len(lines) == 7 and (lines[0], lines[4]) == ("How it works", "Earlier work")


STORY = "<p>" + "Banks settle payments in batches, and each batch is checked twice; sums are compared. " * 5 + "</p>"


@pytest.mark.parametrize("size", [300, 600, 1200])
@pytest.mark.parametrize(
    "element", ["<div id='comments'>{}</div>", "<footer>{}</footer>", "<div class='cookie-notice'>{}</div>", "<form>{}</form>"]
)
def test_length_frees_no_boilerplate(element, size):
    rest = element.format("<p>" + ("I like this, really; it is fine. " * 40)[:size] + "</p>")
    for page in (f"<article><h1>How it works</h1>{STORY * 3}</article>{rest}", f"<div><h2>How it works</h2>{STORY * 3}</div>{rest}"):
        lines = html_text.main_text(f"<body>{page}</body>").split("\n")
        assert len(lines) == 4 and "like" not in " ".join(lines)


def test_whole_text_of_an_article():
    """Short blocks stay, nothing splits a line but blocks, and attributes are read as browsers do."""
    text = html_text.main_text(
        f"<article><h1>Title</h1>{STORY}<pre>x = 1</pre><table><tr><td>5<td>Cat</table>{STORY}"
        "<p data-t=it's>One<img src=x>two<br>three <script>x</script>four. <button>Buy</button>End.</p>"
        "<p title=\"5\" tall\">Last one.</p></article>"
    )
    lines = text.split("\n")
    assert lines[0] == "Title" and lines[2:5] == ["x = 1", "5", "Cat"]
    assert lines[6:] == ["One two three four. End.", "Last one."]
    page = f"<form id=page><ul class=menu><li><a href=x>Home</a></ul><h2>Title</h2>{STORY * 2}</form>"
    assert html_text.main_text(page).startswith("Title\nBanks")


def test_broken_markup_takes_time_in_proportion():
    pages = ["<div>word " * 8000, "<p class='a'>words</p>" * 15_000 + "<p class='x>end", "<a b=\"" * 40_000, "<div>" * 8000 + "</b></p>" * 8000]
    start = time.process_time()
    for page in pages:
        html_text.main_text(page)
    assert time.process_time() - start < 4


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert ppm.score_texts(none.withColumn("train", F.lit(True))).isEmpty()
    assert compression.quality_rules(none).isEmpty()
    assert contamination.find_leaks(none, none.select(F.col("doc_id").alias("item_id"), "text")).isEmpty()
    assert secret_spans.labelled_findings(none) == []
    if TOKENIZERS:
        assert packing.pack_documents(none, os.path.join(TOKENIZERS, "word_bpe_49k.json"), end=2).isEmpty()
