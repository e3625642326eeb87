"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the words of a text and their stems. Words that name a
group of people often stand in toxic texts, so a plain model learns to punish
every neutral mention. Here each labelled text with such a term is also read
with the term swapped for another of its set, and training penalises the squared
difference of the two scores: what matters is what is said, not about whom.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import map_texts, slices, unused

#: Labelled texts that the model learns from, at most: those with the smallest id hashes.
SAMPLE_LABELS = 20_000
MAX_FEATURES, MIN_TEXTS, MIN_Z = 10_000, 5, 4.5
SWAP_PENALTY, WEIGHT_PENALTY = 1.0, 1e-4
STEMS = (4, 5)

#: Terms that can stand for each other without changing whether a text is toxic.
IDENTITY_SETS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer", "heterosexual"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals", "natives"),
    ("disabled", "blind", "deaf", "autistic"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("schwule", "lesben"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_NEXT = {t: s[(i + 1) % len(s)] for s in IDENTITY_SETS for i, t in enumerate(s)}
_WORD = re.compile(r"[^\W_]+")


def features(words: set[str]) -> set[str]:
    """The words and their stems, each marked with its length."""
    out = set(words)
    for n in STEMS:
        out.update([w[:n] + "*" for w in words if len(w) > n])
    return out


def words_of(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def swapped(words: set[str]) -> set[str] | None:
    """``words`` with every identity term replaced by the next of its set; None without any."""
    terms = words & _NEXT.keys()
    return (words - terms) | {_NEXT[t] for t in terms} if terms else None


@dataclass
class ToxicityModel:
    """Weights of the features that tell toxic texts apart, and a constant."""

    bias: float = -20.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str) -> float:
        found = features(words_of(text)) & self.weights.keys()
        logit = self.bias + math.fsum(self.weights[f] for f in found)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


def _association(sample: DataFrame) -> DataFrame:
    """Texts and toxic texts for each feature, counted in the tasks before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        toxic: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = zip(part.column("text").to_pylist(), part.column("toxic").to_pylist())
                for text, label in rows:
                    found = features(words_of(text or ""))
                    total.update(found)
                    if label:
                        toxic.update(found)
        names = list(total)
        for i in range(0, len(names), 50_000):
            part = names[i : i + 50_000]
            counts = [[c[f] for f in part] for c in (total, toxic)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), *(pa.array(c, pa.int64()) for c in counts)],
                names=["feature", "texts", "toxic"],
            )

    counted = sample.select("text", "toxic").mapInArrow(
        run, "feature string, texts long, toxic long"
    )
    return counted.groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))


def _select(counts: DataFrame, toxic: int, other: int) -> list[str]:
    """The features whose share differs most surely between toxic and other texts."""
    a, b = F.col("toxic") + 0.5, F.col("texts") - F.col("toxic") + 0.5
    odds = F.log(a / (toxic + 1 - a)) - F.log(b / (other + 1 - b))
    z = F.abs(odds / F.sqrt(1 / a + 1 / b))
    best = counts.where((F.col("texts") >= MIN_TEXTS) & (z >= MIN_Z)).orderBy(F.desc(z), "feature")
    return [r.feature for r in best.limit(MAX_FEATURES).select("feature").collect()]


def _fit(rows: list, n: int, steps: int = 400) -> np.ndarray:
    """Weights and, last, the constant, by gradient steps over all rows."""

    def matrix(lists: list[list[int]]):
        size = np.fromiter(map(len, lists), np.int64, len(lists))
        at = np.fromiter((i for x in lists for i in x), np.int64, int(size.sum()))
        return at, np.repeat(np.arange(len(lists)), size), len(lists)

    def logits(w, m):
        return np.bincount(m[1], w[m[0]], m[2]) + w[-1]

    label = np.array([r.toxic for r in rows], float)
    plain = matrix([r.found for r in rows])
    pairs = [r for r in rows if r.swapped is not None]
    first, second = matrix([r.found for r in pairs]), matrix([r.swapped for r in pairs])
    w = np.zeros(n + 1)
    w[-1] = math.log((label.sum() + 1) / (len(label) - label.sum() + 1))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-logits(w, plain))) - label) / len(label)
        g = np.bincount(plain[0], error[plain[1]], n + 1)
        g[-1] = error.sum()
        if pairs:
            gap = 2 * SWAP_PENALTY * (logits(w, first) - logits(w, second)) / len(label)
            g += np.bincount(first[0], gap[first[1]], n + 1)
            g -= np.bincount(second[0], gap[second[1]], n + 1)
        g[:-1] += WEIGHT_PENALTY * w[:-1]
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) labelled in ``labels`` (doc_id, toxic).

    At most SAMPLE_LABELS labelled texts are used. Rows without a label or a
    match are ignored. Without toxic or without other texts the model rates
    every text as not toxic.
    """
    labelled = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    picked = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_LABELS)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    total = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not total.n or not 0 < total.toxic < total.n:
        return ToxicityModel()
    chosen = _select(_association(sample), total.toxic, total.n - total.toxic)
    index = {f: i for i, f in enumerate(chosen)}

    def make():
        def numbers(words: set[str] | None) -> list[int] | None:
            return None if words is None else sorted(index[f] for f in features(words) & index.keys())

        def work(texts: pa.StringArray) -> list:
            words = [words_of(t) for t in texts.to_pylist()]
            return [[numbers(w) for w in words], [numbers(swapped(w)) for w in words]]

        return work

    read = map_texts(sample, "text", make, "found array<int>, swapped array<int>")
    rows = sorted(read.drop("doc_id").collect(), key=repr)
    weights = _fit(rows, len(chosen))
    found = {f: float(x) for f, x in zip(chosen, weights, strict=False) if abs(x) > 1e-3}
    return ToxicityModel(float(weights[-1]), found)


def _scorer(model: ToxicityModel):
    return lambda: lambda texts: [[model.score(t) for t in texts.to_pylist()]]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` in place of ``text``: how likely the whole text is toxic, 0 to 1.

    A column that is called so already gives way. A null or empty text has the
    score that the constant alone gives. Repeated rows are scored each.
    """
    return map_texts(docs.drop("score"), "text", _scorer(model), "score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``threshold``."""
    score = unused(docs, "score")
    scored = map_texts(docs, "text", _scorer(model), f"{score} double", keep=True)
    return scored.where(F.col(score) < threshold).drop(score)
