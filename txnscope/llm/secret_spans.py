"""Secret scan: fixed patterns plus a character network over every other candidate.

The patterns find assignments (``password = ...``), access key ids and long
hexadecimal strings. Any other run of token characters that is long enough is a
candidate, and so is what a pattern leaves of a run; a small convolutional network in numpy reads the
candidate with the characters around it and says how likely it is a secret.

The network learns from labelled findings: pattern matches are secrets, other
candidates are not, and random strings of common key alphabets add to the
secrets. Half of the secrets are shown behind a neighbour's context, so that the
string itself counts and not only the word before it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import map_texts, unused

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "model")
MIN_ASSIGNED, MIN_CANDIDATE = 6, 16

_RUN = re.compile(rf"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{{{MIN_CANDIDATE},}}")

BEFORE, BODY, AFTER = 20, 40, 8
WIDTH = BEFORE + BODY + AFTER
#: Documents from which findings are taken, and findings of each label, at most.
SAMPLE_DOCUMENTS, SAMPLE_FINDINGS = 20_000, 4_000
RECALL = 0.98

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, ordered by start and kind."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [
            ("assign", *m.span())
            for m in ASSIGN.finditer(text)
            if m.end(1) - m.start(1) >= MIN_ASSIGNED
        ]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """Runs of token characters without the spans of ``taken``, which are ordered by start."""
    out, done, i = [], 0, 0
    for run in _RUN.finditer(text):
        start, end = max(run.start(), done), run.end()
        while i < len(taken) and taken[i][1] < end:
            if taken[i][1] - start >= MIN_CANDIDATE:
                out.append((start, taken[i][1]))
            done = max(done, taken[i][2])
            start = max(start, done)
            i += 1
        if end - start >= MIN_CANDIDATE:
            out.append((start, end))
    return out


def whole_run(text: str, start: int, end: int) -> bool:
    """Whether a candidate is a run of its own, not what a pattern left of one."""
    run = _RUN.match(text, start)
    return run is not None and run.end() == end


def windows(text: str, start: int, end: int) -> list[str]:
    """The candidate with its context; a long one in overlapping parts, each with it."""
    before = text[max(0, start - BEFORE) : start].rjust(BEFORE)
    after = text[end : end + AFTER].ljust(AFTER)
    last = max(start, end - BODY)
    starts = [*range(start, last, BODY // 2), last]
    return [before + text[s : min(s + BODY, end)].ljust(BODY) + after for s in starts]


def encode(strings: list[str]) -> np.ndarray:
    """Character codes, everything beyond ASCII as one code."""
    points = np.array(strings, dtype=f"<U{WIDTH}").view(np.uint32).reshape(-1, WIDTH)
    return np.minimum(points, 127).astype(np.uint8)


@dataclass
class CharNetwork:
    """Embedding, one convolution, pooling by maximum and mean, one logit."""

    embed: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    head: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    SPAN = 5

    @classmethod
    def fresh(cls, rng: np.random.Generator, dims: int = 8, filters: int = 24) -> CharNetwork:
        return cls(
            rng.normal(0, 0.5, (128, dims)).astype(np.float32),
            rng.normal(0, (cls.SPAN * dims) ** -0.5, (cls.SPAN * dims, filters)).astype(np.float32),
            np.zeros(filters, np.float32),
            np.zeros(2 * filters + 1, np.float32),
        )

    def _forward(self, codes: np.ndarray):
        x = self.embed[codes]
        places = WIDTH - self.SPAN + 1
        patches = np.concatenate([x[:, i : i + places] for i in range(self.SPAN)], axis=2)
        act = np.maximum(patches @ self.kernel + self.bias, 0)
        top = act.argmax(axis=1)
        pooled = np.concatenate(
            [act.max(axis=1), act.mean(axis=1), np.ones((len(codes), 1), np.float32)], axis=1
        )
        return patches, act, top, pooled, pooled @ self.head

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._forward(codes[i : i + 512])[-1] for i in range(0, len(codes), 512)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        patches, act, top, pooled, logit = self._forward(codes)
        n, places, filters = act.shape
        error = (1 / (1 + np.exp(-logit)) - labels) / n
        back = error[:, None] * self.head[None, :-1]
        d_act = np.repeat(back[:, None, filters:] / places, places, axis=1)
        rows, cols = np.arange(n)[:, None], np.arange(filters)[None, :]
        d_act[rows, top, cols] += back[:, :filters]
        d_act *= act > 0
        d_patches = d_act @ self.kernel.T
        d_embed = np.zeros_like(self.embed)
        dims = self.embed.shape[1]
        for i in range(self.SPAN):
            part = d_patches[:, :, i * dims : (i + 1) * dims]
            np.add.at(d_embed, codes[:, i : i + places], part)
        d_kernel = np.tensordot(patches, d_act, axes=([0, 1], [0, 1]))
        return [d_embed, d_kernel, d_act.sum(axis=(0, 1)), pooled.T @ error]

    def probability(self, codes: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-(a * self.logits(codes) + b)))


def _platt(logit: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make the sigmoid of the logits match the labels' rates."""
    a, b = 1.0, 0.0
    target = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / ((1 - label).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-(a * logit + b)))
        w = p * (1 - p) + 1e-9
        grad = np.array([((p - target) * logit).sum(), (p - target).sum()])
        hess = np.array([[(w * logit**2).sum(), (w * logit).sum()], [(w * logit).sum(), w.sum()]])
        a, b = np.array([a, b]) - np.linalg.solve(hess + 1e-3 * np.eye(2), grad)
    return float(a), float(b)


def train(findings: list[tuple[str, int]], seed: int = 7, epochs: int = 10) -> CharNetwork | None:
    """Fit, calibrate and set the threshold; None when one of the labels is missing.

    A third of the findings is kept aside. On it the logits are scaled to
    probabilities, and the threshold is the highest that still finds the share
    RECALL of the secrets.
    """
    labels = np.array([y for _, y in findings], np.float32)
    if len(set(labels.tolist())) < 2:
        return None
    rng = np.random.default_rng(seed)
    codes = encode([s for s, _ in findings])
    order = rng.permutation(len(codes))
    aside = np.zeros(len(codes), bool)
    aside[order[::3]] = True
    fit = np.flatnonzero(~aside)
    net = CharNetwork.fresh(rng)
    params = [net.embed, net.kernel, net.bias, net.head]
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(fit), max(1, len(fit) // 64)):
            step += 1
            for p, g, m, v in zip(
                params, net.gradients(codes[part], labels[part]), first, second, strict=True
            ):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    logit, label = net.logits(codes[aside]).astype(np.float64), labels[aside]
    if len(set(label.tolist())) == 2:
        net.scale = _platt(logit, label)
        secret = np.sort(net.probability(codes[aside])[label == 1])
        net.threshold = float(secret[int((1 - RECALL) * len(secret))])
    return net


def made_secrets(rng: np.random.Generator, n: int) -> list[str]:
    """Random strings over the alphabets of common keys, short ones more often: they are harder to tell."""
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = ("0123456789abcdef", lower + lower.upper() + digits, lower.upper() + digits,
                 lower + lower.upper() + digits + "+/", lower + digits)
    out = []
    for i in range(n):
        chars = list(alphabets[i % len(alphabets)])
        out.append("".join(rng.choice(chars, int(MIN_CANDIDATE * 3 ** rng.random()))))
    return out


def labelled_findings(docs: DataFrame, seed: int = 7) -> list[tuple[str, int]]:
    """Windows with label 1 (secret) or 0 from a bounded sample of ``docs``.

    The sample is the SAMPLE_DOCUMENTS documents with the smallest id hashes,
    and of their findings at most SAMPLE_FINDINGS of each label.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    ids = docs.select("doc_id").distinct().orderBy(order, "doc_id").limit(SAMPLE_DOCUMENTS)

    def make():
        def one(text: str) -> list[dict]:
            taken = pattern_spans(text)
            found = []
            for kind, start, end in taken:
                if kind == "assign":
                    start = ASSIGN.match(text, start).start(1)
                found.append({"window": windows(text, start, end)[0], "label": 1})
            # The rest of a run beside a secret may be secret too, so it has no label.
            plain = [c for c in candidates(text, taken) if whole_run(text, *c)]
            found += [{"window": windows(text, *c)[0], "label": 0} for c in plain]
            return found

        return lambda texts: [[one(t) for t in texts.to_pylist()]]

    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    found = map_texts(sample, "text", make, "found array<struct<window: string, label: int>>")
    rows = found.select("doc_id", F.posexplode("found").alias("place", "f"))
    rows = rows.select("doc_id", "place", "f.window", "f.label")
    rng = np.random.default_rng(seed)
    by_label = []
    for label in (0, 1):
        part = rows.where(F.col("label") == label)
        part = part.orderBy(F.xxhash64("window"), "window").limit(SAMPLE_FINDINGS)
        by_label.append([r.window for r in part.select("window").collect()])
    plain, secret = by_label
    if not plain:
        return []
    swap = [
        plain[int(rng.integers(len(plain)))][:BEFORE] + w[BEFORE:] if i % 2 else w
        for i, w in enumerate(secret)
    ]
    for s in made_secrets(rng, max(1000, len(plain))):
        near = plain[int(rng.integers(len(plain)))]
        swap.append(near[:BEFORE] + s[:BODY].ljust(BODY) + near[BEFORE + BODY :])
    return [(w, 0) for w in plain] + [(w, 1) for w in swap]


def find_spans(texts: list[str], net: CharNetwork | None) -> list[list[Span]]:
    """All spans of each text: pattern matches, and candidates that the network accepts."""
    out = [pattern_spans(t) for t in texts]
    if net is None:
        return out
    strings, owner = [], []
    for i, text in enumerate(texts):
        for start, end in candidates(text, out[i]):
            for w in windows(text, start, end):
                strings.append(w)
                owner.append((i, start, end))
    if strings:
        added = {o for o, p in zip(owner, net.probability(encode(strings))) if p >= net.threshold}
        for i, start, end in added:
            out[i].append(("model", start, end))
        for i in {o[0] for o in added}:
            out[i].sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return out


def secret_spans(docs: DataFrame, net: CharNetwork | None) -> DataFrame:
    """doc_id and ``spans``, an array of (kind, start, end) in code points, end exclusive.

    ``docs`` needs doc_id and text; other columns are ignored, repeated rows
    are scanned each, and a null or empty text has no spans.
    """

    def make():
        return lambda texts: [
            [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in find_spans(texts.to_pylist(), net)]
        ]

    fields = "spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(docs.select("doc_id", "text"), "text", make, fields)


def redacted(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """``text`` with every span, overlapping ones together, replaced by ``mark``."""
    out, done = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_secrets(docs: DataFrame, net: CharNetwork | None) -> DataFrame:
    """``docs`` with secrets replaced in its text and n_chars, if there, set anew.

    Every row stays; a null text stays null.
    """

    def make():
        def work(texts: pa.StringArray) -> list:
            strings = texts.to_pylist()
            found = find_spans(strings, net)
            return [[redacted(t, s) if s else None for t, s in zip(strings, found, strict=True)]]

        return work

    name = unused(docs, "redacted")
    done = map_texts(docs, "text", make, f"{name} string", keep=True)
    new = {"text": F.coalesce(name, "text")}
    if "n_chars" in docs.columns:
        length = F.length(name).cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.coalesce(length, "n_chars")
    return done.withColumns(new).drop(name)
