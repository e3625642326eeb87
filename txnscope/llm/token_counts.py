"""Token counts of whole texts with a whole-token shortcut.

A byte-level BPE vocabulary holds many strings that encode alone as one token.
That is proved once, before any text is read, by encoding every vocabulary
string. A text is then cut at its spaces into pieces whose tokens do not depend
on each other. A piece that is such a string counts as one token at once; of
any other piece, the parts that are such strings count as one token each and
only the rest goes through the merges. The count of a piece is remembered, so
each task merges a string once.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnscope.llm.text import Remembered, map_texts, read_words

#: A space between white space and white space or the end: the run it stands in
#: is one token string, so cutting there would change the count.
_SPACE_IN_RUN = re.compile(r"\s (?=\s|$)")
#: Pieces made of these characters only are split by _PARTS as the tokenizer splits them.
_PLAIN = re.compile(r" ?[!-~À-ÖØ-öø-ɏ]*(?:\n[!-~À-ÖØ-öø-ɏ]+)*")
_PARTS = re.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[!-/:-@\[-`{-~]+|[ \n]"
)
#: Remembered pieces of a worker. It bounds memory, not what is counted.
MAX_REMEMBERED = 600_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that encode alone as exactly one token."""
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, i, e in zip(strings, ids, encoded, strict=True) if e.ids == [i])


class TokenCounter:
    """Counts the tokens of texts exactly as the tokenizer of ``path`` gives them."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.whole = whole_tokens(self.tokenizer)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = tuple(t.content for t in added)
        self.counts = Remembered(MAX_REMEMBERED)

    def merged(self, strings: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def learn(self, pieces: list[str]) -> None:
        """Remember the counts of ``pieces``, each of which follows a space."""
        rest: list[tuple[str, str]] = []
        for piece in self.counts.missing(pieces):
            spaced = " " + piece
            if spaced in self.whole:
                self.counts[piece] = 1
            elif _PLAIN.fullmatch(spaced):
                parts = _PARTS.findall(spaced)
                merge = [p for p in parts if p not in self.whole]
                self.counts[piece] = len(parts) - len(merge)
                rest += [(piece, p) for p in merge]
            else:
                self.counts[piece] = 0
                rest.append((piece, spaced))
        for (piece, _), n in zip(rest, self.merged([p for _, p in rest]), strict=True):
            self.counts[piece] += n

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Tokens of each text."""
        strings = texts.to_pylist()
        odd = [bool(_SPACE_IN_RUN.search(t)) or any(s in t for s in self.special) for t in strings]
        words = read_words(pc.if_else(pa.array(odd), "", texts), " ")
        pieces = words.unique.to_pylist()
        self.learn(pieces)
        counts = np.fromiter(map(self.counts.__getitem__, pieces), np.int64, len(pieces))[words.codes]
        # The first piece has no space before it; odd texts are encoded whole.
        first = words.bounds[:-1]
        counts[first] = 0
        starts = [t if o else t.partition(" ")[0] for t, o in zip(strings, odd, strict=True)]
        return np.add.reduceat(counts, first) + np.array(self.merged(starts), np.int64)


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """Bytes and tokens of each document's whole text.

    ``docs`` needs doc_id and text; other columns are ignored, repeated rows
    are counted each, and a null text counts as an empty one with 0 tokens.
    Returns doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit).
    ``tokenizer_path`` is a file that every executor can open.
    """

    def make():
        counter = _counter(tokenizer_path)
        return lambda texts: [pc.binary_length(texts), counter.count(texts)]

    counted = map_texts(docs.select("doc_id", "text"), "text", make, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
