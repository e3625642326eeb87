"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with the path of tags from the root to
it. Boilerplate repeats short, link-heavy strings under its own paths, while the
article fills few paths with long, punctuated text. For each path the text
length and the punctuation are summed over its blocks, as a ratio to the number
of tags or blocks there. The ratios are smoothed along the page, fused into one
score, and a threshold on it selects the paths whose blocks are content.

Tags and names such as "sidebar" put what stands under them in doubt, however
long it is. What else the page shows can clear them: a wrapper or a section of the
article may bear such a name. Short blocks amid the selected ones, such as table
cells or lines of code, belong to the text as well.
"""

from __future__ import annotations

import functools
import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import map_texts

#: Matched where a "<" stands; one that starts no markup is text. A quote opens a value only after "=".
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""",
    re.DOTALL,
)
_HINTS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PUNCTUATION = ".,;:!?…。，、；：！？"

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: Tags inside a line of text; every other tag starts a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Controls and what is not shown; they never hold text of the article.
SKIPPED = frozenset("head button select".split())
#: What parts of a line as white space does.
SPACE = (VOID - {"hr", "wbr"}) | RAW | SKIPPED
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: What a tag, or a word of a class, id or role, says about an element. What is foreign to any
#: article is only cleared by the page's title inside.
FOREIGN = re.compile(
    r"footers?|forms?|notices?|cookies?|consent|ads?|advert\w*|sponsor\w*|newsletter|subscribe|"
    r"comments?|disqus|contentinfo|breadcrumbs?",
    re.I,
)
#: What stands beside an article; the main path inside clears it, since wrappers bear such names.
BESIDE = re.compile(r"nav|navbar|navigation|menu|sidebar|aside|popup|modal|complementary|dialog", re.I)
#: Sections of an article bear these too; text like the article's own clears them.
PART = re.compile(r"related|search|share|social|promo\w*|banner", re.I)
HEADER = re.compile(r"header", re.I)
DOUBTS = (FOREIGN, BESIDE, PART, HEADER)
#: A word after one of these says what the element has or lacks, not what it is.
_ABOUT = frozenset("no not has with without hide show".split())

#: A start tag of the key closes an open tag of the values that it cannot stand in.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
    "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)
#: Tags inside which an outer paragraph, cell or list item is not closed.
_SCOPES = frozenset("table ul ol dl".split())
#: Share of the best path's score from which on a path is content.
THRESHOLD = 0.1
#: Headings are short and still belong to the text below them.
HEADING_WEIGHT = 3.0
#: Share of the main path's score that clears a part of the article with a doubtful name.
LIKE_MAIN = 0.5


@dataclass
class Block:
    path: int
    text: str
    linked: int


@dataclass
class Page:
    """The blocks of a page in order, and the tree of paths they stand in; path 0 is the root."""

    blocks: list[Block] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [""])
    names: list[str] = field(default_factory=lambda: [""])


def read_page(page: str) -> Page:
    """The text blocks of ``page``; its work grows with the length of the page only."""
    out = Page()
    known: dict[tuple[int, str, str], int] = {}
    stack: list[tuple[str, int]] = []  # tag, path
    open_at: dict[str, list[int]] = defaultdict(list)  # places of each tag in the stack
    scopes: list[int] = []
    skipped = 0
    words: list[str] = []
    linked = block_path = 0

    def close_block() -> None:
        nonlocal words, linked
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            out.blocks.append(Block(block_path, text, linked))
        words, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked, block_path
        if text and not skipped:
            if not words:
                block_path = next((p for t, p in reversed(stack) if t not in INLINE), 0)
            words.append(text)
            if open_at["a"]:
                linked += len(text)

    def close_from(place: int) -> None:
        nonlocal skipped
        for tag, _ in stack[place:]:
            open_at[tag].pop()
            skipped -= tag in SKIPPED
        del stack[place:]
        while scopes and scopes[-1] >= place:
            scopes.pop()

    place, at = 0, page.find("<")
    while at >= 0:
        m = _MARKUP.match(page, at)
        if not m:
            at = page.find("<", at + 1)
            continue
        add(page[place:at])
        place = m.end()
        at = page.find("<", place)
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in SPACE:
            if words:
                words.append(" ")
        elif tag not in INLINE and not skipped:
            close_block()
        if m[1]:
            if open_at[tag]:
                close_from(open_at[tag][-1])
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, place)
            place = end.end() if end else len(page)
            at = page.find("<", place)
            continue
        ended = ("p",) if tag in ENDS_PARAGRAPH else CLOSES.get(tag, ())
        within = scopes[-1] if scopes else -1
        old = [i for t in ended for i in open_at[t][-1:] if i > within]
        if old:
            close_from(min(old))
        if tag in VOID:
            continue
        names = ""
        if m[3] and tag not in ("html", "body"):
            names = " ".join(next(filter(None, h), "") for h in _HINTS.findall(m[3]))
        parent = stack[-1][1] if stack else 0
        path = parent
        if tag not in INLINE:
            path = known.setdefault((parent, tag, names), len(out.parents))
            if path == len(out.parents):
                out.parents.append(parent)
                out.tags.append(tag)
                out.names.append(names)
        if tag in _SCOPES:
            scopes.append(len(stack))
        open_at[tag].append(len(stack))
        skipped += tag in SKIPPED
        stack.append((tag, path))
    add(page[place:])
    close_block()
    return out


@functools.lru_cache(maxsize=10_000)
def doubt_of(tag: str, names: str) -> re.Pattern | None:
    """The first of DOUBTS that an element's tag or a word of its names is of."""
    words = re.split(r"[\s_-]+", names)
    said = [tag, *(w for before, w in zip(["", *words], words) if before.lower() not in _ABOUT)]
    return next((kind for kind in DOUBTS if any(map(kind.fullmatch, said))), None)


def _holders(page: Page, paths: list[int]) -> set[int]:
    """``paths`` and all paths above them."""
    found = {0}
    for path in paths:
        while path not in found:
            found.add(path)
            path = page.parents[path]
    return found


def doubted(page: Page, used: list[int], score: np.ndarray, amount: np.ndarray) -> list[bool]:
    """For each path of the page whether an element named as boilerplate holds it.

    ``used`` are the paths with text of their own, ``score`` their scores and
    ``amount`` how much text they have. Of text beside an article twice as much
    is needed to make it the main path, and foreign text never is.
    """
    n, parents, tags = len(page.parents), page.parents, page.tags
    section, kinds, weight = [False] * n, [None] * n, [1.0] * n
    for i in range(1, n):
        section[i] = section[parents[i]] or tags[i] in ("article", "main", "section")
        kind = doubt_of(tags[i], page.names[i])
        # The header of a section belongs to it.
        kinds[i] = None if kind is HEADER and section[parents[i]] else kind
        weight[i] = min(weight[parents[i]], {FOREIGN: 0.0, BESIDE: 0.5}.get(kind, 1.0))
    main = int((np.array([weight[i] for i in used]) * amount).argmax())
    heading = next((i for i in range(n) if tags[i] in HEADINGS), 0)
    title = next((i for i in range(n) if tags[i] == "h1"), 0)
    titled = _holders(page, [title, *(i for i in range(n) if tags[i] == "main")])
    like = _holders(page, [i for i, s in zip(used, score.tolist(), strict=True) if s >= LIKE_MAIN * score[main]])
    cleared = {FOREIGN: titled, BESIDE: titled | _holders(page, [used[main]]), PART: like, HEADER: like}
    # Some pages are one form; without a title of the first rank the first heading tells.
    around = _holders(page, [] if title else [heading])
    out, in_header = [False] * n, [False] * n
    for i in range(1, n):
        kind, up = kinds[i], parents[i]
        bad = kind is not None and i not in cleared[kind] and not (tags[i] == "form" and i in around)
        in_header[i] = in_header[up] or (bad and kind is HEADER)
        out[i] = out[up] or (bad and kind is not HEADER)
    # The heading in any header may be the title.
    return [o or (h and t not in HEADINGS) for o, h, t in zip(out, in_header, tags, strict=True)]


def content_blocks(page: Page) -> list[Block]:
    """The blocks on paths whose smoothed, fused ratios pass the threshold, and short ones among them."""
    found = page.blocks
    if not found:
        return []
    numbers: dict[int, int] = {}
    of = np.array([numbers.setdefault(b.path, len(numbers)) for b in found])
    used, count = list(numbers), np.bincount(of)
    own = np.array([len(b.text) - b.linked for b in found], float).clip(0)
    marks = [sum(map(b.text.count, _PUNCTUATION)) for b in found]
    # Smoothing along the page: a path takes part in what stands next to its blocks.
    spread = []
    for ratio in (np.bincount(of, own) / count, np.bincount(of, marks) / count):
        line = np.pad(ratio[of], 1, mode="edge")
        line = (line[:-2] + 2 * line[1:-1] + line[2:]) / 4
        spread.append(np.bincount(of, line) / count)
    score = np.sqrt((spread[0] + 1) * (spread[1] + 1)) - 1
    linked = np.bincount(of, [b.linked for b in found]) / np.bincount(of, [len(b.text) for b in found])
    out = doubted(page, used, score, np.bincount(of, own))
    able = np.array([not out[i] for i in used]) & (linked <= 0.5)
    score *= [HEADING_WEIGHT if page.tags[i] in HEADINGS else 1.0 for i in used]
    best = score[able].max(initial=0.0)
    good = able & (score >= THRESHOLD * best)
    # Short blocks beside the best paths, such as table cells, belong to the same text.
    inside = [False] * len(page.parents)
    for i, s in zip(used, (score * good).tolist(), strict=True):
        up = page.parents[i]
        inside[up] |= s >= max(LIKE_MAIN * best, 1e-9) and page.tags[up] not in ("", "html", "body", "header")
    for i in range(1, len(inside)):
        inside[i] |= inside[page.parents[i]]
    near = [inside[b.path] and not out[b.path] and 2 * b.linked <= len(b.text) for b in found]
    return [b for b, path, also in zip(found, of.tolist(), near, strict=True) if good[path] or also]


def main_text(page: str) -> str:
    """Main text of one page, one line for each block."""
    return "\n".join(b.text for b in content_blocks(read_page(page)))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of each page.

    ``pages`` needs page_id, url and html; other columns are ignored and
    repeated rows are read each. A null or empty page, or one without content,
    has an empty text. Unclosed tags and a page that breaks off inside a tag are
    read as browsers do: the open elements end with the page.
    """

    def make():
        return lambda texts: [[main_text(t) for t in texts.to_pylist()]]

    done = map_texts(pages.select("page_id", "url", "html"), "html", make, "text string")
    return done.withColumn("n_chars", F.length("text").cast("long"))
