"""Extracting the main text of web pages by the ratios of their tag paths.

Every piece of text hangs on a path of tags from the root of the page.  Texts
on one path play one role, so text length and punctuation are summed up for
each path.  Articles have long, punctuated texts; menus and notices don't.
The ratios are smoothed over neighbouring texts, multiplied, and compared with
a threshold for the page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changeflow.llm.batches import map_texts
from changeflow.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[/!?a-zA-Z][^>]*\Z""", re.S)
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

# Elements without content, with content that is no markup, and those that begin and end a block.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# An opening tag closes an open element of these names, up to the given boundary.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Elements, roles, and classes and ids that mark parts beside the article.
ASIDE_TAGS = frozenset("head nav footer aside form button select menu dialog template svg object canvas".split()) | RAW
ASIDE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert form menu menubar".split())
ASIDE_NAMES = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|cookie|social|post|article|user|nav|footer|header)-)?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|comments?|comment-?list|disqus|repl(?:y|ies)|cookies?|consent|gdpr|"
    r"notices?|menu|nav|navbar|navigation|breadcrumbs?|share|sharing|social|related|popup|modal|newsletter|subscribe|signup|login|"
    r"footer|masthead|pagination|pager|skip)"
    r"(?:-(?:area|bar|block|box|buttons?|container|content|form|inner|items?|links?|list|menu|notice|posts?|section|widget|wrapper|\d+))?"
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")


class Holder(NamedTuple):
    """A block element that is open, with the one around it."""

    depth: int
    parent: Holder | None
    in_article: bool


class Open(NamedTuple):
    """An open element: its tag path and that of the block it belongs to, as numbers, and what it lies in."""

    tag: str
    path: int
    place: int
    aside: bool
    link: bool
    heading: bool
    in_main: bool
    holder: Holder


class Text(NamedTuple):
    """A piece of text, the number of its block, and the element around it."""

    block: int
    text: str
    within: Open

    @property
    def path(self) -> int:
        return self.within.path


def is_aside(tag: str, attributes: str, within_article: bool) -> bool:
    if tag in ASIDE_TAGS or (tag == "header" and not within_article):
        return True
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").strip().lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if (name == "role" and value in ASIDE_ROLES) or (
            name in ("class", "id") and any(map(ASIDE_NAMES.fullmatch, value.replace("_", "-").split()))
        ):
            return tag not in ("html", "body", "main", "article")
    return False


def page_texts(html: str) -> list[Text]:
    """The texts of a page in order, with open elements closed as browsers do."""
    texts: list[Text] = []
    stack = [Open("", 0, 0, False, False, False, False, Holder(0, None, False))]
    paths: dict[tuple[int, str], int] = {}
    opened: Counter[str] = Counter()
    block, at = 0, 0

    def close(names: set[str], limits: set[str] | frozenset[str] = frozenset()) -> None:
        if not any(opened[name] for name in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in names:
                opened.subtract(element.tag for element in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in limits:
                return

    while at < len(html):
        found = TAG.search(html, at)
        end = found.start() if found else len(html)
        if end > at:
            texts.append(Text(block, unescape(html[at:end]), stack[-1]))
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            texts.append(Text(block, " ", stack[-1]))
        if tag not in INLINE:
            block += 1
            if not found[1]:
                close({"p"}, {"article", "section", "div", "td", "li", "body"})
        if found[1]:
            close({tag})
            continue
        if tag in CLOSED_BY:
            close(*CLOSED_BY[tag])
        if tag in VOID:
            continue
        if tag in RAW:
            ending = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = ending.end() if ending else len(html)
            continue
        if found[3].rstrip().endswith("/"):
            continue
        around = stack[-1]
        path = paths.setdefault((around.path, tag), len(paths) + 1)
        inline, holder = tag in INLINE, around.holder
        stack.append(
            Open(
                tag,
                path,
                around.place if inline else path,
                around.aside or is_aside(tag, found[3], around.in_main),
                around.link or tag == "a",
                around.heading or HEADING.fullmatch(tag) is not None,
                around.in_main or tag in ("article", "main"),
                holder if inline else Holder(holder.depth + 1, holder, holder.in_article or tag == "article"),
            )
        )
        opened[tag] += 1
    return texts


HEADING = re.compile("h[1-6]")


def is_own(text: Text) -> bool:
    """Whether a text is more than a link; headings may be links."""
    return bool(text.text.strip()) and (not text.within.link or text.within.heading)


def smooth(values: np.ndarray) -> np.ndarray:
    """Weighted means with both neighbours."""
    padded = np.pad(values, 1)
    weights = np.pad(np.ones(len(values)), 1)
    kernel = np.array([0.25, 0.5, 0.25])
    return np.convolve(padded, kernel, "valid") / np.convolve(weights, kernel, "valid")


def in_one_article(a: Text, b: Text) -> bool:
    """Whether two texts share an article element, or one of them stands directly in the element that holds both."""
    one, other = a.within.holder, b.within.holder
    least = min(one.depth, other.depth)
    while one is not other:
        if one.depth >= other.depth:
            one = one.parent
        else:
            other = other.parent
    return one.depth >= least - 1 or one.in_article


def main_text(html: str | None, threshold: float = 0.1) -> str:
    """The blocks of a page whose fused tag-path ratio reaches ``threshold`` times the mean of its letters.

    Short blocks between two of them, such as list items and table cells, belong to the text if both are in one article.
    """
    texts = [text for text in page_texts(html or "") if not text.within.aside]
    length, signs, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for text in texts:
        if text.text.strip():
            length[text.path] += len(text.text)
            signs[text.path] += len(PUNCTUATION.findall(text.text))
            count[text.path] += 1
    texts = [text for text in texts if text.path in count]
    if not texts:
        return ""
    blocks: dict[int, list[Text]] = defaultdict(list)
    for text in texts:
        blocks[text.block].append(text)
    # A block that is only a link belongs to the text if others like it are more than links.
    places = {text.within.place for text in texts if is_own(text)}
    full = [block for block in blocks.values() if any(text.text.strip() and text.within.place in places for text in block)]
    if not full:
        return ""
    sizes = np.array([sum(len(text.text) for text in block) for block in full], dtype=float)

    def ratios(totals: dict[str, int]) -> np.ndarray:
        shares = [sum(len(text.text) * totals[text.path] / count[text.path] for text in block) for block in full]
        return np.log1p(np.array(shares) / sizes)

    long, punctuated = ratios(length), ratios(signs)
    fused = smooth(long) * (1 + smooth(punctuated))
    for i in range(len(full) - 2, -1, -1):
        if full[i][0].within.heading:  # a heading belongs to what follows it
            fused[i] = max(fused[i], fused[i + 1])
    least = threshold * np.average(fused, weights=sizes)
    chosen = fused >= least
    sure = chosen & (long * (1 + punctuated) >= least)  # not only by their neighbours
    for before, after in pairwise(np.flatnonzero(sure).tolist()):
        if after > before + 1 and in_one_article(full[before][0], full[after][0]):
            chosen[before:after] = True
    lines = (" ".join("".join(text.text for text in block).split()) for block, keep in zip(full, chosen, strict=True) if keep)
    return "\n".join(lines)


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in characters.

    White space within a block becomes one space, and blocks are joined by line
    feeds.  Null and empty pages, and pages without an article, give an empty
    text.  Existing columns with the added names are replaced.
    """

    def run(column: pa.Array) -> list[pa.Array]:
        texts = [main_text(page.as_py()) for page in column]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return map_texts(pages, html, run, "text string, n_chars long", keep)


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"), keep=["page_id", "url"])
