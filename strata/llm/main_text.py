"""Main-text extraction from web pages by classifying their text blocks.

A first pass decides the clear blocks: link-heavy ones and those in menus, adverts
or forms are clutter; long ones rich in stop words are prose.  A second pass gives
each remaining short block the label of the nearest decided neighbours, so that a
one-line paragraph stays with the article and a short notice goes with the menu.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Where markup may begin: a comment, a declaration, or a tag with its name.
MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-z][a-z0-9:-]*)|/)", re.I)
TAG_MARK = re.compile("['\">]")
#: Elements whose content is no text of the page.
SKIPPED = {
    name: re.compile(rf"</{name}\s*>", re.I)
    for name in "script style title template noscript textarea svg iframe select button".split()
}
#: A decimal character reference of any length; eight digits are beyond all characters already.
DECIMAL = re.compile(r"&#0*(\d{1,8})\d*")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
#: Elements that end where another of their kind, or of a block around them, begins.
OPEN_ENDED = {"p", "li", "dt", "dd", "td", "th", "tr"}
CLUTTER_ELEMENTS = {"nav", "footer", "aside", "form", "head", "menu", "dialog", "header"}
#: Parts of class, id and role names that mark clutter.
CLUTTER_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " dialog footer form login masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo"
    " related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Names such as "has-sidebar" tell what a page's layout has, not what the element is.
LAYOUT = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_][^\s\"']*")
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this"
    " to was we were which will with you"
    " aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit"
    " nach nicht sich sie sind über um und uns von vor war was wie wir zu zum zur"
    " au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que"
    " qui sa se ses son sont sur un une vous"
    " al como con del el ella entre era esta este ha las lo los más muy no o para pero por se sin sobre son su sus también"
    " una uno y ya".split()
)
WORD = re.compile(r"[^\W\d_]+")

SHORT = 70
LINKED = 0.4
PROSE = 0.12
#: An element with more than this share of the prose is no clutter, whatever its name.
MOST = 0.8


@dataclass
class Block:
    """A run of text between block tags."""

    clutter: bool
    article: int
    mark: int = 0  # the innermost element around it whose name marks clutter, 0 for none
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    good: bool | None = None

    @cached_property
    def stops(self) -> float:
        return stop_share(self.text)


@dataclass
class Tag:
    """A piece of markup; ``name`` is '' for comments, declarations and skipped elements."""

    start: int
    end: int
    name: str = ""
    closing: bool = False
    attributes: str = ""


class _Finder:
    """The next place of a pattern at or behind a position, for positions that only grow."""

    def __init__(self, pattern: re.Pattern, html: str):
        self.pattern, self.html, self.at = pattern, html, -1

    def next(self, position: int) -> int:
        """The place, or the length of the page if there is none."""
        if self.at < position:
            found = self.pattern.search(self.html, position)
            self.at = found.start() if found else len(self.html)
        return self.at


def tags(html: str) -> Iterator[Tag]:
    """The page's markup, in order.

    A tag ends at the first ``>`` outside quotes; if its quotes don't close, at the first
    ``>`` at all.  Behind the last ``>`` only a tag that the page's end cuts off is markup.
    No malformed page is read more than a few times: quotes from which no end was found
    are remembered, and so is the place of the next ``>``.
    """
    size = len(html)
    marks, closers = _Finder(TAG_MARK, html), _Finder(re.compile(">"), html)
    endless: set[int] = set()

    def tag_end(at: int) -> int:
        """The place of the tag's ``>``, or the page's length."""
        tried, mark = [], marks.next(at)
        while mark < size and html[mark] != ">":
            behind = -1 if mark in endless else html.find(html[mark], mark + 1)
            tried.append(mark)
            if behind < 0:
                break
            found = TAG_MARK.search(html, behind + 1)
            mark = found.start() if found else size
        else:
            if mark < size:
                return mark
        endless.update(tried)
        return closers.next(at)

    at = 0
    while found := MARKUP.search(html, at):
        start, at = found.span()
        name = (found[3] or "").lower()
        if found[1]:
            end = html.find("-->", at)
            at = size if end < 0 else end + 3
            yield Tag(start, at)
            continue
        end = closers.next(at)
        if name and end < size:
            end = tag_end(at)
        if end == size:
            if html.find("<", at) < 0:
                yield Tag(start, size)
                return
            continue
        inside, at = html[at:end], end + 1
        if name in SKIPPED and not found[2]:
            closing = SKIPPED[name].search(html, at)
            at = closing.end() if closing else size
            name = ""
        yield Tag(start, at, name, bool(found[2]), inside)


def weigh_names(found: list[Block], outer: list[int]) -> None:
    """Mark blocks as clutter by the names around them, unless the named element holds most of the prose.

    ``outer`` has for each named element the one around it.  That one holds no less prose, so
    the innermost decides.  Prose is compared within an article, or on the whole page if it has none.
    """
    if len(outer) == 1:
        return
    articles = any(b.article for b in found)
    long = [b for b in found if not b.clutter and bool(b.article) == articles and len(b.text) >= SHORT and b.linked <= LINKED * len(b.text)]
    prose = [b for b in long if b.stops >= PROSE] or [b for b in long if len(b.text) >= 3 * SHORT]
    whole, held = Counter(), [0] * len(outer)
    for block in prose:
        whole[block.article] += len(block.text)
        held[block.mark] += len(block.text)
    for mark in range(len(outer) - 1, 0, -1):
        held[outer[mark]] += held[mark]
    for block in found:
        block.clutter |= block.mark > 0 and held[block.mark] <= MOST * whole[block.article]


def blocks(html: str) -> list[Block]:
    """The page's non-empty blocks, in order, with white space and character references resolved."""
    found: list[Block] = []
    around: list[tuple[str, bool, int, int]] = []  # element, clutter, number of its article, mark
    opened: Counter[str] = Counter()  # elements in ``around``
    outer = [0]
    articles = links = at = 0
    current = Block(False, 0)

    def close() -> None:
        nonlocal current
        text = "".join(current.parts)
        current.text = " ".join(unescape(DECIMAL.sub(r"&#\1", text)).split())
        if current.text:
            found.append(current)
        _, clutter, article, mark = around[-1] if around else ("", False, 0, 0)
        current = Block(clutter, article, mark)

    def leave() -> str:
        name = around.pop()[0]
        opened[name] -= 1
        return name

    def add(text: str) -> None:
        if text:
            current.parts.append(text)
            current.linked += len(text) * (links > 0)

    for tag in tags(html):
        add(html[at : tag.start])
        at, name = tag.end, tag.name
        if name == "a":
            links = 0 if tag.closing else 1
        elif name in ("br", "img", "wbr", "input"):
            add(" " * (name != "wbr"))
        elif name in BLOCKS:
            links = 0
            if tag.closing:
                while opened[name] and leave() != name:
                    pass
            else:
                while around and around[-1][0] in OPEN_ENDED and (around[-1][0] == "p" or around[-1][0] == name):
                    leave()
                _, clutter, article, mark = around[-1] if around else ("", False, 0, 0)
                named = {x for m in NAMES.finditer(tag.attributes) for x in re.split(r"[^a-z]+", LAYOUT.sub("", m[1].lower()))}
                if name in ("article", "main") and not article:
                    articles += 1
                    article = articles
                    clutter, mark = False, 0
                if name != "hr":
                    if named & CLUTTER_NAMES and name not in ("body", "html", "main"):
                        outer.append(mark)
                        mark = len(outer) - 1
                    clutter |= name in CLUTTER_ELEMENTS and not (name == "header" and article)
                    around.append((name, clutter, article, mark))
                    opened[name] += 1
            close()
    add(html[at:])
    close()
    weigh_names(found, outer)
    return found


def stop_share(text: str) -> float:
    words = WORD.findall(text.lower())
    return sum(map(STOP_WORDS.__contains__, words)) / max(1, len(words))


def classify(found: list[Block]) -> None:
    """Set ``good`` on every block."""
    for block in found:
        stops = 0.0 if block.clutter else block.stops
        if block.clutter or block.linked > LINKED * len(block.text) and (not block.article or stops < PROSE):
            block.good = False
        elif len(block.text) >= SHORT and stops >= PROSE:
            block.good = True
        elif len(block.text) >= 3 * SHORT and not block.article:
            block.good = False
    if not any(b.good or b.article for b in found):
        # No prose that the stop words know: long blocks are the best guess.
        for block in found:
            if not block.clutter and len(block.text) >= 3 * SHORT and block.linked <= LINKED * len(block.text):
                block.good = True
    # In an article, clutter between its blocks doesn't count as a neighbour.
    decided: dict[int, list[int]] = {}
    for i, block in enumerate(found):
        if block.good is not None and not (block.article and block.clutter):
            decided.setdefault(block.article, []).append(i)
    bare = not any(b.good or b.article for b in found)
    labels = [b.good for b in found]
    for i, block in enumerate(found):
        if block.good is None:
            near = decided.get(block.article)
            if not near:
                block.good = bool(block.article) or bare
                continue
            k = bisect(near, i)
            after, before = near[min(k, len(near) - 1)], near[max(k - 1, 0)]
            closest = min(abs(after - i), abs(before - i))
            block.good = any(labels[j] for j in (before, after) if abs(j - i) == closest)


def main_text(html: str | None) -> str:
    """The page's article, its blocks joined by empty lines; '' where there is none."""
    found = blocks(html or "")
    classify(found)
    return "\n\n".join(b.text for b in found if b.good)


def extract_main_text(html: Column) -> Column:
    """``main_text`` of a column of pages; NULL and empty pages give ''."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return F.pandas_udf(texts, "string")(F.coalesce(html, F.lit("")))
