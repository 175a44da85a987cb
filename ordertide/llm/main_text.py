"""The main text of web pages, by composite text density.

Prose has many characters per tag and few links; menus and lists of links are the
opposite.  Each page becomes a small tree of its block elements:

1. Elements that say themselves that they are no part of the article (menus, forms,
   adverts, comments, ...) are left out, by their tag, class, id or role.  A name such
   as ``has-sidebar`` says nothing where its elements hold the article or most of the text.
2. Every other element gets its density: characters per tag, raised where little of
   the text is linked and lowered where much is, compared with the page as a whole.
3. The element with the greatest sum of its children's densities is the heart of the
   article, which is all of the outermost ``main`` or ``article`` around it, or of the
   body if there is none: every section and title, long or short, but no lists of links.
4. Of what lies outside, titles and other articles belong to it too, and elements at
   least as dense as the thinnest one around the heart and as long as its shortest part.

Pages are independent of each other, so nothing is shuffled, and a task holds one
batch of pages.

Results for odd input: a null or empty page, and one without text, gives an empty
text; markup that is broken or cut off is read as far as it goes; other columns are
ignored and repeated rows are read as often as they occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without article text, and those whose content is no markup.
BOILERPLATE = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object select svg template".split())
RAW = frozenset("script style textarea title".split())

#: Words in a class, id or role that mark the same.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer login menu "
    "nav navbar navigation newsletter notice pagination popup promo related search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget complementary contentinfo".split())

#: Names of what is no part of the article however long it is.
_ASIDE = re.compile(r"(comments?|cookies?|consent)([-_]?(area|banner|body|content|dialog|form|list|notice|section|text|thread|wrapper))*")

#: Elements that stand in the line of a text; all others begin a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset(["main", "article"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base col embed hr link meta param source track".split())

#: Elements that end when the next of the same group begins.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LETTERS = re.compile(r"[a-z]+")


def _marks(name: str, attributes: str) -> list[str]:
    """The names in an element's class, id and role that mark it as boilerplate."""
    if name in ("html", "body", *CONTAINERS) or not attributes:
        return []
    names = " ".join("".join(found) for found in _NAMED.findall(attributes)).lower().split()
    return [name for name in names if not BOILERPLATE_NAMES.isdisjoint(_LETTERS.findall(name))]


class _Page:
    """The block elements of a page in document order, and their texts."""

    def __init__(self, html: str):
        self.parent, self.names, self.tags, self.link_tags = [-1], ["body"], [0], [0]
        self.chars, self.link_chars = [0], [0]
        self.blocks: list[tuple[int, list[str], list[str]]] = [(0, [], [])]  # element, texts, and those of them in links
        self._open, self._hidden, self._in_link = [0], 0, False
        self._marked: dict[int, list[str]] = {}
        at = 0
        while tag := _TAG.search(html, at):
            self._text(html[at : tag.start()])
            at = tag.end()
            name = (tag[2] or "").lower()
            if name in RAW and not tag[1]:
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif name:
                self._tag(name, bool(tag[1]), tag[3])
        self._text(html[at:])
        if self._marked:
            self._hide_marked()

    def _text(self, raw: str) -> None:
        if raw and not self._hidden:
            text = unescape(raw)
            self.blocks[-1][1].append(text)
            if self._in_link:
                self.blocks[-1][2].append(text.strip())
            size = len(text.strip())
            self.chars[self._open[-1]] += size
            self.link_chars[self._open[-1]] += size * self._in_link

    def _tag(self, name: str, closes: bool, attributes: str) -> None:
        if name in INLINE:
            if name == "a":
                self._in_link = not closes
            if name == "br":
                self.blocks[-1][1].append(" ")
            if not closes and not self._hidden:
                self.tags[self._open[-1]] += 1
                self.link_tags[self._open[-1]] += name == "a"
        elif closes:
            names = [self.names[i] for i in self._open]
            if name in names[1:]:
                self._close(len(names) - 1 - names[::-1].index(name))
        elif name not in VOID and name not in ("html", "body"):
            if self.names[self._open[-1]] in ("p", *SIBLINGS.get(name, "").split()):
                self._close(len(self._open) - 1)
            self.parent.append(self._open[-1])
            self._open.append(len(self.names))
            self.names.append(name)
            for counts, n in ((self.tags, 1), (self.link_tags, 0), (self.chars, 0), (self.link_chars, 0)):
                counts.append(n)
            titles = name == "header" and any(self.names[i] in CONTAINERS for i in self._open)
            marks = [] if self._hidden else _marks(name, attributes)
            if self._hidden or (name in BOILERPLATE and not titles) or any(map(_ASIDE.fullmatch, marks)):
                self._hidden += 1
            elif marks:
                self._marked[len(self.names) - 1] = marks
            self._begin_block()

    def _close(self, depth: int) -> None:
        self._hidden = max(0, self._hidden - (len(self._open) - depth))
        del self._open[depth:]
        self._begin_block()

    def _begin_block(self) -> None:
        self._in_link = False
        self.blocks.append((self._open[-1], [], []))

    def _hide_marked(self) -> None:
        """Empty the marked elements, except where a mark is on the article or on most of the text without links."""
        every = range(len(self.parent))
        plain = [chars - linked for chars, linked in zip(self.chars, self.link_chars)]
        inside = [False] * len(plain)  # a marked element
        for i in every:
            inside[i] = i in self._marked or (i > 0 and inside[self.parent[i]])
        free = sum(size for i, size in enumerate(plain) if not inside[i])
        for i in reversed(every[1:]):
            plain[self.parent[i]] += plain[i]
        article = max((i for i in every if self.names[i] == "article"), key=plain.__getitem__, default=0)
        main = max((i for i in every if self.names[i] == "main"), key=plain.__getitem__, default=0)
        heart = article if 2 * plain[article] > free else main if plain[main] else 0

        on_page: Counter[str] = Counter()  # text under each mark
        in_heart: Counter[str] = Counter()
        above: list[frozenset[str]] = [frozenset()] * len(plain)
        within = [False] * len(plain)
        for i in every:
            above[i] = above[self.parent[i]] if i else above[i]
            within[i] = i == heart or (i > 0 and within[self.parent[i]])
            if i in self._marked:
                for mark in set(self._marked[i]) - above[i]:
                    on_page[mark] += plain[i]
                    in_heart[mark] += plain[i] * within[i]
                above[i] = above[i].union(self._marked[i])
        void = set(above[heart] | above[main])
        void |= {mark for mark, size in in_heart.items() if 2 * size > plain[heart]}
        # "sidebar" beside a short article is one, but "post-widget" may be anything
        void |= {mark for mark, size in on_page.items() if 2 * size > plain[0] and not BOILERPLATE_NAMES.issuperset(_LETTERS.findall(mark))}

        hidden = [False] * len(plain)
        for i in every[1:]:
            hidden[i] = hidden[self.parent[i]] or (i in self._marked and void.isdisjoint(self._marked[i]))
            if hidden[i]:
                self.chars[i] = self.link_chars[i] = self.link_tags[i] = 0
                self.tags[i] = 1
        self.blocks = [block for block in self.blocks if not hidden[block[0]]]

    def densities(self) -> list[float]:
        for i in range(len(self.parent) - 1, 0, -1):
            for counts in (self.tags, self.link_tags, self.chars, self.link_chars):
                counts[self.parent[i]] += counts[i]
        linked = self.link_chars[0] / max(self.chars[0], 1)
        found = []
        for chars, link_chars, tags, link_tags in zip(self.chars, self.link_chars, self.tags, self.link_tags):
            much = log(chars / max(link_chars, 1) * max(tags, 1) / max(link_tags, 1)) if chars else 0
            usual = log(chars / max(chars - link_chars, 1) * link_chars + linked * chars + e)
            found.append(chars / max(tags, 1) * max(much, 0) / usual)
        return found


def main_text(html: str | None) -> str:
    """The blocks of a page's article, with an empty line between them."""
    page = _Page(html or "")
    density = page.densities()
    sums = [0.0] * len(density)
    for i in range(len(density) - 1, 0, -1):
        sums[page.parent[i]] += density[i]
    best = max(range(len(sums)), key=sums.__getitem__)
    path = [best]
    while path[-1]:
        path.append(page.parent[path[-1]])
    container = next((i for i in reversed(path) if page.names[i] in CONTAINERS), 0)
    around = set(path[: path.index(container) + 1])  # from the heart up to the container
    above = set(path)
    threshold = min(density[i] for i in path)
    shortest = min((page.chars[i] for i in range(len(sums)) if page.parent[i] == best and page.chars[i]), default=0)

    def begins(i: int) -> bool:
        """Whether an element belongs to the article though the one that it lies in does not as a whole."""
        if i in above:
            return i == best
        linked = 2 * page.link_chars[i] > page.chars[i]
        if page.parent[i] in around:
            return not linked or page.names[i] in HEADINGS
        dense = page.parent[i] in above and density[i] >= threshold and page.chars[i] >= shortest
        return dense or (page.names[i] in ("article", "h1") and not linked)

    belongs = [False] * len(sums)
    for i in range(len(sums)):
        belongs[i] = (i > 0 and belongs[page.parent[i]]) or begins(i)
    texts = []
    for i, parts, links in page.blocks:
        text = " ".join("".join(parts).split())
        if text and (belongs[i] or (i in around and 2 * sum(map(len, links)) <= len(text))):
            texts.append(text)
    return "\n\n".join(texts)


def extracted(html: Column) -> Column:
    """The main text of each page."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return of(html)
