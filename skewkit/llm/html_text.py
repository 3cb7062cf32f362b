"""Extract the main text of web pages by scoring the tree of their elements.

Every paragraph earns points for its length and its commas and passes them on to its ancestors,
less with each step up.  An element's points count only as far as its text is not links.  The
best container is kept, or the article around it together with those of its siblings that score
well or read like text.  On a page without an article element the text may be spread over many
sections, so all that is neither furniture nor mostly links is kept.
Navigation, forms, notices, adverts, comments and other furniture never take part.  A name such as
"with-sidebar" may also stand on a wrapper around the main text, so what only a class, id or role
marks is judged when the whole page is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.shared import read

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
FURNITURE = frozenset(
    "applet aside audio button canvas datalist dialog footer form frame frameset head iframe map menu nav noscript object "
    "option script select style svg template textarea title video".split()
)
#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Words in a class, id or role that mark furniture.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promotion related reply replies respond share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Start tags that end an open element of the same group.
ENDS = {t: group for group in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for t in group}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


@dataclass(eq=False)
class Element:
    """An element with what its text adds up to."""

    tag: str
    parent: Element | None
    hidden: bool = False
    link: bool = False
    #: The nearest element, itself included, that its names mark as furniture.
    mark: Element | None = None
    #: The nearest article or main element, itself included.
    article: Element | None = None
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    children: list[Element] = field(default_factory=list)

    def up(self) -> Iterator[Element]:
        """This element and its ancestors, nearest first."""
        at: Element | None = self
        while at is not None:
            yield at
            at = at.parent

    def marks(self) -> Iterator[Element]:
        """The marked elements around this one, nearest first."""
        mark = self.mark
        while mark is not None:
            yield mark
            mark = mark.parent.mark

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


def is_furniture(tag: str, attributes: list[tuple[str, str | None]], inside_article: bool) -> bool:
    """Whether an element is page furniture by its tag or hidden state."""
    if tag in FURNITURE or tag == "header" and not inside_article:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attributes)


def is_marked(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element's class, id or role has a word that marks furniture."""
    if tag in ("html", "body", "main", "article"):
        return False
    return any(name in ("class", "id", "role") and value and not MARKS.isdisjoint(p.lower() for p in NAME_PARTS.findall(value)) for name, value in attributes)


def text_points(text: str) -> float:
    """What a block of text is worth."""
    return 1 + text.count(",") + min(len(text) / 100, 3)


def spared_wrappers(blocks: list[tuple[Element, str, int]]) -> set[Element | None]:
    """The marked elements that are no furniture but hold the main text; None stands for no mark.

    Two of three must hold: the element has an article or main element, it has most of the page's
    points outside links, and no article or main element beside it has text of its own.
    """
    points: dict[Element, float] = {}
    wrappers: set[Element] = set()
    articles: dict[Element | None, set[Element]] = {None: set()}
    total = 0.0
    for owner, text, linked in blocks:
        worth = text_points(text) * (1 - linked / len(text))
        total += worth
        for mark in owner.marks():
            points[mark] = points.get(mark, 0.0) + worth
        if owner.article:
            articles.setdefault(owner.mark, set()).add(owner.article)
            wrappers.update(owner.article.marks())
    spared: set[Element | None] = {None}
    known = set(articles[None])
    for mark in sorted(points, key=lambda e: (-points[e], sum(1 for _ in e.up()))):
        if mark.parent.mark in spared and (mark in wrappers) + (2 * points[mark] > total) + known.issubset(mark.up()) >= 2:
            spared.add(mark)
            known |= articles.get(mark, set())
    return spared


class Page(HTMLParser):
    """The element tree of a page and its blocks of text, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("", None)
        self.depth = 0
        self.open: dict[str, int] = {}
        self.blocks: list[tuple[Element, str, int]] = []
        self.text: list[str] = []
        self.linked = 0
        self.owner = self.root
        self.feed(html)
        self.close()
        self.end_block()
        if any(owner.mark for owner, _, _ in self.blocks):
            spared = spared_wrappers(self.blocks)
            self.blocks = [b for b in self.blocks if b[0].mark in spared]
        self.score_elements()

    def score_elements(self) -> None:
        for owner, text, linked in self.blocks:
            points = text_points(text)
            for level, element in enumerate(owner.up()):
                element.chars += len(text)
                element.link_chars += linked
                if level < 5:
                    element.points += points / max(1, 2 * level - 2) if level else 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.owner, text, min(self.linked, len(text))))
        self.text.clear()
        self.linked = 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            if self.open.get("p"):
                self.leave("p")
            for other in ENDS.get(tag, ()):
                if self.at.tag == other:
                    self.leave(other)
        marked = is_marked(tag, attributes)
        # What stands inside a line of text wraps no article.
        hidden = self.at.hidden or is_furniture(tag, attributes, self.at.article is not None) or marked and tag in INLINE
        element = Element(tag, self.at, hidden, self.at.link or tag == "a", self.at.mark, self.at.article)
        if marked and not hidden:
            element.mark = element
        if tag in ("article", "main"):
            element.article = element
        if tag not in INLINE:
            self.at.children.append(element)
        self.at = element
        self.open[tag] = self.open.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.open.get(tag):
            self.leave(tag)

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all that is open inside it."""
        while True:
            closed = self.at
            self.open[closed.tag] -= 1
            self.at = closed.parent
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self.at.hidden:
            return
        if not self.text or not self.owner:
            self.owner = next(e for e in self.at.up() if e.tag not in INLINE)
        self.text.append(data)
        if self.at.link:
            self.linked += len(data)


def text_around(best: Element, blocks: list[tuple[Element, str, int]]) -> list[str]:
    """The blocks of ``best`` and of all that stands beside it or its ancestors and is not mostly links."""
    path = set(best.up())
    kept = {best} | {e for parent in path - {best} for e in parent.children if e not in path and 2 * e.link_chars < e.chars}
    return [text for owner, text, linked in blocks if not kept.isdisjoint(owner.up()) or owner in path and 2 * linked < len(text)]


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty if it has none."""
    page = Page(html or "")
    if not page.blocks:
        return ""
    candidates = dict.fromkeys(e for owner, _, _ in page.blocks for e in owner.up() if e.tag not in ("p", "li", "td", "h1", "h2", "h3", "h4", "h5", "h6"))
    best = max(candidates, key=Element.score)
    article = next((e for e in reversed(list(best.up())) if e.tag in ("article", "main")), None)
    if article is None:
        return "\n".join(text_around(best, page.blocks))
    best = article
    kept = {best}
    if best.parent is not None:
        for other in best.parent.children:
            links = other.link_chars / other.chars if other.chars else 1.0
            if other.score() >= max(10.0, best.score() / 5) or other.tag == "p" and other.chars > 80 and links < 0.25:
                kept.add(other)
    return "\n".join(text for owner, text, _ in page.blocks if not kept.isdisjoint(owner.up()))


def extract_text(html: Column | str) -> Column:
    """The main text of a page; empty for a null or empty page and for one without text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main text and its number of characters, for every row of ``pages``."""
    texts = pages.select("page_id", "url", extract_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_pages(read(spark, folder, "pages"))
