"""The main text of web pages, found by scoring the tree of their elements.

Paragraphs give points for their length and commas to the elements around them, and links take points away. The element
with the most points is the article; parts beside it that look like more of it are kept as well.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from markbook.llm.rows import add_columns

#: Elements that hold one paragraph each, or its parts; an article is never one of them.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre td th tr dt dd blockquote figcaption caption address ul ol dl table thead tbody tfoot".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end the line of text before them and after them.
BLOCKS = PARAGRAPHS | frozenset(
    "html head body div section article main aside nav header footer form fieldset figure details summary dialog hr center menu noscript template title".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are no part of an article, whatever they hold. Forms are judged by what is in them.
DROPPED = frozenset(
    "head title script style noscript template nav menu aside footer dialog button select textarea input option label svg math canvas iframe object audio video".split()
)
#: Elements that may hold the whole article, so their class and id do not matter.
WHOLE = frozenset("html body main".split())
#: Dropped phrases that can hold blocks.
NEVER_CLOSED_BY_BLOCKS = frozenset("button object svg".split())
#: Words that begin or end the class or id of such an element.
DROPPED_NAMES = frozenset(
    """ad ads adv advert adverts advertisement advertising adsense banner promo promotion sponsor sponsored menu nav navbar navigation
    breadcrumb breadcrumbs pagination pager toolbar sidebar widget footer copyright comment comments disqus respond reply replies cookie cookies
    consent gdpr notice notices alert modal popup overlay newsletter subscribe subscription signup login share sharing social related
    recommended search""".split()
)
#: A class or id that starts like this tells something of the page, as in "has-sidebar" or "tag-search".
TELLING = frozenset("has with no without tag category type format status".split())
#: Elements that a new element of the kind ends if they are still open, up to the nearest element of the second set.
_ENDED_BY = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
}

#: What an element keeps of the points that it passes up. A parent is chosen over its best part if more than a fifth lies outside that.
PASSED = 0.8
#: Points of an element that is marked as an article, and of one marked as the main part.
MARKED = {"article": 25.0, "main": 15.0}
#: A part beside the article is kept if it has this share of the article's points and at most this share of its text in links.
LEAST_SHARE, MOST_LINKED = 0.2, 0.3
#: So many links with nothing between them are a menu.
MENU_LINKS = 3

_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_COMMAS = re.compile("[,;،、，；]")
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())


@dataclass(slots=True)
class _Element:
    tag: str
    parent: int
    kind: str | None = None  # its class
    dropped: bool = False
    header: bool = False
    same: int = 0  # open elements of the same tag inside a dropped phrase
    points: float = 0.0
    chars: int = 0
    linked: int = 0
    links: int = 0
    article: bool = False  # whether it holds the page's title or an element marked as an article


class _Page(HTMLParser):
    """Reads a whole page into elements, parents before their parts, and blocks of text in page order.

    Phrases inside a line, such as bold text, are no elements, unless they are dropped.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", -1)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [0]
        self._phrases = 0  # open elements that are dropped phrases
        self._line: list[str] = []
        self._link = 0  # how many elements were open where the current link began
        self._linked = self._links = 0
        self.feed(html)
        self.close()
        self._end_line()

    # The whole page is given at once, so what is not closed now never is: it ends at the next ">" or with the page.
    def parse_comment(self, i: int, report: int = 1) -> int:
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_starttag(self, i: int) -> int:
        return self._closed(i, super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._closed(i, super().parse_endtag(i))

    def parse_html_declaration(self, i: int) -> int:
        return self._closed(i, super().parse_html_declaration(i))

    def _closed(self, start: int, end: int) -> int:
        return end if end >= 0 else self.rawdata.find(">", start) + 1 or len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        top = self.elements[self._open[-1]]
        if tag == "br":
            self._line.append(" ")
        elif tag == "a" and any(name == "href" for name, _ in attrs):
            self._link = len(self._open)
            self._links += 1
        if tag not in BLOCKS:
            if top.dropped and top.tag == tag:
                top.same += 1
            elif tag not in VOID and _is_dropped(tag, attrs):
                self._phrases += 1
                self._add(tag, attrs, True)
            return
        self._end_line()
        if self.elements[self._open[-1]].tag == "p":
            self._close(len(self._open) - 1)
        if tag in _ENDED_BY:
            ended, within = _ENDED_BY[tag]
            depth = self._find(ended | within)
            if self.elements[self._open[depth]].tag in ended:
                self._close(depth)
        if tag not in VOID:
            self._add(tag, attrs, _is_dropped(tag, attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = 0
        if tag in BLOCKS:
            self._end_line()
        elif not self._phrases:
            return
        depth = self._find({tag})
        if depth and (element := self.elements[self._open[depth]]).same:
            element.same -= 1
        elif depth:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        top = self.elements[self._open[-1]]
        if top.dropped and top.tag not in BLOCKS:
            return
        self._line.append(data)
        if self._link:
            self._linked += len(data)

    def _find(self, tags: set[str] | frozenset[str]) -> int:
        """How deep the innermost open element with one of the tags is; 0 if there is none."""
        return next((depth for depth in range(len(self._open) - 1, 0, -1) if self.elements[self._open[depth]].tag in tags), 0)

    def _add(self, tag: str, attrs: list[tuple[str, str | None]], dropped: bool) -> None:
        header = tag == "header" or not _lead_words(attrs).isdisjoint(("header", "masthead"))
        self.elements.append(_Element(tag, self._open[-1], dict(attrs).get("class"), dropped, header and tag not in WHOLE))
        self._open.append(len(self.elements) - 1)

    def _close(self, depth: int) -> None:
        self._phrases -= sum(self.elements[at].tag not in BLOCKS for at in self._open[depth:])
        del self._open[depth:]
        if self._link > depth:
            self._link = 0

    def _end_line(self) -> None:
        while self.elements[self._open[-1]].dropped and self.elements[self._open[-1]].tag not in BLOCKS | NEVER_CLOSED_BY_BLOCKS:
            self._close(len(self._open) - 1)  # a phrase ends with its line at the latest
        text = " ".join("".join(self._line).split())
        element = self.elements[self._open[-1]]
        if text:
            self.blocks.append((self._open[-1], text))
            element.chars += len(text)
            element.linked += min(len(text), self._linked)
            element.points += len(text) / 100 + len(_COMMAS.findall(text))
        element.links += self._links
        self._line.clear()
        self._linked = self._links = 0


def _lead_words(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The first and the last word of each class and of the id, in lower case."""
    found = set()
    for name in " ".join(value or "" for name, value in attrs if name in ("class", "id")).split():
        parts = [part.lower() for part in _WORD.findall(name)]
        if parts and parts[0] not in TELLING:
            found |= {parts[0], parts[-1]}
    return found


def _is_dropped(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in DROPPED or not attrs:
        return tag in DROPPED
    given = dict(attrs)
    hidden = "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", given.get("style") or "")
    return bool(hidden) or given.get("role") in _ROLES or (tag not in WHOLE and not _lead_words(attrs).isdisjoint(DROPPED_NAMES))


def main_text(html: str | None) -> str:
    """The article of a page: its blocks of text in page order, one line each.

    White space inside a block is one space. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and readers'
    comments are left out; headings stay, also in the header of an article. Null, empty and textless pages give an empty text.
    Tags that are never closed, and a page that is cut off anywhere, are read as browsers read them.
    """
    page = _Page(html or "")
    elements = page.elements

    # From the inside out: what an element holds, without its dropped parts and headers.
    for element in reversed(elements[1:]):
        parent = elements[element.parent]
        element.article |= element.tag in MARKED or element.tag == "h1"
        parent.article |= element.article
        element.dropped |= element.tag == "form" and not element.article
        if not element.dropped and not element.header:
            parent.points += element.points * (1.0 if element.tag in PARAGRAPHS else PASSED)
            parent.chars += element.chars
            parent.linked += element.linked
            parent.links += element.links

    # From the outside in: what is left of the page, and its best element.
    left = [True] * len(elements)
    in_article, in_header = [False] * len(elements), [False] * len(elements)
    best, most = 0, _score(elements[0])
    for at, element in enumerate(elements[1:], 1):
        in_article[at] = in_article[element.parent] or element.tag == "article"
        in_header[at] = in_header[element.parent] or element.header
        menu = element.links >= MENU_LINKS and _linked(element) > 0.9
        left[at] = left[element.parent] and not element.dropped and (in_article[at] or not (menu or in_header[at]))
        if left[at] and element.chars and element.tag not in PARAGRAPHS and not in_header[at] and _score(element) > most:
            best, most = at, _score(element)

    chosen = elements[best]
    inside = [best == 0] * len(elements)
    for at, element in enumerate(elements[1:], 1):
        beside = element.parent == chosen.parent and chosen.tag not in MARKED and _is_more_of(element, chosen)
        inside[at] = inside[element.parent] or at == best or beside
    return "\n".join(text for at, text in page.blocks if inside[at] and left[at] and (not in_header[at] or elements[at].tag in HEADINGS))


def _linked(element: _Element) -> float:
    """The share of an element's text that is in links."""
    return element.linked / max(1, element.chars)


def _score(element: _Element) -> float:
    return (element.points + MARKED.get(element.tag, 0.0)) * (1 - _linked(element))


def _is_more_of(element: _Element, chosen: _Element) -> bool:
    """Whether an element beside the chosen one looks like more of the article."""
    alike = element.tag == chosen.tag and element.kind == chosen.kind
    return _linked(element) <= MOST_LINKED and (alike or element.tag in PARAGRAPHS or element.points >= LEAST_SHARE * chosen.points)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with the :func:`main_text` of each page in ``text_col``; a column of that name is replaced.

    All rows stay, and all other columns or those in ``keep``. Pages are read whole, one at a time, wherever their rows lie.
    """

    def texts(html: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(page) for page in html.to_pylist()], pa.string())]

    return add_columns(pages, html_col, texts, f"`{text_col}` string", keep)
