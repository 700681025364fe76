"""The main text of web pages, found by two passes over their blocks.

A page is cut into blocks of text at its block elements. Elements that never hold the main text
(menus, page headers and footers, sidebars, notices, adverts, forms, reader comments) are left
out by their tag or class. The first pass decides the other blocks by simple counts: many links
mean a list of links, and a long text with many stop words is running text. Short blocks, such as
headings, and long ones without stop words stay open. The second pass gives each open block the
label of its nearest decided neighbours, looked for within the same element first and then
further out, but never beyond an ``article`` or ``main`` element.
"""

from __future__ import annotations

import re
from bisect import bisect
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.texts import map_texts

LONG = 70                 # characters from which running text is told by its stop words
STOP_SHARE = 0.25         # of the words of running text, at least
LINK_SHARE = 0.5          # of the characters of a list of links, more than this

# The most frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i if in is it its not of on or she so that the their
there they this to was we were which who will with you
aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im ist
mit nach nicht noch nur oder sich sie sind über um und von vor war wie wird zu zum zur
au aux avec ce ces cette comme dans de du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour
qu que qui sa se ses son sont sur un une vous
al como con del el ella era esta este ha las lo los más me mi muy no nos o para pero por porque sin sobre su sus también
te y ya
anche che chi ci come da dal dei della delle di gli ho io loro ma nel nella non per più quando questo questa si sono
ao aos até com da das do dos e ela ele em entre era essa esse eu foi isso já mais mas mesmo na nas não nos num os pela
pelo quando se sem ser seu sua também tem um uma
aan bij daar dat de deze dit door een er haar heeft het hij hoe ik je kan maar meer men met naar niet nog ook op te tot
uit van voor werd wordt ze zich zijn zo
""".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FRAMES = frozenset(["article", "main"])
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section select summary table tbody
td tfoot th thead tr ul
""".split())
# Elements whose end tag may be left out: what ends them, and where the search for them stops.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = frozenset("dl menu ol table ul".split())
DEEPEST = 500             # elements inside each other; what is nested deeper stands side by side
UNSEEN = frozenset("applet audio canvas iframe math noscript object script style svg template title video".split())
OUTSIDE = frozenset("aside button datalist dialog footer form label menu nav search select textarea".split())
# Parts of class names, ids and roles of elements that hold no main text.
OUTSIDE_NAMES = frozenset("""
ad ads adsense advert advertisement adverts advertising alert banner breadcrumb breadcrumbs complementary comment
comments consent contentinfo cookie cookies copyright disqus footer gdpr login masthead menu menubar modal nav navbar
navigation newsletter notice pager pagination popup promo promoted promotion recommended related replies respond search
share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets
""".split())
# Elements so named often hold articles or texts of their own, which are no main text either.
WITH_ARTICLES = frozenset("""
aside comment comments complementary disqus recommended related replies respond sidebar widget widgets
""".split())
WITHOUT = frozenset(["has", "no", "non", "not", "with", "without"])      # as in "no-sidebar"
WORD = re.compile(r"[^\W\d_]+")
UNFINISHED = re.compile(r"<[A-Za-z/!?][^<>]*\Z")          # a tag that the page's end cuts off
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Element:
    """An open block element."""

    tag: str
    number: int
    outside: bool          # its texts are left out
    articles_too: bool     # and so are those of articles in it


PAGE = Element("", 0, False, False)


@dataclass
class Block:
    """A run of text between the borders of block elements.

    ``path`` has the numbers of the elements around it. It begins with the nearest ``article`` or
    ``main`` if there is one (``framed``), else with the page.
    """

    text: str
    link_share: float
    item: bool
    framed: bool
    path: tuple[int, ...]
    good: bool | None = None


def _names(attributes: dict[str, str | None]) -> set[str]:
    """Lower-case parts of the element's class names, id and role, except of names that negate them."""
    found: set[str] = set()
    for name in " ".join(attributes.get(a) or "" for a in ("class", "id", "role")).split():
        parts = [p.lower() for p in NAME_PART.findall(name)]
        if not WITHOUT.intersection(parts):
            found.update(parts)
    return found


class _Blocks(HTMLParser):
    """Cuts a page into the blocks that could be main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked, self.links, self.unseen, self.count = 0, 0, [], 0

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        """The element that starts here, with whether its texts are left out."""
        self.count += 1
        names = _names(attributes) if attributes else set()
        outside, articles_too = (self.open[-1].outside, self.open[-1].articles_too) if self.open else (False, False)
        if tag == "main" or tag == "article" and not articles_too:
            # Anything around it that is left out has lost its end tag, or is a form around the whole page.
            outside = articles_too = tag == "article" and not names.isdisjoint(WITH_ARTICLES)
        elif tag not in ("html", "body"):
            header = tag == "header" or "header" in names
            outside = (outside or tag in OUTSIDE or not names.isdisjoint(OUTSIDE_NAMES)
                       or header and not any(e.tag in FRAMES for e in self.open))
            articles_too = articles_too or tag == "aside" or not names.isdisjoint(WITH_ARTICLES)
        return Element(tag, self.count, outside, articles_too)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not (self.open and self.open[-1].outside):
            frame = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag in FRAMES), None)
            around = [PAGE, *self.open] if frame is None else self.open[frame:]
            self.blocks.append(Block(text, self.linked / len(text), any(e.tag == "li" for e in self.open[-2:]),
                                     frame is not None, tuple(e.number for e in around)))
        self.text, self.linked = [], 0

    def _end_implied(self, tag: str) -> None:
        """End the elements that the start of another one ends."""
        if self.open and self.open[-1].tag == "p":
            self.open.pop()
        ends = None
        for i in range(len(self.open) - 1, -1, -1) if tag in CLOSES else ():
            if self.open[i].tag in LISTS:
                break
            if self.open[i].tag in CLOSES[tag]:
                ends = i
        if ends is not None:
            del self.open[ends:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self.unseen.append(tag)
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links += 1
        elif tag in BLOCKS or tag in OUTSIDE:
            self.end_block()
            if tag in VOID:
                return
            if tag in FRAMES or tag == "body":
                self.unseen = []              # an end tag was left out
            self._end_implied(tag)
            element = self._element(tag, dict(attrs))
            if len(self.open) == DEEPEST:
                self.open.pop()
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag):]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS or tag in OUTSIDE:
            self.end_block()
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag == tag), None)
            if at is not None:
                del self.open[at:]
                self.links = 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)      # the slash means nothing in HTML, except in drawings
        if tag in UNSEEN:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def _decide(blocks: list[Block]) -> None:
    """First pass: tell running text and lists of links, and leave the rest open."""
    for block in blocks:
        long = len(block.text) >= LONG
        if block.link_share > LINK_SHARE and (long or block.item or not block.framed):
            block.good = False
        elif long:
            words = WORD.findall(block.text.lower())
            if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
                block.good = True
    if not any(block.good for block in blocks):
        # The page's language is none of those above: its length alone tells running text.
        for block in blocks:
            if block.good is None and len(block.text) >= LONG:
                block.good = True


def _inherit(blocks: list[Block]) -> None:
    """Second pass: give open blocks the label of the nearest decided ones.

    Where no element around a block holds a decided one, it is main text.
    """
    inside: dict[int, list[int]] = {}     # places of the decided blocks within each element
    for at, block in enumerate(blocks):
        if block.good is not None:
            for number in block.path:
                inside.setdefault(number, []).append(at)
    labels = [block.good for block in blocks]
    for at, block in enumerate(blocks):
        if block.good is None:
            near = next((inside[n] for n in reversed(block.path) if n in inside), None)
            if near is None:
                block.good = True
                continue
            i = bisect(near, at)
            before, after = near[i - 1] if i else None, near[i] if i < len(near) else None
            if before is None or after is None:
                block.good = labels[after if before is None else before]
            elif at - before == after - at:
                block.good = bool(labels[before] or labels[after])
            else:
                block.good = labels[before if at - before < after - at else after]


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by single spaces."""
    parser = _Blocks()
    parser.feed(UNFINISHED.sub("", html or ""))
    parser.close()
    parser.end_block()
    _decide(parser.blocks)
    _inherit(parser.blocks)
    return " ".join(block.text for block in parser.blocks if block.good)


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The columns ``keep`` of every page and ``text``, its main text.

    White space within a block becomes one space, and nothing else of the text is changed or cut.
    Null and empty pages, and pages without any text, give an empty text. Text without markup is a
    single block. Rows with equal ids are pages of their own.
    """
    def start():
        return lambda column: [pa.array([main_text(html) for html in column.to_pylist()], pa.string())]

    return map_texts(pages, list(keep), html_col, "text string", start)
