"""The main text of web pages.

A page is read as a flat list of text blocks. A decision tree tells article
text from everything around it by a block's words and links, those of its
neighbours, and the kind of element it lies in. It is trained on a small
table of labelled blocks.

The name of an element can mislead: a form or an element of the class
"header-fixed" may hold the whole page. So a name is weighed by how much of
the page's text lies outside all elements that bear it.
"""

from __future__ import annotations

import csv
import io
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from html import unescape
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gatewatch.llm.batches import keep_batches_small

# Elements that stand in a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text of the page.
HIDDEN = frozenset("button datalist head iframe math noscript object option script select style svg template "
                   "textarea title".split())
# Elements that may stand in a page's head.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# How much an element is made for running text and its headings; others have 0.
PARAGRAPHS = dict.fromkeys("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 p pre".split(), 2) | {"li": 1}
# Elements that may be begun while a paragraph is open; all others end it.
IN_PARAGRAPH = INLINE | HIDDEN | {"area", "audio", "canvas", "embed", "map", "param", "source", "track", "video"}
# End tags that may be left out: which open elements end when one begins, and what they never reach out of.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"tr"}),
        "tr": ({"tr"}, set()), "tbody": ({"thead", "tbody", "tfoot"}, set())}
ENDS |= {"dd": ENDS["dt"], "th": ENDS["td"], "thead": ENDS["tbody"], "tfoot": ENDS["tbody"]}
# Elements that no omitted end tag reaches out of.
CLOSED = frozenset("caption html object table template".split())
# Elements that hold what surrounds an article.
AROUND = frozenset("aside dialog footer header menu nav".split())
# Words in an element's class, id or role that say the same if there is text elsewhere.
HINTS = re.compile(
    r"(?!(?:has|no|with|without)[_-])(?:.*[_-])?"
    r"(?:ads?|adverts?|advertisements?|alert|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|"
    r"disclaimer|discussion|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|"
    r"promos?|promoted|recommended|related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor|"
    r"sponsored|subscribe|toolbar|(?P<vague>widget))(?:$|[_-])", re.IGNORECASE)
# Where markup begins: a start tag, an end tag, a comment or a declaration.
MARKUP = re.compile(r"<(?:([a-zA-Z][^\t\n\r\f />]*)|/([a-zA-Z][^\t\n\r\f />]*)|!--|[!?/])")
ATTRIBUTE = re.compile(r"""[\t\n\r\f /]*([^\t\n\r\f />][^\t\n\r\f />=]*)"""
                       r"""(?:[\t\n\r\f ]*=[\t\n\r\f ]*(?:"([^"]*)"|'([^']*)'|([^\t\n\r\f >]*)))?""")
COMMENT_END = re.compile(r"--!?>")
# Elements whose content is text up to their end tag.
RAW = frozenset("iframe script style textarea title".split())
LONG_NUMBER = re.compile(r"&#(?:[0-9]{8,}|[xX][0-9a-fA-F]{8,});?")  # no character has such a number
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "around", "article",
            "paragraph")
# A name is believed if more than this share of the page's text lies outside all elements that bear it.
MOSTLY = 0.5
# One that ends in a telling word also is if so many words outside might be an article.
ENOUGH = 15


@dataclass(frozen=True)
class Mark:
    """An element that by its names may hold what surrounds an article.

    ``above`` is the place of the next such element around it, and ``within``
    has the names of both and of all further ones. ``plain`` is set if a name
    ends in a telling word ("site-comments", not "comments-open"), ``vague`` if
    neither it nor one of the others is plain or sure, and ``sure`` if one of
    them is an element of ``AROUND``.
    """

    above: int
    names: frozenset[str]
    within: frozenset[str]
    plain: bool
    vague: bool
    sure: bool


@dataclass
class Block:
    """One block: its text, how many of its words are links, and where it lies."""

    mark: int
    article: bool
    paragraph: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


@dataclass(frozen=True)
class Open:
    """An element that is open, with what holds for text in it."""

    tag: str
    mark: int
    article: bool
    hidden: bool
    link: bool
    paragraph: int


class _Reader:
    """Collects a page's blocks. End tags may be missing or out of order.

    Each tag takes the same time however many elements are open, and each
    character is looked at a fixed number of times, so malformed pages take no
    longer than others.
    """

    def __init__(self, page: str) -> None:
        self.open = [Open("", 0, False, False, False, 0)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag among the open elements
        self.marks = [Mark(0, frozenset(), frozenset(), False, True, False)]
        self.blocks = [Block(0, False, 0)]
        self._read(page)

    def _read(self, page: str) -> None:
        at, endless = 0, set()
        while at < len(page):
            start = MARKUP.search(page, at)
            self._text(page[at:start.start() if start else len(page)])
            if not start:
                return
            at = start.end()
            if start[1]:
                tag, attributes = start[1].lower(), []
                while found := ATTRIBUTE.match(page, at):
                    attributes.append((found[1].lower(), unescape(found[2] or found[3] or found[4] or "")))
                    at = found.end()
                at = page.find(">", at) + 1
                if not at:
                    return  # the page ends within a tag
                self._start_tag(tag, attributes)
                if tag in RAW and tag not in endless:
                    if end := re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(page, at):
                        at = end.start()
                    elif tag in ("script", "style"):
                        return
                    else:
                        endless.add(tag)
            elif start[0] == "<!--":
                end = COMMENT_END.search(page, at - 2)
                at = end.end() if end else len(page)
            else:
                at = page.find(">", at) + 1 or len(page)
                if start[2]:
                    self._end_tag(start[2].lower())

    def _start_tag(self, tag: str, attributes: list[tuple[str, str]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self._in_head():
            self._end({"head"})
        if tag not in IN_PARAGRAPH:
            self._end({"p"}, {"td", "th", "button"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag not in INLINE:
            self._new_block()
        elif tag == "br":
            self.blocks[-1].parts.append(" ")
        if tag not in VOID:
            around = self.open[-1]
            self.places[tag].append(len(self.open))
            self.open.append(Open(
                tag, self._mark(tag, attributes), around.article or tag in ("article", "main"),
                around.hidden or tag in HIDDEN, around.link or tag == "a",
                around.paragraph if tag in INLINE else PARAGRAPHS.get(tag, 0)))
            if tag not in INLINE:
                self._new_block()

    def _mark(self, tag: str, attributes: list[tuple[str, str]]) -> int:
        """The place of the innermost mark in an element that begins now."""
        above = self.open[-1].mark
        if not attributes and tag != "form" and tag not in AROUND:
            return above
        found = [m for k, v in attributes if k in ("class", "id", "role") for m in map(HINTS.match, v.split()) if m]
        names, plain = {m.string for m in found}, any(m.end() == len(m.string) and not m["vague"] for m in found)
        if tag == "form":
            names.add(tag)
        if tag in ("html", "body") or not names and tag not in AROUND:
            return above
        outer = self.marks[above]
        sure = outer.sure or tag in AROUND
        self.marks.append(Mark(above, frozenset(names), outer.within | names, plain,
                               outer.vague and not plain and not sure, sure))
        return len(self.marks) - 1

    def _in_head(self) -> bool:
        return self.open[-1].tag == "head"

    def _innermost(self, tags: Set[str]) -> int:
        """Place of the innermost open element of these tags, or 0."""
        return max([self.places[tag][-1] for tag in tags if self.places.get(tag)], default=0)

    def _close(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def _end(self, tags: set[str], within: Set[str] = frozenset()) -> None:
        """End open elements whose end tag was left out, with all that is open in them."""
        place = self._innermost(tags)
        if place and place > self._innermost(within | CLOSED):
            self._close(place)

    def _end_tag(self, tag: str) -> None:
        if place := self._innermost({tag}):
            self._close(place)
        if tag not in INLINE:
            self._new_block()

    def _new_block(self) -> None:
        around = self.open[-1]
        if not self.blocks[-1].parts:
            self.blocks.pop()
        self.blocks.append(Block(around.mark, around.article, around.paragraph))

    def _text(self, data: str) -> None:
        if not data:
            return
        data = unescape(LONG_NUMBER.sub("\ufffd", data))
        if self._in_head() and data.strip():
            self._end({"head"})
            self._new_block()
        if not self.open[-1].hidden:
            self.blocks[-1].parts.append(data)
            if self.open[-1].link:
                self.blocks[-1].linked += len(data.split())


def believed(marks: list[Mark], words: np.ndarray, articles: np.ndarray) -> np.ndarray:
    """Whether each mark, or one around it, does hold what surrounds an article.

    ``words`` has the unlinked words that lie in each mark and in none within
    it, and ``articles`` how many of its blocks lie in an article element. If
    there is such an element, names apart from it are believed. Of the others,
    plain ones are judged first, and the rest by what is left then.
    """
    words, articles = words.tolist(), articles.tolist()
    holds = list(articles)
    for i in range(len(marks) - 1, 0, -1):
        holds[marks[i].above] += holds[i]
    known = any(n for mark, n in zip(marks, articles) if mark.vague)
    around = [mark.sure or i > 0 and known and not n for i, (mark, n) in enumerate(zip(marks, holds))]
    maybe = [sum(n for mark, n in zip(marks, words) if mark.vague)]
    for plain in (True, False):
        named: Counter = Counter()
        for mark, n, out in zip(marks, words, around):
            if not out:
                named.update(dict.fromkeys(mark.within, n))
        total = sum(n for n, out in zip(words, around) if not out)
        for i, mark in enumerate(marks[1:], 1):
            if plain:
                maybe.append(maybe[mark.above] + (0 if marks[mark.above].vague else words[mark.above]))
            around[i] = around[i] or around[mark.above] or mark.plain == plain and (
                max(named[n] for n in mark.names) < (1 - MOSTLY) * total or plain and maybe[i] >= ENOUGH)
    return np.array(around)


def read_blocks(page: str | None) -> tuple[list[str], np.ndarray]:
    """The texts of a page's blocks in order, and a row of ``FEATURES`` for each."""
    reader = _Reader(page or "")
    found = [(text, b) for b in reader.blocks if (text := " ".join("".join(b.parts).split()))]
    sizes = np.array([len(text.split()) for text, _ in found], float)
    links = np.array([min(b.linked, n) / n for (_, b), n in zip(found, sizes)])
    marks = np.array([b.mark for _, b in found], int)
    around = believed(reader.marks, np.bincount(marks, sizes * (1 - links), len(reader.marks)),
                      np.bincount(marks, [b.article for _, b in found], len(reader.marks)))
    shifted = [np.concatenate([[0], x, [0]]) for x in (sizes, links)]
    return [text for text, _ in found], np.column_stack([
        sizes, links, shifted[0][:-2], shifted[1][:-2], shifted[0][2:], shifted[1][2:],
        around[marks], [b.article for _, b in found],
        [b.paragraph for _, b in found]]).reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class Node:
    """A leaf with the share of article text, or a question with two branches."""

    share: float
    feature: int = -1
    limit: float = 0.0
    below: Node | None = None
    above: Node | None = None


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8, least: int = 4) -> Node:
    """Train a decision tree by the splits that lower Gini impurity most."""
    share = float(labels.mean())
    best = (share * (1 - share) * len(rows) - 1e-9, -1, 0.0)
    if depth and 0 < share < 1:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                sides = [labels[rows[:, feature] <= limit], labels[rows[:, feature] > limit]]
                if min(map(len, sides)) >= least:
                    best = min(best, (sum(x.mean() * (1 - x.mean()) * len(x) for x in sides), feature, float(limit)))
    if best[1] < 0:
        return Node(share)
    low = rows[:, best[1]] <= best[2]
    return Node(share, *best[1:], grow_tree(rows[low], labels[low], depth - 1, least),
                grow_tree(rows[~low], labels[~low], depth - 1, least))


def is_article(tree: Node, rows: np.ndarray) -> np.ndarray:
    """Whether each block is article text."""
    if tree.feature < 0:
        return np.full(len(rows), tree.share >= 0.5)
    low = rows[:, tree.feature] <= tree.limit
    return np.where(low, is_article(tree.below, rows), is_article(tree.above, rows))


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The labelled table that comes with this package (``blocks.csv``)."""
    rows = list(csv.DictReader(io.StringIO(files(__package__).joinpath("blocks.csv").read_text())))
    return (np.array([[float(r[f]) for f in FEATURES] for r in rows]), np.array([int(r["keep"]) for r in rows]))


def main_text(html: Column, tree: Node | None = None) -> Column:
    """The article text of each page, its blocks joined by an empty line.

    Character references are decoded and white space within a block becomes
    one space. Null and empty pages, and pages without an article, give an
    empty text. ``tree`` is by default trained on ``labelled_blocks``.
    """
    keep_batches_small()
    tree = tree or grow_tree(*labelled_blocks())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            read = map(read_blocks, pages)
            yield pd.Series(["\n\n".join(t for t, keep in zip(texts, is_article(tree, rows)) if keep)
                             for texts, rows in read], dtype=object)

    return extract(html)
