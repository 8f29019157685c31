"""Main text of web pages by classifying their text blocks.

A page is read as a flat list of text blocks.  A block's word count and link density, those of
its neighbours, and the kind of region it stands in tell whether it belongs to the article.  A
decision tree, grown from a small table of labelled blocks, makes that choice.  Whatever its name, an
element that holds most of a page's text is no surroundings.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from alertlake.deploy import ship_package
from alertlake.sources.tables import read_table

#: Labelled blocks: words and link density of the block, of the one before and the one after it,
#: region (1 article, 0 unmarked, -1 perhaps and -2 surely a menu or other surroundings), and 1 if it belongs to the article.
LABELLED_BLOCKS = [
    (8, 0.0, 0, 0.0, 60, 0.0, 1, 1), (60, 0.0, 8, 0.0, 45, 0.0, 1, 1), (2, 0.0, 45, 0.0, 30, 0.0, 1, 1),
    (1, 0.0, 1, 0.0, 0, 0.0, 1, 1), (30, 0.1, 2, 0.0, 0, 0.0, 1, 1), (12, 0.3, 20, 0.0, 2, 1.0, 1, 1),
    # Linked headings, and lists of references and links, inside an article.
    (4, 1.0, 50, 0.0, 5, 1.0, 1, 1), (6, 1.0, 4, 1.0, 3, 1.0, 1, 1), (9, 0.9, 30, 0.0, 40, 0.0, 1, 1),
    (3, 1.0, 0, 0.0, 60, 0.0, 1, 1), (14, 0.6, 2, 0.0, 12, 0.8, 1, 1), (12, 0.8, 14, 0.6, 0, 0.0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, -2, 0), (1, 1.0, 1, 1.0, 12, 0.0, -2, 0), (12, 0.0, 1, 1.0, 8, 0.0, -2, 0),
    (40, 0.0, 1, 1.0, 60, 0.0, -2, 0), (80, 0.0, 60, 0.0, 50, 0.0, -2, 0), (15, 0.2, 45, 0.0, 0, 0.0, -2, 0),
    (3, 0.0, 70, 0.0, 2, 0.0, -2, 0), (25, 0.05, 80, 0.0, 30, 0.0, -2, 0),
    # The same sizes inside and outside an article.
    (7, 0.0, 12, 0.0, 20, 0.0, 1, 1), (7, 0.0, 12, 0.0, 20, 0.0, -2, 0), (60, 0.0, 8, 0.0, 45, 0.0, -2, 0),
    (8, 0.0, 0, 0.0, 60, 0.0, -2, 0), (2, 0.0, 45, 0.0, 30, 0.0, -2, 0), (30, 0.1, 2, 0.0, 0, 0.0, -2, 0),
    (4, 0.0, 3, 1.0, 2, 1.0, 1, 1), (6, 0.0, 2, 1.0, 5, 1.0, 1, 1), (3, 0.0, 5, 0.0, 0, 0.0, 1, 1),
    (4, 0.0, 4, 0.0, 3, 1.0, 1, 1), (5, 0.2, 4, 1.0, 0, 0.0, 1, 1), (1, 0.0, 12, 0.0, 0, 0.0, 1, 1),
    # Pages that mark no regions.
    (55, 0.0, 7, 0.0, 48, 0.0, 0, 1), (48, 0.05, 55, 0.0, 35, 0.0, 0, 1), (35, 0.1, 48, 0.05, 4, 1.0, 0, 1),
    (7, 0.0, 2, 1.0, 55, 0.0, 0, 1), (5, 0.0, 60, 0.0, 40, 0.0, 0, 1), (14, 0.0, 30, 0.0, 25, 0.0, 0, 1),
    (22, 0.1, 5, 0.0, 3, 0.5, 0, 1), (90, 0.2, 3, 1.0, 2, 1.0, 0, 1), (18, 0.0, 24, 0.0, 2, 0.0, 0, 1),
    (12, 0.3, 20, 0.0, 2, 1.0, 0, 1),
    (2, 1.0, 0, 0.0, 70, 0.0, 0, 0), (6, 1.0, 3, 1.0, 45, 0.0, 0, 0), (25, 1.0, 4, 1.0, 60, 0.0, 0, 0), (3, 1.0, 50, 0.0, 60, 0.0, 0, 0),
    (2, 1.0, 0, 0.0, 3, 1.0, 0, 0), (3, 1.0, 2, 1.0, 2, 1.0, 0, 0), (2, 1.0, 3, 1.0, 7, 0.0, 0, 0),
    (20, 0.8, 3, 1.0, 15, 0.7, 0, 0), (15, 0.7, 20, 0.8, 2, 1.0, 0, 0), (4, 0.0, 3, 1.0, 2, 1.0, 0, 0),
    (6, 0.0, 2, 1.0, 5, 1.0, 0, 0), (5, 0.2, 4, 1.0, 0, 0.0, 0, 0), (3, 0.0, 5, 0.0, 0, 0.0, 0, 0),
    (9, 0.5, 35, 0.0, 2, 1.0, 0, 0), (30, 0.6, 60, 0.0, 3, 1.0, 0, 0), (4, 0.0, 4, 0.0, 3, 1.0, 0, 0),
    # Parts with a name that articles and their surroundings share, such as "social" or "header".
    (60, 0.0, 8, 0.0, 45, 0.0, -1, 1), (45, 0.05, 60, 0.0, 35, 0.1, -1, 1), (35, 0.1, 45, 0.0, 4, 1.0, -1, 1), (40, 0.0, 2, 1.0, 50, 0.0, -1, 1),
    (8, 0.0, 3, 1.0, 60, 0.0, -1, 1), (14, 0.0, 40, 0.0, 55, 0.0, -1, 1), (30, 0.0, 0, 0.0, 0, 0.0, -1, 1),
    (2, 1.0, 0, 0.0, 3, 1.0, -1, 0), (3, 1.0, 2, 1.0, 60, 0.0, -1, 0), (4, 0.0, 3, 1.0, 2, 1.0, -1, 0), (12, 0.7, 40, 0.0, 9, 0.6, -1, 0),
    (25, 0.9, 4, 1.0, 60, 0.0, -1, 0), (9, 0.0, 2, 1.0, 3, 1.0, -1, 0), (3, 0.0, 60, 0.0, 1, 1.0, -1, 0), (5, 0.0, 0, 0.0, 2, 1.0, -1, 0),
]

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*+(?:>|\Z)""", re.S)
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead title tr ul".split())
_UNSEEN = frozenset("iframe noscript object script style svg template textarea".split())
_AROUND = frozenset("aside button dialog footer form head header menu nav select".split())
_ARTICLE = frozenset(("article", "main"))
#: Parts of class, id and role names that mark what surrounds an article.
_NAMES = frozenset(
    "ad ads advert advertisement advertising breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer login modal nav navbar navigation newsletter popup sidebar signup sponsor sponsored subscribe".split())
#: Those that articles often have too.
_HINTS = frozenset("banner form header menu notice notification promo promotion related respond search share sharing social toolbar widget".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Za-z][a-z]*")


@cache
def _named(attributes: str) -> int:
    """-2 if an element's names mark surroundings, -1 if they may, else 0."""
    found = 0
    for names in _NAMED.findall(attributes):
        for name in "".join(names).split():
            parts = {w.lower() for w in _WORDS.findall(name)}
            if not parts & {"has", "no", "with", "without"}:
                found = min(found, -2 if parts & _NAMES else -1 if parts & _HINTS else 0)
    return found


def _regions(elements: list[tuple[int, str, int]], words: list[int]) -> list[int]:
    """The region of each element (number of its parent, tag, what its names say); ``words`` holds those directly in it."""
    inside, has_article = list(words), [tag in _ARTICLE for _, tag, _ in elements]
    for k in range(len(elements) - 1, 0, -1):  # parents come before their children
        inside[elements[k][0]] += inside[k]
        has_article[elements[k][0]] |= has_article[k]
    regions = [0]
    for k, (parent, tag, named) in enumerate(elements[1:], 1):
        outer = regions[parent]
        if tag in _ARTICLE:  # the tag says more than its names, but for a comment or teaser inside an article
            own = named if tag == "article" and outer == 1 and named else 1
        elif tag in ("html", "body"):
            own = 0
        elif tag == "header" and outer == 1:
            own = named  # an article's own heading
        else:
            own = -2 if tag in _AROUND else named
        if own < 0 and tag != "head" and 2 * inside[k] > inside[0] and (has_article[k] or not has_article[0]):
            own = 0
        regions.append(min(outer, own) if min(outer, own) < 0 else max(outer, own))
    return regions


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """Text, words, linked words and region of each non-empty text block, in page order."""
    blocks, text, linked = [], [], []
    elements, words = [(0, "", 0)], [0]  # every element, the page itself first, and the words directly in it
    held = [0]  # those open
    in_link, at = False, 0

    def end_block() -> None:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                links = len(html.unescape("".join(linked)).split()) if linked else 0
                blocks.append((joined, joined.count(" ") + 1, links, held[-1]))
                words[held[-1]] += blocks[-1][1]
            text.clear()
            linked.clear()

    def add(piece: str) -> None:
        text.append(piece)
        if in_link:
            linked.append(piece)

    while at < len(page):
        m = _TOKEN.search(page, at)
        if m is None:
            add(page[at:])
            break
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), m[1]
        if tag in _UNSEEN:
            if not closing and not m[3].endswith("/"):
                end = re.compile(f"</{re.escape(tag)}\\b[^>]*(?:>|\\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            add(" ")
        elif tag in _BLOCKS:
            end_block()
            if closing:
                for k in range(len(held) - 1, 0, -1):
                    if elements[held[k]][1] == tag:
                        del held[k:]
                        break
            elif tag != "hr":
                last = elements[held[-1]][1]
                if last in ("p", tag) and last in ("p", "li", "dt", "dd", "td", "th", "tr", "option"):
                    held.pop()
                elements.append((held[-1], tag, _named(m[3]) if m[3] else 0))
                words.append(0)
                held.append(len(elements) - 1)
    end_block()
    regions = _regions(elements, words)
    return [(joined, n, links, regions[k]) for joined, n, links, k in blocks]


def _features(blocks: list[tuple[str, int, int, int]]) -> Iterator[tuple]:
    around = [(0, 0.0), *((n, links / n) for _, n, links, _ in blocks), (0, 0.0)]
    for k, (_, _, _, region) in enumerate(blocks):
        yield *around[k + 1], *around[k], *around[k + 2], region


def grow_tree(rows: list[tuple]):
    """A decision tree over rows whose last value is 0 or 1: a share of ones, or (column, limit, up to it, above it)."""
    ones = sum(r[-1] for r in rows)
    if ones in (0, len(rows)):
        return ones / len(rows)
    best = None
    for column in range(len(rows[0]) - 1):
        values = sorted({r[column] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            sides = [[r[-1] for r in rows if (r[column] > limit) == side] for side in (False, True)]
            mixed = sum(sum(s) * (len(s) - sum(s)) / len(s) for s in sides)
            if best is None or mixed < best[0] - 1e-12:
                best = mixed, column, limit
    if best is None:
        return ones / len(rows)
    _, column, limit = best
    return column, limit, grow_tree([r for r in rows if r[column] <= limit]), grow_tree([r for r in rows if r[column] > limit])


def _decide(tree, row: tuple) -> bool:
    while isinstance(tree, tuple):
        tree = tree[3] if row[tree[0]] > tree[1] else tree[2]
    return tree >= 0.5


def main_text(page: str | None, tree) -> str:
    """The article of a page: its blocks joined by empty lines; empty if it has none."""
    blocks = text_blocks(page or "")
    return "\n\n".join(b[0] for b, row in zip(blocks, _features(blocks)) if _decide(tree, row))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Null html and pages without an article give an empty text.  Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    tree = grow_tree(LABELLED_BLOCKS)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(each, f"page_id {kind}, url string, text string, n_chars long")


def page_articles(spark, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_articles(read_table(spark, folder, "pages"))
