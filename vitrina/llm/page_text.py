"""The main text of web pages: the article without what surrounds it.

The page is read into a tree. Every paragraph earns points for its length and commas and passes them to
the elements around it, in full to the nearest and less to those further out. Points are discounted by
the share of text that stands in links. The element with the most points holds the article; siblings
that read like a part of it are kept with it.

Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments take
no part, known by their element or by the names that authors give them.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that only format or link the text around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small strike strong "
             "sub sup time tt u var".split())
#: Elements that hold one paragraph; what holds them is a container.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption summary".split())
#: Elements that end when one of the same kind begins, and the elements that shield them from it.
REPEATED = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",)}
#: Elements that never belong to an article.
OUTSIDE = set("head script style template noscript nav aside footer form button select textarea iframe object svg "
              "canvas dialog menu".split())
#: Words in class, id and role that mark what surrounds an article.
OUTSIDE_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                    "disqus footer login masthead menu modal nav navbar navigation newsletter notice pagination popup "
                    "promo promoted recommended related share sharing sidebar signup social sponsor sponsored subscribe "
                    "widget".split())
CUT_TAG = re.compile(r"^</?[a-zA-Z].*", re.S)
NAME_GAP = re.compile(r"[^a-z]+")

#: Share of its points that a paragraph passes to each element around it, from the nearest outwards.
SHARES = (1.0, 0.5, 0.25, 0.125)
#: A sibling is kept from this share of the best element's points.
SIBLING_SHARE = 0.2
#: Most of a kept sibling's text that may stand in links.
LINK_LIMIT = 0.25


class _Page(HTMLParser):
    """Elements of a page in order (tag, parent, whether outside an article) and its blocks of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["root"], [0]
        #: 0: part of the article, 1: outside by its name, 2: outside by its element.
        self.outside = [0]
        self.open = [0]
        self.count = Counter()
        self.links = 0
        #: Of each block: its element, the pieces of its text and how many characters stand in links.
        self.blocks: list[tuple[int, list[str], list[int]]] = []
        self.fresh = True
        self.feed(html)
        # A tag that the page's end cuts short is no text.
        self.rawdata = CUT_TAG.sub("", self.rawdata)
        self.close()

    def _end(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.count[self.tags[node]] -= 1
        del self.open[depth:]
        self.fresh = True

    def _depth(self, tag: str, shields: tuple[str, ...] = ()) -> int | None:
        """Where the innermost open element of this kind stands, if nothing shields it."""
        if self.count[tag] > 0:
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[depth]]
                if name == tag:
                    return depth
                if name in shields:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            return
        if tag in VOID:
            self.fresh |= tag == "hr"
            if tag == "br":
                self.handle_data(" ")
            return
        if tag != "span":
            # A paragraph ends where the next block begins.
            ended = self._depth("p", ("table", "button"))
            if ended is None and tag in REPEATED:
                kinds = {"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}.get(tag, (tag,))
                ended = max((d for k in kinds if (d := self._depth(k, REPEATED[tag])) is not None), default=None)
            if ended is not None:
                self._end(ended)
            self.fresh = True
            self.links = 0
        parent = self.open[-1]
        outside = self.outside[parent]
        if tag in OUTSIDE or (tag == "header" and not self.count["article"]):
            outside = 2
        elif not outside and attrs and tag not in ("html", "body", "main"):
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
            outside = int(hidden or not OUTSIDE_NAMES.isdisjoint(NAME_GAP.split(names.lower())))
        self.open.append(len(self.tags))
        self.count[tag] += 1
        self.tags.append(tag)
        self.parents.append(parent)
        self.outside.append(outside)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The slash means nothing but for elements without content and in drawings.
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.count["svg"] > 0:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        depth = self._depth(tag)
        if depth is not None:
            fresh = self.fresh
            self._end(depth)
            self.fresh = fresh or tag != "span"

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if self.fresh or self.outside[element] != self.outside[self.blocks[-1][0]]:
            while self.tags[element] == "span" and not self.outside[element]:
                element = self.parents[element]
            self.blocks.append((element, [], [0]))
            self.fresh = False
        _, pieces, linked = self.blocks[-1]
        pieces.append(data)
        if self.links:
            linked[0] += len(data)


def _article(page: _Page, blocks: list[tuple[int, str, int]]) -> set[int]:
    """The elements whose text makes up the article."""
    tags, parents = page.tags, page.parents
    points, chars, linked = ([0.0] * len(tags) for _ in range(3))
    for element, text, in_links in blocks:
        chars[element] += len(text)
        linked[element] += min(in_links, len(text))
        earned = 1 + text.count(",") + min(len(text) / 100, 3)
        holder = parents[element] if tags[element] in PARAGRAPHS else element
        for share in SHARES:
            points[holder] += earned * share
            if not holder:
                break
            holder = parents[holder]
    for node in range(len(tags) - 1, 0, -1):
        chars[parents[node]] += chars[node]
        linked[parents[node]] += linked[node]
    density = [b / a if a else 0.0 for a, b in zip(chars, linked)]
    score = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(len(tags)), key=lambda n: (score[n], n))
    node = best
    while node:
        node = parents[node]
        if tags[node] == "article" or (tags[node] == "main" and tags[best] != "article"):
            best = node
    kept = {best}
    for node in range(1, len(tags)):
        if parents[node] == parents[best] and node != best and chars[node] and density[node] <= LINK_LIMIT:
            if tags[node] in PARAGRAPHS or (tags[node] != "article" and score[node] >= SIBLING_SHARE * score[best]):
                kept.add(node)
    for node in range(1, len(tags)):
        if parents[node] in kept and node != parents[node]:
            kept.add(node)
    return kept


def extract(html: str | None) -> str:
    """The main text of one page, one line per block; empty for null, empty and textless pages.

    White space within a block counts as one space. Pages without any markup are all text. Should every
    text of a page stand in elements with the names of surroundings, these names are ignored.
    """
    page = _Page(html or "")
    blocks = [(element, " ".join("".join(pieces).split()), linked[0]) for element, pieces, linked in page.blocks]
    for limit in (0, 1):
        inside = [b for b in blocks if b[1] and page.outside[b[0]] <= limit]
        if inside:
            kept = _article(page, inside)
            return "\n".join(text for element, text, _ in inside if element in kept)
    return ""


@F.arrow_udf(StringType())
def main_text(html: pa.Array) -> pa.Array:
    """The main text of each page, see ``extract``."""
    return pa.array([extract(h.as_py()) for h in html], pa.string())


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text to a table of pages, whose other columns and rows stay as they are.

    Rows repeat in the result as they do in the table. A column of the new name is replaced.
    """
    return pages.withColumn(name, main_text(F.col(f"`{html}`")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of a folder with its length in characters."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
