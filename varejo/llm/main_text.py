"""Main-text extraction from web pages by composite text density.

Every DOM node gets its characters per tag, adjusted for how much of them is
link text. The node whose children have the largest sum of densities holds the
article. The smallest density on the path from that node up to the body is the
threshold that further parts of the page must reach to belong to it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm.common import by_bytes

BATCH_BYTES = 4 << 20
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
NOT_TEXT = frozenset("head script style noscript template svg math iframe object canvas audio video map "
                     "nav footer aside form button select textarea dialog menu".split())
#: Words in class, id or role that mark a part of the page as something else.
OTHER_PARTS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent "
    "notice notices alert popup modal nav navbar navigation menu breadcrumb breadcrumbs sidebar aside widget "
    "footer header masthead comment comments respond disqus share sharing social related recommended newsletter "
    "subscribe subscription signup login search contentinfo complementary".split())
READERS = frozenset("comment comments respond disqus".split())
#: Words that may stand beside a mark in one name, as in site-footer or comments-area.
#: Others change what it says: has-sidebar and header-fixed name the page around it.
BESIDE_MARKS = frozenset("site top bottom left right area bar block body box container content div inner item list "
                         "section slot unit wrap wrapper".split())
#: A start tag that ends an open element of these kinds, unless a scope lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: All that can stand in a head; anything else ends it, since its end tag may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
SCOPES = frozenset("html body table ul ol dl div article section main td th blockquote".split())
TITLES = ("h1", "h2")
WORDS = re.compile(r"[a-z]+")
ROOT = 0


class PageTree(HTMLParser):
    """The page's nodes and its text, without the parts that are never article text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tag = [-1], ["html"]
        self.open = [ROOT]
        self.hidden = 0
        self.marks: dict[int, set[str]] = {}
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self.tag[self.open[-1]] == "head":
            self._end_open({"head"}, frozenset())
        if tag in VOID:
            if tag == "hr":
                self.block += 1
            elif tag == "br":
                self.handle_data(" ")
            return
        if tag in ("html", "body") and len(self.tag) > 1 and tag in self.tag:
            return
        if tag not in INLINE:
            self.block += 1
            self._end_open(ENDS.get(tag, {"p"}), SCOPES)
        self.parent.append(self.open[-1])
        self.tag.append(tag)
        self.open.append(len(self.tag) - 1)
        if self.hidden or self._is_other_part(tag, attrs):
            self.hidden += 1
        elif tag not in ("html", "body", "main") and (marks := marks_of(attrs)):
            if tag not in ("article", "header") or marks & READERS:
                self.marks[self.open[-1]] = marks

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a browser ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag not in ("html", "body"):  # what follows them still belongs to the body
            self._end_open({tag}, SCOPES if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        if self.tag[self.open[-1]] == "head" and data.strip():
            self._end_open({"head"}, frozenset())
        if not self.hidden:
            self.texts.append((self.open[-1], self.block, data))

    def _end_open(self, tags: set[str], scopes: frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[depth]]
            if tag in tags:
                self.hidden = max(0, self.hidden - (len(self.open) - depth))
                del self.open[depth:]
                return
            if tag in scopes:
                return

    def _is_other_part(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NOT_TEXT:
            return True
        if tag in ("html", "body", "main"):
            return False
        inside = any(self.tag[node] in ("article", "main") for node in self.open)
        if tag == "header" and not inside:
            return True
        return "hidden" in dict(attrs)

    def drop_marked_parts(self) -> None:
        """Leave out the texts of elements whose names mark them as something else.

        An element with an article or main element inside is the page around the
        article, whatever its name. So is one with most of the text, unless it holds
        readers' comments or the article stands elsewhere.
        """
        articles = [node for node, tag in enumerate(self.tag) if tag in ("article", "main") and node not in self.marks]
        around = set()
        for node in articles:
            while node > ROOT and node not in around:
                around.add(node)
                node = self.parent[node]
        self._drop({node for node, marks in self.marks.items() if marks & READERS and node not in around})
        sizes = [0] * len(self.tag)
        for node, _, text in self.texts:
            sizes[node] += len(" ".join(text.split()))
        for node in range(len(sizes) - 1, ROOT, -1):
            sizes[self.parent[node]] += sizes[node]
        has_article = any(sizes[node] for node in articles)
        self._drop({node for node in self.marks if node not in around and (has_article or 2 * sizes[node] <= sizes[ROOT])})

    def _drop(self, nodes: set[int]) -> None:
        if nodes:
            gone = [False] * len(self.tag)
            for node in range(1, len(gone)):
                gone[node] = node in nodes or gone[self.parent[node]]
            self.texts = [text for text in self.texts if not gone[text[0]]]


def marks_of(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words in class, id and role that name another part of the page."""
    found: set[str] = set()
    for key, value in attrs:
        if key in ("class", "id", "role"):
            for name in (value or "").lower().split():
                words = set(WORDS.findall(name))
                if words <= OTHER_PARTS | BESIDE_MARKS:
                    found |= words & OTHER_PARTS
    return found


def densities(tree: PageTree) -> tuple[list[float], list[float]]:
    """Each node's link-adjusted characters per tag, and the sum over its children."""
    n = len(tree.tag)
    chars, links = [0] * n, [0] * n
    tags, link_tags = [1] * n, [int(tag == "a") for tag in tree.tag]
    in_link = [False] * n
    for node in range(1, n):
        in_link[node] = tree.tag[node] == "a" or in_link[tree.parent[node]]
    for node, _, text in tree.texts:
        size = len(" ".join(text.split()))
        chars[node] += size
        links[node] += size * in_link[node]
    for node in range(n - 1, 0, -1):  # children come after their parents
        up = tree.parent[node]
        for sums in (chars, links, tags, link_tags):
            sums[up] += sums[node]
    page_links = links[ROOT] / max(chars[ROOT], 1)
    density, child_sum = [0.0] * n, [0.0] * n
    for node in range(n - 1, -1, -1):
        c, linked = chars[node], links[node]
        if c:
            base = math.log(c * linked / max(c - linked, 1) + page_links * c + math.e)
            ratio = c / max(linked, 1) * tags[node] / max(link_tags[node], 1)
            density[node] = c / tags[node] * math.log(max(ratio, 1)) / math.log(max(base, math.e) + 1)
        if node and tree.tag[node] not in INLINE:  # formatting is part of its block
            child_sum[tree.parent[node]] += density[node]
    return density, child_sum


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one to a line, white space collapsed.

    Null, empty and text-free pages give an empty text.
    """
    if not html:
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    tree.drop_marked_parts()
    if not tree.texts:
        return ""
    density, child_sum = densities(tree)
    best = max(range(len(child_sum)), key=child_sum.__getitem__)
    path, node = {best}, best
    while node:
        node = tree.parent[node]
        path.add(node)
    # An article element around the densest part holds its title and short blocks too.
    marked = [node for node in path if tree.tag[node] in ("article", "main")]
    best = max(marked, default=best)
    threshold = min(density[node] for node in path)
    chosen = [False] * len(density)
    chosen[best] = True
    for node in range(1, len(density)):
        up = tree.parent[node]
        beside = node not in path and up in path
        chosen[node] |= chosen[up] or beside and (density[node] >= threshold or tree.tag[node] in TITLES)
    blocks: dict[int, list[str]] = {}
    for node, block, text in tree.texts:
        if chosen[node] or node in path:
            blocks.setdefault(block, []).append(text)
    joined = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(text for text in joined if text)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    types = {field.name: field.dataType.simpleString() for field in rows.schema}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "html", BATCH_BYTES):
                texts = [main_text(html) for html in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(extract, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")
