"""Main text of web pages, without what a site repeats on its pages.

Every container element is hashed with all it holds. Spark counts on how many
different pages of a host each hash stands, and containers that recur are
deleted as the site's template. What marks itself as a menu, advert, form and
the like is left out on every page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.scratch import settle

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold article text.
CHROME = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe svg "
    "canvas object dialog menu audio video map".split()
)
CONTAINERS = frozenset("div section ul ol dl table header figure center details fieldset".split())
BLOCKS = CONTAINERS | CHROME | frozenset(
    "html body main article address blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr li p pre summary "
    "caption tbody td tfoot th thead tr search".split()
)
#: Words in a class, id or role that mark what is not part of the article.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer sidebar aside complementary "
    "contentinfo search cookie cookies consent gdpr notice notification alert popup modal overlay newsletter "
    "subscribe subscription signup login comment comments reply replies disqus respond share sharing social "
    "related recommended widget toolbar masthead".split()
)
#: Beginnings of names that tell about an element's surroundings, such as ``has-sidebar``.
STATES = frozenset("has no not with without is hide show".split())
#: Marks of an ``article`` element that only announces another page.
TEASERS = frozenset("card teaser excerpt preview".split())
#: An open element that the start of another closes.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
#: Ranks of a block: in an article that only announces a page, outside any article, inside one.
TEASER, PLAIN, MAIN = range(3)
SCOPES = frozenset("ul ol dl table article section div body".split())
WORD = re.compile(r"[a-z]+")


def marked(names: list[str], whole: bool) -> bool:
    """Whether a name is one of ``MARKS`` or, unless ``whole``, begins or ends with one."""
    for name in names:
        parts = WORD.findall(name)
        if parts and not (len(parts) > 1 and (whole or parts[0] in STATES)) and not MARKS.isdisjoint((parts[0], parts[-1])):
            return True
    return False


@dataclass
class Element:
    """An open element; ``hashes`` are those of all it holds so far."""

    tag: str
    #: 0 for kept, 1 for left out by a name that an article inside overrules, 2 for left out.
    skipped: int = 0
    in_main: bool = False
    teaser: bool = False
    #: The innermost container around its text.
    container: int = -1
    own_container: bool = False
    hashes: bytearray = field(default_factory=bytearray)


class Page(HTMLParser):
    """The blocks of text of a page and the containers around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.open_tags: Counter[str] = Counter()
        #: Hash, container around it and whether in a main element, for each container; outer ones come first.
        self.hashes: list[int] = []
        self.parents: list[int] = []
        self.inside_main: list[bool] = []
        #: Text, the element's rank and the innermost container.
        self.blocks: list[tuple[str, int, int]] = []
        self.pieces: list[str] = []
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()
        self._flush()
        self._choose()

    def _choose(self) -> None:
        """Where a page marks its article, the rest is not part of it, unless it is the longer text."""
        size = Counter()
        for text, rank, _ in self.blocks:
            size[rank] += len(text)
        if size[MAIN] and size[MAIN] >= size[PLAIN]:
            kept = {MAIN}
        elif size[PLAIN] >= size[TEASER]:
            kept = {MAIN, PLAIN}
        else:
            kept = {MAIN, PLAIN, TEASER}
        self.blocks = [block for block in self.blocks if block[1] in kept]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self.pieces.append(" ")
            elif tag == "hr":
                self._flush()
            return
        if tag in BLOCKS:
            self._close_open({"p"}, SCOPES)
        if tag in CLOSES:
            self._close_open(CLOSES[tag], SCOPES)
        if tag in BLOCKS:
            self._flush()
        outer = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower().split()
        main = tag in ("main", "article") or "main" in names and tag == "div"
        teaser = outer.teaser or tag == "article" and any(not TEASERS.isdisjoint(WORD.findall(name)) for name in names)
        skipped = outer.skipped
        if main and skipped == 1:
            skipped = 0
        if tag not in ("html", "body"):
            if tag in CHROME or tag == "header" and not outer.in_main or marked(names, True) or any(name == "hidden" for name, _ in attrs):
                skipped = 2
            elif not skipped and not main and tag in CONTAINERS and marked(names, False):
                skipped = 1
        element = Element(tag, skipped, (outer.in_main or main) and not teaser, teaser, outer.container)
        if tag in CONTAINERS and not skipped:
            self.parents.append(outer.container)
            element.container, element.own_container = len(self.hashes), True
            self.hashes.append(0)
            self.inside_main.append(outer.in_main)
        self.open.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self.open[-1].tag != tag:
                self._end()
            self._end()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.pieces.append(data)

    def _close_open(self, tags: set[str], scopes: frozenset[str]) -> None:
        if not any(self.open_tags[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self._end()
                return
            if self.open[i].tag in scopes:
                return

    def _end(self) -> None:
        if self.open[-1].tag in BLOCKS:
            self._flush()
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        if not element.skipped:
            digest = xxhash.xxh64_digest(element.tag.encode("utf-8", "replace") + b"\n" + element.hashes)
            self.open[-1].hashes += digest
            if element.own_container:
                self.hashes[element.container] = int.from_bytes(digest) >> 1

    def _flush(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            element = self.open[-1]
            rank = TEASER if element.teaser else MAIN if element.in_main else PLAIN
            self.blocks.append((text, rank, element.container))
            element.hashes += xxhash.xxh64_digest(text.encode("utf-8", "replace"))
        self.pieces.clear()

    def containers(self) -> dict[int, tuple[bool, bool]]:
        """Hashes of the containers that hold text, with whether it is less than half of the
        page's and whether the container is inside a marked article."""
        size = [0] * len(self.hashes)
        for text, _, container in self.blocks:
            if container >= 0:
                size[container] += len(text)
        for i in range(len(size) - 1, -1, -1):
            if self.parents[i] >= 0:
                size[self.parents[i]] += size[i]
        half = sum(len(text) for text, _, _ in self.blocks) / 2
        return {self.hashes[i]: (n < half, self.inside_main[i]) for i, n in enumerate(size) if n}

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """The blocks outside the ``template`` containers, one on each line."""
        deleted: list[bool] = []
        for digest, parent in zip(self.hashes, self.parents):
            deleted.append(digest in template or parent >= 0 and deleted[parent])
        return "\n".join(text for text, _, container in self.blocks if container < 0 or not deleted[container])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, key, html in zip(*(batch[name].to_pylist() for name in ("host", "key", "html"))):
            page = Page(html)
            if page.blocks:
                body = xxhash.xxh64_intdigest(page.text().encode("utf-8", "replace")) >> 1
                # A page without containers counts among its host's pages.
                found = sorted(page.containers().items()) or [(None, (False, False))]
                rows += [(host, key, body, container, *kind) for container, kind in found]
        columns = list(zip(*rows)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()))],
            ["host", "key", "body", "container", "minor", "inside"],
        )


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            Page(html).text(frozenset(template or ()))
            for html, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist())
        ]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def main_text(pages: DataFrame, *, share: float = 0.2, share_inside: float = 0.6, min_pages: int = 3) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``. A container is template if
    it stands on at least a ``share`` of its host's pages, and on ``min_pages``
    where it holds less than half of the text; it is then left out on all pages.
    Inside an element marked as article, where tables and quotations recur too,
    it takes ``share_inside`` of the pages.
    Pages with the same text count once, so copies of one page don't make its
    article a template. Blocks stand in page order, one on each line, with
    single spaces.

    Null and empty html gives an empty text; pages without a readable url form
    a host; repeated rows each get a row and other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1)).alias("host"),
        F.xxhash64("url", "html").alias("key"),
    )
    found = settle(
        rows.select("host", "key", "html").mapInArrow(_hashed, "host string, key long, body long, container long, minor boolean, inside boolean"),
        "page-containers",
    )
    hosts = found.select("host", "body").distinct().groupBy("host").agg(F.count("*").alias("of_host"))
    recurring = (
        found.where("container is not null")
        .groupBy("host", "container", "body")
        .agg(F.max("minor").alias("minor"), F.max("inside").alias("inside"))
        .groupBy("host", "container")
        .agg(F.count("*").alias("n_pages"), F.count_if("minor").alias("n_minor"), F.max("inside").alias("inside"))
        .where(F.col("n_minor") >= min_pages)
        .join(hosts, "host")
        .where(F.col("n_pages") >= F.when(F.col("inside"), share_inside).otherwise(share) * F.col("of_host"))
        .select("host", "container")
    )
    # Written first, so that the pages move only if many hold a template.
    templates = settle(
        found.join(recurring, ["host", "container"]).groupBy("key").agg(F.collect_set("container").alias("template")),
        "page-templates",
    )
    return rows.join(templates, "key", "left").select("page_id", "url", "html", "template").mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long"
    )
