"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Each page is reduced to the shape of its block elements, and every
distinct shape of a host is aligned with the host's most frequent one by simple tree matching. Over all pages of
the host this shows which places always hold the same text: they belong to the template. Places whose text
varies are slots, and the text of the slots is the content. Elements that declare themselves as menus, forms,
adverts and the like never count as slots.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import key_filter, may_match, written

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot"
    " th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without main text.
ASIDE = frozenset(
    "aside audio button canvas datalist footer form iframe math menu nav noscript object script search select style svg template"
    " textarea title video".split()
)
#: Words in class, id or role that mark an element as no part of the main text.
MARKS = frozenset(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments complementary consent"
    " contentinfo cookie cookies disqus footer form gdpr menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo promoted related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " widget".split()
)
HEADER_MARKS = frozenset(["header", "masthead"])
#: Such a word before a mark says that the element isn't one itself, as in "has-sidebar".
NOT_MARKS = frozenset(["has", "no", "with", "without"])
#: An element closes an open one of the listed kinds, up to the nearest of the others.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
#: Elements nested deeper than this count as part of the one above them.
DEPTH = 60
#: Pages of a host that a place needs before its text can count as template, and the share of them that agree.
LEAST_PAGES, SAME_SHARE = 10, 0.9

HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_SPACE = re.compile(r"\s+")
_UNCLOSED = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


def _marks(attributes: dict) -> list[str]:
    text = " ".join(attributes[a] or "" for a in ("class", "id", "role") if a in attributes)
    return re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", text).lower()) if text else []


class _Element:
    """A block element, or any element without main text. ``inner`` counts open elements inside that aren't in the tree."""

    __slots__ = ("tag", "label", "children", "blocks", "skip", "region", "inner", "shape")

    def __init__(self, tag: str, label: str, skip: str, region: int):
        self.tag, self.label, self.skip, self.region = tag, label, skip, region
        self.children: list[_Element] = []
        self.blocks: list[tuple[int, str, int]] = []
        self.inner: dict[str, int] = {}


class PageParser(HTMLParser):
    """Builds the tree of a page's block elements with their text.

    ``skip`` of an element is "all", "headings" (only headings count, as in an article's header) or "".
    ``region`` is 2 within an article, 1 within the main element and 0 elsewhere.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("", "", "", 0)
        self.open, self.text, self.n_blocks = [self.root], [], 0
        self.in_link, self.linked = 0, 0

    def _end_block(self) -> None:
        """Close the current block of text, unless only an element without main text begins or ends inside it."""
        if self.open[-1].skip == "all":
            return
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.open[-1].blocks.append((self.n_blocks, text, min(self.linked, len(text))))
            self.n_blocks += 1
        self.text, self.linked = [], 0

    def _kind(self, tag: str, attributes: dict, marks: list[str], above: _Element) -> str:
        if above.skip == "all" or tag in ASIDE or "hidden" in attributes or "display:none" in (attributes.get("style") or "").replace(" ", ""):
            return "all"
        if tag in HEADINGS:
            return ""
        if tag in ("html", "body", "main"):
            return above.skip
        if not marks and tag != "header":
            return above.skip
        found = {m for before, m in zip(["", *marks], marks) if before not in NOT_MARKS}
        if found & ({"comment", "comments", "reply"} if tag == "article" else MARKS):
            return "all"
        if tag == "header" or (found & HEADER_MARKS and tag != "article"):
            return "headings" if above.region else "all"
        return above.skip

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag == "a":
            self.in_link += 1
        if tag in VOID and tag != "hr":
            return
        block = tag in BLOCKS
        if not (block or attrs or tag in ASIDE or tag == self.open[-1].tag):
            return  # formatting inside a block
        attributes = dict(attrs)
        if block:
            self._end_block()
            if self.open[-1].tag == "p":
                self.open.pop()
            kinds, within = CLOSES.get(tag, ((), ()))
            for i in range(len(self.open) - 1, 0, -1) if kinds else ():
                if self.open[i].tag in within:
                    break
                if self.open[i].tag in kinds:
                    del self.open[i:]
                    break
        if tag == "hr":
            return
        above, marks = self.open[-1], _marks(attributes)
        skip = self._kind(tag, attributes, marks, above)
        if not block and skip == above.skip or len(self.open) > DEPTH:
            if block or tag == above.tag:
                above.inner[tag] = above.inner.get(tag, 0) + 1
            return
        region = max(above.region, 2 if tag == "article" else 1 if tag == "main" or "main" in (attributes.get("role") or "") else 0)
        element = _Element(tag, ".".join([tag if block else "inline", *dict.fromkeys(marks)]), skip, region)
        if skip != "all":
            above.children.append(element)
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = max(0, self.in_link - 1)
        if tag in BLOCKS:
            self._end_block()
        if self.open[-1].inner.get(tag):
            self.open[-1].inner[tag] -= 1
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                unclosed = self.open[-1].skip == "all" != self.open[i].skip
                del self.open[i + 1 :]
                if unclosed:
                    self._end_block()
                self.open.pop()
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skip:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data)


def _shape(element: _Element) -> str:
    """Label and distinct child shapes in order of appearance; repeated children count once."""
    shapes = dict.fromkeys(_shape(x) for x in element.children)
    element.shape = f"{element.label}({','.join(shapes)})" if shapes else element.label
    return element.shape


def read_page(html: str | None) -> tuple[str, list[tuple[int, int, int, str]]]:
    """The shape of a page, and the blocks of its main region: place in the shape, region, linked characters, text.

    If the page has an article, only articles count, else the main element, else the whole page.
    """
    parser = PageParser()
    parser.feed(_UNCLOSED.sub("", html or ""))
    parser.close()
    parser._end_block()
    blocks: list[tuple[int, int, int, int, str]] = []

    def place(elements: list[_Element], first: int) -> int:
        """Number the shape's places from ``first`` on; elements of one shape share their places. Returns the next number."""
        for x in elements:
            blocks.extend((order, first, x.region, links, text) for order, text, links in x.blocks)
        groups: dict[str, list[_Element]] = {}
        for x in elements:
            for child in x.children:
                groups.setdefault(child.shape, []).append(child)
        first += 1
        for group in groups.values():
            first = place(group, first)
        return first

    shape = _shape(parser.root)
    place([parser.root], 0)
    region = max((x[2] for x in blocks), default=0)
    return shape, [x[1:] for x in sorted(blocks) if x[2] == region]


def tree(shape: str) -> list[tuple[str, list[int]]]:
    """Label and children of every place of a shape, numbered as ``read_page`` does."""
    places: list[tuple[str, list[int]]] = []
    above: list[int] = []
    for label, mark in re.findall(r"([^(),]*)([(),]|\Z)", shape):
        if label or not places:
            if above:
                places[above[-1]][1].append(len(places))
            places.append((label, []))
        if mark == "(":
            above.append(len(places) - 1)
        elif mark == ")":
            above.pop()
    return places


def match_trees(one: list[tuple[str, list[int]]], other: list[tuple[str, list[int]]]) -> list[int]:
    """Simple tree matching: for each place of ``one`` its partner in ``other``, or -1.

    Roots match if their labels are equal. Their children are aligned in order so that as many places as
    possible match.
    """
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def size(a: int, b: int) -> int:
        if one[a][0] != other[b][0]:
            return 0
        if (a, b) not in tables:
            x, y = one[a][1], other[b][1]
            best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
            for i, child in enumerate(x):
                for j, partner in enumerate(y):
                    best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size(child, partner))
            tables[a, b] = best
        return 1 + tables[a, b][-1][-1]

    partners = [-1] * len(one)
    pairs = [(0, 0)] if size(0, 0) else []
    while pairs:
        a, b = pairs.pop()
        partners[a] = b
        best, (i, j) = tables[a, b], (len(one[a][1]), len(other[b][1]))
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((one[a][1][i], other[b][1][j]))
    return partners


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.list_(pa.struct([("place", pa.int32()), ("text", pa.string())])), pa.list_(
        pa.struct([("place", pa.int32()), ("digest", pa.int64()), ("chars", pa.int64()), ("links", pa.int64()), ("region", pa.int32())])
    )
    for batch in batches:
        for first in range(0, len(batch), 200):
            shapes, blocks, places = [], [], []
            part = batch.slice(first, 200)
            for html in part.column("html"):
                shape, found = read_page(html.as_py())
                shapes.append(shape)
                blocks.append([{"place": place, "text": text} for place, _, _, text in found])
                at: dict[int, list] = {}
                for place, region, links, text in found:
                    sums = at.setdefault(place, [hashlib.blake2b(digest_size=8), 0, 0, region])
                    sums[0].update(text.encode("utf-8", "replace") + b"\n")
                    sums[1] += len(text)
                    sums[2] += links
                places.append([{"place": k, "digest": int.from_bytes(d.digest(), "little", signed=True), "chars": c, "links": n, "region": r} for k, (d, c, n, r) in at.items()])
            yield pa.record_batch(
                [part.column("page"), part.column("host"), pa.array(shapes), pa.array(blocks, kinds[0]), pa.array(places, kinds[1])],
                names=["page", "host", "shape", "blocks", "places"],
            )


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partners = [match_trees(tree(x.as_py()), tree(y.as_py())) for x, y in zip(batch.column("shape"), batch.column("common"))]
        yield pa.record_batch([batch.column("host"), batch.column("shape"), pa.array(partners, pa.list_(pa.int32()))], names=["host", "shape", "partners"])


def _template_places(pages: DataFrame) -> DataFrame:
    """Places of each shape that belong to the host's template: host, shape and ``template``, a list of places."""
    shapes = written(pages.where("host <> ''").groupBy("host", "shape").agg(F.count("*").alias("n")), "page-shapes")
    common = written(shapes.groupBy("host").agg(F.max_by("shape", F.struct("n", "shape")).alias("common")), "common-shapes")
    aligned = written(shapes.join(common, "host").select("host", "shape", "common").mapInArrow(_align, "host string, shape string, partners array<int>"), "aligned-shapes")

    # Equal texts at a place are counted first, so a page copied thousands of times is a few rows.
    texts = pages.where("host <> ''").select("host", "shape", F.inline("places")).groupBy("host", "shape", "place", "digest", "region")
    texts = texts.agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    texts = texts.join(aligned, ["host", "shape"]).withColumn("slot", F.get("partners", "place")).where("slot >= 0")
    texts = texts.groupBy("host", "slot", "region", "digest").agg(*[F.sum(c).alias(c) for c in ("n", "chars", "links")])
    slots = texts.groupBy("host", "slot", "region").agg(F.sum("n").alias("pages"), F.max("n").alias("same"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    constant = (F.col("pages") >= LEAST_PAGES) & (F.col("same") >= SAME_SHARE * F.col("pages"))
    slots = written(slots.withColumn("constant", constant), "slots")
    # Where nothing varies, all pages are copies of one, and none of their text is template.
    varied = slots.where("not constant").select("host", "region").distinct()
    menu = (F.col("region") == 0) & (2 * F.col("links") > F.col("chars"))
    gone = slots.join(varied, ["host", "region"], "left_semi").where(F.col("constant") | menu).select("host", "slot").distinct()
    places = aligned.select("host", "shape", F.posexplode("partners").alias("place", "slot")).join(gone, ["host", "slot"])
    return places.groupBy("host", "shape").agg(F.collect_list("place").alias("template"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """All columns but the markup, with ``text``, the main text of each page, "" if it has none.

    Blocks of text follow in page order, joined by a line break. Inside a block white space is one space, and
    character references are decoded. An article's own header keeps its headings only. A place with the same
    text on at least ``SAME_SHARE`` of a host's pages is template; that takes ``LEAST_PAGES`` pages. So does a
    place that mostly holds links, on pages without an article or main element.

    Null markup gives an empty text. Pages without a host in their URL are read by their elements alone.
    Repeated rows get equal results, an empty table an empty one; an input column ``text`` is replaced. Pages
    are read whole. Only pages whose shape may hold template text are joined with their host's template.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    own = [c for c in pages.columns if c != html_col and c.lower() != "text"]
    rows = pages.select(F.struct(*own).alias("page"), host.alias("host"), F.col(html_col).alias("html"))
    schema = rows.select("page", "host").schema
    more = "shape string, blocks array<struct<place: int, text: string>>, places array<struct<place: int, digest: long, chars: long, links: long, region: int>>"
    for field in rows.sparkSession.createDataFrame([], more).schema:
        schema = schema.add(field)
    read = written(rows.mapInArrow(_read, schema), "read-pages")
    template = written(_template_places(read), "templates")

    key = F.xxhash64("host", "shape")
    read = read.drop("places").withColumn("may_have", may_match(read, key_filter(template, key), key))
    plain = read.where("not may_have").select("page", F.array_join("blocks.text", "\n").alias("text"))
    known = read.where("may_have").join(template, ["host", "shape"], "left")
    slots = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("template", b["place"]), F.lit(False)))
    mixed = known.select("page", F.array_join(F.transform(slots, lambda b: b["text"]), "\n").alias("text"))
    return plain.unionByName(mixed).select("page.*", "text")
