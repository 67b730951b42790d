"""The main text of web pages: site templates go, the article stays.

1. Each page's element subtrees are hashed and counted per host. A subtree that recurs on many of a
   host's pages belongs to the site's template. Pages with equal text count once, so that copies of
   an article don't look like a template.
2. Template subtrees are deleted, and so is what a page itself marks as no part of its text: menus,
   headers, footers, sidebars, notices, adverts, forms, comments, scripts. Inside an article plain
   text is never taken for a template, however often it recurs.
   The one article of a page stays, whatever its own class or the elements around it are called.
3. What remains of the articles (else of the main element, else of the page) is the text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.scratch import Scratch
from marketfold.llm.urls import with_host_and_path

#: A comment, a declaration or a tag. A tag or comment that never ends runs to the end of the page, so no character is read twice.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

#: elements whose content is no markup
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: elements that never hold main text
DROPPED = RAW | {
    "aside", "audio", "button", "canvas", "datalist", "dialog", "fieldset", "footer", "form", "head", "input", "menu", "nav", "noscript",
    "object", "select", "svg", "template", "video",
}
#: what class, id or role says of elements that hold no main text
MARKED = {
    "ad", "ads", "adsense", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "recommended", "related",
    "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: words that only say which part of something an element is, or where
PART = {
    "area", "bar", "block", "bottom", "box", "container", "content", "form", "group", "inner", "item", "items", "left", "links", "list",
    "panel", "right", "section", "slot", "top", "unit", "wrap", "wrapper",
}
#: first words of names that describe a layout, not the element itself
LAYOUT = {"has", "is", "no", "with", "without"}
#: an element that the start of another one ends
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: A subtree is template on this many different pages of a host if it has links, images or buttons; else on this share of them.
LEAST_PAGES = 10
LEAST_SHARE = 0.5


def subject(name: str) -> str:
    """The word that tells what an element is: the last one of a class name or id that is no mere part."""
    words = [w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w]
    if not words or words[0] in LAYOUT:
        return ""
    return next((w for w in reversed(words) if w not in PART), "")


class Element:
    """An element of a page: what it is in, and a hash of its source."""

    __slots__ = ("tag", "parent", "article", "marked", "dropped", "busy", "crc", "adler")

    def __init__(self, tag: str, parent: Element | None, attributes: str):
        self.tag, self.parent, self.busy = tag, parent, tag in ("a", "img", "button", "input")
        self.crc, self.adler, self.dropped = 0, 1, False
        #: 2 inside an article, 1 inside the main element, else 0
        self.article = max(parent.article if parent else 0, {"article": 2, "main": 1}.get(tag, 0))
        #: whether the element itself says that it holds no main text
        self.marked = tag in DROPPED or tag == "header" and self.article < 2
        if attributes and not self.marked and tag not in ("html", "body"):
            for name, *value in ATTRIBUTE.findall(attributes):
                name, value = name.lower(), "".join(value)
                if name in ("class", "id", "role"):
                    subjects = {subject(v) for v in value.split()}
                    self.marked |= bool(subjects & MARKED) or "header" in subjects and self.article < 2
                elif name == "hidden" or name == "aria-hidden" and value.lower() == "true":
                    self.marked = True
                elif name == "style" and re.search(r"display\s*:\s*none", value, re.I):
                    self.marked = True

    def add(self, source: str) -> None:
        """Take a piece of source, or a child's hash, into the element's hash."""
        piece = " ".join(source.split()).encode()
        self.crc, self.adler = zlib.crc32(piece, self.crc), zlib.adler32(piece, self.adler)

    @property
    def hash(self) -> int:
        return self.crc << 31 | self.adler >> 1


def parse(page: str) -> tuple[list[Element], list[tuple[Element, str, bool]]]:
    """All elements of a page, and its text pieces: (element, source text, whether a block begins)."""
    at, top, elements, pieces, fresh = 0, Element("", None, ""), [], [], True
    stack, opened = [top], Counter()

    def close(depth: int) -> None:
        for e in reversed(stack[depth:]):
            e.parent.busy |= e.busy
            e.parent.add(f"<{e.hash}>")
            opened[e.tag] -= 1
        del stack[depth:]

    while at < len(page):
        m = MARKUP.search(page, at)
        text = page[at : m.start() if m else len(page)]
        if text:
            pieces.append((stack[-1], text, fresh))
            stack[-1].add(text)
            fresh = False
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        fresh |= tag not in INLINE
        if tag == "br":
            pieces.append((stack[-1], " ", False))
        if m[1]:
            if opened[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        ended = ENDED_BY.get(tag) or ({"p"} if tag not in INLINE else ())
        if any(opened[t] > 0 for t in ended):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ended:
                    close(i)
                    break
                if stack[i].tag not in INLINE and stack[i].tag != "p":
                    break
        e = Element(tag, stack[-1], m[3])
        e.add(m[0])
        elements.append(e)
        stack.append(e)
        opened[tag] += 1
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            e.add(page[at : end.start() if end else len(page)])
            at = end.end() if end else len(page)
        if tag in RAW or tag in VOID or m[3].endswith("/"):
            close(len(stack) - 1)
    close(1)
    drop_marked(elements)
    return elements, pieces


def drop_marked(elements: list[Element]) -> None:
    """Drop all that is marked, with what it holds; but not the page's only article because of what is around it."""

    def drop() -> None:
        for e in elements:
            e.dropped = e.marked or e.parent.dropped

    drop()
    bodies = [e for e in elements if e.tag in ("article", "main")]
    if bodies and all(e.dropped for e in bodies):
        around = bodies[0]
        while around.parent:
            around.marked = around.tag in RAW
            around = around.parent
        drop()


def may_be_template(e: Element) -> bool:
    """Whether the subtree counts: any block, but inside an article no plain text."""
    return not (e.dropped or e.tag in INLINE or e.tag in VOID or e.tag in ("html", "body", "article", "main")) and (e.busy or not e.article)


def main_text(page: str, template: set[int] = frozenset()) -> str:
    """The text of a page without the template's subtrees, one line for each block."""
    elements, pieces = parse(page)
    if template:
        for e in elements:
            e.dropped |= e.parent.dropped or may_be_template(e) and e.hash in template
    blocks: dict[int, list[list[str]]] = {0: [[]], 1: [[]], 2: [[]]}
    for e, text, fresh in pieces:
        if fresh:
            for b in blocks.values():
                b.append([])
        if not e.dropped:
            for level in range(e.article + 1):
                blocks[level][-1].append(text)
    for level in (2, 1, 0):
        lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks[level])
        if text := "\n".join(line for line in lines if line):
            return text
    return ""


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            elements, _ = parse(page)
            own = zlib.crc32(main_text(page).encode())
            rows.append((host, None, False, own))
            rows += [(host, h, busy, own) for h, busy in {(e.hash, e.busy) for e in elements if may_be_template(e)}]
        columns = zip(zip(*rows) if rows else [()] * 4, (pa.string(), pa.int64(), pa.bool_(), pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["host", "subtree", "busy", "page"])


def site_templates(pages: DataFrame, least: int = LEAST_PAGES, share: float = LEAST_SHARE) -> DataFrame:
    """One row per host with a template: host and its subtrees' hashes.

    A template subtree with links, images or buttons is on `least` different pages of the host at least, however
    many it has. One of plain text is on half as many at least, and on the given share of all.
    """
    kind = "host string, subtree bigint, busy boolean, page bigint"
    seen = pages.select("host", "html").where("html is not null").mapInArrow(_subtrees, kind).distinct()
    counts = seen.groupBy("host", "subtree", "busy").agg(F.count("*").alias("n")).where(F.col("n") >= least / 2)
    total = F.max(F.when(F.isnull("subtree"), F.col("n")))
    kept = F.collect_list(F.when(F.col("subtree").isNotNull(), F.struct("n", "busy", "subtree")))
    hosts = counts.groupBy("host").agg(total.alias("pages"), kept.alias("s"))
    often = lambda s: (s["n"] >= F.col("pages") * share) | s["busy"] & (s["n"] >= least)
    hosts = hosts.withColumn("template", F.filter("s", often)["subtree"])
    return hosts.where("size(template) > 0").select("host", "template")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(p or "", set(t or ())) for p, t in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: id, url, text (blocks joined by line feeds, empty if there is none), n_chars.

    - Null or empty pages have an empty text. Pages without a host share the empty one.
    - Repeated rows and null ids keep their rows. Other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "main-text")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    rows = with_host_and_path(rows).withColumn("host", F.coalesce("host", F.lit(""))).drop("path")
    templates = scratch.save(site_templates(rows))
    kind = f"id {dict(rows.dtypes)['id']}, url string, text string, n_chars bigint"
    out = rows.join(templates, "host", "left").select("id", "url", "html", "template").mapInArrow(_extract, kind)
    return out.withColumnsRenamed({"id": id_column, "url": url_column})
