"""Main text of web pages, without the templates of their sites.

Elements that a site repeats are found by counting: every page gives the hashes of its element subtrees,
Spark counts on how many pages of each host a subtree occurs, and subtrees that recur on many pages are
deleted. Elements that are no main text by their meaning (menus, forms, adverts, comments) go as well.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.arrow import text_slices
from adpulse.workspace import written

MIN_PAGES = 10

# A tag ends before the next one begins, so that a page full of unfinished tags is read once and not once for each.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\"<>]++)*+)>|<[!?][^<>]*+>", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg".split())
BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tr ul".split())
CONTAINERS = frozenset("aside details div dl fieldset figure footer form header nav ol section table ul".split())
#: Elements that never hold main text, and words in class, id or role that mark such elements.
DROPPED = frozenset("aside button footer form head nav select".split())
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer login menu menubar nav navbar navigation "
    "newsletter notice notices popup promo promoted related reply replies respond search share sharing sidebar social sponsored subscribe toolbar widget".split()
)


@dataclass
class Element:
    """A part of a page: its tag, where its source begins and ends, and what it holds in page order."""

    tag: str
    begin: int
    marked: bool = False
    end: int = 0
    parent: Element | None = None
    parts: list[Element | str] = field(default_factory=list)


def parse(source: str) -> Element:
    """The element tree of a page. Missing end tags are implied, end tags without a start are skipped."""
    root = Element("", 0)
    stack, at = [root], 0
    opened: Counter[str] = Counter()

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            element.end = end
            opened[element.tag] -= 1

    while (m := _MARKUP.search(source, at)) is not None:
        if m.start() > at:
            stack[-1].parts.append(source[at : m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if m["end"]:
            if opened[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), at)
            continue
        if tag in RAW:
            closing = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = closing.end() if closing else len(source)
            continue
        if tag in BLOCKS and (opened["p"] > 0 or opened[tag] > 0):
            # A paragraph ends where the next block begins; a list item or row where the next one does.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or (stack[i].tag == tag and tag in ("li", "tr", "dd", "dt")):
                    close(i, m.start())
                    break
                if stack[i].tag in CONTAINERS or stack[i].tag in ("article", "main", "body"):
                    break
        words = {w for value in _NAMED.findall(m["rest"]) for w in _WORD.findall(value.lower())}
        element = Element(tag, m.start(), not words.isdisjoint(MARKS), at, stack[-1])
        stack[-1].parts.append(element)
        if tag not in VOID:
            stack.append(element)
            opened[tag] += 1
    stack[-1].parts.append(source[at:])
    close(0, len(source))
    return root


def _inside(element: Element) -> Iterator[Element]:
    todo = [element]
    while todo:
        found = todo.pop()
        yield found
        todo += [p for p in reversed(found.parts) if isinstance(p, Element)]


def source_hash(text: str) -> int:
    """A 64-bit hash of a piece of source, with white space made even."""
    text = " ".join(text.split())
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def template_parts(source: str, root: Element) -> Iterator[tuple[Element, int, Element]]:
    """Elements that can belong to a template, with their hashes and the article or page that they lie in.

    Those are the containers that hold no article or headline. Paragraphs are no containers.
    """
    holding: set[int] = set()
    for e in _inside(root):
        up = e if e.tag in ("article", "main", "h1") else None
        while up is not None and id(up) not in holding:
            holding.add(id(up))
            up = up.parent
    todo = [(root, root)]
    while todo:
        e, around = todo.pop()
        if e.tag in CONTAINERS and id(e) not in holding:
            yield e, source_hash(source[e.begin : e.end]), around
        if e.tag == "article":
            around = e
        todo += [(p, around) for p in e.parts if isinstance(p, Element)]


def main_text(source: str, template: frozenset[int] = frozenset()) -> str:
    """The text blocks of a page's article, or of its body where it has none, one a line.

    Subtrees whose hashes are in `template` are left out.
    """
    root = parse(source)
    deleted = {id(e) for e, h, _ in template_parts(source, root) if h in template} if template else set()
    dropped = lambda e, inside: e.tag in DROPPED or id(e) in deleted or (e.marked and e.tag not in ("html", "body", "main", "h1")) or (e.tag == "header" and not inside)
    starts: list[Element] = []
    for wanted in ("article", "main"):
        todo = [root]
        while todo and not (wanted == "main" and starts):
            e = todo.pop()
            if e.tag == wanted and not e.marked:
                starts.append(e)
            elif not dropped(e, True):
                todo += [p for p in reversed(e.parts) if isinstance(p, Element)]
    blocks, inside = [""], bool(starts)
    todo: list[Element | str | None] = list(reversed(starts or [root]))
    while todo:
        part = todo.pop()
        if part is None:
            blocks.append("")
        elif isinstance(part, str):
            blocks[-1] += html.unescape(part)
        elif part.tag in ("br", "td", "th"):
            blocks[-1] += " "
            todo += reversed(part.parts)
        elif not dropped(part, inside):
            edge = [None] if part.tag in BLOCKS else []
            todo += [*edge, *reversed(part.parts), *edge]
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def extract_page_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per page: `page_id, url, text, n_chars`.

    `text` is the main text of `html`, empty if there is none or the html is null. A container that occurs on
    at least `min_pages` different pages of one host is part of that host's template, and so is one within that
    many different articles; pages without a readable host count as those of one. Articles and their
    paragraphs are never taken for templates. Other columns are ignored. page_id has to be unique or null; pages without one are read without their template.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), "html")

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            found: list[tuple] = []
            for page, site, source in zip(*(batch.column(c).to_pylist() for c in ("page_id", "host", "html")), strict=True):
                if source:
                    parts = {(id(around), h): around for _, h, around in template_parts(source, parse(source))}
                    contents = {id(around): source_hash(source[around.begin : around.end]) for around in parts.values()}
                    found += [(page, site, contents[around], h) for around, h in parts]
            columns = zip(*found, strict=True) if found else ((), (), (), ())
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["page_id", "host", "content", "subtree"])

    hashed = rows.select(F.col("page_id").cast("long"), "host", "html").mapInArrow(subtrees, "page_id long, host string, content long, subtree long")
    parts = written(hashed, "subtrees")
    different = parts.select("host", "subtree", "content").distinct()
    recurring = different.groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    templates = parts.join(recurring, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("template"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            sources, template = batch.column("html").to_pylist(), batch.column("template").to_pylist()
            found = [main_text(s or "", frozenset(t or ())) for s, t in zip(sources, template, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())], ["page_id", "url", "text", "n_chars"])

    joined = rows.select(F.col("page_id").cast("long"), "url", "html").join(templates, "page_id", "left")
    return joined.mapInArrow(texts, "page_id long, url string, text string, n_chars long")
