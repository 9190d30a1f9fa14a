"""Main text of web pages, with site templates removed.

Every element subtree of a page gets a hash of its content. Spark counts, per host, on how
many different pages a subtree occurs. One that recurs on a large share of them belongs to
the site's template and is deleted from the host's pages. What marks itself as a menu, footer,
advert, form or comment is deleted on sight, unless it is or holds the article. Pages that were
copied whole count once, which keeps their text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.session import materialize

MANY_PAGES = 10
TEMPLATE_SHARE = 0.3  # of the different pages of a host

RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED = frozenset("script style textarea title xmp iframe noembed noframes noscript template head nav aside form button select option dialog menu svg math canvas object audio video map".split())
OUTER_DROPPED = frozenset("header footer".split())  # an article's own header holds its headline
MAIN = frozenset("article main".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ELEMENTS = BLOCKS | DROPPED
CLOSES_PARAGRAPH = BLOCKS - frozenset("td th tr tbody thead tfoot".split())
# Start tags that end an open element of the same kind, up to the element that bounds it.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table", "tbody", "thead", "tfoot"}), "option": ({"option"}, {"select"})}
# What recurs in articles of its own accord: paragraphs, headings, and the items and cells of lists and tables.
OWN_PARTS = frozenset("p blockquote pre h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot".split())

# Words in class, id and role that mark what is not main text.
MARKS = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent contentinfo cookie cookies disqus "
    "footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice notices pagination popup promo promoted replies respond search share sharing "
    "sidebar sidebars social sponsor sponsored sponsors subscribe toolbar widget widgets complementary".split()
)

_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?/][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_MAIN_TAG = re.compile(r"<(?:article|main)[\s/>]", re.I)
_MARK_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Words that only say what kind of part a name stands for, or where it is.
PLACES = frozenset(
    "area bar block bottom box btn button buttons cell column container content div form foot global group head header inner item items left link links list main "
    "outer page panel post primary right row secondary section site slot top unit wrap wrapper".split()
)
DEEPEST = 200  # levels of the tree; elements further down follow each other on the last one


@dataclass(slots=True)
class Element:
    name: str
    dropped: bool = False
    in_main: bool = False
    parts: list = field(default_factory=list)  # texts, elements, and None for a line break


def _marks(attributes: str) -> tuple[bool, bool]:
    """Whether attributes hide an element, and whether they name it as not main text."""
    named = False
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True, named
        if name in ("class", "id", "role"):
            for token in value.split():
                words = {word.lower() for word in _MARK_WORDS.findall(token) if len(word) > 1}
                named = named or not MARKS.isdisjoint(words) and words <= MARKS | PLACES
    return False, named


def _length(element: Element) -> int:
    return sum(len(part.strip()) if isinstance(part, str) else 0 if part.dropped else _length(part) for part in element.parts)


def _article_path(element: Element) -> list[Element]:
    """The page's article and the elements around it. Of several articles it is the longest;
    one inside another counts if it has most of its text, which a reader's comment has not."""
    found: list[tuple[int, list[Element]]] = []

    def visit(above: Element, path: list[Element]) -> None:
        for part in above.parts:
            if isinstance(part, Element) and not part.dropped:
                if part.name in MAIN:
                    found.append((_length(part), [*path, part]))
                else:
                    visit(part, [*path, part])

    visit(element, [])
    length, path = max(found, key=lambda x: x[0], default=(0, []))
    if not path or element.name in MAIN and 2 * length <= _length(element):
        return []
    return path + _article_path(path[-1])


def _end_tag(name: str, page: str, at: int) -> re.Match | None:
    """The end tag of an element that starts before ``at``, past those of the same name in it."""
    depth = 1
    for match in re.compile(rf"<(/?){re.escape(name)}(?=[\s/>])[^>]*>", re.I).finditer(page, at):
        depth += -1 if match[1] else 1
        if not depth:
            return match
    return None


def parse_page(page: str) -> Element:
    """The element tree of a page: block elements and dropped ones; inline markup vanishes."""
    root = Element("#page")
    stack = [root]
    named: list[Element] = []
    at = 0
    while match := _TAG.search(page, at):
        if match.start() > at:
            stack[-1].parts.append(page[at : match.start()])
        at = match.end()
        closing, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            if name in ELEMENTS:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].name == name:
                        del stack[depth:]
                        break
            continue
        if name == "br":
            stack[-1].parts.append(" ")
            continue
        hidden, marked = _marks(attributes) if attributes and name not in ("html", "body") else (False, False)
        if name not in ELEMENTS:
            if name in VOID or not (hidden or marked):
                continue
            end = _end_tag(name, page, at)
            if not hidden and _MAIN_TAG.search(page, at, end.start() if end else len(page)):
                continue
        if name in CLOSES_PARAGRAPH:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == "p":
                    del stack[depth:]
                    break
                if stack[depth].name in ("table", "td", "th"):
                    break
        if name in SIBLINGS:
            same, bound = SIBLINGS[name]
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name in same:
                    del stack[depth:]
                    break
                if stack[depth].name in bound:
                    break
        above = stack[min(len(stack), DEEPEST) - 1]
        inside = stack[-1].in_main or name in MAIN
        element = Element(name, name in DROPPED or hidden or name in OUTER_DROPPED and not stack[-1].in_main or above is not stack[-1] and stack[-1].dropped, inside)
        above.parts.append(element)
        if marked:
            named.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not attributes.endswith("/") or name in ("p", "div", "li"):
            stack.append(element)
            if name not in ELEMENTS:  # a marked inline element ends at its own end tag
                at = end.end() if end else at
                stack.pop()
    if at < len(page):
        stack[-1].parts.append(page[at:])
    if named:
        kept = {id(element) for element in _article_path(root)}
        for element in named:
            element.dropped = element.dropped or id(element) not in kept
    return root


def subtree_hashes(element: Element, seen: dict[int, int], out: set[int]) -> int:
    """The hash of an element's content. Those of elements that a template may own go to
    ``out``, and to ``seen`` by identity."""
    digest = xxhash.xxh3_64(element.name.encode())
    for part in element.parts:
        if isinstance(part, str):
            digest.update(" ".join(part.split()).encode("utf-8", "surrogatepass"))
        elif not part.dropped:
            value = subtree_hashes(part, seen, out)
            digest.update(value.to_bytes(8, "little"))
            if not part.in_main or part.name not in MAIN | OWN_PARTS:
                seen[id(part)] = value - (1 << 63)
                out.add(value - (1 << 63))
    return digest.intdigest()


def _blocks(element: Element, seen: dict[int, int], template: frozenset[int], main_only: bool, out: list[list[str]]) -> None:
    for part in element.parts:
        if isinstance(part, str):
            if not main_only or element.in_main:
                out[-1].append(part)
        elif not part.dropped and seen.get(id(part)) not in template:
            out.append([])
            _blocks(part, seen, template, main_only, out)
            out.append([])


def _holds_main(element: Element) -> bool:
    return any(isinstance(part, Element) and not part.dropped and (part.in_main or _holds_main(part)) for part in element.parts)


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page without the subtrees in ``template``: blocks in page order,
    two line ends between them. A page with an article or main element has its text there."""
    root = parse_page(page)
    seen: dict[int, int] = {}
    if template:
        subtree_hashes(root, seen, set())
    out: list[list[str]] = [[]]
    _blocks(root, seen, template, _holds_main(root), out)
    blocks = (" ".join(html.unescape("".join(parts)).split()) for parts in out if parts)
    return "\n\n".join(block for block in blocks if block)


def _host(url: Column) -> Column:
    """The host that a url names, in lower case; empty when it names none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _list_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, page in zip(*(column.to_pylist() for column in batch.columns)):
            found: set[int] = set()
            whole = subtree_hashes(parse_page(page or ""), {}, found) - (1 << 63)
            rows += [(host, value, whole) for value in found | {whole}]
        columns = zip(*rows) if rows else ([], [], [])
        kinds = (pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["host", "subtree", "whole"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, templates = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        texts = [main_text(page or "", frozenset(template or ())) for page, template in zip(pages, templates)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, many: int = MANY_PAGES, share: float = TEMPLATE_SHARE) -> DataFrame:
    """(page_id, url, text) for every page of ``pages(page_id, url, html)``.

    A subtree is a template's when it occurs on at least ``many`` different pages of one host
    and on at least ``share`` of them. That holds inside articles too, but
    for headings and single items and cells of lists and tables. Null and empty pages have
    an empty text. Pages without a url share one nameless host. Repeated rows are extracted
    each, and an empty table gives no rows. Other columns are ignored.
    """
    table = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("url"), F.col("html").alias("html"), _host(F.col("url")).alias("host"))
    subtrees = table.select("host", "html").mapInArrow(_list_subtrees, "host string, subtree long, whole long")
    once = materialize(subtrees.distinct(), "page-subtrees")
    hosts = once.where("subtree = whole").groupBy("host").agg(F.count("*").alias("pages"))
    recurring = once.groupBy("host", "subtree").count().where(F.col("count") >= many)
    templates = recurring.join(hosts, "host").where(F.col("count") >= share * F.col("pages"))
    # Written, so that the join knows its size: a small table is sent to the pages, which then stay where they are.
    owned = materialize(templates.groupBy("host").agg(F.collect_set("subtree").alias("template")), "site-templates")
    return table.join(owned, "host", "left").select("page_id", "url", "html", "template").mapInArrow(_extract, "page_id long, url string, text string")
