"""Main text of web pages, with what a site repeats on its pages removed.

Every element that holds no prose of an article is hashed with all it contains.  An
element that recurs on many pages of one host with different texts belongs to the
site's template and is deleted; copies of a page count once.  Rules on tags and class
names find the article and remove what is set apart from it but changes from page to
page, such as adverts and reader comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from towerscope.llm.common import Columns, map_batches, stored

#: Different pages that an element must occur on to be part of a template, on the smallest
#: hosts; on larger ones it is the square root of the host's number of different pages, so
#: that chance repeats on a large site stay and the template of one of its sections goes.
TEMPLATE_PAGES = 3
#: Share of a page's text, longest lines first, that makes two pages copies of each other;
#: the rest may be a date or a counter.
COPIED_SHARE = 0.9
#: Keys of the most frequent elements are spread over this many tasks.
SALTS = 16

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th tr table tbody thead figcaption".split())
_NO_TEXT = frozenset("script style noscript template svg head title iframe object canvas".split())
_APART = frozenset("nav footer aside form button select textarea dialog menu".split())
#: Words in an element's class, id or role that set it apart from the article.
_APART_NAMES = frozenset(
    "ad ads advert advertisement sponsored promo banner cookie cookies consent notice popup modal newsletter "
    "subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus share "
    "sharing social related contentinfo complementary search".split())
#: Words that make such a name say whether something is there, as in has-sidebar or comments-open.
_STATES = frozenset("has with no without free open opened closed enabled disabled".split())
#: Share of the longest article's text that another one needs to count as more than a teaser.
ARTICLE_SHARE = 1 / 3
#: An open element that a new one of the same kind closes.
_CLOSED_BY = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
              "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_NAME_WORD = re.compile(r"[a-z0-9]+")


class _Element:
    __slots__ = ("tag", "apart", "in_article", "holds_article", "parent", "parts")

    def __init__(self, tag: str, apart: bool, parent: _Element | None):
        self.tag, self.apart, self.parent = tag, apart, parent
        self.in_article = self.holds_article = False
        self.parts: list[_Element | str] = []

    def inside_apart(self) -> bool:
        element = self
        while element is not None and not element.apart:
            element = element.parent
        return element is not None


def _in_order(root: _Element) -> list[_Element]:
    """All elements, each after the one around it, without following Python's call stack."""
    order = [root]
    for element in order:
        order += [part for part in element.parts if isinstance(part, _Element)]
    return order


def _sets_apart(name: str) -> bool:
    """Whether a class, id or role marks what is no part of the article."""
    words = set(_NAME_WORD.findall(name))
    return not words.isdisjoint(_APART_NAMES) and words.isdisjoint(_STATES)


class _TreeBuilder(HTMLParser):
    """Tree of block elements; inline markup is dropped and its text kept in place."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = _Element("", False, None)
        self.has_article = False

    def handle_starttag(self, tag, attrs):
        if tag in _INLINE:
            return
        if tag in _VOID:
            self.open.parts.append(" ")
            return
        closed = _CLOSED_BY.get(tag, {"p"})
        while self.open.tag in closed:
            self.open = self.open.parent
        apart = tag in _NO_TEXT or tag in _APART or tag not in ("html", "body") and any(
            _sets_apart(name) for key, value in attrs if key in ("class", "id", "role") and value
            for name in value.lower().split())
        element = _Element(tag, apart, self.open)
        self.open.parts.append(element)
        self.open = element

    def close(self):
        super().close()
        self._find_article()

    def _find_article(self):
        """Mark what lies in the page's article, and keep every element that holds it.

        The article is the longest ``article`` element, or else ``main``; shorter ones are teasers.
        Without either, a form around most of the page is no form to fill in.
        """
        order, size = _in_order(self.root), {}
        for element in reversed(order):
            size[element] = 0 if element.tag in _NO_TEXT else sum(
                len(part.strip()) if isinstance(part, str) else 0 if part.apart and part.tag != "form" else size[part]
                for part in element.parts)
        marked = [element for element in order if element.tag == "article"] or [
            element for element in order if element.tag == "main"]
        longest = max((size[element] for element in marked), default=0)
        self.has_article = longest > 0
        if self.has_article:
            articles = {element for element in marked if size[element] == longest
                        or size[element] >= ARTICLE_SHARE * longest and not element.inside_apart()}
        else:
            articles = {element for element in order if element.tag == "form" and 2 * size[element] > size[self.root]}
        for element in articles:
            while element is not None and element.tag not in _NO_TEXT:
                element.apart, element.holds_article, element = False, True, element.parent
        for element in order[1:]:
            element.in_article = self.has_article and element in articles or element.parent.in_article
            element.apart |= element.tag == "header" and not element.in_article and not element.holds_article

    def handle_endtag(self, tag):
        element = self.open
        while element is not None and element.tag != tag:
            element = element.parent
        if element is not None and tag:
            self.open = element.parent

    def handle_data(self, data):
        self.open.parts.append(data)


def _parsed(html: str | None) -> _TreeBuilder:
    tree = _TreeBuilder()
    tree.feed(html or "")
    tree.close()
    return tree


def _signed(code: int) -> int:
    return code - 2 ** 64 if code >= 2 ** 63 else code


def _hashed(root: _Element) -> dict[_Element, int]:
    """Signed hash of each element with all it contains."""
    hashes = {}
    for element in reversed(_in_order(root)):
        inside = [part if isinstance(part, str) else f"\0{hashes[part]}\0" for part in element.parts]
        hashes[element] = _signed(xxh64_intdigest("".join([element.tag, "\1", *inside])))
    return hashes


def _may_be_template(tree: _TreeBuilder) -> dict[_Element, int]:
    """Hashes of the elements whose text counts unless they recur on the site.

    Left out are those with an article's prose, which is its own even if other pages carry the
    same, and those that the rules on tags and names drop anyway.  In the hashes, an element
    comes after those inside it.
    """
    hashes = _hashed(tree.root)
    with_prose = set()
    for element in hashes:
        if element in with_prose or element.in_article and element.tag in _PROSE | {"article", "main"}:
            with_prose.add(element)
            if not element.apart:
                with_prose.add(element.parent)
    dropped = set()
    for element in reversed(hashes):
        if element.apart or element.parent in dropped:
            dropped.add(element)
    return {element: code for element, code in hashes.items()
            if element not in with_prose and element not in dropped and element.tag not in ("", "html", "body")
            and (element.in_article or not tree.has_article)}


def _content_hash(text: str) -> int:
    """Signed hash of the longest lines of a page's text, the same for copies of the page."""
    lines, size = sorted(text.split("\n"), key=lambda line: (-len(line), line)), 0
    for i, line in enumerate(lines):
        size += len(line)
        if size >= COPIED_SHARE * (len(text) - len(lines) + 1):
            return _signed(xxh64_intdigest("\n".join(lines[:i + 1])))
    return 0


def page_elements(html: str | None) -> tuple[int, list[int]]:
    """Hash of a page's content, and of its elements that may belong to its site's template."""
    tree = _parsed(html)
    return _content_hash(_text(tree, {}, frozenset())), sorted(set(_may_be_template(tree).values()))


def main_text(html: str | None, template: set[int] = frozenset()) -> str:
    """Text of the article, one line per block, without elements hashed in ``template``.

    A page that marks no article is taken whole.  Null, empty and text-free pages give "".
    """
    tree = _parsed(html)
    return _text(tree, _may_be_template(tree) if template else {}, template)


def _text(tree: _TreeBuilder, hashes: dict[_Element, int], template: set[int]) -> str:
    lines: list[str] = []
    block: list[str] = []

    def end_block():
        line = " ".join("".join(block).split())
        if line:
            lines.append(line)
        block.clear()

    todo: list[_Element | str | None] = [tree.root]
    inside: list[_Element] = []
    while todo:
        part = todo.pop()
        if part is None:
            end_block()
            inside.pop()
        elif isinstance(part, str):
            if inside[-1].in_article or not tree.has_article:
                block.append(part)
        elif not part.apart and hashes.get(part) not in template:
            end_block()
            inside.append(part)
            todo += [None, *reversed(part.parts)]
    return "\n".join(lines)


def host_of(url: str | None) -> str:
    """Host of a URL in lower case, "" if it has none."""
    match = re.match(r"\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "", re.IGNORECASE)
    return match[1].lower() if match else ""


def site_elements(pages: DataFrame) -> DataFrame:
    """``host``, ``content`` and ``elements`` that may be template of each page, which is
    known by a hash of its address and source."""
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            found = [page_elements(html) for html in batch.column("html").to_pylist()]
            yield {"page": batch.column("page"), "host": [host_of(url) for url in batch.column("url").to_pylist()],
                   "content": [content for content, _ in found], "elements": [codes for _, codes in found]}
        return work

    keyed = pages.select("url", "html", F.xxhash64("url", "html").alias("page"))
    return map_batches(keyed, "page bigint, host string, content bigint, elements array<bigint>", start)


def template_elements(sites: DataFrame) -> DataFrame:
    """``host`` and ``element`` of every site's template."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    sizes = sites.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    return (sites.select("host", "content", F.explode("elements").alias("element")).distinct()
            .groupBy("host", "element").agg(F.count("*").alias("found")).where(F.col("found") >= TEMPLATE_PAGES)
            .withColumn("salt", F.pmod("element", F.lit(SALTS)).cast("int"))
            .join(sizes.where(F.col("pages") >= TEMPLATE_PAGES).select("host", "pages", salts), ["host", "salt"])
            .where("found >= sqrt(pages)").select("host", "element"))


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` for each row of ``pages``.

    Whole pages are read.  Repeated rows stay; pages without a URL share the empty host.
    """
    sites = stored(site_elements(pages), "site-elements")
    recurring = template_elements(sites).select(
        "host", "element", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    # Stored, so that Spark knows its size and moves whole pages only if it is large.
    per_page = stored(sites.select("host", "page", F.explode("elements").alias("element"))
                      .withColumn("salt", F.pmod("page", F.lit(SALTS)).cast("int"))
                      .join(recurring, ["host", "element", "salt"])
                      .groupBy("page").agg(F.collect_set("element").alias("template")), "page-templates")
    keyed = pages.select("page_id", "url", "html", F.xxhash64("url", "html").alias("page"))

    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            templates = batch.column("template").to_pylist()
            yield {"page_id": batch.column("page_id"), "url": batch.column("url"),
                   "text": [main_text(html, set(template or ()))
                            for html, template in zip(batch.column("html").to_pylist(), templates)]}
        return work

    return map_batches(keyed.join(per_page, "page", "left").select("page_id", "url", "html", "template"),
                       "page_id bigint, url string, text string", start)
