"""Main text of web pages from the container that a host's pages agree on.

Pages of one host share a template, so one page's odd layout should not decide
where its article is. Each page scores its containers by the running text that
they hold. A container votes under its path of tags and classes, with digits left
out so that numbered ids fall together. The votes are added up per host, and the
path with the highest sum wins. Then every page is read again and the text is
taken from its container at the winning path.

An article can lie in several containers. What they score counts in full for the
container around them if that has the headline or belongs to an article, else by half.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.llm.shared import read_table, stored
from adfunnel.llm.url_filter import url_host

#: A comment, a tag, or another declaration. A "<" that no ">" follows before the next "<" is text, and so are
#: quotation marks that don't stand after a "=". Nothing is read twice, so the time grows with the page.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?/][^<>]*+>""", re.DOTALL
)
CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose content is no markup.
RAW = {t: re.compile(rf"</{t}\s*>", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article body div main section td".split())
#: Elements that end the block of text before them.
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote center dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr li nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
#: Elements that a tag of the same group ends, because authors leave out the closing tag.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What is in them belongs together.
ARTICLES = frozenset("article main".split())
ASIDE = frozenset("nav header footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark what is not the article.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|banner|breadcrumb|breadcrumbs|comment|comments|cookie|cookies|consent|"
    r"disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|notices|pagination|popup|promo|promoted|related|"
    r"replies|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget|contentinfo|complementary)(?=$|[\s_-])",
    re.IGNORECASE,
)


class Container(NamedTuple):
    path: str
    score: float
    text: str


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """The tag with its classes, digits left out, and whether it is an aside."""
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in CLASS.finditer(attributes)} if "=" in attributes else {}
    aside = tag in ASIDE or any(ASIDE_WORDS.search(v) for v in named.values())
    classes = sorted({re.sub(r"\d+", "", c) for c in named.get("class", "").split()} - {""})
    return ".".join([tag, *classes]), aside


class _Element:
    __slots__ = ("tag", "path", "aside", "start", "text", "linked", "inherited", "whole", "around")

    def __init__(self, tag: str, path: str, aside: bool, start: int, whole: bool = False, around: _Aside | None = None):
        self.tag, self.path, self.aside, self.start = tag, path, aside, start
        self.text = self.linked = 0  # characters right below it or in its paragraphs
        self.inherited = 0.0  # from the containers in it
        self.whole = whole  # what its containers score counts in full
        self.around = around  # the nearest aside that it is or lies in


class _Aside:
    """An element that is an aside by its tag (no ``place``) or by its class."""

    __slots__ = ("place", "around", "own", "size", "headlines")

    def __init__(self, place: int | None, around: _Aside | None, size: int, headlines: int):
        self.place, self.around, self.own = place, around, 0  # own: characters in no further aside
        self.size, self.headlines = -size, -headlines  # of all in it, once it is closed


def _layout_places(asides: list[_Aside], outside: int, size_of_page: int) -> frozenset[int]:
    """Places of the asides by class that surround the article, outermost first.

    Each holds most of the page's text, and the headline or all text that isn't in other asides.
    """
    found: set[_Aside | None] = {None}
    for aside in asides:
        most = aside.place is not None and 2 * aside.size > size_of_page
        if most and aside.around in found and (aside.headlines or not outside):
            found.add(aside)
            outside += aside.own
    return frozenset(aside.place for aside in found if aside)


PATH = 200  # characters


def _path(above: str, label: str) -> str:
    """The path of an element; of a long one the beginning is replaced by its hash."""
    if len(above) > PATH:
        above = xxhash.xxh64_hexdigest(above)
    return f"{above}>{label}"


def containers(page: str | None, wanted: str | None = None, layout: frozenset[int] | None = None) -> list[Container]:
    """The containers of a page outside asides, in page order.

    A container's score is the length of the text in its own paragraphs, less twice
    what is in links, and a share of what the containers in it score. With ``wanted`` only
    containers at that path get a text.

    A class such as has-sidebar can also stand at an element around the article, which is no
    aside then. The page is read again with the places of such elements in ``layout``.
    """
    size_of_page = outside = headlines = 0
    asides: list[_Aside] = []
    open_tags: Counter[str] = Counter()
    blocks: list[str] = []  # finished blocks of text that are part of an article
    parts: list[str] = []
    found: list[tuple[int, Container]] = []
    stack = [_Element("", "", False, 0)]
    links = 0

    def end_block() -> None:
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                blocks.append(text)
            parts.clear()

    def close(down_to: int) -> None:
        end_block()
        while len(stack) > down_to:
            e = stack.pop()
            open_tags[e.tag] -= 1
            if e.around is not stack[-1].around:
                e.around.size += size_of_page
                e.around.headlines += headlines
            if e.tag in CONTAINERS and not e.aside:
                text = " ".join(blocks[e.start :]) if wanted == e.path else ""
                score = e.text - 2 * e.linked + e.inherited
                found.append((e.start, Container(e.path, score, text)))
                full = stack[-1].whole and e.tag not in ARTICLES
                stack[-1].inherited += max(0, score) * (1 if full else 0.5)
            elif not e.aside and e.tag not in CONTAINERS:
                stack[-1].text += e.text
                stack[-1].linked += e.linked
                stack[-1].inherited += e.inherited

    def add(text: str) -> None:
        nonlocal size_of_page, outside
        size = len(text) if not text.isspace() else 0
        size_of_page += size
        if stack[-1].around:
            stack[-1].around.own += size
        else:
            outside += size
        if text and not stack[-1].aside:
            parts.append(text)
            stack[-1].text += size
            stack[-1].linked += size if links else 0

    at, page = 0, page or ""
    while token := TOKEN.search(page, at):
        add(page[at : token.start()])
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            if tag == "a":
                links = max(0, links - 1)
            if tag in BLOCKS:
                if open_tags[tag]:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
                else:
                    end_block()
            continue
        if tag in RAW:
            end = RAW[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "a":
            links += 1
        elif tag == "br":
            add(" ")
        elif tag in BLOCKS or tag in ASIDE:
            if tag in SELF_CLOSING and stack[-1].tag in SELF_CLOSING[tag]:
                close(len(stack) - 1)
            end_block()
            if tag not in VOID:
                label, aside = _label(tag, token[3])
                by_class = aside and tag not in ASIDE
                if by_class and (tag == "body" or token.start() in (layout or ())):
                    aside = by_class = False
                if tag in ("h1", "main"):
                    headlines += 1
                    stack[-1].whole |= stack[-1].tag != "body"
                whole = tag in ARTICLES or tag != "body" and stack[-1].whole
                around = stack[-1].around
                if aside:
                    around = _Aside(token.start() if by_class else None, around, size_of_page, headlines - (tag == "main"))
                    asides.append(around)
                stack.append(_Element(tag, _path(stack[-1].path, label), aside or stack[-1].aside, len(blocks), whole, around))
                open_tags[tag] += 1
    add(page[at:])
    close(1)
    end_block()
    if layout is None and (places := _layout_places(asides, outside, size_of_page)):
        return containers(page, wanted, places)
    rest = stack[0]
    found.append((0, Container("", rest.text - 2 * rest.linked, " ".join(blocks) if wanted == "" else "")))
    found.sort(key=lambda x: x[0])
    return [c for _, c in found]


def main_text(page: str | None, path: str | None) -> str:
    """Text of all containers at ``path``; where the page has none, of its own best container."""
    if path is not None:
        at_path = [c.text for c in containers(page, path) if c.path == path]
        if any(at_path):
            return " ".join(filter(None, at_path))
    own = max(containers(page), key=lambda c: c.score)
    return " ".join(c.text for c in containers(page, own.path) if c.path == own.path and c.text)


def extract_text(pages: DataFrame, url: str = "url", body: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, to every row; a column of that name is replaced.

    The whole page is read. Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and comments are left out, character references decoded and
    white space inside a block made one space; blocks are joined by one space in page
    order. A null or empty page has an empty text. Pages without a host vote
    together. A page that lacks its host's path is taken at its own best container. Repeated rows
    vote again and stay; an empty table gives an empty one.
    """
    pages = pages.withColumn("_host", url_host(F.col(url)))

    @F.pandas_udf("array<struct<path: string, score: double>>")
    def votes(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in bodies:
            yield pd.Series([[(c.path, float(c.score)) for c in containers(b) if c.score > 0] for b in batch])

    cast = pages.select("_host", F.explode(votes(body)).alias("vote"))
    sums = cast.groupBy("_host", "vote.path").agg(F.sum("vote.score").alias("score"))
    best = Window.partitionBy("_host").orderBy(F.desc("score"), "path")
    winners = sums.withColumn("place", F.row_number().over(best)).where("place = 1").select("_host", "path")
    winners = stored(winners.withColumnRenamed("path", "_path"), "host-paths")

    @F.pandas_udf("string")
    def text(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for bodies, paths in columns:
            yield pd.Series([main_text(b, p) for b, p in zip(bodies, paths, strict=True)], dtype=object)

    return pages.join(winners, "_host", "left").withColumn("text", text(body, "_path")).drop("_host", "_path")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    texts = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
