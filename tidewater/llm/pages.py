"""Main text of web pages, by the template that pages of one host share."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import per_text, saved

#: A comment, declaration or tag; values in quotes may hold >, and a quote without a second one is like any other character.
#: Parts never give back what they took, so text that ends in > is read once, however malformed.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no readable text, up to their end tag.
HIDDEN = frozenset("script style noscript template textarea title select option svg iframe object canvas".split())
#: Elements that end where the next one of their kind begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements, and names in class, id and role, that mark what is not part of an article.
ASIDE = frozenset("nav footer aside form button dialog menu head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer form header login menu nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promoted promotion related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "ad-container breadcrumb-nav comment-form comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu main-navigation nav-links nav-menu newsletter-signup "
    "page-footer page-header post-navigation related-articles related-posts share-buttons sidebar-left sidebar-right site-footer site-header site-navigation social-links "
    "social-share widget-area".split()
)
ARTICLE = frozenset("article main".split())
#: Elements nested deeper than this count as part of the last one above.
DEEPEST = 256


def blocks(page: str) -> tuple[list[tuple[str, str]], Counter]:
    """The page's (path, text) blocks in order, and how often each path of elements opens.

    A path names the elements around a block, with their classes, ids and roles,
    but not paragraphs and what stands inside a line.
    """
    found, opened = [], Counter([""])
    stack: list[tuple[str, str]] = []  # (element, path with it)
    text: list[str] = []
    at, hidden, deeper = 0, None, 0
    end = page.rfind(">") + 1  # no tag begins and ends after it

    def ended() -> None:
        if value := " ".join(html.unescape("".join(text)).split()):
            found.append((next((p for _, p in reversed(stack)), ""), value))
        text.clear()

    tag = None
    for tag in MARKUP.finditer(page, 0, end):
        if not hidden:
            text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if hidden:
            if tag[1] and name == hidden:
                hidden = None
            continue
        if not name:
            continue
        if name in ("br", "wbr"):
            text.append(" " if name == "br" else "")
            continue
        if name in HIDDEN:
            if not tag[1] and not tag[3].endswith("/"):
                hidden = name
            continue
        if name in INLINE:
            continue
        ended()
        if tag[1] and deeper:
            deeper -= 1
            continue
        if len(stack) >= DEEPEST and not tag[1]:
            deeper += name not in VOID
            continue
        depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
        if tag[1]:
            if depth is not None:
                del stack[depth:]
            continue
        if name in SELF_CLOSING and depth is not None and not any(e in ("ul", "ol", "dl", "table") for e, _ in stack[depth:]):
            del stack[depth:]
        if name in VOID:
            continue
        above = stack[-1][1] if stack else ""
        if name == "p" or re.fullmatch("h[1-6]", name):
            stack.append((name, above))
            continue
        marks = sorted({w for m in NAMED.finditer(tag[3]) for w in (m[1] or m[2] or m[3] or "").lower().split()})
        path = f"{above}/{'.'.join([name, *marks])}"
        opened[path] += 1
        stack.append((name, path))
    open_comment = tag is not None and tag[0].startswith("<!--") and not tag[0].endswith("-->")
    if not hidden and not open_comment:
        text.append(page[at:].partition("<!--")[0])
    ended()
    return found, opened


class Place(NamedTuple):
    """What the path of a block says about it.

    slot: the innermost template element around it.  varies: whether its text
    can differ between pages, or is an article's own, which stays even if all
    pages say it.  article: whether it stands in an article.  aside:
    whether elements around it rule it out.  outer, inner: the elements named
    like menus and adverts, those that contain its article and the others.
    """

    slot: str
    varies: bool
    article: bool
    aside: bool
    outer: frozenset[str]
    inner: frozenset[str]


def _place(path: str, same: dict[str, bool]) -> Place:
    steps = path.split("/")
    names = [step.split(".")[0] for step in steps]
    articles = [i for i, name in enumerate(names) if name in ARTICLE]
    # A header inside an article is its own.
    aside = any(name in ASIDE or name == "header" and not (articles and articles[0] < i) for i, name in enumerate(names))
    named = [i for i, step in enumerate(steps) if names[i] not in ("html", "body") and not ASIDE_NAMES.isdisjoint(step.split(".")[1:])]
    upto = lambda i: "/".join(steps[: i + 1])
    last = articles[-1] if articles else 0
    slot = path
    while slot and slot not in same:
        slot = slot.rpartition("/")[0]
    return Place(slot if same else path, "article" in names or not same.get(path, False), bool(articles), aside, frozenset(upto(i) for i in named if i < last), frozenset(upto(i) for i in named if i >= last))


class Template:
    """The elements that the pages of a host share, and what they say about the blocks of a page.

    same: for each path of the template, whether its text is the same on all
    pages.  Blocks in elements that only some pages have can vary; without a
    template every element is a slot that can.
    """

    REMEMBERED = 10_000

    def __init__(self, same: dict[str, bool]):
        self.same = same
        self.known: dict[str, Place] = {}

    def place(self, path: str) -> Place:
        if path not in self.known:
            if len(self.known) >= self.REMEMBERED:
                self.known.clear()
            self.known[path] = _place(path, self.same)
        return self.known[path]


def main_text(found: list[tuple[str, str]], template: Template) -> str:
    """The (path, text) blocks of the page's main slots, joined by one space.

    Of the slots that vary, those in articles are the main ones, unless the
    template shows that another slot holds more text than all of them, as beside
    a teaser.  Names like those of menus and adverts rule a slot out, but not if
    they are on an element that contains the article.
    """
    placed = [(place, text) for path, text in found if (place := template.place(path)).varies and not place.aside]
    around = [place.outer for place, _ in placed if place.article and not place.inner]
    fewest = min(map(len, around), default=0)
    containing = frozenset().union(*(outer for outer in around if len(outer) == fewest))
    placed = [(place, text) for place, text in placed if place.outer | place.inner <= containing]
    sizes = Counter()
    for place, text in placed:
        sizes["" if place.article else f"slot {place.slot}"] += len(text)
    in_articles = sizes.pop("", 0)
    article = in_articles > 0 and (not template.same or in_articles >= max(sizes.values(), default=0))
    return " ".join(text for place, text in placed if place.article == article)


@lru_cache(maxsize=64)
def _read_template(lines: str | None) -> Template:
    """The template from lines of a path after = (the same text everywhere) or ~."""
    return Template({line[1:]: line[0] == "=" for line in (lines or "").split("\n") if line})


def host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def parsed(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns to keep and what each page's html holds.

    blocks: a line with the path and a line with the text of each block; neither
    can hold a line end.  paths, times, held: the elements, how often each
    opens and a hash of its text.
    """

    def make() -> Callable:
        def one(value: bytes | None) -> tuple[str, list[str], list[int], list[int]]:
            found, opened = blocks((value or b"").decode())
            texts: dict[str, list[str]] = {}
            for path, text in found:
                texts.setdefault(path, []).append(text)
            held = [xxhash.xxh64_intdigest(" ".join(texts.get(path, []))) >> 1 for path in opened]
            return "\n".join(line for block in found for line in block), list(opened), list(opened.values()), held

        return one

    return per_text(pages, "html", keep, "blocks string, paths array<string>, times array<int>, held array<long>", make)


def templates(pages: DataFrame, least_pages: int = 3, share: float = 0.1) -> DataFrame:
    """(host, template) from parsed pages (host, page, paths, times, held): the elements of each host's template, a line each.

    Elements that open equally often on every page of a host have equal
    occurrence vectors and form a class.  A class counts if it has at least two
    elements, `least_pages` pages and a `share` of the host's.  As elements are named
    by their paths, classes nest in each other.  Vectors are compared by the
    exclusive or of a hash of each page and count, which adds up in parts, so a
    host with very many pages is never gathered.  A text is that of the site if it
    is the same on pages that differ elsewhere, not on copies of one page.
    """
    elements = pages.select("host", "page", F.xxhash64("held").alias("whole"), F.inline(F.arrays_zip("paths", "times", "held"))).groupBy("host", F.col("paths").alias("path")).agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"), ((F.min("held") == F.max("held")) & (F.min("whole") != F.max("whole"))).alias("same"))
    line = F.concat(F.when(F.col("same"), "=").otherwise("~"), "path")
    classes = elements.groupBy("host", "vector", "pages").agg(F.collect_list(line).alias("elements"))
    sizes = elements.where("path = ''").select("host", F.col("pages").alias("of"))
    valid = classes.where((F.size("elements") > 1) & (F.col("pages") >= least_pages)).join(sizes, "host").where(F.col("pages") >= F.col("of") * share)
    return valid.groupBy("host").agg(F.array_join(F.array_sort(F.flatten(F.collect_list("elements"))), "\n").alias("template"))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text): the main text of every page, one row per row of pages.

    White space inside a block is one space, blocks follow in page order, and
    character references are decoded.  A null or empty page has an empty text;
    pages without a readable host share one template.  Pages are parsed for the
    templates and again for their text, which takes less disk than storing it.
    Templates are stored first: while they are small, Spark sends them to the
    pages, so that no host's pages have to meet in one task.
    """
    named = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(page).alias("html"), host(url).alias("host"), F.xxhash64(key, url).alias("page"))
    read = parsed(named, ["_key", "_url", "host", "page"])
    joined = read.select("_key", "_url", "host", "blocks").join(saved(templates(read), "templates"), "host", "left")

    def make() -> Callable:
        def one(value: bytes | None, template: str | None) -> tuple[str]:
            lines = (value or b"").decode().split("\n")
            return (main_text(list(zip(lines[::2], lines[1::2])), _read_template(template)),)

        return one

    return per_text(joined, "blocks", ["_key", "_url"], "text string", make, also="template").withColumnsRenamed({"_key": key, "_url": url})


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of the table pages, with its length in characters."""
    return extract(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
