"""Main text of web pages, with the help of one style tree for each site.

All pages of a host are merged into a tree of presentation styles: a node is an element path with
tag names and classes. Each node has an importance from 0 to 1, the entropy of what the pages show
there. Branches that look and read alike on all pages of a site (menus, notices, slogans) have a low
importance and are removed from each page, inside and outside a marked article. Elements whose tag, role
or class says that they are not part of the article are removed on every site, also where only one page
of it is known. The mark of an article is a weight: pages with the same article count once for the nodes
inside it, so copied articles keep their text while a notice repeated in different articles goes.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.session import stage
from tidemark.sources.tables import read_table

# Elements that flow inside a line of text and don't end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span
strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text, and those that don't outside an article.
NOISE_TAGS = frozenset("head nav footer aside form button select dialog menu label fieldset".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
# Words in a class or id that mark noise anywhere, and those that do outside an article.
NOISE_WORDS = frozenset("""ad ads advert adverts advertisement advertising adbox sponsor sponsored promo promotion
banner cookie cookies consent gdpr notice notices alert popup modal overlay sidebar menu nav navbar navigation
breadcrumb breadcrumbs pagination pager footer comment comments reply replies respond disqus share sharing social
related recommended newsletter subscribe signup login widget toolbar copyright""".split())
# Elements that hold a passage of text. In an article they are noise only if all words of their class or id say so.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th caption figcaption".split())
OUTSIDE_TAGS, OUTSIDE_WORDS = frozenset(["header"]), frozenset(["header", "masthead", "topbar", "logo"])
MAIN_TAGS = frozenset(["article", "main"])
# An element that an opening tag of the same group ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>"']++|"[^"]*"|'[^']*')*+)(?:>|\Z)
    |</?[a-z!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_LONGEST_PATH = 1000
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _named(attrs: str) -> dict[str, str]:
    return {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(attrs)} if "=" in attrs else {}


def _label_words(named: dict[str, str]) -> set[str]:
    return {w.lower() for w in _WORDS.findall(f"{named.get('class', '')} {named.get('id', '')}")}


class _Open(NamedTuple):
    tag: str
    path: str
    noise: bool
    main: bool


class Block(NamedTuple):
    """A block of text: the style path of its element, and whether it is inside an article."""

    path: str
    main: bool
    text: str


def _opened(tag: str, attrs: str, parent: _Open) -> _Open:
    named = _named(attrs)
    words = _label_words(named)
    noise = parent.noise or tag in NOISE_TAGS or named.get("role", "").lower() in NOISE_ROLES
    if tag not in ("html", "body") and not noise:
        of_text = parent.main and tag in TEXT_TAGS
        noise = bool(words) and words <= NOISE_WORDS if of_text else not words.isdisjoint(NOISE_WORDS)
        if not parent.main and tag not in MAIN_TAGS:
            noise = noise or tag in OUTSIDE_TAGS or not words.isdisjoint(OUTSIDE_WORDS)
    main = parent.main or tag in MAIN_TAGS or named.get("role", "").lower() == "main"
    style = ".".join([tag, *sorted(named.get("class", "").split())])
    # Very deep elements share a node, so paths stay short.
    path = parent.path if len(parent.path) > _LONGEST_PATH else f"{parent.path}/{style}"
    return _Open(tag, path, noise, main and not noise)


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without those whose markup says that they are noise."""
    stack, out, text, at = [_Open("", "", False, False)], [], [], 0
    hidden: list[str] = []  # the open inline elements from the first one that is noise on

    def end_block() -> None:
        if text and not stack[-1].noise and (joined := " ".join(html.unescape("".join(text)).split())):
            out.append(Block(stack[-1].path, stack[-1].main, joined))
        text.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at and not hidden:
            text.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE and tag not in VOID:
            if token["close"]:
                if tag in hidden:
                    while hidden.pop() != tag:
                        pass
            elif hidden or (words := _label_words(_named(token["attrs"]))) and words <= NOISE_WORDS:
                hidden.append(tag)
            continue
        if tag in VOID:
            text.append(" ")
            continue
        hidden.clear()  # an inline element ends with the block around it
        if token["close"]:
            end_block()
            if any(x.tag == tag for x in stack):
                while stack.pop().tag != tag:
                    pass
        else:
            end_block()
            while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag in ENDS.get(tag, ())):
                stack.pop()
            stack.append(_opened(tag, token["attrs"], stack[-1]))
    if not hidden:
        text.append(page[at:])
    end_block()
    return out


def _is_heading(block: Block) -> bool:
    return re.match(r"h[1-6]\b", block.path.rpartition("/")[2]) is not None


def kept_text(found: list[Block], dull: set[str]) -> str:
    """The text of the blocks without the style paths in ``dull``.

    The headings of an article stay if the text below them does, as all recipes of a site may have the same ones.
    """
    kept: list[str] = []
    goes_on = False  # the next block belongs to the article and is kept
    for block in reversed(found):
        keep = block.path not in dull or goes_on and block.main and _is_heading(block)
        if keep:
            kept.append(block.text)
        goes_on = keep and block.main
    return " ".join(reversed(kept))


def host_of(url: str | Column) -> Column:
    """Host name of a URL in lower case; empty for a null or malformed URL."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _hash(texts: list[str]) -> int:
    return xxh3_64_intdigest("\n".join(texts)) >> 1


def _styles(page: str | Column) -> Column:
    """(path, looks, content, article) for each style path on a page.

    These are its number of blocks, a hash of their text, and a hash of the marked article that it belongs
    to. The article is null outside one, and where the marked text is the smaller part of a page, as a teaser is.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                found = blocks(value.as_py() or "")
                marked = [b.text for b in found if b.main]
                article = _hash(marked) if 2 * sum(map(len, marked)) > sum(len(b.text) for b in found) else None
                by_path: dict[tuple[str, bool], list[str]] = {}
                for block in found:
                    by_path.setdefault((block.path, block.main), []).append(block.text)
                rows.append([{"path": path, "looks": len(texts), "content": _hash(texts), "article": article if main else None}
                             for (path, main), texts in by_path.items()])
            yield pa.array(rows, pa.list_(pa.struct([("path", pa.string()), ("looks", pa.int64()),
                                                     ("content", pa.int64()), ("article", pa.int64())])))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<struct<path:string,looks:long,content:long,article:long>>")(page)


def style_tree(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """(host, path, pages, importance): the merged style tree of each host.

    Importance weighs the entropy of the content (0.9) and of the number of blocks (0.1) over the
    pages that have the node, each divided by its largest possible value. With one page it is 1. Pages
    with the same marked article count as one page for the nodes inside it.
    """
    nodes = (pages.select(host_of(url).alias("host"), F.explode(_styles(page)).alias("n")).select("host", "n.*")
             .groupBy("host", "path", "looks", "content", "article").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("n", F.when(F.col("article").isNull(), F.col("n")).otherwise(1)))

    def entropy(feature: str) -> DataFrame:
        total, spread = F.sum("n"), F.sum(F.col("n") * F.log("n"))
        return (nodes.groupBy("host", "path", feature).agg(F.sum("n").alias("n")).groupBy("host", "path")
                .agg(total.alias("pages"),
                     F.when(total > 1, 1 - spread / (total * F.log(total))).otherwise(1.0).alias(f"{feature}_entropy")))

    both = entropy("content").join(entropy("looks").drop("pages"), ["host", "path"])
    return both.select("host", "path", "pages",
                       (0.9 * F.col("content_entropy") + 0.1 * F.col("looks_entropy")).alias("importance"))


def main_text(page: str | Column, dull: str | Column) -> Column:
    """Article text of a page, without the style paths in the array ``dull``.

    White space in a block becomes one space and blocks are joined by one space. A null or empty page
    gives an empty text.
    """

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages, paths in batches:
            out = []
            for value, drop in zip(pages, paths, strict=True):
                out.append(kept_text(blocks(value.as_py() or ""), set(drop.as_py() or ())))
            yield pa.array(out, pa.string())

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(page, dull)


def extract_pages(pages: DataFrame, least_importance: float = 0.3, least_pages: int = 5) -> DataFrame:
    """``pages`` (page_id, url, html) with ``text`` and ``n_chars``; any other columns are left out.

    Branches on at least ``least_pages`` pages of a host with less than ``least_importance`` go.
    """
    dull = (style_tree(pages).where((F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
            .groupBy("host").agg(F.collect_set("path").alias("dull")))
    # Staged, Spark knows the size of this small table and sends it to the pages where it can.
    dull = stage(dull, "style-tree")
    text = (pages.select("page_id", "url", "html", host_of("url").alias("host")).join(dull, "host", "left")
            .select("page_id", "url", main_text("html", "dull").alias("text")))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def extract_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
