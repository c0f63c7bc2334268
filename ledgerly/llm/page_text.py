"""Main text of web pages, by what a page says about its parts and by a style tree of its whole site.

The pages of a host share a template.  Merging their element trees shows, for
every place in the template, how much its looks and its text vary from page to
page; the entropy of both is the place's importance.  What is the same
everywhere (menus, notices, adverts) has little and is removed from each page,
together with elements whose tag or class names such a part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.llm.shared import broadcast_if_small, read_table, stored, whole_text

# A place of the template is judged from so many different pages on, and removed under this importance.
MIN_PAGES = 10
MIN_IMPORTANCE = 0.3

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
                   r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.I | re.S)
ATTRIBUTE = re.compile(r"([^\s=/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open one of the same kind.
CLOSES_SAME = frozenset("p li dt dd tr td th option".split())
CONTENT = frozenset(["article", "main"])
NAMING = frozenset(["class", "id", "role"])
KEPT_WHATEVER_ITS_CLASS = CONTENT | {"html", "body"}
DROPPED_TAGS = frozenset("head title nav footer aside form button select dialog menu".split())
# Branches of the style tree.  What else stands in them (paragraphs, headings, words in bold) is never judged by itself.
BRANCHES = frozenset("center details div dl fieldset figure footer header hgroup ol section table td ul".split())
# Words in a class, id or role that name a part which isn't the article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice paywall popup promo promoted promotion recommended related reply replies "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())



def branch_place(above: int, tag: str, names: list[str] | tuple[str, ...] = ()) -> int:
    """The place in the site's tree of a branch under the place ``above`` (0: the page), whatever numbers its names hold."""
    looks = re.sub(r"\d+", "0", " ".join([tag, *names]))
    return xxhash.xxh64_intdigest(f"{above} {looks}") - (1 << 63)


def read_page(html: str, low: frozenset[int] = frozenset()) -> tuple[list[str], dict[int, tuple[int, int]]]:
    """The text blocks of a page's main part, and a hash of the text and one of the looks of each branch that has text.

    ``low`` are branches of the site's tree to leave out whole.
    """
    blocks: list[str] = []
    pieces: list[str] = []
    # Texts, child elements and child branches of every branch; a branch comes after the one it is in.
    tree: dict[int, tuple[list[str], list[str], dict[int, None]]] = {0: ([], [], {})}
    # Open elements: tag, branch, whether it is left out, whether only because of its names, whether in the article.
    stack: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
    at = 0

    def end_block() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                blocks.append(text)
                tree[stack[-1][1]][0].append(text)
            pieces.clear()

    for token in TOKEN.finditer(html):
        if token.start() > at and not stack[-1][2]:
            pieces.append(html[at:token.start()])
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            end_block()
        if token[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in CLOSES_SAME:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag or stack[k][0] not in INLINE), 0)
            if depth and stack[depth][0] == tag:
                del stack[depth:]
        if tag in VOID or token[4].endswith("/") and tag not in INLINE and tag != "p":
            continue
        _, branch, out, by_name, inside = stack[-1]
        names = [(a or b or c).lower() for name, a, b, c in ATTRIBUTE.findall(token[4]) if name.lower() in NAMING] if token[4] else []
        if tag in CONTENT and (not out or by_name):
            out, by_name, inside = False, False, True
        elif not out:
            by_name = tag not in KEPT_WHATEVER_ITS_CLASS and any(word in DROPPED_NAMES for name in names for word in re.split(r"[^a-z]+", name))
            out = by_name or tag in DROPPED_TAGS and not (inside and tag == "menu") or tag == "header" and not inside
            by_name = by_name and tag not in DROPPED_TAGS
        if not out:
            tree[branch][1].append(tag)
            if tag in BRANCHES:
                place = branch_place(branch, tag, names)
                tree[branch][2][place] = None
                tree.setdefault(place, ([], [], {}))
                branch, out = place, place in low
        stack.append((tag, branch, out, by_name, inside))
    if at < len(html) and not stack[-1][2]:
        pieces.append(html[at:])
    end_block()

    hashes: dict[int, tuple[int, int]] = {}
    for place, (texts, tags, below) in reversed(tree.items()):
        within = [hashes[b] for b in below if b in hashes]
        if texts or within:
            hashes[place] = tuple(xxhash.xxh64_intdigest(repr((own, [h[k] for h in within]))) - (1 << 63) for k, own in enumerate((texts, tags)))
    hashes.pop(0, None)
    return blocks, hashes


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def place_importance(pages: DataFrame) -> DataFrame:
    """``host``, ``place`` and ``importance`` (0 to 1) of every branch of a site's tree that enough pages have.

    A branch is as important as all that stands in it varies from page to page, in its text or in
    its elements, whichever varies more.  Branches inside an article are judged like any other.

    Pages of equal text count once, so copies of a page don't make it look like a template.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                blocks, branches = read_page(html.as_py())
                page = xxhash.xxh64_intdigest("\n".join(blocks)) - (1 << 63)
                rows += [(host, place, page, text, looks) for place, (text, looks) in branches.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, [pa.string()] + [pa.int64()] * 4, strict=True)], ["host", "place", "page", "text", "looks"])

    seen = pages.select(host_of(F.col("url")).alias("host"), whole_text("html").alias("html")).mapInArrow(run, "host string, place long, page long, text long, looks long").distinct()
    counts = seen.select("host", "place", F.explode(F.array(F.struct(F.lit("text").alias("kind"), F.col("text").alias("value")), F.struct(F.lit("looks").alias("kind"), F.col("looks").alias("value")))).alias("node"))
    counts = counts.groupBy("host", "place", "node.kind", "node.value").agg(F.count("*").alias("n"))
    total = F.sum("n")
    entropy = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
    return (counts.groupBy("host", "place", "kind").agg(total.alias("pages"), F.when(total > 1, entropy).otherwise(1.0).alias("entropy"))
            .where(F.col("pages") >= MIN_PAGES).groupBy("host", "place").agg(F.max("entropy").alias("importance")))


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: its blocks in page order, joined by line feeds.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments.  Inside a block, character references are
    decoded and white space is one space.  Branches that a site repeats from page to page go
    whole, also from articles; paragraphs and headings that stand elsewhere stay, and a page
    of a host with few pages is not judged by its site.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored.  Null or
    empty pages have an empty text, pages without a URL form one site.  Every row
    gives one row, repeated ones too; an empty table gives none.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.
    """
    unimportant = place_importance(pages).where(F.col("importance") < MIN_IMPORTANCE).groupBy("host").agg(F.collect_set("place").alias("low"))
    unimportant = broadcast_if_small(stored(unimportant, "site-templates").withColumnRenamed("host", "site"), 100_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(read_page(html.as_py(), frozenset(low or ()))[0]) for html, low in zip(batch.column(2), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", whole_text("html").alias("html")).join(unimportant, host_of(F.col("url")) == F.col("site"), "left")
    return rows.select("page_id", "url", "html", "low").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    return page_texts(read_table(spark, folder, "pages"))
