"""Take the main text out of web pages: the article without what surrounds it.

Markup says most: an ``article`` or ``main`` element holds the article, and
menus, footers, forms, comments and the like name themselves.  What it leaves
open is decided by repetition within the host.  The words outside articles form
one stream for each page, and the suffixes of all streams of a host are sorted
by their first words, as in a suffix array: equal beginnings on distinct
pages are text that the site puts everywhere.  Blocks that such runs cover are
removed, and blocks of the page's own stay.  Suffixes meet by the hash of host and
first words, so a large host is spread over all tasks.

Two pages are distinct when their longest blocks differ: the same article under
two addresses doesn't remove itself.
"""

from __future__ import annotations

import html
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.llm.tables import stored, table

#: Words of a suffix that have to agree.
RUN = 5

TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z) | [!?][^>]*+(?:>|\Z)
        | (/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>])*+)(?:>|\Z))""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
#: Elements that end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main",
    "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements without content.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SURROUNDINGS = {"aside", "button", "dialog", "footer", "form", "header", "menu", "nav", "search", "select", "svg"}
#: Words in a class, id or role that name surroundings.
SURROUNDING_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}

OUTSIDE, OPEN, NAMED, MAIN, ARTICLE = range(5)


def _names(attributes: str) -> set[str]:
    """Lower-case words of an element's class, id, role and itemprop; ``hidden`` if it has that attribute."""
    found: set[str] = set()
    for key, value in ATTRIBUTE.findall(attributes):
        found |= {part.lower() for part in NAME_PARTS.findall(value if key.lower() != "hidden" else "hidden")}
    return found


def _standing(tag: str, names: set[str], around: int) -> int:
    """How an element's text stands to the article, given that of the element around it."""
    if around == OUTSIDE or tag in SURROUNDINGS or "hidden" in names:
        return OUTSIDE
    if tag in ("html", "body") or tag in HEADINGS:
        return around
    if names & ({"comment", "comments"} if tag in ("article", "main") else SURROUNDING_WORDS):
        return OUTSIDE
    if tag == "article" or {"article", "body"} <= names:
        return ARTICLE
    if tag == "main":
        return max(around, MAIN)
    return max(around, NAMED) if names & ARTICLE_WORDS else around


def blocks(page: str) -> list[tuple[str, int]]:
    """The blocks of text of a page in order, each with how it stands to the article; white space is one space."""
    found: list[tuple[str, int]] = []
    parts: list[str] = []
    # Open elements: name, standing of their text, standing of headings in them.
    stack = [("", OPEN, OPEN)]
    opened: Counter[str] = Counter()
    at = 0

    def close() -> None:
        text = "".join(parts)
        parts.clear()
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            found.append((text, stack[-1][1]))

    while match := TAG.search(page, at):
        parts.append(page[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag in BLOCKS:
            close()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if match[1]:
            # An inline end tag closes nothing beyond the block that it stands in.
            while opened[tag] and (tag in BLOCKS or stack[-1][0] not in BLOCKS or stack[-1][0] == tag):
                if stack[-1][1] != stack[-2][1]:
                    close()
                name = stack.pop()[0]
                opened[name] -= 1
                if name == tag:
                    break
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in EMPTY:
            if tag in BLOCKS and stack[-1][0] == "p":
                opened[stack.pop()[0]] -= 1
            _, around, headings = stack[-1]
            if tag in HEADINGS:
                around = headings
            standing = _standing(tag, _names(match[3]), around)
            if standing != stack[-1][1]:
                close()
            if tag in BLOCKS or standing != around:
                if around != OUTSIDE:
                    headings = around if tag == "header" and around >= MAIN else standing
                stack.append((tag, standing, headings))
                opened[tag] += 1
    parts.append(page[at:])
    close()
    return found


def _suffixes(host: str, texts: list[str]) -> list[int]:
    """A hash of the host and the first ``RUN`` words of each suffix; the last suffixes are shorter."""
    stream = " ".join(texts).split(" ") if texts else []
    return [xxhash.xxh3_64_intdigest("\0".join([host, *stream[i : i + RUN]])) - 2**63 for i in range(len(stream))]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse pages: the text where markup shows it, else the blocks that it leaves open with their places in the stream."""
    for batch in batches:
        texts, suffixes, opened, places, voices = [], [], [], [], []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            found = blocks(page)
            best = max((standing for _, standing in found), default=OUTSIDE)
            clear = best >= MAIN or best == OUTSIDE
            texts.append("\n\n".join(text for text, standing in found if standing == best > OUTSIDE) if clear else None)
            stream = [(text, standing) for text, standing in found if standing < MAIN]
            suffixes.append(_suffixes(host, [text for text, _ in stream]))
            ends = list(accumulate(text.count(" ") + 1 for text, _ in stream))
            own = [i for i, (_, standing) in enumerate(stream) if standing == best and not clear]
            opened.append([stream[i][0] for i in own])
            places.append([ends[i] for i in own])
            voices.append(xxhash.xxh3_64_intdigest(max((text for text, _ in found), key=len, default="")) - 2**63)
        yield pa.RecordBatch.from_arrays(
            [
                *[batch.column(c) for c in ("page_id", "url")], pa.array(texts, pa.string()), pa.array(suffixes, pa.list_(pa.int64())),
                pa.array(opened, pa.list_(pa.string())), pa.array(places, pa.list_(pa.int64())), pa.array(voices, pa.int64()),
                pa.array([uuid.uuid4().bytes for _ in texts], pa.binary()),
            ],
            ["page_id", "url", "text", "suffixes", "open", "ends", "voice", "page"],
        )


@F.arrow_udf(T.StringType())
def _own_blocks(opened: pa.Array, ends: pa.Array, shared: pa.Array) -> pa.Array:
    """The open blocks of which at most half the words lie in runs that the host repeats."""
    out = []
    for texts, stops, starts in zip(opened.to_pylist(), ends.to_pylist(), shared.to_pylist()):
        covered = {i + k for i in starts or [] for k in range(RUN)}
        kept = []
        for text, stop in zip(texts, stops):
            size = text.count(" ") + 1
            if 2 * sum(i in covered for i in range(stop - size, stop)) <= size:
                kept.append(text)
        out.append("\n\n".join(kept))
    return pa.array(out, pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    Blocks are joined by an empty line.  A null or empty page, and one without a
    block of its own, has an empty text.  Repeated rows give repeated results.
    Pages without a host in their ``url`` count as one host.  Other columns are
    ignored.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    kinds = [f"{name} {pages.schema[name].dataType.simpleString()}" for name in ("page_id", "url")]
    schema = ", ".join([*kinds, "text string, suffixes array<long>, open array<string>, ends array<long>, voice long, page binary"])
    parsed = stored(rows.mapInArrow(_read, schema), "page-blocks")
    suffixes = parsed.select("page", "voice", F.size("open").alias("n"), F.posexplode("suffixes").alias("place", "suffix"))
    shared = suffixes.groupBy("suffix").agg(F.min("voice").alias("a"), F.max("voice").alias("b"), F.max("n").alias("n")).where("a < b and n > 0")
    starts = suffixes.where("n > 0").join(shared.select("suffix"), "suffix").groupBy("page").agg(F.collect_list("place").alias("shared"))
    found = parsed.join(stored(starts, "shared-runs"), "page", "left")
    text = F.coalesce("text", _own_blocks("open", "ends", "shared"))
    return found.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    return extract_main_text(table(spark, tables_dir, "pages"))
