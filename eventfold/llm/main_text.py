"""Extract the main text of web pages from what their hosts repeat and from their markup.

A page is cut into blocks of text.  Blocks inside an ``article`` or ``main`` element
are the page's own; blocks inside menus, footers, forms, adverts, comments and the like
stand aside.  Pages without such an element leave blocks undecided, and so do blocks of
the main content with names like "search" or "share".

What surrounds the own text of a host's pages is laid out as one stream of tokens, and all its
suffixes are sorted into the host's suffix array.  Neighbours there that start with the
same ``RUN`` tokens and come from distinct pages are boilerplate.  Undecided blocks mostly covered
by boilerplate are removed; runs unique to a page stay.  An article's own text is kept
even if other pages repeat it, so its suffixes are left out.

The order of suffixes that share their first ``RUN`` tokens doesn't matter, so they are
compared up to there.  A longer repeated run shows as one such start after another.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.llm.frames import add_columns
from eventfold.session import stored

# Tokens in a repeated run that counts as boilerplate; shorter blocks count as whole.
RUN = 8
# Share of a block's tokens that must be covered for the block to go.
COVERED = 0.5

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title)\b.*?(?:</\1\s*>|\Z)"
                    # A quote that is never closed doesn't swallow what follows the tag.
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>]))*+(?=>|\Z)|[^>]*+)>?"
                    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
OWN = {"article", "main"}
# Elements that end when another of these starts, unless one of the last group was opened in between.
_BLOCKS = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
ENDS = {"p": (_BLOCKS | {"li", "dt", "dd"}, {"table", "td", "th", "button", "object"}), "li": ({"li"}, {"ul", "ol", "menu"}),
        "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th", "tr"}, {"table"}),
        "th": ({"td", "th", "tr"}, {"table"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"})}
# Elements and whole names (of classes and roles) that hold menus, adverts, forms and comments.
ASIDE_ELEMENTS = set("nav footer aside form button select dialog menu iframe object svg canvas head".split())
ASIDE_NAMES = set("ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments complementary "
                  "contentinfo disqus footer nav navbar navigation sidebar sponsored toolbar".split())
# Everyday words: inside the main content such blocks go only if the host repeats their text.
DOUBTFUL_NAMES = set("banner consent cookie cookies menu modal newsletter notice popup promo related search share sharing social "
                     "subscribe widget".split())


def _place(name: str, attributes: str, outer: str) -> str:
    """Where the text of an element belongs, given the place around it."""
    if outer == "aside" or name in ASIDE_ELEMENTS or name == "header" and outer == "open":
        return "aside"
    names = {word for m in ATTRIBUTE.finditer(attributes) for word in (m[2] or m[3] or m[4] or "").lower().split()}
    if name not in ("html", "body") and not names.isdisjoint(ASIDE_NAMES):
        return "aside"
    if name not in ("html", "body") and not names.isdisjoint(DOUBTFUL_NAMES):
        return "aside" if outer == "open" else "doubt"
    return "own" if name in OWN and outer == "open" else outer


class _Open:
    """The open elements, found by name without a search."""

    def __init__(self):
        self.stack: list[tuple[str, str]] = []
        self.at: dict[str, list[int]] = defaultdict(list)

    def push(self, name: str, outer: str) -> None:
        self.at[name].append(len(self.stack))
        self.stack.append((name, outer))

    def close(self, name: str) -> str:
        """Close an open element and all inside it; returns the place around it."""
        depth = self.at[name][-1]
        outer = self.stack[depth][1]
        while len(self.stack) > depth:
            self.at[self.stack.pop()[0]].pop()
        return outer

    def ended_by(self, name: str) -> Iterator[str]:
        """Open elements that the start of ``name`` ends."""
        for ended, (starts, limits) in ENDS.items():
            if name in starts and self.at[ended] and self.at[ended][-1] > max((self.at[x][-1] for x in limits if self.at[x]), default=-1):
                yield ended


def blocks_of(html: str) -> list[tuple[str, str]]:
    """(place, text) of each non-empty block in page order; place is own, doubt, aside or open."""
    blocks: list[tuple[str, str]] = []
    words: list[str] = []
    elements, place, at = _Open(), "open", 0

    def flush() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            blocks.append((place, text))
        words.clear()

    for tag in MARKUP.finditer(html):
        words.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        elif name == "br":
            words.append(" ")
        if tag[2]:
            if elements.at[name]:
                outer = elements.close(name)
                if outer != place:
                    flush()
                place = outer
            continue
        for ended in elements.ended_by(name):
            if elements.at[ended]:
                place = elements.close(ended)
        if name not in VOID and not tag[4].endswith("/"):
            inner = _place(name, tag[4], place)
            if name in INLINE and inner == place:
                continue
            if name in INLINE:
                flush()
            elements.push(name, place)
            place = inner
    words.append(html[at:])
    flush()
    return blocks


def _main_blocks(blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The blocks of the marked main content, or all that are not aside if none is marked."""
    return [b for b in blocks if b[0] in ("own", "doubt")] or [b for b in blocks if b[0] == "open"]


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text, n_repeated) for every page; blocks are joined by an empty line.

    White space inside a block becomes one space and character references are decoded.
    Null and empty pages, and pages without main text, get an empty text.  Copies of a
    page do not make its text boilerplate.  Pages with a null url share one host.
    ``n_repeated`` counts the words around a page's own text that its host repeats.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
             .withColumns({"host": host, "page": F.xxhash64("html")}))

    def kept(batch: pa.RecordBatch) -> list:
        texts = []
        for h, repeated in zip(batch.column("html").to_pylist(), batch.column("repeated").to_pylist(), strict=True):
            gone = set(repeated or ())
            texts.append("\n\n".join(t for p, t in _main_blocks(blocks_of(h or "")) if p == "own" or not gone or _key(t) not in gone))
        return [texts]

    joined = pages.join(_repeated_on_pages(pages), ["host", "page"], "left").withColumn("n_repeated", F.coalesce("n_repeated", F.lit(0)))
    return (add_columns(joined.drop("host", "page"), "text string", kept, drop=("html", "repeated"))
            .select("page_id", "url", "text", "n_repeated"))


def _repeated_on_pages(pages: DataFrame) -> DataFrame:
    """(host, page, repeated, n_repeated): the undecided blocks to remove, and the number of repeated words."""
    def around(batch: pa.RecordBatch) -> list:
        contents, found = [], []
        for h in batch.column("html").to_pylist():
            blocks = blocks_of(h or "")
            contents.append(_key("\n".join(t for p, t in blocks if p != "aside")))
            found.append([{"at": i, "aside": p == "aside", "block": _key(t), "text": t} for i, (p, t) in enumerate(blocks) if p != "own"])
        return [contents, found]

    made = add_columns(pages.select("host", "page", "html"),
                       "content long, around array<struct<at: int, aside: boolean, block: long, text: string>>", around, drop=("html",))
    blocks = stored(made.select("host", "page", "content", F.inline("around")), "page-blocks")
    repeated = stored(_repeated_blocks(blocks), "repeated-blocks")
    gone = ~F.col("aside") & (F.col("covered") > COVERED * F.col("length"))
    return (blocks.select("host", "page", "at", "aside", "block").distinct().join(repeated, ["host", "aside", "block"])
            .groupBy("host", "page").agg(F.collect_set(F.when(gone, F.col("block"))).alias("repeated"), F.sum("covered").alias("n_repeated")))


def _repeated_blocks(blocks: DataFrame) -> DataFrame:
    """(host, aside, block, length, covered): blocks with runs that distinct pages share, and how many tokens these cover.

    Blocks that stand aside have an array of their own: a headline that a sidebar quotes is no boilerplate.
    """
    array = ["host", "aside"]
    tokens = F.split(F.lower("text"), " ")
    distinct = (blocks.groupBy(*array, "block", "text").agg(F.min("content").alias("low"), F.max("content").alias("high"))
                .select(*array, "block", "low", "high", tokens.alias("tokens"), F.size(tokens).alias("length")))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("length") - (RUN - 1))))
    suffixes = (distinct.select("*", starts.alias("start"))
                .select(*array, "block", "length", "low", "high", "start", F.array_join(F.slice("tokens", F.col("start"), RUN), " ").alias("suffix")))
    ordered = suffixes.repartitionByRange(*array, "suffix").sortWithinPartitions(*array, "suffix")
    same = Window.partitionBy(*array, "suffix")
    shared = ordered.withColumns({"first": F.min("low").over(same), "last": F.max("high").over(same)}).where("first < last")
    after = F.lead("start").over(Window.partitionBy(*array, "block").orderBy("start"))
    covers = F.least(F.lit(RUN), F.coalesce(after, F.col("length") + 1) - F.col("start"))
    return shared.withColumn("covers", covers).groupBy(*array, "block", "length").agg(F.sum("covers").alias("covered"))
