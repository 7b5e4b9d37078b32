"""HTML extraction: the article of each page, by a style tree of its site.

All pages of a host are merged into one tree of element paths. For each path the
tree knows on how many pages it occurs and how the layout (sequence of child
elements) and the content (text of the whole branch) vary between them. The
importance of a branch is its normalised entropy: 0 when every page has the
same, 1 when all differ. Branches of low importance are the site's frame. They are
cut out of the pages where they say what many pages of the site say; a page whose
branch has a content of its own keeps it, as an article does on a site that mostly
shows one error text in the same place.

Entropy cannot tell a menu of changing links from an article, nor an article
that many pages copy from a notice. Markup that names its purpose therefore
decides first: menus, footers, adverts, comments and the like go whatever they
say. Where a page has an ``article`` or ``main`` element, the text is taken from there
alone, and the tree finds the boxes in it that belong to the site, such as a call to
subscribe under each article. Headings, paragraphs and other parts of running text are
never cut there, nor is more than half of the text, so copied articles stay whole. A name that marks a
part around the article can also be that of a wrapper around everything, or of the article
itself. So an ``article`` or ``main`` inside such a part is set aside, and is the result when the page has no other.

The tree is counted by Spark with partial sums, so a host with a third of all
pages costs no single task more. A host's list of repeated contents is short by
construction: each branch must occur on ``MIN_SHARE`` of the host's pages, and of n
pages with the branch, at least ``n ** REPEATED`` must have the content.

Rules for unusual input: null or empty html gives an empty text; a null url has
an empty host; broken or unclosed tags are read as browsers do, roughly; repeated
rows each get a row; other columns are kept out of the result; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import materialize

MIN_PAGES = 5
MIN_SHARE = 0.05
LOW_IMPORTANCE = 0.3
LAYOUT_WEIGHT = 0.2
# When all contents of a branch are equally frequent and its layout is fixed, they are repeated just if its importance is low.
REPEATED = 1 - LOW_IMPORTANCE / (1 - LAYOUT_WEIGHT)

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?][^>]*+>",
    re.DOTALL,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+")

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = set("script style textarea title xmp".split())
# Elements inside a line of text; without a class or id they do not shape the page.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
# Elements that never hold article text.
FRAME = set("aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
# Words in a class, id or role that name a part around the article.
FRAME_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer form menu modal nav navbar navigation navigational newsletter notice notification popup promo promoted "
    "promotion related search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
MAIN = {"article", "main"}
# Elements of running text, which an article keeps even where many pages repeat them.
RUNNING = set("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split()) | INLINE
# An open element of the key is closed by the start of one of these.
CLOSED_BY = {
    "p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}
MASK = (1 << 63) - 1


class _Open:
    __slots__ = ("tag", "path", "banned", "main", "aside", "parent", "cut", "layout", "content")

    def __init__(self, tag: str, path: int, banned: bool, main: bool, aside: bool, parent: _Open | None) -> None:
        self.tag, self.path, self.banned, self.main, self.aside, self.parent = tag, path, banned, main, aside, parent
        self.cut = False
        self.layout = self.content = 0


def read_page(html: str | None, repeated: frozenset[int] = frozenset()) -> tuple[str, dict[int, tuple[int, int]]]:
    """The main text of a page, and for each element path a hash of its layout and of its content.

    The hash of a content includes its path. Branches with a content in ``repeated`` are cut, inside
    an article only boxes beside its running text.
    """
    html = html or ""
    stack = [_Open("", 1, False, False, False, None)]
    opened: list[_Open] = []
    seen: dict[int, tuple[int, int]] = {}
    inside: list[tuple[_Open, str]] = []
    set_aside: list[tuple[_Open, str]] = []
    around: list[tuple[_Open, str]] = []
    at = 0

    def text(piece: str) -> None:
        top = stack[-1]
        if piece:
            top.content = zlib.crc32(piece.encode("utf-8", "replace"), top.content)
            if top.banned:
                return
            if top.aside:
                set_aside.append((top, unescape(piece)))
            elif top.main:
                inside.append((top, unescape(piece)))
            else:
                around.append((top, unescape(piece)))

    def close() -> None:
        gone = stack.pop()
        layout, content = seen.get(gone.path, (0, gone.path))
        seen[gone.path] = (layout * 31 + gone.layout) & MASK, (content * 31 + gone.content) & MASK
        stack[-1].content = zlib.crc32(gone.content.to_bytes(4, "little"), stack[-1].content)

    for found in TAG.finditer(html):
        if found.start() < at:
            continue
        text(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            if tag not in INLINE:
                text(" ")
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        rest = found["rest"]
        named = " ".join(a or b or c for a, b, c in NAMES.findall(rest)).lower() if "=" in rest else ""
        if tag in INLINE and not named:
            continue
        if tag not in INLINE:
            text(" ")
        while tag in CLOSED_BY.get(stack[-1].tag, ()):
            close()
        top = stack[-1]
        top.layout = zlib.crc32(tag.encode("utf-8", "replace"), top.layout)
        if tag in VOID:
            continue
        words = set(NAME_WORD.findall(named)) if tag not in ("html", "body") else set()
        banned = top.banned or tag in FRAME or (tag == "header" and not top.main) or bool(words & FRAME_WORDS)
        aside = top.aside or (banned and tag in MAIN)
        if aside and not top.aside:
            banned = False
        path = (top.path * 1_000_003 + zlib.crc32(f"{tag} {' '.join(sorted(words))}".encode("utf-8", "replace"))) & MASK
        stack.append(_Open(tag, path, banned, top.main or tag in MAIN or "main" in words, aside, top))
        opened.append(stack[-1])
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
            text(html[at : end.start() if end else len(html)])
            at = end.start() if end else len(html)
    text(html[at:])
    while len(stack) > 1:
        close()
    for e in opened:
        if e.main and not e.parent.main:
            continue
        e.cut = e.parent.cut or (seen[e.path][1] in repeated and not (e.main and e.tag in RUNNING))
    for pieces in (inside, set_aside):
        whole = _joined(piece for _, piece in pieces)
        if whole:
            kept = _joined(piece for place, piece in pieces if not place.cut)
            return kept if 2 * len(kept) >= len(whole) else whole, seen
    return _joined(piece for place, piece in around if not place.cut), seen


def _joined(pieces: Iterable[str]) -> str:
    return " ".join("".join(pieces).split())


def host_of(url: Column) -> Column:
    """The host of a url with A-Z lowered; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def repeated_contents(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, contents``: the frequent contents of each host's branches of low importance."""

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (host, path, part, value)
                for host, html in zip(batch["host"], batch["html"])
                for path, values in read_page(html)[1].items()
                for part, value in enumerate(values)
            ]
            yield pd.DataFrame(rows, columns=["host", "path", "part", "value"])

    read = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    counts = read.mapInPandas(nodes, "host string, path long, part int, value long").groupBy("host", "path", "part", "value").count()
    # A content counts as repeated on MIN_PAGES ** REPEATED pages at least; rarer ones are only summed up.
    value = F.when(F.col("count") >= MIN_PAGES**REPEATED, F.col("value"))
    summed = counts.groupBy("host", "path", "part", value.alias("value")).agg(
        F.sum("count").alias("count"), F.sum(F.col("count") * F.ln("count")).alias("order")
    )
    values = materialize(summed, "site_contents")
    pages_with = F.sum("count")
    entropy = F.ln(pages_with) - F.sum("order") / pages_with
    parts = values.groupBy("host", "path", "part").agg(pages_with.alias("pages"), (entropy / F.ln(pages_with)).alias("entropy"))
    weight = F.when(F.col("part") == 0, LAYOUT_WEIGHT).otherwise(1 - LAYOUT_WEIGHT)
    branches = parts.where(F.col("pages") >= MIN_PAGES).groupBy("host", "path").agg(
        F.max("pages").alias("pages"), F.sum(weight * F.col("entropy")).alias("importance")
    )
    low = branches.groupBy("host").agg(
        F.max("pages").alias("most"),
        F.collect_list(F.when(F.col("importance") < LOW_IMPORTANCE, F.struct("path", "pages"))).alias("low"),
    )
    common = low.select("host", F.inline(F.filter("low", lambda b: b["pages"] >= MIN_SHARE * F.col("most"))))
    contents = values.where("part = 1 and value is not null").select("host", "path", "value", "count")
    frequent = contents.join(common, ["host", "path"]).where(F.col("count") >= F.pow("pages", F.lit(REPEATED)))
    return frequent.groupBy("host").agg(F.collect_list("value").alias("contents"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text`` of every page."""
    frames = materialize(repeated_contents(pages, url_col, html_col), "site_frames")

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [read_page(h, frozenset(c) if c is not None else frozenset())[0] for h, c in zip(batch["html"], batch["contents"])]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": found})

    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    framed = read.withColumn("host", host_of(F.col("url"))).join(frames, "host", "left").select("id", "url", "html", "contents")
    kind = read.schema["id"].dataType.simpleString()
    return framed.mapInPandas(texts, f"id {kind}, url string, text string").toDF(id_col, url_col, "text")
