"""Main text of web pages by comparing neighbours of one site.

Pages of one host share menus, notices and footers. Each page is paired with the
page whose URL path is nearest to its own, their lines are aligned by longest
common subsequence, and lines they share are deleted. The markup has the last
word: text of an element that is declared to be the article stays, and text of
menus, adverts, forms or comments goes even where no neighbour repeats it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.adjacency import with_tiles
from tallyspark.llm.common import whole_text

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead "
    "title tr ul".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Start tags that end an open element of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
UNSEEN = set("head title script style noscript template iframe object svg canvas audio video".split())
ASIDE = set("nav footer aside form button select textarea dialog menu".split())
# Whole names in class, id or role that mark an element as something beside the article.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion sidebar nav navbar "
    "navigation menu breadcrumb breadcrumbs cookie cookies consent gdpr notice notices alert banner popup modal overlay "
    "newsletter subscribe signup login search comment comments disqus reply replies respond footer contentinfo "
    "complementary share sharing social related recommended widget toolbar pagination pager copyright masthead skip "
    "ad-banner ad-container ad-slot ad-unit comment-list comments-area comments-section cookie-banner cookie-consent cookie-notice "
    "main-menu main-nav nav-menu related-articles related-posts share-buttons sharing-buttons site-footer page-footer site-nav "
    "skip-link social-links social-share".split()
)
PARSED_WHOLE = {"html", "body", "article", "main"}
HEADER_NAMES = {"header", "site-header", "page-header"}
MAIN, OTHER, BESIDE = "main", "other", "beside"
WRAPPED = "wrapped"  # an article inside something marked as beside it: the main one if the page has no other
# An article in one of these is a comment or a teaser.
NO_WRAPPERS = {"article", "main", "nav", "aside", "footer", "dialog", "menu"}
# A neighbour is a copy of the page if it shares so many times the text that the other one
# does, or so large a part of all text outside a declared article.
COPY_FACTOR, COPY_SHARE = 2, 0.9
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class _Lines(HTMLParser):
    """Collects (role, text) of every block in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str]] = []
        self.open: list[tuple[str, str | None]] = [("", OTHER)]  # element and the role of text in it, None if unseen
        self.parts: list[str] = []
        self.part_role: str | None = OTHER
        self.heading = False

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append((self.part_role, text))
            self.parts = []

    def _close(self, names: set[str], until: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in names:
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self._close({"p"}, BLOCKS - {"p"})
        elif tag == "br" or tag in ("td", "th"):
            self.parts.append(" ")
        if tag in CLOSES:
            self._close(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        if tag in VOID:
            return
        role = self.open[-1][1]
        if role == BESIDE and tag in ("article", "main") and NO_WRAPPERS.isdisjoint(t for t, _ in self.open):
            role = WRAPPED
        elif role is not None and role != BESIDE:
            if tag in UNSEEN:
                role = None
            elif tag == "article" and role != OTHER and not ASIDE_NAMES.isdisjoint((dict(attrs).get("class") or "").lower().replace("_", "-").split()):
                role = BESIDE  # a comment or teaser inside the article
            elif tag in ("article", "main"):
                role = WRAPPED if role == WRAPPED else MAIN
            elif tag in ASIDE or (tag == "header" and role == OTHER):
                role = BESIDE
            elif attrs and tag not in PARSED_WHOLE:
                given = dict(attrs)
                # The id of a heading is made from its words.
                named = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
                names = " ".join(given.get(a) or "" for a in named).lower().replace("_", "-").split()
                if "hidden" in given or _HIDDEN.search((given.get("style") or "").lower()):
                    role = None
                elif not ASIDE_NAMES.isdisjoint(names) or (role == OTHER and not HEADER_NAMES.isdisjoint(names)):
                    role = BESIDE
                elif given.get("role") in ("main", "article") and role != WRAPPED:
                    role = MAIN
        elif tag in UNSEEN:
            role = None
        self.open.append((tag, role))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self._close({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        role = self.open[-1][1]
        if role is None:
            return
        if role != self.part_role:
            self.flush()
            self.part_role = role
        self.parts.append(data)


def page_lines(html: str) -> list[tuple[str, str]]:
    """Visible blocks of a page as (role, text), white space folded."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    wrapped = BESIDE if any(role == MAIN for role, _ in parser.lines) else MAIN
    return [(wrapped if role == WRAPPED else role, text) for role, text in parser.lines]


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Places in ``own`` that a longest common subsequence with ``other`` covers."""
    first = 0
    while first < min(len(own), len(other)) and own[first] == other[first]:
        first += 1
    last = 0
    while last < min(len(own), len(other)) - first and own[-1 - last] == other[-1 - last]:
        last += 1
    shared = {*range(first), *range(len(own) - last, len(own))}
    # Lines that only one page has can't be common; the rest is aligned with one bit per line.
    both = set(own[first : len(own) - last]) & set(other[first : len(other) - last])
    left = [i for i in range(first, len(own) - last) if own[i] in both]
    right = [x for x in other[first : len(other) - last] if x in both]
    places: dict[int, int] = {}
    for bit, i in enumerate(left):
        places[own[i]] = places.get(own[i], 0) | 1 << bit
    full = (1 << len(left)) - 1
    rows = [full]
    for line in right:
        matched = rows[-1] & places[line]
        rows.append(((rows[-1] + matched) | (rows[-1] - matched)) & full)
    i, j = len(left), len(right)
    while i and j:
        bit = 1 << (i - 1)
        if rows[j] & bit:
            i -= 1
        elif not rows[j - 1] & bit:
            j -= 1
        else:
            shared.add(left[i - 1])
            i, j = i - 1, j - 1
    return shared


def _common_start(a: str, b: str) -> int:
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def main_text(page: tuple[list[str], list[str], list[int]], neighbours: list[list[int]]) -> str:
    """Join the lines that belong to the article.

    ``page`` has the roles, texts and marks of its lines; ``neighbours`` the marks
    of up to two pages beside it, the nearest first. Lines shared with the nearest go,
    unless it is a copy: a copy shares the story too, and so far more text than the
    other neighbour does, or nearly all of it if there is no other.

    A declared article is taken whole, also lines that a neighbour repeats, since pages quote each other.
    If more text is left outside it, it is only a teaser and the story is what is left.
    """
    roles, texts, marks = page
    lengths = {i: len(t) for i, (r, t) in enumerate(zip(roles, texts, strict=True)) if r == OTHER}
    common = [lengths.keys() & shared_lines(marks, other) for other in neighbours]
    weights = [sum(map(lengths.get, places)) for places in common]
    if len(common) == 2 and weights[0] > COPY_FACTOR * weights[1]:
        del common[0], weights[0]
    elif len(common) == 2 and weights[0] < COPY_SHARE * sum(lengths.values()):
        del common[1], weights[1]
    shared = next((places for places, w in zip(common, weights, strict=True) if w < COPY_SHARE * sum(lengths.values())), set())
    kept = sorted(lengths.keys() - shared)
    declared = [i for i, r in enumerate(roles) if r == MAIN]
    if sum(len(texts[i]) for i in declared) >= sum(map(lengths.get, kept)):
        kept = declared
    return "\n".join(texts[i] for i in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``page_id, url, html``.

    The nearest page is the predecessor or successor by host and path that has
    the longer start of the path in common, the predecessor on a tie; the other one
    takes its place if it turns out to be a copy. A page
    without html has an empty text and is no neighbour, a page alone on its host (or without a url)
    is judged by its markup alone, and repeated rows stay separate.
    """

    @F.pandas_udf("roles array<string>, texts array<string>, marks array<long>")
    def parse(htmls: pd.Series) -> pd.DataFrame:
        rows = []
        for html in htmls:
            lines = page_lines(html)
            # Text beside the article is only compared, so its mark is enough.
            rows.append((
                [r for r, _ in lines],
                ["" if r == BESIDE else t for r, t in lines],
                [xxhash.xxh64_intdigest(t) - (1 << 63) for _, t in lines],
            ))
        return pd.DataFrame(rows, columns=["roles", "texts", "marks"])

    @F.pandas_udf("string")
    def choose(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for page, path, before, after in batches:
            texts = []
            for roles, lines, marks, own, b_path, b_marks, a_path, a_marks in zip(
                page["roles"], page["texts"], page["marks"], path, before["path"], before["marks"], after["path"], after["marks"], strict=True
            ):
                near = [(_common_start(own, p), m) for p, m in ((b_path, b_marks), (a_path, a_marks)) if p is not None and m is not None and len(m)]
                nearest = [list(m) for _, m in sorted(near, key=lambda x: -x[0])]
                texts.append(main_text((list(roles), list(lines), list(marks)), nearest))
            yield pd.Series(texts, dtype=object)

    url = F.coalesce("url", F.lit(""))
    rows = pages.select(
        "page_id",
        "url",
        F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)).alias("_host"),
        F.regexp_replace(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*", "").alias("_path"),
        whole_text("html").alias("_html"),
    )
    order = ["_host", "_path", "page_id"]
    tiled = with_tiles(rows, order).withColumn("_page", parse("_html")).drop("_html")
    line = Window.partitionBy("_tile").orderBy("_edge", *order)
    beside = F.struct(F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_page.marks").alias("marks"))

    def neighbour(row):
        there = (row["host"] == F.col("_host")) & (F.col("_host") != "")
        return F.struct(F.when(there, row["path"]).alias("path"), F.when(there, row["marks"]).alias("marks"))

    placed = tiled.withColumns({"_before": F.lag(beside).over(line), "_after": F.lead(beside).over(line)}).where(F.col("_edge") == 0)
    return placed.select("page_id", "url", choose("_page", "_path", neighbour(F.col("_before")), neighbour(F.col("_after"))).alias("text"))
