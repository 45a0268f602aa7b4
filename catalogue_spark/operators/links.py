"""Programme links on listing pages.

A listing page (one per bac and search response) links to every programme of its bac in
three ways: a ``javascript:PopupCentrer("filiere.php?id=...")`` anchor, a popup anchor in a
cell that also shows the code, or a plain anchor to the detail page. All three are read in
one projection per page, so a page is scanned once and only link rows leave the task.

Anchor positions (``pos``) are 1-based among all anchors of the page. To know the position
of an anchor that sits inside a cell, the page is first split before every anchor and each
piece is prefixed with a marker carrying its index; a cell's anchors then carry their own
page-wide position, with no per-page window or shuffle.

Cells are read with one pattern. Only on pages with a table inside a cell are the open cells of
each table level tracked, so that an outer cell's text has that of the inner ones.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogue_spark import site
from catalogue_spark.functions.core import let
from catalogue_spark.functions.html import ATTRS, attribute, element_text, markup_only
from catalogue_spark.functions.urls import query_param, ramz_code_of, resolve_url
from catalogue_spark.sources.tables import good_pages, is_listing

ANCHOR = r"<a\b" + ATTRS + ">"
_MARK = "\u0001"
_CELL = (r"(?is)<td\b" + ATTRS + r">(.*?)(?=</td\s*>|<t[dh]\b|</?tr\b|</?table\b|\z)")
# A table inside a cell.
_TABLE_IN_CELL = r"(?is)<td\b(?:[^<]++|<(?!/?(?:table|tr|td)\b|th\b))*+<table\b"
# A run of 5 or 6 digits of any script that stands alone as a word.
CELL_CODE = r"(?<![\p{L}\p{N}_])\p{Nd}{5,6}(?![\p{L}\p{N}_])"

METHOD_RANK = {"popup": 0, "cell": 1, "direct": 2}


def listing_pages(fetch: DataFrame) -> DataFrame:
    """Status-200 responses with a body whose URL carries ``nbac=``; the bac is its value."""
    return (good_pages(fetch).filter(is_listing(F.col("url")))
            .select(F.col("fetch_id").alias("page_fetch_id"),
                    query_param(F.col("url"), "nbac").alias("bac_value"), "html"))


def popup_target(href: Column) -> Column:
    """First double-quoted string of a popup href that names the detail page; null if none."""
    return F.get(F.regexp_extract_all(href, F.lit(r'"([^"]*filiere\.php[^"]*)"'), F.lit(1)), 0)


def is_popup(href: Column) -> Column:
    return href.contains("javascript:PopupCentrer") & href.contains("filiere.php")


def is_direct(href: Column) -> Column:
    scheme = F.lower(F.ltrim(href))
    return href.contains("filiere.php") & href.contains("id=") & ~scheme.startswith("javascript:")


def _link(method: str, pos: Column, url: Column, ramz_code: Column | None = None) -> Column:
    """A candidate link struct; without ``ramz_code`` the id is the URL's ``id`` parameter."""
    def build(u: Column) -> Column:
        def with_id(rid: Column) -> Column:
            return F.struct(
                F.lit(METHOD_RANK[method]).alias("rank"),
                pos.alias("pos"),
                (ramz_code if ramz_code is not None else ramz_code_of(rid)).alias("ramz_code"),
                rid.alias("ramz_id"),
                u.alias("url"),
                F.lit(method).alias("method"),
            )
        return let(ramz_code if ramz_code is not None else query_param(u, "id"), with_id)
    return let(url, build)


def nested_cells(html: Column) -> Column:
    """Markup of every ``<td>`` with all that is inside it, inner tables included, outer cells first.

    The page is split at table tags and read once with a stack: for each open table level, where
    its open cell started, or -1. A cell ends at the next cell or row tag of its own table, at the
    end of that table or at the end of the page.
    """
    def read(pieces: Column) -> Column:
        cell = "struct<first: int, last: int>"
        start = F.struct(F.lit(0).alias("at"), F.array(F.lit(-1)).alias("open"), F.array().cast(f"array<{cell}>").alias("cells"))

        def step(acc: Column, piece: Column) -> Column:
            tag = F.lower(F.regexp_extract(piece, r"\A</?[A-Za-z]+", 0))
            levels, at, current = acc["open"], acc["at"], F.element_at(acc["open"], -1)
            outer = F.slice(levels, 1, F.size(levels) - 1)
            opened = (F.when(tag == "<table", F.array_append(levels, F.lit(-1)))
                      .when((tag == "</table") & (F.size(levels) > 1), outer)
                      .when(tag == "<td", F.array_append(outer, at))
                      .when((tag == "") | (tag == "</th"), levels)
                      .otherwise(F.array_append(outer, F.lit(-1))))
            ends = (current >= 0) & ~tag.isin("", "<table", "</th")
            cells = F.when(ends, F.array_append(acc["cells"], F.struct(current.alias("first"), at.alias("last")).cast(cell))).otherwise(acc["cells"])
            return F.struct((at + 1).alias("at"), opened.alias("open"), cells.alias("cells"))

        def close(acc: Column) -> Column:
            left = F.transform(F.filter(acc["open"], lambda first: first >= 0), lambda first: F.struct(first.alias("first"), acc["at"].alias("last")).cast(cell))
            return F.array_sort(F.concat(acc["cells"], left))

        return F.transform(F.aggregate(pieces, start, step, close), lambda c: F.array_join(F.slice(pieces, c["first"] + 1, c["last"] - c["first"]), ""))

    return let(F.split(html, r"(?i)(?=</?(?:table|tr|td|th)\b)"), read)


def first_per_anchor(links: Column) -> Column:
    """The first of the links with the same position."""
    ranked = F.array_sort(F.transform(links, lambda link, i: F.struct(link["pos"].alias("pos"), i.alias("i"), link.alias("link"))))
    kept = let(ranked, lambda r: F.filter(r, lambda x, i: (i == 0) | (F.get(r, i - 1)["pos"] != x["pos"])))
    return F.transform(kept, lambda x: x["link"])


def page_links(html: Column, base: Column | str = site.ROOT_URL) -> Column:
    """``array<struct<rank, pos, ramz_code, ramz_id, url, method>>`` of every candidate link.

    * popup: href has ``javascript:PopupCentrer`` and ``filiere.php``; the target is resolved
      against ``base`` and its first non-empty ``id`` is the id;
    * direct: href has ``filiere.php`` and ``id=`` and is not ``javascript:``; an ``http``
      href is kept, others are resolved;
    * cell: a popup anchor inside a ``<td>`` whose text shows a standalone 5-6 digit number;
      that number is both code and id. In nested cells the outermost one with a number counts.

    Candidates without an id are dropped.
    """
    def from_clean(clean: Column) -> Column:
        anchors = F.regexp_extract_all(clean, F.lit("(?i)" + ANCHOR), F.lit(0))
        hrefs = F.transform(anchors, lambda a, i: F.struct((i + 1).alias("pos"), attribute(a, "href").alias("href")))

        def popup(a: Column) -> Column:
            return _link("popup", a["pos"], resolve_url(base, popup_target(a["href"])))

        def direct(a: Column) -> Column:
            h = a["href"]
            return _link("direct", a["pos"], F.when(h.startswith("http"), h).otherwise(resolve_url(base, h)))

        def by_kind(hs: Column) -> Column:
            popups = F.transform(F.filter(hs, lambda a: F.coalesce(is_popup(a["href"]), F.lit(False))), popup)
            directs = F.transform(F.filter(hs, lambda a: F.coalesce(is_direct(a["href"]), F.lit(False))), direct)
            return F.struct(popups.alias("popups"), directs.alias("directs"))

        # Mark every anchor with its page-wide position, then read cells.
        pieces = F.split(F.concat(F.lit(" "), clean), "(?i)(?=" + ANCHOR + ")")
        marked = F.array_join(
            F.transform(pieces, lambda p, i: F.when(i == 0, p).otherwise(
                F.concat(F.lit(_MARK), i.cast("string"), F.lit(_MARK), p))),
            "",
        )
        marked_anchor = "(?i)" + _MARK + "([0-9]+)" + _MARK + "(" + ANCHOR + ")"

        def cell_links(cell: Column) -> Column:
            text = element_text(F.regexp_replace(cell, _MARK + "[0-9]+" + _MARK, ""))
            inner = F.zip_with(
                F.regexp_extract_all(cell, F.lit(marked_anchor), F.lit(1)),
                F.regexp_extract_all(cell, F.lit(marked_anchor), F.lit(2)),
                lambda p, a: F.struct(p.cast("int").alias("pos"), attribute(a, "href").alias("href")),
            )
            found = F.filter(inner, lambda a: F.coalesce(is_popup(a["href"]), F.lit(False)))
            targets = F.transform(found, lambda a: F.struct(a["pos"].alias("pos"),
                                                            resolve_url(base, popup_target(a["href"])).alias("url")))
            usable = F.filter(targets, lambda a: query_param(a["url"], "id").isNotNull())

            def with_code(code: Column) -> Column:
                kept = F.filter(usable, lambda a: code.isNotNull())
                return F.transform(kept, lambda a: _link("cell", a["pos"], a["url"], code))

            return let(F.get(F.regexp_extract_all(text, F.lit(CELL_CODE), F.lit(0)), 0), with_code)

        in_cells = let(marked, lambda m: F.when(m.rlike(_TABLE_IN_CELL), first_per_anchor(F.flatten(F.transform(nested_cells(m), cell_links))))
                       .otherwise(F.flatten(F.transform(F.regexp_extract_all(m, F.lit(_CELL), F.lit(1)), cell_links))))
        return let(let(hrefs, by_kind), lambda k: F.concat(k["popups"], in_cells, k["directs"]))

    every = let(markup_only(html), from_clean)
    return F.filter(every, lambda x: x["ramz_id"].isNotNull() & (x["ramz_id"] != ""))


@functools.lru_cache(maxsize=8)
def links_of(column: str = "html", base: str = site.ROOT_URL) -> Column:
    """:func:`page_links` over a named column, built once per process."""
    return page_links(F.col(column), base)


def _candidates(fetch: DataFrame, base: str) -> DataFrame:
    pages = listing_pages(fetch)
    rows = pages.select("page_fetch_id", "bac_value", F.explode(links_of("html", base)).alias("l"))
    return rows.select("page_fetch_id", "bac_value", "l.*")


_OUT = ["page_fetch_id", "bac_value", "ramz_code", "ramz_id", "url", "pos"]


def links_by_method(fetch: DataFrame, method: str, base: str = site.ROOT_URL) -> DataFrame:
    """Candidates of one extractor (``popup``, ``cell`` or ``direct``), one row per anchor."""
    c = _candidates(fetch, base).filter(F.col("method") == method)
    return c.select(*_OUT).distinct()


def popup_links(fetch: DataFrame, base: str = site.ROOT_URL) -> DataFrame:
    return links_by_method(fetch, "popup", base)


def cell_links(fetch: DataFrame, base: str = site.ROOT_URL) -> DataFrame:
    return links_by_method(fetch, "cell", base)


def direct_links(fetch: DataFrame, base: str = site.ROOT_URL) -> DataFrame:
    return links_by_method(fetch, "direct", base)


def dedup_links(candidates: DataFrame) -> DataFrame:
    """First candidate per listing page and code: popup before cell before direct, then pos.

    One aggregation both resolves the priority and removes copies of a fetch_id.
    """
    best = candidates.groupBy("page_fetch_id", "ramz_code").agg(
        F.min_by(F.struct("bac_value", "ramz_id", "url", "method", "pos"), F.struct("rank", "pos")).alias("b")
    )
    return best.select("page_fetch_id", F.col("b.bac_value").alias("bac_value"), "ramz_code",
                       F.col("b.ramz_id").alias("ramz_id"), F.col("b.url").alias("url"),
                       F.col("b.method").alias("method"), F.col("b.pos").alias("pos"))


def listing_links(fetch: DataFrame, base: str = site.ROOT_URL) -> DataFrame:
    """One link per listing page and programme code (see :func:`dedup_links`)."""
    return dedup_links(_candidates(fetch, base))
