"""Page structure: options, forms, selects, scripts, section links and tag counts.

Each report is a narrow projection over the pages followed by at most one aggregation of
compact rows (which also removes copies of a fetch_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogue_spark import site
from catalogue_spark.functions.html import (
    ATTRS,
    attribute,
    element_text,
    elements,
    markup_only,
    script_bodies,
    strip_comments,
)
from catalogue_spark.functions.urls import url_slug
from catalogue_spark.sources.tables import good_pages, is_home

_OPTION_END = ("select", "optgroup")


def home_pages(fetch: DataFrame) -> DataFrame:
    """Status-200 responses with a body whose URL ends ``/index.php``."""
    return good_pages(fetch).filter(is_home(F.col("url")))


def page_options(html) -> Column:
    """``array<struct<pos, value, text>>`` of the options of every select, in document order."""
    selects = elements(markup_only(html), "select")
    opts = F.flatten(F.transform(selects, lambda s: elements(s["inner"], "option", _OPTION_END)))
    return F.transform(opts, lambda o, i: F.struct(
        (i + 1).alias("pos"),
        F.coalesce(attribute(o["tag"], "value"), F.lit("")).alias("value"),
        element_text(o["inner"]).alias("text"),
    ))


def keep_option(o, placeholder: str = site.PLACEHOLDER_MARK):
    """Drop placeholder options: empty value or text, value ``0``, or "choose" text."""
    return (o["value"] != "") & (o["text"] != "") & (o["value"] != "0") & ~o["text"].contains(placeholder)


def bac_options(pages: DataFrame) -> DataFrame:
    """Per page and option value, the first remaining option: fetch_id, value, text, pos."""
    rows = pages.select("fetch_id", F.explode(F.filter(page_options(F.col("html")), keep_option)).alias("o"))
    first = rows.groupBy("fetch_id", F.col("o.value").alias("value")).agg(
        F.min_by(F.col("o"), F.col("o.pos")).alias("o"))
    return first.select("fetch_id", "value", F.col("o.text").alias("text"), F.col("o.pos").alias("pos"))


def page_forms(html) -> Column:
    """``array<struct<form_pos, action, method, tag_html>>`` of the page's forms, with their inner markup."""
    forms = elements(markup_only(html), "form")
    return F.transform(forms, lambda f, i: F.struct(
        (i + 1).alias("form_pos"),
        attribute(f["tag"], "action").alias("action"),
        attribute(f["tag"], "method").alias("method"),
        f["inner"].alias("inner"),
    ))


def first_form_action(html) -> Column:
    """The ``action`` of the page's first form; null without a form or action."""
    return F.get(page_forms(html), 0)["action"]


def form_controls(pages: DataFrame) -> DataFrame:
    """One row per control (input, select, button) of each form; a form without controls
    gives one row with null control fields."""
    forms = pages.select("fetch_id", F.explode(page_forms(F.col("html"))).alias("f"))
    controls = F.regexp_extract_all(
        F.col("f.inner"), F.lit(r"(?is)<(?:input|select|button)\b" + ATTRS + ">"), F.lit(0))
    rows = forms.select("fetch_id", "f.form_pos", "f.action", "f.method",
                        F.posexplode_outer(controls).alias("i", "c"))
    tag = F.lower(F.regexp_extract(F.col("c"), r"^<([A-Za-z]+)", 1))
    out = rows.select(
        "fetch_id",
        F.col("form_pos").cast("int").alias("form_pos"),
        F.coalesce("action", F.lit("No action")).alias("action"),
        F.coalesce("method", F.lit("GET")).alias("method"),
        F.when(F.col("c").isNotNull(), F.col("i") + 1).cast("int").alias("control_pos"),
        F.when(F.col("c").isNotNull(), tag).alias("tag"),
        F.when(F.col("c").isNotNull(), F.coalesce(attribute(F.col("c"), "name"), F.lit("No name"))).alias("name"),
        F.when(F.col("c").isNotNull(), F.coalesce(attribute(F.col("c"), "type"), tag)).alias("type"),
    )
    return out.distinct()


def select_summary(pages: DataFrame) -> DataFrame:
    """One row per select inside a form: name, option count, first three values, the rest."""
    forms = pages.select("fetch_id", F.explode(page_forms(F.col("html"))).alias("f"))
    sel = forms.select("fetch_id", "f.form_pos", F.posexplode(elements(F.col("f.inner"), "select", ("form",))).alias("i", "s"))
    opts = elements(F.col("s.inner"), "option", _OPTION_END)
    n = F.size(opts)
    out = sel.select(
        "fetch_id",
        F.col("form_pos").cast("int").alias("form_pos"),
        (F.col("i") + 1).cast("int").alias("select_pos"),
        F.coalesce(attribute(F.col("s.tag"), "name"), F.lit("No name")).alias("name"),
        n.cast("int").alias("options"),
        F.transform(F.slice(opts, 1, 3), lambda o: F.coalesce(attribute(o["tag"], "value"), F.lit("No value"))).alias("first_values"),
        F.greatest(n - 3, F.lit(0)).cast("int").alias("remaining"),
    )
    return out.distinct()


def script_profile(pages: DataFrame) -> DataFrame:
    """Per page: number of scripts, and how many bodies contain ``function`` / ``submit``."""
    bodies = script_bodies(F.col("html"))
    out = pages.select(
        "fetch_id",
        F.size(bodies).cast("int").alias("scripts"),
        F.size(F.filter(bodies, lambda b: b.contains("function"))).cast("int").alias("with_function"),
        F.size(F.filter(bodies, lambda b: b.contains("submit"))).cast("int").alias("with_submit"),
    )
    return out.distinct()


def section_links(pages: DataFrame, needle: str = "ar/", keep: int = 5, width: int = 50) -> DataFrame:
    """Per page: anchors whose href contains ``needle``, and the first ``keep`` of them."""
    anchors = elements(markup_only(F.col("html")), "a")
    hits = F.filter(
        F.transform(anchors, lambda a: F.struct(attribute(a["tag"], "href").alias("href"),
                                                element_text(a["inner"]).alias("text"))),
        lambda a: F.coalesce(a["href"].contains(needle), F.lit(False)),
    )
    first = F.slice(hits, 1, keep)
    out = pages.select(
        "fetch_id",
        F.size(hits).cast("int").alias("matches"),
        F.transform(first, lambda a: a["href"]).alias("first_hrefs"),
        F.transform(first, lambda a: F.substring(a["text"], 1, width)).alias("first_texts"),
    )
    return out.distinct()


def element_counts(pages: DataFrame) -> DataFrame:
    """Per page: opening ``<form``, ``<table`` and ``<select`` tags outside comments."""
    html = strip_comments(F.col("html"))
    out = pages.select(
        "fetch_id",
        *[F.regexp_count(html, F.lit(r"(?i)<" + t + r"\b")).cast("int").alias(t + "s") for t in ("form", "table", "select")]
    )
    return out.distinct()


def page_snapshot_names(pages: DataFrame) -> DataFrame:
    """Per page: the file name derived from its URL."""
    return pages.select("fetch_id", "url", url_slug(F.col("url")).alias("name")).distinct()


__all__ = ["home_pages", "page_options", "keep_option", "bac_options", "page_forms", "first_form_action",
           "form_controls", "select_summary", "script_profile", "section_links", "element_counts",
           "page_snapshot_names"]


# Reference SQL (DuckDB) for the page reports that need no HTML parsing.
PAGE_SNAPSHOT_NAMES_SQL = """
SELECT DISTINCT fetch_id, url, replace(replace(replace(url, '/', '_'), '.', '_'), ':', '') || '.html' AS name
FROM fetch_log WHERE status = 200 AND html IS NOT NULL
"""

ELEMENT_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT fetch_id, regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g') AS h
           FROM fetch_log WHERE status = 200 AND html IS NOT NULL)
SELECT fetch_id, len(regexp_extract_all(h, '(?i)<form\\b')) AS forms, len(regexp_extract_all(h, '(?i)<table\\b')) AS tables,
       len(regexp_extract_all(h, '(?i)<select\\b')) AS selects
FROM p
"""
