"""Detail pages to programme records.

A detail page holds a label/value table (the first ``<table>`` whose class has the token
``table``), a decoy layout table, and a script with the score history. Everything here is
a narrow projection over the page: no shuffle, and the HTML is dropped as soon as the
fields are extracted, so only compact records ever cross the network.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogue_spark import site
from catalogue_spark.functions.html import (
    ATTRS,
    class_has_token,
    element_text,
    flatten_inner_tables,
    markup_only,
    script_bodies,
)
from catalogue_spark.functions.core import let
from catalogue_spark.functions.text import ustrip
from catalogue_spark.sources.tables import good_pages, is_detail

# A cell runs to its end tag, the next cell, the end of its row or table, or the page end.
_CELL = (r"(?is)<td\b" + ATTRS + r">(.*?)(?=</td\s*>|<t[dh]\b|</?tr\b|</?table\b|\z)")
# Year (20 and two digits), any non-digits, then a number; digits as Unicode decimals.
HISTORY_PATTERN = r"(?U)(20\d{2})\D*(\d+(?:\.\d+)?)"


def detail_pages(fetch: DataFrame) -> DataFrame:
    """Status-200 responses with a body whose URL names a detail page."""
    return good_pages(fetch).filter(is_detail(F.col("url")))


def table_rows(html: Column) -> Column:
    """``array<struct<pos, label, value, raw>>`` of the page's label/value table.

    ``pos`` is the 1-based position of the ``<tr>`` in the table; only rows with at least
    two ``<td>`` are kept (``<th>`` cells are not ``<td>``). ``raw`` is the value cell's
    markup, used to split the institution cell into lines.
    """
    pieces = F.split(F.concat(F.lit(" "), flatten_inner_tables(markup_only(html))), r"(?i)(?=<table\b)")
    tables = F.filter(
        F.slice(pieces, 2, 1 << 30),
        lambda p: class_has_token(F.regexp_extract(p, r"^(?i)(<table\b" + ATTRS + ">)", 1), "table"),
    )
    table = F.regexp_replace(F.get(tables, 0), r"(?is)</table\s*>.*", "")
    trs = F.slice(F.split(F.concat(F.lit(" "), table), r"(?i)(?=<tr\b)"), 2, 1 << 30)
    rows = F.transform(
        trs,
        lambda tr, i: F.struct(
            (i + 1).alias("pos"), F.regexp_extract_all(tr, F.lit(_CELL), F.lit(1)).alias("cells")
        ),
    )
    kept = F.filter(F.coalesce(rows, F.array()), lambda r: F.size(r["cells"]) >= 2)
    return F.transform(
        kept,
        lambda r: F.struct(
            r["pos"].alias("pos"),
            element_text(r["cells"][0]).alias("label"),
            element_text(r["cells"][1]).alias("value"),
            r["cells"][1].alias("raw"),
        ),
    )


def label_field(label: Column, rules: list[tuple[str, str]] = site.LABEL_RULES) -> Column:
    """Field name of the first rule whose text the label contains; null when none."""
    out = None
    for field, text in rules:
        out = (F.when(label.contains(text), F.lit(field)) if out is None
               else out.when(label.contains(text), F.lit(field)))
    return out


def pick_fields(rows: Column, rules: list[tuple[str, str]] = site.LABEL_RULES) -> Column:
    """Struct with, per field, the value of the last row with a non-empty value, else ``''``.

    Also holds ``institution_raw``: the markup of the winning institution cell.
    """
    tagged = F.transform(rows, lambda r: F.struct(label_field(r["label"], rules).alias("field"),
                                                  r["value"].alias("value"), r["raw"].alias("raw")))

    def pick(t: Column) -> Column:
        cols = []
        for field, _ in rules:
            last = F.try_element_at(F.filter(t, lambda r: (r["field"] == field) & (r["value"] != "")), F.lit(-1))
            if field == "institution_cell":
                cols.append(let(last, lambda w: F.struct(F.coalesce(w["value"], F.lit("")).alias("value"),
                                                         F.coalesce(w["raw"], F.lit("")).alias("raw"))).alias(field))
            else:
                cols.append(F.coalesce(last["value"], F.lit("")).alias(field))
        return F.struct(*cols)

    return let(tagged, pick)


def split_institution(raw: Column) -> Column:
    """Name, address and phone of an institution cell.

    ``<br>`` and newlines end lines. The name is the first non-blank line; the address is
    the text after the address marker up to the line end or the phone marker; the phone is
    the text after the phone marker up to the line end. Absent parts are ``''``.
    """
    text = F.regexp_replace(raw, r"(?i)<br\s*/?>", "\n")
    lines = F.transform(F.split(text, r"\r\n|\r|\n"), lambda ln: element_text(ln))
    kept = F.filter(lines, lambda ln: ln != "")

    def parts(k: Column) -> Column:
        joined = F.array_join(k, "\n")
        return let(joined, lambda j: F.struct(
            F.coalesce(F.get(k, 0), F.lit("")).alias("institution"),
            ustrip(F.regexp_extract(j, "(?s)" + site.ADDRESS_MARK + r"(.*?)(?=\n|" + site.PHONE_WORD + r"|\z)", 1)).alias("address"),
            ustrip(F.regexp_extract(j, "(?s)" + site.PHONE_MARK + r"([^\n]*)", 1)).alias("phone"),
        ))

    return let(kept, parts)


def history_pairs(html: Column, pattern: str = HISTORY_PATTERN) -> Column:
    """``array<struct<year, score>>``: one entry per year, the last pair for a year winning.

    Over each script body in document order, ``pattern`` is matched left to right without
    overlap; pairs whose number has at most two characters are dropped.
    """
    per_script = F.transform(
        script_bodies(html),
        lambda s: F.zip_with(
            F.regexp_extract_all(s, F.lit(pattern), F.lit(1)),
            F.regexp_extract_all(s, F.lit(pattern), F.lit(2)),
            lambda y, n: F.struct(y.alias("year"), n.alias("score")),
        ),
    )
    pairs = F.filter(F.flatten(per_script), lambda p: F.length(p["score"]) > 2)
    # Sort by year, latest pair first, then keep the first entry of each year.
    ranked = F.sort_array(F.transform(pairs, lambda p, i: F.struct(p["year"].alias("year"), (-i).alias("order"),
                                                                   p["score"].alias("score"))))
    def last_per_year(r: Column) -> Column:
        last = F.filter(r, lambda p, i: (i == 0) | (F.element_at(r, F.greatest(i, F.lit(1)))["year"] != p["year"]))
        return F.transform(last, lambda p: F.struct(p["year"].alias("year"), p["score"].alias("score")))

    return let(ranked, last_per_year)


def history_map(pairs: Column) -> Column:
    """Year-to-score map of :func:`history_pairs`."""
    return F.map_from_entries(pairs)


def parse_page(html: Column) -> Column:
    """Struct of every field a detail page gives: the 13 table fields, the contact split of
    the institution cell and the history pairs. Pages without a table give ``''`` fields."""
    def build(f: Column) -> Column:
        return let(split_institution(f["institution_cell"]["raw"]), lambda c: F.struct(
            *[(f[x]["value"] if x == "institution_cell" else f[x]).alias(x) for x in site.DETAIL_FIELDS],
            c["institution"].alias("institution"),
            c["address"].alias("address"),
            c["phone"].alias("phone"),
            history_pairs(html).alias("history"),
        ))

    return let(pick_fields(table_rows(html)), build)


@functools.lru_cache(maxsize=8)
def page_of(column: str = "html") -> Column:
    """:func:`parse_page` over a named column, built once per process: the expression has
    thousands of nodes and building it costs a second of calls into the JVM."""
    return parse_page(F.col(column))


def parsed(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Add a ``page`` struct (see :func:`parse_page`) and drop the HTML."""
    return pages.select(*keep, page_of("html").alias("page"))


def record_columns(page: Column, *, bac_value: Column, ramz_code: Column, ramz_url: Column,
                   bac_type: Column, extraction_timestamp: Column) -> list[Column]:
    """The record's 21 columns, in order, from a parsed page and its link."""
    p = page
    blank = F.lit("")
    return [
        F.coalesce(bac_value, blank).alias("bac_value"),
        F.coalesce(ramz_code, blank).alias("ramz_code"),
        F.coalesce(ramz_url, blank).alias("ramz_url"),
        F.coalesce(bac_type, blank).alias("bac_type"),
        p["university"].alias("university"),
        p["governorate"].alias("governorate"),
        p["institution"].alias("institution"),
        p["address"].alias("address"),
        p["phone"].alias("phone"),
        p["specialization"].alias("specialization"),
        p["training_field"].alias("training_field"),
        p["specializations"].alias("specializations"),
        p["measure"].alias("measure"),
        p["capacity_2025"].alias("capacity_2025"),
        p["requires_test"].alias("requires_test"),
        p["geographic_distribution"].alias("geographic_distribution"),
        p["conditions"].alias("conditions"),
        p["study_duration"].alias("study_duration"),
        p["last_oriented_score_2024"].alias("last_oriented_score_2024"),
        history_map(p["history"]).alias("score_history"),
        extraction_timestamp.alias("extraction_timestamp"),
    ]


# ---------------------------------------------------------------------------------------
# Page-level reports over the detail pages of a fetch log (one row per distinct fetch_id).
# Copies of a fetch_id are identical, so pages are parsed first and the compact result is
# de-duplicated, which keeps the HTML out of the shuffle.


def label_values(fetch: DataFrame) -> DataFrame:
    """``(fetch_id, pos, label, value)``: the rows of each detail page's label/value table."""
    rows = detail_pages(fetch).select("fetch_id", F.explode(table_rows(F.col("html"))).alias("r"))
    return (rows.select("fetch_id", F.col("r.pos").alias("pos"), F.col("r.label").alias("label"),
                        F.col("r.value").alias("value"))
            .distinct())


def detail_fields(fetch: DataFrame) -> DataFrame:
    """One row per detail page with the 13 table fields (``''`` when missing)."""
    pages = parsed(detail_pages(fetch), ["fetch_id"])
    return pages.select("fetch_id", *[F.col("page")[f].alias(f) for f in site.DETAIL_FIELDS]).distinct()


def institution_contact(fetch: DataFrame) -> DataFrame:
    """One row per detail page: institution name, address and phone."""
    pages = parsed(detail_pages(fetch), ["fetch_id"])
    return pages.select("fetch_id", *[F.col("page")[f].alias(f) for f in ("institution", "address", "phone")]
                        ).distinct()


def score_history(fetch: DataFrame) -> DataFrame:
    """One row per detail page and year of its score history."""
    pages = detail_pages(fetch).select("fetch_id", F.explode(history_pairs(F.col("html"))).alias("p"))
    return pages.select("fetch_id", F.col("p.year").alias("year"), F.col("p.score").alias("score")
                        ).distinct()
