"""HTML as Spark Column expressions.

Pages are parsed with JVM regular expressions, so the work stays inside whole-stage
code generation and never crosses into Python workers. The rules follow how an HTML
parser treats flat markup:

* comments, and the bodies of ``<script>`` and ``<style>``, are not markup;
* a start tag is ``<name`` followed by attributes, where quoted values may hold ``>``;
* an element that is not closed ends where the next sibling of the same kind starts,
  where its parent ends, or at the end of the page (truncated pages).

Pages whose markup nests tables inside cells are handled by
``catalogue_spark.operators.nested``, which uses a real parser.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogue_spark.functions.core import let
from catalogue_spark.functions.text import ustrip

# Attributes inside a start tag: any character but '>' and quotes, or a quoted value.
# Possessive, so that a stray '<' before a long text costs neither time nor stack.
ATTRS = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""

COMMENT = r"<!--.*?(?:-->|\z)"
RAW_TEXT = r"<(script|style)\b" + ATTRS + r">.*?(?:</\1\s*>|\z)"
# One attribute: its name, and its value with quotes if it has one.
ATTRIBUTE = r"""([^\s=/>"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?"""
# A table inside another one's cell.
INNER_TABLE = r"(?is)<table\b(?:[^<]++|<(?!/?table\b))*+<table\b"
# A tag to drop when taking text: start, end, doctype or processing instruction,
# or a tag cut off at the end of a truncated page.
ANY_TAG = r"</?[A-Za-z]" + ATTRS + r">|<[!?][^>]*>|</?[A-Za-z][^>]*\z"

# Every named character reference of HTML as a JSON map; '&amp;' is decoded on its own, last,
# so that '&amp;lt;' decodes to the text '&lt;'.
NAMED_ENTITIES = json.dumps({f"&{name}": text for name, text in html5.items() if name.endswith(";") and name != "amp;"})
NAMED_ENTITY = r"&[A-Za-z][A-Za-z0-9]*;"
NUMERIC_ENTITY = r"&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"


def _lit(pattern: str) -> Column:
    return F.lit(pattern)


def strip_comments(html: Column) -> Column:
    """Remove ``<!-- ... -->`` comments (an unclosed one runs to the end)."""
    return F.regexp_replace(html, "(?s)" + COMMENT, "")


def markup_only(html: Column) -> Column:
    """Remove comments and script/style elements in one left-to-right pass.

    Whichever starts first wins, so a comment marker inside a script does not hide
    markup after the script, and a script inside a comment is not a script.
    """
    return F.regexp_replace(html, "(?is)" + COMMENT + "|" + RAW_TEXT, "")


def script_bodies(html: Column) -> Column:
    """Bodies of the page's ``<script>`` elements in document order, skipping comments.

    A script left open at the end of a truncated page is still a script, but, as in
    Python's ``html.parser``, its unterminated text is not part of it: its body is ``''``.
    """
    found = F.regexp_extract_all(
        html, _lit(r"(?is)" + COMMENT + r"|<script\b" + ATTRS + r">.*?(?:</script\s*>|\z)"), F.lit(0))
    scripts = F.filter(found, lambda s: s.rlike(r"^(?i)<script"))
    return F.transform(
        scripts,
        lambda s: F.when(
            s.rlike(r"(?i)</script\s*>\z"),
            F.regexp_replace(F.regexp_replace(s, r"^(?is)<script\b" + ATTRS + ">", ""), r"(?i)</script\s*>\z", ""),
        ).otherwise(F.lit("")),
    )


def decode_entities(c: Column) -> Column:
    """Decode all named and numeric references.

    Text without ``&`` (nearly all of it) skips the decoding passes.
    """
    return let(c, lambda t: F.when(t.contains("&"), _decode(t)).otherwise(t))


def _decode(c: Column) -> Column:
    texts = F.from_json(F.lit(NAMED_ENTITIES), "map<string,string>")

    def named(o: Column) -> Column:
        refs = F.array_distinct(F.regexp_extract_all(o, _lit(NAMED_ENTITY), F.lit(0)))
        return F.aggregate(refs, o, lambda acc, ref: F.replace(acc, ref, F.coalesce(F.try_element_at(texts, ref), ref)))

    def code_point(ref: Column) -> Column:
        digits = F.regexp_extract(ref, r"&#([0-9]+);", 1)
        hexits = F.regexp_extract(ref, r"&#[xX]([0-9a-fA-F]+);", 1)
        return F.when(digits != "", F.conv(digits, 10, 16)).otherwise(F.upper(hexits))

    def to_char(ref: Column) -> Column:
        # UTF-32 big-endian bytes of the code point, decoded by the JVM.
        return F.decode(F.unhex(F.lpad(code_point(ref), 8, "0")), "UTF-32")

    def numeric(o: Column) -> Column:
        refs = F.array_distinct(F.regexp_extract_all(o, _lit(NUMERIC_ENTITY), F.lit(0)))
        decoded = F.aggregate(refs, o, lambda acc, ref: F.replace(acc, ref, F.coalesce(to_char(ref), ref)))
        return F.when(o.contains("&#"), decoded).otherwise(o)

    return F.replace(let(let(c, named), numeric), F.lit("&amp;"), F.lit("&"))


def flatten_inner_tables(html: Column) -> Column:
    """``html`` with the table markup inside other tables' cells removed and its text kept, so
    that an outer cell reads as one cell."""
    cells = r"(?is)</?(?:table|thead|tbody|tfoot|tr|td|th)\b" + ATTRS + ">"

    def step(acc: Column, piece: Column) -> Column:
        opens, closes = piece.rlike(r"(?i)\A<table\b"), piece.rlike(r"(?i)\A</table\b")
        depth = F.greatest(acc["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0), F.lit(0))
        text = (F.when(depth > 1, F.regexp_replace(piece, cells, " "))
                .when(closes & (depth == 1), F.regexp_replace(piece, r"\A</[^>]*>", " ")).otherwise(piece))
        return F.struct(depth.alias("depth"), F.concat(acc["out"], text).alias("out"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("out"))
    return let(html, lambda h: F.when(h.rlike(INNER_TABLE), F.aggregate(
        F.split(h, r"(?i)(?=</?table\b)"), start, step)["out"]).otherwise(h))


def element_text(fragment: Column) -> Column:
    """Descendant text of a fragment: tags removed, entities decoded, ends stripped."""
    return ustrip(decode_entities(F.regexp_replace(fragment, "(?s)" + ANY_TAG, "")))


def attribute(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` in a start tag, entity-decoded; null when absent.

    The first occurrence wins, as in HTML. A bare attribute without ``=`` reads as ``''``.
    """
    def pick(t: Column) -> Column:
        # Attributes are read in order, so a name inside another one's value is not taken for one.
        part = lambda group: F.regexp_extract_all(t, _lit(ATTRIBUTE), F.lit(group))
        at = F.array_position(F.transform(part(1), F.lower), name.lower())
        return F.when(at > 0, F.get(part(2), (at - 1).cast("int")))

    raw = let(F.regexp_replace(tag, r"^</?[A-Za-z][^\s/>]*", ""), pick)
    return decode_entities(F.regexp_replace(raw, r"""(?s)\A"(.*)"\z|\A'(.*)'\z""", "$1$2"))


def start_tags(html: Column, tag: str) -> Column:
    """All start tags ``<tag ...>`` of a fragment, in document order."""
    return F.regexp_extract_all(html, _lit(r"(?i)<" + tag + r"\b" + ATTRS + ">"), F.lit(0))


def elements(html: Column, tag: str, closed_by: tuple[str, ...] = ()) -> Column:
    """Elements ``tag`` of a fragment as ``array<struct<tag, inner>>`` in document order.

    ``inner`` runs to the element's end tag, to the next ``<tag`` (an unclosed sibling),
    to any start or end tag named in ``closed_by`` (the parent ends), or to the end.
    """
    stops = [r"</" + tag + r"\s*>", r"<" + tag + r"\b"]
    stops += [r"</?" + t + r"\b" for t in closed_by]
    pattern = r"(?is)(<" + tag + r"\b" + ATTRS + r">)(.*?)(?=" + "|".join(stops) + r"|\z)"
    return let(html, lambda h: F.zip_with(
        F.regexp_extract_all(h, _lit(pattern), F.lit(1)),
        F.regexp_extract_all(h, _lit(pattern), F.lit(2)),
        lambda t, i: F.struct(t.alias("tag"), i.alias("inner")),
    ))


def class_has_token(tag: Column, token: str) -> Column:
    """True when the start tag's class attribute has ``token`` as a whitespace-separated word."""
    cls = attribute(tag, "class")
    return F.coalesce(F.array_contains(F.split(ustrip(cls), r"(?U)\s+"), token), F.lit(False))
