"""Column functions: text, attributes, URLs and codes, checked against Python's own parsers."""

from __future__ import annotations

import html as pyhtml
from urllib.parse import parse_qs, urljoin, urlsplit

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalogue_spark.functions import (
    attribute,
    element_text,
    ellipsize,
    name_key,
    percent,
    query_param,
    ramz_code_of,
    resolve_url,
    url_slug,
    ustrip,
)

ROOT = "https://guide.example/"


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("r")).first()["r"]


def test_element_text_removes_tags_decodes_and_strips(spark):
    frag = "\n  <b>a&nbsp;b</b> &amp; <i>c</i>&#1604;&#x41; <!-- x --> "
    assert one(spark, element_text, frag) == "a b & cلA"


def test_ustrip_strips_unicode_whitespace_only_at_ends(spark):
    assert one(spark, ustrip, " \n x  y  ") == "x  y"


def test_attribute_quotes_and_absence(spark):
    tag = """<a class=x href='javascript:PopupCentrer("filiere.php?id=1",7)' data-href="no" title="a &amp; b">"""
    assert one(spark, lambda c: attribute(c, "href"), tag) == 'javascript:PopupCentrer("filiere.php?id=1",7)'
    assert one(spark, lambda c: attribute(c, "class"), tag) == "x"
    assert one(spark, lambda c: attribute(c, "title"), tag) == "a & b"
    assert one(spark, lambda c: attribute(c, "action"), tag) is None


def test_ramz_code_keeps_last_five_characters(spark):
    assert one(spark, ramz_code_of, "312345") == "12345"
    assert one(spark, ramz_code_of, "12345") == "12345"


def test_query_param_first_non_empty_decoded(spark):
    assert one(spark, lambda c: query_param(c, "id"), "x.php?id=&id=7") == "7"
    assert one(spark, lambda c: query_param(c, "id"), "x.php?id=a%20b") == "a b"
    assert one(spark, lambda c: query_param(c, "id"), "x.php?grid=1") is None
    assert one(spark, lambda c: query_param(c, "id"), "x.php?id=%zz") == "%zz"


def test_resolve_against_root_and_page(spark):
    df = spark.createDataFrame([("filiere.php?id=1",)], "h string")
    root = df.select(resolve_url(ROOT, F.col("h"))).first()[0]
    page = df.select(resolve_url(F.lit("https://guide.example/ar/dynamique/liste.php"), F.col("h"))).first()[0]
    assert root == "https://guide.example/filiere.php?id=1"
    assert page == "https://guide.example/ar/dynamique/filiere.php?id=1"


hrefs = st.one_of(
    st.sampled_from(["", "/", "?q=1", "#f", "//other.example/x", "http://a.b/c", "javascript:go()",
                     "a/../b.php", "./c/d.php?x=1", "../up.php", "/ar/./x.php"]),
    st.from_regex(r"\A/?([a-z]{1,5}/){0,3}[a-z]{1,6}\.php(\?id=[0-9]{1,6})?\Z"),
)


@settings(max_examples=25, deadline=None)
@given(hrefs, st.sampled_from([ROOT, "https://guide.example/ar/dynamique/index_ar.php?nbac=1"]))
def test_resolve_matches_urljoin(spark, href, base):
    got = spark.createDataFrame([(href,)], "h string").select(resolve_url(F.lit(base), F.col("h"))).first()[0]
    assert got == urljoin(base, href)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["id", "x", "grid"]), st.from_regex(r"\A[a-z0-9%+]{0,4}\Z")), max_size=4))
def test_query_param_matches_parse_qs(spark, pairs):
    url = "https://guide.example/f.php?" + "&".join(f"{k}={v}" for k, v in pairs)
    got = spark.createDataFrame([(url,)], "u string").select(query_param(F.col("u"), "id")).first()[0]
    values = parse_qs(urlsplit(url).query).get("id") if all(
        _valid_escapes(v) for _, v in pairs) else None
    if values is not None:
        assert got == values[0]


def _valid_escapes(v: str) -> bool:
    import re
    return re.fullmatch(r"([^%]|%[0-9A-Fa-f]{2})*", v) is not None


def test_url_slug_and_ellipsis_and_percent(spark):
    assert one(spark, url_slug, "https://guide.example/a.php") == "https__guide_example_a_php.html"
    assert one(spark, lambda c: ellipsize(c, 3), "abcdef") == "abc..."
    assert one(spark, lambda c: ellipsize(c, 3), "abc") == "abc"
    df = spark.createDataFrame([(1, 16), (1, 0)], "n int, t int")
    assert [r[0] for r in df.select(percent(F.col("n"), F.col("t"))).collect()] == [6.3, None]


def test_name_key_absorbs_spelling_variants(spark):
    # Made-up names for the test: hamza forms, final alef maqsura, tatweel and spaces.
    a = one(spark, name_key, "جامعة  الأمل ـ العليى")
    b = one(spark, name_key, "جامعة الامل العليي")
    assert a == b


def test_entities_match_python_unescape(spark):
    text = "x &lt;y&gt; &quot;z&quot; &#39;q&#39; &copy; &#1589;"
    assert one(spark, element_text, text) == pyhtml.unescape(text).strip()


def test_code_range_helpers_and_clean_lines(spark):
    from catalogue_spark.functions import clean_lines, detail_url, id_prefix, range_start
    df = spark.createDataFrame([("310045", "10045", " a \n\n  b\r\nc  ")], "rid string, code string, t string")
    r = df.select(id_prefix(F.col("rid"), F.col("code")).alias("p"), range_start(F.col("code")).alias("s"),
                  detail_url("https://guide.example", F.col("rid")).alias("u"), clean_lines(F.col("t")).alias("c")).first()
    assert (r.p, r.s, r.c) == ("3", 10001, "a\nb\nc")
    assert r.u == "https://guide.example/ar/dynamique/filiere.php?id=310045"
