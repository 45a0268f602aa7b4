"""Listing pages to programme links, on small pages built here."""

from __future__ import annotations

from datetime import datetime

from catalogue_spark.operators import links
from tests.conftest import fetch_frame

T = datetime(2025, 1, 1)
LIST = "https://guide.example/ar/dynamique/index_ar.php?nbac=2&univ=&inst=&spec="


def popup(i: str) -> str:
    return f"<a href='javascript:PopupCentrer(\"filiere.php?id={i}\",700,500)'>p</a>"


def direct(i: str, scheme: str = "/ar/dynamique/") -> str:
    return f'<a href="{scheme}filiere.php?id={i}">d</a>'


def listing(spark, body: str):
    html = f"<html><body><a href='/ar/index.php'>home</a><table class='table'>{body}</table></body></html>"
    return fetch_frame(spark, [(1, LIST, "GET", 200, html, None, T)])


def test_popup_direct_and_cell_links(spark):
    body = (f"<tr><td>10001 {popup('210001')}</td><td>x</td></tr>"
            f"<tr><td>name</td><td>{direct('210002')}</td></tr>"
            f"<tr><td>10003</td><td>{popup('210003')} {direct('210003')}</td></tr>")
    f = listing(spark, body)
    p = {(r.pos, r.ramz_code, r.ramz_id, r.url) for r in links.popup_links(f).collect()}
    assert p == {(2, "10001", "210001", "https://guide.example/filiere.php?id=210001"),
                 (4, "10003", "210003", "https://guide.example/filiere.php?id=210003")}
    c = {(r.pos, r.ramz_code, r.ramz_id) for r in links.cell_links(f).collect()}
    # The code and its anchor share a cell only in the first row.
    assert c == {(2, "10001", "10001")}
    d = {(r.pos, r.ramz_code, r.url) for r in links.direct_links(f).collect()}
    assert d == {(3, "10002", "https://guide.example/ar/dynamique/filiere.php?id=210002"),
                 (5, "10003", "https://guide.example/ar/dynamique/filiere.php?id=210003")}
    ll = {(r.ramz_code, r.method, r.pos) for r in links.listing_links(f).collect()}
    assert ll == {("10001", "popup", 2), ("10002", "direct", 3), ("10003", "popup", 4)}
    assert {r.bac_value for r in links.listing_links(f).collect()} == {"2"}


def test_javascript_href_is_not_a_direct_link_and_comments_hide_anchors(spark):
    body = (f"<tr><td><a href=\"javascript:go('filiere.php?id=1')\">j</a></td></tr>"
            f"<!-- {direct('299999')} --><tr><td><a href=\"http://other.example/filiere.php?id=12345\">x</a></td></tr>")
    f = listing(spark, body)
    d = [(r.ramz_id, r.url) for r in links.direct_links(f).collect()]
    assert d == [("12345", "http://other.example/filiere.php?id=12345")]


def test_cell_code_is_standalone_and_id_missing_gives_no_link(spark):
    body = (f"<tr><td>1234567 {popup('210005')}</td></tr>"
            f"<tr><td>10006 <a href='javascript:PopupCentrer(\"filiere.php?x=1\")'>n</a></td></tr>")
    f = listing(spark, body)
    assert links.cell_links(f).count() == 0
    assert [r.ramz_id for r in links.popup_links(f).collect()] == ["210005"]


def test_links_survive_repartition(spark):
    body = "".join(f"<tr><td>{10000 + i} {popup(str(210000 + i))}</td></tr>" for i in range(30))
    f = listing(spark, body)
    a = sorted(links.listing_links(f).collect())
    b = sorted(links.listing_links(f.repartition(5)).collect())
    assert a == b and len(a) == 30
