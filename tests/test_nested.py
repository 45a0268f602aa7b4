"""The parser path for nested or malformed markup."""

from __future__ import annotations

from datetime import datetime

from catalogue_spark.operators import links, nested
from tests.conftest import fetch_frame

T = datetime(2025, 1, 1)


def test_outer_cell_includes_nested_table_text_and_comment_anchor_is_ignored():
    html = ("<table class='table'><tr><td>outer <table><tr><td>inner</td></tr></table> tail</td><td>v</td></tr>"
            "</table><!-- <a href='x'>hidden</a> --><a href='/y'>y</a>")
    els = nested.parse_elements(html)
    cells = [e for e in els if e["kind"] == "cell"]
    assert cells[0]["text"] == "outer inner tail" and cells[0]["depth"] == 1
    assert [e["value"] for e in els if e["kind"] == "anchor"] == ["/y"]


def test_unclosed_cells_and_options_close_like_a_browser():
    els = nested.parse_elements("<table><tr><td>a<td>b<tr><td>c</table><select><option value=1>x<option value=2>y")
    assert [e["text"] for e in els if e["kind"] == "cell"] == ["a", "b", "c"]
    assert [(e["value"], e["text"]) for e in els if e["kind"] == "option"] == [("1", "x"), ("2", "y")]


def test_parser_and_flat_path_agree_on_anchor_positions(spark):
    # A made-up listing page, truncated at the end so it is routed to the parser.
    body = "".join(f"<tr><td>{10000 + i} <a href='javascript:PopupCentrer(\"filiere.php?id={210000 + i}\")'>p</a>"
                   f"</td><td><a href=\"/ar/dynamique/filiere.php?id={210000 + i}\">d</a></td></tr>" for i in range(5))
    html = f"<html><body><table class='table'>{body}</table><p>cut"
    f = fetch_frame(spark, [(1, "https://guide.example/index_ar.php?nbac=2", "GET", 200, html, None, T)])
    parsed = nested.nested_markup_elements(f).filter("kind = 'anchor'").orderBy("pos").collect()
    flat = sorted([(r.pos,) for r in links.popup_links(f).collect()] + [(r.pos,) for r in links.direct_links(f).collect()])
    assert [(r.pos,) for r in parsed] == flat
