"""Codes of nested table cells, against a stack of open cells kept by ``html.parser``."""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

from conftest import fetch_frame

from catalogue_spark.operators.links import cell_links

URL = "https://guide.example/index_ar.php?nbac=1"


def popup(n: int) -> str:
    return f"""<a href='javascript:PopupCentrer("filiere.php?id={n}")'>x</a>"""


class Cells(HTMLParser):
    """For each anchor its position and the texts of the cells around it, outermost first."""

    def __init__(self):
        super().__init__()
        self.levels, self.anchors = [None], []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.anchors.append([c for c in self.levels if c is not None])
        elif tag == "table":
            self.levels.append(None)
        elif tag in ("td", "th", "tr"):
            self.levels[-1] = [] if tag == "td" else None

    def handle_endtag(self, tag):
        if tag in ("td", "tr"):
            self.levels[-1] = None
        elif tag == "table":
            if len(self.levels) > 1:
                self.levels.pop()
            else:
                self.levels[-1] = None

    def handle_data(self, data):
        for cell in self.levels:
            if cell is not None:
                cell.append(data)


def expected(html):
    page = Cells()
    page.feed(html)
    page.close()
    found = set()
    for pos, cells in enumerate(page.anchors, 1):
        codes = [m[0] for m in (re.search(r"\b\d{5,6}\b", "".join(c).strip()) for c in cells) if m]
        if codes:
            found.add((pos, codes[0]))
    return found


def links(spark, pages):
    rows = [(i, URL, "GET", 200, html, None, None) for i, html in enumerate(pages)]
    got = {i: set() for i in range(len(pages))}
    for r in cell_links(fetch_frame(spark, rows)).collect():
        assert r.ramz_id == r.ramz_code
        got[r.page_fetch_id].add((r.pos, r.ramz_code))
    return got


def test_stated_cases(spark):
    pages = [
        f"<table><tr><td>10453 <table><tr><td>{popup(1)}</td></tr></table></td></tr></table>",
        f"<table><tr><td><table><tr><td>a10453</td><td>20500 {popup(2)}</td></tr></table> 30111</td></tr></table>",
        f"<table><tr><td>A10453 {popup(3)}<td>10453_ {popup(3)}<td>١٠٤٥٣ {popup(3)}<td>1234567 {popup(3)}</table>",
        f"<table><tr><td>x<table><tr><td>7<td>10453 {popup(4)}</table></table>{popup(5)}",
    ]
    got = links(spark, pages)
    assert got[0] == {(1, "10453")}
    assert got[1] == {(1, "30111")}  # 'a1045320500 x' shows no number of its own before 30111
    assert got[2] == {(3, "١٠٤٥٣")}
    assert got[3] == {(1, "10453")}
    assert [got[i] for i in range(4)] == [expected(p) for p in pages]


def test_random_nesting(spark):
    rng = random.Random(3)
    parts = ["<table>", "</table>", "<tr>", "</tr>", "<td>", "<td>", "</td>", "<th>", "</th>", " 10453 ", "20500", " word ", "_", "<b>1</b>", popup(7), popup(8)]
    pages = ["".join(rng.choices(parts, k=rng.randint(3, 40))) for _ in range(300)]
    got = links(spark, pages)
    for i, page in enumerate(pages):
        assert got[i] == expected(page), page
