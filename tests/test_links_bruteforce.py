"""Link and home-page extractors against a brute-force ``html.parser`` reading of the
sf0.01 listing and home pages."""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser
from urllib.parse import parse_qs, urljoin, urlsplit

import duckdb
import pytest

from catalogue_spark.plans import crawl

ROOT = "https://guide.example/"


class Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors, self.cells = [], []
        self.cell = None
        self.forms, self.form = [], None
        self.options, self.select, self.option = [], None, None
        self.scripts, self.in_script = [], False
        self.anchor_text = None

    def _close_cell(self):
        if self.cell is not None:
            self.cells.append(self.cell)
            self.cell = None

    def _close_option(self):
        if self.option is not None:
            self.options.append(self.option)
            self.option = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "a":
            self.anchors.append({"pos": len(self.anchors) + 1, "href": a.get("href"), "text": []})
            self.anchor_text = self.anchors[-1]["text"]
            if self.cell is not None:
                self.cell["anchors"].append(self.anchors[-1])
        elif tag in ("td", "th", "tr"):
            self._close_cell()
            if tag == "td":
                self.cell = {"text": [], "anchors": []}
        elif tag == "form":
            self.form = {"action": a.get("action"), "method": a.get("method"), "controls": [], "selects": []}
            self.forms.append(self.form)
        elif tag in ("input", "select", "button") and self.form is not None:
            self.form["controls"].append((tag, a.get("name"), a.get("type")))
            if tag == "select":
                self.form["selects"].append({"name": a.get("name"), "values": []})
        if tag == "select":
            self.select = True
        elif tag == "option" and self.select:
            self._close_option()
            self.option = {"value": a.get("value"), "text": []}
            if self.form is not None and self.form["selects"]:
                self.form["selects"][-1]["values"].append(a.get("value"))
        elif tag == "script":
            self.in_script = True
            self.scripts.append([])

    def handle_endtag(self, tag):
        if tag in ("td", "tr", "table"):
            self._close_cell()
        elif tag == "a":
            self.anchor_text = None
        elif tag == "form":
            self.form = None
        elif tag == "option":
            self._close_option()
        elif tag == "select":
            self._close_option()
            self.select = None
        elif tag == "script":
            self.in_script = False

    def handle_data(self, data):
        if self.in_script:
            self.scripts[-1].append(data)
            return
        if self.cell is not None:
            self.cell["text"].append(data)
        if self.anchor_text is not None:
            self.anchor_text.append(data)
        if self.option is not None:
            self.option["text"].append(data)

    def finish(self):
        self.close()
        self._close_cell()
        self._close_option()
        return self


def first_id(url):
    vals = [v for v in parse_qs(urlsplit(url).query, keep_blank_values=True).get("id", []) if v]
    return vals[0] if vals else None


def code_of(rid):
    return rid[-5:] if len(rid) > 5 else rid


def popup_url(href):
    m = re.search(r'"([^"]*filiere\.php[^"]*)"', href)
    return urljoin(ROOT, m.group(1)) if m else None


def is_popup(h):
    return h is not None and "javascript:PopupCentrer" in h and "filiere.php" in h


@pytest.fixture(scope="module")
def fetch_rows(sf001):
    con = duckdb.connect()
    return con.execute("SELECT DISTINCT fetch_id, url, html FROM read_parquet(?) WHERE status = 200 AND html <> ''",
                       [os.path.join(sf001, "fetch_log.parquet")]).fetchall()


def test_listing_links_match(spark, sf001, fetch_rows):
    popup, cell, direct = set(), set(), set()
    for fid, url, html in fetch_rows:
        if "nbac=" not in url:
            continue
        p = Anchors()
        p.feed(html)
        p.finish()
        for a in p.anchors:
            h = a["href"]
            if is_popup(h):
                u = popup_url(h)
                rid = first_id(u) if u else None
                if rid:
                    popup.add((fid, a["pos"], code_of(rid), rid, u))
            elif h and "filiere.php" in h and "id=" in h and not h.lstrip().lower().startswith("javascript:"):
                u = h if h.startswith("http") else urljoin(ROOT, h)
                rid = first_id(u)
                if rid:
                    direct.add((fid, a["pos"], code_of(rid), rid, u))
        for c in p.cells:
            m = re.search(r"\b\d{5,6}\b", "".join(c["text"]).strip())
            if not m:
                continue
            for a in c["anchors"]:
                if is_popup(a["href"]):
                    u = popup_url(a["href"])
                    if u and first_id(u):
                        cell.add((fid, a["pos"], m.group(0), m.group(0), u))
    def key(r):
        return (r.page_fetch_id, r.pos, r.ramz_code, r.ramz_id, r.url)
    assert {key(r) for r in crawl.popup_links(spark, sf001).collect()} == popup
    assert {key(r) for r in crawl.direct_links(spark, sf001).collect()} == direct
    assert {key(r) for r in crawl.cell_links(spark, sf001).collect()} == cell
