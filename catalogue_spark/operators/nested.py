"""Elements of pages whose markup nests or is malformed, read with a real HTML parser.

The regular-expression path in ``catalogue_spark.functions.html`` assumes flat tables and
closed elements. Pages that break that assumption - a table inside a cell, a page cut off
mid-way, numeric character references - are routed here. Spark selects the pages with a
JVM filter first, then ``mapInPandas`` parses each Arrow batch with the standard library's
``html.parser``, building the element tree the way browsers close unclosed elements:
a new cell closes the open cell of its row, a new row closes the open row, an end tag
closes everything opened inside it, and the page end closes the rest. A cell's text
includes the text of any table nested inside it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogue_spark.functions.html import INNER_TABLE
from catalogue_spark.sources.tables import good_pages

# The parser runs in Python workers; ship this module's code with the task so executors
# need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT_SCHEMA = ("fetch_id long, kind string, pos int, depth int, name string, value string, text string, "
                  "reason string")

# Pages the flat path cannot read: a table inside a cell, a page without its closing
# </html> (truncated), or numeric character references.
NESTED_OR_MALFORMED = INNER_TABLE + "|&#[0-9xX]"


def needs_parser(html: Column) -> Column:
    """True for pages routed to the parser."""
    return html.rlike(NESTED_OR_MALFORMED) | ~html.rlike(r"(?is)</html\s*>\s*$")


_KINDS = {"a": "anchor", "td": "cell", "th": "cell", "option": "option", "form": "form", "script": "script"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _Elements(HTMLParser):
    """Collects anchors, cells, options, forms and scripts with browser-like implied closes."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[dict] = []
        self.out: list[dict] = []
        self.count = {k: 0 for k in set(_KINDS.values())}

    def _close_until(self, names: set[str], stop: set[str]) -> None:
        """Close open elements down to the innermost one named in ``names``, unless an
        element named in ``stop`` comes first."""
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i]["tag"]
            if tag in stop:
                return
            if tag in names:
                while len(self.stack) > i:
                    self._pop()
                return

    def _pop(self) -> None:
        el = self.stack.pop()
        if el.get("kind"):
            el["text"] = "".join(el["parts"]).strip()
            self.out.append(el)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        a = {k: (v if v is not None else "") for k, v in attrs}
        if tag in ("td", "th"):
            self._close_until({"td", "th"}, {"tr", "table"})
        elif tag == "tr":
            self._close_until({"tr"}, {"table"})
        elif tag == "option":
            self._close_until({"option"}, {"select"})
        elif tag == "p":
            self._close_until({"p"}, {"td", "th", "table", "div"})
        if tag in _VOID:
            if tag == "br":
                self.handle_data("\n")
            return
        kind = _KINDS.get(tag)
        el = {"tag": tag, "kind": kind, "parts": []}
        if kind:
            self.count[kind] += 1
            depth = sum(1 for e in self.stack if e["tag"] == "table")
            name, value = {
                "anchor": ("href", a.get("href")),
                "cell": (tag, None),
                "option": ("value", a.get("value")),
                "form": (a.get("action"), a.get("method")),
                "script": ("src", a.get("src")),
            }[kind]
            el.update(pos=self.count[kind], depth=depth, name=name, value=value)
        self.stack.append(el)

    def handle_endtag(self, tag: str) -> None:
        if any(e["tag"] == tag for e in self.stack):
            self._close_until({tag}, set())

    def handle_data(self, data: str) -> None:
        for el in self.stack:
            if el.get("kind"):
                el["parts"].append(data)

    def finish(self) -> list[dict]:
        self.close()
        while self.stack:
            self._pop()
        return sorted(self.out, key=lambda e: (e["kind"], e["pos"]))


def parse_elements(html: str) -> list[dict]:
    """Parse one page; used per row inside :func:`_batches`."""
    p = _Elements()
    p.feed(html)
    return p.finish()


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["fetch_id", "kind", "pos", "depth", "name", "value", "text", "reason"]
    for batch in batches:
        rows = []
        for fid, html in zip(batch["fetch_id"], batch["html"]):
            try:
                for e in parse_elements(html):
                    rows.append((fid, e["kind"], e["pos"], e["depth"], e["name"], e["value"], e["text"], None))
            except Exception as exc:  # a page the parser rejects is reported, not dropped
                rows.append((fid, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(rows, columns=cols)


def nested_markup_elements(fetch: DataFrame) -> DataFrame:
    """Elements of status-200 pages whose markup nests or is malformed, one row each.

    Columns: fetch_id, kind (anchor, cell, option, form, script), pos (1-based per kind),
    depth (tables around the element), name/value (href, value, action/method or src),
    text, and reason (set when the page could not be parsed).
    """
    pages = good_pages(fetch).filter(needs_parser(F.col("html"))).select("fetch_id", "html")
    # Copies of a fetch_id are identical and parse alike; only the element rows are de-duplicated.
    return pages.mapInPandas(_batches, ELEMENT_SCHEMA).distinct()
