"""The main text of web pages, by the ratio of text to tags.

A page is read as a stream of parser events and cut into lines at the tags of block elements.
Running text has many characters for each tag, menus and link lists few. The ratios are smoothed
with a Gaussian over neighbouring lines, and the lines above a threshold are the page's dense
region. The innermost section that holds nearly all of its text is taken as the article, or one
around it that has dense lines of its own, such as an introduction. All lines of the article are
kept, so that short paragraphs and headings between long ones stay.

Elements that are never part of an article are left out before the ratios are taken: scripts,
styles, forms, menus, page headers and footers, asides, and sections whose class, id or role names
them as adverts, notices, sidebars or comments. A header inside an article belongs to it. Link
lists inside the article that have no dense line go too.

White space within a line becomes one space, also that between table cells; lines are joined by
line ends. A null or empty page, and one without text, gives an empty text. Every row gives one
row, repeated ones too, and an empty table none. Columns other than ``page_id``, ``url`` and
``html`` are ignored. A page cut off in the middle is read as far as it goes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from statistics import fmean, pstdev

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogue_spark.sources.tables import table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose tags end a line.
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: Blocks that can hold an article.
SECTIONS = set("article blockquote body center div dl main ol section table td ul".split())
#: Elements without article text.
LEFT_OUT = set("aside audio button canvas datalist dialog footer form iframe math menu nav noscript object script select style svg template textarea title video".split())
#: Words in a class, id or role that mark a section as no part of the article.
NAMED_OUT = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent "
                "disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related search "
                "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
NAMED = set("article div figure footer header li ol p section span table ul".split())
#: First words of a name that describes the layout around an element, or files a post under a topic.
ABOUT_OTHERS = {"category", "has", "no", "tag", "with", "without"}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Weights of the lines around one, and the share of the dense text that the article must hold.
SMOOTHING = [math.exp(-(k * k) / 2) for k in range(-2, 3)]
ARTICLE_SHARE = 0.9


class Section:
    """An open or closed block that can hold an article."""

    def __init__(self, tag: str, parent: Section | None) -> None:
        self.tag, self.parent = tag, parent
        self.dense = self.own = self.chars = self.linked = self.lines = 0


class Line:
    def __init__(self, text: str, tags: int, linked: int, section: Section) -> None:
        self.text, self.tags, self.linked, self.section = text, tags, linked, section


class PageLines(HTMLParser):
    """Collects the lines of a page outside left-out elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.section = Section("html", None)
        self.sections = [self.root]  # parents before their children
        self.open: Counter[str] = Counter()
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = self.linked = self.links = self.articles = 0
        self.hidden: list[str] = []  # open tags of the left-out element being skipped, of its own kind

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, min(self.linked, len(text)), self.section))
            self.tags = self.linked = 0
        self.parts.clear()

    def is_left_out(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT or tag == "header" and not self.articles:
            return True
        if tag not in NAMED:
            return False
        named = " ".join(value or "" for name, value in attributes if name in ("class", "id", "role"))
        out = {"comment"} if tag == "article" else NAMED_OUT
        for name in named.split():
            parts = [p.lower() for p in NAME_PART.findall(name)]
            if not parts or parts[0] in ABOUT_OTHERS:
                continue
            if not out.isdisjoint(parts) or "header" in parts and not self.articles and {"article", "entry", "post"}.isdisjoint(parts):
                return True
        return any(name in ("hidden", "aria-hidden") and value != "false" for name, value in attributes)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and tag in ("article", "main") and self.hidden[0] in ("form", "header", "nav"):
            self.hidden.clear()  # a form around the whole page, or a menu that was never closed
        if self.hidden:
            if tag == self.hidden[0]:
                self.hidden.append(tag)
            return
        if tag not in VOID and self.is_left_out(tag, attrs):
            if tag in BLOCKS:
                self.end_line()
            self.hidden.append(tag)
            return
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        self.tags += 1
        if tag in SECTIONS:
            self.section = Section(tag, self.section)
            self.sections.append(self.section)
            self.open[tag] += 1
        if tag in ("article", "main"):
            self.articles += 1
        elif tag == "a":
            self.links = 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """A slash at the end closes no HTML element, so ``<div/>`` opens one."""
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[0]:
                self.hidden.pop()
            return
        if tag in BLOCKS:
            self.end_line()
        elif tag == "a":
            self.links = 0
        closed = None
        while self.open[tag] and closed != tag:
            closed, self.section = self.section.tag, self.section.parent
            self.open[closed] -= 1
        if tag in ("article", "main"):
            self.articles = max(self.articles - 1, 0)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def smoothed(values: list[float]) -> list[float]:
    """``values`` averaged with Gaussian weights over their neighbours."""
    half, out = len(SMOOTHING) // 2, []
    for i in range(len(values)):
        near = range(max(0, i - half), min(len(values), i + half + 1))
        weights = [SMOOTHING[k - i + half] for k in near]
        out.append(sum(w * values[k] for w, k in zip(weights, near)) / sum(weights))
    return out


def main_text(html: str) -> str:
    """The article of page ``html``, one line for each of its blocks."""
    last = html.rfind("<")
    if last > html.rfind(">") and (html[last + 1 : last + 2].isalpha() or html[last + 1 : last + 2] in ("/", "!", "?")):
        html = html[:last]  # a tag cut off at the end
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    ratios = smoothed([(len(line.text) - line.linked) / max(line.tags, 1) for line in page.lines])
    threshold = min(pstdev(ratios), fmean(ratios))
    for line, ratio in zip(page.lines, ratios):
        at = line.section
        at.chars, at.linked, at.lines = at.chars + len(line.text), at.linked + line.linked, at.lines + 1
        at.own += len(line.text) if ratio >= threshold else 0
    for section in page.sections:
        section.dense = section.own
    for section in reversed(page.sections[1:]):
        section.parent.dense += section.dense
    # Sections come parents first, so the last one with enough dense text is the innermost.
    article = [s for s in page.sections if s.dense >= ARTICLE_SHARE * page.root.dense][-1]
    while article.tag not in ("article", "main") and article.parent and article.parent.own and article.parent.tag not in ("html", "body"):
        article = article.parent
    kept = {article}
    for section in page.sections:
        is_link_list = not section.dense and section.lines > 1 and 2 * section.linked > section.chars
        if section.parent in kept and not is_link_list:
            kept.add(section)
    return "\n".join(line.text for line in page.lines if line.section in kept)


def page_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(h.as_py() or "") for h in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return page_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
