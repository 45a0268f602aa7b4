"""Main text of hand-made pages in several layouts."""

from __future__ import annotations

import pytest

from catalogue_spark.llm.page_text import main_text, page_text, smoothed

LONG = "The river rose for three days before anyone in the village thought of moving the boats to higher ground."
MORE = "By then the lower road had gone, and the miller counted eleven fence posts floating past his kitchen window."


def test_article_without_its_surroundings():
    html = f"""<!doctype html><html><head><title>Flood | Site</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head><body>
      <header><h2>The Daily Site</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>
      <div class="cookie-notice">We use cookies to make this site better for you and for our many partners.</div>
      <article><header><h1>Flood &amp; &#8220;boats&#8221;</h1></header><p>{LONG}<p>Yes.<p>One<br>two&nbsp;
      <b>thr</b>ee<form>Your name <input> and address</form><div class=ad>Buy boats here today, cheaper than ever before!</div><p>{MORE}</p>
      <footer>Filed under water</footer></article>
      <section id="comments"><article class="comment"><p>{LONG} I saw it too, and it was much worse than this says.</article></section>
      <aside>{MORE}</aside><footer>&copy; nobody</footer></body></html>"""
    assert main_text(html) == f"Flood & “boats”\n{LONG}\nYes.\nOne two three\n{MORE}"


def test_dense_region_decides_where_no_element_names_the_article():
    links = "".join(f'<div><a href="/{k}">Story {k}</a></div>' for k in range(12))
    html = f"<body class='has-sidebar'><div>{links}</div><div><h1>Flood</h1><div>{LONG}</div><div>No.</div><div>{MORE}</div></div><div>{links}</div></body>"
    assert main_text(html) == f"Flood\n{LONG}\nNo.\n{MORE}"


def test_introduction_in_an_outer_section():
    html = f"<body><div>{MORE}</div><div><p>{LONG}</p><div>{(f'<p>{MORE}</p>') * 30}</div></div></body>"
    assert main_text(html) == "\n".join([LONG] + [MORE] * 30)


def test_form_around_the_page_and_broken_markup():
    assert main_text(f"<form><nav>Menu<article><p>{LONG}<p>a < b") == f"{LONG}\na < b"
    assert main_text(f"<article><p>{LONG}</p></div></section><p>{MORE}</article") == f"{LONG}\n{MORE}"
    assert main_text("<article><p>Short.</article><footer>" + LONG) == "Short."


@pytest.mark.parametrize("html", ["", "<", "<p>", "<script>var a = 1;", "<!-- " + "x" * 100, "&", "<nav>Home</nav>"])
def test_pages_without_text(html):
    assert main_text(html) in ("", html if html in ("<", "&") else "")


def test_very_long_pages_take_linear_time():
    assert len(main_text("<article>" + f"<p>{LONG}</p>" * 20_000)) == 20_000 * (len(LONG) + 1) - 1
    assert main_text("<div>" * 50_000 + LONG) == LONG
    assert main_text("<div>x</td>" * 50_000).count("x") == 50_000


def test_smoothing_keeps_a_constant_and_spreads_a_peak():
    assert smoothed([2.0] * 4) == pytest.approx([2.0] * 4)
    peak = smoothed([0.0, 0.0, 9.0, 0.0, 0.0])
    assert peak == peak[::-1] and max(peak) == peak[2] < 9 and peak[1] > peak[0] > 0


def test_odd_rows(spark):
    rows = [(1, "u", f"<p>{LONG}", "x"), (1, "u", f"<p>{LONG}", "x"), (None, None, None, None), (2, "", "", "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = sorted(page_text(pages).collect(), key=str)
    assert [tuple(r) for r in got] == sorted([(1, "u", LONG), (1, "u", LONG), (None, None, ""), (2, "", "")], key=lambda r: f"Row(page_id={r[0]}")
    assert page_text(pages.limit(0)).count() == 0
