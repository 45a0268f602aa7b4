"""Rearranged documents against the rules stated in plain Python, and exact round trips."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalogue_spark.llm.fill_in_middle import OffsetIndex, fill_in_middle, line_ends, restored


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(1, 30), st.integers(1, 10**6)), max_size=300))
def test_index_gives_every_offset(steps):
    offsets = [0]
    for step in steps:
        offsets.append(offsets[-1] + step)
    index = OffsetIndex(offsets)
    assert len(index) == len(offsets) and [index[k] for k in range(len(index))] == offsets


def test_even_lines_need_few_segments():
    index = OffsetIndex(range(0, 8_000_000, 80))
    assert len(index.first) == 1 and index[99_999] == 80 * 99_999


def expected(doc_id, text, rate, spm_rate, seed):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    return (len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < spm_rate else (len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


def test_rules_and_round_trip(spark):
    texts = ["", None, "a", "\n", "\n\n\nb", "one\ntwo\nthree", "é\n𝒳y\r\nz w\n", "has <S> inside\nx", "<\nP>\n<", "long line " * 30_000 + "\nend", "x\n" * 50_000]
    rows = [(i, t, "psm") for i, t in enumerate(texts * 6)] + [(None, "a\nb\nc", None), (3, "\n\n\nb", None), (3, "\n\n\nb", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string")
    for rate, spm_rate in ((100, 50), (40, 0)):
        out = fill_in_middle(docs, rate, spm_rate, 7).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
        assert sorted((tuple(r)[:6] for r in out), key=str) == sorted(((i, *expected(i, t or "", rate, spm_rate, 7)) for i, t, _ in rows), key=str)
        assert sorted((str(r.doc_id), r.back) for r in out) == sorted((str(i), t or "") for i, t, _ in rows)
    assert {r.form for r in fill_in_middle(docs).collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_line_ends_match_the_lines():
    for text in ("", "a", "a\n", "\n\n", "a\n\nb"):
        assert [text[:k] for k in line_ends(text)] == ["".join(re.findall(r"[^\n]*\n|[^\n]+", text)[:k]) for k in range(len(re.findall(r"[^\n]*\n|[^\n]+", text)) + 1)]
