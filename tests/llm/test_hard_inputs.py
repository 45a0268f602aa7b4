"""Repeated ids, very long texts, and comparisons with plain readings of the rules."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import xxhash

from catalogue_spark.llm import lexicon_fingerprints, line_dedup, personal_data, shared_passages, simhash_tiles
from catalogue_spark.llm.pretokens import load, tokenizer_path
from catalogue_spark.llm.window_packing import TextEncoder, pack_documents


def draw(rng, n):
    return " ".join(str(rng.randrange(10**6)) for _ in range(n))


def simhash(text):
    """The fingerprint, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints():
    rng = random.Random(1)
    texts = ["", " \n", "One", "É a B", "a b c d", "A\x0bb c d a b c d", "x\xa0y z", "\x1cq r s t"] + [draw(rng, n) for n in (3, 4, 5, 40)]
    assert [simhash_tiles.fingerprint(t) for t in texts] == [simhash(t) for t in texts]


def test_near_copies_go_by_their_text_not_only_their_id(spark):
    rng = random.Random(2)
    first, own, other = draw(rng, 80), draw(rng, 80), draw(rng, 80)
    rows = [(1, first, "a"), (5, own, "b"), (5, first, "c"), (5, own, "b"), (7, other, "d"), (8, other, "e"), (None, first, "f"), (9, None, "g"), (9, "", "h")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, print string")
    kept = simhash_tiles.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.print) for r in kept.collect() if r.doc_id != 9) == [("1", "a"), ("5", "b"), ("7", "d"), ("None", "f")]


def test_shared_passages_of_one_id_stay_apart(spark):
    rng = random.Random(3)
    passage, own = draw(rng, 60), draw(rng, 80)
    docs = spark.createDataFrame([(1, passage), (5, own), (5, passage), (6, "x " + passage)], "doc_id bigint, text string")
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in shared_passages.remove_shared_passages(docs).collect())
    assert got == [(1, 60, 0, passage), (5, 60, 60, ""), (5, 80, 0, own), (6, 61, 60, "x")]


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def plain_spans(text):
    def good(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in found.split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()
    return [(k, m.start(), m.end()) for k, p in (("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE)) for m in re.finditer(p, text) if good(k, m[0])]


def test_personal_data_counts_and_digest(spark):
    # Made-up addresses and numbers.
    rng = random.Random(4)
    parts = ["a.b@mail.example", "a@b@c.d.e", "@x.y", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "é", " ", "x", ".", "7", "-", "+"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(400)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(2**60 + 1, "ip 10.0.0.1"), (None, "x")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.learn_field(docs, sample=100)).collect()}
    assert len(got) == len(texts) + 2 and got[2**60 + 1].n_ip == 1
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        assert personal_data.pattern_spans(text or "") == spans
        assert tuple(got[i][f"n_{k}"] for k in personal_data.KINDS) == tuple(sum(s[0] == k for s in spans) for k in personal_data.KINDS)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(got[i].spans.split(","))


def test_long_words_and_many_numbers_take_linear_time():
    began = time.monotonic()
    assert personal_data.pattern_spans("x" * 1_000_000 + " @ " + "y" * 1_000_000 + "@" + "z" * 1_000_000) == []
    field = personal_data.SkipChainField(np.zeros((len(personal_data.shape("1")), 5)), np.zeros((5, 5)), np.eye(5))
    numbers = " ".join(str(n) for n in range(1000))
    assert len(personal_data.all_spans([numbers] * 50, field)[0]) == 50
    assert max(map(len, personal_data.in_parts([numbers] * 2000))) < 300
    assert time.monotonic() - began < 60


def test_long_white_space_is_encoded_like_any_text(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    text = "a" + " " * 1_000_000 + "b" + "\n" * 150_000
    want = load(path).encode(text, add_special_tokens=False).ids + [1]
    assert TextEncoder(path, 1).encode(text).tolist() == want
    rows = pack_documents(spark.createDataFrame([(1, text), (2, "c")], "doc_id bigint, text string"), path).collect()
    assert sum(r.length for r in rows if r.doc_id == 1) == len(want)


def test_long_near_copies_of_a_line(spark):
    rng = random.Random(5)
    line = draw(rng, 100_000).split(" ")
    edge = draw(rng, line_dedup.LONG_LINE).split(" ")
    lines = [line, line[:70_000] + ["x"] + line[70_001:], line[1:], line[:50_000] + ["x"] + line[50_000:], line[:9] + ["x", "y"] + line[11:],
             edge, [*edge, "x"], edge[:-1], ["x", *edge, "y"], edge[:5] + edge[6:-1]]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id bigint, text string")
    kept = {r.doc_id for r in line_dedup.remove_repeated_lines(docs).collect() if r.text}
    assert kept == {0, 4, 5, 8}  # the last one is a word short of document 7, and that one of document 5


def test_short_lines_are_compared_on_request(spark):
    docs = spark.createDataFrame([(1, "read more here"), (2, "read more now")], "doc_id bigint, text string")
    assert [line_dedup.remove_repeated_lines(docs, least_words=n).filter("text <> ''").count() for n in (5, 3)] == [2, 1]


def test_next_row_with_any_spread_of_ids(spark):
    rng = random.Random(6)
    ids = [-(2**63), -5, -5, *range(1000), *(rng.randrange(-(2**62), 2**62) for _ in range(1000)), 2**63 - 1]
    rows = sorted((i, f"{i}{'abc'[k % 3]}") for k, i in enumerate(ids))
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id bigint, text string")
    got = {r.text: r.next_text for r in lexicon_fingerprints.with_next(docs, ["text"], group_size=50).collect()}
    assert got == {a[1]: b[1] for a, b in zip(rows, rows[1:] + rows[:1])}
    bounds = lexicon_fingerprints.range_bounds(docs, 40)
    sizes = docs.groupBy(lexicon_fingerprints.range_of(docs["doc_id"], bounds)).count().collect()
    assert len(sizes) == 40 and max(r[1] for r in sizes) < 4 * len(rows) / 40
