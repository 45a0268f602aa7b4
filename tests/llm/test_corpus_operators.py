"""Corpus operators on small, odd rows against plain-Python versions.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalogue_spark.llm import (
    lexicon_fingerprints,
    line_dedup,
    personal_data,
    quality_rules,
    shared_passages,
    simhash_tiles,
    token_counts,
    toxicity,
    unigram_pieces,
    window_packing,
)
from catalogue_spark.llm.components import smallest_reachable
from catalogue_spark.llm.pretokens import tokenizer_path

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te", "zo") for b in ("ban", "der", "fil", "gos", "hum", "é")]


def made_up_texts() -> list[str | None]:
    """Nulls, empty and blank texts, copies, near copies, shared passages, and one long text."""
    rng = random.Random(7)
    draw = lambda n: [rng.choice(WORDS) for _ in range(n)]
    passage, line = draw(40), " ".join(draw(12))
    texts: list[str | None] = [None, "", " \t\n ", "one", "a  b\n\n c ", " ".join(draw(6000))]
    for _ in range(25):
        words = draw(rng.randint(5, 120))
        if rng.random() < 0.5:
            words[3:3] = passage[rng.randint(0, 20) :]
        lines = [" ".join(words[i : i + 15]) for i in range(0, len(words), 15)]
        if rng.random() < 0.5:
            changed = line.split(" ")
            changed[rng.randrange(12)] = rng.choice(WORDS)
            lines.insert(1, " ".join(changed))
        texts.append("\n".join(lines))
    near = texts[-1].split(" ")
    near[-1] = "other"
    return texts + [texts[-1], texts[-1], " ".join(near), "日本語 ▁ 😀 <|endoftext|> Σ"]


TEXTS = made_up_texts()
#: Columns whose names the operators use themselves.
CLASHING = ("line", "hash", "place", "n_words", "kept", "print", "spans", "anchor", "folded", "range", "prints", "s", "node", "gone_id")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en" if i % 3 else None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({c: F.lit("x") for c in CLASHING}).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i * 3, i % 2, int(i % 5 == 0)) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int")


def by_id(df):
    rows = df.orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == [i * 3 for i in range(len(TEXTS))]
    return rows


def test_empty_tables_give_empty_results(docs, labels):
    none, unlabelled = docs.limit(0), labels.limit(0)
    field = personal_data.learn_field(none)
    results = [quality_rules.judge_quality(none, unlabelled), quality_rules.keep_good(none, unlabelled), line_dedup.remove_repeated_lines(none),
               toxicity.text_density(none, toxicity.learn_toxicity(none, unlabelled)), personal_data.find_personal_data(none, field),
               simhash_tiles.near_duplicate_groups(none), simhash_tiles.keep_one_of_each(none), lexicon_fingerprints.compare_with_edits(none),
               shared_passages.remove_shared_passages(none), token_counts.count_tokens(none, tokenizer_path("word_bpe_49k.json")),
               window_packing.pack_documents(none, tokenizer_path("byte_bpe_50k.json")),
               unigram_pieces.encode_documents(none, tokenizer_path("piece_bpe_32k.model"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_quality_counts(docs, labels):
    for text, r in zip(TEXTS, by_id(quality_rules.judge_quality(docs, labels)), strict=True):
        words = (text or "").split()
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert r["kept"] <= (not r["base_failed"])
    assert quality_rules.keep_good(docs, labels).columns == docs.columns


def test_certified_cutoffs_bound_false_rejections(spark):
    exact = lambda k, n, p: sum(float(np.prod([(n - i) / (i + 1) for i in range(j)])) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
    cases = [(0, 50, 0.05), (3, 40, 0.1), (10, 60, 0.2)]
    for k, n, p in cases:
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert got == pytest.approx(exact(k, n, p))
    rates = {name: F.lit(0.0) for name in quality_rules.GRID} | {"symbol_rate": F.when(F.col("good"), 0.0).otherwise(2.5)}
    table = lambda n: spark.range(n).select(F.lit("en").alias("stratum"), (F.col("id") % 4 > 0).alias("good")).withColumns(rates)
    assert [tuple(r) for r in quality_rules.certified_cutoffs(table(4000)).collect()] == [("en", "symbol_rate", 2.0)]
    assert [quality_rules.certified_cutoffs(table(n)).count() for n in (78, 79)] == [0, 1]  # 58 good ones are too few to be sure, 59 are enough
    four = table(464).crossJoin(spark.createDataFrame([("de",), ("en",), ("es",), ("fr",)], "lang string")).withColumn("stratum", F.col("lang"))
    assert quality_rules.certified_cutoffs(four).count() == 4
    # each rule alone rejects 3 % of the good documents, both together 6 %
    part, good = F.floor(F.col("id") / 4) % 100, F.col("id") % 4 > 0
    both = spark.range(40000).select(F.lit("en").alias("stratum"), good.alias("good"), *[c.alias(name) for name, c in (rates | {
        "symbol_rate": F.when(F.when(good, part < 3).otherwise(part % 2 == 0), 2.5).otherwise(0.0),
        "word_length": F.when(F.when(good, part.between(3, 5)).otherwise(part % 2 == 1), 25.0).otherwise(5.0)}).items()])
    assert quality_rules.certified_cutoffs(both).count() == 1


def test_repeated_lines(docs):
    places = [(i, k, line) for i, t in enumerate(TEXTS) if t is not None for k, line in enumerate(t.split("\n")) if line.strip()]
    first = {}
    for i, k, line in places:
        first.setdefault(line, (i, k))

    def near(a, b):
        a, b = a.split(" "), b.split(" ")
        ahead = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        behind = next((k for k, (x, y) in enumerate(zip(a[::-1], b[::-1])) if x != y), min(len(a), len(b)))
        return ahead + behind >= max(len(a), len(b)) - 1

    long = [x for x in first if x.count(" ") >= 4]
    late = {a for a in long if any(first[b] < first[a] and near(a, b) for b in long)}
    gone = {(i, k) for i, k, line in places if line in late or first[line] != (i, k)}
    assert late and gone
    want = [None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in enumerate(TEXTS)]
    result = line_dedup.remove_repeated_lines(docs)
    assert result.columns == docs.columns
    assert [r["text"] for r in by_id(result)] == want


def test_short_and_tabbed_lines(spark):
    texts = ["Read more\n\n日本語の長い行です\na\tb\tc\td\te\tf", "Read less\n\nRead more\n \t\r\n日本語の長い行です", "a\tb\tc\td\te\tg\n\n \t\r\nRead more\nend"]
    result = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), filter_bits=6)
    assert [r["text"] for r in result.orderBy("doc_id").collect()] == [texts[0], "Read less\n\n \t\r", "\n \t\r\nend"]


@pytest.mark.parametrize("crowd", [5_000, 3])
def test_shared_passages(docs, crowd):
    words = [(t or "").split() for t in TEXTS]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, (w, r) in enumerate(zip(words, by_id(shared_passages.remove_shared_passages(docs, crowd=crowd)), strict=True)):
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        assert r["kept"] == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert r["n_removed"] == len(gone)


def test_common_phrases_do_not_fill_a_shard(spark):
    rng = random.Random(4)
    draw = lambda: " ".join(str(rng.randrange(10**9)) for _ in range(8))
    texts = spark.createDataFrame([(i, f"{draw()} as we all know by now the whole town is up early {draw()}") for i in range(400)], "doc_id long, text string")
    largest = lambda crowd: (shared_passages.dealt_passages(texts, 13, crowd=crowd).filter("passage is not null")
                             .groupBy("anchor").agg(F.countDistinct("passage").alias("n")).agg(F.max("n")).first()[0])
    assert largest(1000) > 50 and largest(20) <= 20


def test_suffix_automaton_matches():
    rng = random.Random(3)
    for _ in range(50):
        texts = [[rng.randrange(3) for _ in range(rng.randint(1, 12))] for _ in range(4)]
        automaton = shared_passages.SuffixAutomaton()
        for t in texts[:3]:
            automaton.add(t)
        known = {tuple(t[i:j]) for t in texts[:3] for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        query = texts[3]
        assert automaton.matches(query) == [max(n for n in range(e + 2) if not n or tuple(query[e + 1 - n : e + 1]) in known) for e in range(len(query))]


def test_near_duplicate_groups(docs):
    prints = [simhash_tiles.fingerprint(t or "") for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if bin(p ^ q).count("1") <= 4) for p in prints]
    assert [r["component_id"] for r in by_id(simhash_tiles.near_duplicate_groups(docs, block=5))] == [g * 3 for g in group]
    assert [r["doc_id"] for r in simhash_tiles.keep_one_of_each(docs).orderBy("doc_id").collect()] == sorted({g * 3 for g in group})


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 200)]
    got = {r["node"]: r["component"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {k: 100 for k in range(101, 140)}


def test_token_counts_and_packing(docs):
    encode = lambda name: Tokenizer.from_file(tokenizer_path(name)).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    counts = by_id(token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json")))
    assert [r["n_tokens"] for r in counts] == [len(e.ids) for e in encode("word_bpe_49k.json")]
    ids = {i * 3: np.array([*e.ids, 1], "<u4") for i, e in enumerate(encode("byte_bpe_50k.json"))}
    rows = window_packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), window=256).collect()
    pieces, windows = {}, {}
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (len(part), zlib.crc32(part.tobytes()), r["doc_tokens"]) == (r["length"], r["ids_crc32"], len(ids[r["doc_id"]]))
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    gapless = lambda spans: all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0
    assert pieces.keys() == ids.keys() and all(gapless(sorted(p)) for p in [*pieces.values(), *windows.values()])
    assert max(sum(n for _, n in w) for w in windows.values()) <= 256


def test_window_cuts_are_the_best():
    rng = random.Random(5)
    for _ in range(30):
        points = np.cumsum([0] + [rng.randint(1, 30) for _ in range(25)]).tolist()
        penalties = [rng.choice([0.0, 2.0, 12.0]) for _ in points]
        price = lambda i, j: (0 if (n := points[j] - points[i]) >= 16 and n & (n - 1) == 0 else 64 - n) + penalties[j] + window_packing.PER_WINDOW
        best = [0.0]
        for j in range(1, len(points)):
            best.append(min(best[i] + price(i, j) for i in range(j) if points[j] - points[i] <= 64))
        cuts = [0, *window_packing.choose_cuts(points, penalties, 64)]
        assert sum(price(i, j) for i, j in zip(cuts, cuts[1:])) == pytest.approx(best[-1])


def test_pieces_round_trip_and_are_the_best(docs):
    assert all(r["round_trip"] for r in by_id(unigram_pieces.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))))
    pieces = {p: i for i, p in enumerate(["▁", "a", "b", "ab", "ba", "aba", "▁a", "▁ab", "bb"])}
    scores = np.log(np.arange(1, len(pieces) + 257) / 300.0)
    model = unigram_pieces.PieceModel(pieces, scores, range(len(pieces), len(pieces) + 256))

    def best(text):
        return max((scores[i] + best(text[len(p) :]) for p, i in pieces.items() if text.startswith(p)), default=-np.inf) if text else 0.0

    for word in ("▁ab", "▁abab", "▁babba", "▁aababb"):
        assert sum(scores[i] for i in model.search([word])[0]) == pytest.approx(best(word))


def test_fingerprints_follow_edits(docs):
    texts = [t or "" for t in TEXTS]
    rows = by_id(lexicon_fingerprints.compare_with_edits(docs))
    for i, (text, r) in enumerate(zip(texts, rows, strict=True)):
        half, following = len(text) // 2, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - half] + following[:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r["fingerprint"] == rows[texts.index(text)]["fingerprint"] and 0 <= r["near_next"] <= 1


def test_toxicity_sees_through_disguises(spark):
    # "vexgrub" and its disguises stand for a word of abuse.
    rng = random.Random(1)
    rows = [(i, " ".join([rng.choice(WORDS) for _ in range(40)] + ["vexgrub"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table, table.select("doc_id", "toxic"))
    new = ["You VEXGRUB you", "you v3xgrub.", "you vехgrub", "you are kind", "", None]
    scored = toxicity.text_density(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r["score"] >= 0.7 for r in scored] == [True, True, True, False, False, False]


def test_toxicity_learns_words_that_come_together_and_excuses_phrases(spark):
    # "vexgrub" and "snarfle" stand for words of abuse. Toxic texts have both, so either would explain them all.
    rng = random.Random(2)
    rows = [(i, " ".join([rng.choice(WORDS) for _ in range(40)] + ["vexgrub", "snarfles"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table, table.select("doc_id", "toxic"), exceptions=("vexgrub soup",))
    assert set(model.weights) == {" vexgrub", " snarfles"}
    new = ["a vexgrub", "such snarfles", "hot vexgrub soup", "vexgrub soup for a vexgrub"]
    scored = toxicity.text_density(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r["score"] >= 0.7 for r in scored] == [True, True, False, True]


def test_surprise_bounds_the_chance(spark):
    rows = [(a, n - a) for n in (1, 5, 12) for a in range(n + 1)]
    found = spark.createDataFrame(rows, "a long, b long").select("a", "b", toxicity.surprise(F.col("a"), F.col("b"), 0.3).alias("s")).collect()
    for a, b, s in found:
        chance = sum(math.comb(a + b, k) * 0.3**k * 0.7 ** (a + b - k) for k in range(a, a + b + 1))
        assert chance <= math.exp(-s) + 1e-12 and (s > 0) == (a > 0.3 * (a + b))


def test_personal_data():
    text = "Mail a.b@mail.example or +1 (555) 010-9999, card 4111 1111 1111 1111, not 4111 1111 1111 1112, host 10.0.0.255, not 10.0.0.256."
    found = [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@mail.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_data.mask("x 10.0.0.1 y", [("ip", 2, 10)]) == "x [ip] y"


def test_random_field_labels_a_distant_repetition():
    texts = [f"call +1 555 {i:03d}-{i * 7 % 10000:04d} now, item {i} of 12" for i in range(200)]
    texts += [f"call +1 555 {i:03d}-{i * 7 % 10000:04d} now. {'word ' * 50} again {i:03d}-{i * 7 % 10000:04d} please" for i in range(3)]
    read = lambda some: personal_data.read_tokens(some, [personal_data.pattern_spans(t) for t in some])
    field = personal_data.SkipChainField.fit(read(texts))
    linked = read(texts[-1:])
    last = field.marginals(linked)[-1]
    linked.skip = linked.skip[:0]
    assert len(last) == 5 and last[4] > field.marginals(linked)[-1][4]  # the far mention makes "phone" likelier


def test_null_texts_stay_null_when_masked(docs):
    masked = personal_data.mask_personal_data(docs, personal_data.learn_field(docs))
    assert masked.columns == docs.columns and [r["text"] for r in by_id(masked)] == TEXTS
    assert os.environ["TOKENIZER_DIR"]
