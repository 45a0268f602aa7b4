"""Near words, forms and roots against comparisons of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from catalogue_spark.llm.spelling_variants import near_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@settings(max_examples=400, deadline=None)
@given(st.sets(st.text("abà", max_size=7), max_size=25))
def test_sorted_scan_finds_all_pairs(words):
    words = sorted(words)
    pairs = [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and one_edit(a, b)]
    assert sorted(near_pairs(words)) == pairs
    assert sorted(near_pairs(words, 3)) == [(i, j) for i, j in pairs if min(len(words[i]), len(words[j])) == 3]


def expected(texts, min_letters, min_count, ratio):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in runs.items() if len(w) >= min_letters and c >= min_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def by_word(rows):
    return sorted(map(tuple, rows))


def test_all_columns_against_all_pairs(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abcéÿ", k=rng.randint(4, 9))) for _ in range(40)] + ["aaaaa", "aaaaaa", "aaaaaaa", "baaaaa", "É" * 6]
    words = []
    for stem in stems:
        for _ in range(12):
            at, letter = rng.randrange(len(stem)), rng.choice("abcéÿÀZ")
            variant = rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :], stem])
            words += [variant] * rng.choice([1, 2, 3, 4, 8, 16, 40])
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "\n1"]).join(words[k : k + 50]) for k in range(0, len(words), 50)] + [None, "", "日本 123", "ab " * 10]
    docs = spark.createDataFrame([(t, None, "x") for t in texts], "text string, word string, n string")
    for settings_ in ((5, 3, 2.0), (1, 1, 1.5)):
        assert by_word(spelling_variants(docs, *settings_).collect()) == expected(texts, *settings_)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_chain_of_forms_and_ties(spark):
    counts = {"planet": 100, "plaet": 40, "plaets": 10, "plaetss": 3, "planett": 100, "harbour": 7, "harbor": 14, "harbors": 14}
    docs = spark.createDataFrame([(" ".join(f"{w} " * n for w, n in counts.items()),)], "text string")
    got = {r.word: (r.form, r.root) for r in spelling_variants(docs).collect()}
    assert got["plaetss"] == ("plaets", "planet") and got["plaets"] == ("plaet", "planet") and got["plaet"] == ("planet", "planet")
    assert got["planet"] == (None, "planet") and got["harbour"] == ("harbor", "harbor")
