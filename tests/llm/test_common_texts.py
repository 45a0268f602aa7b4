"""Fingerprints of texts that fill much of the table. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from catalogue_spark.llm.lexicon_fingerprints import compare_with_edits


def words(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


@pytest.mark.parametrize("copies", [1, 20])
def test_large_groups_of_copies_keep_their_terms(spark, copies):
    texts = [words(1)] * copies + [words(2)] * copies + [words(k) for k in range(3, 103)]
    rows = compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert len({r["fingerprint"] for r in rows}) == 102 and all(r["fingerprint"] for r in rows)
    assert rows[copies - 1]["near_next"] < 0.1 and rows[copies - 1]["near_edited"] > 0.1


def test_texts_of_common_words_are_told_apart(spark):
    common = [f"c{k}" for k in range(40)]
    plain = [" ".join(common[:20]), " ".join(common[20:])]
    texts = [*plain, *(" ".join(common) + " " + words(k) for k in range(100))]
    rows = compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert rows[0]["fingerprint"] and rows[0]["fingerprint"] != rows[1]["fingerprint"] and rows[0]["near_next"] < 0.1
    few = compare_with_edits(spark.createDataFrame([(0, words(1)), (1, words(2)), (2, words(1) + " more")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert all(r["fingerprint"] for r in few) and few[0]["near_next"] < 0.1 and few[2]["near_next"] > 0.5
    # the edit of the first text brings in rare words
    texts = [plain[0], *(words(k) for k in range(1, 100)), *(" ".join(common) + " " + words(k) for k in range(100, 110))]
    first = compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).filter("doc_id = 0").first()
    assert first["near_edited"] > 0.1
