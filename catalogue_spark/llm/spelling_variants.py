"""Grouping of spelling variants: words one letter apart, and the frequent form of each.

A word is a maximal run of Latin letters, its ``A``-``Z`` in lower case. Two words are near if one
letter inserted, deleted or replaced turns one into the other.

* **Shards.** One edit touches one block of two letters. Near words are therefore equal in all
  letters outside some block, and every word goes to the shard of each of its blocks, named by the
  other letters. What is left open is a block, so a shard holds no more words than the alphabet
  has pairs and triples of letters, whatever the size of the vocabulary.
* **Sorted lists.** A shard's words are sorted. For each word the ones after it are scanned with a
  banded edit matrix: neighbours in the list share their first letters, so the matrix rows of the
  common prefix are kept, and as soon as a prefix is more than one edit away, all words that begin
  with it are skipped.
* **Forms.** A word's form is its most frequent near word, if that is frequent enough. Chains of
  forms are followed by doubling: each pass replaces a form by the form's own.

A null text has no words; rows without an id count like any other, and repeated rows count each
time. An empty table gives no rows. Columns other than ``text`` are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogue_spark.session import cut_lineage

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Letters in a block.
BLOCK = 2
FAR = 9


def common_prefix(a: str, b: str) -> int:
    """Number of leading letters that ``a`` and ``b`` share."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def near_pairs(words: list[str], shorter: int | None = None) -> Iterator[tuple[int, int]]:
    """Index pairs ``i < j`` of the words exactly one edit apart in a sorted list of distinct words.

    With ``shorter``, only pairs whose shorter word has that many letters.
    """
    shared = [0] + [common_prefix(a, b) for a, b in zip(words, words[1:])]
    lengths, count = [len(w) for w in words], len(words)
    for i, word in enumerate(words[:-1]):
        padded, length = word + "\0\0\0", lengths[i]
        # rows[d]: edits between d letters of the other word and d - 1, d and d + 1 letters of this one.
        rows = [(FAR, 0, 1)] + [(1, 0, 1)] * (length + 1)
        known, j = length, i + 1
        while j < count:
            if shared[j] < known:
                known = shared[j]
            size = lengths[j]
            if not -1 <= length - size <= 1 or shorter and min(length, size) != shorter:
                j += 1
                continue
            other = words[j]
            low, same, high = rows[known]
            while known < size:
                letter = other[known]
                a = min(same + 1, low + (padded[known - 1] != letter))
                b = min(high + 1, a + 1, same + (padded[known] != letter))
                high = min(b + 1, high + (padded[known + 1] != letter))
                low, same = a, b
                if a > 1 and b > 1 and high > 1:
                    break
                known += 1
                rows[known] = (a, b, high)
            if known < size:
                # Every word that begins like this one is too far away.
                j += 1
                if j < count and shared[j] > known:
                    j = bisect_left(words, other[:known] + chr(ord(other[known]) + 1), j)
                continue
            if rows[size][length - size + 1] == 1:
                yield i, j
            j += 1


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: the words of all texts with at least ``min_letters`` that occur ``min_count`` times or more."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")).filter(F.length("run") >= min_letters)
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    word = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", capitals, capitals.lower())).otherwise(F.col("run"))
    return runs.groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def shards(words: DataFrame) -> DataFrame:
    """One row per shard with two words or more: ``start`` and ``size`` of its open block, ``size``
    None for a word's last block, and the sorted ``words`` with their counts ``n``.

    A word of ``length`` letters meets words of its own length and of one letter more, so it
    appears once as the shorter and once as the longer one.
    """
    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("short")).filter("short > 0")
    blocks = sized.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("short") - 1) / BLOCK).cast("int"))).alias("block"))
    start = F.col("block") * BLOCK
    after = F.least(start + BLOCK, F.col("short")) + length - F.col("short")
    rest = F.concat(F.substring("word", F.lit(1), start), F.substring("word", after + 1, length))
    grouped = blocks.groupBy("short", "block", rest.alias("rest")).agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("members"))
    return grouped.filter(F.size("members") > 1).select("short", "block", F.col("members.word").alias("words"), F.col("members.n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every word of ``words`` (``word, n``) with each of its near words, both ways."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[str, str, int]] = []
            for short, block, members, counts in zip(*(batch.column(c) for c in ("short", "block", "words", "n")), strict=True):
                short, block, members, counts = short.as_py(), block.as_py(), members.as_py(), counts.as_py()
                for i, j in near_pairs(members, short):
                    a, b = members[i], members[j]
                    # A pair can meet in several shards, such as 'aab' and 'aaab'; the one with the first difference reports it.
                    if min(common_prefix(a, b), short - 1) // BLOCK == block:
                        out += [(a, b, counts[j]), (b, a, counts[i])]
            columns = zip(*out, strict=True) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["word", "near", "near_n"])

    return shards(words).mapInArrow(scan, "word string, near string, near_n bigint")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: for each row of ``forms`` (``word, form``) the end of its chain of forms.

    Counts at least double along a chain, so it has no cycle and a few passes reach its end.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")))
    while not roots.filter("open").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")))
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each frequent word of ``docs``.

    ``form`` is the near word of largest count (ties: the first in code-point order) if it is at
    least ``ratio`` times as frequent as the word, else null with its count ``form_n``. ``root``
    is the last form of the chain, the word itself if it has no form.
    """
    words = cut_lineage(word_counts(docs, min_letters, min_count))
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= F.col("n") * ratio
    formed = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    roots = last_forms(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
