"""Toxicity scores from a weighted lexicon of word beginnings.

Folding undoes simple disguises: letters of other scripts that look Latin, full-width letters,
and digits that stand for letters. The lexicon is learned from labelled documents: every word
beginning that toxic documents have too often for chance. Of beginnings that extend each other
the most telling one is taken, and the others only for documents that it doesn't explain. An
Aho-Corasick automaton finds them all in one pass, matches inside an exception phrase do not
count, and the summed weights are divided by the text's length. A logistic curve turns that
density into a score.

The classifier is fitted on at most ``sample`` labelled documents of either kind. A null or
empty text has density 0. Without examples of both kinds nothing is learned and all scores are
next to 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogue_spark.functions.core import let
from catalogue_spark.session import cut_lineage
from catalogue_spark.sources.tables import table

#: Letters that look like the Latin letter below them (Cyrillic, Greek, digits and signs).
LOOK_ALIKE = "авеікмнорстухѕјԁһԛԝαεικνορτυχ0134578@$"
LATIN_TWIN = "abeikmhopctyxsjdhqwaeiknoptyxoieastbas"
FULL_WIDTH = "".join(chr(0xFF41 + i) for i in range(26))
INVISIBLE = "­​‌‍⁠﻿"
BREAKS = "\t\n\r\x0b\x0c!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»„“”‘’¿¡"

#: Harmless phrases that contain a word of abuse.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "pathetic fallacy", "pond scum", "scum line", "sore loser rule")

SHORTEST, LONGEST = 3, 12


def fold(text: Column) -> Column:
    """Lower case, disguises undone, and single spaces or breaks before and after each word."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), LOOK_ALIKE + FULL_WIDTH + BREAKS + INVISIBLE,
                        LATIN_TWIN + letters + " " * len(BREAKS))
    return F.concat(F.lit(" "), plain, F.lit(" "))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings (each with a leading space), and the logistic curve."""

    weights: dict[str, float]
    slope: float = 0.0
    offset: float = -10.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(f" {phrase}", (len(phrase) + 1, None))
        for start, weight in self.weights.items():
            found.add_word(start, (len(start), weight))
        found.make_automaton()
        return found

    @staticmethod
    def density(found: ahocorasick.Automaton, folded: str) -> float:
        """Summed weights for every hundred words. A word counts once, with its heaviest match."""
        words: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in found.iter(folded):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:
                words[start] = max(weight, words.get(start, 0.0))
        total = sum(w for s, w in words.items() if not any(a <= s <= b for a, b in excused))
        return 100.0 * total / max(len(folded.split()), 20) if total else 0.0

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * np.log1p(density) + self.offset, -30, 30)))


def fit_curve(density: np.ndarray, toxic: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a logistic regression on ``log(1 + density)``. Each kind weighs as the
    square root of its size, between equal kinds and equal documents."""
    x = np.column_stack((np.log1p(density), np.ones(len(density))))
    share = 1 / np.sqrt(np.where(toxic, max(toxic.sum(), 1), max((~toxic).sum(), 1)))
    share /= share.sum()
    beta = np.zeros(2)
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (share * (toxic - p)) - ridge * beta
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def surprise(toxic: Column, clean: Column, rate: float) -> Column:
    """How unlikely so many toxic documents are by chance, if a share ``rate`` of all is toxic: the
    chance is at most ``exp(-surprise)`` (Chernoff's bound). 0 if there are no more than expected."""
    n = toxic + clean
    bits = toxic * F.log(toxic / (n * rate)) + F.when(clean > 0, clean * F.log(clean / (n * (1 - rate)))).otherwise(0.0)
    return F.when(toxic > n * rate, bits).otherwise(0.0)


def choose_lexicon(seen: pd.DataFrame, counts: pd.DataFrame, rate: float, least: float) -> dict[str, float]:
    """Word beginnings with their weights, without those that only repeat a shorter or longer one.

    ``seen`` pairs beginnings with toxic documents; ``counts`` has ``start, clean, odds``.
    """
    clean, odds = (dict(zip(counts["start"], counts[c], strict=True)) for c in ("clean", "odds"))

    def telling(start: str, docs: set) -> float:
        a, b = len(docs), clean[start]
        if a <= (a + b) * rate:
            return 0.0
        return a * np.log(a / ((a + b) * rate)) + (b * np.log(b / ((a + b) * (1 - rate))) if b else 0.0)

    left = {s: set(d) for s, d in seen.groupby("start")["doc_id"]}
    value = {s: telling(s, d) for s, d in left.items()}
    chosen: dict[str, float] = {}
    while value:
        best = max(value, key=lambda s: (value[s], len(s), s))
        if value.pop(best) < least:
            break
        chosen[best] = float(odds[best])
        for other in [s for s in value if s.startswith(best) or best.startswith(s)]:
            left[other] -= left[best]
            value[other] = telling(other, left[other])
    return chosen


def without_copies(texts: DataFrame, run: int = 3) -> DataFrame:
    """One of the rows of either kind whose least hash of ``run`` words in a row is the same, as it
    mostly is for near copies. Many copies of one text would make all its words look telling."""
    def least(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - run + 1, F.lit(1)))
        return F.array_min(F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, run))))

    hashed = texts.withColumn("least", let(F.split(fold(F.col("text")), " +"), least))
    first = F.min_by(F.struct("doc_id", "text"), F.struct("doc_id", F.xxhash64("text")))
    return hashed.groupBy("toxic", "least").agg(first.alias("row")).select("row.*", "toxic")


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4000, least_odds: float = 3.0, least_surprise: float = 17.0,
                   exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id, toxic``), of which at most ``sample`` toxic and twice
    as many clean documents are read. Near copies count once.

    A word beginning counts if its log odds are at least ``least_odds`` and its :func:`surprise` at
    least ``least_surprise``; 17 leaves one in 24 million to chance. The driver gets these
    beginnings, the documents of the sample that have them, and one number per document of the
    sample. Words within one of the phrases ``exceptions`` do not count.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    draw = lambda kind, n: known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = F.broadcast(draw(1, sample).unionByName(draw(0, 2 * sample)))  # at most 3 * sample ids
    texts = cut_lineage(without_copies(docs.select("doc_id", "text").join(chosen, "doc_id")))
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel({})
    rate = n_toxic / (n_toxic + n_clean)
    words = (texts.select("doc_id", "toxic", F.explode(F.array_distinct(F.split(fold(F.col("text")), " +"))).alias("word"))
             .filter(F.length("word") >= SHORTEST))
    starts = words.select("doc_id", "toxic", F.explode(F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))).alias("n"), "word").select(
        "doc_id", "toxic", F.concat(F.lit(" "), F.expr("left(word, n)")).alias("start")).distinct()
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    counts = (starts.groupBy("start").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
              .withColumn("odds", odds).filter((F.col("odds") >= least_odds) & (surprise(F.col("toxic"), F.col("clean"), rate) >= least_surprise))).toPandas()
    if counts.empty:
        return ToxicityModel({})
    wanted = F.broadcast(docs.sparkSession.createDataFrame(counts[["start"]]))
    seen = starts.filter("toxic = 1").join(wanted, "start").select("start", "doc_id").toPandas()
    model = ToxicityModel(choose_lexicon(seen, counts, rate, least_surprise), exceptions=exceptions)
    known = text_density(texts, model, "toxic").toPandas()
    slope, offset = fit_curve(known["density"].to_numpy(), known["toxic"].to_numpy() == 1)
    return replace(model, slope=slope, offset=offset)


def text_density(docs: DataFrame, model: ToxicityModel, *others: str) -> DataFrame:
    """``doc_id, density, score`` and the columns ``others`` for each row of ``docs``."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = model.automaton()
        for batch in batches:
            density = np.array([model.density(found, t) for t in batch.pop("folded")], float)
            yield batch.assign(density=density, score=model.score(density))

    rows = docs.select("doc_id", *others, fold(F.col("text")).alias("folded"))
    return rows.mapInPandas(measure, T.StructType(rows.schema.fields[:-1]).add("density", "double").add("score", "double"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; labels of a third of the ids are held out from learning."""
    held_out = lambda: F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, data_dir, "documents")
    model = learn_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out()))
    return text_density(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
