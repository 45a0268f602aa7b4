"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; a bit is set if over half of the text's shingle hashes set it.
Equal fingerprints are merged first. The distinct ones are dealt into blocks by a hash, and
every pair of blocks is one group of rows for a task. There they are sorted by the population
counts of their four quarters and cut into tiles. Two fingerprints differ in at least as many
bits as their population counts do, so most pairs of tiles are skipped unseen; the others are
compared by exclusive-or and bit counts in numpy. Each task returns a spanning forest of the
links it found, never all pairs, and the forests are joined into connected components.

The work grows with the square of the number of distinct fingerprints, in tasks of bounded
size. A text without words has fingerprint zero and is linked like any other; a null text is
empty. Rows that repeat a ``doc_id`` each get a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogue_spark.llm.components import smallest_reachable
from catalogue_spark.session import cut_lineage
from catalogue_spark.sources.tables import table

TILE = 128


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text``. Only A-Z are lower-cased."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))[:n].tolist()
    last = stops[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, last, strict=True)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, print``: the fingerprint of each row as a signed 64-bit integer."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, print bigint")


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != nodes).any():
        nodes = parent[nodes]
    return nodes


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[k]`` and ``b[k]`` for all ``k``; a parent is never larger than its child."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(parent, a, b)


def near_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``a`` and ``b`` that differ in at most ``radius`` bits, tile by tile."""
    def tiles(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        quarters = np.bitwise_count(x.view(np.uint16).reshape(-1, 4)).astype(np.int16)
        order = np.lexsort(quarters.T)
        cuts = np.arange(0, len(x), TILE)
        return order, np.minimum.reduceat(quarters[order], cuts), np.maximum.reduceat(quarters[order], cuts)

    (order_a, low_a, high_a), (order_b, low_b, high_b) = tiles(a), tiles(b)
    sorted_b = b[order_b]
    for k in range(len(low_a)):
        apart = np.maximum(np.maximum(low_a[k] - high_b, low_b - high_a[k]), 0).sum(axis=1)
        rows = (np.flatnonzero(apart <= radius)[:, None] * TILE + np.arange(TILE)).ravel()
        rows, own = rows[rows < len(b)], order_a[k * TILE : (k + 1) * TILE]
        i, j = np.nonzero(np.bitwise_count(a[own][:, None] ^ sorted_b[rows]) <= radius)
        if len(i):
            yield own[i], order_b[rows[j]]


def linked(distinct: DataFrame, radius: int, block: int) -> DataFrame:
    """Links ``(a, b)`` between the ids ``least`` of fingerprints (``print, least``) at most
    ``radius`` bits apart: a spanning forest per pair of blocks."""
    parts = max(6, -(-distinct.count() // block))
    own = F.pmod(F.xxhash64("print"), F.lit(parts))
    dealt = distinct.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        "print", "least", "own", (F.least("own", "other") * parts + F.greatest("own", "other")).alias("pair"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("least")
        prints, first = rows["print"].to_numpy().view(np.uint64), rows["own"].to_numpy() == key[0] // parts
        a, b = np.flatnonzero(first), np.flatnonzero(~first if key[0] // parts != key[0] % parts else first)
        parent = np.arange(len(rows))
        if len(a) and len(b):
            for i, j in near_pairs(prints[a], prints[b], radius):
                unite(parent, a[i], b[j])
        child = np.flatnonzero(parent != np.arange(len(rows)))
        ids = rows["least"].to_numpy()
        return pd.DataFrame({"a": ids[child], "b": ids[roots(parent, child)]})

    return dealt.groupBy("pair").applyInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, block: int = 1 << 17) -> DataFrame:
    """``doc_id, print, component_id``: the smallest id reachable over fingerprints at most
    ``radius`` bits apart. ``doc_id`` is an integer; ``block`` bounds the rows of a task."""
    prints = cut_lineage(fingerprints(docs, shingle))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").cast("bigint").alias("least")))
    reached = smallest_reachable(linked(distinct.filter("least is not null"), radius, block))
    group = (distinct.join(reached, F.col("least") == F.col("node"), "left")
             .select("print", F.coalesce("component", "least").alias("component_id")))
    return prints.join(group, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, **settings: int) -> DataFrame:
    """The documents of ``docs``, with all columns, that have the smallest id of their group.

    Rows without an id stay. Where an id is repeated, each of its texts is judged by its own
    fingerprint, and of equal texts one row stays.
    """
    groups = cut_lineage(near_duplicate_groups(docs.filter("doc_id is not null"), shingle=shingle, **settings))
    spare = groups.filter("doc_id <> component_id").select("doc_id", "print").distinct()
    repeated = cut_lineage(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
    once = docs.join(repeated, "doc_id", "left_anti").join(spare, "doc_id", "left_anti")
    texts = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    hashed = texts.withColumn("_print", fingerprint_of(shingle)("text"))
    kept = hashed.join(spare.withColumnRenamed("print", "_print"), ["doc_id", "_print"], "left_anti")
    return once.select(docs.columns).unionByName(kept.select(docs.columns))


def fingerprint_of(shingle: int) -> Callable[[str], Column]:
    """A column function for :func:`fingerprint`."""
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t or "", shingle) for t in texts), np.uint64, len(texts)).view(np.int64))

    return F.pandas_udf(measure, "bigint")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    found = near_duplicate_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
