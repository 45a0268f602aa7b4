"""Removal of word spans that also stand in an earlier document, by suffix automata.

A word goes if a window of ``window`` words around it, word for word, also occurs in a document
with a smaller id. An automaton of all earlier text would be as large as the corpus, so the
reference is cut into shards that a window finds by itself: among the short word groups of a
window the one with the smallest hash is its anchor, and equal windows have equal anchors. A
shard is the passages around one anchor.

1. The anchors of every document are counted; those of at least two documents are marked in a
   bit filter of fixed size, which is broadcast. A second filter marks the crowded ones, such as
   a common phrase that has other words around it each time.
2. Documents are read again, and passages around marked anchors travel to their shard. A
   passage that the same task has already seen in an earlier document is settled there, so a
   passage that very many documents share sends a row or so per task. Around crowded anchors
   every window is a passage and a shard of its own.
3. A shard is read in order of the ids. Each passage is streamed through the suffix automaton
   of the ones before it for matching statistics; places where the longest match reaches the
   window length are covered. A shard's memory is its distinct passages, of which there are no
   more than an anchor may have before it counts as crowded.
4. The spans of a document meet its text, and the covered words are taken out.

Words are compared by 32-bit hashes, all ``window`` of them in a row. A null text is empty; rows
without an id are neither changed nor a reference; texts that share an id are no reference for
each other, and each has its own spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogue_spark.llm.pretokens import Remembered
from catalogue_spark.sources.tables import table

#: Words in an anchor.
GROUP = 5
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return text.encode().split()


def text_hash(text: str) -> int:
    """What Spark's ``xxhash64`` gives for ``text``."""
    unsigned = xxhash.xxh64_intdigest(text.encode(), 42)
    return unsigned - (unsigned >> 63 << 64)


def new_memory() -> Remembered:
    return Remembered(lambda word: xxhash.xxh64_intdigest(word))


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of consecutive windows: their hash, and the first and last window start of each."""
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    n = len(hashes) - GROUP + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(GROUP):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + hashes[k : k + n]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
    mixed ^= mixed >> np.uint64(32)
    view = np.lib.stride_tricks.sliding_window_view(mixed, window - GROUP + 1)
    at = np.arange(len(view)) + view.argmin(axis=1)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return mixed[at[first]].view(np.int64), first, np.concatenate((first[1:], [len(at)])) - 1


class SuffixAutomaton:
    """All substrings of the passages added so far."""

    def __init__(self) -> None:
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _clone(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter strings that reach it by ``word`` from ``state``."""
        copy = len(self.step)
        self.step.append(dict(self.step[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, passage: list[int]) -> None:
        last = 0
        for word in passage:
            known = self.step[last].get(word)
            if known is not None:
                last = known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
                continue
            state, new = last, len(self.step)
            self.step.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            while state >= 0 and word not in self.step[state]:
                self.step[state][word] = new
                state = self.link[state]
            if state >= 0:
                target = self.step[state][word]
                self.link[new] = target if self.length[target] == self.length[state] + 1 else self._clone(state, word, target)
            last = new

    def matches(self, passage: list[int]) -> list[int]:
        """For each place of ``passage``, the length of the longest known string that ends there."""
        found, state, size = [], 0, 0
        for word in passage:
            while state and word not in self.step[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.step[state]:
                state, size = self.step[state][word], size + 1
            found.append(size)
        return found


class Shard:
    """The passages around one anchor, offered in order of their documents."""

    def __init__(self) -> None:
        self.known: set[bytes] = set()
        self.late: list[bytes] = []  # of the current document, no reference for itself
        self.automaton: SuffixAutomaton | None = None
        self.unread: list[bytes] = []
        self.doc = None

    def covered(self, doc: int, passage: bytes, window: int) -> list[int]:
        """Starts of the windows of ``passage`` that an earlier document has."""
        if doc != self.doc:
            fresh = [p for p in self.late if p not in self.known]
            self.known.update(fresh)
            self.unread += fresh
            self.doc, self.late = doc, []
        if passage in self.known:
            return list(range(len(passage) // 4 - window + 1))
        self.late.append(passage)
        if not self.known:
            return []
        self.automaton = self.automaton or SuffixAutomaton()
        for p in self.unread:
            self.automaton.add(np.frombuffer(p, np.uint32).tolist())
        self.unread = []
        sizes = self.automaton.matches(np.frombuffer(passage, np.uint32).tolist())
        return [end - window + 1 for end, size in enumerate(sizes) if size >= window]


def shared_anchors(docs: DataFrame, window: int, filter_bits: int, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filters, as 64-bit words: a bit for each anchor that two documents have, and for each
    that occurs more than ``crowd`` times."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = new_memory()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = (words_of(t.as_py() or "") for t in part.column("text"))
                found = [np.unique(anchors(np.fromiter(map(memory.__getitem__, w), np.uint64, len(w)), window)[0], return_counts=True) for w in texts]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f for f, _ in found])), pa.array(np.repeat(part.column("doc_id").to_numpy(), [len(f) for f, _ in found])),
                                                  pa.array(np.concatenate([n for _, n in found]).astype(np.int64))], ["anchor", "doc", "times"])

    twice = (docs.mapInArrow(emit, "anchor bigint, doc bigint, times bigint").groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.sum("times").alias("times"))
             .filter("low < high").select(F.pmod("anchor", F.lit(1 << filter_bits)).alias("slot"), "times"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63).cast("int"))
    bits = twice.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(bit).alias("shared"), F.coalesce(F.bit_or(F.when(F.col("times") > crowd, bit)), F.lit(0).cast("long")).alias("crowded")).toArrow()
    filters = np.zeros((2, 1 << (filter_bits - 6)), np.int64)
    for row, name in zip(filters, ("shared", "crowded")):
        row[bits["word"].to_numpy()] = bits[name].to_numpy()
    return filters[0].view(np.uint64), filters[1].view(np.uint64)


def dealt_passages(docs: DataFrame, window: int, filter_bits: int = 26, remembered: int = 200_000, crowd: int = 5_000) -> DataFrame:
    """``anchor, doc, copy, first, last, passage``: the passages of ``docs`` with their shard, and
    with no ``passage`` the spans that are settled already. ``copy`` is the hash of the text."""
    marked = docs.sparkSession.sparkContext.broadcast(shared_anchors(docs, window, filter_bits, crowd))
    schema = "anchor bigint, doc bigint, copy bigint, first int, last int, passage binary"

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, seen, (bits, crowded) = new_memory(), {}, marked.value
        mask = np.int64((1 << filter_bits) - 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                    whole = text.as_py() or ""
                    words, copy = words_of(whole), text_hash(whole)
                    hashes = np.fromiter(map(memory.__getitem__, words), np.uint64, len(words))
                    keys, first, last = anchors(hashes, window)
                    slot = (keys & mask).view(np.uint64)
                    kept = np.flatnonzero((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
                    split = (crowded[slot[kept] >> np.uint64(6)] >> (slot[kept] & np.uint64(63))) & np.uint64(1)
                    short = hashes.astype(np.uint32).tobytes()
                    for key, a, b, apart in zip(keys[kept].tolist(), first[kept].tolist(), last[kept].tolist(), split.tolist(), strict=True):
                        passage = short[4 * a : 4 * (b + window)]
                        before = seen.setdefault(passage, doc)
                        if before < doc:
                            rows.append((doc, doc, copy, a, b + window - 1, None))  # settled; dealt by document
                            continue
                        seen[passage] = doc
                        if not apart:
                            rows.append((key, doc, copy, a, b + window - 1, passage))
                            continue
                        for at_word in range(a, b + 1):
                            one = short[4 * at_word : 4 * (at_word + window)]
                            if seen.setdefault(one, doc) < doc:
                                rows.append((doc, doc, copy, at_word, at_word + window - 1, None))
                            else:
                                seen[one] = doc
                                rows.append((xxhash.xxh64_intdigest(one) - (1 << 63), doc, copy, at_word, at_word + window - 1, one))
                    if len(seen) > remembered:
                        seen.clear()
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=kinds) if rows else pa.RecordBatch.from_pylist([], schema=kinds)

    names = ["anchor", "doc", "copy", "first", "last", "passage"]
    kinds = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("copy", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("passage", pa.binary())])
    return docs.mapInArrow(passages, schema)


def covered_spans(docs: DataFrame, window: int = 13, **settings: int) -> DataFrame:
    """``doc, copy, first, last``: word positions of ``docs`` that earlier documents share."""
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    names = ["anchor", "doc", "copy", "first", "last", "passage"]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, shard = None, Shard()
        for batch in batches:
            out: list[tuple[int, int, int, int]] = []
            for key, doc, copy, first, last, passage in zip(*(batch.column(n).to_pylist() for n in names), strict=True):
                if passage is None:
                    out.append((doc, copy, first, last))
                    continue
                if key != anchor:
                    anchor, shard = key, Shard()
                starts = shard.covered(doc, passage, window)
                if starts and starts[-1] - starts[0] == len(starts) - 1:
                    out.append((doc, copy, first + starts[0], first + starts[-1] + window - 1))
                else:
                    out += [(doc, copy, first + s, first + s + window - 1) for s in starts]
            columns = zip(*out, strict=True) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc", "copy", "first", "last"])

    return (dealt_passages(docs, window, **settings).repartition("anchor").sortWithinPartitions("anchor", "doc")
            .mapInArrow(match, "doc bigint, copy bigint, first int, last int"))


def remove_shared_passages(docs: DataFrame, window: int = 13, **settings: int) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept`` for each row; ``kept`` is the text that
    is left, its words joined by single spaces."""
    spans = covered_spans(docs, window, **settings).groupBy("doc", "copy").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = words_of(text.as_py() or "")
                kept, at = [], 0
                for s in spans.as_py() or ():
                    if s["first"] > at:
                        kept += words[at : s["first"]]
                    at = max(at, s["last"] + 1)
                left = b" ".join(kept + words[at:])
                rows.append((len(words), len(words) - len(kept) - len(words[at:]), hashlib.sha256(left).hexdigest(), left.decode()))
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True))],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    same = (F.col("doc_id") == F.col("doc")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("copy"))
    joined = docs.select("doc_id", "text").join(spans, same, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_sha256 string, kept string")


def documents_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 13 words or more that earlier ones have."""
    return remove_shared_passages(table(spark, data_dir, "documents")).drop("kept")
