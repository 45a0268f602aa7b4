"""Packing of tokenised documents into training windows, in order.

Documents follow each other as one stream of ids, each ended by a separator. Windows are cut
by dynamic programming over the places where a cut does least harm (document ends, sentence
ends, and evenly spaced places in sentences longer than a window). The best cuts minimise
padding plus a penalty for each cut text. Padding falls by one with every id in a window, so
the best start for a given end is the least ``cost + position`` of the last ``window``
positions, which a monotone queue keeps at hand. Window lengths that are a power of two need
no padding and are looked up directly.

Each input partition is packed by itself, block by block, in the order in which its rows come,
so nothing is shuffled and a repeated task gives the same windows. A null text is empty: its
separator still takes a place. Memory is bounded by one block or one document.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from catalogue_spark.llm.pretokens import BYTE_LETTERS, load, tokenizer_path
from catalogue_spark.sources.tables import table

#: How the byte-level vocabulary's tokenizer splits a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: More white space in a row than the splitting by ``tiktoken`` can take.
LONG_SPACE = re.compile(r"\s{100000}")
#: Costs in units of one padded place: cut at a sentence end, cut inside a sentence, each window.
SENTENCE_CUT, HARD_CUT, PER_WINDOW = 2.0, 12.0, 4.0


class TextEncoder:
    """Ids of texts under the byte-level vocabulary file ``path``. The merging is done by
    ``tiktoken``, which gives the same ids for less time."""

    def __init__(self, path: str, separator: int) -> None:
        self.library = tokenizer = load(path)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.vocabulary = {t: i for t, i in tokenizer.get_vocab().items() if t not in special}
        byte_of = {c: b for b, c in BYTE_LETTERS.items()}
        ranks = {bytes(byte_of.get(c, ord(c)) for c in t): i for t, i in self.vocabulary.items()}
        self.merges = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.last = np.array([separator], "<u4")

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` and the separator."""
        if LONG_SPACE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids + self.last.tolist(), "<u4")
        return np.concatenate((self.merges.encode_to_numpy(text, allowed_special="all"), self.last))


def choose_cuts(points: list[int], penalties: list[float], window: int) -> list[int]:
    """Indexes into ``points`` (ascending positions, the first 0, no gap over ``window``) of the
    best window ends, the last point included."""
    powers = [1 << k for k in range(4, window.bit_length()) if 1 << k <= window]
    where = {p: i for i, p in enumerate(points)}
    cost, came = [0.0] * len(points), [0] * len(points)
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, 0)])  # (cost + position, position, index), rising
    for j in range(1, len(points)):
        at = points[j]
        while queue[0][1] < at - window:
            queue.popleft()
        best, start = queue[0][0] - at + window, queue[0][2]
        for length in powers:
            i = where.get(at - length)
            if i is not None and cost[i] < best:
                best, start = cost[i], i
        cost[j] = best = best + penalties[j] + PER_WINDOW
        came[j] = start
        while queue and queue[-1][0] >= best + at:
            queue.pop()
        queue.append((best + at, at, j))
    cuts, j = [], len(points) - 1
    while j:
        cuts.append(j)
        j = came[j]
    return cuts[::-1]


def cut_points(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, window: int) -> tuple[list[int], list[float]]:
    """Positions where ``ids`` may be cut, and the penalty of each. ``ends``: document ends."""
    soft = np.flatnonzero(sentence_end[ids]) + 1
    points = np.unique(np.concatenate(([0], soft, ends)))
    gaps = np.diff(points)
    inner = [np.arange(points[i] + window // 4, points[i + 1], window // 4) for i in np.flatnonzero(gaps > window // 4)]
    hard = np.concatenate(inner) if inner else np.empty(0, np.int64)
    every = np.concatenate((points, hard))
    order = np.argsort(every, kind="stable")
    penalty = np.concatenate((np.where(np.isin(points, ends), 0.0, SENTENCE_CUT), np.full(len(hard), HARD_CUT)))
    return every[order].tolist(), penalty[order].tolist()


def pack_block(doc_ids: list, tokens: list[np.ndarray], sentence_end: np.ndarray, window: int) -> tuple[list[tuple], int]:
    """Rows ``(doc_id, start, length, ids_crc32, doc_tokens, window number, offset)`` and the
    number of windows for the documents of one block."""
    ids, ends = np.concatenate(tokens), np.cumsum([len(t) for t in tokens])
    points, penalties = cut_points(ids, ends, sentence_end, window)
    rows, doc, begin, left = [], 0, 0, 0
    cuts = choose_cuts(points, penalties, window)
    for number, right in enumerate(points[j] for j in cuts):
        at = left
        while at < right:
            upto = min(right, int(ends[doc]))
            rows.append((doc_ids[doc], at - begin, upto - at, zlib.crc32(ids[at:upto].tobytes()), len(tokens[doc]), number, at - left))
            if upto == ends[doc]:
                doc, begin = doc + 1, upto
            at = upto
        left = right
    return rows, len(cuts)


def pack_documents(docs: DataFrame, path: str, window: int = 2048, separator: int = 1, block_tokens: int = 1 << 20) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. ``start`` counts the document's ids before the piece, ``offset`` the
    window's ids before it. Windows are filled without gaps."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(path, separator)
        stop = np.zeros(encoder.merges.n_vocab, bool)
        stop[[i for t, i in encoder.vocabulary.items() if t.endswith((".", "!", "?", "Ċ"))]] = True  # the last is a line end
        first, held, names, size = TaskContext.get().partitionId() << 40, [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal first, held, names, size
            rows, n = pack_block(names, held, stop, window)
            columns = list(zip(*rows, strict=True))
            columns[5] = [first + x for x in columns[5]]
            first, held, names, size = first + n, [], [], 0
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind)] + [pa.array(c, pa.int64()) for c in columns[1:]],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        kind = None
        for batch in batches:
            kind = batch.column("doc_id").type
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                held.append(encoder.encode(text.as_py() or ""))
                names.append(name)
                size += len(held[-1])
                if size >= block_tokens:
                    yield flush()
        if held:
            yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of at most 2048 byte-level tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
