"""Unigram encoding into vocabulary pieces, and decoding back to the exact text.

The best segmentation of a text is the one with the highest sum of piece log scores. It is
found by Viterbi search over a double-array trie of the pieces, for many words at once: the
search steps through the characters of all words of a batch together. Spaces become the
white-space marker U+2581, one more marker opens every text, and characters without a piece are
written as their UTF-8 bytes, so that decoding returns every text unchanged.

If no piece continues past the start of a word, words are independent, and each distinct word
is searched once per worker. A null text is empty: it has no pieces.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from catalogue_spark.llm.pretokens import REMEMBERED, tokenizer_path
from catalogue_spark.sources.tables import table

MARK = "▁"
#: A text is cut before each run of markers and around line ends, which no piece contains.
WORD = re.compile(f"{MARK}*[^{MARK}\n]+|\n|{MARK}+")
#: Places that the trie's builder looks at together.
STRIDE = 512


@dataclass(frozen=True)
class Trie:
    """Double-array trie: the child of node ``s`` for character code ``c`` is ``base[s] + c`` if
    ``check`` of that place is ``s``. ``piece`` holds the piece that ends there, or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    codes: dict[str, int]

    @staticmethod
    def build(pieces: dict[str, int]) -> Trie:
        codes = {c: i + 1 for i, (c, _) in enumerate(Counter(c for p in pieces for c in p).most_common())}
        room = 4 * sum(map(len, pieces)) + 4 * len(codes) + 4 * STRIDE
        base, check, piece = np.zeros(room, np.int32), np.full(room, -1, np.int32), np.full(room, -1, np.int32)
        check[0], free = 0, 1

        def place(want: np.ndarray) -> int:
            """The first base that puts all children ``want`` on unused places."""
            nonlocal free
            low, start = int(want.min()), free
            while True:
                slots = start + np.flatnonzero(check[start : start + STRIDE] < 0)
                if start == free and len(slots) < STRIDE // 8:
                    free += STRIDE  # too full to be worth another look
                slots = slots[slots > low]
                fits = slots[(check[slots[:, None] + (want - low)] < 0).all(axis=1)]
                if len(fits):
                    return int(fits[0]) - low
                start += STRIDE

        level = [(0, 0, sorted(pieces))]
        while level:
            deeper = []
            for node, depth, below in level:
                children: dict[int, list[str]] = {}
                for p in below:
                    if len(p) == depth:
                        piece[node] = pieces[p]
                    else:
                        children.setdefault(codes[p[depth]], []).append(p)
                if not children:
                    continue
                want = np.fromiter(children, np.int64)
                base[node] = at = place(want)
                check[at + want] = node
                deeper += [(at + c, depth + 1, own) for c, own in children.items()]
            level = deeper
        return Trie(base, check, piece, codes)


class PieceModel:
    """Pieces with log scores; ``byte_ids`` are the ids of the 256 byte pieces."""

    def __init__(self, pieces: dict[str, int], scores: np.ndarray, byte_ids: Sequence[int]) -> None:
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in pieces):
            raise ValueError("a piece continues past the start of a word, so words cannot be encoded alone")
        self.trie, self.scores, self.byte_ids = Trie.build(pieces), scores, list(byte_ids)
        self.unknown = float(scores.min()) - 10.0
        self.bytes_of = {i: p.replace(MARK, " ").encode() for p, i in pieces.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    def search(self, words: list[str]) -> list[list[int]]:
        """Best pieces of each word. Of equally good ways, the one whose last piece is longest."""
        trie, longest = self.trie, max(map(len, words))
        size = np.array([len(w) for w in words])
        codes = np.zeros((longest, len(words)), np.int32)
        for k, w in enumerate(words):
            codes[: len(w), k] = [trie.codes.get(c, 0) for c in w]
        best = np.full((longest + 1, len(words)), -np.inf)
        best[0] = 0.0
        came, used = np.zeros((longest + 1, len(words)), np.int32), np.full((longest + 1, len(words)), -1, np.int32)

        def offer(end: int, rows: np.ndarray, value: np.ndarray, start: int, piece: np.ndarray | int) -> None:
            better = value > best[end, rows]
            won = rows[better]
            best[end, won], came[end, won] = value[better], start
            used[end, won] = piece if isinstance(piece, int) else piece[better]

        for start in range(longest):
            rows = np.flatnonzero(size > start)
            offer(start + 1, rows, best[start, rows] + self.unknown, start, -1)
            state, at = np.zeros(len(rows), np.int32), start
            while len(rows):
                code = codes[at, rows]
                step = trie.base[state] + code
                go = (code > 0) & (trie.base[state] > 0) & (trie.check[step] == state)
                rows, state, at = rows[go], step[go], at + 1
                ends = trie.piece[state]
                full = ends >= 0
                offer(at, rows[full], best[start, rows[full]] + self.scores[ends[full]], start, ends[full])
                alive = size[rows] > at
                rows, state = rows[alive], state[alive]
        found = []
        for w, starts, pieces in zip(words, came.T.tolist(), used.T.tolist(), strict=True):
            ids, at = [], len(w)
            while at:
                if pieces[at] >= 0:
                    ids.append(pieces[at])
                else:
                    ids += [self.byte_ids[b] for b in reversed(w[starts[at]].encode())]
                at = starts[at]
            found.append(ids[::-1])
        return found

    def learn(self, words: set[str], known: dict[str, bytes]) -> None:
        """Add the pieces of ``words`` to ``known``, in batches of words of similar length."""
        todo = sorted(words, key=len)
        while todo:
            n = max(1, min(8192, 500_000 // (len(todo[-1]) + 1)))
            batch, todo = todo[-n:], todo[:-n]
            for w, ids in zip(batch, self.search(batch), strict=True):
                known[w] = np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[np.ndarray]:
        """Ids of each text. ``known`` remembers words between calls.

        A marker in the text itself is written as bytes, so that it stays apart from a space.
        """
        literal = np.array([self.byte_ids[b] for b in MARK.encode()], np.int32).tobytes()
        if len(known) > REMEMBERED:
            known.clear()
        known[""], known[MARK + "\0literal"] = b"", literal
        split = [self.words(t) for t in texts]
        self.learn(set().union(*split) - known.keys(), known)
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]

    @staticmethod
    def words(text: str) -> list[str]:
        """``text`` cut into words that are encoded alone, each with the markers before it."""
        if not text:
            return []
        first, *rest = (MARK + text.replace(MARK, "\0literal").replace(" ", MARK)).split("\0literal") if MARK in text else [MARK + text.replace(" ", MARK)]
        found = WORD.findall(first)
        for part in rest:
            found += [MARK + "\0literal", *WORD.findall(part)]
        return found

    def decode(self, ids: Sequence[int]) -> str:
        """The text that :meth:`encode` gave ``ids`` for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode(errors="replace")


def load_model(path: str) -> PieceModel:
    """Pieces of a SentencePiece model file. Its merge-order scores only rank the pieces; a
    piece's log score here follows Zipf's law over that rank."""
    file = SentencePieceProcessor(model_file=path)
    n = file.get_piece_size()
    normal = {file.id_to_piece(i): i for i in range(n) if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i))}
    scores = -np.log(np.arange(n) + 2.0)
    return PieceModel(normal, scores, [file.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, piece_ids, round_trip`` for each row; ``round_trip`` says that decoding the ids
    gave the text back."""
    shared = docs.sparkSession.sparkContext.broadcast(load_model(path))  # bounded by the vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                ids = model.encode(texts, known)
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                     pa.array([model.decode(i.tolist()) == t for i, t in zip(ids, texts, strict=True)], pa.bool_())],
                    ["doc_id", "piece_ids", "round_trip"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, piece_ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents under the byte-fallback vocabulary."""
    return encode_documents(table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
