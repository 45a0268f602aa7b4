"""Personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers that are written in full. A
random field over the tokens with a digit or an "@" adds the ones that patterns miss, such as a
later mention of a phone number without its country code. Its potentials look at a token's
shape, at the label of the token beside it, and, along skip links, at the labels of earlier
equal or similar tokens of the document, however far away. Loopy message passing over all
links makes the labels of such tokens agree.

The field is trained on about ``sample`` documents that hold a digit or "@", of any length, with
the labels that the patterns give; only their tokens' features leave the executors. Links join a token to the previous similar one, so their number grows
with the text. All documents of a batch are one graph of separate parts. A null text is empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogue_spark.sources.tables import table

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: What can stand before the "@" of an e-mail address, and the rest of one.
MAILBOX = "".join(map(chr, range(ord("a"), ord("z") + 1)))
MAILBOX += MAILBOX.upper() + "0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Where a token of interest begins to be recognisable.
SIGN = re.compile(r"[0-9@]")
TOKEN_END = re.compile(r"[\x20\x09-\x0D]|$")
SPACE = "\t\n\x0b\x0c\r "
#: Characters of the longest number that the field puts together from several tokens.
LONGEST = 24
TRIM = "\"'.,;:!?()[]{}<>=#*$%&|"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Check-digit test of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def holds(kind: str, found: str) -> bool:
    """True if a match of the pattern of ``kind`` is one."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def mail_spans(text: str) -> Iterator[Span]:
    """E-mail addresses, read from each "@" to both sides, so that long words cost no more than others."""
    begin, at = 0, text.find("@")
    while at >= 0:
        start, host = begin + len(text[begin:at].rstrip(MAILBOX)), MAIL_HOST.match(text, at)
        begin = at + 1
        if start < at and host:
            begin = host.end()
            yield "email", start, begin
        at = text.find("@", begin)


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of all pattern matches that hold, by kind and start."""
    if not SIGN.search(text):
        return []
    return [*mail_spans(text), *((kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() if kind != "phone" or "+" in text
                                 for m in pattern.finditer(text) if holds(kind, m.group()))]


TOKEN_PARTS = ["features", "labels", "chain", "skip"]


@dataclass
class Tokens:
    """The tokens of interest of several texts, as one graph."""

    doc: list[int]
    start: list[int]
    end: list[int]
    features: np.ndarray
    labels: np.ndarray  # 0: none, else 1 + place in KINDS, as the patterns say
    chain: np.ndarray  # pairs of neighbouring tokens
    skip: np.ndarray  # pairs of similar tokens


def shape(word: str) -> list[float]:
    """What the field sees of a token: its signs, and the number and grouping of its digits."""
    groups = re.findall("[0-9]+", word)
    n, letters = sum(map(len, groups)), any(c.isalpha() for c in word)
    dots, at = word.count("."), "@" in word
    return [1.0, at, at and dots > 0, word[:1] == "+", "(" in word or ")" in word, "-" in word, letters, n == 0, 0 < n <= 2, 2 < n <= 4,
            4 < n <= 8, 8 < n < 13, 13 <= n <= 19, n > 19, 13 <= n <= 19 and not letters and luhn("".join(groups)),
            len(groups) == 4 and dots >= 3 and not letters, len(groups) == 2 and "-" in word and not letters, len(groups)]


def read_tokens(texts: list[str], spans: list[list[Span]]) -> Tokens:
    doc, start, end, rows, labels, chain, skip = [], [], [], [], [], [], []
    for k, text in enumerate(texts):
        last: dict[str, int] = {}
        at, known = 0, sorted(spans[k], key=lambda s: s[1])
        while m := SIGN.search(text, at):
            left = m.start()
            while left > at and text[left - 1] not in SPACE:
                left -= 1
            at = TOKEN_END.search(text, m.end()).start()
            word = text[left:at]
            inner = word.strip(TRIM) or word
            left += word.index(inner)
            right, me = left + len(inner), len(doc)
            if me and doc[-1] == k and left - end[-1] <= 3:
                chain.append((me - 1, me))
            digits = re.sub("[^0-9]", "", inner)
            for name in {inner.lower(), digits[-7:] if len(digits) >= 7 else inner.lower()}:
                if name in last:
                    skip.append((last[name], me))
                last[name] = me
            while known and known[0][2] <= left:
                known.pop(0)
            labels.append(1 + KINDS.index(known[0][0]) if known and known[0][1] < right else 0)
            doc.append(k), start.append(left), end.append(right), rows.append(shape(inner))
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return Tokens(doc, start, end, np.array(rows, float).reshape(len(doc), len(shape("1"))), np.array(labels, np.int64), pairs(chain), pairs(skip))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SkipChainField:
    """Log potentials: ``unary`` by feature and label, ``chain`` and ``skip`` by label pair."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @staticmethod
    def fit(tokens: Tokens, steps: int = 300, rate: float = 0.5, ridge: float = 1e-4) -> SkipChainField:
        """Maximum pseudo-likelihood: each label given its neighbours' labels."""
        size = len(KINDS) + 1
        one = np.eye(size)[tokens.labels]
        before, after, alike = np.zeros_like(one), np.zeros_like(one), np.zeros_like(one)
        for seen, target, source in ((before, tokens.chain[:, 1], tokens.chain[:, 0]), (after, tokens.chain[:, 0], tokens.chain[:, 1]),
                                     (alike, tokens.skip[:, 1], tokens.skip[:, 0]), (alike, tokens.skip[:, 0], tokens.skip[:, 1])):
            np.add.at(seen, target, one[source])
        unary, chain, skip = np.zeros((tokens.features.shape[1], size)), np.zeros((size, size)), np.eye(size)
        n = max(len(one), 1)
        for _ in range(steps):
            rest = (one - softmax(tokens.features @ unary + before @ chain + after @ chain.T + alike @ skip)) / n
            pull = alike.T @ rest
            unary += rate * (tokens.features.T @ rest - ridge * unary)
            chain += rate * (before.T @ rest + rest.T @ after - ridge * chain)
            skip += rate * ((pull + pull.T) / 2 - ridge * skip)
        return SkipChainField(unary, chain, skip)

    def marginals(self, tokens: Tokens, rounds: int = 12, damping: float = 0.5) -> np.ndarray:
        """Label probabilities of each token by loopy message passing. Labels that the patterns
        found are evidence."""
        own = tokens.features @ self.unary
        own = np.where((tokens.labels > 0)[:, None], np.where(np.eye(own.shape[1])[tokens.labels] > 0, 0.0, -30.0), own)
        source = np.concatenate((tokens.chain[:, 0], tokens.chain[:, 1], tokens.skip[:, 0], tokens.skip[:, 1]))
        target = np.concatenate((tokens.chain[:, 1], tokens.chain[:, 0], tokens.skip[:, 1], tokens.skip[:, 0]))
        c, s = len(tokens.chain), len(tokens.skip)
        parts = ((slice(0, c), np.exp(self.chain)), (slice(c, 2 * c), np.exp(self.chain.T)), (slice(2 * c, None), np.exp(self.skip)))
        back = np.concatenate((np.arange(c, 2 * c), np.arange(c), np.arange(2 * c + s, 2 * c + 2 * s), np.arange(2 * c, 2 * c + s)))
        sent = np.zeros((len(source), own.shape[1]))  # log messages
        for _ in range(rounds if len(source) else 0):
            belief = own.copy()
            np.add.at(belief, target, sent)
            out = softmax(belief[source] - sent[back])
            for part, potential in parts:
                out[part] = out[part] @ potential
            sent = damping * sent + (1 - damping) * np.log(out / out.sum(axis=1, keepdims=True))
        np.add.at(own, target, sent)
        return softmax(own)


def all_spans(texts: list[str], field: SkipChainField, least: float = 0.9) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans of each text, and the same with those that the field adds."""
    base = [pattern_spans(t) for t in texts]
    tokens = read_tokens(texts, base)
    every = [list(s) for s in base]
    if tokens.doc:
        chance = field.marginals(tokens)
        label = np.where(chance[:, 1:].max(axis=1) >= least, 1 + chance[:, 1:].argmax(axis=1), 0)
        previous = -1
        for t in np.flatnonzero((label > 0) & (tokens.labels == 0)).tolist():
            doc, kind = tokens.doc[t], KINDS[label[t] - 1]
            start = tokens.start[t]
            if t and previous == t - 1 and tokens.doc[t - 1] == doc and label[t - 1] == label[t] and tokens.end[t] - every[doc][-1][1] <= LONGEST:
                start = every[doc].pop()[1]  # one entity of several tokens
            every[doc].append((kind, start, tokens.end[t]))
            previous = t
    return base, [sorted(s, key=lambda x: (KINDS.index(x[0]), x[1], x[2])) for s in every]


def learn_field(docs: DataFrame, sample: int = 3000) -> SkipChainField:
    """Fit the field on about ``sample`` of the documents that hold a digit or "@", or on all if
    there are fewer.

    Documents are drawn by a hash of id and text, so no text is sorted or sent to the driver.
    """
    signed = docs.filter(F.col("text").rlike("[0-9@]"))
    share = min(sample / max(signed.count(), 1), 1.0)
    drawn = signed.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                tokens = read_tokens([text.as_py()], [pattern_spans(text.as_py())])
                arrays = (tokens.features.astype(np.float32), tokens.labels, tokens.chain, tokens.skip)
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()]) for a in arrays], TOKEN_PARTS)

    found = drawn.select("text").mapInArrow(read, ", ".join(f"{part} binary" for part in TOKEN_PARTS)).toArrow().to_pylist()
    features = [np.frombuffer(r["features"], np.float32).reshape(-1, len(shape("1"))) for r in found]
    first = np.cumsum([0, *map(len, features)])
    links = {part: np.concatenate([np.empty((0, 2), np.int64), *(np.frombuffer(r[part], np.int64).reshape(-1, 2) + n for r, n in zip(found, first))]) for part in TOKEN_PARTS[2:]}
    labels = np.concatenate([np.empty(0, np.int64), *(np.frombuffer(r["labels"], np.int64) for r in found)])
    return SkipChainField.fit(Tokens([], [], [], np.concatenate([np.empty((0, len(shape("1")))), *features]), labels, **links))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def in_parts(texts: list[str], most: int = 1 << 20) -> Iterator[list[str]]:
    """``texts`` in lists of at most ``most`` characters, or of one text."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the number of pattern spans of each kind, the SHA-256 of
    their list, and ``spans`` with those added by the field. Offsets count code points."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for part in in_parts([t.as_py() or "" for t in batch.column("text")]) for row in zip(*all_spans(part, field), strict=True)]
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in rows], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array([hashlib.sha256(written(base).encode()).hexdigest() for base, _ in rows], pa.string()),
                 pa.array([written(every) for _, every in rows], pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping ones become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null texts stay null."""
    def hide(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            every = [s for part in in_parts([t or "" for t in batch]) for s in all_spans(part, field)[1]]
            yield pd.Series([None if t is None else mask(t, s) for t, s in zip(batch, every, strict=True)], dtype=object)

    return docs.withColumn("text", F.pandas_udf(hide, "string")("text"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    docs = table(spark, data_dir, "documents")
    return find_personal_data(docs, learn_field(docs))
