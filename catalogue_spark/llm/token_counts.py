"""Token counts with a whole-token shortcut.

Before the job starts, every vocabulary string is encoded alone; those that come back as one
token are proven to count as one wherever they are a complete pre-token. Counting a text is
then a look-up per pre-token, and only the pre-tokens outside that list are merged.

The split pattern and clean-up are those of a lower-casing, white-space-dropping tokenizer
file. A null or empty text has no bytes and no tokens.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from catalogue_spark.llm.pretokens import Remembered, is_unusual, load, merge, tokenizer_path
from catalogue_spark.sources.tables import table

#: How the vocabulary's tokenizer splits a normalised text of plain Latin characters.
SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings that, taken as a complete pre-token, encode as exactly one token."""
    tokenizer = load(path)
    ends = [t.removesuffix("</w>") for t in tokenizer.get_vocab(with_added_tokens=False) if t.endswith("</w>")]
    plain = [t for t in ends if SPLIT.fullmatch(t) and not is_unusual(t) and t == t.lower()]
    return frozenset(t for t, e in zip(plain, tokenizer.encode_batch(plain, add_special_tokens=False), strict=True) if len(e.ids) == 1)


class TextCounter:
    """Counts the tokens of texts: one for each proven pre-token, merges for the rest."""

    def __init__(self, path: str, proven: frozenset[str]) -> None:
        self.tokenizer, self.proven = load(path), proven
        self.merged = Remembered(lambda piece: len(merge(self.tokenizer, piece)))
        self.words = Remembered(lambda word: sum(1 if p in proven else self.merged[p] for p in SPLIT.findall(word)))

    def count(self, text: str) -> int:
        if is_unusual(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        clean = text if text.isascii() else unicodedata.normalize("NFC", text)
        return sum(map(self.words.__getitem__, clean.lower().split()))  # no pre-token has white space


def count_tokens(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``."""
    proven = docs.sparkSession.sparkContext.broadcast(whole_tokens(path))  # at most the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TextCounter(path, proven.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            n = [counts.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(n, pa.int64()), pa.array([x > limit for x in n], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the lower-casing vocabulary."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
