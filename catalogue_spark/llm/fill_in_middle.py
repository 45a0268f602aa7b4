"""Documents rearranged for training a model to fill in a missing middle part.

A text is cut at two line ends into prefix, middle and suffix, and written with a mark before each
part: in order prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``). The document's
id decides on the cuts and the form, so a repeated run gives the same output.

Cuts are found in an index over all line ends of the text. It stores straight segments that stay
within a bound of the true offsets, and what is missing in one byte per line. A cut after a number
of lines is read off the segment and corrected by the stored rest, which makes it exact.

A null or empty text, and one that holds a mark, stays ``plain``. A row without an id is treated
as one with an empty id. Repeated rows give equal output, an empty table none, and columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogue_spark.sources.tables import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class OffsetIndex:
    """Rising offsets by rank, as straight segments and the small rest at each rank."""

    def __init__(self, offsets: Iterable[int], bound: int = 120) -> None:
        self.first: list[int] = []  # rank at which each segment starts
        self.base: list[int] = []
        self.slope: list[float] = []
        self.rest = array("b")
        held: list[int] = []
        low, high = 0.0, float("inf")  # slopes that keep every offset of the segment within the bound
        for offset in offsets:
            if held:
                run, rise = len(held), offset - held[0]
                least, most = max(low, (rise - bound) / run), min(high, (rise + bound) / run)
                if least <= most:
                    low, high = least, most
                    held.append(offset)
                    continue
                self._close(held, low, high)
            held, low, high = [offset], 0.0, float("inf")
        if held:
            self._close(held, low, high)

    def _close(self, held: list[int], low: float, high: float) -> None:
        slope = (low + high) / 2 if len(held) > 1 else 0.0
        self.first.append(len(self.rest))
        self.base.append(held[0])
        self.slope.append(slope)
        self.rest.extend(offset - held[0] - round(slope * k) for k, offset in enumerate(held))

    def __len__(self) -> int:
        return len(self.rest)

    def __getitem__(self, rank: int) -> int:
        s = bisect_right(self.first, rank) - 1
        return self.base[s] + round(self.slope[s] * (rank - self.first[s])) + self.rest[rank]


def line_ends(text: str) -> Iterator[int]:
    """0 and the offset after each line of ``text``; the last line needs no line end."""
    yield 0
    at = text.find("\n") + 1
    while at:
        yield at
        at = text.find("\n", at) + 1
    if text and not text.endswith("\n"):
        yield len(text)


def rearranged(doc_id: int | None, text: str, rate: int, spm_rate: int, seed: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, lengths of prefix and middle, and the output for one document."""
    ends = OffsetIndex(line_ends(text))
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, use, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or use % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends) - 1, "plain", None, None, text
    a, b = sorted((ends[one % len(ends)], ends[two % len(ends)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < spm_rate:
        return len(ends) - 1, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(ends) - 1, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, rate: int = 100, spm_rate: int = 50, seed: int = 7) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for each row of ``docs``.

    ``rate`` is the percentage of documents to rearrange, ``spm_rate`` that of them which start
    with the suffix, and ``n`` the number of lines.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [rearranged(i, t.as_py() or "", rate, spm_rate, seed) for i, t in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rearrange, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an ``output`` of :func:`fill_in_middle` was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def documents_with_middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged, as digests of the output and of the text restored from it."""
    out = fill_in_middle(table(spark, data_dir, "documents"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
