"""I-Match fingerprints: hashes of a document's informative terms under many random lexicons.

A term counts if its inverse document frequency lies in a band, which leaves out words that
most texts have. A random lexicon is a share of all terms, chosen by their hash; the sorted
distinct terms that a document has in it make one signature. Lexicons come in ``LEVELS`` sizes,
each a quarter of the one before, so that texts of any length have some with few of their
terms: those still agree after a part of the text has changed. A fingerprint is the list of
signatures, and the likeness of two is the share of lexicons, used by either, whose signatures
agree. Everything is DataFrame functions.

Document frequencies are counted by hash bucket, so their table has a fixed size, and over
distinct texts, so that copies do not make their own terms common. A text without any term in
the band is described by all its terms, and so is, for that comparison, what it is compared
with. Equal texts have equal fingerprints. A null or empty text has no terms and an empty
fingerprint; two of those have likeness 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalogue_spark.functions.core import let
from catalogue_spark.session import cut_lineage
from catalogue_spark.sources.tables import table

SPACE = r"[\x20\x09-\x0D]+"
LEVELS, CELLS = 7, 32
#: Buckets of the document-frequency table, as a power of two.
BUCKET_BITS = 18


def terms(text: Column) -> Column:
    """Hashes of the distinct words of ``text``."""
    return F.array_distinct(F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != ""), lambda w: F.xxhash64(w)))


def bucket(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - BUCKET_BITS).cast("int")


def common_terms(docs: DataFrame, least_idf: float = 3.0, greatest_idf: float = 30.0, filter_bits: int = 24) -> Column:
    """The buckets outside the band, as a constant bit array of fixed size.

    Texts that occur more than once are marked in a filter of ``2 ** filter_bits`` bits. Only
    their terms are told apart by text; a text marked by chance only costs time.
    """
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(63).cast("int"))
    word = F.shiftright(F.pmod("copy", F.lit(1 << filter_bits)), 6)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("copy", F.xxhash64("text"))
    marks = cut_lineage(texts.groupBy("copy").agg(F.count("*").alias("times")).groupBy(word.alias("word"))
                        .agg(F.count("*").alias("n"), F.bit_or(F.when(F.col("times") > 1, bit(F.col("copy")))).alias("copied")))
    n_texts = marks.agg(F.sum("n")).first()[0] or 1
    copied = F.getbit("copied", F.col("copy").bitwiseAND(63).cast("int")) == 1
    seen = (texts.withColumn("word", word).join(F.broadcast(marks.filter("copied is not null").select("word", "copied")), "word", "left")
            .select(F.when(copied, F.col("copy")).alias("copy"), F.explode(F.array_distinct(F.transform(terms(F.col("text")), bucket))).alias("bucket"))
            .groupBy("bucket", "copy").agg(F.count("*").alias("times"))
            .groupBy("bucket").agg(F.sum(F.when(F.col("copy").isNull(), F.col("times")).otherwise(1)).alias("df")))
    idf = F.log(F.lit(n_texts) / F.col("df"))
    out = (seen.filter(~idf.between(least_idf, greatest_idf)).groupBy(F.shiftright("bucket", 6).alias("at"))
           .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bucket").bitwiseAND(63))).alias("bits")).collect())
    words = dict.fromkeys(range(1 << (BUCKET_BITS - 6)), 0) | {r["at"]: r["bits"] for r in out}
    return F.split(F.lit(",".join(map(str, words.values()))), ",").cast("array<bigint>")


def fingerprint(text: Column, common: Column | None = None) -> Column:
    """Signatures of ``text`` as an array of ``lexicon * 65536 + 16 bits of hash``, by lexicon.
    They cover the terms outside the buckets ``common``, or all terms."""
    def informative(t: Column) -> Column:
        return let(bucket(t), lambda b: F.getbit(F.get(common, F.shiftright(b, 6)), b.bitwiseAND(63)) == 0)

    low = F.lit((1 << 48) - 1)

    def in_lexicons(t: Column) -> Column:
        """``t`` once for each level that has it, with the lexicon's number above 48 bits of hash."""
        cell = F.shiftright(t, 20).bitwiseAND(CELLS - 1)
        rare = F.filter(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda k: t.bitwiseAND((F.pow(F.lit(4.0), k) - 1).cast("long")) == 0)
        return F.transform(rare, lambda k: (k * CELLS + cell) * F.lit(1 << 48) + F.xxhash64(t).bitwiseAND(low))

    def add(state: Column, x: Column) -> Column:
        lexicon = F.shiftright(x, 48)
        return F.when(lexicon == state["lexicon"], F.struct(state["done"].alias("done"), lexicon.alias("lexicon"), F.xxhash64(state["hash"], x).alias("hash"))).otherwise(
            F.struct(close(state).alias("done"), lexicon.alias("lexicon"), F.xxhash64(x).alias("hash")))

    def close(state: Column) -> Column:
        return F.when(state["lexicon"] < 0, state["done"]).otherwise(
            F.concat(state["done"], F.array(state["lexicon"] * 65536 + state["hash"].bitwiseAND(65535))))

    start = F.struct(F.array().cast("array<bigint>").alias("done"), F.lit(-1).cast("long").alias("lexicon"), F.lit(0).cast("long").alias("hash"))
    chosen = terms(text) if common is None else F.filter(terms(text), informative)
    return F.aggregate(F.sort_array(F.flatten(F.transform(chosen, in_lexicons))), start, add, close)


def likeness(a: Column, b: Column) -> Column:
    """Share of the lexicons used by either fingerprint whose signatures agree."""
    lexicons = lambda x: F.transform(x, lambda s: F.shiftright(s, 16))
    used = F.size(F.array_union(lexicons(a), lexicons(b)))
    return F.when(used == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / used)


def written(prints: Column) -> Column:
    """A fingerprint as text: six hexadecimal digits for each signature."""
    return F.array_join(F.transform(prints, lambda s: F.lpad(F.lower(F.hex(s)), 6, "0")), "")


def range_bounds(rows: DataFrame, groups: int, per_group: int = 20) -> list[int]:
    """Ids that cut ``rows`` into about ``groups`` ranges of similar numbers of rows, from a sample
    of about ``per_group`` ids for each. They decide how the work is split, not what comes out."""
    ids = rows.select(F.col("doc_id").cast("bigint").alias("doc_id")).filter("doc_id is not null")
    share = min(groups * per_group / max(ids.count(), 1), 1.0)
    drawn = ids.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct().toArrow()["doc_id"].to_numpy()
    return sorted(set(np.sort(drawn)[np.linspace(0, len(drawn), groups, endpoint=False, dtype=int)[1:]].tolist())) if len(drawn) else []


def range_of(value: Column, bounds: list[int]) -> Column:
    """The number of ``bounds`` up to ``value``, by binary search; 0 for null."""
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= value, at + step).otherwise(at)) if bounds else F.lit(0)


def with_next(rows: DataFrame, fields: list[str], group_size: int = 500, most_groups: int = 20_000) -> DataFrame:
    """``rows`` with ``next_<field>`` from the row with the next larger ``doc_id``; the last row is
    followed by the first. Rows that share an id follow each other by the first of ``fields``.
    Rows without an id come first.

    Ids are cut into ranges, at most ``most_groups``, that are sorted side by side. The first row
    of each range is copied to the range before it, so every text is moved once.
    """
    groups = min(max(rows.count() // group_size, 1), most_groups)
    placed = rows.withColumn("range", range_of(F.col("doc_id"), range_bounds(rows, groups)))
    firsts = [(r["range"], r["first"]) for r in placed.groupBy("range").agg(F.min("doc_id").alias("first")).orderBy("range").collect()]
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts) if first is not None}
    copies = F.broadcast(rows.sparkSession.createDataFrame(list(before.items()), "first_id bigint, before bigint"))
    own = F.struct(F.lit(False).alias("copy"), F.col("range").cast("bigint").alias("range"))
    both = (placed.join(copies, F.col("doc_id") == F.col("first_id"), "left")
            .withColumn("place", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(
                F.array(own, F.struct(F.lit(True).alias("copy"), F.col("before").alias("range")))))))
    order = Window.partitionBy("place.range").orderBy("place.copy", "doc_id", fields[0])
    return (both.select("*", *[F.lead(f).over(order).alias(f"next_{f}") for f in fields]).filter(~F.col("place.copy"))
            .select(*rows.columns, *[f"next_{f}" for f in fields]))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose second half is taken from the
    start of the next document, and their likeness to each other and to the next document."""
    common = common_terms(docs)
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(whole.withColumn("prints", fingerprint(F.col("text"), common)), ["text", "prints"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)))
    found = edited.withColumn("edited_prints", fingerprint(F.col("edited"), common))

    def described(name: str) -> Column:
        prints = F.col(f"{name}prints")
        return F.when(F.size(prints) == 0, fingerprint(F.col(texts[name]))).otherwise(prints)

    def alike(name: str) -> Column:
        """Likeness of the document to another text, over all terms if either has none in the band."""
        own, other = F.col("prints"), F.col(f"{name}prints")
        return F.when((F.size(own) == 0) | (F.size(other) == 0), likeness(fingerprint(F.col("text")), fingerprint(F.col(texts[name])))).otherwise(likeness(own, other))

    texts = {"": "text", "edited_": "edited", "next_": "next_text"}
    return found.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        written(described("")).alias("fingerprint"), written(described("edited_")).alias("edited_fingerprint"),
                        alike("edited_").alias("near_edited"), alike("next_").alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return compare_with_edits(table(spark, data_dir, "documents"))
