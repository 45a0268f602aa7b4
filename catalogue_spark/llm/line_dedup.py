"""Removal of lines that repeat an earlier line of the corpus, up to one changed word.

Two lines are near if one added, dropped or replaced word turns one into the other. Such lines
share either the first or the last half of their words, so lines without a partner on a half
are set aside by a filter of fixed size. The others emit a hash for every way to drop one word
(the deletion neighbourhood). Equal hashes meet in a join that keeps only the earliest line of
each hash, never all pairs, and the edit distance of each line to that earliest one is checked
on the words. Everything is DataFrame functions.

A line's place is its ``doc_id`` and position; of equal or near lines the earliest stays, and
lines are judged on the input, not on what is left. Lines of fewer than ``least_words`` words,
where one word is much of the line, only go if they are repeated exactly. Words are separated by
spaces or tabs. Blank lines stay. A null text has no lines and stays null. Rows that repeat a
whole document under the same id are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogue_spark.functions.core import let
from catalogue_spark.session import cut_lineage
from catalogue_spark.sources.tables import table

#: Lines of more words get their neighbourhood from hashes of words, not from texts put together anew.
LONG_LINE = 200


def _lines(docs: DataFrame) -> DataFrame:
    """``place`` (id, version of the text, line number), ``line`` with spaces for tabs, the hash
    of the line as it was, and its word count. Blank lines are left out."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("all_lines"))  # hashed once a text, not once a line
    return (texts.select("doc_id", "version", F.posexplode("all_lines").alias("at", "line"))
            .filter(F.ltrim("line", F.lit(" \t\r\f\v")) != "")
            .select(F.struct("doc_id", "version", "at").alias("place"), F.replace("line", F.lit("\t"), F.lit(" ")).alias("line"), F.xxhash64("line").alias("hash"))
            .withColumn("n", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1))


def _halves(lines: DataFrame, least_words: int) -> DataFrame:
    """One row per half of a line: ``front`` (first or last words) and the half's hash. A line of
    ``n`` words can have a partner of ``n`` or ``n + 1``, hence two lengths of a half if ``n`` is odd.
    A short line has one row, with its own hash."""
    half = lambda k, front: F.struct(F.lit(front).alias("front"), F.xxhash64(F.lit(front), k, F.call_function("substring_index", "line", F.lit(" "), k if front else -k)).alias("key"))
    low, high = (F.col("n") / 2).cast("int"), ((F.col("n") + 1) / 2).cast("int")
    both = F.array(half(low, True), half(low, False))
    whole = F.array(F.struct(F.lit(True).alias("front"), F.col("hash").alias("key")))
    return lines.withColumn("half", F.explode(F.when(F.col("n") < least_words, whole).when(low == high, both).otherwise(F.concat(both, F.array(half(high, True), half(high, False))))))


def _slots(key: Column, bits: int) -> tuple[Column, Column]:
    """Where ``key`` is in a filter of ``2 ** bits`` bits: number of the 64-bit word, bit in it."""
    slot = F.pmod(key, F.lit(1 << bits))
    return F.shiftright(slot, 6), slot.bitwiseAND(63).cast("int")


def _filter(keys: DataFrame, bits: int, **marks: Column) -> DataFrame:
    """A filter over column ``key``: ``word`` and, for each mark, the bits of the keys it holds for.
    It has at most ``2 ** (bits - 6)`` rows at any size of the corpus, so it can be broadcast."""
    word, bit = _slots(F.col("key"), bits)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return keys.groupBy(word.alias("word")).agg(*[F.coalesce(F.bit_or(F.when(on, one)), F.lit(0)).alias(name) for name, on in marks.items()])


def _shared_lines(docs: DataFrame, bits: int, least_words: int) -> DataFrame:
    """Distinct lines that occur again or share a half with another line: ``hash``, the ``first``
    and ``last`` place, ``front`` and ``back`` (which halves are shared) and, if any is, ``line``.

    Lines that pass the filter by chance only cost time.
    """
    halves = _halves(_lines(docs), least_words)
    seen = (halves.groupBy("half.key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.count("*").alias("times"))
            .filter("times > 1"))
    marks = _filter(seen, bits, again=F.lit(True), near=F.col("low") != F.col("high"))
    word, bit = _slots(F.col("half.key"), bits)
    near = (F.getbit("near", bit) == 1) & (F.col("n") >= least_words)
    found = halves.withColumn("word", word).join(F.broadcast(marks), "word").filter(F.getbit("again", bit) == 1).select(
        "hash", "place", F.when(near, F.col("line")).alias("line"), (near & F.col("half.front")).alias("front"), (near & ~F.col("half.front")).alias("back"))
    return (found.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.max("line").alias("line"),
                                      F.bool_or("front").alias("front"), F.bool_or("back").alias("back"))
            .filter("front or back or first <> last"))


def within_one_edit(a: Column, b: Column) -> Column:
    """True if arrays ``a`` and ``b`` differ by at most one added, dropped or replaced word."""
    def common(x: Column, y: Column) -> Column:
        first = F.array_position(F.zip_with(x, y, lambda p, q: F.coalesce(p == q, F.lit(False))), F.lit(False))
        return F.when(first == 0, F.size(x).cast("long")).otherwise(first - 1)

    longest = F.greatest(F.size(a), F.size(b))
    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= longest - 1


def _word_hashes(line: Column) -> Column:
    """A hash of all words with their positions."""
    return F.aggregate(F.transform(F.split(line, " "), lambda word, i: F.xxhash64(word, i)), F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))


def _without_each_word(line: Column, block: int = 256) -> Column:
    """For each word of a long ``line``, :func:`_word_hashes` of the line without it.

    The words before the dropped one keep their position, the others move up by one. What the
    words before it change is combined by blocks, so no text is put together anew.
    """
    combined = lambda hashes: F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))
    moved = let(F.split(line, " "), lambda words: F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, i - 1).alias("moved"), F.xxhash64(w, i).bitwiseXOR(F.xxhash64(w, i - 1)).alias("change"))))

    def each(words: Column) -> Column:
        changes, last = words["change"], F.floor((F.size(words) - 1) / block).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: combined(F.slice(changes, b * block + 1, F.lit(block))))
        before = let(blocks, lambda known: F.transform(known, lambda _, b: combined(F.slice(known, F.lit(1), b))))
        state = F.struct(changes.alias("changes"), before.alias("before"), combined(words["moved"]).alias("all"))
        return let(state, lambda s: F.transform(words, lambda w, i: s["all"].bitwiseXOR(w["moved"]).bitwiseXOR(
            F.get(s["before"], F.floor(i / block).cast("int"))).bitwiseXOR(combined(F.slice(s["changes"], i - i % block + 1, i % block)))))

    return let(moved, each)


def _unshared_half() -> Column:
    """True if word ``i`` lies outside a half that the line shares with another."""
    return (F.col("front") & (F.col("i") >= F.floor(F.col("n") / 2))) | (F.col("back") & (F.col("i") < F.ceil(F.col("n") / 2)))


def _near_lines(lines: DataFrame) -> DataFrame:
    """``hash`` of the distinct ``lines`` that are one edit away from an earlier one.

    ``rank`` numbers the lines by place, so that one integer stands for a line in every shuffle.
    """
    ranked = cut_lineage(lines.filter("front or back").orderBy("first", "hash").select(
        F.monotonically_increasing_id().alias("rank"), "hash", "line", "front", "back", F.size(F.split("line", " ")).alias("n")))
    part = lambda count: F.call_function("substring_index", "line", F.lit(" "), count)
    before, after = part(F.col("i")), part(F.col("i") + 1 - F.col("n"))
    rest = F.when(F.col("i") == 0, after).when(F.col("i") == F.col("n") - 1, before).otherwise(F.concat(before, F.lit(" "), after))
    known = F.when(F.col("n") > LONG_LINE, _without_each_word(F.col("line"))).otherwise(F.transform(F.sequence(F.lit(1), F.col("n")), lambda _: F.lit(None).cast("long")))
    dropped = (ranked.select("*", F.posexplode(known).alias("i", "known")).filter(_unshared_half())
               .select("rank", "i", F.coalesce("known", F.xxhash64(rest)).alias("rest")))
    # A whole line meets lines of one word more, and is hashed as they are.
    whole = F.when(F.col("n") < LONG_LINE, F.xxhash64("line")).otherwise(_word_hashes(F.col("line")))
    entry = lambda role, key: F.struct(F.lit(role).alias("role"), key.alias("key"))
    keys = (dropped.select("rank", F.inline(F.array(entry("replaced", F.xxhash64("i", "rest")), entry("longer", F.col("rest")))))
            .unionByName(ranked.select("rank", F.lit("shorter").alias("role"), whole.alias("key"))))
    first = lambda role: F.min(F.when(F.col("role") == role, F.col("rank"))).alias(role)
    met = (keys.groupBy("key").agg(F.min("rank").alias("low"), F.max("rank").alias("high"), first("replaced"), first("longer"), first("shorter"))
           .filter("low <> high").drop("low", "high"))
    other = F.when(F.col("role") == "replaced", F.col("replaced")).when(F.col("role") == "longer", F.col("shorter")).otherwise(F.col("longer"))
    pairs = keys.join(met, "key").select("rank", other.alias("earlier")).filter("earlier < rank").distinct()
    words = F.split("line", " ")
    return (pairs.join(ranked.select("rank", "hash", words.alias("a")), "rank").join(ranked.select(F.col("rank").alias("earlier"), words.alias("b")), "earlier")
            .filter(within_one_edit(F.col("a"), F.col("b"))).select("hash").distinct())


def remove_repeated_lines(docs: DataFrame, filter_bits: int = 24, least_words: int = 5) -> DataFrame:
    """``docs``, all columns, with repeated lines taken out of ``text``, and with nearly repeated
    ones of at least ``least_words`` words."""
    shared = cut_lineage(_shared_lines(docs, filter_bits, least_words))
    near = _near_lines(shared).withColumn("near", F.lit(True))
    fate = cut_lineage(shared.select("hash", "first", "last").join(near, "hash", "left").filter("near or first <> last")
                       .select("hash", "first", F.coalesce("near", F.lit(False)).alias("near")))
    word, bit = _slots(F.col("hash"), filter_bits)
    marks = _filter(fate.select(F.col("hash").alias("key")), filter_bits, marked=F.lit(True))
    lines = _lines(docs).select("place", "hash", word.alias("word")).join(F.broadcast(marks), "word").filter(F.getbit("marked", bit) == 1)
    gone = (lines.join(fate, "hash").filter(F.col("near") | (F.col("place") > F.col("first")))
            .groupBy(F.col("place.doc_id").alias("gone_id"), F.col("place.version").alias("gone_version")).agg(F.collect_set("place.at").alias("gone_lines")))
    kept = let(F.split(docs["text"], "\n"), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), gone["gone_lines"]), lambda i: F.get(all_lines, i)), "\n"))
    joined = docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_version"]), "left")
    text = F.when(gone["gone_lines"].isNull(), docs["text"]).otherwise(kept).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones: ``doc_id, n_lines, text``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"), "text")
