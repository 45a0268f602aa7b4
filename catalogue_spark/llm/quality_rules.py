"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document when one of its rates exceeds a cutoff. Cutoffs are only used if an
exact binomial test on the labelled good documents of the same stratum (language) shows that
all rules together reject at most ``max_false_rejection`` of them. The cutoffs are tightened
step by step, in an order that does not depend on the good documents, up to the first failed
test. Such a sequence needs no correction for its length, so each test runs at ``error / number
of strata``. Everything is DataFrame functions.

Defined results: a null text has no words and fails the base rule; a null language is its own
stratum; a stratum with too few labelled documents certifies no cutoff and rejects nothing
beyond the base rule; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalogue_spark.functions.core import let
from catalogue_spark.session import cut_lineage
from catalogue_spark.sources.tables import table

SPACE = r"[\x20\x09-\x0D]+"

#: Cutoffs tried for each rate; a document is rejected above the chosen one.
GRID = {
    "symbol_rate": [0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0],
    "dup_line_rate": [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
    "repeat_word_rate": [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5],
    "capital_rate": [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
    "word_length": [6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0, 50.0],
}


def repeat_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more in ``words``.

    A window's hash and its position share one long, so that a plain sort brings equal
    windows together; the position takes as many low bits as the text needs.
    """
    def count(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w))).cast("int")
        return let(F.struct(bits.alias("bits"), F.call_function("shiftleft", F.lit(-1).cast("long"), bits).alias("mask")),
                   lambda b: windows(w, b["bits"], b["mask"]))

    def windows(w: Column, bits: Column, mask: Column) -> Column:
        codes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
            F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(mask).bitwiseOR(i.cast("long")))
        return let(F.sort_array(codes), lambda s: covered(F.sort_array(F.transform(F.filter(s, lambda x, k: same(
            x, F.get(s, k + 1), mask) | same(x, F.get(s, k - 1), mask)), lambda x: x.bitwiseAND(F.bitwise_not(mask))))))

    def same(x: Column, y: Column, mask: Column) -> Column:
        return F.coalesce(x.bitwiseXOR(y).bitwiseAND(mask) == 0, F.lit(False))

    def covered(starts: Column) -> Column:
        return F.aggregate(starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("at")),
                           lambda a, p: F.struct((a["n"] + F.least(F.lit(3).cast("long"), p - a["at"])).alias("n"), p.alias("at")))["n"]

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(words, count))


def text_statistics(text: Column) -> Column:
    """Struct of counts: words, characters in words, symbols, repeated lines and words, lines
    with a word, and capital letters."""
    whole = F.coalesce(text, F.lit(""))

    def measure(w: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return let(lines, lambda rows: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
            repeat_words(w).alias("n_repeat_words"),
            F.size(rows).cast("long").alias("n_lines"),
            F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals")))

    return let(F.filter(F.split(whole, SPACE), lambda x: x != ""), measure)


def rates(s: Column) -> dict[str, Column]:
    """The rates that the rules look at, 0 for a text without words."""
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return {
        "symbol_rate": share(s["n_symbols"], s["n_words"]),
        "dup_line_rate": share(s["n_dup_lines"], s["n_lines"]),
        "repeat_word_rate": share(s["n_repeat_words"], s["n_words"]),
        "capital_rate": share(s["n_capitals"], s["word_chars"]),
        "word_length": share(s["word_chars"], s["n_words"]),
    }


def base_failed(s: Column) -> Column:
    """Too short, or more than half of it repeats itself."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Exact P(X <= k) for X ~ Binomial(n, p), summed in logarithms."""
    first = n * F.log1p(F.lit(-p))
    step = F.log(F.lit(p / (1 - p)))
    add = lambda a, b: F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))
    total = F.aggregate(F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
                        F.struct(first.alias("term"), first.alias("sum")),
                        lambda a, i: let(a["term"] + F.log((n - i + 1) / i) + step,
                                         lambda t: F.struct(t.alias("term"), add(a["sum"], t).alias("sum"))))
    return F.exp(total["sum"])


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum and rule that the test allows: ``stratum, rule, cutoff``.

    ``labelled`` has ``stratum``, ``good`` (boolean) and the columns of :func:`rates`. A step
    brings one rule to its next lower cutoff, from the loosest cutoffs of all rules to the
    strictest; steps that catch no further bad document are left out. Among the allowed steps
    the one with the most rejected bad less rejected good documents wins, and of equal ones the
    first.
    """
    order = [(rule, cutoff) for level in zip(*(reversed(cuts) for cuts in GRID.values()), strict=True) for rule, cutoff in zip(GRID, level, strict=True)]
    steps = F.array(*[F.struct(F.lit(k).alias("step"), F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff")) for k, (rule, cutoff) in enumerate(order)])
    over = F.filter(F.array(*[F.when(F.col(rule) > cutoff, F.lit(k)) for k, (rule, cutoff) in enumerate(order)]), lambda k: k.isNotNull())
    # few distinct rows are left, however many documents are labelled
    counted = labelled.select("stratum", "good", over.alias("over")).groupBy("stratum", "good", "over").agg(F.count("*").alias("docs"))
    strata = (counted.groupBy("stratum").agg(
        F.coalesce(F.sum(F.when(F.col("good"), F.col("docs"))), F.lit(0)).alias("n"),
        F.array_sort(F.collect_set(F.when(~F.col("good"), F.array_min("over")))).alias("used")))
    tests = max(strata.count(), 1)
    first = counted.join(strata, "stratum").select("stratum", "n", "used", "good", "docs", F.array_min(F.array_intersect("over", "used")).alias("first"))
    upto = lambda good: F.coalesce(F.sum(F.when((F.col("good") == good) & (F.col("first") <= F.col("step")), F.col("docs"))), F.lit(0))
    # more false rejections at each step, so all steps after a failed test fail too
    tested = (first.withColumn("step", F.explode("used")).groupBy("stratum", "n", "used", "step").agg(upto(True).alias("false"), upto(False).alias("caught"))
              .filter(F.col("false") <= max_false_rejection * F.col("n"))
              .filter(binomial_tail(F.col("false"), F.col("n"), max_false_rejection) <= error / tests))
    best = F.row_number().over(Window.partitionBy("stratum").orderBy((F.col("caught") - F.col("false")).desc(), "step"))
    return (tested.withColumn("best", best).filter("best = 1")
            .select("stratum", F.inline(F.filter(steps, lambda x: F.array_contains("used", x["step"]) & (x["step"] <= F.col("step")))))
            .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")))


def stratum(docs: DataFrame) -> Column:
    return F.coalesce(F.col("lang"), F.lit("")) if "lang" in docs.columns else F.lit("")


def calibrate(stats: DataFrame, labels: DataFrame, **limits: float) -> dict[str, dict[str, float]]:
    """Cutoffs as ``{rule: {stratum: cutoff}}`` from ``stats`` (``doc_id, stratum, s``) and
    ``labels`` (``doc_id, quality``). Labelled documents that the base rule rejects do not count.

    The driver gets one number per rule and language.
    """
    good = labels.filter("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    labelled = (stats.filter(~base_failed(F.col("s"))).join(good, "doc_id")
                .select("stratum", "good", *[c.alias(k) for k, c in rates(F.col("s")).items()]))
    found: dict[str, dict[str, float]] = {}
    for r in certified_cutoffs(labelled, **limits).collect():
        found.setdefault(r["rule"], {})[r["stratum"]] = r["cutoff"]
    return found


def rejected(s: Column, group: Column, cutoffs: dict[str, dict[str, float]]) -> Column:
    """True if a rate exceeds the cutoff of the document's stratum."""
    verdict = F.lit(False)
    for rule, by_group in sorted(cutoffs.items()):
        limits = F.create_map(*[F.lit(x) for pair in sorted(by_group.items()) for x in pair])
        verdict = verdict | F.coalesce(rates(s)[rule] > F.try_element_at(limits, group), F.lit(False))
    return verdict


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, stratum, s``: a few numbers per document, written once to the shared folder
    because both the calibration and the verdicts read them."""
    return cut_lineage(docs.select("doc_id", stratum(docs).alias("stratum"), text_statistics(F.col("text")).alias("s")))


def judge_quality(docs: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """Counts and verdict per document: ``doc_id``, the counts of :func:`text_statistics`,
    ``base_failed`` and ``kept``."""
    stats = document_statistics(docs)
    cutoffs = calibrate(stats, labels, **limits)
    failed = base_failed(F.col("s"))
    return stats.select("doc_id", "s.*", failed.alias("base_failed"),
                        (~failed & ~rejected(F.col("s"), F.col("stratum"), cutoffs)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """The documents of ``docs`` that pass, with all their columns.

    The texts stay where they are: they are measured again beside the row rather than
    shuffled to meet their verdict.
    """
    cutoffs = calibrate(document_statistics(docs), labels, **limits)
    return docs.filter(let(text_statistics(F.col("text")),
                           lambda s: ~base_failed(s) & ~rejected(s, stratum(docs), cutoffs)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents, calibrated on the table ``labels``."""
    return judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
