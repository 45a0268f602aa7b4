"""Bringing the catalogue up to date with a new edition, and cleaning the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogue_spark import site
from catalogue_spark.functions.text import collapse_spaces, is_blank, name_key, ustrip
from catalogue_spark.operators.catalogue import MAX_SCORE, distinct_rows

TEXT_FIELDS = [f for f in site.CATALOGUE_FIELDS if f != "historical_scores"]


def no_scores() -> Column:
    """An empty score history."""
    return F.create_map().cast("map<string,string>")


def update_catalogue(stored: DataFrame, edition: DataFrame) -> DataFrame:
    """One row per programme of either table, with what the edition changed.

    Texts are the edition's where it has the programme. The score history joins both; where both
    have a year, the edition's score counts. ``status`` is added, withdrawn, changed or unchanged,
    ``changed_fields`` names the texts that differ and ``revised_years`` the years whose scores do.
    """
    old, new = (distinct_rows(t).select("ramz_id", F.struct(*[F.col(f) for f in TEXT_FIELDS], F.coalesce("historical_scores", no_scores()).alias("scores")).alias(side))
                for t, side in ((stored, "old"), (edition, "new")))
    both = old.join(new, "ramz_id", "full")
    before, after = (F.coalesce(F.col(f"{side}.scores"), no_scores()) for side in ("old", "new"))
    kept = F.map_filter(before, lambda year, _: ~F.map_contains_key(after, year))
    revised = F.filter(F.map_keys(before), lambda year: F.map_contains_key(after, year) & ~F.element_at(before, year).eqNullSafe(F.element_at(after, year)))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f)) for f in sorted(TEXT_FIELDS)]))
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    nothing = F.array().cast("array<string>")
    texts = [F.when(F.col("new").isNotNull(), F.col(f"new.{f}")).otherwise(F.col(f"old.{f}")).alias(f) for f in TEXT_FIELDS]
    rows = both.select(*texts, F.map_concat(kept, after).alias("historical_scores"),
                       F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").alias("status"),
                       F.when(in_both, changed).otherwise(nothing).alias("changed_fields"),
                       F.when(in_both, F.array_sort(revised)).otherwise(nothing).alias("revised_years"))
    differs = (F.size("changed_fields") > 0) | (F.size("revised_years") > 0)
    status = F.coalesce("status", F.when(differs, "changed").otherwise("unchanged"))
    return rows.select(*site.CATALOGUE_FIELDS, status.alias("status"), "changed_fields", "revised_years")


def valid_score(text: Column, most: int = MAX_SCORE) -> Column:
    """True for an unsigned ASCII decimal of at most ``most``."""
    # Digits beyond a double's range cannot be below the limit, and read as infinity.
    return F.coalesce(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z") & (text.try_cast("double") <= most), F.lit(False))


def repaired_score(text: Column) -> Column:
    """Score text with outer white space dropped, ASCII digits and a decimal point."""
    return F.translate(ustrip(text), "٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹,٫", "01234567890123456789..")


def one_spelling(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with one spelling of ``name`` per spelling-insensitive key: the most frequent one,
    ties the smallest in byte order."""
    counts = rows.groupBy(name_key(F.col(name)).alias("_key"), name).agg(F.count(F.lit(1)).alias("n"))
    chosen = counts.groupBy("_key").agg(F.min(F.struct((-F.col("n")).alias("less"), name))[name].alias("_chosen"))
    return rows.withColumn("_key", name_key(F.col(name))).join(chosen, "_key", "left").withColumn(name, F.coalesce("_chosen", name)).drop("_key", "_chosen")


def clean_catalogue(catalogue: DataFrame) -> DataFrame:
    """``catalogue`` with one spelling of each university and institution, missing university ids
    filled in, and only readable scores from 0 to 220. Cleaning twice changes nothing."""
    spaced = ["university_name", "field_of_study", "table_criteria", "table_institution", "table_location", "table_specialization"]
    rows = distinct_rows(catalogue).select(*[collapse_spaces(F.col(f)).alias(f) if f in spaced else F.col(f) for f in site.CATALOGUE_FIELDS])
    rows = one_spelling(one_spelling(rows, "university_name"), "table_institution")
    missing = F.coalesce(is_blank(F.col("university_id")), F.lit(True))
    counts = rows.filter(~missing).groupBy("university_name", "university_id").agg(F.count(F.lit(1)).alias("n"))
    ids = counts.groupBy("university_name").agg(F.min(F.struct((-F.col("n")).alias("less"), "university_id"))["university_id"].alias("_id"))
    rows = rows.join(ids, "university_name", "left").withColumn("university_id", F.when(missing, F.coalesce("_id", F.lit(""))).otherwise(F.col("university_id")))
    repaired = F.transform_values(F.coalesce("historical_scores", no_scores()), lambda _, score: repaired_score(score))
    kept = F.map_filter(repaired, usable)
    return rows.withColumn("historical_scores", kept).select(*site.CATALOGUE_FIELDS)


def usable(year: Column, score: Column) -> Column:
    """True for a four-digit year with a valid score."""
    return F.coalesce(year.rlike(r"\A[0-9]{4}\z"), F.lit(False)) & valid_score(score)


def removed_scores(catalogue: DataFrame) -> DataFrame:
    """``ramz_id, year, score``: the history entries that :func:`clean_catalogue` drops, as they were."""
    entries = distinct_rows(catalogue).select("ramz_id", F.explode("historical_scores").alias("year", "score"))
    return entries.filter(~usable(F.col("year"), repaired_score(F.col("score"))))
