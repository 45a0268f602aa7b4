"""Catalogue records with supplied tables nested in, and what is still missing from them.

Supplied tables spell names in their own way, so they meet the catalogue on spelling-insensitive
keys. Each one becomes a column: the latest matching row, or a sorted array of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogue_spark.functions.text import name_key
from catalogue_spark.operators.catalogue import ESSENTIAL, distinct_rows, field_filled
from catalogue_spark.operators.graduates import employment_statistics
from catalogue_spark.operators.probes import asset_check

#: What an image can show, and the catalogue field that names it.
SUBJECTS = {"university": "university_name", "institution": "table_institution", "specialization": "table_specialization"}
#: Field groups with the completeness, in percent, that each should reach.
TARGETS = [
    ("essential", 100.0, ESSENTIAL),
    ("enhanced", 85.0, ["location_details", "student_experience", "teaching_languages"]),
    ("visual", 90.0, ["university_images", "institution_images", "specialization_images"]),
    ("career", 80.0, ["employment_data"]),
]


def nest_supplied(rows: DataFrame, supplied: DataFrame, name: str, on: dict[str, Column], latest: list[str] | None = None) -> DataFrame:
    """``rows`` with the matching rows of ``supplied`` as column ``name``.

    ``on`` maps a column of ``supplied`` to the expression over ``rows`` that must have the same
    spelling-insensitive key; blank names match nothing. With ``latest``, the row with the largest
    values of these columns is nested, else a sorted array of all distinct rows, ``[]`` for none.
    """
    keys = {f"_k{i}": (name_key(F.col(theirs)), name_key(ours)) for i, (theirs, ours) in enumerate(on.items())}
    keyed = supplied.select(*[theirs.alias(k) for k, (theirs, _) in keys.items()], F.struct(*supplied.columns).alias("_row"))
    keyed = keyed.filter(F.greatest(*[F.col(k) for k in keys], F.lit("")) != "")
    if latest:
        nested = F.max_by("_row", F.struct(*[F.col(f"_row.{c}") for c in latest]))
    else:
        nested = F.array_sort(F.collect_set("_row"))
    grouped = keyed.groupBy(*keys).agg(nested.alias(name))
    joined = rows.select("*", *[ours.alias(k) for k, (_, ours) in keys.items()]).join(grouped, list(keys), "left").drop(*keys)
    return joined if latest else joined.withColumn(name, F.coalesce(name, F.array()))


def image_subjects(image_links: DataFrame, assets: DataFrame) -> DataFrame:
    """``subject_kind, subject_key, path, usable`` of each image and subject; an image is usable if
    its file is there and is what its name says."""
    shown = image_links.select("subject_kind", name_key(F.col("subject_name")).alias("subject_key"), "path").filter(F.col("subject_key") != "").distinct()
    files = asset_check(assets).groupBy("path").agg(F.bool_and("ok").alias("usable"))
    return shown.join(files, "path", "left").withColumn("usable", F.coalesce("usable", F.lit(False)))


def enhanced_catalogue(catalogue: DataFrame, profiles: DataFrame, image_links: DataFrame, assets: DataFrame, surveys: DataFrame) -> DataFrame:
    """Each distinct record with the facts of its institution's latest profile, the paths of usable
    images of its university, institution and specialization, and the latest year's employment data."""
    rows = nest_supplied(distinct_rows(catalogue), profiles, "_profile", latest=["last_updated", "profile_id"],
                         on={"university_name": F.col("university_name"), "table_institution": F.col("table_institution")})
    rows = rows.select("*", *[F.col(f"_profile.{part}").alias(part) for part in ("location_details", "student_experience", "teaching_languages")]).drop("_profile")
    usable = image_subjects(image_links, assets).filter("usable")
    for kind, field in SUBJECTS.items():
        images = usable.filter(F.col("subject_kind") == kind).groupBy(F.col("subject_key").alias("_key")).agg(F.array_sort(F.collect_set("path")).alias(f"{kind}_images"))
        rows = rows.withColumn("_key", name_key(F.col(field))).join(images, "_key", "left").drop("_key").withColumn(f"{kind}_images", F.coalesce(f"{kind}_images", F.array().cast("array<string>")))
    yearly = employment_statistics(surveys)
    figures = F.struct(*[c for c in yearly.columns if c != "ramz_id"])
    return rows.join(yearly.groupBy("ramz_id").agg(F.max_by(figures, "data_year").alias("employment_data")), "ramz_id", "left")


def is_filled(rows: DataFrame, field: str) -> Column:
    """A string or map as in :func:`field_filled`; any other field when not null and not ``[]``."""
    kind = dict(rows.dtypes)[field]
    if kind == "string" or kind.startswith("map"):
        return field_filled(rows, field)
    return F.coalesce(F.size(field) > 0, F.lit(False)) if kind.startswith("array") else F.col(field).isNotNull()


def completeness_targets(enhanced: DataFrame, targets: list[tuple[str, float, list[str]]] = TARGETS) -> DataFrame:
    """Per field group the mean percentage of its filled fields, to one decimal, and whether it
    reaches the target. No records give no percentage and no pass."""
    filled = [sum((is_filled(enhanced, f).cast("int") for f in fields[1:]), is_filled(enhanced, fields[0]).cast("int")) for _, _, fields in targets]
    totals = enhanced.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"g{i}") for i, c in enumerate(filled)])
    percents = [F.round(F.try_divide(F.col(f"g{i}") * F.lit(100.0), F.col("n") * len(fields)), 1) for i, (_, _, fields) in enumerate(targets)]
    groups = [F.struct(F.lit(name).alias("group"), F.lit(target).alias("target"), percent.alias("percent"), F.coalesce(percent >= target, F.lit(False)).alias("passed"))
              for (name, target, _), percent in zip(targets, percents)]
    return totals.select(F.inline(F.array(*groups)))


def image_gaps(catalogue: DataFrame, image_links: DataFrame, assets: DataFrame) -> DataFrame:
    """Universities, institutions and specializations without a usable image: one spelling of each,
    its programmes, and how many broken images show it."""
    named = F.inline(F.array(*[F.struct(F.lit(kind).alias("subject_kind"), F.col(field).alias("subject_name")) for kind, field in SUBJECTS.items()]))
    subjects = distinct_rows(catalogue).select("ramz_id", named).withColumn("subject_key", name_key(F.col("subject_name"))).filter(F.col("subject_key") != "")
    # Each programme names one subject of a kind, so rows are distinct programmes.
    wanted = subjects.groupBy("subject_kind", "subject_key").agg(F.min("subject_name").alias("subject_name"), F.count(F.lit(1)).alias("programmes"))
    images = image_subjects(image_links, assets).groupBy("subject_kind", "subject_key").agg(F.count_if("usable").alias("good"), F.count_if(~F.col("usable")).alias("broken"))
    gaps = wanted.join(images, ["subject_kind", "subject_key"], "left").filter(F.coalesce("good", F.lit(0)) == 0)
    return gaps.select("subject_kind", "subject_key", "subject_name", "programmes", F.coalesce("broken", F.lit(0)).alias("broken_images"))


def institution_directory_gaps(catalogues: DataFrame, directory: DataFrame) -> DataFrame:
    """Institutions of the catalogue rows that no directory row names, with one spelling, their
    locations and the number of their programmes."""
    u, i = name_key(F.col("university_name")).alias("university_key"), name_key(F.col("table_institution")).alias("institution_key")
    place = F.col("table_location")
    rows = catalogues.select("ramz_id", u, i, F.struct("university_name", "table_institution").alias("names"), place).filter(F.col("institution_key") != "")
    missing = rows.join(directory.select(u, i).distinct(), ["university_key", "institution_key"], "left_anti")
    spelt = missing.groupBy("university_key", "institution_key").agg(
        F.min("names").alias("names"), F.array_sort(F.collect_set(F.when(name_key(place) != "", place))).alias("locations"), F.count_distinct("ramz_id").alias("programmes"))
    return spelt.select("university_key", "institution_key", "names.university_name", "names.table_institution", "locations", "programmes")
