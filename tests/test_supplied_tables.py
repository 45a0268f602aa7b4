"""Enriched records, completeness, image and directory gaps against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from test_catalogue_choices import key, programme

from catalogue_spark.operators import enrichment
from catalogue_spark.plans import catalogue
from catalogue_spark.sources.files import CATALOGUE_SCHEMA, DIRECTORY_SCHEMA

SUBJECTS = {"university": "university_name", "institution": "table_institution", "specialization": "table_specialization"}


def usable(path, content):
    content = bytes(content)
    return content[:3] == b"\xff\xd8\xff" and path.lower().endswith((".jpg", ".jpeg")) or content[:4] == b"\x89PNG" and path.lower().endswith(".png")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    names = ["catalogue", "catalogue_edition", "image_links", "assets", "institution_profiles", "alumni_surveys", "institution_directory"]
    return folder, {n: [r.asDict() for r in spark.read.parquet(f"{folder}/{n}.parquet").collect()] for n in names}


def shown(t):
    """Usable and unusable image paths by subject."""
    files = {a["path"]: usable(a["path"], a["content"]) for a in t["assets"]}
    images = defaultdict(lambda: (set(), set()))
    for link in t["image_links"]:
        if link["subject_name"] is not None and key(link["subject_name"]):
            images[link["subject_kind"], key(link["subject_name"])][not files.get(link["path"], False)].add(link["path"])
    return images


def test_completeness_targets(spark, tables):
    folder, t = tables
    rows, images, filled = list({r["ramz_id"]: r for r in t["catalogue"]}.values()), shown(t), defaultdict(int)
    surveyed, profiles = {r["ramz_id"] for r in t["alumni_surveys"]}, {}
    for p in sorted(t["institution_profiles"], key=lambda p: (p["last_updated"], p["profile_id"])):
        profiles[key(p["university_name"]), key(p["table_institution"])] = p
    for r in rows:
        filled["essential"] += sum(r[f] not in (None, "", "-") for f in ("ramz_code", "ramz_id", "ramz_link", "university_name", "bac_type_name", "field_of_study"))
        filled["essential"] += bool(r["historical_scores"])
        profile = profiles.get((key(r["university_name"]), key(r["table_institution"])), {})
        filled["enhanced"] += sum(profile.get(f) is not None and profile.get(f) != [] for f in ("location_details", "student_experience", "teaching_languages"))
        filled["visual"] += sum(bool(images[kind, key(r[field])][0]) for kind, field in SUBJECTS.items())
        filled["career"] += r["ramz_id"] in surveyed
    got = {r.group: r for r in catalogue.completeness_targets(spark, folder).collect()}
    assert {g: r.target for g, r in got.items()} == {"essential": 100, "enhanced": 85, "visual": 90, "career": 80}
    for group, fields in (("essential", 7), ("enhanced", 3), ("visual", 3), ("career", 1)):
        assert got[group].percent == pytest.approx(100 * filled[group] / len(rows) / fields, abs=0.0501)
        assert got[group].passed == (got[group].percent >= got[group].target)


def test_image_gaps(spark, tables):
    folder, t = tables
    images, subjects = shown(t), defaultdict(lambda: (set(), set()))
    for r in t["catalogue"]:
        for kind, field in SUBJECTS.items():
            if key(r[field]):
                subjects[kind, key(r[field])][0].add(r[field])
                subjects[kind, key(r[field])][1].add(r["ramz_id"])
    want = {(*s, min(names, key=str.encode), len(ids), len(images[s][1])) for s, (names, ids) in subjects.items() if not images[s][0]}
    got = [tuple(r) for r in catalogue.image_gaps(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_institution_directory_gaps(spark, tables):
    folder, t = tables
    known = {(key(r["university_name"]), key(r["table_institution"])) for r in t["institution_directory"]}
    missing = defaultdict(lambda: (set(), set(), set()))
    for r in t["catalogue"] + t["catalogue_edition"]:
        place = key(r["university_name"]), key(r["table_institution"])
        if place[1] and place not in known:
            for part, value in zip(missing[place], ((r["university_name"], r["table_institution"]), r["table_location"], r["ramz_id"])):
                part.add(value)
    want = {(*place, *min(names, key=lambda n: [x.encode() for x in n]), tuple(sorted((x for x in where if x.strip()), key=str.encode)), len(ids))
            for place, (names, where, ids) in missing.items()}
    assert {(*r[:4], tuple(r[4]), r[5]) for r in catalogue.institution_directory_gaps(spark, folder).collect()} == want


def test_no_catalogue_gives_four_groups(spark, tables):
    folder, _ = tables
    others = [spark.read.parquet(f"{folder}/{n}.parquet") for n in ("institution_profiles", "image_links", "assets", "alumni_surveys")]
    got = enrichment.completeness_targets(enrichment.enhanced_catalogue(spark.createDataFrame([], CATALOGUE_SCHEMA), *others)).collect()
    assert len(got) == 4 and all(r.percent is None and r.passed is False for r in got)


def test_supplied_rows_are_nested_by_spelling_insensitive_name(spark):
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([programme("1", university="جامعة أ"), programme("2", university="B"), programme("3", university="")], CATALOGUE_SCHEMA)
    supplied = spark.createDataFrame([("جامعة  ا", "x", "p"), ("جامعة ا", "y", "q"), ("جامعة ا", "y", "q"), ("", "z", "r"), (None, "z", "r")], DIRECTORY_SCHEMA)
    got = enrichment.nest_supplied(rows, supplied, "directory", {"university_name": F.col("university_name")})
    assert {r.ramz_id: [d.table_location for d in r.directory] for r in got.collect()} == {"1": ["p", "q"], "2": [], "3": []}
    latest = enrichment.nest_supplied(rows, supplied, "row", {"university_name": F.col("university_name")}, latest=["table_location"])
    assert {r.ramz_id: r.row and r.row.table_location for r in latest.collect()} == {"1": "q", "2": None, "3": None}
