"""Catalogue updates, cleaning and publishing against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from test_catalogue_choices import FIELDS, key, programme

from catalogue_spark import site
from catalogue_spark.operators import editions
from catalogue_spark.plans import catalogue
from catalogue_spark.sources.files import CATALOGUE_SCHEMA, read_catalogue, write_catalogue


def by_id(df):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    assert len({r["ramz_id"] for r in rows}) == len(rows)
    return {r["ramz_id"]: r for r in rows}


def tables_of(spark, old, new):
    return spark.createDataFrame(old, CATALOGUE_SCHEMA), spark.createDataFrame(new, CATALOGUE_SCHEMA)


def test_update_states_what_changed(spark):
    old = [programme("1", scores={"2020": "1", "2021": "2", "2022": None}), programme("1", scores={"2020": "1", "2021": "2", "2022": None}),
           programme("2", university="X "), programme("3", scores={"2020": "5"}), programme("4")]
    new = [programme("1", scores={"2021": "3", "2022": None, "2023": "4"}), programme("2", university="X", bac="9"), programme("3", scores={}), programme("5", scores=None)]
    got = by_id(editions.update_catalogue(*tables_of(spark, old, new)))
    assert {k: (r["status"], r["changed_fields"], r["revised_years"], r["historical_scores"]) for k, r in got.items()} == {
        "1": ("changed", [], ["2021"], {"2020": "1", "2021": "3", "2022": None, "2023": "4"}),
        "2": ("changed", ["bac_type_id", "university_name"], [], {}),
        "3": ("unchanged", [], [], {"2020": "5"}),
        "4": ("withdrawn", [], [], {}), "5": ("added", [], [], {})}
    assert got["2"]["university_name"] == "X"


def test_applying_an_edition_twice_changes_nothing(spark, sf001, scratch):
    path = f"{scratch}/catalogue"
    first = by_id(catalogue.update_catalogue(spark, sf001, path).select(*site.CATALOGUE_FIELDS))
    again = catalogue.update_catalogue(spark, sf001, path)
    assert by_id(again.select(*site.CATALOGUE_FIELDS)) == first
    assert {r.status for r in again.select("status").distinct().collect()} <= {"unchanged", "withdrawn"}
    assert sorted(os.listdir(path)) == ["version=000001", "version=000002"]


def cleaned(rows):
    """What cleaning distinct ``rows`` gives, with dicts for rows."""
    def most(values):
        return min(Counter(values).items(), key=lambda x: (-x[1], x[0].encode()))[0]

    rows = [dict(r) for r in rows]
    for r in rows:
        for f in ("university_name", "field_of_study", "table_criteria", "table_institution", "table_location", "table_specialization"):
            r[f] = " ".join(r[f].split())
    for f in ("university_name", "table_institution"):
        spelt = {k: most([r[f] for r in rows if key(r[f]) == k]) for k in {key(r[f]) for r in rows}}
        for r in rows:
            r[f] = spelt[key(r[f])]
    ids = {u: [r["university_id"] for r in rows if r["university_name"] == u and r["university_id"].strip()] for u in {r["university_name"] for r in rows}}
    for r in rows:
        if not r["university_id"].strip():
            r["university_id"] = most(ids[r["university_name"]]) if ids[r["university_name"]] else ""
        scores = {y: (s or "").strip().translate(str.maketrans("٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹,٫", "01234567890123456789..")) for y, s in (r["historical_scores"] or {}).items()}
        r["historical_scores"] = {y: s for y, s in scores.items() if re.fullmatch("[0-9]{4}", y) and re.fullmatch(r"[0-9]+(\.[0-9]+)?", s) and float(s) <= 220}
    return rows


def test_clean_catalogue(spark, sf001):
    rows = [programme("1", university=" جامعة  أ", university_id="7", scores={"2020": " ٩٠٫٥ ", "2021": "221", "x": "1", "2022": "۱۲,5", "2023": "-", "2024": None}),
            programme("2", university="جامعة أ", university_id=" "), programme("3", university="جامعة ا", university_id="8"), programme("4", university="جامعة ا", university_id="8"),
            programme("5", university="Z", university_id="", institution="I  x"), programme("6", university="", scores={"2020": "220", "٢٠٢١": "5", "2021": "1e2"})]
    small = spark.createDataFrame(rows + rows[:2], CATALOGUE_SCHEMA)
    real = spark.read.parquet(f"{sf001}/catalogue.parquet").unionByName(spark.read.parquet(f"{sf001}/catalogue_edition.parquet").withColumn("ramz_id", F.concat(F.lit("e"), "ramz_id")))
    for table in (small, real):
        want = {r["ramz_id"]: r for r in cleaned({r.ramz_id: r.asDict() for r in table.collect()}.values())}
        once = editions.clean_catalogue(table)
        assert by_id(once) == want
        assert by_id(editions.clean_catalogue(spark.createDataFrame(once.collect(), CATALOGUE_SCHEMA))) == want
    removed = {tuple(r) for r in editions.removed_scores(small).collect()}
    assert removed == {("1", "2021", "221"), ("1", "x", "1"), ("1", "2023", "-"), ("1", "2024", None), ("6", "٢٠٢١", "5"), ("6", "2021", "1e2")}


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_catalogue_files_keep_empty_texts(spark, scratch, fmt):
    rows = spark.createDataFrame([programme("1", university='a "b"\n, ', scores={}), programme("2", university=" ", scores=None)], CATALOGUE_SCHEMA)
    write_catalogue(rows, f"{scratch}/c", fmt)
    assert by_id(read_catalogue(spark, f"{scratch}/c", fmt)) == by_id(rows)
    assert FIELDS == site.CATALOGUE_FIELDS
