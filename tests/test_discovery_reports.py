"""Reports over links, catalogue and records, against hand-counted rows (all made up for the test)."""

from __future__ import annotations


from catalogue_spark.operators import catalogue, structure

LINK = "bac_value string, bac_text string, ramz_code string, ramz_id string, url string, page_fetch_id long, pos int"


def links(spark):
    return spark.createDataFrame([
        ("1", "Math", "10120", "110120", "u20", 7, 0),
        ("1", "Maths", "10101", "110101", "u01", 5, 1),
        ("1", None, "10102", "110102", "u02", 5, 2),
        ("2", "Arts", "20301", "220301", "v01", 9, 0)], LINK)


def test_section_links_keep_the_first_matches(spark):
    html = "<a href='/fr/x'>no</a>" + "".join(f"<a href='/ar/{i}'>n{i}</a>" for i in range(7)) + "<a>none</a>"
    row = structure.section_links(spark.createDataFrame([(1, html)], "fetch_id long, html string")).first()
    assert row.matches == 7 and row.first_hrefs == [f"/ar/{i}" for i in range(5)]


SCHEMA = ("ramz_id string, ramz_code string, bac_type_id string, university_name string, table_institution string, "
          "historical_scores map<string,string>")


def test_forecast_continues_the_line_and_stays_in_range(spark):
    rows = spark.createDataFrame([
        ("a", "10101", "1", "U", "I", {"2021": "100", "2022": "110", "2023": "120"}),
        ("b", "10102", "1", "U", "I", {"2023": "90.5"}),
        ("c", "10103", "1", "U", "J", {"2022": "150", "2023": "210"}),
        ("d", "10104", "1", "U", "J", {"2023": "none"})], SCHEMA)
    assert {r.ramz_id: (r.next_year, r.forecast) for r in catalogue.score_forecast(rows).collect()} == {
        "a": (2024, 130.0), "b": (2024, 90.5), "c": (2024, 220.0)}


def test_enrichment_nests_supplied_tables(spark):
    rows = spark.createDataFrame([("a", "10101", "1", "U", "I", None), ("b", "10102", "1", "U", "J", None)], SCHEMA)
    directory = spark.createDataFrame([("U", "I", "Tunis"), ("V", "I", "Sfax")], "university_name string, table_institution string, table_location string")
    codes = spark.createDataFrame([("101", " Law "), ("999", "Other")], "code string, programme_name string")
    out = {r.ramz_id: r for r in catalogue.catalogue_enrichment(rows, directory, codes).collect()}
    assert [d.table_location for d in out["a"].institution_directory] == ["Tunis"] and out["b"].institution_directory is None
    assert [p.programme_name for p in out["a"].programme_names] == ["Law"] and out["b"].programme_names is None
    assert tuple(out["a"].university) == (2, 2)
