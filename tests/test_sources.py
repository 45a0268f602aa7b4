"""File readers: pages, link files, code CSV, directory JSON and the catalogue."""

from __future__ import annotations

import json
import os
import time

from catalogue_spark.sources import files
from catalogue_spark.sources.tables import table


def test_read_pages_and_newest_link_file(spark, scratch):
    os.makedirs(f"{scratch}/pages")
    with open(f"{scratch}/pages/a.html", "w", encoding="utf-8") as fh:
        fh.write("<html>\n<p>أ</p>\n</html>")
    got = files.read_pages(spark, f"{scratch}/pages").collect()
    assert len(got) == 1 and got[0].html == "<html>\n<p>أ</p>\n</html>" and got[0].url.endswith("a.html")

    # Made-up link files for the test: an older file with links, a newer empty one.
    link = {"ramz_code": "10001", "ramz_id": "110001", "url": "u", "bac_value": "1", "bac_text": "آداب"}
    os.makedirs(f"{scratch}/links")
    with open(f"{scratch}/links/ramz_links_1.json", "w", encoding="utf-8") as fh:
        json.dump([link], fh, ensure_ascii=False)
    assert [r.ramz_code for r in files.read_links(spark, f"{scratch}/links/ramz_links_1.json").collect()] == ["10001"]
    time.sleep(1.1)
    with open(f"{scratch}/links/ramz_links_2.json", "w", encoding="utf-8") as fh:
        fh.write("[]")
    assert files.read_latest_snapshot(spark, f"{scratch}/links").count() == 0
    os.remove(f"{scratch}/links/ramz_links_2.json")
    assert files.read_latest_snapshot(spark, f"{scratch}/links").count() == 1
    open(f"{scratch}/links/ramz_links_3.json", "w").close()  # no bytes at all
    assert files.read_latest_snapshot(spark, f"{scratch}/links").count() == 0


def test_codes_csv_with_arabic_header(spark, scratch):
    # Made-up codes for the test, under an Arabic header row.
    with open(f"{scratch}/codes.csv", "w", encoding="utf-8") as fh:
        fh.write("الشعبة,الرمز\nعلوم الحاسوب,101\nالرياضيات ,102\n")
    got = [(r.programme_name, r.code) for r in files.read_programme_codes(spark, f"{scratch}/codes.csv").collect()]
    assert got == [("علوم الحاسوب", "101"), ("الرياضيات ", "102")]


def test_directory_json_array(spark, scratch):
    rows = [{"university_name": "جامعة  أ", "table_institution": "معهد", "table_location": "مدينة"}]
    with open(f"{scratch}/dir.json", "w", encoding="utf-8") as fh:
        json.dump(rows, fh, ensure_ascii=False, indent=2)
    got = [tuple(r) for r in files.read_institutions(spark, f"{scratch}/dir.json").collect()]
    assert got == [("جامعة  أ", "معهد", "مدينة")]


def test_catalogue_json_and_csv_round_trip(spark, sf001, scratch):
    cat = table(spark, sf001, "catalogue")
    want = sorted(map(tuple, cat.collect()), key=repr)
    for fmt in ("json", "csv"):
        files.write_catalogue(cat, f"{scratch}/cat_{fmt}", fmt)
        back = files.read_catalogue(spark, f"{scratch}/cat_{fmt}", fmt)
        got = sorted(map(tuple, back.collect()), key=repr)
        if fmt == "csv":
            # The CSV reader returns '' as null; compare with that folded.
            def fold(r):
                return tuple("" if v is None else v for v in r)
            got, want_cmp = sorted(map(fold, got), key=repr), sorted(map(fold, want), key=repr)
            assert got == want_cmp
        else:
            assert got == want
