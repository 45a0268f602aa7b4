"""Score-history gaps and catalogue drift against plain-Python versions over sf0.01."""

from __future__ import annotations

import os
import re

import duckdb

from catalogue_spark.plans import catalogue, crawl


def catalogue_rows(sf001):
    con = duckdb.connect()
    cols = ("ramz_id", "historical_scores", "university_name", "table_specialization", "table_institution")
    rows = con.execute(f"SELECT {', '.join(cols)} FROM read_parquet(?)", [os.path.join(sf001, "catalogue.parquet")]).fetchall()
    return {r[0]: dict(zip(cols, r)) for r in rows}


def test_score_history_gaps_match_python(spark, sf001):
    want = {}
    for rid, row in catalogue_rows(sf001).items():
        years = sorted(int(y) for y, s in (row["historical_scores"] or {}).items()
                       if re.fullmatch(r"[0-9]{4}", y) and s is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", s)
                       and 0 <= float(s) <= 220 and len(s.split(".")[0]) <= 5)
        if years:
            missing = [y for y in range(years[0], years[-1] + 1) if y not in years]
            want[rid] = (years[0], years[-1], len(years), missing)
    got = {r.ramz_id: (r.first_year, r.last_year, r.years, list(r.missing))
           for r in catalogue.score_history_gaps(spark, sf001).collect()}
    assert got == want


def test_catalogue_drift_matches_python(spark, sf001):
    cat = catalogue_rows(sf001)
    pairs = [("university", "university_name"), ("specialization", "table_specialization"),
             ("institution", "table_institution")]
    want = {}
    for r in crawl.fetch_and_parse_details(spark, sf001).collect():
        rid = re.search(r"[?&]id=([^&#]*)", r.ramz_url).group(1)
        if rid not in cat:
            continue
        c = cat[rid]
        changed = [f for f, cf in pairs if (r[f] or "").strip() != (c[cf] or "").strip()]
        score = ((c["historical_scores"] or {}).get("2024") or None)
        if score is None or r.last_oriented_score_2024.strip() != score.strip():
            changed.append("last_oriented_score_2024")
        if changed:
            want[(r.bac_value, r.ramz_url)] = sorted(changed)
    got = {(r.bac_value, r.ramz_url): list(r.changed) for r in catalogue.catalogue_drift(spark, sf001).collect()}
    assert got == want
