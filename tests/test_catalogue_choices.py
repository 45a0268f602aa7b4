"""Similar programmes, graduate statistics and best choices against plain Python over all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from catalogue_spark.operators.graduates import best_choices, employment_statistics, time_to_first_job
from catalogue_spark.operators.similar import similar_programmes
from catalogue_spark.sources.files import CATALOGUE_SCHEMA

FIELDS = [part.strip().split(" ")[0] for part in CATALOGUE_SCHEMA.replace("map<string,string>", "map").split(",")]
SURVEY = "survey_id bigint, ramz_id string, answered_at timestamp_ntz, months_since_graduation int, months_to_first_job int, starting_salary bigint, sector string"


def programme(ramz_id, bac="1", university="U", institution="I", specialization="S", scores=None, **other):
    row = dict.fromkeys(FIELDS, "") | {"ramz_id": ramz_id, "ramz_code": ramz_id[-5:], "bac_type_id": bac, "university_name": university,
                                       "table_institution": institution, "table_specialization": specialization, "historical_scores": scores}
    return tuple((row | other)[f] for f in FIELDS)


def key(text):
    return "".join(text.translate(str.maketrans("أإآى", "اااي", "ـ")).split())


@pytest.mark.parametrize("k", [1, 2, 3])
def test_similar_programmes(spark, k):
    rng = random.Random(k)
    rows = []
    for n in range(400):
        # Institution A has long stretches of neighbouring scores to itself; many scores are tied.
        institution = "A" if rng.random() < 0.7 else rng.choice(["B", "C ", "أحمد", "احمد"])
        score = rng.choice([f"{rng.randint(60, 100)}", f"{rng.randint(600, 1000) / 10}", "999", "-"])
        rows.append(programme(f"{n:06d}", rng.choice("12"), rng.choice(["U", "U"]), institution, rng.choice(["S", " S", "T", ""]), {"2023": "70", "2024": score}))
    rows += rows[:50] + [programme("900000", scores=None)]
    got = {(r.ramz_id, r.rank): (r.alternative_id, r.table_institution, r.score_difference) for r in similar_programmes(spark.createDataFrame(rows, CATALOGUE_SCHEMA), k).collect()}
    known = {}
    for row in rows:
        r = dict(zip(FIELDS, row))
        valid = {y: Decimal(s) for y, s in (r["historical_scores"] or {}).items() if s != "-" and Decimal(s) <= 220}
        if valid and key(r["table_specialization"]):
            known[r["ramz_id"]] = (r["bac_type_id"], key(r["table_specialization"])), (key(r["university_name"]), key(r["table_institution"])), valid[max(valid)], r["table_institution"]
    want = {}
    for a, (group, place, score, _) in known.items():
        near = sorted((abs(s - score), b, s - score, name) for b, (g, p, s, name) in known.items() if g == group and p != place)[:k]
        want |= {(a, rank): (b, name, diff) for rank, (_, b, diff, name) in enumerate(near, 1)}
    assert got == want


def answers(rng, n, ids):
    def maybe(value, chance=0.15):
        return None if rng.random() < chance else value
    return [(i, rng.choice(ids), datetime(rng.choice([2023, 2024]), 5, 1), maybe(rng.randint(0, 30)), maybe(rng.choice([-1, 0, 3, 6, 7, 12, 20]), 0.3),
             maybe(rng.randint(5, 9) * 100), maybe(rng.choice(["b", "a", "é", ""]))) for i in range(n)]


def percent(part, total):
    return int(Fraction(100 * part, total) + Fraction(1, 2)) if total else None


def employment(rows):
    """Statistics of survey rows that belong together."""
    out = [len(rows)]
    for n in (6, 12, 24):
        asked = [r for r in rows if r[3] is not None and r[3] >= n]
        out.append(percent(sum(r[4] is not None and r[4] <= n for r in asked), len(asked)))
    pay = [r[5] for r in rows if r[5] is not None]
    out += [min(pay), max(pay), sum(pay) / len(pay)] if pay else [None] * 3
    sectors = Counter(r[6] for r in rows if r[6] is not None)
    return (*out, [(s, percent(c, sectors.total())) for s, c in sorted(sectors.items(), key=lambda x: (-x[1], x[0].encode()))])


def test_employment_statistics(spark):
    rows = answers(random.Random(2), 800, ["110001", "110001", "110002", None, "000000"]) + [(999, "7", datetime(2022, 1, 1), None, None, None, None)]
    groups = defaultdict(list)
    for r in rows:
        if r[1] is not None:
            groups[r[1], r[2].year].append(r)
    got = {(r[0], r[1]): (*r[2:9], [tuple(s) for s in r[9]]) for r in employment_statistics(spark.createDataFrame(rows, SURVEY)).collect()}
    assert got == {k: employment(v) for k, v in groups.items()}


def test_time_to_first_job(spark):
    rows = answers(random.Random(3), 600, ["110001", "110002", "110003", None, "999999"])
    catalogue = [programme("110001", field_of_study="arts"), programme("110001", field_of_study="arts"), programme("110002", field_of_study="arts"), programme("110003", field_of_study="law ")]
    waits = defaultdict(list)
    for _, ramz_id, _, since, wait, _, _ in rows:
        field = {"110001": "arts", "110002": "arts", "110003": "law "}.get(ramz_id)
        month = since if wait is None else wait
        if field and month is not None and month >= 0 and not (wait is not None and since is not None and wait > since):
            waits[field].append((month, wait is not None))
    want = {}
    for field, known in waits.items():
        still = Fraction(1)
        for month in sorted({m for m, found in known if found}):
            searching, hired = sum(m >= month for m, _ in known), known.count((month, True))
            still *= 1 - Fraction(hired, searching)
            want[field, month] = (searching, hired, pytest.approx(float(1 - still)))
    got = time_to_first_job(spark.createDataFrame(rows, SURVEY), spark.createDataFrame(catalogue, CATALOGUE_SCHEMA))
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == want


def test_best_choices(spark):
    rng = random.Random(4)
    catalogue = [programme(f"{n:06d}", rng.choice("12"), scores={"2024": str(rng.randint(80, 95))}) for n in range(150)]
    rows = answers(rng, 3000, [f"{n:06d}" for n in range(160)])
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    known = {}
    for row in catalogue:
        r = dict(zip(FIELDS, row))
        stats = employment(groups[r["ramz_id"]]) if groups[r["ramz_id"]] else None
        if stats and stats[0] >= 15 and stats[2] is not None and stats[6] is not None:
            known[r["ramz_id"]] = r["bac_type_id"], int(r["historical_scores"]["2024"]), stats[2], stats[6]

    def beats(a, b):
        return a[0] == b[0] and a != b and a[1] <= b[1] and a[2] >= b[2] and a[3] >= b[3]

    want = {i for i, p in known.items() if not any(beats(q, p) for q in known.values())}
    got = best_choices(spark.createDataFrame(catalogue + catalogue[:9], CATALOGUE_SCHEMA), spark.createDataFrame(rows, SURVEY), 15).collect()
    assert 2 < len(want) < len(known) and sorted(r.ramz_id for r in got) == sorted(want)


def test_empty_tables(spark):
    catalogue, surveys = spark.createDataFrame([], CATALOGUE_SCHEMA), spark.createDataFrame([], SURVEY)
    for out in (similar_programmes(catalogue), employment_statistics(surveys), time_to_first_job(surveys, catalogue), best_choices(catalogue, surveys)):
        assert out.count() == 0
