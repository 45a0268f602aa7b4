"""The page archive against the fetch log, by comparing every pair in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from conftest import fetch_frame

from catalogue_spark.operators.archive_audit import archive_differences

ARCHIVE = "ramz_info struct<ramz_code: string, ramz_id: string, url: string, bac_value: string, bac_text: string>, html_content string, scraped_at string"


def expected(archived, fetched):
    out = Counter()
    for info, page, scraped_at in archived:
        try:
            at = datetime.fromisoformat(scraped_at)
        except ValueError:
            continue
        if info is None or info[2] is None:
            continue
        bodies = {f[0]: f[4] for f in fetched if f[2] == "GET" and f[3] == 200 and f[4] is not None and f[1] == info[2] and abs(f[6] - at) <= timedelta(seconds=1)}
        if bodies and page not in bodies.values():
            out[info[3], info[0], info[2], scraped_at, len(bodies)] += 1
    return out


def test_all_pairs(spark):
    rng, start = random.Random(1), datetime(2024, 6, 1, 23, 59, 57)
    fetched = []
    for i in range(300):
        at = start + timedelta(seconds=rng.randint(0, 8), microseconds=rng.choice([0, 0, 1, 500_000, 999_999]))
        fetched.append((i, rng.choice("abc"), rng.choice(["GET", "GET", "POST"]), rng.choice([200, 200, 404, None]), rng.choice([None, "", "p", "q", "p "]), None, at))
    fetched += fetched[:40]
    archived = []
    for _ in range(200):
        at = start + timedelta(seconds=rng.randint(-2, 10), microseconds=rng.choice([0, 1, 500_000]))
        info = rng.choice([None, *[("1", "11", u, rng.choice([None, "7"]), None) for u in ("a", "b", "c", "d", None)] * 3])
        archived.append((info, rng.choice(["", "p", "q", "new"]), rng.choice([at.isoformat(), at.isoformat(), "soon"])))
    archived += archived[:50]
    got = archive_differences(spark.createDataFrame(archived, ARCHIVE), fetch_frame(spark, fetched)).collect()
    want = expected(archived, fetched)
    assert Counter(map(tuple, got)) == want and want.total() > 20 and max(want.values()) > 1
