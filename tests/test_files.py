"""Round trips through files: CSV and JSON exports, snapshots, merges and streams."""

from __future__ import annotations

import json
import os
from datetime import datetime
from catalogue_spark.sources import snapshots
from catalogue_spark.streaming import outcomes


def test_snapshot_files_valid_empty_and_truncated(spark):
    link = {"ramz_code": "10001", "ramz_id": "110001", "url": "u", "bac_value": "1", "bac_text": "آداب"}
    t = datetime(2025, 1, 1)
    files = spark.createDataFrame([
        ("/d/ramz_links_1.json", t, json.dumps([link, {"ramz_code": "10002"}])),
        ("/d/ramz_links_2.json", t, "[]"),
        ("/d/ramz_links_3.json", t, json.dumps([link])[:-5]),
        ("/d/ramz_links_4.json", t, json.dumps(link)),
        ("/d/bac_types_1.json", t, json.dumps([{"value": "1", "text": "x"}])),
    ], "path string, modified_at timestamp_ntz, content string")
    got = [(r.path, r.idx, r.ramz_code, r.bac_text) for r in snapshots.snapshot_links(files).orderBy("idx").collect()]
    assert got == [("/d/ramz_links_1.json", 0, "10001", "آداب"), ("/d/ramz_links_1.json", 1, "10002", None)]


def test_newest_snapshot_never_falls_back(spark):
    link = json.dumps([{"ramz_code": "10001", "url": "u"}])
    files = spark.createDataFrame([
        ("/d/ramz_links_old.json", datetime(2025, 1, 1), link),
        ("/d/ramz_links_new.json", datetime(2025, 2, 1), "[]"),
        ("/e/ramz_links_a.json", datetime(2025, 1, 1), link),
    ], "path string, modified_at timestamp_ntz, content string")
    got = [(r.folder, r.ramz_code) for r in snapshots.latest_snapshot_links(files).collect()]
    assert got == [("/e", "10001")]


def test_stream_restart_does_not_recount(spark, sf001, scratch):
    first = sorted(map(tuple, outcomes.stream_outcome_counts(spark, sf001, scratch).collect()))
    again = sorted(map(tuple, outcomes.stream_outcome_counts(spark, sf001, scratch).collect()))
    assert first == again
    total = sum(r[2] + r[3] for r in first)
    distinct = spark.read.parquet(f"{sf001}/fetch_log.parquet").select("fetch_id").distinct().count()
    assert total == distinct
