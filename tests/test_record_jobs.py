"""Record jobs: pages are parsed before any shuffle, and the named jobs write what they promise."""

from __future__ import annotations

import glob
import json
import os
import re

import pandas as pd
import pytest
from catalogue_spark.plans import crawl


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def good_fetches(folder: str) -> dict[str, tuple]:
    """URL -> (time, id) of its latest good GET, in plain Python."""
    log = pd.read_parquet(f"{folder}/fetch_log.parquet", columns=["fetch_id", "url", "method", "status", "html", "fetched_at"])
    latest: dict[str, tuple] = {}
    for r in log.itertuples():
        if r.method == "GET" and r.status == 200 and r.html:
            latest[r.url] = max(latest.get(r.url, (r.fetched_at, r.fetch_id)), (r.fetched_at, r.fetch_id))
    return latest


def test_no_shuffle_or_sort_carries_a_page(spark, tables):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = crawl.records(spark, tables)
        plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    moved = re.findall(r"^\(\d+\) (?:Exchange|Sort)\b.*\nInput.*$", plan, re.M)
    assert moved and not any(re.search(r"\bhtml#", node) for node in moved)
    assert len(re.findall(r"^ReadSchema.*\bhtml:", plan, re.M)) == 1  # pages are read once
