"""Approximate reports within their stated error, against exact values over sf0.01."""

from __future__ import annotations

from pyspark.sql import functions as F

from catalogue_spark.operators import catalogue as cat_ops
from catalogue_spark.plans import catalogue
from catalogue_spark.sources.tables import fetch_log, table


def test_daily_url_counts_within_five_percent(spark, sf001):
    exact = {r.day: (r.rows, r.urls) for r in fetch_log(spark, sf001).groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count_distinct("fetch_id").alias("rows"), F.count_distinct("url").alias("urls")).collect()}
    got = {r.day: (r.rows, r.urls) for r in catalogue.approx_daily_urls(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, (rows, urls) in got.items():
        assert rows == exact[day][0]
        assert abs(urls - exact[day][1]) <= 0.05 * exact[day][1]


def test_quartiles_within_one_percent_rank(spark, sf001):
    scores = cat_ops.valid_scores(table(spark, sf001, "catalogue"))
    groups = {}
    for r in scores.select("bac_type_id", "year", F.col("score").cast("double").alias("s")).collect():
        groups.setdefault((r.bac_type_id, r.year), []).append(r.s)
    for r in catalogue.approx_score_quantiles(spark, sf001).collect():
        values = sorted(groups[(r.bac_type_id, r.year)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n) + 1
