"""Streaming jobs against the same computation run as a batch, and across a restart."""

from __future__ import annotations

from catalogue_spark.sources.tables import fetch_log


def test_stream_outcome_counts_equal_batch_counts(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from catalogue_spark.streaming import outcomes
    got = sorted(map(tuple, outcomes.stream_outcome_counts(spark, sf001, scratch).collect()))
    rows = fetch_log(spark, sf001).select("fetch_id", "url", "status", "fetched_at").distinct()
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    want = rows.groupBy(outcomes.url_kind(F.col("url")).alias("kind"), F.to_date("fetched_at").alias("day")).agg(
        F.count_if(ok).alias("successes"), F.count_if(~ok).alias("failures"))
    assert got == sorted(map(tuple, want.collect()))
