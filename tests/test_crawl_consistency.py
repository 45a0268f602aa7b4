"""Whole-crawl identities over the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from catalogue_spark.plans import crawl, reports


def test_records_plus_rejects_equal_links(spark, sf001):
    links = crawl.snapshot_link_set(spark, sf001).count()
    recs = crawl.fetch_and_parse_details(spark, sf001)
    rej = crawl.parse_rejects(spark, sf001)
    assert recs.count() + rej.count() == links
    assert recs.select("bac_value", "ramz_url").distinct().count() == recs.count()
    nulls = recs.select([F.count_if(F.col(c).isNull()).alias(c) for c in recs.columns]).first()
    assert all(v == 0 for v in nulls.asDict().values())


def test_coverage_adds_up(spark, sf001):
    for r in crawl.crawl_coverage(spark, sf001).collect():
        assert r.links == r.parsed + r.rejected and r.fetched >= r.parsed


def test_collected_links_unique_per_bac_and_code(spark, sf001):
    links = crawl.collect_links(spark, sf001)
    assert links.count() == links.select("bac_value", "ramz_code").distinct().count()
    head = crawl.fetch_queue_head(spark, sf001, n=10).collect()
    assert [r.rank for r in head] == list(range(1, 11))
    assert head[0].remaining == links.count() - 10


def test_batch_progress_is_cumulative(spark, sf001):
    rows = crawl.batch_progress(spark, sf001).orderBy("batch").collect()
    n = crawl.attach_pages(spark, sf001).count()
    assert rows[-1].processed == n
    assert all(b.processed - a.processed == 100 for a, b in zip(rows, rows[1:-1]))
    assert all(r.processed == r.succeeded + r.failed for r in rows)


def test_top_share_sums_to_about_100(spark, sf001):
    total = sum(r.share for r in reports.top_share(spark, sf001).collect())
    assert abs(total - 100.0) < 1.0


def test_records_do_not_depend_on_partitioning(spark, sf001):
    from catalogue_spark.operators import details
    from catalogue_spark.sources.tables import fetch_log

    links = crawl.snapshot_link_set(spark, sf001)
    fetch = fetch_log(spark, sf001)
    shuffled = fetch.repartition(7, "url")
    a = crawl.build_records(links, fetch)
    b = crawl.build_records(links, shuffled)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert sorted(map(tuple, details.detail_fields(fetch).collect())) == sorted(
        map(tuple, details.detail_fields(shuffled).collect()))
