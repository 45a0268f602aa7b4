"""Crawl jobs over the fetch log and the saved link files.

Each public function takes ``(spark, data_dir)`` plus keyword parameters, reads the tables
it needs and returns a DataFrame. Jobs with side effects (writing link lists, archives,
exports) take an output folder and return a small report besides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogue_spark import site
from catalogue_spark.functions.text import iso_stamp
from catalogue_spark.operators import discovery, fetches, links as link_ops
from catalogue_spark.operators.details import page_of, record_columns
from catalogue_spark.operators.profile import completeness_truthy
from catalogue_spark.session import cut_lineage, run_folder
from catalogue_spark.sources import snapshots as snap
from catalogue_spark.sources import writers
from catalogue_spark.sources.files import read_latest_snapshot
from catalogue_spark.sources.tables import fetch_log


# --- links ---------------------------------------------------------------------------


def snapshot_link_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links of every valid ``ramz_links_`` file."""
    return snap.link_set(snap.link_snapshots(spark, data_dir))


def popup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.popup_links(fetch_log(spark, data_dir))


def cell_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.cell_links(fetch_log(spark, data_dir))


def direct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.direct_links(fetch_log(spark, data_dir))


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.listing_links(fetch_log(spark, data_dir))


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.search_requests(fetch_log(spark, data_dir))


def first_productive_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    fetch = fetch_log(spark, data_dir)
    out = discovery.first_productive_endpoint(discovery.search_requests(fetch), fetch)
    return out.select("bac_value", "priority", "ramz_code", "ramz_id", "url", "pos")


def seeds(spark: SparkSession, fetch: DataFrame, fixed: list[str] | None = None) -> DataFrame:
    """Seed codes: a fixed list when given , else the codes the
    crawl probed as bare ids."""
    return discovery.seed_frame(spark, fixed) if fixed else discovery.probed_seed_codes(fetch)


def resolve_candidates(spark: SparkSession, data_dir: str, seed_codes: list[str] | None = None) -> DataFrame:
    fetch = fetch_log(spark, data_dir)
    out = discovery.resolve_candidates(discovery.candidate_ids(seeds(spark, fetch, seed_codes)), fetch)
    return out.select("bac_value", "bac_text", "ramz_code", "pattern", "ramz_id", "url")


def _sources(spark: SparkSession, data_dir: str):
    fetch = fetch_log(spark, data_dir)
    requests = cut_lineage(discovery.search_requests(fetch))
    form = discovery.first_productive_endpoint(requests, fetch)
    pattern = discovery.resolve_candidates(discovery.candidate_ids(seeds(spark, fetch)), fetch)
    snapshot = snap.latest_snapshot_links(snap.link_snapshots(spark, data_dir))
    return fetch, requests, form, pattern, snapshot


def choose_link_source(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    """Links of the one source chosen by the fallback order, duplicates kept."""
    _, _, form, pattern, snapshot = _sources(spark, data_dir)
    name, chosen = discovery.choose_link_source(form, pattern, snapshot, min_rows)
    return chosen.select(F.lit(name).alias("source"), "bac_value", "ramz_code", "ramz_id", "url")


def collected_links(spark: SparkSession, data_dir: str, min_rows: int = 100) -> tuple[str, DataFrame]:
    """The link list of one crawl with its listing order; also names the source used.

    Form links are used when they reach ``min_rows``; otherwise the fallback order decides.
    ``bac_text`` is the home page's option text for the bac, else the source's own text.
    """
    fetch, requests, form, pattern, snapshot = _sources(spark, data_dir)
    # The form links are counted and then used: materialise them once.
    form = cut_lineage(form)
    if form.count() >= min_rows:
        name, chosen = "form", form
    else:
        name, chosen = discovery.choose_link_source(form, pattern, snapshot, min_rows)
    unified = discovery.unify_links(chosen, name)
    texts = requests.select("bac_value", F.col("bac_text").alias("option_text")).distinct()
    named = (unified.join(texts, "bac_value", "left")
             .withColumn("bac_text", F.coalesce("option_text", "bac_text")).drop("option_text"))
    return name, cut_lineage(discovery.first_per_bac_code(named))


def collect_links(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_ts: str = site.DEFAULT_RUN_TS) -> DataFrame:
    """Every programme link per bac (bac_value, bac_text, ramz_code, ramz_id, url), after
    :func:`collect_links_job` has saved the list and its report."""
    return collect_links_job(spark, data_dir, out_dir or run_folder(spark, "links"), run_ts)["links"]


def collect_links_job(spark: SparkSession, data_dir: str, out_dir: str, run_ts: str = site.DEFAULT_RUN_TS) -> dict:
    """Collect links and save them as UTF-8 JSON under a run-stamped name, with a report of the
    source used and the links per bac. Returns paths, report and links."""
    name, links = collected_links(spark, data_dir)
    path = writers.write_links(links.select(*site.LINK_FIELDS), out_dir, run_ts)
    report = {"source": name, "per_bac": {r["bac_value"]: r["links"] for r in discovery.links_per_bac(links).collect()}}
    return report | {"path": path, "links": links.select(*discovery.LINK_OUT), "report": writers.write_report(spark, report, out_dir, run_ts)}


def reload_saved_links(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_ts: str = site.DEFAULT_RUN_TS) -> DataFrame:
    """Save the collected links in ``out_dir`` and load the newest list saved there, as a later run
    does that finds no links of its own."""
    out = out_dir or run_folder(spark, "links")
    collect_links_job(spark, data_dir, out, run_ts)
    return read_latest_snapshot(spark, out).select(*discovery.LINK_OUT)


def first_link_per_bac(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.first_link_per_bac(collected_links(spark, data_dir)[1])


def links_per_bac(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.links_per_bac(collected_links(spark, data_dir)[1]).select("bac_value", "bac_text", "links")


def link_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.link_distribution(snap.snapshot_links(snap.link_snapshots(spark, data_dir)))


def code_ranges(spark: SparkSession, data_dir: str, max_range: int = 1000) -> DataFrame:
    first = discovery.first_link_per_bac(collected_links(spark, data_dir)[1])
    return discovery.code_ranges(first, max_range)


def expand_links(spark: SparkSession, data_dir: str, max_range: int = 1000) -> DataFrame:
    links = collected_links(spark, data_dir)[1]
    ranges = discovery.code_ranges(discovery.first_link_per_bac(links), max_range)
    return discovery.expand_links(links, ranges, fetch_log(spark, data_dir))


def fetch_queue_head(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` links to fetch (by bac, then listing order) and how many remain."""
    links = collected_links(spark, data_dir)[1]
    total = links.count()
    order = ["bac_value", "page_fetch_id", "pos", "ramz_code"]
    head = links.orderBy(*order).limit(n)
    from pyspark.sql import Window
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "bac_value", "ramz_code", "url", F.lit(max(total - n, 0)).cast("long").alias("remaining"))


def snapshot_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.snapshot_links(snap.link_snapshots(spark, data_dir))


def latest_snapshot_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.latest_snapshot_links(snap.link_snapshots(spark, data_dir))


# --- fetch and parse -------------------------------------------------------------------


def attached_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot links with their URL's latest GET row (no body)."""
    return fetches.attach_pages(snapshot_link_set(spark, data_dir), fetch_log(spark, data_dir), with_html=False)


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    fetch = fetch_log(spark, data_dir)
    out = fetches.attach_pages(snapshot_link_set(spark, data_dir), fetch, with_html=True)
    return out.select("bac_value", "ramz_code", "url", "status", "html", "error", "fetched_at")


def build_records(links: DataFrame, fetch: DataFrame, run_ts: str | None = site.DEFAULT_RUN_TS,
                  good_only: bool = False) -> DataFrame:
    """Records of the links whose latest GET response is a 200 with a body.

    Pages are parsed where they are read, so only parsed fields are shuffled: first to find
    the latest response of each URL, then to join the links. With ``good_only`` the latest good
    response counts, whatever came after it. With ``run_ts`` None the extraction time is the
    response's own fetch time, and its ``fetched_at`` and ``fetch_id`` are kept for merging.
    """
    latest = fetches.latest_per_url(fetch, "GET", good_only, page_of("html")).filter((F.col("status") == 200) & F.col("has_html"))
    stamp = F.lit(run_ts) if run_ts is not None else iso_stamp(F.col("fetched_at"))
    extra = ["fetched_at", "fetch_id"] if run_ts is None else []
    return links.join(latest, "url").select(
        *record_columns(F.col("page"), bac_value=F.col("bac_value"), ramz_code=F.col("ramz_code"),
                        ramz_url=F.col("url"), bac_type=F.col("bac_text"), extraction_timestamp=stamp), *extra)


def records(spark: SparkSession, data_dir: str, run_ts: str = site.DEFAULT_RUN_TS) -> DataFrame:
    """One 20-field programme record per link whose latest GET is a 200 with a body."""
    return build_records(snapshot_link_set(spark, data_dir), fetch_log(spark, data_dir), run_ts)


def fetch_and_parse_details(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            run_ts: str = site.DEFAULT_RUN_TS) -> DataFrame:
    """The records, after :func:`fetch_and_parse_job` has written archive, rejects and report."""
    return fetch_and_parse_job(spark, data_dir, out_dir or run_folder(spark, "details"), run_ts)["records"]


def rejects(attached: DataFrame) -> DataFrame:
    """Links without a record, with the failing stage and reason."""
    r = fetches.reject_reason(attached).filter(F.col("stage").isNotNull())
    return r.select("bac_value", "ramz_code", "url", "stage", "reason")


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects(attached_links(spark, data_dir))


def fetch_and_parse_job(spark: SparkSession, data_dir: str, out_dir: str, run_ts: str = site.DEFAULT_RUN_TS) -> dict:
    """Fetch-and-parse with its side outputs in ``out_dir``: the raw archive of fetched pages, the
    rejects file, and a report of stage counts and completeness. Returns paths, report and records."""
    fetch, links = fetch_log(spark, data_dir), cut_lineage(snapshot_link_set(spark, data_dir))
    pages = fetches.attach_pages(links, fetch, with_html=True)
    archive_path = writers.write_raw_archive(pages.filter(F.col("status") == 200), out_dir, run_ts)
    attached = cut_lineage(fetches.attach_pages(links, fetch, with_html=False))
    rejects_path = writers.write_rejects(rejects(attached), out_dir, run_ts)
    recs = cut_lineage(build_records(links, fetch, run_ts))
    report = {"counts": {r["stage"]: (r["successes"], r["failures"]) for r in fetches.outcome_counts(attached).collect()},
              "completeness": [r.asDict() for r in completeness_truthy(recs).collect()]}
    return report | {"archive": archive_path, "rejects": rejects_path, "records": recs,
                     "report": writers.write_report(spark, report, out_dir, run_ts)}


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.fetch_outcomes(fetch_log(spark, data_dir))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.outcome_counts(attached_links(spark, data_dir))


def batch_progress(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    return fetches.batch_progress(attached_links(spark, data_dir), size)


def fetch_retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.fetch_retry_stats(fetch_log(spark, data_dir))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bac: links, links fetched (latest GET 200), records parsed and links rejected."""
    attached = attached_links(spark, data_dir)
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    parsed = ok & F.coalesce(F.col("has_html"), F.lit(False))
    return attached.groupBy("bac_value").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(ok).alias("fetched"),
        F.count_if(parsed).alias("parsed"),
        F.count_if(~parsed).alias("rejected"),
    )


def resume_pending_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each folder's newest link file with no good GET since the file was written."""
    files = snap.latest_snapshot_files(snap.link_snapshots(spark, data_dir))
    rows = files.select("folder", "modified_at", F.explode(snap.parse_links(F.col("content"))).alias("l"))
    links = rows.select("folder", "modified_at", *[F.col("l")[f].alias(f) for f in ["bac_value", "ramz_code", "ramz_id", "url"]]
                        ).distinct()
    fetch = fetches.compact(fetch_log(spark, data_dir))
    good = (fetch.filter((F.col("method") == "GET") & (F.col("status") == 200) & F.col("has_html"))
            .groupBy("url").agg(F.max("fetched_at").alias("last_good")))
    pending = links.join(good, "url", "left").filter(F.col("last_good").isNull() | (F.col("last_good") < F.col("modified_at")))
    return pending.select("folder", "bac_value", "ramz_code", "ramz_id", "url")


def latest_good_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link, the record of its URL's latest good GET, with that fetch's time and id."""
    return build_records(snapshot_link_set(spark, data_dir), fetch_log(spark, data_dir), run_ts=None, good_only=True)
