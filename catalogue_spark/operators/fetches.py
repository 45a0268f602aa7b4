"""Fetch outcomes: joining links to the fetch log, and the tallies of a crawl.

"Request this URL" becomes "look up this URL's latest row in the fetch log". The latest
row per URL is found on a compact projection (no HTML), with partial aggregation so the
home page, polled all the time, is combined map-side rather than funnelled into one task.
Bodies are then fetched back by ``fetch_id`` for the winners only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogue_spark.session import cut_lineage
from catalogue_spark.sources.tables import has_body

LATEST_ORDER = ("fetched_at", "fetch_id")


def compact(fetch: DataFrame, page: Column | None = None) -> DataFrame:
    """Fetch rows without the body: fetch_id, url, method, status, error, fetched_at, has_html.

    ``page``, what is to be kept of a good body, is added as column ``page`` if given.
    """
    good = has_body(F.col("html"))
    kept = [] if page is None else [F.when((F.col("status") == 200) & good, page).alias("page")]
    return fetch.select("fetch_id", "url", "method", "status", "error", "fetched_at", good.alias("has_html"), *kept)


def latest_per_url(fetch: DataFrame, method: str, good_only: bool = False, page: Column | None = None) -> DataFrame:
    """Latest row (latest fetched_at, then larger fetch_id) per URL for one HTTP method.

    With ``good_only`` only status-200 rows with a body are considered, so a later failure
    never replaces an earlier good page. Copies of a fetch_id are identical, so they cannot
    change the winner. ``page`` is evaluated where the body is read, see :func:`compact`.
    """
    rows = compact(fetch, page).filter(F.col("method") == method)
    if good_only:
        rows = rows.filter((F.col("status") == 200) & F.col("has_html"))
    best = rows.groupBy("url").agg(
        F.max_by(F.struct(*[c for c in rows.columns if c not in ("url", "method")]), F.struct(*LATEST_ORDER)).alias("r"))
    return best.select("url", "r.*")


def bodies(fetch: DataFrame, fetch_ids: DataFrame) -> DataFrame:
    """``(fetch_id, html)`` once for each of the given ids.

    The ids are made distinct before they meet the bodies. A list that fits is broadcast, and the
    bodies are filtered where they are read; else they are dealt by fetch_id once, and the join,
    the removal of copies and a later join on fetch_id all use that one exchange.
    """
    ids = fetch_ids.select("fetch_id").distinct()
    return fetch.select("fetch_id", "html").join(ids, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])


def attach_pages(links: DataFrame, fetch: DataFrame, with_html: bool = True) -> DataFrame:
    """Every link with its URL's latest GET response; links never fetched keep nulls.

    Columns: the link's columns, then fetch_id, status, html, error, fetched_at, has_html.
    """
    latest = latest_per_url(fetch, "GET")
    joined = links.join(latest, "url", "left")
    if not with_html:
        return joined
    joined = cut_lineage(joined)  # used twice; without it the log would be read once more
    return joined.join(bodies(fetch, joined.filter(F.col("fetch_id").isNotNull())), "fetch_id", "left")


def fetch_outcomes(fetch: DataFrame) -> DataFrame:
    """One row per distinct fetch: success when status is 200, even with an empty body."""
    rows = fetch.select("fetch_id", "url", "method", "status").distinct()
    return rows.withColumn("outcome", F.when(F.col("status") == 200, "success").otherwise("failure"))


def outcome_counts(attached: DataFrame) -> DataFrame:
    """Successes and failures of the fetch and parse stages over attached links."""
    ok = F.col("status") == 200
    parsed = ok & F.coalesce(F.col("has_html"), F.lit(False))
    totals = attached.agg(
        F.count_if(F.coalesce(ok, F.lit(False))).alias("fetch_ok"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("fetch_bad"),
        F.count_if(F.coalesce(parsed, F.lit(False))).alias("parse_ok"),
        F.count_if(F.coalesce(ok & ~parsed, F.lit(False))).alias("parse_bad"),
    )
    return totals.select(F.inline(F.array(
        F.struct(F.lit("fetch").alias("stage"), F.col("fetch_ok").alias("successes"), F.col("fetch_bad").alias("failures")),
        F.struct(F.lit("parse").alias("stage"), F.col("parse_ok").alias("successes"), F.col("parse_bad").alias("failures")),
    )))


def dense_index(df: DataFrame, order: list[str], buckets: list, name: str = "n") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without moving them all into one task.

    ``buckets`` are Columns whose values split ``order`` into contiguous ranges (for example
    the first key, then a prefix of the second). Rows are numbered inside their bucket, and
    each bucket's offset is the running count of the buckets before it, taken from a table
    with one row per bucket. Everything is computed from the rows' own values, so a
    recomputation after a lost executor gives the same numbers.
    """
    keyed = df.select("*", *[b.alias(f"_b{i}") for i, b in enumerate(buckets)])
    bcols = [f"_b{i}" for i in range(len(buckets))]
    counts = keyed.groupBy(*bcols).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy(*[F.col(c).asc_nulls_first() for c in bcols]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bcols, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*bcols).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = keyed.withColumn("_local", F.row_number().over(within) - 1).alias("l")
    offs = offsets.alias("o")
    # Null-safe: a row without a bac or code is still numbered.
    cond = [F.col(f"l.{c}").eqNullSafe(F.col(f"o.{c}")) for c in bcols]
    joined = local.join(offs, cond).select("l.*", F.col("o._offset").alias("_offset"))
    return (joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop(*bcols, "_local", "_offset"))


def batch_progress(attached: DataFrame, size: int = 100) -> DataFrame:
    """Running totals of processed, succeeded and failed links after each batch.

    Links are numbered by (bac_value, ramz_code, url) and batch = number div ``size``.
    """
    order = ["bac_value", "ramz_code", "url", "ramz_id"]
    ok = (F.col("status") == 200) & F.coalesce(F.col("has_html"), F.lit(False))
    # Buckets: the bac, then the first three digits of the code (contiguous in this order).
    buckets = [F.col("bac_value"), F.substring("ramz_code", 1, 3)]
    numbered = dense_index(attached.select(*order, F.coalesce(ok, F.lit(False)).alias("ok")), order, buckets)
    per_batch = numbered.groupBy((F.col("n") / F.lit(size)).cast("long").alias("batch")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ok").alias("ok"))
    # Totals within blocks of batches, plus what the blocks before hold.
    per_batch = per_batch.withColumn("block", F.floor(F.col("batch") / 1000))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_batch.groupBy("block").agg(F.sum("n").alias("n"), F.sum("ok").alias("ok")).select(
        "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"), F.coalesce(F.sum("ok").over(earlier), F.lit(0)).alias("ok0"))
    upto = Window.partitionBy("block").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    running = per_batch.join(before, "block").select(
        "batch",
        (F.sum("n").over(upto) + F.col("n0")).alias("processed"),
        (F.sum("ok").over(upto) + F.col("ok0")).alias("succeeded"),
    )
    return running.select("batch", F.col("processed").cast("long"), F.col("succeeded").cast("long"),
                          (F.col("processed") - F.col("succeeded")).cast("long").alias("failed"))


def fetch_retry_stats(fetch: DataFrame) -> DataFrame:
    """Per detail URL: attempts, failures, first good response, and whether a success
    followed a failure."""
    rows = compact(fetch).filter((F.col("method") == "GET") & F.col("url").contains("filiere.php?id=")).distinct()
    failed = F.coalesce(F.col("status") != 200, F.lit(True))
    good = (F.col("status") == 200) & F.col("has_html")
    per_url = rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failures"),
        F.min(F.when(good, F.col("fetched_at"))).alias("first_success_at"),
        F.min(F.when(failed, F.col("fetched_at"))).alias("_first_failure"),
        F.max(F.when(good, F.col("fetched_at"))).alias("_last_good"),
    )
    return per_url.select(
        "url", "attempts", "failures", "first_success_at",
        F.coalesce(F.col("_first_failure") < F.col("_last_good"), F.lit(False)).alias("recovered"),
    )


def reject_reason(attached: DataFrame) -> DataFrame:
    """Add ``stage`` and ``reason`` for links whose response gives no record (null otherwise)."""
    status = F.col("status")
    stage = (F.when(F.col("fetch_id").isNull(), "fetch")
             .when(status.isNull(), "fetch")
             .when(status != 200, "fetch")
             .when(~F.col("has_html"), "parse"))
    reason = (F.when(F.col("fetch_id").isNull(), "not fetched")
              .when(status.isNull(), F.col("error"))
              .when(status != 200, F.concat(F.lit("status "), status.cast("string")))
              .when(~F.col("has_html"), "No HTML content"))
    return attached.withColumn("stage", stage).withColumn("reason", reason)


# Reference SQL (DuckDB) for the fetch-log reports above.

FETCH_OUTCOMES_SQL = """
SELECT fetch_id, url, method, status, CASE WHEN status = 200 THEN 'success' ELSE 'failure' END AS outcome
FROM (SELECT DISTINCT fetch_id, url, method, status FROM fetch_log)
"""

FETCH_RETRY_STATS_SQL = """
WITH r AS (SELECT DISTINCT fetch_id, url, status, html IS NOT NULL AND html <> '' AS has_html, fetched_at
           FROM fetch_log WHERE method = 'GET' AND contains(url, 'filiere.php?id='))
SELECT url, count(*) AS attempts,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures,
       min(fetched_at) FILTER (WHERE status = 200 AND has_html) AS first_success_at,
       coalesce(min(fetched_at) FILTER (WHERE status IS NULL OR status <> 200)
                < max(fetched_at) FILTER (WHERE status = 200 AND has_html), false) AS recovered
FROM r GROUP BY url
"""

# Links with their URL's latest GET row (shared CTE prefix, after the link set of
# ``sources.snapshots.LINK_SET``).
ATTACHED = """
latest_get AS (SELECT url, fetch_id, status, html, error, fetched_at
               FROM (SELECT DISTINCT * FROM fetch_log WHERE method = 'GET')
               QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1),
attached AS (SELECT s.bac_value, s.ramz_code, s.ramz_id, s.url, s.bac_text, g.fetch_id, g.status, g.html, g.error,
                    g.fetched_at, g.status = 200 AND g.html IS NOT NULL AND g.html <> '' AS good
             FROM link_set s LEFT JOIN latest_get g USING (url))
"""


def _with_links(sql: str) -> str:
    from catalogue_spark.sources.snapshots import LINK_SET
    return f"WITH {LINK_SET}, {ATTACHED}\n{sql}"


ATTACH_PAGES_SQL = _with_links("SELECT bac_value, ramz_code, url, status, html, error, fetched_at FROM attached")

PARSE_REJECTS_SQL = _with_links("""
SELECT bac_value, ramz_code, url,
       CASE WHEN fetch_id IS NULL OR status IS NULL OR status <> 200 THEN 'fetch' ELSE 'parse' END AS stage,
       CASE WHEN fetch_id IS NULL THEN 'not fetched' WHEN status IS NULL THEN error
            WHEN status <> 200 THEN 'status ' || status ELSE 'No HTML content' END AS reason
FROM attached WHERE NOT coalesce(good, false)
""")

OUTCOME_COUNTS_SQL = _with_links("""
SELECT 'fetch' AS stage, count(*) FILTER (WHERE status = 200) AS successes,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures FROM attached
UNION ALL
SELECT 'parse', count(*) FILTER (WHERE good), count(*) FILTER (WHERE status = 200 AND NOT good) FROM attached
""")

CRAWL_COVERAGE_SQL = _with_links("""
SELECT bac_value, count(*) AS links, count(*) FILTER (WHERE status = 200) AS fetched,
       count(*) FILTER (WHERE coalesce(good, false)) AS parsed, count(*) FILTER (WHERE NOT coalesce(good, false)) AS rejected
FROM attached GROUP BY bac_value
""")

BATCH_PROGRESS_SQL = _with_links("""
, numbered AS (SELECT (row_number() OVER (ORDER BY bac_value NULLS FIRST, ramz_code NULLS FIRST, url NULLS FIRST,
                                                       ramz_id NULLS FIRST) - 1) // 100 AS batch,
                      coalesce(good, false) AS ok FROM attached),
per_batch AS (SELECT batch, count(*) AS n, count(*) FILTER (WHERE ok) AS ok FROM numbered GROUP BY batch)
SELECT batch, sum(n) OVER w AS processed, sum(ok) OVER w AS succeeded, sum(n - ok) OVER w AS failed
FROM per_batch WINDOW w AS (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")
