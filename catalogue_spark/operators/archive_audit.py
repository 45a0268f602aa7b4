"""The page archive compared with the fetch log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_LOCAL = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def local_time(text: Column) -> Column:
    """ISO local time, with or without a fraction; null when unreadable or with a zone."""
    return F.when(text.rlike(ISO_LOCAL), text.try_cast("timestamp_ntz"))


def archive_differences(archive: DataFrame, fetch: DataFrame) -> DataFrame:
    """Archive rows whose page is none of the bodies fetched for the same link within a second of
    their time: ``bac_value, ramz_code, url, scraped_at, fetches``, one row per archive row.

    Pages are hashed where they are read, and only hashes travel. The time range becomes an
    equality: a fetch lies in its own second, an archive row looks into that second and the ones
    beside it.
    """
    def second(at: Column) -> Column:
        return F.substring(at.cast("string"), 1, 19)

    info, at = F.col("ramz_info"), local_time(F.col("scraped_at"))
    read = archive.select(info["bac_value"].alias("bac_value"), info["ramz_code"].alias("ramz_code"), info["url"].alias("url"), "scraped_at",
                          F.sha2("html_content", 256).alias("page"), at.alias("at"))
    key = ["bac_value", "ramz_code", "url", "scraped_at", "page", "at"]
    rows = read.filter(F.col("url").isNotNull() & F.col("at").isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    wide = F.array(*[second(F.col("at") + F.expr(f"INTERVAL {n} SECOND")) for n in (-1, 0, 1)])
    looking = rows.select("*", F.explode(wide).alias("second"))
    fetched = fetch.filter((F.col("method") == "GET") & (F.col("status") == 200) & F.col("html").isNotNull()).select(
        "fetch_id", "url", "fetched_at", F.sha2("html", 256).alias("body")).distinct()
    fetched = fetched.withColumn("second", second(F.col("fetched_at")))
    one = F.expr("INTERVAL 1 SECOND")
    near = looking.join(fetched, ["url", "second"]).filter(F.col("fetched_at").between(F.col("at") - one, F.col("at") + one))
    # Null-safe grouping keeps rows without a bac or code.
    compared = near.groupBy(*key, "copies").agg(F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("body") == F.col("page")).alias("equal"))
    apart = compared.filter(F.col("equal") == 0)
    return apart.select("bac_value", "ramz_code", "url", "scraped_at", "fetches", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).drop("_copy")
