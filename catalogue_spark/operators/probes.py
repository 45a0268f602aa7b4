"""Probe logs and downloaded assets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def probe_checks(logs: DataFrame) -> DataFrame:
    """One row per check of each valid JSON log: path, check, success, names_institution.

    A check is any top-level object other than ``timestamp`` and ``test_university`` whose
    ``success`` is a JSON boolean. Bodies that are not valid JSON are skipped.
    """
    doc = F.try_parse_json(F.col("body"))
    parsed = logs.select("path", doc.alias("doc")).filter(F.col("doc").isNotNull())
    inst = F.coalesce(F.try_variant_get("doc", "$.test_university.table_institution", "string"),
                      F.try_variant_get("doc", "$.test_university.institution", "string"))
    entries = parsed.select(
        "path", F.coalesce(inst != "", F.lit(False)).alias("names_institution"),
        F.explode(F.try_variant_get("doc", "$", "map<string,variant>")).alias("check", "value"))
    success = F.try_variant_get("value", "$.success", "variant")
    checks = entries.filter(~F.col("check").isin("timestamp", "test_university")).filter(
        F.coalesce(F.schema_of_variant(success) == "BOOLEAN", F.lit(False)))
    return checks.select("path", "check", success.cast("boolean").alias("success"), "names_institution")


def probe_summary(logs: DataFrame) -> DataFrame:
    """Per check: runs, successes and logs naming the institution."""
    return probe_checks(logs).groupBy("check").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("success").alias("successes"),
        F.count_if("names_institution").alias("with_institution"),
    )


def asset_check(assets: DataFrame) -> DataFrame:
    """Kind of each downloaded file from its first bytes, and whether it matches the extension.

    jpeg starts FF D8 FF, png 89 50 4E 47, html starts with ``<`` after ASCII whitespace,
    empty has no bytes, anything else is unknown.
    """
    head = F.hex(F.substring("content", 1, 4))
    # Bytes read one-to-one as Latin-1 characters, so leading whitespace of any length is seen.
    text = F.decode(F.col("content"), "ISO-8859-1")
    kind = (F.when(F.length("content") == 0, "empty")
            .when(head.startswith("FFD8FF"), "jpeg")
            .when(head.startswith("89504E47"), "png")
            .when(text.rlike(r"^[ \t\r\n\f\x0B]*<"), "html")
            .otherwise("unknown"))
    ext = F.lower(F.regexp_extract("path", r"(\.[^./]*)$", 1))
    ok = ((F.col("kind") == "jpeg") & ext.isin(".jpg", ".jpeg")) | ((F.col("kind") == "png") & (ext == ".png"))
    return assets.select("path", kind.alias("kind")).withColumn("ok", F.coalesce(ok, F.lit(False)))


# Reference SQL (DuckDB) for the asset check.
ASSET_CHECK_SQL = """
WITH a AS (SELECT path, hex(content) AS h, octet_length(content) AS n FROM assets),
k AS (SELECT path, CASE WHEN n = 0 THEN 'empty'
                        WHEN starts_with(h, 'FFD8FF') THEN 'jpeg'
                        WHEN starts_with(h, '89504E47') THEN 'png'
                        WHEN regexp_matches(h, '^(20|09|0A|0D|0C|0B)*3C') THEN 'html'
                        ELSE 'unknown' END AS kind,
             lower(regexp_extract(path, '(\\.[^./]*)$', 1)) AS ext
      FROM a)
SELECT path, kind, (kind = 'jpeg' AND ext IN ('.jpg', '.jpeg')) OR (kind = 'png' AND ext = '.png') AS ok FROM k
"""

# Reference SQL (DuckDB) for the probe summary.
PROBE_SUMMARY_SQL = """
WITH p AS (SELECT path, body FROM probe_logs WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
k AS (SELECT path, body, unnest(json_keys(body)) AS key FROM p),
c AS (SELECT key, json_extract(body, '$."' || key || '".success') AS s,
             coalesce(json_extract_string(body, '$.test_university.table_institution'),
                      json_extract_string(body, '$.test_university.institution')) AS inst
      FROM k WHERE key NOT IN ('timestamp', 'test_university'))
SELECT key AS "check", count(*) AS runs, count(*) FILTER (WHERE json_extract_string(s, '$') = 'true') AS successes,
       count(*) FILTER (WHERE inst IS NOT NULL AND inst <> '') AS with_institution
FROM c WHERE json_type(s) = 'BOOLEAN' GROUP BY key
"""
