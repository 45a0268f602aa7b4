"""Link lists the crawler saved as JSON files, stored one file per row.

``link_snapshots(path, modified_at, content)`` holds the file text. A file counts only when
its content is a JSON array of objects; an empty or truncated file gives no rows. The
content is parsed by the JVM's JSON reader, once per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogue_spark import site
from catalogue_spark.sources.tables import table

_LINKS = "array<struct<" + ", ".join(f"{f}: string" for f in site.LINK_FIELDS) + ">>"


def link_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "link_snapshots")


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def parse_links(content: Column) -> Column:
    """The file's links, or null unless the text is one JSON array of objects."""
    is_array = content.rlike(r"\A[ \t\r\n]*\[") & content.rlike(r"\][ \t\r\n]*\z") & F.json_array_length(content).isNotNull()
    objects = F.from_json(content, "array<map<string, string>>")
    all_objects = F.forall(F.coalesce(objects, F.array()), lambda o: o.isNotNull())
    parsed = F.from_json(content, _LINKS)
    return F.when(is_array & objects.isNotNull() & all_objects, parsed)


def snapshot_links(snapshots: DataFrame, prefix: str = "ramz_links_") -> DataFrame:
    """One row per link object of every valid file whose name starts with ``prefix``.

    Columns: path, idx (0-based), ramz_code, ramz_id, url, bac_value, bac_text.
    """
    files = snapshots.filter(file_name(F.col("path")).startswith(prefix))
    rows = files.select("path", F.posexplode(parse_links(F.col("content"))).alias("idx", "l"))
    return rows.select("path", F.col("idx").cast("int").alias("idx"), *[F.col("l")[f].alias(f) for f in
                       ["ramz_code", "ramz_id", "url", "bac_value", "bac_text"]])


def latest_snapshot_files(snapshots: DataFrame) -> DataFrame:
    """Per folder, the newest file whose name contains ``ramz`` and ends ``.json``.

    Newest is by modified_at, ties broken by the larger path. Columns: folder, path,
    modified_at, content.
    """
    name = file_name(F.col("path"))
    files = snapshots.filter(name.contains("ramz") & name.endswith(".json")).withColumn("folder", folder(F.col("path")))
    newest = files.groupBy("folder").agg(F.max_by(F.struct("path", "modified_at"), F.struct("modified_at", "path")).alias("f"))
    chosen = newest.select("folder", F.col("f.path").alias("path"), F.col("f.modified_at").alias("modified_at"))
    return chosen.join(files.select("path", "content"), "path").select("folder", "path", "modified_at", "content")


def latest_snapshot_links(snapshots: DataFrame) -> DataFrame:
    """Links of the newest link file of each folder; an invalid newest file gives none."""
    files = latest_snapshot_files(snapshots)
    rows = files.select("folder", "path", F.posexplode(parse_links(F.col("content"))).alias("idx", "l"))
    return rows.select("folder", "path", F.col("idx").cast("int").alias("idx"),
                       *[F.col("l")[f].alias(f) for f in ["ramz_code", "ramz_id", "url", "bac_value", "bac_text"]])


def link_set(snapshots: DataFrame) -> DataFrame:
    """Distinct links ``(bac_value, ramz_code, ramz_id, url)`` of all valid ``ramz_links_`` files.

    ``bac_text`` is taken from the link's first occurrence by (path, idx) that has one.
    """
    links = snapshot_links(snapshots)
    first = F.struct(F.col("bac_text").isNull(), F.col("path"), F.col("idx"))
    return (links.groupBy("bac_value", "ramz_code", "ramz_id", "url")
            .agg(F.min_by("bac_text", first).alias("bac_text")))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the link files: a file counts only when it is a JSON array
# of objects. `LINK_ROWS` is a shared CTE prefix with one row per link object of every file.

LINK_ROWS = """
files AS (SELECT path, modified_at, content, regexp_extract(path, '[^/]*$') AS name,
                 regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder
          FROM link_snapshots),
valid AS (SELECT * FROM files
          WHERE json_valid(content) AND json_type(content) = 'ARRAY'
            AND (json_array_length(content) = 0
                 OR list_bool_and(list_transform(CAST(json_extract(content, '$[*]') AS JSON[]),
                                                 lambda x: json_type(x) = 'OBJECT')))),
elements AS (SELECT path, name, folder, modified_at, content,
                    unnest(range(json_array_length(content)::BIGINT)) AS i
             FROM valid),
link_rows AS (SELECT path, name, folder, modified_at, CAST(i AS INTEGER) AS idx,
                     json_extract_string(content, '$[' || i || '].ramz_code') AS ramz_code,
                     json_extract_string(content, '$[' || i || '].ramz_id') AS ramz_id,
                     json_extract_string(content, '$[' || i || '].url') AS url,
                     json_extract_string(content, '$[' || i || '].bac_value') AS bac_value,
                     json_extract_string(content, '$[' || i || '].bac_text') AS bac_text
              FROM elements)
"""

SNAPSHOT_LINKS_SQL = f"""
WITH {LINK_ROWS}
SELECT path, idx, ramz_code, ramz_id, url, bac_value, bac_text FROM link_rows WHERE starts_with(name, 'ramz_links_')
"""

LINK_DISTRIBUTION_SQL = f"""
WITH {LINK_ROWS}
SELECT coalesce(bac_text, 'Unknown') AS bac_text, count(*) AS count
FROM link_rows WHERE starts_with(name, 'ramz_links_') GROUP BY 1 ORDER BY 2 DESC, 1
"""

LATEST_SNAPSHOT_LINKS_SQL = f"""
WITH {LINK_ROWS},
newest AS (SELECT folder, path FROM files WHERE contains(name, 'ramz') AND ends_with(name, '.json')
           QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, path DESC) = 1)
SELECT l.folder, l.path, l.idx, l.ramz_code, l.ramz_id, l.url, l.bac_value, l.bac_text
FROM link_rows l JOIN newest USING (path)
"""

# Distinct links of the valid ramz_links_ files, with the first bac text that is present.
LINK_SET = f"""
{LINK_ROWS},
link_set AS (SELECT bac_value, ramz_code, ramz_id, url,
                    arg_min(bac_text, struct_pack(missing := bac_text IS NULL, p := path, i := idx)) AS bac_text
             FROM link_rows WHERE starts_with(name, 'ramz_links_')
             GROUP BY bac_value, ramz_code, ramz_id, url)
"""

RESUME_PENDING_FETCHES_SQL = f"""
WITH {LINK_ROWS},
newest AS (SELECT folder, path, modified_at FROM files WHERE contains(name, 'ramz') AND ends_with(name, '.json')
           QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, path DESC) = 1),
links AS (SELECT DISTINCT l.folder, n.modified_at, l.bac_value, l.ramz_code, l.ramz_id, l.url
          FROM link_rows l JOIN newest n USING (path))
SELECT folder, bac_value, ramz_code, ramz_id, url FROM links k
WHERE NOT EXISTS (SELECT 1 FROM fetch_log f WHERE f.url = k.url AND f.method = 'GET' AND f.status = 200
                  AND f.html IS NOT NULL AND f.html <> '' AND f.fetched_at >= k.modified_at)
"""
