"""Readers for the crawler's own file formats, next to the Parquet tables.

* saved pages: a folder of ``.html`` files, one page per file;
* link lists: JSON arrays of links, and the newest such file of a folder;
* the programme-code CSV (Arabic header) and the institution directory (JSON array);
* the published catalogue as JSON or CSV, with the score history as an object or as
  JSON text.

Every reader declares its schema, so codes stay strings and nothing is inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogue_spark import site
from catalogue_spark.sources.snapshots import parse_links

CATALOGUE_SCHEMA = (
    "ramz_code string, ramz_id string, ramz_link string, university_id string, university_name string, "
    "bac_type_id string, bac_type_name string, field_of_study string, historical_scores map<string,string>, "
    "seven_percent string, table_criteria string, table_institution string, table_location string, "
    "table_specialization string")
DIRECTORY_SCHEMA = "university_name string, table_institution string, table_location string"


def read_pages(spark: SparkSession, folder: str, glob: str = "*.html") -> DataFrame:
    """One row per saved page: ``url`` (the file path), ``html`` (its whole text)."""
    text = spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
    return text.select(F.col("_metadata.file_path").alias("url"), F.col("value").alias("html"))


LINK_FILE_SCHEMA = "path string, modified_at timestamp_ntz, content string"


def _link_files(spark: SparkSession, path: str) -> DataFrame:
    """Link files matching ``path`` as ``link_snapshots`` rows: path, modified_at, content (UTF-8).

    A list saved by :func:`~catalogue_spark.sources.writers.write_links` is a folder of parts with
    one object a line. Each part becomes a row with an array, under the path of the list. No match
    gives no rows.
    """
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LINK_FILE_SCHEMA)
    part, text = r"/part-[^/]*$", F.decode("content", "UTF-8")
    lines = F.concat(F.lit("["), F.regexp_replace(F.trim(text, F.lit("\n")), "\n", ","), F.lit("]"))
    return files.select(F.regexp_replace("path", part, "").alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        F.when(F.col("path").rlike(part), lines).otherwise(text).alias("content"))


def read_link_files(spark: SparkSession, folder: str, glob: str = "*ramz*.json") -> DataFrame:
    """Link files and saved link lists of a folder as ``link_snapshots`` rows."""
    return _link_files(spark, f"{folder.rstrip('/')}/{glob}")


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Links of one JSON array file or saved link list; an empty or unreadable file gives no rows."""
    rows = _link_files(spark, path).select(F.explode(parse_links(F.col("content"))).alias("l"))
    return rows.select(*[F.col("l")[f].alias(f) for f in site.LINK_FIELDS])


def read_latest_snapshot(spark: SparkSession, folder: str, glob: str = "*ramz*.json") -> DataFrame:
    """Links of the newest matching file or saved list of ``folder`` only; never an older one.

    The newest is found in the folder's listing (ties: the larger path), because Spark's readers
    pass over an empty file.
    """
    from catalogue_spark.sources.snapshots import latest_snapshot_links
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{glob}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    newest = max(((f.getModificationTime(), f.getPath().toString()) for f in found), default=None)
    if newest is None:
        return latest_snapshot_links(spark.createDataFrame([], LINK_FILE_SCHEMA))
    return latest_snapshot_links(_link_files(spark, newest[1]))


def read_programme_codes(spark: SparkSession, path: str) -> DataFrame:
    """The two-column code CSV: its Arabic header row is skipped, columns are named here."""
    return spark.read.schema("programme_name string, code string").option("header", True).option(
        "encoding", "UTF-8").csv(path)


def read_institutions(spark: SparkSession, path: str) -> DataFrame:
    """The institution directory: one pretty-printed JSON array of objects."""
    return spark.read.schema(DIRECTORY_SCHEMA).option("multiLine", True).json(path)


def read_catalogue(spark: SparkSession, path: str, fmt: str = "json", array: bool = False) -> DataFrame:
    """The published catalogue from JSON (history as an object) or CSV (history as text).

    JSON is read as JSON Lines, or with ``array`` as one JSON array per file. CSV cannot tell an
    empty text from a missing one; a published catalogue has no missing texts, so both are ``''``.
    """
    if fmt == "json":
        return spark.read.schema(CATALOGUE_SCHEMA).option("multiLine", array).json(path)
    if fmt != "csv":
        raise ValueError(f"unknown catalogue format: {fmt}")
    flat = ", ".join(f"{c} string" for c in site.CATALOGUE_FIELDS)
    raw = (spark.read.schema(flat).option("header", True).option("multiLine", True).option("escape", '"')
           .option("encoding", "UTF-8").csv(path))
    return raw.select(*[F.from_json(F.col(c), "map<string,string>").alias(c) if c == "historical_scores"
                        else F.coalesce(F.col(c), F.lit("")).alias(c) for c in site.CATALOGUE_FIELDS])


def write_catalogue(catalogue: DataFrame, path: str, fmt: str = "json") -> None:
    """Write the catalogue in the published layouts (JSON Lines, or CSV with JSON history)."""
    if fmt == "json":
        catalogue.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
        return
    flat = catalogue.withColumn("historical_scores", F.to_json("historical_scores"))
    (flat.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
