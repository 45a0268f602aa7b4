"""Readers of the crawl tables stored as Parquet under one data folder.

Each reader declares nothing about partitioning: Spark splits the files by
``spark.sql.files.maxPartitionBytes`` and prunes columns and row groups from the
projections and filters applied downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per HTTP response or failed request; a fetch_id may be delivered twice."""
    return table(spark, data_dir, "fetch_log")


def has_body(html: Column) -> Column:
    """True when a response body is present and not empty."""
    return html.isNotNull() & (html != "")


def is_home(url: Column) -> Column:
    return url.endswith("/index.php")


def is_listing(url: Column) -> Column:
    return url.contains("nbac=")


def is_detail(url: Column) -> Column:
    return url.contains("filiere.php?id=")


def good_pages(fetch: DataFrame) -> DataFrame:
    """Responses with status 200 and a non-empty body."""
    return fetch.filter((F.col("status") == 200) & has_body(F.col("html")))
