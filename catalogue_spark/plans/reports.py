"""Profiles of the programme records of one crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogue_spark.operators import profile
from catalogue_spark.plans.crawl import records


def completeness_truthy(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.completeness_truthy(records(spark, data_dir))


def completeness_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.completeness_strict(records(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(records(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str, field: str = "governorate", drop_blank: bool = True) -> DataFrame:
    return profile.value_counts(records(spark, data_dir), field, drop_blank)


def distinct_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_summary(records(spark, data_dir))


def top_universities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return profile.top_universities(records(spark, data_dir), k)


def top_share(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return profile.top_share(records(spark, data_dir), k)


def numeric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_scores(records(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return profile.score_histogram(profile.numeric_scores(records(spark, data_dir)), bins)


def record_preview(spark: SparkSession, data_dir: str, n: int = 3, width: int = 60) -> DataFrame:
    return profile.record_preview(records(spark, data_dir), n, width)
