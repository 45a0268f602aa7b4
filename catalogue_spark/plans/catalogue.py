"""Jobs over the published catalogue and its reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogue_spark import site
from catalogue_spark.operators import catalogue as cat
from catalogue_spark.operators import editions, enrichment, graduates, probes, similar
from catalogue_spark.session import run_folder
from catalogue_spark.sources import versions
from catalogue_spark.sources.tables import fetch_log, table


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "catalogue")


def load_catalogue(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The score history by programme and year; :func:`load_catalogue_job` sets invalid rows aside."""
    return load_catalogue_job(spark, data_dir, quarantine_dir or run_folder(spark, "quarantine"))


def load_catalogue_job(spark: SparkSession, data_dir: str, quarantine_dir: str) -> DataFrame:
    """Load the score history and write the rows that are not valid to ``quarantine_dir``."""
    scores = cat.load_scores(_catalogue(spark, data_dir))
    scores.filter(~F.col("valid")).write.mode("errorifexists").parquet(quarantine_dir)
    return scores


def catalogue_scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.scores_long(_catalogue(spark, data_dir))


def score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.score_validation(cat.scores_long(_catalogue(spark, data_dir)))


def programme_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.programme_lookup(_catalogue(spark, data_dir), table(spark, data_dir, "programme_codes"))


def institution_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.institution_name_match(_catalogue(spark, data_dir), table(spark, data_dir, "institution_directory"))


def search_queries(spark: SparkSession, data_dir: str, country: str = "country") -> DataFrame:
    return cat.search_queries(table(spark, data_dir, "institution_directory"), country)


def institution_directory_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.directory_rebuild(_catalogue(spark, data_dir))


def enhanced_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue record with its institution's profile, images and employment data nested in."""
    supplied = [table(spark, data_dir, name) for name in ("institution_profiles", "image_links", "assets", "alumni_surveys")]
    return enrichment.enhanced_catalogue(_catalogue(spark, data_dir), *supplied)


def completeness_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.completeness_targets(enhanced_catalogue(spark, data_dir))


def record_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.record_completeness(_catalogue(spark, data_dir))


def university_score_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.university_score_trends(_catalogue(spark, data_dir))


def programme_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.programme_score_changes(_catalogue(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.approx_score_quantiles(_catalogue(spark, data_dir))


def score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.score_forecast(_catalogue(spark, data_dir))


def catalogue_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enhanced records with directory rows, programme names and figures of their university."""
    return cat.catalogue_enrichment(enhanced_catalogue(spark, data_dir), table(spark, data_dir, "institution_directory"),
                                    table(spark, data_dir, "programme_codes"))


def probe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return probes.probe_summary(table(spark, data_dir, "probe_logs"))


def asset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return probes.asset_check(table(spark, data_dir, "assets"))


def approx_daily_urls(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day of fetched_at: exact distinct fetches and approximate distinct URLs.

    Copies are removed by fetch_id first, so the day totals are plain counts; the URL count
    is a HyperLogLog++ sketch merged across partitions (relative error ``rsd``).
    """
    rows = fetch_log(spark, data_dir).select("fetch_id", "url", F.to_date("fetched_at").alias("day")).distinct()
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("url", rsd).alias("urls"))


def score_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.score_history_gaps(_catalogue(spark, data_dir))


def catalogue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl's records against the published catalogue (see ``operators.catalogue``)."""
    from catalogue_spark.plans.crawl import records
    return cat.catalogue_drift(records(spark, data_dir), _catalogue(spark, data_dir))


# --- editions --------------------------------------------------------------------------


def update_catalogue(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Replace the stored catalogue at ``table_path`` by its update with the newest edition.

    The first update starts from the table ``catalogue``. The result is written as the next version
    of the stored table, which readers see only when it is complete.
    """
    path = table_path or run_folder(spark, "catalogue")
    stored = versions.read_latest(spark, path)
    before = _catalogue(spark, data_dir) if stored is None else stored.select(*site.CATALOGUE_FIELDS)
    return spark.read.parquet(versions.write_next(editions.update_catalogue(before, table(spark, data_dir, "catalogue_edition")), path))


def clean_catalogue(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The updated catalogue, cleaned; removed scores go to ``quarantine_dir`` with programme, year and text."""
    updated = editions.update_catalogue(_catalogue(spark, data_dir), table(spark, data_dir, "catalogue_edition")).select(*site.CATALOGUE_FIELDS)
    editions.removed_scores(updated).write.mode("errorifexists").parquet(quarantine_dir or run_folder(spark, "quarantine"))
    return editions.clean_catalogue(updated)


def institution_directory_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    both = _catalogue(spark, data_dir).unionByName(table(spark, data_dir, "catalogue_edition"))
    return enrichment.institution_directory_gaps(both, table(spark, data_dir, "institution_directory"))


def image_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.image_gaps(_catalogue(spark, data_dir), table(spark, data_dir, "image_links"), table(spark, data_dir, "assets"))


# --- choosing a programme --------------------------------------------------------------


def similar_programmes(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    return similar.similar_programmes(_catalogue(spark, data_dir), k)


def employment_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return graduates.employment_statistics(table(spark, data_dir, "alumni_surveys"))


def time_to_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graduates.time_to_first_job(table(spark, data_dir, "alumni_surveys"), _catalogue(spark, data_dir))


def best_choices(spark: SparkSession, data_dir: str, min_answers: int = 10) -> DataFrame:
    return graduates.best_choices(_catalogue(spark, data_dir), table(spark, data_dir, "alumni_surveys"), min_answers)
