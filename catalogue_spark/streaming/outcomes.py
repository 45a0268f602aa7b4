"""Running fetch successes and failures per URL kind and day, as the fetch log arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogue_spark.session import run_folder
from catalogue_spark.streaming.source import fetch_stream, run_available, write_batch


def url_kind(url: Column) -> Column:
    """home (/index.php), search (nbac=), detail (filiere.php?id=) or other."""
    return (F.when(url.endswith("/index.php"), "home").when(url.contains("nbac="), "search")
            .when(url.contains("filiere.php?id="), "detail").otherwise("other"))


def stream_outcome_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final per-(kind, day) counts after processing the fetch log as a stream.

    Each micro-batch writes one small row per fetch under its batch id, so a replay after a
    restart overwrites it. Copies of a fetch are dropped when the result is read, however late
    they came.
    """
    work = work_dir or run_folder(spark, "stream_outcome_counts")
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    rows = fetch_stream(spark, data_dir).select(
        "fetch_id", url_kind(F.col("url")).alias("kind"), F.to_date("fetched_at").alias("day"), ok.alias("ok"))
    out = f"{work}/outcomes"
    sink = rows.writeStream.foreachBatch(lambda df, batch_id: write_batch(df.distinct(), out, batch_id))
    run_available(sink, f"{work}/checkpoint")
    fetches = spark.read.schema("fetch_id bigint, kind string, day date, ok boolean").parquet(out).dropDuplicates(["fetch_id"])
    return fetches.groupBy("kind", "day").agg(F.count_if("ok").alias("successes"), F.count_if(~F.col("ok")).alias("failures"))
