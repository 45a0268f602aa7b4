"""Alternatives to each programme: the same specialization elsewhere, with the closest score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogue_spark.functions.text import name_key
from catalogue_spark.operators.catalogue import distinct_rows, valid_scores

GROUP = ["bac_type_id", "specialization"]


def latest_scores(catalogue: DataFrame) -> DataFrame:
    """``ramz_id, score``: the valid score of each programme's latest year that has one."""
    return valid_scores(catalogue).groupBy("ramz_id").agg(F.max_by("score", "year").alias("score"))


def score_runs(programmes: DataFrame, k: int) -> DataFrame:
    """``bac_type_id, specialization, score, run, entries``: the distinct scores of each group, in runs.

    ``entries`` are as many programmes with that score as any institution's search can need: the
    first ``k`` of each institution, and ``2k`` in all. Neighbouring scores that only one and the
    same institution has form a run; any other score is a run of its own.
    """
    first = Window.partitionBy(*GROUP, "score", "place").orderBy("ramz_id")
    few = Window.partitionBy(*GROUP, "score").orderBy("ramz_id")
    kept = (programmes.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k)
            .withColumn("n", F.row_number().over(few)).filter(F.col("n") <= 2 * k))
    scores = kept.groupBy(*GROUP, "score").agg(
        F.collect_list(F.struct("ramz_id", "place", "score")).alias("entries"),
        F.when(F.min("place") == F.max("place"), F.min("place")).alias("only"))
    rising = Window.partitionBy(*GROUP).orderBy("score")
    starts = F.coalesce(F.col("only") != F.lag("only").over(rising), F.lit(True)).cast("int")
    return scores.withColumn("starts", starts).withColumn("run", F.sum("starts").over(rising)).drop("starts", "only")


def similar_programmes(catalogue: DataFrame, k: int = 2) -> DataFrame:
    """For each programme, the ``k`` with the closest score among those of the same bac and
    specialization at other institutions; ties go to the smaller id.

    Programmes are not paired. The scores of a group are sorted and cut into runs
    (:func:`score_runs`). Of two neighbouring runs at least one has another institution than the
    programme's, so the ``2k`` runs on each side hold all its alternatives, and of a run only the
    ``k`` scores at either end can be among the closest. A group's windows see one row per distinct
    score, of which four decimals allow a bounded number.
    """
    rows = distinct_rows(catalogue).select(
        "ramz_id", "bac_type_id", name_key(F.col("table_specialization")).alias("specialization"), "university_name", "table_institution",
        F.struct(name_key(F.col("university_name")).alias("u"), name_key(F.col("table_institution")).alias("i")).alias("place"))
    programmes = rows.filter(F.col("specialization") != "").join(latest_scores(catalogue), "ramz_id")
    scores = score_runs(programmes, k)
    up, down = (Window.partitionBy(*GROUP, "run").orderBy(order) for order in (F.asc("score"), F.desc("score")))
    ends = scores.withColumn("low", F.row_number().over(up)).withColumn("high", F.row_number().over(down)).filter(F.least("low", "high") <= k)
    runs = ends.groupBy(*GROUP, "run").agg(F.flatten(F.collect_list("entries")).alias("entries"))
    near = Window.partitionBy(*GROUP).orderBy("run").rowsBetween(-2 * k, 2 * k)
    around = runs.select(*GROUP, "run", F.flatten(F.collect_list("entries").over(near)).alias("around"))
    found = programmes.join(scores.select(*GROUP, "score", "run"), [*GROUP, "score"]).join(around, [*GROUP, "run"])
    others = F.filter("around", lambda e: e["place"] != F.col("place"))
    closest = F.slice(F.array_sort(F.transform(others, lambda e: F.struct(
        F.abs(e["score"] - F.col("score")).alias("distance"), e["ramz_id"].alias("id"), (e["score"] - F.col("score")).cast("decimal(10,4)").alias("difference")))), 1, k)
    ranked = found.select("ramz_id", F.posexplode(closest).alias("at", "other"))
    names = rows.select(F.col("ramz_id").alias("alternative_id"), "university_name", "table_institution")
    return ranked.select("ramz_id", (F.col("at") + 1).alias("rank"), F.col("other.id").alias("alternative_id"), F.col("other.difference").alias("score_difference")).join(
        names, "alternative_id").select("ramz_id", "rank", "alternative_id", "university_name", "table_institution", "score_difference")
