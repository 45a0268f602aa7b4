"""What became of former students: employment rates, waiting times and the best programmes.

The survey has one row per answer, and a few programmes have most of them. Answers are therefore
counted per value first, with partial aggregation where they are read, and only counts are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogue_spark.operators.catalogue import distinct_rows
from catalogue_spark.operators.similar import latest_scores

RATE_MONTHS = (6, 12, 24)


def whole_percent(part: Column, total: Column) -> Column:
    """``part`` of ``total`` as a whole percentage, halves rounded up; null when total is 0."""
    return F.round(F.try_divide(part * F.lit(100.0), total)).cast("int")


def employment_by(surveys: DataFrame, keys: list[str]) -> DataFrame:
    """Answers, employment rates, salaries and sectors of ``surveys`` per ``keys``.

    ``employment_rate_N_months`` is the share with a job within N months among those who graduated
    at least N months before they answered. Sectors are ranked by their share of the answers that
    name one.
    """
    since, wait, pay = F.col("months_since_graduation"), F.col("months_to_first_job"), F.col("starting_salary")
    rates = [c for n in RATE_MONTHS for c in (F.count_if(since >= n).alias(f"asked_{n}"), F.count_if((since >= n) & (wait <= n)).alias(f"hired_{n}"))]
    per_sector = surveys.groupBy(*keys, "sector").agg(
        F.count(F.lit(1)).alias("n"), *rates, F.min(pay).alias("low"), F.max(pay).alias("high"), F.sum(pay).alias("pay"), F.count(pay).alias("paid"))
    sums = [F.sum(f"{kind}_{n}").alias(f"{kind}_{n}") for n in RATE_MONTHS for kind in ("asked", "hired")]
    named = F.collect_list(F.when(F.col("sector").isNotNull(), F.struct((-F.col("n")).alias("less"), "sector")))
    grouped = per_sector.groupBy(*keys).agg(
        F.sum("n").alias("answers"), *sums, F.min("low").alias("low"), F.max("high").alias("high"), F.sum("pay").alias("pay"),
        F.sum("paid").alias("paid"), F.array_sort(named).alias("sectors"), F.sum(F.when(F.col("sector").isNotNull(), F.col("n"))).alias("named"))
    shares = F.transform("sectors", lambda s: F.struct(s["sector"].alias("sector"), whole_percent(-s["less"], F.col("named")).alias("percentage")))
    return grouped.select(
        *keys, "answers", *[whole_percent(F.col(f"hired_{n}"), F.col(f"asked_{n}")).alias(f"employment_rate_{n}_months") for n in RATE_MONTHS],
        F.col("low").alias("starting_salary_min"), F.col("high").alias("starting_salary_max"),
        F.try_divide(F.col("pay").cast("double"), F.col("paid")).alias("starting_salary_average"), shares.alias("employment_sectors"))


def employment_statistics(surveys: DataFrame) -> DataFrame:
    """Employment figures per programme and year of the answers (see :func:`employment_by`)."""
    answers = surveys.filter(F.col("ramz_id").isNotNull()).withColumn("data_year", F.year("answered_at"))
    return employment_by(answers, ["ramz_id", "data_year"])


def time_to_first_job(surveys: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per field of study, of the share of graduates with a first job after each month.

    Those still searching count as searching up to the month of their answer. Waits are counted per
    month before they are ordered, so a field's window sees one row per month.
    """
    fields = distinct_rows(catalogue).select("ramz_id", "field_of_study")
    since, wait = F.col("months_since_graduation"), F.col("months_to_first_job")
    waits = surveys.select("ramz_id", F.coalesce(wait, since).alias("month"), wait.isNotNull().alias("found"), F.coalesce(wait > since, F.lit(False)).alias("wrong"))
    per_programme = waits.filter((F.col("month") >= 0) & ~F.col("wrong")).groupBy("ramz_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("found").alias("hired"))
    per_month = per_programme.join(fields, "ramz_id").groupBy("field_of_study", "month").agg(F.sum("n").alias("n"), F.sum("hired").alias("hired"))
    by_month = Window.partitionBy("field_of_study").orderBy("month")
    rest = by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    hired = per_month.withColumn("searching", F.sum("n").over(rest)).filter(F.col("hired") > 0)
    still = F.product(1 - F.col("hired") / F.col("searching")).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hired.select("field_of_study", "month", "searching", "hired", (1 - still).alias("employed_share"))


def best_choices(catalogue: DataFrame, surveys: DataFrame, min_answers: int = 10) -> DataFrame:
    """Programmes that no other of the same bac beats in score needed, employment and salary together.

    Programmes are not paired. Rates are whole percentages, so each programme is entered at every
    rate up to its own; the highest salary so far, in order of the score, then tells for each rate
    and score what the best rival offers.
    """
    figures = employment_by(surveys.filter(F.col("ramz_id").isNotNull()), ["ramz_id"]).select("ramz_id", "answers", "employment_rate_12_months", "starting_salary_average")
    names = distinct_rows(catalogue).select("ramz_id", "bac_type_id", "university_name", "table_institution", "table_specialization")
    rate, pay = F.col("employment_rate_12_months"), F.col("starting_salary_average")
    rows = (names.join(latest_scores(catalogue), "ramz_id").join(figures, "ramz_id")
            .filter((F.col("answers") >= min_answers) & rate.isNotNull() & pay.isNotNull()))
    # One step above the own rate, too, to look up there what better rates offer for the same score.
    entered = rows.select("bac_type_id", "score", F.explode(F.sequence(F.lit(0), rate + 1)).alias("level"), rate.alias("rate"), pay.alias("pay"))
    offers = entered.groupBy("bac_type_id", "level", "score").agg(F.max(F.when(F.col("level") <= F.col("rate"), F.col("pay"))).alias("pay"))
    easier = Window.partitionBy("bac_type_id", "level").orderBy("score")
    best = offers.select("bac_type_id", "level", "score",
                         F.max("pay").over(easier.rowsBetween(Window.unboundedPreceding, 0)).alias("same"),
                         F.max("pay").over(easier.rowsBetween(Window.unboundedPreceding, -1)).alias("lower"))
    above = best.select("bac_type_id", (F.col("level") - 1).alias("level"), "score", F.col("same").alias("higher_rate"))
    rivals = best.join(above, ["bac_type_id", "level", "score"])
    beaten = (F.col("same") > pay) | F.coalesce(F.col("lower") >= pay, F.lit(False)) | F.coalesce(F.col("higher_rate") >= pay, F.lit(False))
    return (rows.withColumn("level", rate).join(rivals, ["bac_type_id", "level", "score"]).filter(~beaten)
            .select("bac_type_id", "ramz_id", "university_name", "table_institution", "table_specialization", "score",
                    "employment_rate_12_months", "starting_salary_average", "answers"))
