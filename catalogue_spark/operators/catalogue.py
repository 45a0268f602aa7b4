"""The published catalogue: score history, validation, lookups, completeness and trends.

The catalogue has one row per programme (bac and code), with the history as a map of
year to score text. Rows that repeat a ``ramz_id`` are copies, so they are dropped by key
before any count. The two reference tables (programme codes, institution directory) are
small and fixed; AQE broadcasts them by their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogue_spark import site
from catalogue_spark.functions.text import ascii_decimal, name_key, percent, ustrip

MIN_SCORE = 0
MAX_SCORE = 220
# An ASCII number, optionally signed: what the long form accepts as a score.
ASCII_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def distinct_rows(catalogue: DataFrame) -> DataFrame:
    """One row per programme page id (repeated ids are copies)."""
    return catalogue.dropDuplicates(["ramz_id"])


def scores_long(catalogue: DataFrame) -> DataFrame:
    """One row per programme and history entry: ramz_id, year_text, year, score."""
    rows = distinct_rows(catalogue).select("ramz_id", F.explode("historical_scores").alias("year_text", "score_text"))
    return rows.select(
        "ramz_id", "year_text",
        F.when(F.col("year_text").rlike(r"\A[0-9]{4}\z"), F.col("year_text").cast("int")).alias("year"),
        F.when(F.col("score_text").rlike(ASCII_NUMBER), F.col("score_text").try_cast("double")).alias("score"),
    )


def score_validation(long_scores: DataFrame, lo: float = MIN_SCORE, hi: float = MAX_SCORE) -> DataFrame:
    """Status per score: unparseable, out_of_range (outside [lo, hi]) or ok."""
    s = F.col("score")
    status = F.when(s.isNull(), "unparseable").when((s < lo) | (s > hi), "out_of_range").otherwise("ok")
    return long_scores.select("ramz_id", "year_text", "score", status.alias("status"))


def load_scores(catalogue: DataFrame, lo: float = MIN_SCORE, hi: float = MAX_SCORE) -> DataFrame:
    """One row per programme and year with a four-digit year; the score as decimal(9,4)
    when it is an unsigned ASCII decimal; ``valid`` when it lies in [lo, hi]."""
    rows = distinct_rows(catalogue).select("ramz_id", "ramz_code", "bac_type_id",
                                           F.explode("historical_scores").alias("year_text", "score_text"))
    score = ascii_decimal(F.col("score_text"), "decimal(9,4)")
    out = rows.filter(F.col("year_text").rlike(r"\A[0-9]{4}\z")).select(
        "ramz_id", "ramz_code", "bac_type_id", F.col("year_text").cast("int").alias("year"), "score_text",
        score.alias("score"))
    return out.withColumn("valid", F.coalesce(F.col("score").between(lo, hi), F.lit(False)))


def valid_scores(catalogue: DataFrame) -> DataFrame:
    return load_scores(catalogue).filter("valid")


def programme_lookup(catalogue: DataFrame, codes: DataFrame) -> DataFrame:
    """Name each programme from the last three digits of its code, never from names.

    Names sharing a code are joined sorted with `` | ``; no code gives null.
    """
    names = codes.groupBy("code").agg(
        F.array_join(F.array_sort(F.collect_set(ustrip(F.col("programme_name")))), " | ").alias("code_name"))
    rows = distinct_rows(catalogue).select("ramz_id", "table_specialization", F.substring("ramz_code", -3, 3).alias("code"))
    out = rows.join(names, "code", "left")
    return out.select("ramz_id", "table_specialization", "code_name", F.col("code_name").isNotNull().alias("matched"))


def institution_name_match(catalogue: DataFrame, directory: DataFrame) -> DataFrame:
    """Match catalogue institutions to the directory on spelling-insensitive keys.

    Per distinct (university_name, table_institution): the number of distinct directory rows
    with both keys equal, and the smallest of their locations.
    """
    pairs = catalogue.select("university_name", "table_institution").distinct()
    keyed_pairs = pairs.select("*", name_key(F.col("university_name")).alias("uk"),
                               name_key(F.col("table_institution")).alias("ik"))
    d = directory.select("university_name", "table_institution", "table_location").distinct()
    per_key = d.groupBy(name_key(F.col("university_name")).alias("uk"), name_key(F.col("table_institution")).alias("ik")).agg(
        F.count(F.lit(1)).alias("directory_rows"), F.min("table_location").alias("location"))
    out = keyed_pairs.join(per_key, ["uk", "ik"], "left")
    return out.select("university_name", "table_institution",
                      F.coalesce("directory_rows", F.lit(0)).cast("long").alias("directory_rows"), "location")


def search_queries(directory: DataFrame, country: str = "country") -> DataFrame:
    """Four lookup strings per distinct directory row: campus, building, web and image."""
    d = directory.select("university_name", "table_institution", "table_location").distinct()
    u, i, loc = F.col("university_name"), F.col("table_institution"), F.col("table_location")
    kinds = F.array(
        F.struct(F.lit("campus").alias("kind"), F.concat_ws(" ", u, loc, F.lit("campus")).alias("query")),
        F.struct(F.lit("building").alias("kind"), F.concat_ws(" ", u, loc, F.lit("campus"), F.lit("building")).alias("query")),
        F.struct(F.lit("web").alias("kind"), F.concat_ws(" ", i, loc, F.lit(country)).alias("query")),
        F.struct(F.lit("image").alias("kind"), F.concat_ws(" ", i, loc, F.lit("building")).alias("query")),
    )
    return d.select("university_name", "table_institution", "table_location", F.inline(kinds))


def directory_rebuild(catalogue: DataFrame) -> DataFrame:
    """Distinct (university, institution, location), sorted by the first two in byte order."""
    return (catalogue.select("university_name", "table_institution", "table_location").distinct()
            .orderBy("university_name", "table_institution", "table_location"))


def field_filled(df: DataFrame, field: str) -> Column:
    """A catalogue field is filled when not null, ``''`` or ``'-'``; the history when not
    null and not empty."""
    c = F.col(field)
    if dict(df.dtypes)[field].startswith("map"):
        return F.coalesce(F.size(c) > 0, F.lit(False))
    return F.coalesce(~c.isin("", "-"), F.lit(False))


ESSENTIAL = ["ramz_code", "ramz_id", "ramz_link", "university_name", "bac_type_name", "field_of_study", "historical_scores"]


def record_completeness(catalogue: DataFrame, fields: list[str] = site.CATALOGUE_FIELDS) -> DataFrame:
    """Per programme: percentage of its fields that are filled."""
    rows = distinct_rows(catalogue)
    flags = [field_filled(rows, f).cast("int") for f in fields]
    filled = sum(flags[1:], flags[0])
    return rows.select("ramz_id", percent(filled, F.lit(len(fields))).alias("percent"))


def university_score_trends(catalogue: DataFrame) -> DataFrame:
    """Per university (whitespace-normalised name), bac type and year: programmes, mean,
    minimum and maximum of the valid scores."""
    names = distinct_rows(catalogue).select("ramz_id", ustrip(F.regexp_replace("university_name", r"(?U)\s+", " ")).alias("university"))
    scores = valid_scores(catalogue).join(names, "ramz_id")
    # Scores are unique per (ramz_id, year), so a plain count is the distinct programme count.
    return scores.groupBy("university", "bac_type_id", "year").agg(
        F.count(F.lit(1)).alias("programmes"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
        F.min(F.col("score").cast("double")).alias("min_score"),
        F.max(F.col("score").cast("double")).alias("max_score"),
    )


def programme_score_changes(catalogue: DataFrame) -> DataFrame:
    """Per programme and year: the score, the previous year present and the change."""
    s = valid_scores(catalogue).select("ramz_id", "year", "score")
    w = Window.partitionBy("ramz_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_score = F.lag("score").over(w)
    return s.select("ramz_id", "year", "score", prev_year.alias("prev_year"),
                    (F.col("score") - prev_score).cast("decimal(9,4)").alias("change"))


def approx_score_quantiles(catalogue: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per bac type and year: exact count and approximate quartiles of the valid scores.

    ``percentile_approx`` keeps a mergeable sketch per group, so groups of any size are
    summarised without sorting them; its rank error is 1/accuracy.
    """
    s = valid_scores(catalogue).select("bac_type_id", "year", F.col("score").cast("double").alias("score"))
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    out = s.groupBy("bac_type_id", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("bac_type_id", "year", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"))


def score_forecast(catalogue: DataFrame) -> DataFrame:
    """Next-year score per programme from a least-squares line through its valid history.

    Each programme's line comes from five running sums, so the fit is one aggregation
    with partial combine. One year of history forecasts that year's score again. The
    forecast is clamped to the valid score range.
    """
    s = valid_scores(catalogue).select("ramz_id", "bac_type_id", F.col("year").cast("double").alias("x"),
                                       F.col("score").cast("double").alias("y"), "year")
    agg = s.groupBy("ramz_id", "bac_type_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("year").alias("last_year"), F.max_by("y", "year").alias("last_score"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    next_year = F.col("last_year") + 1
    raw = F.when(F.col("n") > 1, intercept + slope * next_year.cast("double")).otherwise(F.col("last_score"))
    return agg.select("ramz_id", "bac_type_id", F.col("n").alias("years"), "last_year", "last_score",
                      next_year.cast("int").alias("next_year"), F.round(slope, 4).alias("slope"),
                      F.round(F.least(F.greatest(raw, F.lit(float(MIN_SCORE))), F.lit(float(MAX_SCORE))), 2).alias("forecast"))


def nest_by_key(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Collect ``df`` into one sorted array of structs per key, named ``name``."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*others))).alias(name))


def catalogue_enrichment(catalogue: DataFrame, directory: DataFrame, codes: DataFrame) -> DataFrame:
    """Each distinct catalogue record with nested reference data.

    * ``institution_directory``: directory rows matching the record's university and
      institution on spelling-insensitive keys;
    * ``programme_names``: programme names whose code is the last three digits of the code;
    * ``university``: the numbers of programmes and institutions of its university in the catalogue.
    """
    rows = distinct_rows(catalogue).select(
        "*", name_key(F.col("university_name")).alias("_uk"), name_key(F.col("table_institution")).alias("_ik"),
        F.substring("ramz_code", -3, 3).alias("_code"))
    inst = nest_by_key(directory.select(name_key(F.col("university_name")).alias("_uk"),
                                        name_key(F.col("table_institution")).alias("_ik"),
                                        "university_name", "table_institution", "table_location").distinct(),
                       ["_uk", "_ik"], "institution_directory")
    names = nest_by_key(codes.select(F.col("code").alias("_code"), ustrip(F.col("programme_name")).alias("programme_name")).distinct(),
                        ["_code"], "programme_names")
    uni = rows.groupBy("_uk").agg(
        F.struct(F.count(F.lit(1)).alias("programmes"),
                 F.count_distinct("table_institution").alias("institutions")).alias("university"))
    out = rows.join(inst, ["_uk", "_ik"], "left").join(names, "_code", "left").join(uni, "_uk", "left")
    return out.drop("_uk", "_ik", "_code")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports above return, over tables registered as
# views under their own names. Tests run each next to its Spark job and compare the rows.

_DISTINCT_CATALOGUE = "c AS (SELECT * FROM catalogue QUALIFY row_number() OVER (PARTITION BY ramz_id) = 1)"
_HISTORY = (_DISTINCT_CATALOGUE + ", e AS (SELECT ramz_id, ramz_code, bac_type_id, university_name, "
            "unnest(map_keys(historical_scores)) AS year_text, unnest(map_values(historical_scores)) AS score_text "
            "FROM c WHERE historical_scores IS NOT NULL)")

SCORES_LONG_SQL = f"""
WITH {_HISTORY}
SELECT ramz_id, year_text,
       CASE WHEN regexp_full_match(year_text, '[0-9]{{4}}') THEN CAST(year_text AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(score_text, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(score_text AS DOUBLE) END AS score
FROM e
"""

SCORE_VALIDATION_SQL = f"""
WITH l AS ({SCORES_LONG_SQL})
SELECT ramz_id, year_text, score,
       CASE WHEN score IS NULL THEN 'unparseable' WHEN score < 0 OR score > 220 THEN 'out_of_range' ELSE 'ok' END AS status
FROM l
"""

LOAD_CATALOGUE_SQL = f"""
WITH {_HISTORY},
s AS (SELECT *, CASE WHEN regexp_full_match(score_text, '[0-9]+(\\.[0-9]+)?')
                     THEN TRY_CAST(score_text AS DECIMAL(9,4)) END AS score
      FROM e WHERE regexp_full_match(year_text, '[0-9]{{4}}'))
SELECT ramz_id, ramz_code, bac_type_id, CAST(year_text AS INTEGER) AS year, score_text, score,
       coalesce(score BETWEEN 0 AND 220, false) AS valid
FROM s
"""

PROGRAMME_LOOKUP_SQL = f"""
WITH {_DISTINCT_CATALOGUE},
n AS (SELECT code, string_agg(name, ' | ' ORDER BY name) AS code_name
      FROM (SELECT DISTINCT code, regexp_replace(programme_name, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS name
            FROM programme_codes)
      GROUP BY code)
SELECT c.ramz_id, c.table_specialization, n.code_name, n.code_name IS NOT NULL AS matched
FROM c LEFT JOIN n ON right(c.ramz_code, 3) = n.code
"""

DIRECTORY_REBUILD_SQL = """
SELECT DISTINCT university_name, table_institution, table_location FROM catalogue ORDER BY 1, 2, 3
"""

_KEY = "regexp_replace(translate({c}, 'أإآىـ', 'اااي'), '[\\s\\pZ]+', '', 'g')"

NAME_MATCH_SQL = f"""
WITH p AS (SELECT DISTINCT university_name, table_institution FROM catalogue),
d AS (SELECT DISTINCT university_name, table_institution, table_location FROM institution_directory),
k AS (SELECT {_KEY.format(c='university_name')} AS uk, {_KEY.format(c='table_institution')} AS ik,
             count(*) AS directory_rows, min(table_location) AS location
      FROM d GROUP BY 1, 2)
SELECT p.university_name, p.table_institution, coalesce(k.directory_rows, 0) AS directory_rows, k.location
FROM p LEFT JOIN k ON {_KEY.format(c='p.university_name')} = k.uk AND {_KEY.format(c='p.table_institution')} = k.ik
"""

SEARCH_QUERIES_SQL = """
WITH d AS (SELECT DISTINCT university_name AS u, table_institution AS i, table_location AS l FROM institution_directory)
SELECT u, i, l, 'campus', concat_ws(' ', u, l, 'campus') FROM d
UNION ALL SELECT u, i, l, 'building', concat_ws(' ', u, l, 'campus', 'building') FROM d
UNION ALL SELECT u, i, l, 'web', concat_ws(' ', i, l, 'country') FROM d
UNION ALL SELECT u, i, l, 'image', concat_ws(' ', i, l, 'building') FROM d
"""

_FILLED = "({c} IS NOT NULL AND {c} NOT IN ('', '-'))"
_MAP_FILLED = "(historical_scores IS NOT NULL AND cardinality(historical_scores) > 0)"

RECORD_COMPLETENESS_SQL = f"""
WITH {_DISTINCT_CATALOGUE}
SELECT ramz_id, round(100.0 * ({' + '.join(
    (_MAP_FILLED if f == 'historical_scores' else _FILLED.format(c=f)) + '::INT' for f in site.CATALOGUE_FIELDS)}) / 14, 1) AS percent
FROM c
"""

_VALID = f"({LOAD_CATALOGUE_SQL})"

SCORE_TRENDS_SQL = f"""
WITH {_DISTINCT_CATALOGUE},
v AS (SELECT * FROM {_VALID} WHERE valid),
n AS (SELECT ramz_id, trim(regexp_replace(university_name, '[\\s\\pZ]+', ' ', 'g')) AS university FROM c)
SELECT university, bac_type_id, year, count(DISTINCT v.ramz_id) AS programmes, avg(score::DOUBLE) AS mean_score,
       min(score::DOUBLE) AS min_score, max(score::DOUBLE) AS max_score
FROM v JOIN n USING (ramz_id)
GROUP BY 1, 2, 3
"""

SCORE_CHANGES_SQL = f"""
SELECT ramz_id, year, score, lag(year) OVER w AS prev_year, CAST(score - lag(score) OVER w AS DECIMAL(9,4)) AS change
FROM {_VALID} WHERE valid
WINDOW w AS (PARTITION BY ramz_id ORDER BY year)
"""


def score_history_gaps(catalogue: DataFrame) -> DataFrame:
    """Per programme: first and last year with a valid score, how many years have one, and
    the years missing in between (sorted). Each programme's span is at most a few decades,
    so the year sequence is built per row."""
    years = valid_scores(catalogue).groupBy("ramz_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.array_sort(F.collect_set("year")).alias("_years"))
    span = F.sequence(F.col("first_year"), F.col("last_year"))
    return years.select("ramz_id", "first_year", "last_year", F.size("_years").cast("long").alias("years"),
                        F.array_sort(F.array_except(span, F.col("_years"))).alias("missing"))


DRIFT_FIELDS = [("university", "university_name"), ("specialization", "table_specialization"),
                ("institution", "table_institution"), ("last_oriented_score_2024", "score_2024")]


def catalogue_drift(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Crawled records against the published catalogue, matched on the page id.

    One row per record that differs from its catalogue row: the sorted names of the record
    fields that differ from the catalogue's (university, specialization, institution, and
    the latest score against the catalogue's 2024 score), compared after stripping ends.
    """
    from catalogue_spark.functions.urls import query_param
    rec = records.select("bac_value", "ramz_url", query_param(F.col("ramz_url"), "id").alias("ramz_id"),
                         *[F.col(r) for r, _ in DRIFT_FIELDS])
    cat = distinct_rows(catalogue).select("ramz_id", "university_name", "table_specialization", "table_institution",
                                          F.col("historical_scores")["2024"].alias("score_2024"))
    both = rec.join(cat, "ramz_id")
    diffs = F.array_compact(F.array(*[
        F.when(~ustrip(F.col(r)).eqNullSafe(ustrip(F.col(c))), F.lit(r)) for r, c in DRIFT_FIELDS]))
    return both.select("bac_value", "ramz_url", "ramz_id", F.array_sort(diffs).alias("changed")).filter(F.size("changed") > 0)


SCORE_HISTORY_GAPS_SQL = f"""
WITH v AS (SELECT * FROM {_VALID} WHERE valid),
y AS (SELECT ramz_id, min(year) AS first_year, max(year) AS last_year, list_sort(list_distinct(list(year))) AS ys
      FROM v GROUP BY ramz_id)
SELECT ramz_id, first_year, last_year, len(ys) AS years,
       list_filter(range(first_year, last_year + 1), lambda x: NOT list_contains(ys, x)) AS missing
FROM y
"""
