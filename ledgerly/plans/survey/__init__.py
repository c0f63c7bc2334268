"""Workforce survey: load the raw answers, clean them, estimate salaries and publish.

Raw answers arrive as a CSV export (one row per respondent) with the salary as
a band text ('40k-65k', '200k+') and free-text 'Other' answers.  Cleaning is a
single projection fused with the scan; only the reports shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.operators.cleaning import recode_contains
from ledgerly.sources.tables import Tables
from ledgerly.sources.sinks import export_csv, store_and_reload
from ledgerly.sources.tables import read_csv_table

SCORE_COLUMNS = ["satisfaction_salary", "satisfaction_work_life_balance", "satisfaction_coworkers",
                 "satisfaction_management", "satisfaction_upward_mobility", "satisfaction_learning"]
# Industry recoding: the first keyword found (in lower case) decides.
INDUSTRY_RULES = [("reta", "Retail"), ("auto", "Automotive"), ("manu", "Manufacturing")]
LANGUAGE_RULES = [("sql", "SQL")]


def load_survey(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Load the raw survey export with its declared schema; a malformed record fails the job."""
    return read_csv_table(spark, path, "data_survey", sep=sep, encoding=encoding)


def distinct_answers(raw: DataFrame, column: str = "educational_attainment") -> DataFrame:
    """Number of distinct answers in one column."""
    return raw.agg(F.count_distinct(column).alias("n"))


def working_copy(raw: DataFrame) -> DataFrame:
    """The answers without the education column, which the analysis does not use."""
    return raw.drop("educational_attainment")


def parse_salary(df: DataFrame, column: str = "current_salary_usd") -> DataFrame:
    """Add min_salary and max_salary (thousands) from a band text such as '40k-65k' or '200k+'.

    Each side has its unit marks ('k', '+', ',') stripped; an open band
    ('200k+') has max_salary 0.
    """
    def number(part):
        cleaned = F.trim(F.regexp_replace(part, r"[+,kK]", ""))
        return F.when(cleaned == "", F.lit(0)).otherwise(cleaned.cast("int"))
    low = F.split_part(F.col(column), F.lit("-"), F.lit(1))
    high = F.split_part(F.col(column), F.lit("-"), F.lit(2))
    return df.withColumns({"min_salary": number(low), "max_salary": number(high)})


def other_answers(df: DataFrame, column: str = "programming_language") -> DataFrame:
    """Frequency of the answers that contain 'other' (any case), to see what to recode."""
    return (df.filter(F.lower(F.col(column)).contains("other"))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def clean_survey(raw: DataFrame) -> DataFrame:
    """Parsed salary bands, recoded language and industry, missing scores as 0."""
    df = parse_salary(working_copy(raw))
    df = df.withColumns({
        "programming_language_clean": F.when(F.lower("programming_language").contains("sql"), "SQL")
                                       .otherwise(F.col("programming_language")),
        "industry_1": recode_contains("industry", INDUSTRY_RULES),
    })
    return df.fillna(0, subset=SCORE_COLUMNS)


def salary_estimate(df: DataFrame, midpoint: bool = True) -> DataFrame:
    """Add avg_salary: the band midpoint, or the minimum for an open band.

    ``midpoint=False`` reproduces the survey's original formula,
    min + (max div 2), which reads 40k-65k as 72.
    """
    lo, hi = F.col("min_salary"), F.col("max_salary")
    if midpoint:
        est = F.when(hi > 0, (lo + hi) / 2.0).otherwise(lo.cast("double"))
    else:
        est = (lo + F.floor(hi / 2)).cast("double")
    return df.withColumn("avg_salary", est)


def salary_by_group(clean: DataFrame, country: str | None = None, midpoint: bool = True) -> DataFrame:
    """Mean estimated salary per country and ethnicity, 2 decimals; 'other' answers pooled as 'Other'."""
    df = salary_estimate(clean, midpoint)
    if country is not None:
        df = df.filter(F.col("country") == country)
    eth = F.when(F.lower("ethnicity").contains("other"), "Other").otherwise(F.col("ethnicity"))
    return (df.groupBy("country", eth.alias("ethnicity_1"))
            .agg(F.round(F.avg("avg_salary"), 2).alias("over_all_avg")))


def publish_survey(clean: DataFrame, table_path: str, csv_path: str | None = None,
                   midpoint: bool = True) -> DataFrame:
    """Store the clean answers with the salary estimate and optionally export them as CSV."""
    stored = store_and_reload(salary_estimate(clean, midpoint), table_path)
    if csv_path:
        export_csv(stored, csv_path)
    return stored


def clean_publish_survey(spark: SparkSession, csv_in: str, table_path: str, csv_out: str | None = None) -> DataFrame:
    """Load a raw survey export, clean it, store it and export it; returns the stored table.  Repeated responses count once."""
    return publish_survey(clean_survey(load_survey(spark, csv_in).distinct()), table_path, csv_out)


def survey_profile(answers: DataFrame, key: str = "unique_id") -> DataFrame:
    """For every question: how many responses answer it, and how many different answers there are."""
    questions = [c for c in answers.columns if c != key]
    pairs = answers.select(F.explode(F.array(*[F.struct(F.lit(q.lower()).alias("question"), F.col(q).cast("string").alias("answer")) for q in questions])).alias("p"))
    counts = pairs.select("p.*").groupBy("question", "answer").agg(F.count("answer").alias("n"))
    found = counts.groupBy("question").agg(F.sum("n").alias("answered"), F.count("answer").alias("distinct_answers"))
    every = answers.sparkSession.createDataFrame([(q.lower(),) for q in questions], "question string")
    return every.join(found, "question", "left").select("question", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("answered", "distinct_answers")])


def survey_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_profile(Tables(spark, tables_dir).data_survey)


def other_answer_counts(answers: DataFrame, questions: tuple[str, ...] = ("industry", "programming_language")) -> DataFrame:
    """How often each free text that contains 'other', in any case, was given."""
    pairs = answers.select(F.explode(F.array(*[F.struct(F.lit(q.lower()).alias("question"), F.col(q).alias("answer")) for q in questions])).alias("p"))
    return (pairs.select("p.*").filter(F.lower("answer").contains("other"))
            .groupBy("question", "answer").agg(F.count(F.lit(1)).alias("responses")))


def other_answer_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return other_answer_counts(Tables(spark, tables_dir).data_survey)


def salary_by_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per country and ethnicity; repeated responses count once."""
    return salary_by_group(clean_survey(Tables(spark, tables_dir).data_survey.distinct()))
