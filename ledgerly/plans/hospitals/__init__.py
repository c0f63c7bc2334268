"""Hospital outcomes: clean the yearly rows, then report deaths, cases and survival.

``hospital_outcomes`` has one row per year, hospital and condition, plus
statewide summary rows (county 'AAAA').  'None' marks a missing id or
coordinate.  Reports group by year, condition or hospital, all bounded by
the hospital list, so each is one partial aggregate and a shuffle of partial
sums; year-over-year comparisons are windows over those aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerly.functions.columns import exact_ratio, nullify, strict_cast
from ledgerly.sources.sinks import run_folder, store_and_reload
from ledgerly.sources.tables import Tables, read_csv_table

SUMMARY_COUNTY = "AAAA"
CLEAN_COLUMNS = ["incident_year", "county", "hospital", "hospital_id", "procedure_condition",
                 "adjusted_mortality_rate", "death_count", "cases", "hospital_ratings", "longitude", "latitude"]


def load_hospital_outcomes_csv(spark: SparkSession, path: str, encoding: str = "windows-1251") -> DataFrame:
    """Load exported hospital outcome rows (CSV with header) with the declared schema."""
    return read_csv_table(spark, path, "hospital_outcomes", encoding=encoding)


def load_hospital_file(spark: SparkSession, path: str, encoding: str = "windows-1251", out_path: str | None = None,
                       line_breaks: bool = True) -> DataFrame:
    """Load the published file (CSV with header) and store it as a typed table.

    Quoted texts may hold line breaks; for that, a single task reads each file.  A
    large file without them is read by many tasks with ``line_breaks=False``.
    """
    raw = read_csv_table(spark, path, "hospital_outcomes", encoding=encoding, line_breaks=line_breaks)
    return store_and_reload(raw, out_path or f"{run_folder(spark, 'hospital_file')}/hospital_outcomes")


def clean_hospital_outcomes(raw: DataFrame) -> DataFrame:
    """Drop summary and county-less rows, type the hospital id, NULL the 'None' coordinates.

    An id that is neither digits nor 'None' fails the job.
    """
    rows = raw.filter(F.col("county").isNotNull() & (F.col("county") != SUMMARY_COUNTY))
    oid = nullify("oshpdid", ["None"])
    return rows.select(
        "incident_year", "county", "hospital",
        strict_cast(oid, oid.rlike(r"^\s*[0-9]+\s*$"), "int", "hospital id").alias("hospital_id"),
        "procedure_condition", "adjusted_mortality_rate", "death_count", "cases", "hospital_ratings",
        nullify("longitude", ["None"]).alias("longitude"), nullify("latitude", ["None"]).alias("latitude"))


def hospital_counts(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("hospital").alias("hospitals"))


def yearly_death_stats(clean: DataFrame) -> DataFrame:
    """Per year over complete rows: total deaths and cases, floored mean, smallest and largest deaths."""
    full = clean.filter(F.col("death_count").isNotNull() & F.col("cases").isNotNull())
    return full.groupBy("incident_year").agg(
        F.sum("death_count").cast("long").alias("yearly_death"),
        F.sum("cases").cast("long").alias("yearly_cases"),
        F.floor(F.avg("death_count")).cast("long").alias("avg_death"),
        F.min("death_count").alias("minimum_death_yearly"),
        F.max("death_count").alias("max_death_yearly"))


def hospital_mortality_ratio(clean: DataFrame) -> DataFrame:
    """Each hospital's deaths against those expected for its cases, over all years.

    Expected are the deaths that its cases would have had at the general rate of their year and
    condition, so a hospital isn't blamed for its size or for hard cases.  Above 1 means more deaths than expected.
    """
    grain = ["incident_year", "procedure_condition"]
    full = clean.filter(F.col("death_count").isNotNull() & F.col("cases").isNotNull())
    sums = full.groupBy("hospital_id", *grain).agg(F.min("hospital").alias("hospital"), F.sum("cases").alias("cases"), F.sum("death_count").alias("deaths"))
    general = sums.groupBy(*grain).agg(F.coalesce(F.try_divide(F.sum("deaths").cast("double"), F.sum("cases").cast("double")), F.lit(0.0)).alias("rate"))
    same = [F.col(f"h.{c}").eqNullSafe(F.col(f"g.{c}")) for c in grain]
    rated = sums.filter(F.col("hospital_id").isNotNull()).alias("h").join(general.alias("g"), same)
    total = rated.groupBy("hospital_id").agg(F.min("hospital").alias("hospital"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
                                             F.sum(F.col("cases") * F.col("rate")).alias("expected_deaths"))
    return total.withColumn("mortality_ratio", F.try_divide(F.col("deaths").cast("double"), F.col("expected_deaths")))


def deaths_by_year(clean: DataFrame) -> DataFrame:
    return clean.groupBy("incident_year").agg(F.sum("death_count").cast("long").alias("total_deaths"))


def condition_mortality(clean: DataFrame) -> DataFrame:
    """Deaths and cases per condition and 100 * deaths / cases, exact to 2 decimals."""
    sums = clean.groupBy("procedure_condition").agg(F.sum("death_count").cast("long").alias("death_total"),
                                                    F.sum("cases").cast("long").alias("cases"))
    return sums.select("procedure_condition", "death_total", "cases",
                       exact_ratio("death_total", "cases", 2, factor=100, precision=30).alias("pct_share_to_cases"))


def deaths_by_place(clean: DataFrame, keys: tuple[str, ...] = ("hospital", "county")) -> DataFrame:
    """Deaths per place; ``keys=("county",)`` gives deaths per county."""
    return clean.groupBy(*keys).agg(F.sum("death_count").cast("long").alias("total"))


def deaths_by_county(clean: DataFrame) -> DataFrame:
    """Total deaths per county, all years."""
    return deaths_by_place(clean, ("county",))


def hospital_death_extremes(clean: DataFrame) -> DataFrame:
    """Hospitals (name and county) with the most and with the fewest total deaths, ties kept.

    Totals are over all years; hospitals with no recorded deaths have no
    total and take no part.  ``extreme`` says 'most' or 'fewest'.
    """
    totals = deaths_by_place(clean).filter(F.col("total").isNotNull())
    lo_hi = totals.agg(F.min("total").alias("_lo"), F.max("total").alias("_hi"))
    marked = totals.withColumn("_lo", lo_hi.select("_lo").scalar()).withColumn("_hi", lo_hi.select("_hi").scalar())
    at_extreme = marked.filter((F.col("total") == F.col("_lo")) | (F.col("total") == F.col("_hi")))
    return at_extreme.select("hospital", "county", "total",
                             F.when(F.col("total") == F.col("_hi"), "most").otherwise("fewest").alias("extreme"))


def _condition_year_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("incident_year", "procedure_condition").agg(
        F.sum("death_count").cast("long").alias("totals"))


def leading_causes(clean: DataFrame) -> DataFrame:
    """Per year, the condition(s) with the largest non-NULL death total."""
    totals = _condition_year_totals(clean).filter(F.col("totals").isNotNull())
    top = F.max("totals").over(Window.partitionBy("incident_year"))
    return (totals.withColumn("_top", top).filter(F.col("totals") == F.col("_top"))
            .select("incident_year", "procedure_condition"))


def yearly_condition_change(clean: DataFrame) -> DataFrame:
    """Deaths per condition and year against the condition's previous year present."""
    totals = _condition_year_totals(clean)
    w = Window.partitionBy("procedure_condition").orderBy("incident_year")
    prev_year = F.lag("incident_year").over(w)
    prev_total = F.lag("totals").over(w)
    return totals.select(
        "incident_year", "procedure_condition", "totals",
        F.coalesce(prev_year.cast("string"), F.lit("first year")).alias("previous_year"),
        prev_total.alias("previous_death_count"),
        (F.col("totals") - prev_total).alias("diff"))


def condition_survival(clean: DataFrame, complete_rows_only: bool = False) -> DataFrame:
    """Per year and condition: cases, survivors over complete rows, and their percentage (2 dp).

    By default a row with NULL deaths adds to the cases but not to the
    survivors; ``complete_rows_only=True`` leaves such rows out of both.
    """
    complete = F.col("cases").isNotNull() & F.col("death_count").isNotNull()
    cases = F.when(complete, F.col("cases")) if complete_rows_only else F.col("cases")
    sums = clean.groupBy("incident_year", "procedure_condition").agg(
        F.sum(cases).cast("long").alias("total_cases"),
        F.sum(F.when(complete, F.col("cases") - F.col("death_count"))).cast("long").alias("survivors"))
    return sums.select("incident_year", "procedure_condition", "total_cases", "survivors",
                       exact_ratio("survivors", "total_cases", 2, factor=100, precision=30).alias("pct_survivors"))


def hospital_drill_down(clean: DataFrame, year: int = 2020, deaths: int = 0) -> DataFrame:
    """The clean rows behind a statistic: one year and one death count."""
    return clean.filter((F.col("incident_year") == year) & (F.col("death_count") == deaths))


# --- jobs over a folder of tables -------------------------------------------

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_hospital_outcomes(Tables(spark, tables_dir).hospital_outcomes)


def clean_hospital_outcomes_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the clean hospital rows for later jobs, partitioned by incident_year; returns the stored table."""
    path = out_path or f"{run_folder(spark, 'clean_hospital_outcomes')}/hospital_outcomes"
    return store_and_reload(_clean(spark, tables_dir), path, partition_by=["incident_year"])


def hospital_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hospital_counts(_clean(spark, tables_dir))


def yearly_death_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_death_stats(_clean(spark, tables_dir))


def hospital_mortality_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hospital_mortality_ratio(_clean(spark, tables_dir))


def deaths_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_by_year(_clean(spark, tables_dir))


def condition_mortality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return condition_mortality(_clean(spark, tables_dir))


def deaths_by_place_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return deaths_by_place(_clean(spark, tables_dir), **params)


def deaths_by_county_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_by_county(_clean(spark, tables_dir))


def hospital_death_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hospital_death_extremes(_clean(spark, tables_dir))


def leading_causes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leading_causes(_clean(spark, tables_dir))


def yearly_condition_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_condition_change(_clean(spark, tables_dir))


def condition_survival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return condition_survival(_clean(spark, tables_dir))


def hospital_drill_down_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return hospital_drill_down(_clean(spark, tables_dir), **params)
