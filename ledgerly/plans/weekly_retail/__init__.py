"""Weekly retail: clean the weekly sales slices, then report on calendar, platform and segments.

``weekly_sales`` holds many rows per week, region, platform and segment; they
add up.  ``week_date`` is the Monday of the week as day/month/two-digit year
text.  Every report here is one conditional aggregate over the cleaned rows
(no self-joins), grouped at a grain bounded by the calendar, so the shuffles
carry only partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.functions.columns import day_first_date, exact_ratio, padded_weekday, week_from_jan1
from ledgerly.operators.cleaning import decode_by_char
from ledgerly.sources.schemas import schema_of
from ledgerly.sources.sinks import replace_partitions, run_folder, store_and_reload
from ledgerly.sources.tables import Tables, load_csv_table

AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}


def clean_weekly_sales(raw: DataFrame, week: str = "iso") -> DataFrame:
    """Typed, enriched weekly sales: parsed date, week number, month, year, decoded segment.

    ``week`` is "iso" (ISO 8601 week) or "jan1" (seven-day blocks from 1
    January, so 2020-06-15 is week 24 instead of 25).  One output row per input row.  The text 'null' in ``segment`` becomes
    'unknown'; age band and demographic decode its last and first character.
    ``avg_transactions`` is sales per transaction, exact to 2 decimals.
    """
    d = day_first_date("week_date")
    seg = F.when(F.col("segment") == "null", F.lit("unknown")).otherwise(F.col("segment"))
    return (raw.withColumn("to_date", d).withColumn("segment", seg)
            .select("to_date",
                    (F.weekofyear("to_date") if week == "iso" else week_from_jan1("to_date")).cast("int")
                    .alias("week_num"),
                    F.month("to_date").cast("int").alias("month_num"),
                    F.year("to_date").cast("int").alias("calendar_year"),
                    "region", "platform", "segment",
                    decode_by_char("segment", "last", AGE_BANDS).alias("age_band"),
                    decode_by_char("segment", "first", DEMOGRAPHICS).alias("demographic"),
                    "transactions", "sales",
                    exact_ratio("sales", "transactions", 2, precision=30).alias("avg_transactions")))


def reporting_weekdays(clean: DataFrame) -> DataFrame:
    """Distinct weekday names of the reporting dates ('monday   ')."""
    return clean.filter(F.col("to_date").isNotNull()).select(padded_weekday("to_date").alias("week_day")).distinct()


def missing_weeks(clean: DataFrame, first: int = 1, last: int = 52) -> DataFrame:
    """Week numbers in ``first..last`` that no row reports in any year.

    Rows without a date have no week and change nothing.
    """
    weeks = clean.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("weeks"))
    reported = clean.select(F.col("week_num").alias("weeks")).distinct()
    return weeks.join(reported, "weeks", "left_anti")


def event_week(clean: DataFrame, date: str = "2020-06-15") -> DataFrame:
    """The week number(s) under which a given reporting date appears (week_num)."""
    return clean.filter(F.col("to_date") == F.lit(date).cast("date")).select("week_num").distinct()


def yearly_transactions(clean: DataFrame) -> DataFrame:
    return clean.groupBy("calendar_year").agg(F.sum("transactions").cast("long").alias("total_transactions"))


def region_month_sales(clean: DataFrame) -> DataFrame:
    return clean.groupBy("region", "month_num").agg(F.sum("sales").cast("long").alias("total_sales"))


def platform_transactions(clean: DataFrame) -> DataFrame:
    return clean.groupBy("platform").agg(F.sum("transactions").cast("long").alias("total_transactions"))


def platform_share(clean: DataFrame) -> DataFrame:
    """Monthly percentage of sales on Retail and on Shopify, exact to 2 decimals."""
    rows = clean.filter(F.col("to_date").isNotNull())
    sales = F.col("sales")
    per_month = rows.groupBy("calendar_year", "month_num").agg(
        F.sum(F.when(F.col("platform") == "Retail", sales).otherwise(F.lit(0))).alias("retail"),
        F.sum(F.when(F.col("platform") == "Shopify", sales).otherwise(F.lit(0))).alias("shopify"),
        F.sum(sales).alias("total"))
    return per_month.select(
        "calendar_year", "month_num",
        exact_ratio("retail", "total", 2, factor=100, precision=30).alias("pct_retail"),
        exact_ratio("shopify", "total", 2, factor=100, precision=30).alias("pct_shopify"))


def demographic_share(clean: DataFrame) -> DataFrame:
    """Yearly percentage of sales by demographic (unrounded); the three shares add to 100."""
    rows = clean.filter(F.col("to_date").isNotNull())
    sales = F.col("sales")
    per_year = rows.groupBy("calendar_year").agg(
        *[F.sum(F.when(F.col("demographic") == d, sales).otherwise(F.lit(0))).alias(d)
          for d in ("Families", "Couples", "unknown")],
        F.sum(sales).alias("total"))

    def share(c: str):
        return F.try_divide(F.lit(100.0) * F.col(c).cast("double"), F.col("total").cast("double"))
    return per_year.select("calendar_year", share("Families").alias("pct_sales_family"),
                           share("Couples").alias("pct_sales_couples"),
                           share("unknown").alias("pct_sales_unknown"))


def segment_contribution(clean: DataFrame, platform: str = "Retail") -> DataFrame:
    """Sales on one platform by age band and demographic, all years."""
    return (clean.filter(F.col("platform") == platform)
            .groupBy("age_band", "demographic").agg(F.sum("sales").cast("long").alias("total_sales")))


def transaction_value(clean: DataFrame) -> DataFrame:
    """Ceiling of total sales over total transactions per year, for Retail and Shopify."""
    rows = clean.filter(F.col("to_date").isNotNull() & F.col("sales").isNotNull())

    def atv(platform: str):
        on = F.col("platform") == platform
        s = F.sum(F.when(on, F.col("sales"))).cast("decimal(20,0)")
        t = F.sum(F.when(on, F.col("transactions"))).cast("decimal(20,0)")
        return F.ceil(F.try_divide(s, F.when(t != 0, t))).cast("long")
    return rows.groupBy("calendar_year").agg(atv("Retail").alias("atv_retail"),
                                             atv("Shopify").alias("atv_shopify"))


def _before_after_sums(rows: DataFrame, before: tuple[int, int], after: tuple[int, int], keys: list[str]):
    week, sales = F.col("week_num"), F.col("sales")
    aggs = [F.sum(F.when(week.between(*before), sales)).cast("long").alias("before_change"),
            F.sum(F.when(week.between(*after), sales)).cast("long").alias("after_change")]
    return rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)


def before_after_change(clean: DataFrame, year: int = 2020, before: tuple[int, int] = (13, 24),
                        after: tuple[int, int] = (25, 37)) -> DataFrame:
    """Sales in the before and after weeks of one year, the difference and its percentage (unrounded)."""
    sums = _before_after_sums(clean.filter(F.col("calendar_year") == year), before, after, [])
    diff = F.col("after_change") - F.col("before_change")
    return sums.select("before_change", "after_change", diff.alias("diff"),
                       F.try_divide(F.lit(100.0) * diff.cast("double"), F.col("before_change").cast("double"))
                       .alias("pct"))


def before_after_by_year(clean: DataFrame, years: tuple[int, ...] = (2018, 2019, 2020),
                         before: tuple[int, int] = (13, 24), after: tuple[int, int] = (25, 37)) -> DataFrame:
    """The before-and-after comparison for each listed year with rows in those weeks; pct to 2 dp."""
    week = F.col("week_num")
    rows = clean.filter(F.col("calendar_year").isin(*years) & (week.between(*before) | week.between(*after)))
    sums = _before_after_sums(rows, before, after, ["calendar_year"])
    diff = F.col("after_change") - F.col("before_change")
    return sums.select("calendar_year", "before_change", "after_change", diff.alias("diff"),
                       exact_ratio(diff, "before_change", 2, factor=100, precision=30).alias("pct"))


# --- the stored clean table --------------------------------------------------

def open_clean_weekly_sales(spark: SparkSession, path: str) -> DataFrame:
    """The clean table that ``clean_weekly_sales_job`` stored; filters on calendar_year read those years only."""
    schema = clean_weekly_sales(spark.createDataFrame([], schema_of("weekly_sales"))).schema
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def correct_weekly_sales(spark: SparkSession, clean_table: str, file_path: str, out_path: str | None = None) -> DataFrame:
    """Apply a delivered file of corrected weeks to the stored clean table, and return the table.

    The file has the columns of the raw weekly sales.  Its records replace all stored rows of the same
    weeks (``to_date``); only the partitions of their years are written again.  Damaged records are
    set aside in a table of their own under ``out_path`` and replace nothing.  Applying a file twice is the same as once.
    """
    loaded = load_csv_table(spark, file_path, "weekly_sales", f"{out_path or run_folder(spark, 'correct_weekly_sales')}/delivered")
    delivered = clean_weekly_sales(loaded.records).filter(F.col("to_date").isNotNull())
    years = [r.calendar_year for r in delivered.select("calendar_year").distinct().collect()]
    if years:
        stored = open_clean_weekly_sales(spark, clean_table).filter(F.col("calendar_year").isin(years))
        kept = stored.join(delivered.select("to_date").distinct(), "to_date", "left_anti")
        replace_partitions(kept.unionByName(delivered), clean_table, ["calendar_year"])
    return open_clean_weekly_sales(spark, clean_table)


# --- jobs over a folder of tables -------------------------------------------

def _clean(spark: SparkSession, tables_dir: str, clean_table: str | None = None) -> DataFrame:
    """The clean rows: those of the stored table ``clean_table`` if given, else cleaned from the raw table."""
    return open_clean_weekly_sales(spark, clean_table) if clean_table else clean_weekly_sales(Tables(spark, tables_dir).weekly_sales)


def clean_weekly_sales_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the raw weekly sales and store them for later jobs; returns the stored table.

    The table is partitioned by calendar_year, so later jobs that filter on
    a year read only that year's files.
    """
    path = out_path or f"{run_folder(spark, 'clean_weekly_sales')}/clean_weekly_sales"
    return store_and_reload(_clean(spark, tables_dir), path, partition_by=["calendar_year"])


def reporting_weekdays_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None) -> DataFrame:
    return reporting_weekdays(_clean(spark, tables_dir, clean_table))


def missing_weeks_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None, **params) -> DataFrame:
    return missing_weeks(_clean(spark, tables_dir, clean_table), **params)


def event_week_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None, **params) -> DataFrame:
    return event_week(_clean(spark, tables_dir, clean_table), **params)


def yearly_transactions_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None) -> DataFrame:
    return yearly_transactions(_clean(spark, tables_dir, clean_table))


def region_month_sales_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None) -> DataFrame:
    return region_month_sales(_clean(spark, tables_dir, clean_table))


def platform_transactions_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None) -> DataFrame:
    return platform_transactions(_clean(spark, tables_dir, clean_table))


def platform_share_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None) -> DataFrame:
    return platform_share(_clean(spark, tables_dir, clean_table))


def demographic_share_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None) -> DataFrame:
    return demographic_share(_clean(spark, tables_dir, clean_table))


def segment_contribution_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None, **params) -> DataFrame:
    return segment_contribution(_clean(spark, tables_dir, clean_table), **params)


def transaction_value_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None) -> DataFrame:
    return transaction_value(_clean(spark, tables_dir, clean_table))


def before_after_change_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None, **params) -> DataFrame:
    return before_after_change(_clean(spark, tables_dir, clean_table), **params)


def before_after_by_year_job(spark: SparkSession, tables_dir: str, clean_table: str | None = None, **params) -> DataFrame:
    return before_after_by_year(_clean(spark, tables_dir, clean_table), **params)
