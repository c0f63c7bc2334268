"""Subscriptions: plan journeys, trials, churn, conversions, plan mix and upgrades.

``subscriptions`` is a log with one row per plan change; a plan holds until
the customer's next row.  Plans: 0 trial, 1 basic monthly, 2 pro monthly,
3 pro annual, 4 churn.  Exact repeated rows are one event.

Per-customer facts (first trial date, first annual date, state at a date, the
row right after the first trial) are minima or maxima of a sort key, so they
are partial aggregates and a customer with many rows never lands whole in one
task.  ``downgrades`` looks at consecutive rows of one year in a plain window: after
repeated rows are dropped, a customer has at most one row per day and plan there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerly.functions.columns import exact_ratio
from ledgerly.operators.ranking import rank_from_counts
from ledgerly.sources.sinks import run_folder, store_and_reload
from ledgerly.sources.tables import Tables

# Plan names by plan_id.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
# Prices of the plans that are paid every month and every year.
MONTHLY_PRICES = {1: "9.90", 2: "19.90"}
YEARLY_PRICES = {3: "199.00"}
TRIAL, BASIC, PRO, ANNUAL, CHURN = 0, 1, 2, 3, 4


def plan_name(c: str | Column = "plan_id") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for pid, name in PLAN_NAMES.items():
        out = F.when(c == pid, name) if out is None else out.when(c == pid, name)
    return out


def _events(subs: DataFrame) -> DataFrame:
    return subs.select("customer_id", "plan_id", "start_date").distinct()


def _all_customers(subs: DataFrame) -> Column:
    """Distinct customers of the whole log, as a scalar subquery."""
    return subs.agg(F.count_distinct("customer_id")).scalar()


def customer_journeys(subs: DataFrame, customer_ids: list[int] | None = None) -> DataFrame:
    """Every row with its plan name and the rank of its start date within the customer.

    ``customer_ids`` restricts the history to chosen customers.
    """
    if customer_ids is not None:
        subs = subs.filter(F.col("customer_id").isin(*customer_ids))
    named = subs.withColumn("plan_name", plan_name())
    return rank_from_counts(named, ["customer_id"], "start_date", "rank_start", nulls_last=True).select(
        "customer_id", "plan_id", "start_date", "plan_name", "rank_start")


def customer_count(subs: DataFrame) -> DataFrame:
    return subs.agg(F.count_distinct("customer_id").alias("customers"))


def monthly_trials(subs: DataFrame) -> DataFrame:
    """Trial starts per calendar month."""
    trials = _events(subs).filter((F.col("plan_id") == TRIAL) & F.col("start_date").isNotNull())
    return trials.groupBy(F.trunc("start_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("sub_count"))


def yearly_plan_events(subs: DataFrame) -> DataFrame:
    return _events(subs).groupBy(F.year("start_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("events"))


def plan_events_after(subs: DataFrame, cutoff: str | dt.date = "2020-12-31") -> DataFrame:
    """Events per plan with a start date strictly after ``cutoff``."""
    after = _events(subs).filter(F.col("start_date") > F.lit(cutoff).cast("date"))
    return after.groupBy("plan_id").agg(F.count(F.lit(1)).alias("count_sub")).select(
        "plan_id", plan_name().alias("plan_name"), "count_sub")


def churn_rate(subs: DataFrame) -> DataFrame:
    """Percent of all customers with a churn row, 1 decimal."""
    counts = subs.agg(F.count_distinct(F.when(F.col("plan_id") == CHURN, F.col("customer_id"))).alias("c"),
                      F.count_distinct("customer_id").alias("n"))
    return counts.select(exact_ratio("c", "n", 1, factor=100, precision=10).alias("churn_rate"))


def _order_key() -> Column:
    """Sort key of a plan row: start date, then plan id with NULL last; every field but the last non-NULL."""
    pid = F.col("plan_id")
    return F.struct(F.col("start_date").alias("d"), pid.isNull().alias("n"), F.coalesce(pid, F.lit(0)).alias("p"),
                    pid.alias("plan_id"))


def _after_first_trial(subs: DataFrame) -> DataFrame:
    """Per customer with a trial: the plan of the row right after the first trial row (NULL if none).

    Both "first trial row" and "the row after it" are minima of a sort key,
    so this is two partial aggregates and a join on the customer, with no
    window over a customer's rows.
    """
    rows = _events(subs).filter(F.col("start_date").isNotNull()).select("customer_id", _order_key().alias("_k"))
    first = rows.filter(F.col("_k.plan_id") == TRIAL).groupBy("customer_id").agg(F.min("_k").alias("_first"))
    later = rows.join(first, "customer_id", "inner").filter(F.col("_k") > F.col("_first"))
    following = later.groupBy("customer_id").agg(F.min("_k").alias("_next"))
    return first.join(following, "customer_id", "left").select(
        "customer_id", F.col("_next.plan_id").alias("next_plan"))


def trial_churn_rate(subs: DataFrame) -> DataFrame:
    """Percent of all customers whose row after the first trial is a churn, 1 decimal."""
    churned = (_after_first_trial(subs).agg(F.count_if(F.col("next_plan") == CHURN).alias("c"))
               .withColumn("_all", _all_customers(subs)))
    return churned.select(exact_ratio("c", "_all", 1, factor=100, precision=10).alias("churn_rate_from_free"))


def trial_conversions(subs: DataFrame) -> DataFrame:
    """Plan taken right after the trial, as counts and percent of all customers (2 dp)."""
    per_plan = (_after_first_trial(subs).groupBy("next_plan").agg(F.count(F.lit(1)).alias("conversions"))
                .withColumn("_all", _all_customers(subs)))
    return per_plan.select(
        "next_plan", "conversions",
        exact_ratio("conversions", "_all", 2, factor=100, precision=10).alias("conversion_rate"))


def annual_upgrades(subs: DataFrame, year: int = 2020) -> DataFrame:
    """Distinct customers starting the annual plan within calendar ``year``."""
    in_year = (F.col("plan_id") == ANNUAL) & F.col("start_date").between(
        F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    return subs.filter(in_year).agg(F.count_distinct("customer_id").alias("customers"))


def _days_to_annual(subs: DataFrame) -> DataFrame:
    firsts = subs.filter(F.col("start_date").isNotNull()).groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date"))).alias("_trial"),
        F.min(F.when(F.col("plan_id") == ANNUAL, F.col("start_date"))).alias("_annual"))
    return (firsts.filter(F.col("_trial").isNotNull() & F.col("_annual").isNotNull())
            .select("customer_id", F.datediff("_annual", "_trial").alias("days")))


def days_to_annual(subs: DataFrame) -> DataFrame:
    """Ceiling of the mean days from first trial to first annual plan."""
    return _days_to_annual(subs).agg(F.ceil(F.avg("days")).cast("long").alias("avg_days"))


def days_to_annual_bins(subs: DataFrame, width: int = 30, bins: int = 12) -> DataFrame:
    """Customers and mean days to the annual plan in ``width``-day bins (0 below, bins+1 beyond)."""
    # half-open bins over [0, width * bins): 0 below, bins + 1 from the top edge up
    b = F.width_bucket(F.col("days"), F.lit(0), F.lit(width * bins), F.lit(bins)).cast("int")
    return _days_to_annual(subs).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("days").alias("avg_days"))


def downgrades(subs: DataFrame, from_plan: int = PRO, to_plan: int = BASIC, year: int = 2020) -> DataFrame:
    """Distinct customers with a ``from_plan`` row directly followed by ``to_plan`` within ``year``."""
    rows = _events(subs).filter(F.col("start_date").between(
        F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    # within one year a customer has at most one distinct row per day and plan, so the window stays small
    in_order = Window.partitionBy("customer_id").orderBy("start_date", F.col("plan_id").asc_nulls_last())
    rows = rows.withColumn("_next", F.lead("plan_id").over(in_order))
    moved = rows.filter((F.col("plan_id") == from_plan) & (F.col("_next") == to_plan))
    return moved.agg(F.count_distinct("customer_id").alias("customers_downgrade"))


def _months_reached(start: Column, day: Column) -> Column:
    """How many monthly marks after ``start`` lie on or before ``day`` (a mark is the same day of a later month)."""
    months = (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)
    return months - F.when(F.add_months(start, months) > day, 1).otherwise(0)


def cohort_retention(subs: DataFrame) -> DataFrame:
    """Of the customers who started in each month, how many still subscribe k = 0, 1, 2, ... months later.

    A customer counts at every monthly mark up to the latest date of the log,
    and is retained there unless the latest plan by then is churn (the highest
    plan id among rows of one date).  Rows without a date or plan are ignored.

    Plan changes are reduced to one row per customer and monthly mark, so the
    windows hold at most one row per month; equal spans are counted together
    before they are spread over their months.
    """
    complete = subs.filter(F.col("start_date").isNotNull() & F.col("plan_id").isNotNull())
    daily = complete.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
    customer = Window.partitionBy("customer_id")
    began = daily.withColumn("began", F.min("start_date").over(customer))
    # the first mark that sees a change is the one after the last mark before its day
    seen_from = _months_reached(F.col("began"), F.date_sub("start_date", 1)) + 1
    states = (began.withColumn("since", F.when(F.col("start_date") == F.col("began"), 0).otherwise(seen_from))
              .groupBy("customer_id", "began", "since").agg(F.max(F.struct("start_date", "plan_id")).alias("state"))
              .withColumn("end", complete.agg(F.max("start_date")).scalar())
              .withColumn("last", _months_reached(F.col("began"), F.col("end"))))
    until = F.coalesce(F.lead("since").over(customer.orderBy("since")) - 1, F.col("last"))
    spans = (states.select(F.trunc("began", "month").alias("cohort"), "since", F.least(until, "last").alias("until"),
                           (F.col("state.plan_id") != CHURN).alias("stays"))
             .filter(F.col("since") <= F.col("until"))
             .groupBy("cohort", "since", "until", "stays").agg(F.count(F.lit(1)).alias("n")))
    months = spans.select("cohort", F.explode(F.sequence("since", "until")).alias("month_number"), "stays", "n")
    counts = months.groupBy("cohort", "month_number").agg(
        F.sum("n").alias("customers"), F.sum(F.when(F.col("stays"), F.col("n")).otherwise(0)).alias("retained"))
    return counts.select("cohort", F.col("month_number").cast("int").alias("month_number"), "customers", "retained",
                         exact_ratio("retained", "customers", 2, factor=100, precision=10).alias("retention_pct"))


def subscription_payments(subs: DataFrame, monthly: dict[int, str] | None = None, yearly: dict[int, str] | None = None) -> DataFrame:
    """Every payment that subscribers owe: on the first day of a plan and then each month or year while it holds.

    ``monthly`` and ``yearly`` map plans to prices.  A plan holds until the day before the
    customer's next one, and the last one until the latest date in the log.  Where a month lacks the day, its last day is
    taken.  Rows without a plan or a date are ignored, and of several plans from one day the highest counts.
    """
    prices = {plan: (price, months) for table, months in ((monthly or MONTHLY_PRICES, 1), (yearly or YEARLY_PRICES, 12)) for plan, price in table.items()}
    changes = (subs.filter(F.col("plan_id").isNotNull() & F.col("start_date").isNotNull())
               .groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id")))
    following = F.lead("start_date").over(Window.partitionBy("customer_id").orderBy("start_date"))
    held = changes.withColumn("until", F.coalesce(F.date_sub(following, 1), changes.agg(F.max("start_date")).scalar()))
    price, every = (F.coalesce(*[F.when(F.col("plan_id") == plan, F.lit(value[i])) for plan, value in prices.items()]) for i in (0, 1))
    months = (F.year("until") - F.year("start_date")) * 12 + F.month("until") - F.month("start_date")
    due = held.withColumns({"amount": price.cast("decimal(10,2)"), "every": every}).filter(F.col("amount").isNotNull()).withColumn(
        "payment_date", F.explode(F.transform(F.sequence(F.lit(0), months, F.col("every")), lambda m: F.add_months("start_date", m))))
    return due.filter(F.col("payment_date") <= F.col("until")).select("customer_id", "payment_date", "plan_id", "amount")


# --- jobs over a folder of tables -------------------------------------------

def _subs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).subscriptions


def subscription_payments_job(spark: SparkSession, tables_dir: str, out_path: str | None = None, **params) -> DataFrame:
    """Store all payments owed; returns the stored table."""
    payments = subscription_payments(Tables(spark, tables_dir).subscriptions, **params)
    return store_and_reload(payments, out_path or f"{run_folder(spark, 'subscription_payments')}/payments")


def customer_journeys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_journeys(_subs(spark, tables_dir))


def customer_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_count(_subs(spark, tables_dir))


def monthly_trials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_trials(_subs(spark, tables_dir))


def yearly_plan_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_plan_events(_subs(spark, tables_dir))


def plan_events_after_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return plan_events_after(_subs(spark, tables_dir), **params)


def churn_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_rate(_subs(spark, tables_dir))


def trial_churn_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_churn_rate(_subs(spark, tables_dir))


def trial_conversions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_conversions(_subs(spark, tables_dir))


def annual_upgrades_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return annual_upgrades(_subs(spark, tables_dir), **params)


def days_to_annual_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_annual(_subs(spark, tables_dir))


def days_to_annual_bins_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return days_to_annual_bins(_subs(spark, tables_dir), **params)


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(_subs(spark, tables_dir))


def downgrades_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return downgrades(_subs(spark, tables_dir), **params)
