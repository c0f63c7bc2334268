"""Forecasts of monthly series, one per group, in plain aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seasonal_forecast(series: DataFrame, group: str, month: str, value: str, months: int = 12,
                      smoothing: int = 3) -> DataFrame:
    """Continue each group's monthly series by ``months`` months: its present level times the usual share of each calendar month.

    A calendar month's share is its value against the mean of the twelve months around it, averaged
    over the years.  The level is the mean of the values without these shares, in which each month counts
    a ``smoothing``-th less than the next (exponential smoothing).  It isn't extended by a trend, which over a year
    does more harm than good wherever growth ends.  ``low`` and ``high`` lie 1.96 times as far away as levels half the forecast's length apart
    have differed in the last two years.  All groups continue from the latest month in the table.  Months
    without a row or a value are left out, and a group needs a year and a half of them.

    Returns ``group``, ``month``, ``forecast``, ``low`` and ``high``; no value goes below 0.
    """
    known = series.filter(F.col(value).isNotNull()).select(group, month, F.col(value).cast("double").alias("v"))
    last = known.agg(F.max(month)).scalar()
    points = known.withColumns({"age": F.months_between(last, month).cast("int"), "season": F.month(month)})
    near = points.select(group, "v", "age", F.explode(F.sequence(F.lit(-6), F.lit(6))).alias("shift")).select(
        group, (F.col("age") + F.col("shift")).alias("age"), F.when(F.abs("shift") == 6, 0.5).otherwise(1.0).alias("w"), "v")
    around = near.groupBy(group, "age").agg((F.sum(F.col("v") * F.col("w")) / F.sum("w")).alias("usual"), F.sum("w").alias("weight")).filter("weight = 12")
    shares = points.join(around, [group, "age"]).groupBy(group, "season").agg(F.avg(F.try_divide("v", "usual")).alias("share"))
    steady = points.join(shares, [group, "season"]).select(group, "age", F.try_divide("v", "share").alias("level"))
    weight = F.pow(F.lit(1 - 1 / smoothing), F.col("age"))
    level = steady.groupBy(group).agg((F.sum(F.col("level") * weight) / F.sum(weight)).alias("level"))
    later = steady.select(group, (F.col("age") + max(1, months // 2)).alias("age"), F.col("level").alias("later"))
    drift = steady.filter("age < 24").join(later, [group, "age"]).groupBy(group).agg(
        F.sqrt(F.avg(F.pow(F.col("level") - F.col("later"), F.lit(2)))).alias("drift"))
    ahead = level.join(drift, group).select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead")).withColumn(month, F.add_months(last, F.col("ahead")))
    return ahead.withColumn("season", F.month(month)).join(shares, [group, "season"]).select(
        group, month, *[F.greatest(F.lit(0.0), (F.col("level") + k * 1.96 * F.col("drift")) * F.col("share")).alias(name)
                        for name, k in (("forecast", 0), ("low", -1), ("high", 1))])
