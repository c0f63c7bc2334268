"""Dashboard metrics: revenue and occupancy of hotels, category shares and monthly cash flow.

Generic building blocks that take the column names to use, plus
``dashboard_metrics``, which feeds them from ``dashboard_feed`` and returns one
long table (metric, period, grp, value) that a BI tool can pivot.  Every
metric is an aggregate at a calendar grain; windows run only over the
aggregated rows, and each aggregate is computed once for all metrics taken from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerly.functions.columns import exact_ratio
from ledgerly.plans.hotels import feed_records, property_kpis
from ledgerly.sources.tables import Tables


def _window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def weekly_revenue(df: DataFrame, date_col: str, amount_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Revenue per week (starting Monday) and group, with the change from the group's previous week present."""
    weekly = df.groupBy(F.to_date(F.date_trunc("week", F.col(date_col))).alias("week"), *by).agg(
        F.sum(amount_col).alias("revenue"))
    prev = F.lag("revenue").over(_window(by).orderBy("week"))
    return weekly.withColumn("change", F.col("revenue") - prev)


def category_share(df: DataFrame, by: Sequence[str], category: str, weight: str | None = None) -> DataFrame:
    """Rows (or the sum of ``weight``) per category within each ``by`` group, and its percent share (2 dp)."""
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(*by, category).agg(amount.alias("n"))
    counts = counts.withColumn("_total", F.sum("n").over(_window(by)))
    return counts.withColumn("pct", exact_ratio("n", "_total", 2, factor=100)).drop("_total")


def as_metrics(df: DataFrame, period: str, grp: Column, **values: str) -> DataFrame:
    """One row per row of ``df`` and metric: ``values`` names each metric's column; missing values are left out."""
    each = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(column).cast("double").alias("value")) for name, column in values.items()])
    rows = df.select(F.col(period).alias("period"), grp.cast("string").alias("grp"), F.inline(each))
    return rows.filter(F.col("value").isNotNull()).select("metric", "period", "grp", "value")
