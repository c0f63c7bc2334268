"""Running totals over a whole table, computed range by range so that no task orders all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerly.sources.sinks import run_folder, store_and_reload


def running_totals(df: DataFrame, order_by: Sequence[str], totals: Mapping[str, str]) -> DataFrame:
    """Add, for each ``new column: value column`` of ``totals``, the sum over all rows before this one.

    Rows are ordered by ``order_by``, NULLs first, and each row needs a place of
    its own: rows with equal keys come in any order, so aggregate them first.
    A NULL value adds nothing; the first row gets 0.

    The rows are cut into ranges of the order, about equally many in each, and
    stored with the number of their range, so that a task that is run again
    finds the same ranges.  One small table holds a row per range and is the
    only one that is summed up as a whole; within a range the totals are a
    window.  Ranges follow ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = df.repartitionByRange(ranges, *order_by).withColumn("_range", F.spark_partition_id())
    cut = store_and_reload(cut, run_folder(spark, "running-totals"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy("_range").agg(*[F.sum(value).alias(f"_sum_{new}") for new, value in totals.items()])
    offsets = sums.select("_range", *[F.coalesce(F.sum(f"_sum_{new}").over(earlier), F.lit(0)).alias(f"_offset_{new}") for new in totals])
    within = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).rowsBetween(Window.unboundedPreceding, -1)
    placed = cut.withColumns({new: F.coalesce(F.sum(value).over(within), F.lit(0)) for new, value in totals.items()})
    return placed.join(F.broadcast(offsets), "_range").select(
        *df.columns, *[(F.col(new) + F.col(f"_offset_{new}")).alias(new) for new in totals])

