"""Turning counted rows back into single ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one row that a task makes in one go.
COPIES_AT_ONCE = 10_000


def repeat_rows(df: DataFrame, times: str, at_once: int = COPIES_AT_ONCE) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column; not at all for 0 or NULL.

    Copies are dealt to the tasks in lots of ``at_once``, so neither a row with very many copies nor
    neighbouring rows of one key with many copies are left to a single task.
    """
    kept = [c for c in df.columns if c != times]
    lots = df.filter(F.col(times) > 0).select(
        *kept, times, F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(at_once).cast("long"))).alias("_made"))
    lots = lots.repartition(*kept, "_made")
    return lots.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(at_once), F.col(times) - F.col("_made"))))).select(*kept)
