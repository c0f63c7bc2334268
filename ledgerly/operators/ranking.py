"""Ranking operators: top k with ties, extremes, conditional ranks, distributed ntile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerly.operators.running_totals import running_totals


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_with_ties(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column],
                    k: int, rank_col: str = "rank", dense: bool = True) -> DataFrame:
    """Rows whose (dense) rank within ``partition_by`` is at most ``k``; ties share a rank.

    The rank filter directly follows the window, so Spark plans a
    ``WindowGroupLimit`` that trims each partition before the shuffle.  Run it
    on data already aggregated to the ranked grain.
    """
    w = Window.partitionBy(*partition_by).orderBy(*_order(order_by))
    ranker = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_col, ranker.over(w).cast("int")).filter(F.col(rank_col) <= k)


def rows_at_extremes(df: DataFrame, value_col: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows holding the smallest or the largest ``value_col`` (per partition), ties kept.

    Uses a min/max window instead of a global ordering, so no single task
    has to sort all rows; NULL values never qualify.
    """
    if not partition_by:
        bounds = df.agg(F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"))
        return df.join(F.broadcast(bounds), (F.col(value_col) == F.col("_lo")) |
                       (F.col(value_col) == F.col("_hi"))).drop("_lo", "_hi")
    w = Window.partitionBy(*partition_by)
    v = F.col(value_col)
    return (df.withColumn("_lo", F.min(v).over(w)).withColumn("_hi", F.max(v).over(w))
              .filter((v == F.col("_lo")) | (v == F.col("_hi"))).drop("_lo", "_hi"))


def rank_where(flag: Column, partition_by: Sequence[str], order_by: Sequence[str | Column]) -> Column:
    """Rank among the rows where ``flag`` is true, NULL elsewhere (gaps after ties)."""
    w = Window.partitionBy(*partition_by, flag).orderBy(*_order(order_by))
    return F.when(flag, F.rank().over(w).cast("int"))


def ntile_sums(df: DataFrame, n: int, order_by: Sequence[str], value_col: str, bucket_col: str = "bucket",
               total_col: str = "total") -> DataFrame:
    """Sum of ``value_col`` per ``ntile(n)`` bucket over the order ``order_by``.

    Equivalent to numbering all rows 1..N in that order (NULLs first), cutting
    them into ``n`` runs of consecutive rows whose sizes differ by at most one
    (the first ``N mod n`` runs get the extra row) and summing each run, but
    no task orders all rows, or all rows of one day or product:

    1. rows are counted per distinct key (a partial aggregate; rows with equal
       keys are interchangeable);
    2. each key's place is a running total over range partitions;
    3. each key adds ``value * overlap`` to every bucket it overlaps.

    One row per bucket that holds rows; ``total_col`` is NULL for a bucket
    whose values are all NULL.
    """
    if value_col not in order_by:
        raise ValueError("value_col must be one of the ordering keys, so equal keys carry equal values")
    keys = running_totals(df.groupBy(*order_by).agg(F.count(F.lit(1)).alias("_c")), order_by, {"_before": "_c"})
    rows = keys.agg(F.sum("_c")).scalar()
    start, end = F.col("_before") + 1, F.col("_before") + F.col("_c")
    base, rem = F.floor(F.col("_n") / n), F.col("_n") % n
    sums = []
    for k in range(1, n + 1):
        b_start = base * (k - 1) + F.least(F.lit(k - 1), rem) + 1
        b_end = b_start + base + F.when(F.lit(k) <= rem, 1).otherwise(0) - 1
        overlap = F.greatest(F.lit(0), F.least(end, b_end) - F.greatest(start, b_start) + 1)
        sums.append(F.struct(
            F.lit(k).alias(bucket_col),
            F.sum(F.when(overlap > 0, overlap * F.col(value_col))).alias(total_col),
            F.sum(overlap).alias("_rows")))
    per_bucket = keys.withColumn("_n", rows).agg(F.array(*sums).alias("_b")).select(F.explode("_b").alias("_b")).select("_b.*")
    return per_bucket.filter(F.col("_rows") > 0).drop("_rows")


def rank_from_counts(df: DataFrame, partition_by: Sequence[str], order_col: str, rank_col: str,
                     where: Column | None = None, nulls_last: bool = False,
                     descending: bool = False) -> DataFrame:
    """Add ``rank() over (partition by .. order by order_col)`` computed from counts.

    The rank of a value is one plus the number of rows of its partition with
    an earlier value, so it can be computed on the table of counts per
    (partition, value) and joined back on (partition, value).  Unlike a plain
    window, no task has to sort all rows of a hot partition: the counts are
    a partial aggregate and the join spreads over both keys.

    With ``where``, only rows where it holds are ranked (among themselves);
    the others get NULL.  NULL values of ``order_col`` share one rank, first
    or (``nulls_last``) after all others.
    """
    flagged = df.withColumn("_ranked", where if where is not None else F.lit(True))
    counts = (flagged.filter(F.col("_ranked"))
              .groupBy(*partition_by, order_col).agg(F.count(F.lit(1)).alias("_n")))
    o = F.col(order_col)
    o = o.desc_nulls_last() if descending and nulls_last else o.desc_nulls_first() if descending else \
        o.asc_nulls_last() if nulls_last else o.asc_nulls_first()
    before = Window.partitionBy(*partition_by).orderBy(o).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*[F.col(c).alias(f"_k_{c}") for c in [*partition_by, order_col]],
                          (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(rank_col))
    cond = [flagged[c].eqNullSafe(ranks[f"_k_{c}"]) for c in [*partition_by, order_col]]
    joined = flagged.join(ranks, cond, "left")
    return joined.select(*df.columns, F.when(F.col("_ranked"), F.col(rank_col)).alias(rank_col))
