"""Operators against brute-force equivalents on small rows with NULLs, ties and repeats."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerly.operators.ranking import ntile_sums, rank_from_counts, top_k_with_ties


def _rows(seed, n=400):
    rng = random.Random(seed)
    return [(rng.choice([1, 2, 3, None]), rng.choice(["a", "b", "c"]), rng.choice([None, 1, 2, 3, 4, 5]),
             rng.choice([None, -3, 0, 5, 9])) for _ in range(n)]


def test_ntile_sums_equals_ntile_window(spark):
    for seed, n in [(1, 400), (2, 7), (3, 1), (4, 9)]:
        df = spark.createDataFrame(_rows(seed, n), "d int, p string, c int, q int")
        got = {r.bucket: r.total for r in ntile_sums(df, 4, ["d", "p", "c", "q"], "q").collect()}
        order = [F.col(c).asc_nulls_first() for c in ["d", "p", "c", "q"]]
        brute = (df.withColumn("bucket", F.ntile(4).over(Window.orderBy(*order)))
                 .groupBy("bucket").agg(F.sum("q").alias("total")))
        assert got == {r.bucket: r.total for r in brute.collect()}, seed


def test_rank_from_counts_equals_rank_window(spark):
    df = spark.createDataFrame(_rows(5), "d int, p string, c int, q int")
    flag = F.col("q").isNotNull()
    got = rank_from_counts(df, ["p"], "c", "r", where=flag, nulls_last=True)
    w = Window.partitionBy("p", flag).orderBy(F.col("c").asc_nulls_last())
    want = df.withColumn("r", F.when(flag, F.rank().over(w)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_top_k_with_ties_dense(spark):
    df = spark.createDataFrame([("d", "p1", 9), ("d", "p2", 9), ("d", "p3", 7), ("d", "p4", 5), ("d", "p5", 1)],
                               "g string, p string, q int")
    got = sorted((r.p, r.rank) for r in top_k_with_ties(df, ["g"], [F.col("q").desc()], 3).collect())
    assert got == [("p1", 1), ("p2", 1), ("p3", 2), ("p4", 3)]


def test_rank_where_and_table_changes(spark):
    from ledgerly.operators.cleaning import add_empty_column, check_domain, update_where
    from ledgerly.operators.ranking import rank_where
    df = spark.createDataFrame([("a", 1, True), ("a", 1, True), ("a", 2, True), ("a", 0, False)],
                               "k string, v int, f boolean")
    got = sorted((r.v, r.f, r.r) for r in df.withColumn("r", rank_where(F.col("f"), ["k"], ["v"])).collect())
    assert got == [(0, False, None), (1, True, 1), (1, True, 1), (2, True, 3)]
    updated = update_where(df, F.col("v") == 2, {"v": F.col("v") * 10, "f": F.lit(False)})
    assert sorted((r.v, r.f) for r in updated.collect()) == [(0, False), (1, True), (1, True), (20, False)]
    assert add_empty_column(df, "note", "string").schema["note"].dataType.simpleString() == "string"
    labels = spark.createDataFrame([("1",), (None,), ("9",)], "s string")
    assert labels.filter("s <> '9' or s is null").select(check_domain("s", ["1", "2"], "label")).count() == 2
    try:
        labels.select(check_domain("s", ["1", "2"], "label")).collect()
        raise AssertionError("a label outside the domain must fail")
    except Exception as exc:
        assert "label outside" in str(exc)
