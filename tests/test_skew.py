"""A customer holding a third of all rows: results stay whole and equal to plain window versions.

AQE's skew thresholds are lowered and broadcast joins are off, so the joins
run as shuffled joins with the hot key in one partition, as on large input.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerly.plans import loyalty as ly
from ledgerly.sources.schemas import schema_of

SKEW_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
             "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    rng = random.Random(11)
    day = dt.date(2021, 1, 1)
    sales = [("HOT" if i % 3 == 0 else f"C{rng.randint(1, 300):03d}", day + dt.timedelta(rng.randint(0, 200)),
              rng.randint(1, 6)) for i in range(6000)]
    sales += sales[:50]
    members = [("HOT", day + dt.timedelta(100))] + [(f"C{i:03d}", day + dt.timedelta(i % 150)) for i in range(1, 300, 2)]
    menu = [(i, f"item{i}", i * 2) for i in range(1, 6)]
    yield (spark.createDataFrame(sales, schema_of("diner_sales")), spark.createDataFrame(menu, schema_of("diner_menu")),
           spark.createDataFrame(members, schema_of("diner_members")))
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ranked_ledger_with_a_hot_customer(spark, skewed):
    sales, menu, members = skewed
    got = ly.ranked_member_ledger(sales, menu, members)
    ledger = ly.member_ledger(sales, menu, members)
    flag = F.col("member") == "Y"
    w = Window.partitionBy("customer_id", flag).orderBy("order_date")
    want = ledger.withColumn("ranking", F.when(flag, F.rank().over(w)))
    assert got.count() == sales.count()
    assert _bag(got) == _bag(want)


@pytest.mark.parametrize("job", [ly.member_ledger, ly.ranked_member_ledger])
def test_no_task_gets_all_rows_of_a_hot_customer(spark, skewed, job):
    """With broadcasts off, the join sees counts only, and the repeated rows are spread over the tasks."""
    sales, menu, members = skewed
    hot = F.col("customer_id") == "HOT"
    bought = sales.filter(hot).count()
    counted = ly.purchase_counts(sales.unionAll(sales).unionAll(sales)).filter(hot)
    assert counted.count() == sales.filter(hot).distinct().count() < bought
    tasks = job(sales, menu, members).filter(hot).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == bought and max(r["count"] for r in tasks) < bought / 2


def test_copies_of_one_row_are_made_by_several_tasks(spark, skewed):
    from ledgerly.operators.repeats import repeat_rows
    df = spark.createDataFrame([("a", 95), ("b", 1), ("c", 0), (None, 3), ("d", None)], "k string, n long")
    got = repeat_rows(df, "n", at_once=10)
    assert {r.k: r["count"] for r in got.groupBy("k").count().collect()} == {"a": 95, "b": 1, None: 3}
    assert got.filter("k = 'a'").select(F.spark_partition_id()).distinct().count() > 1


def test_trips_with_a_hot_order_id(spark, skewed):
    from ledgerly.plans import delivery as dl
    rows = [(i, 1 + i % 4, "2021-01-01 18:10:00", f"{i % 20}km", f"{10 + i % 30} mins", "") for i in range(1, 400)]
    rows += [(7, 4, "2021-01-01 18:10:00", "7km", "17 mins", "")] * 2000
    trips = spark.createDataFrame(rows, schema_of("runner_orders"))
    got = dl.clean_trips(trips)
    assert got.count() == 399
    assert got.filter("order_id = 7").select("runner_id", "distance", "duration").collect() == [(4, 7.0, 17)]
    want = trips.distinct().count()
    assert want == 399
