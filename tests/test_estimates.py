"""Estimated results against their exact counterparts."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerly.plans import loyalty as ly
from ledgerly.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_buyers_within_five_percent(spark, data_root, folder):
    sales = Tables(spark, os.path.join(data_root, folder)).diner_sales
    exact = {r.m: r.n for r in sales.groupBy(F.trunc("order_date", "month").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r.month_start: r.buyers for r in ly.monthly_buyers_approx(sales).collect()}
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n
