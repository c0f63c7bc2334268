"""Forecasts of series whose future is known."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerly.operators.forecasts import seasonal_forecast
from ledgerly.plans import consumer_goods as cg
from ledgerly.sources.tables import Tables

SEASON = [2, 1, 1, 0.5, 0.5, 1, 1, 1, 0.5, 0.5, 1, 2]


def test_a_steady_series_continues_with_its_seasons(spark):
    rows = [(g, dt.date(2018 + i // 12, i % 12 + 1, 1), size * SEASON[i % 12]) for g, size in (("a", 100.0), ("b", 7.0)) for i in range(48)]
    df = spark.createDataFrame([*rows, ("a", dt.date(2022, 1, 1), None), ("new", dt.date(2021, 12, 1), 5.0)], "g string, m date, v double")
    got = {(r.g, r.m): (r.forecast, r.low, r.high) for r in seasonal_forecast(df, "g", "m", "v", months=14).collect()}
    assert set(got) == {(g, dt.date(2022 + i // 12, i % 12 + 1, 1)) for g in "ab" for i in range(14)}
    for (g, month), values in got.items():
        assert values == pytest.approx([{"a": 100, "b": 7}[g] * SEASON[month.month - 1]] * 3)


def test_the_last_year_of_sales_lies_mostly_in_the_range(spark, data_root):
    """The forecast sees the sales before September 2021 only."""
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    ahead = cg.demand_forecast(t.fact_sales_monthly.filter("date < '2021-09-01'"), t.dim_product)
    held_out = ahead.join(cg.monthly_demand(t.fact_sales_monthly, t.dim_product), ["division", "month"])
    inside = held_out.agg(F.avg(F.col("quantity").between(F.col("low"), F.col("high")).cast("int")), F.count("*")).first()
    assert inside[1] == 48 and inside[0] >= 0.8
