"""Invariants over the sample tables: shares add up, row counts hold, layout does not change answers."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerly.plans import consumer_goods as cg
from ledgerly.plans import loyalty as ly
from ledgerly.plans import weekly_retail as wr
from ledgerly.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_demographic_shares_add_to_100(tables):
    for r in wr.demographic_share(wr.clean_weekly_sales(tables.weekly_sales)).collect():
        assert r.pct_sales_family + r.pct_sales_couples + r.pct_sales_unknown == pytest.approx(100.0, abs=1e-9)


def test_ledger_keeps_every_sale(tables):
    sales = tables.diner_sales
    assert ly.member_ledger(sales, tables.diner_menu, tables.diner_members).count() == sales.count()


def test_answers_do_not_depend_on_partitioning(tables):
    sales = tables.fact_sales_monthly
    reshuffled = sales.repartition(13, "customer_code")
    for job in (cg.peak_row_quartile, cg.unique_product_change, cg.product_volume_change):
        assert sorted(map(tuple, job(sales).collect())) == sorted(map(tuple, job(reshuffled).collect()))


def test_channel_shares_add_to_about_100(tables):
    shares = cg.channel_share(tables.fact_sales_monthly, tables.dim_customer, tables.fact_gross_price)
    total = shares.agg(F.sum("percentage")).first()[0]
    assert abs(float(total) - 100.0) <= 0.005 * shares.count()
