"""Plan checks: every job stays in built-in expressions and never plans a cartesian product."""

import contextlib
import importlib
import io
import os

import pytest

from ledgerly.plans import sql_names
from tests.oracle import normalise

DOMAINS = ["consumer_goods", "loyalty", "weekly_retail", "subscriptions", "delivery", "hospitals"]
WRITES = {"clean_customer_orders", "clean_runner_orders", "clean_weekly_sales", "clean_hospital_outcomes",
          "runner_ratings", "delivery_report"}
CASES = [(d, n) for d in DOMAINS for n in sql_names(f"ledgerly.plans.{d}") if n not in WRITES]


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    from ledgerly.plans import consumer_goods as cg
    plan = physical_plan(cg.top_products_per_division_job(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(fiscal_year), EqualTo(fiscal_year,2021)" in plan
    assert "ReadSchema: struct<product_code:string,sold_quantity:int,fiscal_year:int>" in plan


def test_speed_inputs_are_computed_once_per_row(spark, data_root):
    """The speed is one decimal division, with each input converted once."""
    from ledgerly.plans import delivery as dl
    plan = physical_plan(dl.delivery_speed_job(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("as decimal(18,10))") == 1


def test_clean_tables_in_buckets_are_joined_without_a_shuffle(spark, data_root):
    import tempfile

    from ledgerly.plans import delivery as dl
    from ledgerly.sources.sinks import open_buckets
    folder = os.path.join(data_root, "sf0.001")
    path = tempfile.mkdtemp(prefix="ledgerly-test-")
    lines, trips = dl.store_delivery_tables(spark, folder, path, buckets=4)
    reopened = [open_buckets(spark, f"{path}/{name}", df.schema, "order_id", 4) for name, df in
                (("customer_orders", lines), ("runner_orders", trips))]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for tables in ((lines, trips), reopened):
            speeds = dl.delivery_speed(*tables)
            assert "Exchange" not in physical_plan(speeds)
            assert sorted(map(tuple, speeds.collect())) == sorted(map(tuple, dl.delivery_speed_job(spark, folder).collect()))
        for report in (dl.delivery_report, dl.net_profit, dl.revenue, dl.runner_ratings, dl.customer_distance):
            from_raw = report(*dl._tables(spark, folder)).collect()
            assert normalise(report(lines, trips).collect()) == normalise(from_raw)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_quartiles_are_placed_without_a_window_over_all_rows(spark, data_root):
    """Windows run within ranges of rows, or over one row per range."""
    from ledgerly.operators.ranking import ntile_sums
    from ledgerly.sources.tables import Tables
    keys = ["date", "product_code", "customer_code", "sold_quantity"]
    plan = physical_plan(ntile_sums(Tables(spark, os.path.join(data_root, "sf0.001")).fact_sales_monthly, 4, keys, "sold_quantity"))
    assert plan.count("windowspecdefinition(") == plan.count("windowspecdefinition(_range#") == 2
