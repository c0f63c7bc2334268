"""Delivered files with damaged records, corrected weeks, and partitions of stored tables."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from ledgerly.plans import weekly_retail as wr
from ledgerly.sources.schemas import schema_of
from ledgerly.sources.sinks import replace_partitions, write_table
from ledgerly.sources.tables import load_csv_table, read_csv_table
from tests.test_plans import physical_plan

RAW = schema_of("weekly_sales")
# invented sales of three weeks in two years
WEEKS = [("8/6/20", "NORTH", "Retail", "C1", "New", 2, 10), ("15/6/20", "NORTH", "Retail", "C2", "New", 4, 20), ("15/6/20", "NORTH", "Retail", "C2", "New", 4, 20),
         ("10/6/19", "SOUTH", "Shopify", None, "Guest", 5, 30), (None, "SOUTH", "Shopify", "F3", "Guest", 5, 7)]


def fresh():
    return tempfile.mkdtemp(prefix="ledgerly-test-")


def delivered(*lines):
    path = f"{fresh()}/week.csv"
    with open(path, "w") as file:
        file.write(",".join(RAW.fieldNames()) + "\n" + "".join(f"{line}\n" for line in lines))
    return path


@pytest.fixture
def table(spark):
    path = f"{fresh()}/clean"
    write_table(wr.clean_weekly_sales(spark.createDataFrame(WEEKS, RAW)), path, partition_by=["calendar_year"])
    return path


def sales(df):
    return sorted((r.to_date, r.sales) for r in df.collect() if r.to_date), df.filter("to_date is null").count()


def files(path):
    return {os.path.relpath(f, path) for f in glob.glob(f"{path}/*/*.parquet")}


def test_a_corrected_week_replaces_its_rows_in_one_partition(spark, table):
    before = files(table)
    # made up for the test: one good record and two damaged ones
    path = delivered("15/6/20,NORTH,Retail,C2,New,4,25", "15/6/20,NORTH,Retail,C3,New,4,n/a", "15/6/20,NORTH,Retail,C3,New,4,1.5")
    out = fresh()
    want = ([(dt.date(2019, 6, 10), 30), (dt.date(2020, 6, 8), 10), (dt.date(2020, 6, 15), 25)], 1)
    assert sales(wr.correct_weekly_sales(spark, table, path, out)) == want
    untouched = {f for f in before if "calendar_year=2020" not in f}
    assert len(untouched) == 2 and {f for f in files(table) if "calendar_year=2020" not in f} == untouched
    damaged = spark.read.parquet(f"{out}/delivered").filter("damaged = 'true'").select("record")
    assert sorted(r.record for r in damaged.collect()) == ["15/6/20,NORTH,Retail,C3,New,4,1.5", "15/6/20,NORTH,Retail,C3,New,4,n/a"]
    assert sales(wr.correct_weekly_sales(spark, table, path)) == want


def test_a_file_without_good_records_changes_nothing(spark, table):
    before = files(table)
    rows = wr.correct_weekly_sales(spark, table, delivered("15/6/20,NORTH,Retail,C3,New,4,n/a"))
    assert rows.count() == 5 and files(table) == before


def test_a_failed_replacement_leaves_the_table(spark, table):
    before = files(table)
    rows = wr.open_clean_weekly_sales(spark, table).filter("calendar_year = 2020")
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_partitions(rows.selectExpr("*", "if(sales = 20, raise_error('stopped on purpose'), 1) as checked"), table, ["calendar_year"])
    assert files(table) == before and wr.open_clean_weekly_sales(spark, table).count() == 5


def test_damaged_records_are_counted_and_strict_loading_stays_the_default(spark):
    path = delivered("8/6/20,NORTH,Retail,C1,New,2,10", "8/6/20,NORTH,Retail", "8/6/20,NORTH,Retail,C1,New,two,10")
    loaded = load_csv_table(spark, path, "weekly_sales", f"{fresh()}/t")
    assert loaded.n_damaged == loaded.damaged.count() == 2 and [r.sales for r in loaded.records.collect()] == [10]
    with pytest.raises(Exception):
        read_csv_table(spark, path, "weekly_sales").collect()
    whole = load_csv_table(spark, delivered("8/6/20,NORTH,Retail,C1,New,2,10"), "weekly_sales", f"{fresh()}/t")
    assert (whole.n_damaged, whole.damaged.count(), whole.records.count()) == (0, 0, 1)


def test_a_partition_gets_few_files_from_many_tasks(spark):
    path = f"{fresh()}/t"
    write_table(spark.range(0, 10_000, 1, 100).selectExpr("id", "id % 3 as year"), path, partition_by=["year"])
    assert len(files(path)) <= 6 and spark.read.parquet(path).count() == 10_000


def test_reports_read_only_their_year_of_the_stored_table(spark, table):
    report = wr.before_after_change_job(spark, "", clean_table=table)
    plan = physical_plan(report)
    assert "PartitionFilters: [isnotnull(calendar_year" in plan and "= 2020)]" in plan
    assert [tuple(r)[:3] for r in report.collect()] == [(10, 40, 30)]
