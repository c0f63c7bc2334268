"""CSV round trips, stored tables and streaming restarts, each in a fresh folder."""

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerly.plans import hospitals as ho
from ledgerly.plans import survey as sv
from ledgerly.sources.schemas import schema_of
from ledgerly.sources.sinks import export_csv, store_and_reload
from ledgerly.streaming import delivery as st


def fresh():
    return tempfile.mkdtemp(prefix="ledgerly-test-")


def test_hospital_csv_in_windows_1251(spark):
    folder = fresh()
    path = f"{folder}/hospitals.csv"
    header = ",".join(schema_of("hospital_outcomes").fieldNames())
    # invented rows for the test; the second hospital name is Cyrillic
    text = (header + "\n2016,Alameda,Alta Bates,106010735,AAA Repair,0.0,0,28,As Expected,-122.25,37.85\n"
            "2017,Fresno,\"Больница, Северная\",None,Hip Fracture,,,,\"\",None,None\n")
    with open(path, "wb") as fh:
        fh.write(text.encode("windows-1251"))
    raw = ho.load_hospital_outcomes_csv(spark, path)
    got = sorted(map(tuple, raw.collect()))
    assert got[1][2] == "Больница, Северная" and got[1][3] == "None"
    assert got[1][6] is None and got[1][8] == ""
    clean = ho.clean_hospital_outcomes(raw)
    assert sorted(r.hospital_id for r in clean.collect() if r.hospital_id) == [106010735]


def test_survey_publish_round_trip(spark):
    folder = fresh()
    cols = schema_of("data_survey").fieldNames()
    # invented survey answers for the test, with a comma and quotes inside answers
    answers = [dict.fromkeys(cols) | {"unique_id": "1", "current_salary_usd": "41k-65k",
                                      "industry": 'Other (Please Specify):"auto", retail', "age": 30},
               dict.fromkeys(cols) | {"unique_id": "2", "current_salary_usd": "225k+", "industry": "Tech",
                                      "satisfaction_salary": 4}]
    src = spark.createDataFrame([tuple(a.values()) for a in answers], schema_of("data_survey"))
    export_csv(src, f"{folder}/raw")
    stored = sv.clean_publish_survey(spark, f"{folder}/raw", f"{folder}/table", f"{folder}/export")
    got = sorted((r.unique_id, r.industry_1, r.avg_salary, r.satisfaction_salary) for r in stored.collect())
    assert got == [("1", "Retail", 53.0, 0), ("2", "Tech", 225.0, 4)]
    back = spark.read.option("header", True).option("escape", '"').csv(f"{folder}/export")
    assert back.count() == 2 and "avg_salary" in back.columns


def test_store_and_reload_keeps_rows_and_order_of_columns(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    stored = store_and_reload(df, f"{fresh()}/t", partition_by=["k"])
    assert stored.columns == ["k", "v"]
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


ARROW_TYPES = {"customer_orders": [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.timestamp("us")],
               "runner_orders": [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.string()]}


def _write_batches(folder, table, batches, start=0):
    """Each batch lands as one Parquet file in ``folder``, as files arriving in a landing folder."""
    names = schema_of(table).fieldNames()
    schema = pa.schema(list(zip(names, ARROW_TYPES[table])))
    for i, batch in enumerate(batches, start):
        cols = list(zip(*batch))
        pq.write_table(pa.table([pa.array(c, t) for c, t in zip(cols, ARROW_TYPES[table])], schema=schema),
                       f"{folder}/part{i:03d}.parquet")


def test_order_volume_survives_a_restart_and_counts_late_lines(spark):
    src, run = fresh(), fresh()
    t = dt.datetime
    early = [(1, 1, 1, None, None, t(2021, 1, 1, 10, 5)), (1, 1, 1, None, None, t(2021, 1, 1, 10, 5))]
    later = [(2, 2, 2, None, None, t(2021, 3, 1, 12, 30))]
    late = [(3, 3, 1, None, None, t(2021, 1, 1, 10, 59))]
    _write_batches(src, "customer_orders", [early, later])
    q = st.start_order_volume(spark, src, f"{run}/table", f"{run}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    _write_batches(src, "customer_orders", [late], start=2)
    q = st.start_order_volume(spark, src, f"{run}/table", f"{run}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted((r.window_start, r.pizzas) for r in st.order_volume_table(spark, f"{run}/table").collect())
    assert got == [(t(2021, 1, 1, 10, 0), 3), (t(2021, 3, 1, 12, 0), 1)]


def test_delivered_trips_count_a_repeated_trip_once_across_batches(spark):
    src, run = fresh(), fresh()
    trip = (1, 7, "2021-01-01 18:15:34", "20km", "32 minutes", "")
    _write_batches(src, "runner_orders", [[trip, (2, 7, "null", "null", "null", "Customer Cancellation")]])
    q = st.start_delivered_trips(spark, src, f"{run}/table", f"{run}/cp")
    q.awaitTermination()
    _write_batches(src, "runner_orders", [[trip, (3, 7, "2021-01-02 18:15:34", "5.5 km", "10", None)]], start=1)
    q = st.start_delivered_trips(spark, src, f"{run}/table", f"{run}/cp")
    q.awaitTermination()
    got = [tuple(r) for r in st.delivered_trips_table(spark, f"{run}/table").collect()]
    assert got == [(7, 2, 25.5)]


@pytest.mark.parametrize("batch_id", [0])
def test_versioned_sink_rewrites_a_retried_batch(spark, batch_id):
    folder = fresh()
    sink = st._versioned_sink(f"{folder}/t")
    df = spark.createDataFrame([(1, 5)], "runner_id int, delivered long")
    sink(df, batch_id)
    sink(df.withColumn("delivered", F.lit(6).cast("long")), batch_id)
    assert [tuple(r) for r in st.current_values(spark, f"{folder}/t", ["runner_id"]).collect()] == [(1, 6)]


def test_rejected_ratings_store_nothing(spark):
    import glob

    from ledgerly.plans import delivery as dl
    src = fresh()
    t0 = dt.datetime(2021, 1, 1, 18, 0, 0)
    spark.createDataFrame([(1, 5, 1, None, None, t0)], schema_of("customer_orders")).write.parquet(
        f"{src}/customer_orders.parquet")
    spark.createDataFrame([(1, 2, "2021-01-01 18:30:00", "3", "15", None)], schema_of("runner_orders")).write.parquet(
        f"{src}/runner_orders.parquet")
    out = f"{fresh()}/ratings"
    with pytest.raises(Exception, match="rating"):
        dl.runner_ratings_job(spark, src, ratings={1: "10"}, out_path=out)
    assert glob.glob(f"{out}/*.parquet") == []
    stored = dl.runner_ratings_job(spark, src, ratings={1: "4"}, out_path=f"{fresh()}/ratings")
    assert [tuple(r) for r in stored.collect()] == [(1, 2, 5, "4")]
