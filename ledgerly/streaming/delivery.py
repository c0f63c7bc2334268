"""Continuously maintained delivery figures.

Both jobs read a folder as a file stream with a declared schema, keep their
progress in a checkpoint folder and write every micro-batch's changed rows
to ``<table>/batch_id=<n>``.  A batch that is retried after a failure
rewrites its own folder, so the table never holds a batch twice; the current
value of a key is its row from the highest batch id (``current_values``).
Together with the checkpoint this gives exactly-once results across
restarts.

No watermark is set: late rows are never dropped.  The state of
``order_volume`` is one count per hour window (bounded by the calendar); the
state of ``delivered_trips`` holds every order id seen, which is what exact
de-duplication across batches needs, so run it with the RocksDB state store
on large streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerly.functions.columns import is_empty_list, nullify, number_before_unit
from ledgerly.sources.schemas import schema_of
from ledgerly.sources.sinks import run_folder
from ledgerly.sources.tables import is_directory


def _source(spark: SparkSession, source_dir: str, table: str, file_glob: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(table))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _versioned_sink(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    return write


def _start(updates: DataFrame, table_path: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_versioned_sink(table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_values(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The latest row per key across all batches written by a streaming job."""
    rows = spark.read.parquet(table_path)
    value_cols = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def order_volume_updates(lines: DataFrame, window: str = "1 hour") -> DataFrame:
    """Pizzas per ``window`` of order_time, as a streaming aggregate (no watermark)."""
    counts = lines.groupBy(F.window("order_time", window).alias("w")).agg(F.count(F.lit(1)).alias("pizzas"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pizzas")


def delivered_trip_updates(trips: DataFrame) -> DataFrame:
    """Per runner: distinct delivered orders and their km, each order counted once across batches."""
    delivered = trips.filter(is_empty_list("cancellation")).dropDuplicates(["order_id"])
    km = number_before_unit(nullify("distance", ["null"]), "km", "distance")
    return delivered.groupBy("runner_id").agg(F.count(F.lit(1)).alias("delivered"), F.sum(km).alias("km"))


def start_order_volume(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the hourly pizza count over order-line files arriving in ``source_dir``."""
    lines = _source(spark, source_dir, "customer_orders", file_glob, max_files_per_trigger)
    return _start(order_volume_updates(lines), table_path, checkpoint_dir, available_now)


def start_delivered_trips(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                          file_glob: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the per-runner delivered counts over trip files arriving in ``source_dir``."""
    trips = _source(spark, source_dir, "runner_orders", file_glob, max_files_per_trigger)
    return _start(delivered_trip_updates(trips), table_path, checkpoint_dir, available_now)


def order_volume_table(spark: SparkSession, table_path: str) -> DataFrame:
    return current_values(spark, table_path, ["window_start"]).select("window_start", "window_end", "pizzas")


def delivered_trips_table(spark: SparkSession, table_path: str) -> DataFrame:
    return current_values(spark, table_path, ["runner_id"]).select("runner_id", "delivered", "km")


def _run_to_end(spark: SparkSession, tables_dir: str, run_dir: str | None, job: str, table: str, starter, reader) -> DataFrame:
    """Stream one table of ``tables_dir`` to its end and return the result table.

    ``run_dir`` keeps the result and the progress: with the folder of an earlier run, only files that came since
    are read.  Without it, a new run starts in a folder of its own.

    A table stored as a folder of Parquet files is streamed from that folder;
    a table stored as one file is streamed from ``tables_dir`` with a file
    name filter.
    """
    run = run_dir or run_folder(spark, job)
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    if is_directory(spark, path):
        query = starter(spark, path, f"{run}/table", f"{run}/checkpoint")
    else:
        query = starter(spark, tables_dir, f"{run}/table", f"{run}/checkpoint", file_glob=f"{table}.parquet")
    query.awaitTermination()
    return reader(spark, f"{run}/table")


def order_volume_stream_job(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the order lines of ``tables_dir`` through the hourly count and return the table; ``run_dir`` resumes a run."""
    return _run_to_end(spark, tables_dir, run_dir, "order_volume_stream", "customer_orders", start_order_volume,
                       order_volume_table)


def delivered_trips_stream_job(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the trips of ``tables_dir`` through the delivered counts and return the table; ``run_dir`` resumes a run."""
    return _run_to_end(spark, tables_dir, run_dir, "delivered_trips_stream", "runner_orders", start_delivered_trips,
                       delivered_trips_table)
