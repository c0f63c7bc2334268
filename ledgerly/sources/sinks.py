"""Writing results: stored tables, CSV exports and run folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerly.session import shared_dir


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``.

    Each run gets its own folder, so a retried or concurrent run never
    overwrites another run's output.
    """
    return f"{shared_dir(spark)}/ledgerly-runs/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Store ``df`` as Parquet.  The write is the action that runs the plan.

    With ``partition_by`` the rows are first brought together by those columns, in
    portions of the advisory size, so that each partition gets a few files and not one from every task.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` in place of those partitions of the table at ``path`` for which it has rows.

    Spark writes to a folder aside and exchanges the partitions when all tasks have ended, so
    ``df`` may be read from the same table, and a run that fails before that changes nothing.
    """
    (df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def store_and_reload(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table at ``path`` and return the stored table.

    Reading it back cuts the lineage: later jobs start from the stored files,
    and a lost executor costs a re-read, not a recomputation.  The columns keep
    their order, although Spark itself puts partition columns last.
    """
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def store_in_buckets(df: DataFrame, path: str, by: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` at ``path`` in ``buckets`` files by a hash of ``by``, sorted by it, and return the stored table.

    Tables in equally many buckets of the same key are joined and grouped by it without a
    shuffle.  Default: one bucket per shuffle partition.  What the buckets are is kept in the session's
    catalogue; ``open_buckets`` enters them again in another session.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = f"buckets_{uuid.uuid4().hex}"
    (df.repartition(buckets, by).write.format("parquet").bucketBy(buckets, by).sortBy(by)
       .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def open_buckets(spark: SparkSession, path: str, schema: StructType, by: str, buckets: int) -> DataFrame:
    """A table that ``store_in_buckets`` wrote in another session, with its buckets."""
    name = f"buckets_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{by}`) SORTED BY (`{by}`) INTO {buckets} BUCKETS "
              f"LOCATION '{path}'")
    return spark.table(name)


def export_csv(df: DataFrame, path: str, *, mode: str = "errorifexists", sep: str = ",") -> None:
    """Hand a table to a BI tool as CSV with a header; one file per task."""
    (df.write.mode(mode)
       .option("header", True)
       .option("sep", sep)
       .option("quote", '"')
       .option("escape", '"')
       .csv(path))
