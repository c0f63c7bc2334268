"""Typed readers for the input tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ledgerly.sources.schemas import all_strings, schema_of

# Charsets Spark's CSV reader accepts without the legacy Java charset switch.
STANDARD_CHARSETS = {"iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8"}


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference)."""
    return spark.read.schema(schema_of(name)).parquet(path)


def read_csv_table(spark: SparkSession, path: str, name: str, *, sep: str = ",",
                   header: bool = True, encoding: str = "UTF-8", strict: bool = True,
                   as_strings: bool = False, line_breaks: bool = False) -> DataFrame:
    """Load a delimited text file by position with the table's declared schema.

    ``strict`` fails the job on a malformed record instead of turning it into
    NULLs.  A quoted empty field stays an empty string; only an unquoted empty
    field is NULL.  ``encoding`` accepts any charset Java knows, such as
    ``windows-1251``; for one outside Spark's short list the session's
    ``spark.sql.legacy.javaCharsets`` switch is turned on.  ``line_breaks`` allows
    them inside quoted texts; each file is then read by a single task.
    """
    schema = all_strings(name) if as_strings else schema_of(name)
    return _csv_reader(spark, sep, header, encoding, line_breaks).schema(schema).option("mode", "FAILFAST" if strict else "PERMISSIVE").csv(path)


def _csv_reader(spark: SparkSession, sep: str, header: bool, encoding: str, line_breaks: bool) -> DataFrameReader:
    if encoding.lower() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return (spark.read
            .option("header", header)
            .option("sep", sep)
            .option("encoding", encoding)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", line_breaks)
            .option("nullValue", "\\N"))


class LoadedFile(NamedTuple):
    """The typed records of a text file, those that are damaged (``record``, as they stand in the file), and their number."""

    records: DataFrame
    damaged: DataFrame
    n_damaged: int


def load_csv_table(spark: SparkSession, path: str, name: str, out_path: str, *, sep: str = ",", header: bool = True,
                   encoding: str = "UTF-8", line_breaks: bool = False) -> LoadedFile:
    """Load a delivered text file and set damaged records aside instead of failing on the first.

    A record is damaged if a value doesn't fit its declared type or the number of values is wrong.  One pass
    stores both kinds under ``out_path``, in folders of their own, and counts the damaged ones.
    """
    typed = schema_of(name)
    schema = StructType([*typed.fields, StructField("record", StringType())])
    rows = (_csv_reader(spark, sep, header, encoding, line_breaks).schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "record").csv(path).withColumn("damaged", F.col("record").isNotNull()))
    seen = Observation()
    rows.observe(seen, F.count_if("damaged").alias("damaged")).write.partitionBy("damaged").parquet(out_path)
    stored = spark.read.schema(StructType([*schema.fields, StructField("damaged", BooleanType())])).parquet(out_path)
    return LoadedFile(stored.filter(~F.col("damaged")).select(typed.fieldNames()), stored.filter("damaged").select("record"), seen.get["damaged"])


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


class Tables:
    """Lazy access to the tables of one folder, each ``<folder>/<name>.parquet``.

    ``tables.fact_sales_monthly`` returns the table as a DataFrame read with
    its declared schema.  Nothing is read until an action runs, and Catalyst
    prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet_table(self.spark, self.path(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
