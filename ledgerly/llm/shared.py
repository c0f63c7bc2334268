"""Helpers that several corpus operators use: intermediate tables, checked broadcasts and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.sources.sinks import run_folder, store_and_reload

# A side of a join is broadcast only when it was counted and has at most this many (short) rows.
BROADCAST_ROWS = 1_000_000
# Texts handed to Python at once.
TEXTS_AT_ONCE = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, on any file system that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with a missing one as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that a lost executor costs a re-read only."""
    return store_and_reload(df, run_folder(df.sparkSession, name))


@contextmanager
def few_texts_at_once(spark: SparkSession, rows: int = TEXTS_AT_ONCE) -> Iterator[None]:
    """Jobs that run within hand at most ``rows`` rows at a time to Python.

    Spark's own batches of 10,000 rows suit numbers.  With long texts each of them
    takes some hundred MB, in the JVM and again in Python, for every running task.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows; otherwise Spark joins it by shuffling."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` with a 64-bit hash of both in place of ``doc_id``, which rows without an id have too."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key, as given by ``with_row_keys``, is in the column ``doc_id`` of ``keys``."""
    found = broadcast_if_small(keys.select(F.col("doc_id").alias("found_key")))
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("found_key"), "left_anti")


def broadcast_hash_map(df: DataFrame, column: str, bits: int) -> Broadcast[np.ndarray]:
    """A map of ``bits`` bits (a power of two) in which the last bits of every hash in ``column`` are marked.

    Its size is fixed, however many hashes there are, so Python workers can drop most rows that
    have no partner before a join.  The more hashes, the more other rows come through; none is lost.
    """
    bit = F.col(column).bitwiseAND(bits - 1)
    cells = df.groupBy(F.shiftright(bit, 6).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("marks")).toArrow()
    marks = np.zeros(bits // 64, np.int64)
    marks[cells["cell"].to_numpy()] = cells["marks"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(marks.view(np.uint64))


def in_hash_map(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be one of those in the map."""
    bit = hashes.view(np.uint64) & np.uint64(len(marks) * 64 - 1)
    return (marks[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns, ``a`` and ``b``, of one orderable type.  Returns
    ``node`` and ``root`` for every node that is not its own root; nodes without
    links do not appear.  Links with a null end, and links of a node with
    itself, say nothing and are ignored; repeated links count once.

    Large-star and small-star steps (Kiveris et al., 2014) replace the links of
    a node by links to its smallest neighbour until nothing changes, in about
    log(n) steps.  A node with very many links is aggregated before it is
    shuffled, and joined by a join that Spark can split.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), name)
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        large = stored(large, name)
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(small.unionByName(least.withColumnRenamed("least", "root")).distinct(), name)
    return links


def split_full_groups(rows: DataFrame, key: str, item: str, per_task: int) -> DataFrame:
    """``rows`` dealt so that all of a group can be compared, however large it is, in tasks of bounded memory.

    ``rows`` has the columns ``key``, ``item`` (a 64-bit number) and ``home``.
    Rows at home in a group of more than ``per_task`` such rows are dealt to
    slices; every row of the group goes to each slice and is at home in one at
    most.  Whoever compares all rows of a slice with those at home there has
    compared each row with each one at home in the group.  Adds ``slice``.
    """
    full = stored(rows.where("home").groupBy(key).count().where(F.col("count") > per_task)
                  .select(key, F.ceil(F.col("count") / per_task).cast("int").alias("slices")), "full-groups")
    own = F.pmod(F.xxhash64(item), F.col("slices")).cast("int")
    return (rows.join(broadcast_if_small(full), key, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
            .select(key, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), item, "home", own.alias("own"))
            .select(key, "slice", item, (F.col("home") & (F.col("own") == F.col("slice"))).alias("home")))
