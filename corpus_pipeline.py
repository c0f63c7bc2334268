"""A training corpus from raw documents: filter, de-duplicate, decontaminate, mix, and write token files.

Every stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  Its result is stored before the next stage
starts, so a lost executor never sets the pipeline back further than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerly.llm.decontamination import without_benchmark
from ledgerly.llm.mixing import mix_sources
from ledgerly.llm.near_duplicates import one_of_each_group
from ledgerly.llm.shared import read_table, stored
from ledgerly.llm.token_files import write_and_read_tokens
from ledgerly.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled examples don't mark as toxic."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What the token files hold: place, number and checksum of every document's ids."""
    return write_and_read_tokens(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
