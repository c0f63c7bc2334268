"""Benchmark decontamination: find benchmark passages in training documents, also with some words replaced.

Spaced seeds are fixed masks over word positions.  A mask hashes the words at
its 1s and ignores those at its 0s, so a replaced word breaks only the windows
in which it falls on a 1.  Every window of every document is hashed and looked
up among the hashes of the benchmark; around each hit the words of both texts
are compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.llm.shared import read_table, stored, whole_text, with_row_keys, without_rows

# Five words each.  Together they have a window free of replaced words in every passage of 12 to 25
# words of which up to a fifth are replaced.
MASKS = ("11111", "1100111")
COMPARED_WORDS = 20
SIMILARITY = 0.8
# Seeds that one broadcast may hold; a larger benchmark is looked up in several passes.
SEEDS_PER_PASS = 500_000


def words_of(text: Column) -> Column:
    """The lower-case runs of letters and digits of a text."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def seed_hashes(words: str, at: str, masks: tuple[str, ...]) -> Column:
    """One hash per mask of the words that the mask selects from position ``at`` (from 0) on."""
    picked = ([i for i, bit in enumerate(mask) if bit == "1"] for mask in masks)
    return F.array(*[F.xxhash64(F.lit(k), *[F.get(words, F.col(at) + i) for i in mask]) for k, mask in enumerate(picked)])


def benchmark_seeds(benchmark: DataFrame, masks: tuple[str, ...] = MASKS, compared: int = COMPARED_WORDS) -> DataFrame:
    """Every full window of every benchmark item: its hash, and the words around it with the window's place in them."""
    items = benchmark.select("item_id", words_of(whole_text()).alias("item")).where(F.size("item") >= min(map(len, masks)))
    windows = (items.select("item_id", "item", F.explode(F.sequence(F.lit(0), F.size("item") - 1)).alias("item_at"))
               .select("*", F.posexplode(seed_hashes("item", "item_at", masks)).alias("mask", "seed"))
               .where(F.col("item_at") + F.get(F.array(*[F.lit(len(m)) for m in masks]), F.col("mask")) <= F.size("item")))
    first = F.greatest(F.lit(0), F.least(F.col("item_at") - compared // 2 + 3, F.size("item") - compared))
    return (windows.withColumn("first", first)
            .select("seed", "item_id", "item_at", (F.col("item_at") - F.col("first")).alias("before"),
                    F.slice("item", F.col("first") + 1, compared).alias("around")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, *, masks: tuple[str, ...] = MASKS,
                       compared: int = COMPARED_WORDS, similarity: float = SIMILARITY,
                       seeds_per_pass: int = SEEDS_PER_PASS) -> DataFrame:
    """The documents that hold a passage of a benchmark item, one row per document and item.

    A hit counts if, over ``compared`` words of the item around it (the whole
    item if shorter), at least the share ``similarity`` of the words stands at
    the same places in the document.  Case and punctuation don't matter.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored.  Null texts are empty and match
    nothing, nor do items shorter than the shortest mask.  Repeated rows of
    either table are found like any other and share one result row.  Without
    documents or items the result is empty.

    The benchmark is broadcast, in passes of at most about ``seeds_per_pass``
    windows each, and the documents are compared where they are read: no text
    is shuffled.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``last_word`` (the places
    of the overlap in the document, words from 0) and ``similarity``.
    """
    seeds = stored(benchmark_seeds(benchmark, masks, compared), "benchmark-seeds")
    passes = max(1, -(-seeds.count() // seeds_per_pass))
    windows = (docs.select("doc_id", words_of(whole_text()).alias("words"))
               .select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words"), F.lit(1)) - 1)).alias("at"))
               .select("*", F.explode(seed_hashes("words", "at", masks)).alias("seed")))
    start = F.col("at") - F.col("before")
    # One term per word instead of a higher-order function: so Spark looks up, compares and aggregates the windows in one
    # generated loop. Otherwise it keeps every hit of a document, each with all its words, until the document is done.
    equal = reduce(Column.__add__, [F.when(F.get("words", start + i) == F.get("around", F.lit(i)), 1).otherwise(0) for i in range(compared)])

    def overlaps(part: DataFrame) -> DataFrame:
        # Only hits that count are grouped: a phrase that many items share meets each of them in every document that holds it.
        # ``explode`` drops the others; Spark would move a filter into the join and compare all words a second time.
        return (windows.join(F.broadcast(part), "seed")
                .select("doc_id", "item_id", start.alias("start"), (start + F.size("around") - 1).alias("end"),
                        F.when(start >= 0, equal / F.size("around")).alias("share"))
                .select("doc_id", "item_id", "start", "end", F.explode(F.when(F.col("share") >= similarity, F.array("share"))).alias("similarity"))
                .groupBy("doc_id", "item_id")
                .agg(F.min("start").alias("first_word"), F.max("end").alias("last_word"), F.max("similarity").alias("similarity")))

    if passes == 1:
        return overlaps(seeds)
    # One after another, so that only one part of the benchmark is in memory.
    found = [stored(overlaps(seeds.where(F.pmod("seed", F.lit(passes)) == k)), "benchmark-overlaps") for k in range(passes)]
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id")
            .agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.max("similarity").alias("similarity")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options: object) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay as they are.

    Rows without a ``doc_id`` are compared like any other.
    """
    found = stored(benchmark_overlaps(with_row_keys(docs), benchmark, **options).select("doc_id").distinct(), "contaminated")
    return without_rows(docs, found)


def benchmark_overlaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the corpus that hold passages of the benchmark."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
