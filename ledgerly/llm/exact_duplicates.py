"""Exact de-duplication: texts that are equal apart from white space form one group, of which one document stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.llm.shared import broadcast_if_small, read_table, stored, whole_text

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space (one byte-wise replacement per character, faster than a pattern)."""
    return reduce(lambda kept, char: F.replace(kept, F.lit(char), F.lit("")), WHITE_SPACE, text)


def exact_duplicates(docs: DataFrame, hash_keys: tuple[Column, ...] | None = None) -> DataFrame:
    """Each document with the document that stays for its text.

    Documents are grouped by a 128-bit hash of the text without white space.
    Only groups of two or more are read again, and there the texts themselves
    are compared, so that texts whose hashes collide stay apart.  Of equal texts
    the one with the most characters before white space was removed stays, then
    the one with the smallest ``doc_id``.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null text is the
    empty text.  A row without a ``doc_id`` stays only for texts that no other
    row has.  Rows that repeat a ``doc_id`` each count and are kept or dropped
    together.  An empty table gives an empty result.  ``hash_keys`` replaces the
    two 64-bit hashes of the column ``content``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    first, second = hash_keys or (F.xxhash64("content"), F.xxhash64(F.lit(1), "content"))
    texts = (docs.select("doc_id", F.char_length(whole_text()).alias("n_chars"), without_white_space(whole_text()).alias("content"))
             .select("doc_id", "n_chars", "content", first.alias("hash_1"), second.alias("hash_2")))
    key = ["hash_1", "hash_2"]
    hashed = stored(texts.select("doc_id", *key, F.sha2("content", 256).alias("text_sha256")), "exact-duplicates")
    repeated = broadcast_if_small(hashed.groupBy(*key).count().where("count > 1").select(*key))
    alone = hashed.join(repeated, key, "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")

    members = texts.join(repeated, key, "left_semi")
    longest_first = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"))
    groups = members.groupBy(*key, "content").agg(F.count("*").alias("group_size"), F.min(longest_first)["doc_id"].alias("keep_id"))
    together = members.join(groups, [*key, "content"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.sha2("content", 256).alias("text_sha256"))
    return alone.unionByName(together)


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with the document that stays for its text."""
    return exact_duplicates(read_table(spark, folder, "documents"))
