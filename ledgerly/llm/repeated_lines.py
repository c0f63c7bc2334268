"""Line de-duplication: documents that share rare lines are aligned, and common blocks go from the later one.

A long line, and one that few documents hold, points to an overlap by itself.  A
short frequent line may be a mere phrase; it points to an overlap together with
a line next to it, so that large groups of copies are found as well.  Each document is aligned
with the first document that holds each of its lines (or lines in context), not
with all others, so the number of alignments grows with the text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.llm.shared import broadcast_if_small, read_table, stored, whole_text

# A line is rare if at most this many documents hold it.
RARE_DOCUMENTS = 20
# From so many characters on a line is no mere phrase, however many documents hold it.
LONG_LINE = 40
# The removed lines of at most this many documents are broadcast to the texts.
BROADCAST_DOCUMENTS = 250_000


def common_blocks(earlier: np.ndarray, later: np.ndarray) -> list[tuple[int, int]]:
    """First and last line, in ``later``, of the blocks that a patience diff aligns with ``earlier``.

    Lines that occur once in both texts are matched in the longest order that
    both share; from there matches grow over equal neighbours, and what lies
    between is aligned in the same way.
    """
    kept = np.zeros(len(later), dtype=bool)
    ranges = [(0, len(earlier), 0, len(later))]
    while ranges:
        a, a_end, b, b_end = ranges.pop()
        while a < a_end and b < b_end and earlier[a] == later[b]:
            kept[b] = True
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and earlier[a_end - 1] == later[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            kept[b_end] = True
        if a == a_end or b == b_end:
            continue
        one, at_one, n_one = np.unique(earlier[a:a_end], return_index=True, return_counts=True)
        two, at_two, n_two = np.unique(later[b:b_end], return_index=True, return_counts=True)
        _, i, j = np.intersect1d(one[n_one == 1], two[n_two == 1], assume_unique=True, return_indices=True)
        if not len(i):
            continue
        pairs = sorted(zip((at_two[n_two == 1][j] + b).tolist(), (at_one[n_one == 1][i] + a).tolist(), strict=True))
        ends: list[int] = []
        piles: list[int] = []
        before = []
        for k, (_, place) in enumerate(pairs):
            pile = int(np.searchsorted(ends, place))
            before.append(piles[pile - 1] if pile else -1)
            ends[pile:pile + 1], piles[pile:pile + 1] = [place], [k]
        k, stop = piles[-1], (a_end, b_end)
        while k >= 0:
            place_b, place_a = pairs[k]
            ranges.append((place_a, stop[0], place_b, stop[1]))
            stop, k = (place_a, place_b), before[k]
        ranges.append((a, stop[0], b, stop[1]))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(int)))
    return [(int(x), int(y) - 1) for x, y in edges.reshape(-1, 2)]


def line_hash(line: Column) -> Column:
    """A hash of the line without the white space around it, odd for long lines only."""
    trimmed = F.trim(line, F.lit(" \t\r\x0b\x0c"))
    return F.shiftleft(F.xxhash64(trimmed), 1).bitwiseOR((F.length(trimmed) >= LONG_LINE).cast("long"))


def repeated_lines(docs: DataFrame, rare_documents: int = RARE_DOCUMENTS) -> DataFrame:
    """The lines of each document that an earlier one has in an aligned block: ``doc_id`` and ``lines`` (from 0, ascending).

    Documents without such lines don't appear.  Lines are compared without the
    white space around them.
    """
    texts = stored(docs.where("doc_id is not null").select("doc_id", F.transform(F.split(whole_text(), "\n"), line_hash).alias("hashes")), "line-hashes")
    empty = line_hash(F.lit(""))
    lines = texts.select("doc_id", F.explode(F.array_distinct("hashes")).alias("line")).where(F.col("line") != empty)
    holders = lines.groupBy("line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    telling = holders.where((F.col("n") <= rare_documents) | (F.col("line").bitwiseAND(1) == 1))
    by_line = lines.join(telling, "line").where("doc_id > first").select("doc_id", "first")

    around = texts.select("doc_id", F.posexplode("hashes").alias("at", "line"), F.col("hashes")).where(F.col("line") != empty)
    places = around.select("doc_id", "line", F.xxhash64(F.get("hashes", F.col("at") - 1), "line", F.get("hashes", F.col("at") + 1), F.col("at") == 0).alias("context"))
    contexts = places.join(holders.where(F.col("n") > rare_documents).select("line"), "line", "left_semi").select("doc_id", "context")
    filled = texts.select("doc_id", F.filter("hashes", lambda line: line != empty).alias("filled"))
    following = F.zip_with("filled", F.slice("filled", 2, F.size("filled")), lambda line, after: F.when(after.isNotNull(), F.xxhash64(line, after)))
    neighbours = filled.select("doc_id", F.explode(F.array_distinct(following)).alias("context")).where("context is not null")
    contexts = contexts.union(neighbours)
    firsts = contexts.groupBy("context").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    by_context = contexts.join(firsts, "context").where("doc_id > first").select("doc_id", "first")
    pairs = stored(by_line.union(by_context).distinct(), "overlapping-documents")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[line for x, y in common_blocks(a.values.to_numpy(), b.values.to_numpy()) for line in range(x, y + 1)] for a, b in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "lines"])

    earlier = texts.select(F.col("doc_id").alias("first"), F.col("hashes").alias("earlier"))
    aligned = (pairs.join(texts, "doc_id").join(earlier, "first").select(F.col("doc_id").cast("long"), "earlier", "hashes")
               .mapInArrow(align, "doc_id long, lines array<long>"))
    return (aligned.select("doc_id", F.explode("lines").alias("line")).distinct()
            .groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("lines")))


def without_repeated_lines(docs: DataFrame, rare_documents: int = RARE_DOCUMENTS) -> DataFrame:
    """``docs`` with the lines removed that an earlier document has in a common block.

    Only ``text`` changes; all other columns and all rows stay.  "Earlier" means a
    smaller ``doc_id``.  Rows without one keep their text and take no part.  Empty
    lines never cause an alignment, but go with the block in which they stand; a
    null text stays null, and a text whose lines all go becomes empty.  Rows that
    repeat a ``doc_id`` are not compared with each other.
    """
    found = stored(repeated_lines(docs, rare_documents).select(F.col("doc_id").alias("found_id"), "lines"), "repeated-lines")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id")).join(broadcast_if_small(found, BROADCAST_DOCUMENTS), F.col("own_id") == F.col("found_id"), "left")
    left = F.filter(F.split("row.text", "\n"), lambda line, at: ~F.array_contains("lines", at.cast("long")))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def without_repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus without the lines that earlier documents have in common blocks."""
    return without_repeated_lines(read_table(spark, folder, "documents"))
