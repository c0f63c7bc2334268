"""Sharding: documents in their order, cut into shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerly.llm.shared import read_table, stored, whole_text
from ledgerly.operators.running_totals import running_totals

# Copies of one text are gathered in lists of about this many ids at most.
IDS_PER_LIST = 100_000


class Cuts:
    """Where a row of groups can be cut, known exactly in some stretches and not yet in others.

    ``starts`` are the known places, ascending, from 0 to the total size.
    ``whole[i]`` says that a single group lies between ``starts[i]`` and the next.
    """

    def __init__(self, pieces: list[tuple[int, bool]], total: int):
        self.starts, self.whole = map(list, zip(*sorted(pieces), (total, True)))
        self.total = total

    def last(self, place: int, hopeful: bool) -> int:
        """The last place for a cut up to ``place``; hopeful: one may be anywhere in an unknown stretch."""
        i = bisect_right(self.starts, place) - 1
        return self.starts[i] if self.whole[i] or not hopeful else place

    def greedy(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """The ends of ``shards`` shards that each take all they can."""
        ends = [0]
        for _ in range(shards):
            ends.append(self.last(ends[-1] + capacity, hopeful))
        return ends[1:]

    def smallest_capacity(self, shards: int, hopeful: bool) -> int:
        """The smallest capacity with which ``shards`` shards hold everything, by binary search."""
        return bisect_left(range(self.total), True, key=lambda c: self.greedy(c, shards, hopeful)[-1] == self.total)

    def even(self, capacity: int, shards: int) -> list[int]:
        """Ends of all shards but the last, as even as the known places allow, none above ``capacity``."""
        earliest = [self.total]
        for _ in range(shards - 1):
            earliest.append(self.starts[bisect_left(self.starts, earliest[-1] - capacity)])
        ends = [0]
        for left in range(shards, 1, -1):
            at, share = ends[-1], (self.total - ends[-1]) / left
            first = bisect_left(self.starts, max(earliest[left - 1], min(at + 1, self.total)))
            final = bisect_right(self.starts, at + capacity) - 1
            near = bisect_left(self.starts, at + share)
            best = min((near - 1, near), key=lambda i: abs(self.starts[i] - at - share))
            ends.append(self.starts[max(first, min(best, final))])
        return ends[1:]


def intervals_before(bounds: list[int], place: str) -> Column:
    """How many of the ascending ``bounds`` lie at or before the column ``place``."""
    known = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array().cast("array<long>")
    return F.size(F.filter(known, lambda b: b <= F.col(place)))


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Ends of the first ``shards - 1`` shards, such that the largest shard is as small as the order allows.

    ``groups`` has ``size`` and ``start``, the size of all groups before it.  A
    capacity is tried by filling shards greedily, and the smallest one that
    suffices is found by binary search.  The search doesn't hold all groups: it
    starts with some 20,000 stretches of the order (more for many shards: four
    times their square), which bound the answer from both sides, and asks Spark
    for the groups of those stretches only in which the bounds disagree.
    """
    groups = groups.where("size > 0")
    total = groups.agg(F.max(F.col("start") + F.col("size"))).first()[0] or 0
    if not total or shards < 2:
        return []
    most = max(20_000, 4 * shards ** 2)
    width, unclear, pieces = -(-total // most), [0, total], {}
    while True:
        stretch = intervals_before(unclear, "start")
        found = (groups.where(stretch % 2 == 1).groupBy(stretch, F.expr(f"start div {width}"))
                 .agg(F.min("start").alias("start"), (F.count("*") == 1).alias("whole")).select("start", "whole").collect())
        pieces |= {r.start: r.whole for r in found}
        cuts = Cuts(list(pieces.items()), total)
        low, high = cuts.smallest_capacity(shards, hopeful=True), cuts.smallest_capacity(shards, hopeful=False)
        if low == high:
            return cuts.even(high, shards)
        split = set()
        for first, last in zip(cuts.greedy(low, shards, hopeful=False), cuts.greedy(high, shards, hopeful=True)):
            split.update(i for i in range(bisect_right(cuts.starts, first) - 1, bisect_right(cuts.starts, last)) if not cuts.whole[i])
        unclear = [place for i, place in enumerate(cuts.starts) if (i in split) != (i - 1 in split)]
        width = max(1, min(width // 2, sum(cuts.starts[i + 1] - cuts.starts[i] for i in split) // most))


def equal_shards(docs: DataFrame, shards: int, row_bytes: int = 16) -> DataFrame:
    """Each document with its shard (from 0) and its place there (``slot``, from 0 without gaps).

    A document weighs the bytes of its text in UTF-8 and ``row_bytes`` more.  Equal
    texts are one group and stay in one shard.  Groups come in the order of
    their smallest ``doc_id`` and are cut into runs, such that the largest shard
    is as small as this order allows and the others are about even.  Groups above an even share
    come first, so that the rest can be shared out evenly.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null text is the
    empty text.  Rows without a ``doc_id`` come first; rows that repeat one are
    all kept.  An empty table gives an empty result, and with fewer groups than
    shards some shards stay empty.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.
    """
    text = whole_text()
    rows = stored(docs.select("doc_id", (F.octet_length(text) + row_bytes).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("text_key")), "sharding")
    everything = rows.agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    groups = rows.groupBy("text_key").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.min("doc_id").alias("first_id"))
    groups = groups.withColumn("shareable", F.col("size") * shards <= (everything["size"] or 0))
    groups = stored(running_totals(groups, ["shareable", "first_id", "text_key"], {"start": "size", "rows_before": "n"}), "sharding-groups")
    groups = groups.withColumn("shard", intervals_before(minimax_cuts(groups, shards), "start"))
    first_rows = groups.groupBy("shard").agg(F.min("rows_before").alias("shard_begins"))
    placed = groups.join(F.broadcast(first_rows), "shard").select("text_key", "shard", (F.col("rows_before") - F.col("shard_begins")).alias("group_slot"))

    # a text with very many copies is spread over several lists
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(-(-everything["n"] // IDS_PER_LIST) or 1))
    lists = rows.groupBy("text_key", "size", "text_crc32", spread.alias("part")).agg(F.sort_array(F.collect_list(F.struct("doc_id"))).alias("ids"))
    earlier = Window.partitionBy("text_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (lists.join(placed, "text_key").withColumn("list_slot", F.col("group_slot") + F.coalesce(F.sum(F.size("ids")).over(earlier), F.lit(0)))
            .select("size", "text_crc32", "shard", "list_slot", F.posexplode("ids").alias("at", "id"))
            .select("id.doc_id", "size", "text_crc32", "shard", (F.col("list_slot") + F.col("at")).alias("slot")))


def shards_job(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document of the corpus with its shard, by the law that sizes in bytes are nearly equal."""
    return equal_shards(read_table(spark, folder, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
