"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits, found at shared anchor points.

Comparing all fingerprints is out of the question, so each one travels to the
anchors near it and is compared there only.  The 64 bits are cut into blocks
such that two fingerprints within the distance differ by at most one bit in
some block (or by none, in a last block).  In a block the anchors are the words
of a covering code: a Hamming code on the first bits and every value of the
rest, so each value has an anchor within one bit, its home.  A fingerprint is
copied to every anchor within two bits, the covering radius plus the block's
distance of one, and so meets every near neighbour at that neighbour's home.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.llm.shared import broadcast_if_small, connected_components, few_texts_at_once, read_table, split_full_groups, stored, whole_text

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# At an anchor, at most this many fingerprints at home are held at once; a fuller anchor is split.
HOMES_PER_TASK = 2048
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text with
    fewer words than a shingle is one shingle; a text without words has
    fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 16):
        stop = min(n, start + (1 << 16))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED) for i in range(start, stop)), dtype="<u8", count=stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit integer) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])
    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def anchor_blocks(max_distance: int) -> list[tuple[int, int, int]]:
    """(first bit, width, distance) of the blocks for fingerprints within ``max_distance``.

    A pair that exceeded the distance of every block would differ in more than
    ``max_distance`` bits altogether.  Distances under 3 use the blocks of 3,
    whose values are short enough to number the anchors.
    """
    max_distance = max(max_distance, 3)
    near = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    edges = np.linspace(0, 64, len(near) + 1).round().astype(int)
    return [(int(a), int(b - a), d) for a, b, d in zip(edges, edges[1:], near, strict=False)]


def anchor_code(width: int, distance: int) -> tuple[int, list[list[int]]]:
    """The length of the block's Hamming code, and for each syndrome the changes that lead to the anchors in reach.

    The syndrome of a value is the XOR of the places (from 1) of its set bits
    within that length.  The first change leads home.
    """
    if not distance:
        return 0, [[0]]
    length = (1 << (width + 1).bit_length() - 1) - 1
    changes: list[list[int]] = [[] for _ in range(length + 1)]
    for bits in (c for n in range(3) for c in combinations(range(width), n)):
        syndrome = 0
        for bit in bits:
            syndrome ^= bit + 1 if bit < length else 0
        changes[syndrome].append(sum(1 << bit for bit in bits))
    return length, changes


def at_anchors(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For fingerprints (uint64): the anchors in reach of each, the index of the fingerprint, and whether it is at home."""
    anchors, rows, homes = [], [], []
    for number, (first, width, distance) in enumerate(anchor_blocks(max_distance)):
        length, changes = anchor_code(width, distance)
        part = (values >> np.uint64(first)) & np.uint64((1 << width) - 1)
        syndrome = np.zeros(len(values), dtype=np.int64)
        for bit in range(length):
            syndrome ^= np.where(part >> np.uint64(bit) & np.uint64(1), bit + 1, 0)
        for s, moves in enumerate(changes):
            own = np.flatnonzero(syndrome == s)
            for k, move in enumerate(moves):
                anchors.append((part[own] ^ np.uint64(move)) * np.uint64(64) + np.uint64(number))
                rows.append(own)
                homes.append(np.full(len(own), k == 0))
    return np.concatenate(anchors), np.concatenate(rows), np.concatenate(homes)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same fingerprints: each to the smallest that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        one, other = label[left], label[right]
        if (one == other).all():
            linked = label != np.arange(len(nodes))
            return nodes[linked], nodes[label[linked]]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label[label] != label).any():
            label = label[label]


def links_at_anchors(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints at each anchor with those at home there.

    Rows come sorted by anchor and slice, those at home first, so only the
    fingerprints at home of the last anchor are carried to the next batch.
    """
    carried = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    for batch in batches:
        group = (batch.column(0).to_numpy() << 20) + batch.column(1).to_numpy()
        value = batch.column(2).to_numpy().view(np.uint64)
        home = batch.column(3).to_numpy(zero_copy_only=False)
        home_group = np.concatenate([carried[0], group[home]])
        home_value = np.concatenate([carried[1], value[home]])
        if not len(group):
            continue
        last = home_group == group[-1]
        carried = home_group[last], home_value[last]
        low, high = np.searchsorted(home_group, group, "left"), np.searchsorted(home_group, group, "right")
        pairs = np.cumsum(high - low)
        start = 0
        while start < len(group):
            done = pairs[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(pairs, done + PAIRS_AT_ONCE, "right")))
            count = (high - low)[start:stop]
            row = np.repeat(np.arange(start, stop), count)
            other = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row]
            near = np.bitwise_count(value[row] ^ home_value[other]) <= max_distance
            near &= value[row] != home_value[other]
            a, b = spanning_links(value[row[near]], home_value[other[near]])
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            start = stop


def fingerprint_links(values: DataFrame, max_distance: int = MAX_DISTANCE, homes_per_task: int = HOMES_PER_TASK) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Chains of links stand for pairs: two near fingerprints may be linked through
    others that are near to each other.  An anchor at which many fingerprints are
    at home is split into slices of about ``homes_per_task``; the others in its
    reach go to each slice, so every pair still meets.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            anchor, row, home = at_anchors(values, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(values[row].view(np.int64)), pa.array(home)], ["anchor", "fingerprint", "home"])

    copies = values.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long, home boolean")
    dealt = split_full_groups(copies, "anchor", "fingerprint", homes_per_task)
    return (dealt.repartition("anchor", "slice").sortWithinPartitions("anchor", "slice", F.desc("home"))
            .mapInArrow(lambda batches: links_at_anchors(batches, max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document with its fingerprint and its group of near-duplicates.

    Two documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; a group is everything that links connect.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null text is the
    empty text, whose fingerprint is 0 and is linked like any other.  Rows that
    repeat a ``doc_id`` count like any other; a row without one belongs to its
    group but doesn't name it.  An empty table gives an empty result.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id`` (the smallest ``doc_id`` of the group).
    """
    with few_texts_at_once(docs.sparkSession):
        own = stored(fingerprints(docs, shingle_words), "fingerprints")
    values = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(values, max_distance), "near-duplicate-links")
    named = values.join(roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    places = named.join(groups, "root").select("fingerprint", "component_id")
    return own.join(places, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest ``doc_id``.

    All columns stay as they are.  Rows without a ``doc_id`` stay.
    """
    groups = near_duplicates(docs, **options)
    dropped = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with its fingerprint and its group of near-duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"))
