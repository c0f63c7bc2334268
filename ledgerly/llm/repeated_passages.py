"""Substring de-duplication: passages that repeat across documents, also slightly changed, by MinHash of their parts.

A passage may be copied into the middle of another text, so lines are cut
further at sentence ends; whatever stands around a copied passage, the parts
inside it stay the same.  Parts whose MinHash bands collide are compared by the
exact Jaccard similarity of their word shingles, similar parts form components,
and neighbouring repeated parts of a document are joined to passages again.

A copy may also begin and end inside a sentence, or consist of short ones.  So
runs of equal words are found as well, wherever they stand: of every few
neighbouring runs of eight words the one with the smallest hash is kept
(winnowing), which chooses the same runs in both copies, and each is extended
word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerly.llm.shared import broadcast_hash_map, broadcast_if_small, connected_components, in_hash_map, read_table, split_full_groups, stored, whole_text

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two hashes a band and four bands find 98 of 100 pairs at a similarity of 0.8, and more above it.
BANDS, HASHES_PER_BAND = 4, 2
# Shorter parts count only as gaps inside a passage; shorter passages are common phrases, not copies.
MIN_PART_WORDS = 8
MAX_GAP_WORDS = 8
MIN_PASSAGE_WORDS = 25
PARTS_PER_TASK = 2048
# Of so many neighbouring runs of RUN_WORDS words one is kept; copies of RUN_WORDS + RUN_WINDOW - 1 words share one at least.
RUN_WORDS, RUN_WINDOW = 8, 9

# Bits of the maps of repeated parts and runs (16 MB each), by which Python workers drop what stands nowhere else.
MAP_BITS = 2 ** 27

PART_END = re.compile(r"\n|(?<=[.!?。])\s+")
FACTORS = np.random.default_rng(1).integers(1, 1 << 63, (2, BANDS * HASHES_PER_BAND), dtype=np.uint64) | np.uint64(1)


def parts_of(text: str) -> Iterator[tuple[int, list[str]]]:
    """The parts of a text: the place of the first word (from 0), and the words in lower case."""
    at = 0
    for part in PART_END.split(text.lower()):
        words = part.split()
        if len(words) >= MIN_PART_WORDS:
            yield at, words
        at += len(words)


def shingles(words: list[str]) -> set[str]:
    return {" ".join(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


def minhash_bands(parts: list[list[str]]) -> np.ndarray:
    """A hash for each part and band: equal if the smallest shingle hashes of the band are."""
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for p in parts for w in p), dtype=np.uint64)
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    rolled = words[:len(words) - SHINGLE_WORDS + 1].copy()
    for k in range(1, SHINGLE_WORDS):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[k:len(rolled) + k]
    # Shingles that reach into the next part take the hash of the part's first one.
    first = np.repeat(ends - sizes, sizes)[:len(rolled)]
    place = np.arange(len(rolled))
    inside = place + SHINGLE_WORDS <= np.repeat(ends, sizes)[:len(rolled)]
    rolled = rolled[np.where(inside, place, first)]
    bands = np.zeros((len(parts), BANDS), dtype=np.uint64)
    for k in range(BANDS * HASHES_PER_BAND):
        mixed = rolled * FACTORS[0, k]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * FACTORS[1, k]
        band = k // HASHES_PER_BAND
        bands[:, band] = bands[:, band] * np.uint64(0xD6E8FEB86659FD93) + np.minimum.reduceat(mixed, ends - sizes) + np.uint64(band)
    return bands


def content_hash(words: list[str]) -> int:
    return xxhash.xxh64_intdigest(" ".join(words)) - (1 << 63)


def part_bands(docs: DataFrame) -> DataFrame:
    """``band`` and ``content`` (a hash of the words) of every part of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                parts = [words for t in batch.column(0)[at:at + 500] for _, words in parts_of(t.as_py())]
                if parts:
                    content = np.array([content_hash(p) for p in parts], dtype=np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(minhash_bands(parts).view(np.int64).reshape(-1)), pa.array(np.repeat(content, BANDS))], ["band", "content"])
    return docs.select(whole_text().alias("text")).mapInArrow(run, "band long, content long")


def text_key(text: str) -> int:
    """Tells texts apart that share a ``doc_id``."""
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def parts(docs: DataFrame, known: Broadcast[np.ndarray]) -> DataFrame:
    """The parts whose content may be in the map ``known``, with their document, place, content hash and words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                found = list(parts_of(text))
                contents = np.array([content_hash(words) for _, words in found], dtype=np.int64)
                kept, key = np.flatnonzero(in_hash_map(known.value, contents)).tolist(), text_key(text)
                rows += [(doc_id, key, found[k][0], len(found[k][1]), int(contents[k]), " ".join(found[k][1])) for k in kept]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, [pa.int64()] * 5 + [pa.string()], strict=True)], ["doc_id", "text_key", "at", "n_words", "content", "words"])
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(run, "doc_id long, text_key long, at long, n_words long, content long, words string")


def similar_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between parts of one band that are similar enough.

    Rows come sorted by band and slice, the slice's own parts first.  Each part is
    compared with these; a link is left out if others connect the two already.
    """
    group, own = None, []
    for batch in batches:
        links = []
        for band, part, home, content, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (band, part) != group:
                group, own = (band, part), []
            mine, near = shingles(words.split(" ")), []
            for entry in own:
                both = len(mine & entry[1])
                if both >= SIMILARITY * (len(mine) + len(entry[1]) - both) and entry[0] != content:
                    near.append(entry)
            links += [(content, near[0][0])] if near else []
            for entry in near[1:]:
                if entry[2] != near[0][2]:
                    links.append((entry[0], near[0][0]))
                    old = entry[2]
                    for other in own:
                        if other[2] == old:
                            other[2] = near[0][2]
            if home:
                own.append([content, mine, near[0][2] if near else content])
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["a", "b"])


def chosen_runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places and hashes of the runs kept of a text, and the hashes of all its words.

    A run that overlaps an equal one before it, as in a word said over and over, is left out.
    """
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in text.lower().split()], dtype=np.uint64)
    if len(words) < RUN_WORDS + RUN_WINDOW - 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), words
    rolled = words[:len(words) - RUN_WORDS + 1].copy()
    for k in range(1, RUN_WORDS):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[k:len(rolled) + k]
    rolled = (rolled ^ (rolled >> np.uint64(29))) * FACTORS[0, 0]
    rolled ^= rolled >> np.uint64(32)
    least = np.lib.stride_tricks.sliding_window_view(rolled, RUN_WINDOW).argmin(axis=1)
    least += np.arange(len(least))
    at = least[np.concatenate([[True], least[1:] != least[:-1]])]
    hashes = rolled[at]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (np.diff(at) >= RUN_WORDS)])
    return at[new], hashes[new].view(np.int64), words


def run_hashes(docs: DataFrame) -> DataFrame:
    """``run``, the hash of every run kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([chosen_runs(t.as_py())[1] for t in batch.column(0)[at:at + 500]]))], ["run"])
    return docs.select(whole_text().alias("text")).mapInArrow(run, "run long")


def runs(docs: DataFrame, known: Broadcast[np.ndarray]) -> DataFrame:
    """The runs kept that may be in the map ``known``, with their document, place and ``around``: 16 bits for each of the words next to it, nearest first, 0 beyond the text."""
    side = RUN_WINDOW - 1
    steps = np.concatenate([-1 - np.arange(side), RUN_WORDS + np.arange(side)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some, found, keys = batch.slice(start, 500), [], []
                for text in some.column(1).to_pylist():
                    at, hashes, words = chosen_runs(text)
                    may_repeat = in_hash_map(known.value, hashes)
                    at, hashes = at[may_repeat], hashes[may_repeat]
                    keys.append(text_key(text))
                    short = np.pad(np.maximum(words >> np.uint64(48), 1).astype(np.uint16), side)
                    found.append((at, hashes, short[at[:, None] + steps + side]))
                places, hashes, around = (np.concatenate(c) for c in zip(*found, strict=True))
                owners = np.repeat(np.arange(len(some)), [len(at) for at, *_ in found])
                near = pa.Array.from_buffers(pa.binary(4 * side), len(around), [None, pa.py_buffer(around.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(owners)), pa.array(np.array(keys)[owners]), pa.array(places), pa.array(hashes), near], ["doc_id", "text_key", "at", "run", "around"])
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(run, "doc_id long, text_key long, at long, run long, around binary")


def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs with the equal words next to them and next to the first run like them."""
    side = RUN_WINDOW - 1
    for batch in batches:
        mine, first = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, 2, side) for k in (3, 4))
        more = np.logical_and.accumulate((mine == first) & (mine != 0), axis=2).sum(axis=2)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(batch.column(2).to_numpy() - more[:, 0]), pa.array(RUN_WORDS + more.sum(axis=1)), batch.column(5)], ["doc_id", "text_key", "at", "n_words", "source"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of equal words that stand earlier already: ``doc_id``, ``text_key``, ``at``, ``n_words`` and ``source``, the document that has them first."""
    shared = stored(run_hashes(docs).groupBy("run").count().where("count > 1").select("run"), "shared-runs")
    members = stored(runs(docs, broadcast_hash_map(shared, "run", MAP_BITS)).join(broadcast_if_small(shared), "run", "left_semi"), "repeated-runs")
    first = members.groupBy("run").agg(F.min(F.struct("doc_id", "text_key", "at", "around")).alias("first"))
    later = members.join(first, "run").where(~F.struct("doc_id", "text_key", "at").eqNullSafe(F.struct("first.doc_id", "first.text_key", "first.at")))
    return later.select("doc_id", "text_key", "at", "around", F.col("first.around").alias("first"), F.col("first.doc_id").alias("source")).mapInArrow(extended, "doc_id long, text_key long, at long, n_words long, source long")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The passages that stand earlier in the corpus already, one row each.

    A part of at least ``MIN_PART_WORDS`` words repeats another if five-word
    shingles of both have a Jaccard similarity of 0.8 or more, directly or through
    parts between them.  The first of such a group (smallest ``doc_id``, then
    place) stays, the others are repeated, and so are runs of equal words that
    stand earlier, wherever they begin and end.  Repeated parts and runs with at
    most ``MAX_GAP_WORDS`` words between them make a passage, which counts from
    ``MIN_PASSAGE_WORDS`` words on.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Null texts are
    empty and have no parts.  Different texts that share a ``doc_id`` are
    documents of their own, and rows that are equal in both count once; rows without a ``doc_id`` come first.  An empty table gives an empty result.

    Returns ``doc_id``, ``first_word``, ``last_word`` (words from 0), ``n_words``
    and ``source_ids`` (documents in which its parts stand first).
    """
    buckets = part_bands(docs).groupBy("band", "content").agg(F.count("*").alias("copies"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("contents"), F.sum("copies").alias("copies"), F.min("content").alias("least"), F.max("content").alias("most"))
    shared = stored(sizes.where("copies > 1"), "shared-bands")
    near = stored(buckets.select("band", "content").join(broadcast_if_small(shared.where("contents > 1").select("band")), "band", "left_semi"), "near-parts")
    found = shared.select(F.explode(F.array("least", "most")).alias("content")).union(near.select("content")).distinct()
    found = stored(found, "shared-parts")
    members = stored(parts(docs, broadcast_hash_map(found, "content", MAP_BITS)).join(broadcast_if_small(found), "content", "left_semi"), "repeated-parts")

    texts = members.groupBy("content").agg(F.min("words").alias("words"))
    dealt = split_full_groups(near.withColumn("home", F.lit(True)), "band", "content", PARTS_PER_TASK).join(texts, "content")
    links = (dealt.select("band", "slice", "home", "content", "words").repartition("band", "slice").sortWithinPartitions("band", "slice", F.desc("home"), "content")
             .mapInArrow(similar_parts, "a long, b long"))
    roots = connected_components(links, "similar-parts").withColumnRenamed("node", "content")
    placed = members.drop("words").join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    first = placed.groupBy("root").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "at")).alias("first")).where("n > 1")
    similar = placed.join(first, "root").where(~F.struct("doc_id", "text_key", "at").eqNullSafe(F.col("first")))
    repeated = similar.select("doc_id", "text_key", "at", "n_words", F.col("first.doc_id").alias("source")).unionByName(repeated_runs(docs))

    end = F.col("at") + F.col("n_words")
    in_order = Window.partitionBy("doc_id", "text_key").orderBy("at", F.desc("n_words"), "source")
    reach = repeated.withColumn("reach", F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    new = F.coalesce(F.col("at") - F.col("reach") > MAX_GAP_WORDS, F.lit(True)).cast("int")
    # What lies within an earlier piece adds no words, and so no source.
    source = F.when(F.col("reach").isNull() | (end > F.col("reach")), F.col("source"))
    passages = (reach.withColumn("new", new).withColumn("passage", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("doc_id", "text_key", "passage").agg(F.min("at").alias("first_word"), (F.max(end) - 1).alias("last_word"), F.sort_array(F.collect_set(source)).alias("source_ids")))
    return (passages.withColumn("n_words", F.col("last_word") - F.col("first_word") + 1).where(F.col("n_words") >= MIN_PASSAGE_WORDS)
            .select("doc_id", "first_word", "last_word", "n_words", "source_ids"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of the corpus that stand in an earlier document, or earlier in the same one."""
    return repeated_passages(read_table(spark, folder, "documents"))
