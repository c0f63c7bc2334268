"""Toxicity scores from the nearest labelled examples, by exact TF-IDF cosine over a block-max inverted index.

Most words say nothing about toxicity, so the vectors hold only terms that
occur in toxic examples clearly more often than chance allows, and in others
no more often (long texts are toxic more often, so common words pass the first
test alone).  Terms are words
and the first letters of words, which also catch inflected and compound forms.
The labelled examples are the model: a document's score is the share of toxic
ones among its nearest examples, each counted by its similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.llm.shared import few_texts_at_once, read_table, stored, whole_text, with_row_keys, without_rows

# At most this many labelled documents are used as examples, chosen by a hash of their doc_id.
MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000
STEM_LETTERS = 4
MIN_TOXIC_EXAMPLES = 5
MIN_DEVIATIONS = 5.0
NEIGHBOURS = 20
BLOCK = 128
# Weight of the overall share of toxic examples beside the votes, so that distant neighbours decide little.
PRIOR_WEIGHT = 0.3
TOXIC_FROM = 0.7

WORDS = re.compile(r"\w+")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for judging the scores: a third of all, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def term_counts(text: str, known: dict[str, int] | None = None) -> dict[str, int]:
    """How often each term occurs; with ``known``, only for its terms.  A stem ends in '*'."""
    counts: dict[str, int] = {}
    for word, n in Counter(WORDS.findall(text.lower())).items():
        for term in (word, word[:STEM_LETTERS] + "*"):
            if known is None or term in known:
                counts[term] = counts.get(term, 0) + n
    return counts


@dataclass
class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors, indexed by term.

    Examples with equal vectors are one entry with its number of examples and of
    toxic ones.  Entries are numbered so that similar ones share a block, and for
    each term and block the largest weight is kept: no entry of a block can be
    nearer to a document than the sum of these bounds.
    """

    terms: dict[str, int]
    idf: np.ndarray
    starts: np.ndarray      # term x (block + 1): where the term's entries in a block begin
    entries: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray      # term x block
    examples: np.ndarray    # per entry
    toxic: np.ndarray       # per entry
    doc_ids: np.ndarray     # per entry, one of its examples
    rate: float             # share of toxic examples
    unmarked_rate: float    # the same among examples without any of the terms

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        found = sorted((self.terms[t], n) for t, n in counts.items())
        at = np.array([t for t, _ in found], dtype=np.int64)
        weight = (1 + np.log(np.array([n for _, n in found], dtype=np.float64))) * self.idf[at]
        return at, weight / (np.linalg.norm(weight) or 1)

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` entries of largest cosine, and the cosines.  Blocks that can't hold one of them are skipped."""
        bound = weight @ self.bounds[at]
        best, score = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(score) == k and bound[block] < score[-1] - 1e-9:
                break
            near = np.zeros(BLOCK)
            for t, w in zip(at, weight, strict=True):
                part = slice(self.starts[t, block], self.starts[t, block + 1])
                near[self.entries[part] - block * BLOCK] += w * self.weights[part]
            own = np.flatnonzero(near)
            best, score = np.concatenate([best, own + block * BLOCK]), np.concatenate([score, near[own]])
            first = np.lexsort((best, -score))[:k]
            best, score = best[first], score[first]
        return best, score

    def score(self, text: str) -> tuple[float, list[int]]:
        """The score of a text, and the doc_ids of examples that speak for it, nearest first."""
        counts = term_counts(text, self.terms)
        if not counts:
            return self.unmarked_rate, []
        best, near = self.nearest(*self.vector(counts))
        votes = near ** 2
        share = self.toxic[best] / self.examples[best]
        return float((votes @ share + PRIOR_WEIGHT * self.rate) / (votes.sum() + PRIOR_WEIGHT)), self.doc_ids[best[:3]].tolist()


def build_index(terms: list[tuple[str, int]], rows: list[tuple[int, int, dict[str, int]]]) -> ExampleIndex:
    """The index of examples (doc_id, toxic, term counts) over ``terms`` (term, examples with it)."""
    index = ExampleIndex({t: i for i, (t, _) in enumerate(terms)}, np.log(1 + len(rows) / np.array([n for _, n in terms] or [1])), *[np.zeros(0)] * 7,
                         rate=float(np.mean([y for _, y, _ in rows] or [0])), unmarked_rate=float(np.mean([y for _, y, c in rows if not c] or [0])))
    same: dict[tuple, list[int]] = {}
    for doc_id, toxic, counts in rows:
        if counts:
            at, weight = index.vector(counts)
            entry = same.setdefault((int(at[weight.argmax()]), tuple(at), tuple(weight.round(9))), [0, 0, doc_id])
            entry[0], entry[1], entry[2] = entry[0] + 1, entry[1] + toxic, min(entry[2], doc_id)
    vectors = sorted(same.items())
    blocks = -(-len(vectors) // BLOCK)
    postings = sorted((t, e, w) for e, ((_, at, weight), _) in enumerate(vectors) for t, w in zip(at, weight, strict=True))
    term, index.entries = np.array([p[0] for p in postings], dtype=np.int64), np.array([p[1] for p in postings], dtype=np.int64)
    index.weights = np.array([p[2] for p in postings])
    cell = term * blocks + index.entries // BLOCK
    edges = np.arange(len(terms))[:, None] * blocks + np.arange(blocks + 1)
    index.starts = np.searchsorted(cell, edges)
    index.bounds = np.zeros((len(terms), blocks))
    np.maximum.at(index.bounds.reshape(-1), cell, index.weights)
    index.examples, index.toxic, index.doc_ids = np.array([x for _, x in vectors], dtype=np.int64).reshape(-1, 3).T
    return index


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Choose terms and examples from labelled documents that are not held out.

    Repeated and conflicting labels of a document count as their majority.  At
    most ``max_examples`` documents and ``MAX_TERMS`` terms reach the driver,
    with the counts of these terms only.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg((F.avg("toxic") > 0.5).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    chosen = stored(chosen, "toxicity-examples")
    examples = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [term_counts(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array([list(c) for c in counts], pa.list_(pa.string())),
                                              pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))], ["doc_id", "toxic", "terms", "counts"])

    with few_texts_at_once(docs.sparkSession):
        counted = stored(examples.mapInArrow(count, "doc_id long, toxic int, terms array<string>, counts array<long>"), "toxicity-terms")
    total, toxic = counted.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / total if total else 0
    if not 0 < share < 1:
        return build_index([], [(0, int(share), {})] if total else [])
    deviations = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    terms = (counted.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
             .where((F.col("toxic") >= MIN_TOXIC_EXAMPLES) & (F.col("toxic") * 2 >= F.col("n")) & (deviations >= MIN_DEVIATIONS))
             .orderBy(deviations.desc(), "term").limit(MAX_TERMS).select("term", "n").collect())
    known = [r.term for r in terms] or [""]
    marked = F.filter(F.arrays_zip("terms", "counts"), lambda x: x["terms"].isin(known))
    rows = counted.select("doc_id", "toxic", marked.alias("marked")).collect()
    return build_index([tuple(r) for r in terms], [(r.doc_id, r.toxic, {m.terms: m.counts for m in r.marked}) for r in rows])


def toxicity_scores(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Each document with its toxicity.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text, like any text without one of the index's terms, gets the share of toxic
    examples among those without such terms.  Every row is scored by itself, so
    repeated rows get equal scores, and an empty table gives an empty result.
    Equally near examples are taken in the order of the index.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from 0.7
    on) and ``evidence`` (doc_ids of the nearest labelled examples).
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in scores], pa.float64()), pa.array([e for _, e in scores], pa.list_(pa.int64()))],
                                             ["doc_id", "score", "evidence"])

    scored = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(run, "doc_id long, score double, evidence array<long>")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic; all columns stay.  Rows without a ``doc_id`` are judged like any other."""
    scores = toxicity_scores(with_row_keys(docs), fit(docs, labels))
    with few_texts_at_once(docs.sparkSession):
        toxic = stored(scores.where("predicted = 1").select("doc_id").distinct(), "toxic")
    return without_rows(docs, toxic)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with its toxicity, learned from the table of labels."""
    docs = read_table(spark, folder, "documents")
    return toxicity_scores(docs, fit(docs, read_table(spark, folder, "labels")))
