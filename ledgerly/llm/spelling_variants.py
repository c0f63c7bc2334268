"""Spelling variants: words of the corpus that are one letter apart, grouped under their most frequent form.

Comparing all words with each other is out of the question, and so is a table
of every word's one-letter neighbours, of which there are some hundreds.  So
letters are hashed to eight symbols first.  A reduced word has few neighbours, and they can
all be listed: words that are one letter apart have reduced words that are
equal or one symbol apart.  Joining the neighbours with the reduced
vocabulary therefore finds every pair, and others besides, which the comparison of the words themselves removes.

Most neighbours are no word of the corpus.  Python workers drop these before
the join by a bitmap of the reduced vocabulary; it has a fixed size, and never misses a word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.llm.shared import broadcast_hash_map, few_texts_at_once, in_hash_map, read_table, stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
SYMBOLS = 8
# A worker hands on its word counts when it holds this many different words.
WORDS_IN_MEMORY = 300_000
# Neighbours listed at once.
CODES_AT_ONCE = 2_000_000
# Bits of the map of reduced words (8 MB).  With more words than that it lets more neighbours through, none less.
MAP_BITS = 2 ** 26
# Reduced words are numbers: symbols times powers of an odd base, which has an inverse for 64 bits.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)


def word_counts(shortest: int, slip_one_in: int | None):
    """A function that counts the words of texts; see ``spelling_variants`` for its parameters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                # lower() of bytes changes A to Z only
                runs = Counter(WORD.findall((text or "").encode().lower().decode()))
                begin = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, n in runs.items():
                    if len(run) < shortest:
                        continue
                    if slip_one_in and not (h := crc32(run.encode(), begin)) % slip_one_in:
                        run = run[:h % len(run)] + run[h % len(run) + 1:]
                        if len(run) < shortest:
                            continue
                    counts[run] += n
            if len(counts) > WORDS_IN_MEMORY:
                yield counted()
                counts.clear()
        yield counted()

    return count


def reduced(letters: np.ndarray) -> np.ndarray:
    """The number of each reduced word; ``letters`` has a row of code points for each word of one length."""
    powers = np.cumprod(np.full(letters.shape[1] + 1, BASE, np.uint64)) * np.uint64(INVERSE)
    return ((letters % SYMBOLS + 1) * powers[:-1]).sum(axis=1, dtype=np.uint64)


def neighbours(letters: np.ndarray) -> np.ndarray:
    """The numbers of all reduced words at most one symbol away, a row for each word; a row can repeat one."""
    n, length = letters.shape
    powers = np.cumprod(np.full(length + 1, BASE, np.uint64)) * np.uint64(INVERSE)
    values = letters % SYMBOLS + 1
    # begins[:, i]: the part before letter i; ends[:, i]: the part from letter i on
    begins = np.zeros((n, length + 1), np.uint64)
    np.cumsum(values * powers[:-1], axis=1, dtype=np.uint64, out=begins[:, 1:])
    whole = begins[:, -1:]
    ends = whole - begins
    symbols = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    deleted = begins[:, :-1] + ends[:, 1:] * np.uint64(INVERSE)
    inserted = (begins + ends * np.uint64(BASE))[:, :, None] + powers[:, None] * symbols
    replaced = (whole - values * powers[:-1])[:, :, None] + powers[:-1, None] * symbols
    return np.concatenate([deleted, inserted.reshape(n, -1), replaced.reshape(n, -1)], axis=1)


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and code points of the words of each length, some at a time."""
    texts = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in texts], np.int64)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, CODES_AT_ONCE // int(2 * SYMBOLS * (length + 1)))
        for chosen in (places[i:i + step] for i in range(0, len(places), step)):
            yield chosen, np.frombuffer("".join(texts[chosen]).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64)


def add_reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.zeros(batch.num_rows, np.uint64)
        for places, letters in by_length(batch["word"]):
            codes[places] = reduced(letters)
        yield batch.append_column("code", pa.array(codes.view(np.int64)))


def known_neighbours(known):
    """A function that lists, for each word, the neighbours that the broadcast map ``known`` may hold."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, letters in by_length(batch["word"]):
                codes = neighbours(letters)
                row, column = np.nonzero(in_hash_map(known.value, codes))
                code = codes[row, column]
                order = np.lexsort((code, row))
                row, code = row[order], code[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
                yield pa.RecordBatch.from_arrays([batch["word"].take(pa.array(places[row[new]])), pa.array(code[new].view(np.int64))], ["word", "code"])

    return listed


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, never broadcast in a join.

    Spark estimates tables of words by their compressed files, and the listed neighbours by the words they come
    from. Both are many times larger in memory, too large for the driver that would have to gather them.
    """
    return df.hint("merge")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by one inserted, deleted or replaced letter.

    Returns ``word``, ``near`` and ``near_n``, each pair in both directions.
    """
    vocabulary = stored(words.select("word", "n").mapInArrow(add_reduced, "word string, n long, code long"), "reduced-words")
    known = broadcast_hash_map(vocabulary, "code", MAP_BITS)
    listed = vocabulary.select("word").mapInArrow(known_neighbours(known), "word string, code long")
    one_apart = (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    return shuffled(listed).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("code").alias("near_code")),
                       (F.col("code") == F.col("near_code")) & one_apart).select("word", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` reaches by following ``form``, as ``word`` and ``root``.

    Every pass follows twice as many steps as the one before.  Forms must not
    go in circles; here each is more frequent than the last.
    """
    reach = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reach.join(shuffled(onward), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        reach = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reach


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2, slip_one_in: int | None = None) -> DataFrame:
    """The words of a corpus with their more frequent one-letter variants.

    Words are runs of Latin letters with A to Z in lower case, at least
    ``shortest`` letters long and found ``least`` times in all texts together.
    The form of a word is the most frequent of the words one letter away, the first in code-point
    order among equals, if it is at least ``times`` as frequent as the word.

    With ``slip_one_in``, typing slips are put into the texts first, to measure what
    the grouping finds: about one in so many different words of each document loses a letter,
    chosen by a checksum of ``doc_id`` and the word.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Null texts hold no
    words, a null ``doc_id`` counts as an empty one, and repeated rows all count.  An empty table gives
    an empty result.

    Returns ``word``, ``form`` (null if none), ``root`` (the last word reached by
    following forms, or the word itself), ``n``, ``n_near`` (how many words are one letter away) and ``form_n``.
    """
    with few_texts_at_once(docs.sparkSession):
        counts = docs.select("doc_id", "text").mapInArrow(word_counts(shortest, slip_one_in), "word string, n long")
        words = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(shuffled(near), "word", "left").withColumn("frequent", -F.col("best.less") >= times * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("frequent"), F.col("best.near")).alias("form"), F.when(F.col("frequent"), -F.col("best.less")).alias("form_n"))
    known = stored(known, "word-forms")
    return known.join(shuffled(last_forms(known.where("form is not null"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants of the whole corpus, with typing slips in one of 97 words."""
    return spelling_variants(read_table(spark, folder, "documents"), slip_one_in=97)
