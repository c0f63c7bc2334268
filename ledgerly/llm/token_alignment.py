"""Cross-tokenizer alignment: which tokens of one tokenizer cover the same text as which tokens of another.

It gives, for each document, the smallest groups of tokens with equal bytes, and for
the whole corpus how often two ids stand for the same text.  A new model can then start from the
embeddings of an old one with other tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerly.llm.shared import BROADCAST_ROWS, few_texts_at_once, read_table, stored, whole_text

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# How byte-level vocabularies of this kind split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts aligned at once, in characters; a longer text is aligned alone.
CHARACTERS_AT_ONCE = 2_000_000
NO_IDS = np.zeros(0, np.uint32)
ALIGNED = ("doc_id {doc_id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
           "pairs array<long>, times array<long>")


class ByteTokens:
    """A byte-level BPE vocabulary, from the JSON file of the tokenizers library.

    tiktoken applies the same merges four times as fast.  It takes them in the order of
    the ids, so the file must number its tokens in the order of its merges.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids are not in the order of the merges")
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = set(range(len(model["vocab"]))) - set(merged) - {model["vocab"][c] for c in byte_of}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if i not in special}
        self.bytes = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.tokenizer = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return self.tokenizer.encode_to_numpy(text, disallowed_special=())


class PieceTokens:
    """A sentencepiece vocabulary; it puts a blank before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
        self.encode = model.encode


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """The last token of each token's group, by pointer jumping.

    Tokens of A are numbered first, then those of B.  Each points to the token
    that reaches farthest right among those it overlaps, and to itself where
    both tokenizers end a token; of two such tokens the one of A counts.  Following the pointers of
    all tokens at once, every pass doubles the distance, until all are at their last token.
    """
    to_b, n = np.searchsorted(ends_b, ends_a), np.arange(len(ends_a))
    onward = np.concatenate([np.where(ends_b[to_b] > ends_a, len(n) + to_b, n), np.searchsorted(ends_a, ends_b)])
    while not np.array_equal(further := onward[onward], onward):
        onward = further
    return onward


class Aligner:
    """Aligns the tokens of two tokenizers in many texts at once."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteTokens(byte_path), PieceTokens(piece_path)
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in x.bytes]) for x in (self.a, self.b))
        # ids as they are written: followed by more of their side, by the end of it, or by nothing
        self.written = [f"{i}{mark}" for i in range(len(self.a.bytes)) for mark in ",|"]
        self.written += [f"{i}{mark}" for i in range(len(self.b.bytes)) for mark in (",", ";", "")]

    def ids(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of A and of B for each text; none if one of them changes the text."""
        # one tokenizer after the other: taking turns, they would push each other's tables out of the processor's cache
        all_a = [self.a.encode(" " + text) if text else NO_IDS for text in texts]
        all_b = [np.array(self.b.encode(text), np.uint32) if text else NO_IDS for text in texts]
        for i, text in enumerate(texts):
            whole = (" " + text).encode()
            # A takes its tokens from the text as it is, so it can only have left something out
            if self.lengths_a[all_a[i]].sum() != len(whole) or b"".join(map(self.b.bytes.__getitem__, all_b[i].tolist())) != whole:
                all_a[i] = all_b[i] = NO_IDS
        return all_a, all_b

    def align(self, texts: list[str], keep_groups: bool) -> list[pa.Array]:
        """The columns of ``ALIGNED`` after ``doc_id``."""
        ids = self.ids(texts)
        n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in ids)
        a, b = (np.concatenate([NO_IDS, *side]).astype(np.int64) for side in ids)
        del ids
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        docs_a, docs_b = np.cumsum(n_a), np.cumsum(n_b)

        last = last_tokens(ends_a, ends_b)
        closing = last[:len(a)] == np.arange(len(a))
        number = np.cumsum(closing) - 1
        group_a, group_b = number[last[:len(a)]], number[last[len(a):]]
        groups_upto = np.concatenate([[0], np.cumsum(closing)])
        n_groups = np.diff(groups_upto[docs_a], prepend=0)

        # write the ids group by group, those of A before those of B
        size_a, size_b = np.bincount(group_a, minlength=0), np.bincount(group_b, minlength=0)
        closing_b = np.diff(group_b, append=-1) != 0
        ending = np.zeros(len(b), bool)
        ending[docs_b[n_b > 0] - 1] = True
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = 2 * a + closing
        order[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = 2 * len(self.a.bytes) + 3 * b + closing_b + ending
        cuts = np.concatenate([[0], docs_a + docs_b])
        groups = ["".join(map(self.written.__getitem__, order[i:j].tolist())) for i, j in zip(cuts, cuts[1:])]

        # between two neighbouring token ends lies the overlap of one token of A with one of B
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.diff(ends, prepend=-1) != 0]
        links_upto = np.searchsorted(ends, np.concatenate([[0], ends_a])[docs_a], side="right")
        n_links = np.diff(links_upto, prepend=0)
        pair = a[np.searchsorted(ends_a, ends)] * len(self.b.bytes) + b[np.searchsorted(ends_b, ends)]
        pairs_in_all = len(self.a.bytes) * len(self.b.bytes)
        found, times = np.unique(np.repeat(np.arange(len(texts)), n_links) * pairs_in_all + pair, return_counts=True)
        offsets = np.searchsorted(found, np.arange(len(texts) + 1) * pairs_in_all).astype(np.int32)
        return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links),
                pa.array([sha256(g.encode()).hexdigest() if g else "" for g in groups]),
                pa.array(groups if keep_groups else [None] * len(texts), pa.string()),
                pa.ListArray.from_arrays(offsets, found % pairs_in_all), pa.ListArray.from_arrays(offsets, times)]


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The tokenizers of this Python worker, which Spark uses for one task after another."""
    return Aligner(byte_path, piece_path)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, keep_groups: bool = False) -> DataFrame:
    """The tokens of two tokenizers in each text, in the smallest groups that cover the same bytes.

    ``byte_tokenizer`` (A) is the path of a byte-level BPE file of the tokenizers library and
    ``piece_tokenizer`` (B) that of a sentencepiece model.  A gets each text with a blank before it,
    as B adds one itself.  The names of special tokens are plain text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A text that is null or empty, or that one of the
    tokenizers changes, has no tokens.  Repeated rows each count.  A text is aligned as a whole, so a worker
    needs memory for the longest one, some hundred bytes for each of its tokens.

    Returns ``row`` (a number of the row in this result), ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (tokens of A and B that overlap), ``groups_sha256`` and, if asked for, ``groups``, the text
    ``a1,a2|b1;a3|b2,b3``.  ``pairs`` has the linked ids as ``a * (size of B) + b``, each once, and ``times`` how often they are linked.
    """
    for path in (byte_tokenizer, piece_tokenizer):
        docs.sparkSession.sparkContext.addFile(path)
    names = [os.path.basename(path) for path in (byte_tokenizer, piece_tokenizer)]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*map(SparkFiles.get, names))
        for batch in batches:
            texts = batch["text"].to_pylist()
            begin = size = 0
            for i, text in enumerate([*texts, None]):
                if i > begin and (i == len(texts) or size + len(text) > CHARACTERS_AT_ONCE):
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(begin, i - begin), *both.align(texts[begin:i], keep_groups)],
                                                     ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups", "pairs", "times"])
                    begin, size = i, 0
                size += len(text or "")

    schema = ALIGNED.format(doc_id=docs.schema["doc_id"].dataType.simpleString())
    with few_texts_at_once(docs.sparkSession):
        return stored(docs.select("doc_id", whole_text().alias("text")).mapInArrow(aligned, schema)
                      .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")


def linked_ids(aligned: DataFrame, pieces: int) -> DataFrame:
    """For each pair of ids how many documents link them, and whether that is the most for its id of A.

    ``pieces`` is the size of vocabulary B.  Returns ``pair``, ``id_a``, ``id_b``, ``n_docs`` and ``best``.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    most = F.max("n_docs").over(Window.partitionBy("id_a"))
    return counts.select("pair", F.expr(f"pair div {pieces}").alias("id_a"), (F.col("pair") % pieces).alias("id_b"), "n_docs").withColumn(
        "best", F.col("n_docs") == most)


def with_counts(links: DataFrame, counts: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``links`` joined with ``counts`` by ``pair``, although some pairs stand in nearly every document.

    Up to ``rows`` counts are broadcast.  Of a longer table only the frequent pairs are: they
    each hold more than one in ``rows`` of all links, so there are fewer than ``rows``.  The others are
    joined by shuffling, where none of them is large.
    """
    n, total = counts.agg(F.count("*"), F.sum("n_docs")).first()
    if n <= rows:
        return links.join(F.broadcast(counts), "pair")
    frequent = F.col("n_docs") * rows > total
    common, rare = F.broadcast(counts.where(frequent)), counts.where(~frequent)
    return links.join(common, "pair").unionByName(links.join(common, "pair", "left_anti").join(rare, "pair"))


def alignment_scores(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Each document's alignment, and how usual its links are in the corpus.

    Returns the columns of ``align_tokens`` up to ``groups_sha256``, ``n_best`` (links whose id of A is linked with no
    other id in more documents) and ``count_sum`` (documents that hold each link, added up over all links).
    """
    aligned = align_tokens(docs, byte_tokenizer, piece_tokenizer)
    pieces = len(PieceTokens(piece_tokenizer).bytes)
    counts = stored(linked_ids(aligned, pieces).select("pair", "n_docs", "best"), "linked-ids")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    scores = with_counts(links, counts).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def token_alignment_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The alignment of every document for the two tokenizers in the folder ``tokenizers`` (else ``TOKENIZER_DIR``)."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment_scores(read_table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_TOKENIZER), os.path.join(tokenizers, PIECE_TOKENIZER))
