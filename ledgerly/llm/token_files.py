"""Token files: texts as token ids, in order of document id, compressed with the range coder and read back.

A token file set is a Parquet table, so any file system and Spark's atomic
writes serve it.  A row is a segment: some consecutive documents, their token
counts, and one range-coded run of ids (see ``range_coder``).
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerly.llm.range_coder import decode, encode
from ledgerly.llm.shared import few_texts_at_once, read_table, whole_text
from ledgerly.sources.sinks import run_folder, write_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEGMENT_IDS = 1_000_000
# Words whose ids a Python worker keeps at hand, twice: those seen lately and those seen before them.
KNOWN_WORDS = 50_000
KNOWN_PIECES = 300_000
# Plain texts have printable ASCII signs, line feeds and Latin letters only, so lower case and normal forms leave no doubt.
PLAIN = re.compile("[\n -~À-ÖØ-öø-ÿ]*")
PIECES = re.compile("[a-zß-öø-ÿ]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^0-9a-zß-öø-ÿ \n]+")
EVERY_SIGN = "".join(map(chr, [*range(33, 127), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)])) + "12a3--b'S'T'RE'VE'M'LL'D'x'"
FILE_SCHEMA = "part int, first long, doc_ids array<long>, n_tokens array<int>, ids binary"


class Memory(dict):
    """Remembers what ``find`` gave for each key."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.find(key)
        return found


class WordTokens:
    """Token ids of texts, from the ids of their words.

    Only for tokenizers that never join characters across a blank or a line feed,
    such as BPE vocabularies with word ends.  Most words of a corpus are
    repeated, and looking them up is much cheaper than splitting them again.
    If the tokenizer also ignores case and parts letters, digits and other signs,
    plain texts are put together from such pieces, of which there are fewer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        added = [re.escape(token.content.lower()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        self.in_pieces = self.splits_into_pieces()
        # How the model writes each sign, such as one letter for each of its bytes.
        self.spelling = {ord(sign): self.tokenizer.pre_tokenizer.pre_tokenize_str(sign)[0][0] for sign in EVERY_SIGN.lower()} if self.in_pieces else {}
        self.words, self.earlier, self.pieces = Memory(self.word), {}, Memory(self.piece)

    def splits_into_pieces(self) -> bool:
        """Whether the tokenizer lower-cases plain texts and splits them as ``PIECES`` does."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None or (text := normalizer.normalize_str(EVERY_SIGN)) != EVERY_SIGN.lower():
            return False
        return [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)] == PIECES.findall(text)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def piece(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(piece.translate(self.spelling))]).tobytes()

    def from_pieces(self, text: str) -> bytes | None:
        """The ids of a plain text; None if it has other signs or may hold an added token."""
        if not self.in_pieces or not PLAIN.fullmatch(text) or self.added.search(lower := text.lower()):
            return None
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(lower)))

    def word(self, word: str) -> bytes:
        if word in self.earlier:
            return self.earlier[word]
        found = self.from_pieces(word)
        return self.whole(word) if found is None else found

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if len(self.words) > KNOWN_WORDS:
            self.words, self.earlier = Memory(self.word), self.words
        if len(self.pieces) > KNOWN_PIECES:
            self.pieces = Memory(self.piece)
        found = self.from_pieces(text)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" "))) if found is None else found


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of this Python worker, which Spark uses for one task after another."""
    return WordTokens(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, end_id: int = END_ID, segment_ids: int = SEGMENT_IDS) -> None:
    """Tokenize every text, add ``end_id`` to each, and write all ids in ascending order of ``doc_id``.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null text is
    empty and has only the end id.  Rows without a ``doc_id`` come first, and rows
    that repeat one follow each other in order of their texts.  ``tokenizer`` is
    the path of a tokenizer file on the machine that starts the job; Spark brings
    it to the tasks.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name, end = os.path.basename(tokenizer), np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, first = word_tokens(SparkFiles.get(name)), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        held = 0

        def segment() -> pa.RecordBatch:
            coded = encode(np.frombuffer(b"".join(texts), dtype="<u4"))
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                                               pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int32())), pa.array([coded], pa.binary())],
                                              ["part", "first", "doc_ids", "n_tokens", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                texts.append(tokens.ids(text.as_py()) + end)
                doc_ids.append(doc_id)
                held += len(texts[-1]) // 4
                if held >= segment_ids:
                    yield segment()
                    first, held, doc_ids, texts = first + held, 0, [], []
        if texts:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with few_texts_at_once(docs.sparkSession):
        write_table(ordered.mapInArrow(run, FILE_SCHEMA), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file set: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and the ids' CRC-32."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids, lengths = decode(row["ids"]), np.array(row["n_tokens"], dtype=np.int64)
            ends = np.cumsum(lengths)
            checks = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - lengths, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths + row["first"] + row["part_start"]), pa.array(lengths), pa.array(checks, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(starts, "part").select("first", "part_start", "doc_ids", "n_tokens", "ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_and_read_tokens(docs: DataFrame, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files (by default in a new shared folder) and return what they hold."""
    spark = docs.sparkSession
    path = path or run_folder(spark, "token-files")
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path)


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus as token files, read back."""
    return write_and_read_tokens(read_table(spark, folder, "documents"))
