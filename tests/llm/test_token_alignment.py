"""Token alignment against a plain loop over all pairs of tokens."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from ledgerly.llm import token_alignment as ta

SCHEMA = "doc_id long, text string"
ODD = ["", None, " ", "  two  blanks ", "\n\n\ttab", "It's <|endoftext|> <s> </s> <unk> <0x41>", "é É ▁ x", "é b", "漢字と😀😀 mixed", "¹²³ 12.5 ﬁ",
       "antidisestablishmentarianism " * 30, "x" * 5000, " " * 3000 + "end", "\x00\x01", "a"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (ta.BYTE_TOKENIZER, ta.PIECE_TOKENIZER)]


def spans(ids, vocabulary):
    ends = [0]
    for i in ids:
        ends.append(ends[-1] + len(vocabulary[i]))
    return list(zip(map(int, ids), ends, ends[1:]))


def expected(rows, paths):
    """All rows of the result, with every pair of overlapping tokens found by comparing their bytes' places."""
    both = ta.Aligner(*paths)
    docs, held = [], Counter()
    for doc_id, text in rows:
        a, b = (spans(ids[0], x.bytes) for ids, x in zip(both.ids([text or ""]), (both.a, both.b)))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s < end) for side in (a, b)) for start, end in zip([0, *cuts], cuts)]
        docs.append((doc_id, len(a), len(b), len(cuts), links, ";".join(groups)))
        held.update(set(links))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return sorted(((doc_id, a, b, n, len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links),
                    sha256(groups.encode()).hexdigest() if groups else "") for doc_id, a, b, n, links, groups in docs), key=str)


def corpus():
    rng = random.Random(2)
    words = ["the", "Ministry", "naïve", "unbelievably", "rücksichtslos", "3.14", "—", "ok", "\n", "tokenizers"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(60)]
    return rows + [(100 + i, text) for i, text in enumerate(ODD)] + [(None, "no id"), (None, "no id"), (7, "the same id")]


def test_matches_brute_force(spark, paths, monkeypatch):
    monkeypatch.setattr(ta, "CHARACTERS_AT_ONCE", 200)
    docs = spark.createDataFrame(corpus(), SCHEMA).selectExpr("*", "1 as row", "'x' as pairs")
    got = sorted(map(tuple, ta.alignment_scores(docs, *paths).collect()), key=str)
    assert got == expected(corpus(), paths)


def test_ids_are_those_of_the_tokenizers_library(paths):
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    tokens = ta.ByteTokens(paths[0])
    for text in [t for _, t in corpus() if t]:
        assert tokens.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_counts_beyond_the_broadcast_limit_give_the_same(spark):
    links = spark.createDataFrame([(row, pair, 1) for row in range(40) for pair in range(30) if pair == 0 or row % 10 == pair % 10], "row long, pair long, times long")
    counts = links.groupBy("pair").count().withColumnRenamed("count", "n_docs")
    small, large = (sorted(map(tuple, ta.with_counts(links, counts, rows).collect())) for rows in (1000, 8))
    assert small == large and len(small) == links.count()


def test_groups_can_be_kept_and_an_empty_table_is_aligned(spark, paths):
    rows = ta.align_tokens(spark.createDataFrame([(1, "hello")], SCHEMA), *paths, keep_groups=True).collect()
    assert rows[0].groups.count("|") == rows[0].n_groups and sha256(rows[0].groups.encode()).hexdigest() == rows[0].groups_sha256
    assert ta.alignment_scores(spark.createDataFrame([], SCHEMA), *paths).collect() == []
