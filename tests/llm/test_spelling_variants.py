"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from ledgerly.llm import spelling_variants as sv

SCHEMA = "doc_id long, text string"


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(rows, slip_one_in):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if slip_one_in and h % slip_one_in == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


@pytest.mark.parametrize("slip_one_in", [None, 7])
def test_matches_brute_force(spark, slip_one_in):
    rng = random.Random(4)
    words = ["".join(rng.choice("abeéÀxz") for _ in range(rng.randint(3, 7))) for _ in range(150)]
    words += [w[:2] + rng.choice("abz") + w[2 + rng.randint(0, 1):] for w in words for _ in range(3)]
    rows = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=100)) + "÷×Ab5") for i in range(80)]
    rows += [(None, None), (None, "Zzzzz zzzzz ZZZZZ zzzzy"), (3, ""), (3, "long" * 30_000), (3, "long" * 30_000), (9, "long" * 30_000), (5, "É" * 6 + " " + "é" * 6)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as word", "1 as n")
    got = sorted(map(tuple, sv.spelling_variants(docs, slip_one_in=slip_one_in).collect()))
    want = expected(rows, slip_one_in)
    assert got == want and any(r[1] for r in want) and any(r[1] != r[2] for r in want if r[1])


def test_no_table_of_words_is_broadcast(spark, monkeypatch):
    plans = []
    stored = sv.stored
    monkeypatch.setattr(sv, "stored", lambda df, name: plans.append(df) or stored(df, name))
    docs = spark.createDataFrame([(i, "letter letter letters latter better") for i in range(6)], SCHEMA)
    plans.append(sv.spelling_variants(docs))
    texts = [df._jdf.queryExecution().executedPlan().toString() for df in plans]
    assert sum("SortMergeJoin" in t for t in texts) >= 3 and not any("Broadcast" in t for t in texts)


def test_an_empty_table_has_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []


def test_neighbours_are_all_reduced_words_one_symbol_away():
    word = "banana"
    symbols = [chr(ord("a") + i) for i in range(sv.SYMBOLS)]
    near = {word} | {word[:i] + word[i + 1:] for i in range(6)} | {word[:i] + s + word[i:] for i in range(7) for s in symbols} | {
        word[:i] + s + word[i + 1:] for i in range(6) for s in symbols}
    numbers = {int(sv.reduced(np.array([list(map(ord, w))], np.uint64))[0]) for w in near}
    assert set(sv.neighbours(np.array([list(map(ord, word))], np.uint64))[0].tolist()) == numbers
