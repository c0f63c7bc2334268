import random

import numpy as np

from ledgerly.llm.repeated_lines import common_blocks, without_repeated_lines

SCHEMA = "doc_id long, text string, lines string, row int"


def longest_common(a, b):
    """Length of the longest common subsequence."""
    best = [0] * (len(b) + 1)
    for x in a:
        above = 0
        for j, y in enumerate(b, 1):
            above, best[j] = best[j], above + 1 if x == y else max(best[j], best[j - 1])
    return best[-1]


def is_subsequence(part, whole):
    rest = iter(whole)
    return all(x in rest for x in part)


def test_blocks_are_common_and_long():
    rng = random.Random(1)
    for _ in range(300):
        a = [rng.randint(0, 30) for _ in range(rng.randint(0, 25))]
        b = [x for x in a if rng.random() < 0.8]
        for _ in range(rng.randint(0, 5)):
            b.insert(rng.randint(0, len(b)), rng.randint(0, 30))
        kept = [b[i] for x, y in common_blocks(np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)) for i in range(x, y + 1)]
        assert is_subsequence(kept, a) and is_subsequence(kept, b)
        if len(set(a)) == len(a) and len(set(b)) == len(b):
            assert len(kept) == longest_common(a, b)


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "l", 3) for i, t in rows], SCHEMA)
    out = without_repeated_lines(docs, **options)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_later_documents_lose_common_blocks(spark):
    rows = [(1, "a\nb\nc\nown 1"), (2, "own 2\nb\n c \nd"), (3, "d\nnew"), (4, "a\nb\nc\nown 1")]
    assert cleaned(spark, rows) == [(1, "a\nb\nc\nown 1"), (2, "own 2\nd"), (3, "new"), (4, "")]


def test_frequent_lines_count_in_context_only(spark):
    rows = [(i, f"own {i}\nphrase\nend {i}") for i in range(30)] + [(100 + i, "copy 1\ncopy 2\ncopy 3") for i in range(30)] + [(200 + i, "one line") for i in range(30)]
    found = dict(cleaned(spark, rows, rare_documents=5))
    assert all(found[i] == f"own {i}\nphrase\nend {i}" for i in range(30))
    assert [found[k] for k in (100, 200)] == ["copy 1\ncopy 2\ncopy 3", "one line"]
    assert {found[100 + i] for i in range(1, 30)} == {found[200 + i] for i in range(1, 30)} == {""}


def test_frequent_copies_go_between_any_neighbours(spark):
    long_line = "a line of many words that nobody would write twice by chance"
    rows = [(i, f"own {i}\n{long_line}\nend {i}") for i in range(30)] + [(100 + i, f"own {100 + i}\nfirst\n\nsecond\nend {100 + i}") for i in range(30)]
    found = dict(cleaned(spark, rows, rare_documents=5))
    assert [found[k] for k in (0, 100)] == [rows[0][1], rows[30][1]]
    assert all(found[i] == f"own {i}\nend {i}" for i in [*range(1, 30), *range(101, 130)])


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "\n\n"), (None, "a\nb"), (4, "a\nb"), (4, "a\nb"), (5, "x\n" * 50_000 + "a\nb"), (6, None)]
    found = cleaned(spark, rows)
    assert found == sorted([*rows[:6], (5, "\n".join(["x"] * 50_000)), (6, None)], key=str)
    assert cleaned(spark, []) == []
