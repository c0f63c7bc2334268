"""Shards against the best cuts of a brute-force search, and odd rows."""

import random
from zlib import crc32

import pytest

from ledgerly.llm.sharding import Cuts, equal_shards, minimax_cuts

SCHEMA = "doc_id long, text string"


def smallest_maximum(sizes, shards):
    """The least possible size of the largest of ``shards`` runs, by dynamic programming."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[i], sum(sizes[i:j])) for i in range(j + 1)) for j in range(len(sizes) + 1)]
    return best[-1]


def test_cuts_match_brute_force_with_all_places_known():
    rng = random.Random(5)
    for _ in range(200):
        sizes = [rng.randint(1, rng.choice([3, 40])) for _ in range(rng.randint(1, 14))]
        shards = rng.randint(2, 5)
        starts = [sum(sizes[:i]) for i in range(len(sizes))]
        cuts = Cuts([(s, True) for s in starts], sum(sizes))
        capacity = cuts.smallest_capacity(shards, hopeful=False)
        ends = [0, *cuts.even(capacity, shards), sum(sizes)]
        assert capacity == smallest_maximum(sizes, shards)
        assert max(b - a for a, b in zip(ends, ends[1:])) == capacity and set(ends) <= {*starts, sum(sizes)}


def test_search_in_stretches_finds_the_best_cuts(spark):
    """More groups than stretches, so that the search has to look into some of them."""
    rng = random.Random(8)
    sizes = [rng.choice([100, 1000, 30_000]) + rng.randint(0, 50) for _ in range(30_000)]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    groups = spark.createDataFrame(list(zip(starts, sizes)), "start long, size long")
    known = Cuts([(s, True) for s in starts[:-1]], starts[-1])
    ends = [0, *minimax_cuts(groups, 7), starts[-1]]
    assert max(b - a for a, b in zip(ends, ends[1:])) == known.smallest_capacity(7, hopeful=False)


def test_equal_texts_stay_together_and_slots_have_no_gaps(spark):
    rng = random.Random(1)
    texts = ["same text" * 20] * 150 + ["é" * rng.randint(0, 300) + str(i) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).selectExpr("*", "'x' as shard", "1 as size")
    rows = equal_shards(docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(450))
    assert len({r.shard for r in rows if r.doc_id < 150}) == 1
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 16, crc32(texts[r.doc_id].encode()))
    sizes = {}
    for shard in range(8):
        inside = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in inside) == list(range(len(inside)))
        sizes[shard] = sum(r.size for r in inside)
    copies = max(sizes.values())
    rest = [s for s in sizes.values() if s != copies]
    assert copies == 150 * 196 and max(rest) - min(rest) < 2 * 620


@pytest.mark.parametrize("rows,shards", [([], 3), ([(None, None), (None, ""), (7, None), (7, "a"), (7, "a"), (8, "b" * 5000)], 3), ([(1, "a")], 4)])
def test_odd_rows(spark, rows, shards):
    got = equal_shards(spark.createDataFrame(rows, SCHEMA), shards).collect()
    assert len(got) == len(rows) and {r.shard for r in got} <= set(range(shards))
    assert len({(r.shard, r.slot) for r in got}) == len(rows)
    assert len({r.shard for r in got if r.size == 16}) <= 1
