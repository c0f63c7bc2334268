import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerly.llm.near_duplicates import anchor_blocks, at_anchors, fingerprint, fingerprint_links, near_duplicates, one_of_each_group
from ledgerly.llm.shared import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, root int"


def components(nodes, linked):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def plain_fingerprint(text):
    ws = text.encode().lower().split()
    hs = [xxhash.xxh64_intdigest(b" ".join(ws[i:i + 4]), 42) for i in range(max(1, len(ws) - 3))] if ws else [0]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hs) > len(hs))


def near_values(rng, groups=25, chain=12):
    """Chains of fingerprints, each a few bits from the one before."""
    values = [0, 2**64 - 1]
    for _ in range(groups):
        value = rng.getrandbits(64)
        for _ in range(chain):
            values.append(value)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
    return values


def test_fingerprint_is_the_plain_definition():
    for text in ("", " \n", "One", "one two three four", "A b C d E f a b c d", "é à ü " * 50):
        assert fingerprint(text) == plain_fingerprint(text)


def test_near_fingerprints_meet_at_a_home_anchor():
    rng = random.Random(5)
    for distance in (1, 3, 4, 6):
        assert sum(d + 1 for _, _, d in anchor_blocks(distance)) == max(distance, 3) + 1
        for _ in range(60):
            a = rng.getrandbits(64)
            b = a ^ sum(1 << i for i in rng.sample(range(64), distance))
            anchors, rows, homes = at_anchors(np.array([a, b], dtype=np.uint64), distance)
            assert set(anchors[(rows == 0) & homes]) & set(anchors[rows == 1])


def test_links_connect_what_all_pairs_connect(spark):
    values = near_values(random.Random(7))
    truth = components(values, [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 4])
    frame = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    for homes_per_task in (2048, 2):
        links = fingerprint_links(frame, 4, homes_per_task).collect()
        found = components(values, [(r.a % (1 << 64), r.b % (1 << 64)) for r in links])
        assert found == truth


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 160)}


def test_documents_with_odd_rows(spark):
    rng = random.Random(9)
    base = [f"word{rng.randint(0, 400)}" for _ in range(300)]
    rows = [(10 + i, " ".join(base[:150 + i] + ["changed"] + base[151 + i:])) for i in range(20)]
    rows += [(1, None), (2, ""), (3, "short"), (3, "short"), (None, "SHORT"), (4, "w " * 100_000)]
    docs = spark.createDataFrame([(i, t, "f", 1) for i, t in rows], SCHEMA)
    found = near_duplicates(docs).collect()
    prints = [(i, fingerprint(t or "")) for i, t in rows]
    root = components({v for _, v in prints}, [(a, b) for (_, a), (_, b) in combinations(prints, 2) if (a ^ b).bit_count() <= 4])
    first = {r: min(i for i, v in prints if root[v] == r and i is not None) for r in root.values()}
    assert sorted(map(tuple, found), key=str) == sorted(((i, f"{v:016x}", first[root[v]]) for i, v in prints), key=str)
    left = one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted(left.where("doc_id is not null").select(F.collect_set("doc_id")).first()[0]) == sorted(set(first.values()))
    assert near_duplicates(docs.limit(0)).collect() == []
