import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ledgerly.llm.mixing import mix_sources, poisson_counts, repetitions, source_rates

SCHEMA = "doc_id long, text string, source string, key int, row string, times int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "r", 2) for i, t, s in rows], SCHEMA)


def test_counts_invert_the_distribution_function():
    uniform = np.linspace(0, 0.999999, 4001)
    for rate in (0.0, 0.3, 1.0, 7.5, 80.0):
        for u, k in zip(uniform, poisson_counts(uniform, np.full(4001, rate)), strict=True):
            below = sum(math.exp(-rate) * rate**i / math.factorial(i) for i in range(k))
            assert below <= u + 1e-9 and u < below + math.exp(-rate) * rate**k / math.factorial(k) + 1e-9


def test_sources_reach_their_weights(spark):
    docs = frame(spark, [(i, "x" * 100, "big" if i % 10 else "small") for i in range(20_000)])
    mixed = mix_sources(docs, {"big": 1.0, "small": 3.0})
    rows = mixed.select("doc_id", "source").collect()
    assert mixed.columns == docs.columns
    share = Counter(r.source for r in rows)
    assert share["small"] / len(rows) == pytest.approx(0.75, abs=0.02) and len(rows) == pytest.approx(20_000, rel=0.03)
    copies = Counter(Counter(r.doc_id for r in rows if r.source == "small").values())
    assert copies[7] / 2000 == pytest.approx(math.exp(-7.5) * 7.5**7 / math.factorial(7), abs=0.02)
    order = [r.doc_id for r in rows]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05
    assert Counter(order) == Counter(r.doc_id for r in mix_sources(docs.repartition(7), {"big": 1.0, "small": 3.0}).collect())


def test_counts_depend_on_the_own_rate_only():
    keys, rates = pd.Series(np.random.default_rng(1).integers(-(2**63), 2**63, 2001)), pd.Series([1.5] * 2000 + [1800.0])
    together = repetitions.func(keys, rates)
    assert together[:2000].tolist() == repetitions.func(keys[:2000], rates[:2000]).tolist()
    assert together[2000] == repetitions.func(keys[2000:], rates[2000:]).iloc[0] and abs(together[2000] - 1800) < 250


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", "empty"), (None, "abc", "a"), (3, "y" * 100_000, "a"), (4, "z", "b"), (4, "z", "b")]
    docs = frame(spark, rows)
    assert {r.source: r.rate for r in source_rates(docs).collect()}[None] == 1.0
    repeated = Counter(r.doc_id for r in mix_sources(docs).collect())
    assert set(repeated) <= {1, 2, 3, 4, None} and repeated[4] % 2 == 0
    assert {r.source for r in mix_sources(docs, {"b": 900.0}).collect()} <= {"b"}
    assert mix_sources(docs.limit(0)).collect() == [] and mix_sources(docs, {}).collect() == []
