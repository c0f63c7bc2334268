"""Running totals against a plain loop."""

import random

from ledgerly.operators.running_totals import running_totals


def test_running_totals_match_a_loop(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), k, rng.choice([None, 1, 5, 70])) for k in range(500)] + [(None, None, 4)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "name string, k int, amount long")
    got = {(r.name, r.k): (r.before, r.seen) for r in running_totals(
        df.selectExpr("*", "1 as one"), ["name", "k"], {"before": "amount", "seen": "one"}).collect()}
    before, want = 0, {}
    for seen, (name, k, amount) in enumerate(sorted(rows, key=lambda r: (r[0] or "", r[1] or -1))):
        want[name, k] = (before, seen)
        before += amount or 0
    assert got == want


def test_running_totals_of_nothing(spark):
    none = spark.createDataFrame([], "k int, n long")
    result = running_totals(none, ["k"], {"before": "n"})
    assert result.columns == ["k", "n", "before"] and result.count() == 0
