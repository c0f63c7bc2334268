import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerly.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id long, text string, kept int, content string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for doc_id, text in rows:
        content = re.sub(r"[\x20\x09-\x0D]+", "", text or "")
        keep = min(groups[content])[3]
        out.append((doc_id, keep, len(groups[content]), doc_id == keep, hashlib.sha256(content.encode()).hexdigest()))
    return sorted(out, key=str)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 7, "clash") for i, t in rows], SCHEMA)


def test_matches_brute_force_with_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choice("ab \n\té") for _ in range(rng.randint(0, 4)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " \r\x0b\x0c"), (303, " "), (None, "only row"), (None, "a"), (5, rows[5][1]), (304, "x" * 200_000), (305, "x " * 200_000)]
    assert sorted(map(tuple, exact_duplicates(frame(spark, rows)).collect()), key=str) == expected(rows)


def test_texts_with_colliding_hashes_stay_apart(spark):
    rows = [(1, "one"), (2, "two"), (3, "o n e"), (4, "six"), (5, "two")]
    same_hash = (F.length("content").cast("long"), F.lit(0).cast("long"))
    assert sorted(map(tuple, exact_duplicates(frame(spark, rows), same_hash).collect())) == sorted(
        (i, {1: 3, 3: 3, 5: 2}.get(i, i), {4: 1}.get(i, 2), i in (3, 2, 4), hashlib.sha256(t.replace(" ", "").encode()).hexdigest()) for i, t in rows)


def test_empty_table(spark):
    assert exact_duplicates(frame(spark, [])).collect() == []


def test_no_python_in_the_plan(spark):
    plan = exact_duplicates(frame(spark, [(1, "a")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
