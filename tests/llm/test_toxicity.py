import random

import numpy as np

from ledgerly.llm.toxicity import build_index, fit, held_out, term_counts, toxicity_scores, without_toxic
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, score string, toxic int"


def corpus(spark, n=900):
    """Made-up texts: one in four holds one or more of three made-up insults, and is labelled toxic."""
    rng = random.Random(11)
    plain = [f"plain{i}" for i in range(300)]
    docs, labels = [], []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(5, 60))
        if i % 4 == 0:
            words += rng.choices(["grobnik", "zlobard", "frumpish"], k=rng.randint(1, 4))
        rng.shuffle(words)
        docs.append((i, " ".join(words), "s", 5))
        labels.append((i, int(i % 4 == 0)))
    return docs, spark.createDataFrame(labels, "doc_id long, toxic int")


def test_nearest_equals_all_cosines():
    rng = random.Random(2)
    terms = [(f"t{i}", rng.randint(5, 50)) for i in range(40)]
    rows = [(i, rng.randint(0, 1), {f"t{rng.randint(0, 39)}": rng.randint(1, 4) for _ in range(rng.randint(0, 6))}) for i in range(700)]
    index = build_index(terms, rows)
    dense = np.zeros((len(index.examples), 40))
    for t in range(40):
        own = slice(index.starts[t, 0], index.starts[t, -1])
        dense[index.entries[own], t] = index.weights[own]
    assert np.allclose(np.linalg.norm(dense, axis=1), 1) and index.examples.sum() == sum(bool(c) for _, _, c in rows)
    for _ in range(50):
        at, weight = index.vector({f"t{rng.randint(0, 39)}": 1 for _ in range(4)})
        best, near = index.nearest(at, weight, 10)
        truth = np.sort(dense[:, at] @ weight)[::-1][:10]
        assert np.allclose(near, truth) and np.allclose(dense[best][:, at] @ weight, near)


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark)
    frame = spark.createDataFrame(docs, DOCS)
    scores = toxicity_scores(frame, fit(frame, labels)).where("held_out").collect()
    assert len(scores) > 200
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in scores]) > 0.98
    left = without_toxic(frame, labels)
    assert left.columns == frame.columns and 0.98 * 675 < left.count() < 1.02 * 675


def test_labels_of_held_out_documents_are_never_used(spark):
    docs, labels = corpus(spark, 400)
    frame = spark.createDataFrame(docs, DOCS)
    changed = labels.withColumn("toxic", F.when(held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    one, other = (toxicity_scores(frame, fit(frame, x)).orderBy("doc_id").collect() for x in (labels, changed))
    assert one == other


def test_odd_rows(spark):
    docs, labels = corpus(spark, 400)
    docs += [(1000, None, None, None), (1001, "", None, None), (None, "GROBNIK, zlobard!", None, None), (4, docs[4][1], "s", 5), (1002, "plain1 " * 50_000 + "grobnik", "s", 1)]
    labels = labels.union(spark.createDataFrame([(1000, None), (None, 1), (4, 1), (4, 1)], "doc_id long, toxic int"))
    frame = spark.createDataFrame(docs, DOCS)
    scores = {}
    for r in toxicity_scores(frame, fit(frame, labels)).collect():
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
        scores.setdefault(r.doc_id, r)
    assert scores[1000].score == scores[1001].score < 0.5 and scores[None].predicted == scores[1002].predicted == 1
    assert toxicity_scores(frame.limit(0), fit(frame.limit(0), labels)).collect() == []
    assert {r.score for r in toxicity_scores(frame, fit(frame, labels.limit(0))).collect()} == {0.0}


def test_terms_are_words_and_stems():
    assert term_counts("Ab abcde ABCDF, ab") == {"ab": 2, "ab*": 2, "abcde": 1, "abcd*": 2, "abcdf": 1}
