import random
import re

from ledgerly.llm.decontamination import benchmark_overlaps, without_benchmark

DOCS = "doc_id long, text string, item_id int, seed string"
ITEMS = "item_id long, text string, words string"


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force(docs, items, compared=20, similarity=0.8):
    """Every alignment of every item with every document, without seeds."""
    found = set()
    for doc_id, text in docs:
        d = words(text)
        for item_id, passage in items:
            b = words(passage)
            size = min(compared, len(b))
            for start in range(len(b) - size + 1 if len(b) >= 5 else 0):
                for at in range(len(d) - size + 1):
                    if sum(x == y for x, y in zip(b[start:start + size], d[at:at + size], strict=True)) >= similarity * size:
                        found.add((doc_id, item_id))
    return found


def corpus():
    """Random words; some documents hold a passage with up to a fifth of its words replaced."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(12, 40)))) for i in range(12)]
    docs = []
    for i in range(60):
        text = rng.choices(vocabulary, k=rng.randint(0, 60))
        if i % 3 == 0:
            passage = rng.choice(items)[1].split()
            for k in rng.sample(range(len(passage)), rng.choice([0, 1, len(passage) // 5])):
                passage[k] = "other"
            text[len(text) // 2:len(text) // 2] = passage
        docs.append((i, ", ".join(text).upper()))
    return docs, items


def run(spark, docs, items, **options):
    return benchmark_overlaps(spark.createDataFrame([(i, t, 1, "s") for i, t in docs], DOCS),
                              spark.createDataFrame([(i, t, "w") for i, t in items], ITEMS), **options)


def test_finds_planted_passages_and_nothing_else(spark):
    docs, items = corpus()
    found = {(r.doc_id, r.item_id) for r in run(spark, docs, items).collect()}
    truth = brute_force(docs, items)
    assert {d for d, _ in found} >= {i for i, _ in docs if i % 3 == 0}
    assert found <= truth and len(found) >= 0.95 * len(truth)


def test_passes_do_not_change_the_result(spark):
    docs, items = corpus()
    assert sorted(run(spark, docs, items).collect()) == sorted(run(spark, docs, items, seeds_per_pass=50).collect())


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, None), (2, ""), (3, passage), (3, passage), (None, passage), (4, "x " * 30_000 + passage), (5, "one two three")]
    items = [(7, passage), (7, passage), (8, None), (9, "one two three"), (None, passage)]
    found = sorted(((r.doc_id, r.item_id, r.first_word, r.last_word, r.similarity) for r in run(spark, docs, items).collect()), key=str)
    assert found == sorted([(d, i, a, a + 11, 1.0) for d, a in ((3, 0), (None, 0), (4, 30_000)) for i in (7, None)], key=str)
    assert run(spark, [], items).collect() == [] and run(spark, docs, []).collect() == []


def test_overlaps_of_a_long_text_that_quotes_an_item_over_and_over(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs, items = [(1, " ".join([passage] * 2_500)), (2, "clean")], [(7, passage)]
    for options in ({}, {"seeds_per_pass": 5}):
        assert [tuple(r) for r in run(spark, docs, items, **options).collect()] == [(1, 7, 0, 29_999, 1.0)]


def test_a_phrase_that_many_items_share_groups_and_shuffles_nothing(spark):
    phrase = "which of the following is the"
    items = [(i, " ".join([phrase, *(f"a{i}x{k}" for k in range(14))])) for i in range(50)]
    docs = [(d, " ".join(["b"] * 20 + [phrase] + ["c"] * 20)) for d in range(40)] + [(99, items[7][1])]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = run(spark, docs, items)
        assert [tuple(r) for r in found.collect()] == [(99, 7, 0, 19, 1.0)]
        plan = found._jdf.queryExecution().executedPlan()
        while plan.nodeName() != "Exchange":
            plan = plan.children().head()
        assert plan.metrics().apply("shuffleRecordsWritten").value() == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_a_long_text_that_quotes_an_item_over_and_over_goes(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, " ".join([passage] * 2_500), 1, "s"), (2, "clean", 1, "s")], DOCS)
    assert [r.doc_id for r in without_benchmark(docs, spark.createDataFrame([(7, passage, "w")], ITEMS)).collect()] == [2]


def test_contaminated_documents_go_and_columns_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, passage, 1, "s"), (2, "clean", 2, "t"), (None, "no id", 3, "u")], DOCS)
    left = without_benchmark(docs, spark.createDataFrame([(1, passage, "w")], ITEMS))
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, None}
