import random
import tempfile

from corpus_pipeline import STAGES, run
from tests.llm.test_toxicity import corpus

DOCUMENTS = "doc_id long, text string, source string, lang string"


def tables(spark, docs, labels, items):
    folder = tempfile.mkdtemp(prefix="ledgerly-test-")
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect_also_without_ids(spark):
    rng = random.Random(9)
    made, labels = corpus(spark)
    item, clean = (" ".join(f"{kind}{rng.randint(0, 9999)}" for _ in range(40)) for kind in "bc")
    insult = "grobnik zlobard frumpish " + made[1][1]
    docs = [(i, text, "a", "en") for i, text, *_ in made]
    docs += [(None, insult, "a", "en"), (None, f"before {item} after", "b", None), (2000, f"{item} own", "b", "en"), (2001, clean, "b", "en"), (2002, clean, None, "en"), (2001, clean, "b", "en"), (2003, None, "b", "en")]
    folder = tables(spark, docs, labels, [(1, item), (2, None)])
    kept, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == ["doc_id", "text", "source", "lang"]
        left[name] = {(r.doc_id, r.text) for r in kept.collect()}
    assert (None, insult) not in left["toxicity"] and (2001, clean) in left["toxicity"]
    assert sum(i is not None and i < 900 and i % 4 == 0 for i, _ in left["toxicity"]) < 10
    assert (2002, clean) in left["toxicity"] and (2002, clean) not in left["near duplicates"]
    assert left["near duplicates"] - left["benchmark decontamination"] == {(None, f"before {item} after"), (2000, f"{item} own")}
    written = run(spark, folder)
    assert {r.doc_id for r in written.collect()} <= {i for i, _ in left["benchmark decontamination"]} and written.count() > 400


def test_an_empty_corpus_gives_an_empty_result(spark):
    _, labels = corpus(spark, 4)
    assert run(spark, tables(spark, [], labels, [])).collect() == []
