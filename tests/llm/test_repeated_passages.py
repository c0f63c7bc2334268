import random

from ledgerly.llm.repeated_passages import minhash_bands, repeated_passages, shingles

SCHEMA = "doc_id long, text string, words string, at int"


def sentence(rng, n):
    return " ".join(f"w{rng.randint(0, 9999)}" for _ in range(n)) + "."


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "w", 1) for i, t in rows], SCHEMA)


def test_bands_collide_about_as_often_as_expected():
    rng = random.Random(1)
    parts, near = [], 0
    for _ in range(2000):
        words = [str(rng.randint(0, 9999)) for _ in range(60)]
        other = list(words)
        other[rng.choice([0, 1, 58, 59])] = "x"
        parts += [words, other]
        near += len(shingles(words) & shingles(other)) / len(shingles(words) | shingles(other)) >= 0.8
    bands = minhash_bands(parts)
    assert near == 2000 and (bands[::2] == bands[1::2]).any(axis=1).mean() > 0.98
    assert not (bands[:-2:2] == bands[2::2]).any()
    assert (minhash_bands([parts[0], parts[9]])[1] == minhash_bands([parts[9]])[0]).all()


def test_finds_copied_passages_inside_other_texts_and_nothing_else(spark):
    rng = random.Random(2)
    passages = [" ".join(sentence(rng, rng.randint(9, 20)) for _ in range(5)) for _ in range(8)]
    rows, copied = [], {}
    for i in range(120):
        before, after = sentence(rng, 30)[:-1], sentence(rng, 30)
        if i % 3 == 0:
            words = passages[i // 3 % 8].split()
            if i % 2:
                words[3] = "changed"
            copied.setdefault(i // 3 % 8, []).append(i)
            rows.append((i, f"{before} {' '.join(words)} {after}"))
        else:
            rows.append((i, f"{before}. {after}"))
    found = repeated_passages(frame(spark, rows)).collect()
    later = {i for ids in copied.values() for i in ids[1:]}
    assert {r.doc_id for r in found} == later
    for r in found:
        assert r.source_ids == [copied[r.doc_id // 3 % 8][0]] and r.first_word >= 30 and r.n_words >= 25


def test_finds_copies_cut_anywhere_and_of_short_sentences(spark):
    rng = random.Random(5)
    long_line, dialogue = sentence(rng, 400)[:-1].split(), " ".join(sentence(rng, 4) for _ in range(14)).split()
    rows = [(1, " ".join(long_line)), (2, f"{sentence(rng, 30)} {' '.join(dialogue)} {sentence(rng, 30)}"),
            (3, f"{sentence(rng, 40)[:-1]} {' '.join(long_line[100:155])} {sentence(rng, 40)}"), (4, f"{sentence(rng, 20)} {' '.join(dialogue)} {sentence(rng, 20)}"),
            (5, f"{sentence(rng, 40)[:-1]} {' '.join(long_line[200:225])} {sentence(rng, 40)}"), (6, f"{sentence(rng, 40)} {' '.join(long_line[300:312])} {sentence(rng, 40)}")]
    found = sorted(tuple(r) for r in repeated_passages(frame(spark, rows)).collect())
    assert found == [(3, 40, 94, 55, [1]), (4, 20, 75, 56, [2]), (5, 40, 64, 25, [1])]


def test_a_full_band_is_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("ledgerly.llm.repeated_passages.PARTS_PER_TASK", 3)
    rng = random.Random(3)
    base = sentence(rng, 80).split()
    rows = [(i, " ".join([f"v{i}"] + base[1:])) for i in range(40)]
    assert {r.doc_id for r in repeated_passages(frame(spark, rows)).collect()} == set(range(1, 40))


def test_texts_that_share_an_id_are_kept_apart(spark):
    rng = random.Random(6)
    a, b, long = sentence(rng, 14), sentence(rng, 14), sentence(rng, 40)
    rows = [(1, a), (2, b), (7, a), (7, b)]
    assert repeated_passages(frame(spark, rows)).collect() == []
    found = sorted(tuple(r) for r in repeated_passages(frame(spark, [*rows, (7, long), (7, long), (8, f"{a} {long}"), (7, f"own. {long}")])).collect())
    assert [r for r in found if r[0] == 8] == [(8, 0, 53, 54, [1, 7])] and [r[1:4] for r in found if r[0] == 7] in ([(1, 40, 40)], [(0, 39, 40)])


def test_odd_rows(spark):
    rng = random.Random(4)
    text = " ".join(sentence(rng, 12) for _ in range(4))
    rows = [(1, None), (2, ""), (3, text), (3, text), (None, text), (4, "\n\n. . .\n"), (5, "short. words."), (6, "x " * 100_000)]
    assert {r.doc_id for r in repeated_passages(frame(spark, rows)).collect()} == {3}
    assert repeated_passages(frame(spark, rows).limit(0)).collect() == []
