import random
import re

from ledgerly.llm.licences import MIN_RUN, NOTICES, PHRASES, TEXTS, NoticeAutomaton, licence_mentions, phrase_places, words_of


def test_matching_statistics_equal_brute_force():
    rng = random.Random(8)
    notices = [(str(k), rng.choices("abc", k=rng.randint(1, 25))) for k in range(6)]
    automaton = NoticeAutomaton(notices)
    for _ in range(200):
        words = rng.choices("abcd", k=rng.randint(0, 40))
        longest = []
        for end in range(len(words)):
            size = next(n for n in range(end + 1, -1, -1) if n == 0 or any(w[i:i + n] == words[end + 1 - n:end + 1] for _, w in notices for i in range(len(w) - n + 1)))
            longest.append(size)
        ends = [e for e in range(len(words)) if longest[e] >= MIN_RUN and (e + 1 == len(words) or longest[e + 1] != longest[e] + 1)]
        runs = list(automaton.runs(words))
        assert [(a, b) for a, b, _ in runs] == [(e + 1 - longest[e], e) for e in ends]
        for a, b, labels in runs:
            run = words[a:b + 1]
            assert labels == {k for k, w in notices if any(w[i:i + len(run)] == run for i in range(len(w)))}


def test_words_and_phrases():
    assert words_of("A-b_C é9\x00ÀB İ") == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "a-b_c é9\x00Àb İ")
    assert phrase_places("by cc by nc cc by nc by".split(), {("cc", "by", "nc"): "x"}) == [(1, "x"), (4, "x")]


def test_documents_with_odd_rows(spark):
    gpl = NOTICES["gpl-3"].split()
    rows = [(1, None), (2, ""), (3, "Released UNDER the MIT license, and cc-by NC. Under the MIT License!"), (None, "x " * 50_000 + "apache license version 2"),
            (5, " ".join(gpl[12:20] + ["changed"] + gpl[21:30])), (5, "the license"), (6, "plain words only")]
    found = licence_mentions(spark.createDataFrame([(i, t, "l", 0.5) for i, t in rows], "doc_id long, text string, labels string, score double")).collect()
    plain = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found]
    assert sorted(plain, key=str) == sorted([(1, 0, 0, None, None, ""), (2, 0, 0, None, None, ""), (3, 13, 3, 1, 9, "cc-by-nc,mit"), (None, 50_004, 1, 50_000, 50_000, "apache-2"),
                                             (5, 19, 0, None, None, ""), (5, 2, 0, None, None, ""), (6, 3, 0, None, None, "")], key=str)
    quoted = next(r for r in found if r.doc_id == 5 and r.n_words > 2)
    assert "gpl-3" in quoted.labels.split(",") and 0 < quoted.score <= 1 and quoted.spans[0].last - quoted.spans[0].first > 14
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) for r in found if r.base_labels) and set(PHRASES.values()) <= set(NOTICES)
    assert licence_mentions(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_later_parts_and_related_licences_have_their_own_labels(spark):
    later = {k: " ".join((TEXTS / f"{k}.txt").read_text().split()[-90:]) for k in ("mit", "bsd", "isc")}
    later["apache-2"] = " ".join((TEXTS / "apache-2.txt").read_text().split()[700:800])
    named = {k: NOTICES[k] for k in ("cc-by-sa", "cc-by", "gpl-2", "lgpl-2.1", "agpl-3", "odbl")}
    rows = [*later.items(), *named.items(), ("", "This work is licensed under the terms that we agreed on.")]
    found = licence_mentions(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")).collect()
    assert {rows[r.doc_id][0]: r.labels for r in found} == {k: k for k, _ in rows}
