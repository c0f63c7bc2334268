"""Licence scans: phrases that name a licence, and longer passages taken from licence notices.

Known notices are joined in one generalised suffix automaton over their words.
Reading a text through it gives, at every word, the length of the longest run
ending there that occurs in some notice.  Long runs, chained over small gaps,
are the passages of the text that come from a notice, however they were cut.
Whole licence texts are read in the same way; as they hold much common legal
language, only longer passages of them count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.llm.shared import read_table, whole_text

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Opening or characteristic sentences of widely used licence notices, by SPDX-like label.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
           "to deal in the Software without restriction. Released under the MIT License.",
    "apache-2": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3. This program is free software: you can redistribute it and/or modify it "
             "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0. This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0. This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "odbl": "This work is licensed under the Open Database License.",
    "gpl-2": "This work is licensed under the GNU General Public License, version 2. This program is free software; you can redistribute it and/or modify it "
             "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or any later version.",
    "lgpl-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1. This library is free software; you can redistribute it and/or modify it "
                "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version.",
    "lgpl-3": "This work is licensed under the GNU Lesser General Public License, version 3. This library is free software: you can redistribute it and/or modify it "
              "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    "agpl-3": "This work is licensed under the GNU Affero General Public License, version 3. This program is free software: you can redistribute it and/or modify it "
              "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
}
# Whole licence texts, one file each, named by label.
TEXTS = Path(__file__).parent / "licence_texts"
# A run counts from so many words on; runs of one notice are chained over gaps of up to so many words.
MIN_RUN = 5
MAX_GAP = 3
# A passage that nothing sets apart from other licences counts from so many words on, one of a whole licence text from so many.
MIN_SHARED, MIN_TEXT = 10, 20


def words_of(text: str) -> list[str]:
    """The words of a text, with A-Z as a-z."""
    return WORDS.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


class NoticeAutomaton:
    """A suffix automaton that accepts every run of words of every notice.

    ``labels[state]`` are the notices in which the runs of a state occur.
    """

    def __init__(self, notices: Iterable[tuple[str, list[str]]]):
        self.steps: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.labels: list[set[str]] = [set()]
        for label, words in notices:
            last, path = 0, []
            for word in words:
                last = self._extend(last, word)
                path.append(last)
            state = 0
            for word in words:
                state = up = self.steps[state][word]
                while up > 0 and label not in self.labels[up]:
                    self.labels[up].add(label)
                    up = self.link[up]

    def _state(self, steps: dict[str, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.labels.append(set())
        return len(self.steps) - 1

    def _split(self, before: int, word: str) -> int:
        """The state that ``word`` leads to from ``before``, set apart if it also stands for longer runs."""
        state = self.steps[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        own = self._state(dict(self.steps[state]), self.link[state], self.length[before] + 1)
        self.labels[own] = set(self.labels[state])
        self.link[state] = own
        while before >= 0 and self.steps[before].get(word) == state:
            self.steps[before][word] = own
            before = self.link[before]
        return own

    def _extend(self, last: int, word: str) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def runs(self, words: list[str]) -> Iterator[tuple[int, int, set[str]]]:
        """First and last word of every longest run of ``MIN_RUN`` or more words, and the notices that hold it."""
        steps, link, length, first = self.steps, self.link, self.length, self.steps[0]
        state = size = 0
        for at, word in enumerate(words):
            if not state and word not in first:
                continue
            grown = steps[state].get(word)
            if grown is None:
                if size >= MIN_RUN:
                    yield at - size, at - 1, self.labels[state]
                while state and word not in steps[state]:
                    state = link[state]
                    size = length[state]
                grown = steps[state].get(word)
                if grown is None:
                    continue
            state, size = grown, size + 1
        if size >= MIN_RUN:
            yield len(words) - size, len(words) - 1, self.labels[state]

    def spans(self, words: list[str], least: int = MIN_RUN) -> list[tuple[int, int, str]]:
        """The passages of ``least`` or more words that come from notices: runs of one notice, chained over small gaps.

        One that several notices share has the labels of all.
        """
        spans: list[list] = []
        open_: dict[str, list] = {}
        for start, end, labels in self.runs(words):
            for label in sorted(labels):
                span = open_.get(label)
                if span and start <= span[1] + MAX_GAP + 1:
                    span[1] = max(span[1], end)
                    span[3] |= len(labels) == 1
                else:
                    open_[label] = [start, end, label, len(labels) == 1]
                    spans.append(open_[label])
        return [(a, b, label) for a, b, label, apart in spans if b - a + 1 >= (least if apart else max(least, MIN_SHARED))]


def outermost(spans: set[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The passages, in order, that don't lie within a longer one: the longer one tells related licences apart."""
    return sorted((a, b, label) for a, b, label in spans if not any(x <= a and b <= y and y - x > b - a for x, y, _ in spans))


def phrase_places(words: list[str], phrases: dict[tuple[str, ...], str]) -> list[tuple[int, str]]:
    """Where each phrase's words stand consecutively: first word and label, in order."""
    places = []
    for phrase, label in phrases.items():
        rarest = max(phrase, key=len)
        offset, at = phrase.index(rarest), -1
        while True:
            try:
                at = words.index(rarest, at + 1)
            except ValueError:
                break
            if at >= offset and tuple(words[at - offset:at - offset + len(phrase)]) == phrase:
                places.append((at - offset, label))
    return sorted(places)


def licence_mentions(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The licences that each text names or quotes.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null text is
    empty.  Every row, repeated ones too, gives one row; an empty table gives
    none.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (smallest and largest of these places, words
    from 0), ``base_labels`` (of the phrases), ``labels`` (of phrases and quoted
    notices; both distinct, sorted, joined by commas), ``score`` (1 with a phrase,
    otherwise the longest quoted passage against 20 words) and ``spans`` (quoted
    passages: first and last word, label).
    """
    whole = {path.stem: path.read_text(encoding="utf-8") for path in sorted(TEXTS.glob("*.txt"))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = NoticeAutomaton((label, words_of(text)) for label, text in whole.items())
        automaton = NoticeAutomaton((label, words_of(text)) for label, text in notices.items())
        known = {tuple(words_of(phrase)): label for phrase, label in phrases.items()}
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                places, spans = phrase_places(words, known), outermost({*automaton.spans(words), *texts.spans(words, MIN_TEXT)})
                base = {label for _, label in places}
                longest = max((end - start + 1 for start, end, _ in spans), default=0)
                rows.append((len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None, ",".join(sorted(base)),
                             ",".join(sorted(base | {label for *_, label in spans})), 1.0 if places else min(1.0, longest / 20),
                             [{"first": a, "last": b, "label": label} for a, b, label in spans]))
            columns = zip(*rows, strict=True) if rows else [[]] * 8
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True))], names)

    span = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string())])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
             "spans array<struct<first: long, last: long, label: string>>")


def licence_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that the documents of the corpus name or quote."""
    return licence_mentions(read_table(spark, folder, "documents"))
