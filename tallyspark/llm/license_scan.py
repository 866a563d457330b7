"""Licence notices in documents, by a generalised suffix automaton of notice texts.

All known notices, as words, form one automaton. Streaming a document through
it gives matching statistics: for each word, the longest run ending there that
occurs in some notice. Runs that can't be extended are chained, in order, into
the spans in which a notice is (nearly) covered. Sibling licences differ in a word
or two, so a span counts only if it states the same terms as the notice. Short
fixed phrases are part of the same automaton and are reported wherever they
stand in full.
"""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .rows import map_texts

# Phrases that state a licence by themselves.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
_GNU = (("gpl-2", "general", "2"), ("gpl-3", "general", "3"), ("lgpl-2", "library general", "2"), ("lgpl-2", "lesser general", "2"),
        ("lgpl-2.1", "lesser general", "2 1"), ("lgpl-3", "lesser general", "3"), ("agpl-3", "affero general", "3"))
_CREATIVE_COMMONS = (("cc-by", ""), ("cc-by-sa", " sharealike"), ("cc-by-nd", " noderivatives"), ("cc-by-nc", " noncommercial"),
                     ("cc-by-nc-sa", " noncommercial sharealike"), ("cc-by-nc-nd", " noncommercial noderivatives"))
# Usual notices; most of a notice's words must be there, in order, and all of its terms.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at "
                 "http www apache org licenses license 2 0"),
    *((label, f"licensed under the gnu {kind} public license version {version}") for label, kind, version in _GNU),
    *((label, f"under the terms of the gnu {kind} public license as published by the free software foundation either "
              f"version {version} of the license or at your option any later version") for label, kind, version in _GNU),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    *((label, f"licensed under a creative commons attribution{terms} 4 0 international license") for label, terms in _CREATIVE_COMMONS),
    ("all-rights-reserved", "all rights reserved"),
)
# Words that make another licence of a notice. "Commercial and non-commercial" restricts nothing.
_TERMS = re.compile(rb"\b(?:(?P<noncommercial>(?<!\bcommercial and )(?<!\bcommercial or )non ?commercial(?! (?:and|or) commercial\b))"
                    rb"|(?P<sharealike>share ?alike)|(?P<noderivatives>no ?deriv(?:s|atives?))|(?P<lesser>lesser)|(?P<affero>affero)"
                    rb"|(?P<library>gnu library)|version \d+(?: [1-9])?)\b")
# Characters that words consist of, A-Z in lower case; all others separate words.
_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms(words: bytes) -> set[str]:
    """Terms and versions that a run of words states, whichever way they are spelled."""
    return {m.lastgroup or m[0].decode() for m in _TERMS.finditer(words)}


class Span(NamedTuple):
    label: str
    start: int
    end: int
    coverage: float


class NoticeAutomaton:
    """Generalised suffix automaton over the words of all notices and phrases."""

    def __init__(self, phrases=PHRASES, notices=NOTICES, least_run: int = 3, most_gap: int = 8, least_coverage: float = 0.8):
        self.phrases, self.notices = phrases, notices
        self.least_run, self.most_gap, self.least_coverage = least_run, most_gap, least_coverage
        self.vocabulary: dict[bytes, int] = {}
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]     # (text number, words up to here)
        self.sizes = []
        self.terms = [terms(text.encode()) for _, text in (*phrases, *notices)]
        for number, (_, text) in enumerate((*phrases, *notices)):
            last = 0
            words = text.encode().split()
            self.sizes.append(len(words))
            for at, word in enumerate(words, 1):
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary) + 1))
                self.ends[last].add((number, at))
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        # Phrases that a state's longest run is or, by its links, ends with; a phrase's last words alone are not the phrase.
        self.whole = [{(n, at) for n, at in ends if n < len(phrases) and at == self.sizes[n] == length}
                      for ends, length in zip(self.ends, self.length)]
        self.whole[0] = set()
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__):
            self.whole[state] |= self.whole[self.link[state]]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.moves) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter strings that reach it from ``at``."""
        copy = self._state(self.length[at] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.moves[at].get(word) == target:
            self.moves[at][word] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.moves[last].get(word)
        if target is not None:          # another notice has this run already
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, at = self._state(self.length[last] + 1, {}, 0), last
        while at >= 0 and word not in self.moves[at]:
            self.moves[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.moves[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def statistics(self, words: list[int], first: int):
        """(place, state, length) of the longest match that ends at each word; places count from ``first``."""
        state = length = 0
        for place, word in enumerate(words, first):
            while state and word not in self.moves[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.moves[state]:
                state, length = self.moves[state][word], length + 1
            yield place, state, length

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, int]], list[Span]]:
        """Number of words, places of whole phrases (label, first word), and covered notices of one text."""
        words = (text or "").encode().translate(_WORDS).split()
        known = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], known > 0, [0]])))
        places, runs = [], []
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - begin < self.least_run:
                continue
            before = (0, 0, 0)
            for now in (*self.statistics(known[begin:end].tolist(), begin), (end, 0, 0)):
                if now[2] <= before[2] and before[2] >= self.least_run:
                    runs.append(before)
                places += [(self.phrases[n][0], now[0] - size + 1) for n, size in self._phrases_at(now)]
                before = now
        return len(words), places, self._chain(runs, words)

    def _phrases_at(self, now):
        return [(n, size) for n, size in self.whole[now[1]] if now[2] >= size] if now[1] else []

    def _same_terms(self, number: int, words: list[bytes]) -> bool:
        """Whether words state all terms of a notice and no others; further versions may be named."""
        own, stated = self.terms[number], terms(b" ".join(words))
        return own <= stated and all(t.startswith("version") for t in stated - own)

    def _chain(self, runs, words: list[bytes]) -> list[Span]:
        """Join runs that follow each other in one notice and nearly so in the document."""
        chains: dict[int, list[int]] = {}       # notice -> [start, end, words covered, place in the notice]
        found = []

        def close(number: int) -> None:
            start, end, covered, _ = chains.pop(number)
            if covered >= self.least_coverage * self.sizes[number] and self._same_terms(number, words[start:end]):
                found.append(Span(self.notices[number - len(self.phrases)][0], start, end, covered / self.sizes[number]))

        for last, state, length in runs:
            start = last - length + 1
            for number in {n for n, _ in self.ends[state] if n >= len(self.phrases)}:
                stops = sorted(at for n, at in self.ends[state] if n == number)
                chain = chains.get(number)
                if chain and start - chain[1] <= self.most_gap and any(at > chain[3] for at in stops):
                    stop = next(at for at in stops if at > chain[3])
                    fresh = min(length, stop - chain[3], last + 1 - chain[1])
                    chains[number] = [chain[0], last + 1, chain[2] + max(0, fresh), stop]
                    continue
                if chain:
                    close(number)
                chains[number] = [start, last + 1, length, stops[0]]
        for number in list(chains):
            close(number)
        return sorted(found, key=lambda s: (s.start, s.end, s.label))


@functools.lru_cache(maxsize=1)
def usual_notices() -> NoticeAutomaton:
    return NoticeAutomaton()


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, places, spans): licence phrases and covered notices in every whole text.

    places: (label, start) of each phrase that stands in full; spans: (label,
    start, end, coverage) of notices; words count from 0. NULL and empty texts
    have no words and no licence.
    """
    def piece(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [usual_notices().scan(t) for t in part.column("text").to_pylist()]
        places = pa.array([[{"label": a, "start": b} for a, b in p] for _, p, _ in found],
                          pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())])))
        spans = pa.array([[s._asdict() for s in spans] for _, _, spans in found], pa.list_(pa.struct(
            [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())])))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([n for n, _, _ in found], pa.int64()), places, spans],
                                          names=["doc_id", "n_words", "places", "spans"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), piece, f"doc_id {kind}, n_words long, "
                     "places array<struct<label:string,start:long>>, spans array<struct<label:string,start:long,end:long,coverage:double>>")


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in each document of the whole table; the score is the best coverage of any notice or phrase."""
    base, more = F.col("places.label"), F.col("spans.label")
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.least(F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)), F.lit(1.0))).alias("score"))
