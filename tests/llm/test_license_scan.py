"""Phrase places and matching statistics against plain searches."""

from __future__ import annotations

import re

from cases import frame, odd_texts, words
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspark.llm import license_scan as scan

PIECES = ["under", "the", "mit", "license", "apache", "version", "2", "cc", "by", "nc", "x", "licensed", "gnu", "general", "public", "3"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*PIECES, "Under the MIT License", "apache license, version 2.0", "CC BY-NC"]), max_size=25).map(" ".join))
def test_phrases_stand_where_a_search_finds_them(text):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    plain = [(label, i) for label, phrase in scan.PHRASES for i in range(len(own)) if own[i:i + len(phrase.split())] == phrase.split()]
    n, places, _ = scan.usual_notices().scan(text)
    assert (n, sorted(places)) == (len(own), sorted(plain))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=14), st.lists(st.sampled_from("abc"), min_size=1, max_size=9), st.lists(st.sampled_from("abc"), min_size=1, max_size=9))
def test_statistics_are_longest_matches(text, one, two):
    automaton = scan.NoticeAutomaton((), (("one", " ".join(one)), ("two", " ".join(two))))
    ids = [automaton.vocabulary.get(w.encode(), 99) for w in text]
    for place, _, length in automaton.statistics(ids, 0):
        ending = [k for k in range(place + 2) if any("".join(text[place + 1 - k:place + 1]) in "".join(t) for t in (one, two))]
        assert length == max(ending)


def test_notices_are_covered_with_gaps():
    notice = scan.NOTICES[0][1].split()
    text = words(1, 30) + " " + " ".join(notice[:12]) + " oops " + " ".join(notice[13:]) + " " + words(2, 9)
    _, places, spans = scan.usual_notices().scan(text.upper())
    assert not places and [(s.label, s.start, s.end) for s in spans] == [("mit", 30, 30 + len(notice))]
    assert scan.usual_notices().scan(" ".join(notice[:12]))[2] == []
    gnu = "This work is licensed under the GNU General Public License, version 3."
    assert [s.label for s in scan.usual_notices().scan(gnu * 3)[2]] == ["gpl-3"] * 3


def labels(text):
    return [s.label for s in scan.usual_notices().scan(text)[2]]


def test_sibling_licences_are_told_apart():
    for label, notice in scan.NOTICES:
        assert labels(notice) == [label], notice
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    for terms, label in (("", "cc-by"), ("-NonCommercial", "cc-by-nc"), ("-Non-Commercial-Share Alike", "cc-by-nc-sa"),
                         ("-NonCommercial (NC)-ShareAlike (SA)", "cc-by-nc-sa"), ("-NoDerivs", "cc-by-nd")):
        assert labels(creative.format(terms)) == [label], terms
    gnu = ("under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} "
           "of the License, or (at your option) any later version.")
    for kind, version, label in (("General", "2", ["gpl-2"]), ("General", "3.0", ["gpl-3"]), ("General", "1", []), ("Lesser General", "2.1", ["lgpl-2.1"]),
                                 ("Lesser General", "3", ["lgpl-3"]), ("Affero General", "3", ["agpl-3"])):
        assert labels(gnu.format(kind, version)) == label, (kind, version)


def test_restrictions_within_a_notice_count():
    bsd = "Redistribution and use in source and binary forms, with or without modification, {} are permitted provided that the following conditions are met"
    assert labels(bsd.format("")) == labels(bsd.format("for commercial and non-commercial purposes,")) == ["bsd"]
    assert labels(bsd.format("for non-commercial purposes,")) == []


def test_odd_rows(spark, scratch):
    texts = odd_texts() + ["Released under the MIT License. Under the MIT license", "All rights reserved."]
    frame(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = scan.run_license_scan(spark, scratch).collect()
    assert len(found) == len(texts)
    rows = {r.doc_id: r for r in found}
    assert rows[0][1:] == (0, 0, None, None, "", "", 0.0)
    assert rows[len(texts) - 2][1:] == (9, 2, 1, 5, "mit", "mit", 1.0)
    assert rows[len(texts) - 1][1:] == (3, 0, None, None, "", "all-rights-reserved", 1.0)


def test_phrase_inside_a_notice_counts():
    """The notice is made up for the test."""
    own = scan.NoticeAutomaton(notices=(("own", "released under the mit license today"),))
    assert own.scan("it is Released under the MIT license today")[1] == [("mit", 3)]
    assert own.scan("under the mit license")[1] == [("mit", 0)]


def test_last_words_of_a_phrase_are_not_the_phrase():
    """Notices share words with the phrases: "public license version 2" also ends like the Apache phrase."""
    for _, notice in scan.NOTICES:
        assert scan.usual_notices().scan(notice)[1] == [], notice
    text = "licensed under the gnu general public license version 2, not the Apache License, Version 2.0"
    assert scan.usual_notices().scan(text)[1] == [("apache-2", 11)]
