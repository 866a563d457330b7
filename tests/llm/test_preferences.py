"""Prompts and completions against a plain comparison. All conversations are made up for the test."""

from __future__ import annotations

from tallyspark.llm.preferences import as_examples, fitting_examples, preference_segments

SCHEMA = "pair_id long, turn long, role string, text string, part string"


def table(spark, talks):
    return spark.createDataFrame([(p, i, role, text, "clash") for p, talk in talks for i, (role, text) in enumerate(talk)], SCHEMA)


def shown(turns):
    return "".join(f"<|{role or 'user'}|>\n{text or ''}\n<|end|>\n" for role, text in turns)


ASK, GOOD, BAD = ("user", "How?"), ("assistant", "So."), ("assistant", "No idea")
CHOSEN = [(1, [ASK, GOOD]), (2, [ASK, GOOD, ASK, GOOD]), (3, [ASK, GOOD]), (4, [ASK]), (5, [("system", None), ASK, (None, "x")]), (None, [ASK, GOOD])]
REJECTED = [(1, [ASK, BAD]), (2, [ASK, GOOD, ASK, BAD, ASK]), (3, [ASK, GOOD]), (5, [("system", ""), ASK, ("assistant", "x")]), (None, [ASK, BAD])]


def test_examples(spark):
    found = {r.pair_id: r for r in as_examples(preference_segments(table(spark, CHOSEN), table(spark, REJECTED))).collect()}
    other = dict(REJECTED)
    assert len(found) == len(CHOSEN)
    for pair, talk in CHOSEN:
        reply = other.get(pair, [])
        n = 0
        while n < min(len(talk), len(reply)) and shown([talk[n]]) == shown([reply[n]]):
            n += 1
        row = found[pair]
        assert (row.prompt, row.chosen, row.rejected) == (shown(talk[:n]), shown(talk[n:]), shown(reply[n:]))
        for text, mask, turns in ((row.chosen, row.chosen_mask, talk[n:]), (row.rejected, row.rejected_mask, reply[n:])):
            assert [text[m.start:m.start + m.length] for m in mask] == [t + "\n<|end|>\n" for r, t in turns if r == "assistant"]


def test_only_long_pairs_stay_in_segments(spark):
    segments = preference_segments(table(spark, CHOSEN), table(spark, REJECTED))
    examples = {r.pair_id: r for r in as_examples(segments).collect()}
    size = {pair: sum(len(r[part]) for part in ("prompt", "chosen", "rejected")) for pair, r in examples.items()}
    for most in (0, size[None] - 1, size[None], max(size.values())):
        rows = fitting_examples(segments, most).collect()
        whole = {r.pair_id: r[:6] for r in rows if r.part is None}
        assert whole == {pair: tuple(r) for pair, r in examples.items() if size[pair] <= most}
        rest = sorted((str(r.pair_id), r.part, r.turn, r.text) for r in rows if r.part is not None)
        assert rest == sorted((str(r.pair_id), r.part, r.turn, r.text) for r in segments.collect() if size[r.pair_id] > most)


def test_repeated_and_tied_rows(spark):
    one = table(spark, [(1, [ASK, GOOD])])
    tied = one.unionByName(spark.createDataFrame([(1, 0, "user", "And?", None), (1, None, "user", "lost", None)], SCHEMA))
    assert preference_segments(one.union(one), one).where("part = 'prompt'").count() == 2
    assert {r.part for r in preference_segments(tied, one).collect()} == {"chosen", "rejected"}
    assert preference_segments(one.limit(0), one.limit(0)).count() == 0
