"""Small documents with the odd cases every operator must handle. All rows are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits long, key string, count long"


def words(seed: int, n: int) -> str:
    """n invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgeeiou") for _ in range(rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts, first_id: int = 0):
    """Documents with columns that clash with names the operators use themselves."""
    rows = []
    for i, item in enumerate(texts):
        doc_id, text = item if isinstance(item, tuple) else (first_id + i, item)
        rows.append((doc_id, text, None, None, None, 7, "x", None))
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    """Nulls, empty and white-space texts, repeated rows, ties, a long text and other scripts."""
    long = words(1, 3000)
    return [None, "", " \t\n\x0b\x0c\r ", long, long, long.replace(" ", "\n", 5), "one", "ONE", "été Été ÉTÉ", "日本 語 x",
            "word " * 500, (None, "no id"), (None, "no id"), (500, "same row"), (500, "same row"), (None, None), words(2, 40),
            words(2, 40) + " tail", "'s it's <|endoftext|> a.b,c.. é .́x 12.5", "x" * 30000]
