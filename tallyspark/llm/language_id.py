"""Language identification by cross-parsing entropy.

For each language, labelled text becomes a suffix automaton, which accepts
exactly the strings that occur in it. A document is parsed against each of them
into longest matches; the language in which it needs the fewest phrases, per
symbol and allowing for the length of the language's text, wins.

Documents are parsed in blocks of fixed length, many blocks at once: one array
operation moves every block on by one symbol.
"""

from __future__ import annotations

import functools
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .rows import map_texts
from .toxicity import in_fold

SYMBOLS = 64
BLOCK = 512


@functools.lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Symbol of every character: 0 between words, 1 to 26 for a to z, the other letters share the rest."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(sys.maxunicode + 1):
        if chr(code).isalpha():
            table[code] = code - 96 if 97 <= code <= 122 else 27 + code % 37
    return table


def symbols(text: str | None) -> np.ndarray:
    """A text as symbols: lower-case letters, with one gap wherever others stand."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    out = _symbol_table()[codes]
    keep = out > 0
    keep[1:] |= out[:-1] > 0
    return out[keep]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``text``; state 0 is the root."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


class Steps(NamedTuple):
    """Transitions of an automaton, interleaved in one array so that a language takes about a megabyte.

    Those of a state stand at ``base[state] + symbol``; ``owner`` tells whose they are.
    """

    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    begin: np.ndarray       # the state after a phrase's first symbol


@functools.lru_cache(maxsize=512)
def parser(text: bytes) -> Steps:
    """Steps of a greedy parse against ``text``. The root owns none: every phrase begins there."""
    moves = suffix_automaton(text)
    begin = np.zeros(SYMBOLS, np.int32)
    begin[list(moves[0])] = list(moves[0].values())
    size = 2 * sum(map(len, moves)) + 4 * SYMBOLS
    owner, target, base = [-1] * size, [0] * size, [0] * len(moves)
    last = size - SYMBOLS
    free = 0
    # States with many transitions look for a gap first; the many with one take what is left, in order.
    for state in sorted(range(1, len(moves)), key=lambda s: -len(moves[s])):
        own = moves[state]
        if len(own) == 1:
            (symbol, after), = own.items()
            while owner[free + symbol] >= 0:
                free += 1
            at = free
        else:
            at = state * 7919 % last
            while any(owner[at + symbol] >= 0 for symbol in own):
                at = (at + 1) % last
        base[state] = at
        for symbol, after in own.items():
            owner[at + symbol], target[at + symbol] = state, after
    return Steps(*(np.array(x, np.int32) for x in (base, owner, target)), begin)


def count_phrases(blocks: np.ndarray, lengths: np.ndarray, steps: Steps) -> np.ndarray:
    """Phrases in each block; ``blocks`` has a column per block, longest first."""
    state, phrases = np.zeros(blocks.shape[1], np.int32), np.zeros(blocks.shape[1], np.int32)
    active = np.searchsorted(-lengths, -np.arange(len(blocks)), side="left")
    for row, n in zip(blocks, active.tolist()):
        own, symbol = state[:n], row[:n]
        at = steps.base.take(own) + symbol
        ends = steps.owner.take(at) != own
        phrases[:n] += ends
        state[:n] = np.where(ends, steps.begin.take(symbol), steps.target.take(at))
    return phrases


def phrase_rates(texts: list[str | None], models: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each text, and its normalised phrase count in each language (a column per language)."""
    coded = [symbols(t) for t in texts]
    sizes = np.array([len(c) if c.any() else 0 for c in coded])
    pieces = [(i, c[at:at + BLOCK]) for i, c in enumerate(coded) if sizes[i] for at in range(0, len(c), BLOCK)]
    pieces.sort(key=lambda p: -len(p[1]))
    rates = np.zeros((len(texts), len(models)))
    if pieces:
        lengths = np.array([len(p) for _, p in pieces])
        blocks = np.zeros((len(pieces), lengths[0]), np.uint8)
        for row, (_, piece) in zip(blocks, pieces):
            row[:len(piece)] = piece
        blocks, owner = np.ascontiguousarray(blocks.T), np.array([i for i, _ in pieces])
        for k, text in enumerate(models.values()):
            phrases = np.bincount(owner, count_phrases(blocks, lengths, parser(text)), minlength=len(texts))
            rates[:, k] = phrases * np.log2(len(text) + 1) / np.maximum(sizes, 1)
    return sizes, rates


def learn_languages(docs: DataFrame, texts_each: int = 200, symbols_each: int = 32_000) -> dict[str, bytes]:
    """Symbols of labelled text per language, from at most ``texts_each`` random documents each.

    The drawn texts share ``symbols_each`` equally, so one long document can't
    stand for its language. Each gives a stretch from a random place, so a
    passage that opens many texts can't either. Each language takes about 1.5 MB
    in a worker that parses with it.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = docs.where("lang is not null and doc_id is not null and text is not null").select("lang", "doc_id") \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_each) \
        .select("lang", "doc_id", F.count("*").over(Window.partitionBy("lang")).alias("texts"))
    # At most texts_each ids per language: safe to broadcast, and their cut texts to collect.
    # The cut is longer than the share, as characters between words are no symbols.
    size = F.ceil(4 * symbols_each / F.col("texts")).cast("int")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.lit(1 << 30)) / (1 << 30)
    start = (chance * (F.greatest(F.length("text") - size, F.lit(0)) + 1)).cast("int") + 1
    rows = docs.select("lang", "doc_id", "text").join(F.broadcast(drawn), ["lang", "doc_id"]) \
        .select("lang", "doc_id", F.substring("text", start, size).alias("text"),
                F.pmod(F.xxhash64("doc_id", F.lit("symbol")), F.lit(1 << 30)).alias("chance")) \
        .orderBy("lang", "doc_id").collect()
    coded: dict[str, list[tuple[int, np.ndarray]]] = {}
    for row in rows:
        own = symbols(row.text)
        if own.any():
            coded.setdefault(row.lang, []).append((row.chance, own))
    models: dict[str, bytes] = {}
    for lang, texts in coded.items():
        share = max(1, symbols_each // len(texts) - 1)      # and a gap after each
        starts = [chance % (max(0, len(own) - share) + 1) for chance, own in texts]
        models[lang] = b"".join(own[at:at + share].tobytes() + b"\0" for at, (_, own) in zip(starts, texts))[:symbols_each]
    return models


def identify(docs: DataFrame, models: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score) of every document.

    A text without letters (NULL and empty ones too) is ``und`` with score 0,
    as is every text if no language was learned. Equal counts go to the
    language first in alphabetical order.
    """
    models = dict(sorted(models.items()))
    names = np.array([*models, "und"], object)

    def piece(part: pa.RecordBatch) -> pa.RecordBatch:
        sizes, rates = phrase_rates(part.column("text").to_pylist(), models)
        known = (sizes > 0) & bool(models)
        best = np.where(known, rates.argmin(axis=1) if models else 0, len(models))
        closeness = np.where(known[:, None], np.maximum(rates, 1e-9), 1.0) ** -4
        score = np.where(known, closeness.max(axis=1, initial=0) / np.maximum(closeness.sum(axis=1), 1e-300), 0.0)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                          names=["doc_id", "lang_pred", "score"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), piece, f"doc_id {kind}, lang_pred string, score double")


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; languages of the held-out quarter are never learned from."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, learn_languages(docs.where(~in_fold(4, 2))))
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")
