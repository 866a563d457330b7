"""Fill-in-the-middle training texts: a document's middle moves behind its prefix and suffix.

Both cuts fall between lines and are given as ranks, so their places in code
points must be found. An indexable skip list does that: its lowest lane has a
link per line, and each express lane above joins several links of the one below.
Every link carries its width in lines and in code points; going down the lanes
while adding up widths reaches any rank exactly, in a few steps.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .rows import map_texts

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
_LINE = re.compile(r"[^\n]*\n|[^\n]+")
_MARK = re.compile("|".join(MARKS))


class SkipList:
    """Lines of a text, found by rank. Each express lane joins ``stride`` links of the lane below."""

    def __init__(self, lengths: list[int], stride: int = 8):
        self.stride = stride
        self.lanes = [[(1, length) for length in lengths]]
        while len(self.lanes[-1]) > stride:
            below = self.lanes[-1]
            groups = [below[at:at + stride] for at in range(0, len(below), stride)]
            self.lanes.append([(sum(units for units, _ in g), sum(points for _, points in g)) for g in groups])

    def place(self, rank: int) -> int:
        """Code points before line ``rank``; the number of lines gives the text's length."""
        link = units = points = 0
        for lane in reversed(self.lanes):
            while link < len(lane) and units + lane[link][0] <= rank:
                units += lane[link][0]
                points += lane[link][1]
                link += 1
            link *= self.stride
        return points


def rearranged(text: str, key: str, rate: int = 100, suffix_first: int = 50) -> tuple[str, int, str, int | None, int | None]:
    """(output, lines, form, code points of the prefix, code points of the middle) of one text.

    Hashes of ``key`` choose the cuts and the form. An empty text, or one that
    holds a mark itself, stays plain.
    """
    lines = _LINE.findall(text)
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, chance, order = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    if not text or _MARK.search(text) or chance % 100 >= rate:
        return text, len(lines), "plain", None, None
    ranks = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    index = SkipList([len(line) for line in lines])
    start, end = map(index.place, ranks)
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", len(lines), "spm", start, end - start
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", len(lines), "psm", start, end - start


def fill_in_middle(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Every document's training text: (doc_id, output, n, form, prefix_chars, middle_chars).

    ``rate`` percent of the documents are rearranged, and of those ``suffix_first``
    percent start with the suffix (form ``spm``, else ``psm``). The same doc_id
    always gives the same cuts. A NULL text is an empty one, which stays plain;
    rows without a doc_id share one key.
    """
    def piece(part: pa.RecordBatch) -> pa.RecordBatch:
        keys = (f"{seed}:{'' if i is None else i}" for i in part.column("doc_id").to_pylist())
        rows = [rearranged(text or "", key, rate, suffix_first) for key, text in zip(keys, part.column("text").to_pylist())]
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns, kinds)],
                                          names=["doc_id", "output", "n", "form", "prefix_chars", "middle_chars"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), piece,
                     f"doc_id {kind}, output string, n long, form string, prefix_chars long, middle_chars long")


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of an output."""
    part = F.split(output, "|".join(MARKS))       # the first part, before any mark, is empty
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(F.col(output)))


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange the whole ``documents`` table; texts are given by their hashes."""
    texts = fill_in_middle(read_table(spark, folder, "documents"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(), 256).alias("restored_sha256"))
