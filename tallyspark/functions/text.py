"""Text expressions: tokens, character counts, names and measure residues."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit words dropped from area measures before the residue is taken.
AREA_UNITS = ("sf", "sm", "acres", "hectares")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_token(value: Column | str, delimiter: str) -> Column:
    """Last piece of the space-trimmed text split on a literal delimiter.

    The piece itself is not trimmed.  A trailing delimiter or empty text
    gives ``''``; an empty delimiter gives the whole trimmed text.
    """
    trimmed = F.trim(_col(value))
    if delimiter == "":
        return trimmed
    pieces = F.split(trimmed, re.escape(delimiter), -1)
    return F.element_at(pieces, -1)


def count_character(value: Column | str, char: str) -> Column:
    """Occurrences of ``char`` in either case; NULL counts as 0."""
    if len(char) != 1:
        raise ValueError("count_character needs exactly one character")
    v = F.coalesce(_col(value), F.lit(""))
    stripped = F.replace(F.replace(v, F.lit(char.lower())), F.lit(char.upper()))
    return (F.length(v) - F.length(stripped)).cast("int")


def measure_residue(value: Column | str, units: tuple[str, ...] = AREA_UNITS) -> Column:
    """Text left over in an area measure once units, digits and separators go.

    Spaces become ``;``, the text is split on ``;``, pieces that are exactly
    a unit word (case-sensitive) are dropped, the rest is joined with
    nothing between, and every ``;``, ``,`` and digit is removed.
    """
    pieces = F.split(F.replace(_col(value), F.lit(" "), F.lit(";")), ";", -1)
    kept = F.filter(pieces, lambda p: ~p.isin(*units))
    return F.regexp_replace(F.array_join(kept, ""), r"[;,0-9]", "")


def display_name(last: Column | str, first: Column | str, middle: Column | str) -> Column:
    """``Last, First Middle`` with NULL parts empty, then outer blanks trimmed."""
    parts = [F.coalesce(_col(last), F.lit("")), F.lit(", "),
             F.coalesce(_col(first), F.lit("")), F.lit(" "),
             F.coalesce(_col(middle), F.lit(""))]
    return F.trim(F.concat(*parts))


def short_name(last: Column | str, first: Column | str, missing: str = "NO DATA") -> Column:
    """``Last, First`` (NULL first read as empty); ``missing`` without a surname."""
    ln = _col(last)
    return F.when(ln.isNull(), F.lit(missing)).otherwise(
        F.concat(ln, F.lit(", "), F.coalesce(_col(first), F.lit(""))))


def code_suffix(code: Column | str, n: int = 3) -> Column:
    """Last ``n`` characters after trailing blanks are removed (the department)."""
    return F.right(F.rtrim(_col(code)), F.lit(n))


def clean_label(value: Column | str) -> Column:
    """Trim blanks, then drop one trailing ``.`` (``>50K.`` becomes ``>50K``)."""
    return F.regexp_replace(F.trim(_col(value)), r"\.$", "")


def contains_marker(value: Column | str, marker: str) -> Column:
    """Case-sensitive substring test; an empty marker matches non-empty text."""
    v = _col(value)
    if marker == "":
        return v.isNotNull() & (F.length(v) > 0)
    return v.contains(marker)


def last_with_marker(columns: list[Column | str], marker: str) -> Column:
    """Across a row's ordered cells, the trimmed last one holding ``marker``; '' if none.

    The wide-row form of marker extraction: ``columns`` are one sheet
    row's cells from left to right.
    """
    cells = F.array(*[_col(c) for c in columns])
    if marker == "":
        hits = F.filter(cells, lambda c: c.isNotNull() & (F.length(c) > 0))
    else:
        hits = F.filter(cells, lambda c: c.contains(marker))
    return F.coalesce(F.trim(F.try_element_at(hits, F.lit(-1))), F.lit(""))


def like_any(value: Column | str, patterns: list[str], negate: bool = False,
             case_insensitive: bool = True) -> Column:
    """SQL LIKE against any of ``patterns`` (``%`` and ``_`` wildcards), optionally negated.

    Case-insensitive by default, as text comparisons usually are in the
    source databases.  NULL text gives NULL, so a negated filter drops it too.
    """
    v = _col(value)
    tests = [v.ilike(p) if case_insensitive else v.like(p) for p in patterns]
    hit = tests[0]
    for t in tests[1:]:
        hit = hit | t
    return ~hit if negate else hit
