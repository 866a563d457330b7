"""Date expressions used by the reports.

All helpers return Columns built from built-in functions, so they stay
inside whole-stage code generation and constant-fold when given literals.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel date the reports print for "no date" and for open enrolments.
OPEN_END = _dt.date(2099, 1, 1)


def as_date(value) -> _dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as DATE."""
    return F.trunc(F.to_date(ts), "month")


def month_label(d: Column | str) -> Column:
    """``MM-YYYY`` label of a date, e.g. ``03-2021``."""
    return F.date_format(d, "MM-yyyy")


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end``.

    31 January to 1 February is 1; the day of month plays no part.
    """
    s, e = F.to_date(start), F.to_date(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def fiscal_year(ts: Column | str, shift_months: int = 6) -> Column:
    """July-to-June fiscal year named for the year it ends.

    2020-06-30 belongs to 2020 and 2020-07-01 to 2021.
    """
    return F.year(F.add_months(F.to_date(ts), shift_months))


def default_expiry(start: Column | str, expiry: Column | str, months: int = 12) -> Column:
    """Stated expiry date, else the start date plus ``months`` (month end clamped)."""
    return F.coalesce(F.to_date(expiry), F.add_months(F.to_date(start), months))


def lookback_bound(as_of, months: int = 12) -> _dt.date:
    """First day of the month ``months`` months before ``as_of``."""
    d = as_date(as_of)
    total = d.year * 12 + (d.month - 1) - months
    return _dt.date(total // 12, total % 12 + 1, 1)


def shift_years(as_of, years: int) -> _dt.date:
    """``as_of`` moved by whole years, 29 February clamped to the 28th."""
    d = as_date(as_of)
    try:
        return d.replace(year=d.year + years)
    except ValueError:
        return d.replace(year=d.year + years, day=28)


def quarter_label_parts(label: Column | str) -> tuple[Column, Column]:
    """Parse labels like ``Q3 2020`` into (year, quarter).

    The quarter is the one character after the first ``Q`` and the year the
    last four characters.  Anything that does not give a year and a quarter
    from 1 to 4 yields NULL for both.
    """
    lab = F.col(label) if isinstance(label, str) else label
    pos = F.instr(lab, "Q")
    quarter = F.when(pos > 0, F.substring(lab, pos + 1, 1).try_cast("int"))
    year = F.substring(lab, -4, 4).try_cast("int")
    valid = quarter.between(1, 4) & year.isNotNull() & (F.length(lab) >= 4)
    return F.when(valid, year), F.when(valid, quarter)
