"""Money and ratio expressions with explicit decimal types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero() -> Column:
    return F.lit(0).cast("decimal(19,4)")


def signed_amount(debit: Column | str, credit: Column | str) -> Column:
    """Debit minus credit with NULL read as zero, as DECIMAL(21,4).

    (NULL, 5) gives -5, (5, NULL) gives 5 and (NULL, NULL) gives 0.
    """
    d = F.coalesce(F.col(debit) if isinstance(debit, str) else debit, _zero())
    c = F.coalesce(F.col(credit) if isinstance(credit, str) else credit, _zero())
    return (d - c).cast("decimal(21,4)")


def weighted_average_parts(value: Column | str, weight: Column | str) -> tuple[Column, Column]:
    """Aggregate expressions (numerator, denominator) of an amount-weighted mean.

    Rows with a NULL weight are left out of both sums; a NULL value adds its
    weight to the denominator only.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.sum(w * v), F.sum(w)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as DOUBLE; NULL when the denominator is NULL or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def weighted_average(value: Column | str, weight: Column | str) -> Column:
    """Aggregate: sum(weight * value) / sum(weight) as DOUBLE (NULL on a zero total)."""
    num, den = weighted_average_parts(value, weight)
    return safe_ratio(num, den)


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` rounded to a whole number, halves away from zero.

    Computed on decimals so that 12.5 becomes 13 exactly.
    """
    p = (F.col(part) if isinstance(part, str) else part).cast("decimal(20,0)")
    w = (F.col(whole) if isinstance(whole, str) else whole).cast("decimal(20,0)")
    return F.round(F.try_divide(p * 100, w), 0).cast("int")
