"""Column-expression builders shared by the operators.

Everything here returns a ``Column`` made of built-in Spark expressions, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.schemas import TOTAL

NBSP = "\u00a0"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero(dtype: T.DataType = TOTAL) -> Column:
    """A typed zero."""
    return F.lit(0).cast(dtype)


def first_match(rules: Sequence[tuple[Column, Column | str]],
                default: Column | str | None = None) -> Column:
    """Ordered rules: the value of the first condition that holds.

    A condition that evaluates to NULL does not hold, as in SQL ``CASE``.
    """
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def map_values(c: str | Column, mapping: dict[str, str]) -> Column:
    """Exact lookup of ``c`` in ``mapping``; values not listed give NULL."""
    by_label: dict[str, list[str]] = {}
    for code, label in mapping.items():
        by_label.setdefault(label, []).append(code)
    return first_match([(col(c).isin(codes), label) for label, codes in by_label.items()])


def clean_city(c: str | Column) -> Column:
    """Strip no-break spaces from both ends, then spaces, then upper-case."""
    return F.upper(F.trim(F.btrim(col(c), F.lit(NBSP))))


def fiscal_label(year: str | Column, quarter: str | Column) -> Column:
    """Trimmed fiscal year followed by trimmed fiscal quarter (NULL if either is)."""
    return F.concat(F.trim(col(year)), F.trim(col(quarter)))


def on_legs(leg: str | Column, legs: Iterable[str], value: str | Column) -> Column:
    """``value`` on rows of the given legs, NULL elsewhere."""
    legs = tuple(legs)
    cond = col(leg) == legs[0] if len(legs) == 1 else col(leg).isin(*legs)
    return F.when(cond, col(value))


def sum_or_zero(c: str | Column, dtype: T.DataType = TOTAL) -> Column:
    """Sum that is zero, never NULL, over no rows or only NULLs."""
    return F.coalesce(F.sum(col(c)).cast(dtype), zero(dtype))


def sum_on_legs(leg: str | Column, legs: Iterable[str], value: str | Column,
                dtype: T.DataType = TOTAL) -> Column:
    """Conditional aggregate: sum of ``value`` over the rows of some legs."""
    return sum_or_zero(on_legs(leg, legs, value), dtype)


def max_on_legs(leg: str | Column, legs: Iterable[str], value: str | Column) -> Column:
    """Greatest non-NULL ``value`` over the rows of some legs."""
    return F.max(on_legs(leg, legs, value))


def list_distinct(c: str | Column, separator: str = "; ") -> Column:
    """Distinct non-NULL values, sorted ascending and joined."""
    return F.array_join(F.array_sort(F.collect_set(col(c))), separator)


def null_safe_key(c: str | Column, sentinel: str = "NULL") -> Column:
    """Join key under which NULL equals the text ``sentinel``."""
    return F.coalesce(col(c), F.lit(sentinel))


def not_deleted(flag: str | Column, marker: str = "D") -> Column:
    """True unless the trimmed, upper-cased flag equals ``marker``."""
    return F.coalesce(F.upper(F.trim(col(flag))) != marker, F.lit(True))
