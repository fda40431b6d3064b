"""Vector expressions on ``array<double>`` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; null when either vector is zero."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def scale(a: Column, s: Column) -> Column:
    return F.transform(a, lambda x: x * s)


def divided(a: Column, s: Column) -> Column:
    """``a / s``, with ``s`` computed once a row: a lambda would compute it for each element."""
    return F.zip_with(a, F.array_repeat(s, F.size(a)), lambda x, y: x / y)


def add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def is_zero(a: Column) -> Column:
    return ~F.exists(a, lambda x: x != 0.0)


def to_double(a: Column) -> Column:
    return F.transform(a, lambda x: x.cast("double"))


def prefix(a: Column, n: int) -> Column:
    return F.slice(a, 1, n)
