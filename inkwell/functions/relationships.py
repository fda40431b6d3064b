"""Relationship arrays: pick ids by type without exploding or shuffling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_of_type(rels: Column, rel_type: str, field: str = "id") -> Column:
    """``field`` of the first relationship (array order) whose type is ``rel_type``."""
    return F.get(F.filter(rels, lambda r: r["type"] == F.lit(rel_type)), 0).getField(field)


def ids_of_type(rels: Column, rel_type: str) -> Column:
    """All ids of the relationships of one type, in array order."""
    return F.transform(F.filter(rels, lambda r: r["type"] == F.lit(rel_type)), lambda r: r["id"])


def count_of_type(rels: Column, rel_type: str) -> Column:
    """Number of relationships of one type, repeats counted."""
    return F.size(F.filter(F.coalesce(rels, F.array()), lambda r: r["type"] == F.lit(rel_type)))


def pivot_relationships(rels: Column, types: list[str]) -> Column:
    """A struct holding the first id of each listed type; null when the array is null."""
    return F.when(rels.isNotNull(),
                  F.struct(*[first_of_type(rels, t).alias(t) for t in types]))
