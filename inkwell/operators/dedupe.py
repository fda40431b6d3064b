"""Keep one current record per entity id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.times import parse_instant


def latest_per_id(df: DataFrame, id_col: str = "id",
                  version: str = "attributes.version",
                  updated: str = "attributes.updatedAt",
                  kept: list[Column] | None = None) -> DataFrame:
    """One row per id: the highest version, then the latest update instant.

    Identical repeats collapse to one row.  A hash of the whole row breaks
    any remaining tie, so the result does not depend on partitioning.  This
    is a hash aggregate with a map-side partial step (``max_by``), not a
    sort of the whole table by id.

    ``kept`` are the columns to return besides the id, by default all.  They are
    computed before the shuffle, so nothing else of a record travels.
    """
    cols = [c for c in df.columns if c != id_col]
    order = F.struct(
        F.col(version).alias("v"),
        parse_instant(F.col(updated)).alias("u"),
        F.xxhash64(*cols).alias("h"),
    )
    return (df.groupBy(id_col)
              .agg(F.max_by(F.struct(*(kept or [F.col(c) for c in cols])), order).alias("_r"))
              .select(id_col, "_r.*"))


# Of copies of one row that differ, the first in this order counts, nulls last.
EDIT_ORDER = ["received_at", "edited_at", "user_id", "manga_id", "action"]
UPDATE_ORDER = ["received_at", "updated_at", "manga_id", "translated_language", "chapter_id"]


def first_delivery(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the first in the given order of columns, nulls last."""
    cols = [c for c in df.columns if c != key]
    place = F.struct(*[part for c in order for part in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))])
    return (df.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), place).alias("_r"))
              .select(key, "_r.*"))
