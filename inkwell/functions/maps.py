"""Wide language structs to maps, without a JSON round trip or a UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fields(struct_type: T.DataType) -> list[str]:
    if isinstance(struct_type, T.ArrayType):
        struct_type = struct_type.elementType
    if not isinstance(struct_type, T.StructType):
        raise TypeError(f"expected a struct or an array of structs, got {struct_type}")
    return [f.name for f in struct_type.fields]


def struct_to_map(col: Column, struct_type: T.DataType, empty_as_null: bool = True) -> Column:
    """A sparse struct as ``map<string,string>`` holding its non-null fields.

    Keys are the field names, values are unchanged.  A null struct, or one
    whose fields are all null, gives null when ``empty_as_null``.
    """
    names = _fields(struct_type)
    keys = F.array(*[F.lit(n) for n in names])
    values = F.array(*[col.getField(n).cast("string") for n in names])
    m = F.map_filter(F.map_from_arrays(keys, values), lambda k, v: v.isNotNull())
    if empty_as_null:
        m = F.when(col.isNotNull() & (F.size(m) > 0), m)
    return m


def merge_maps(col: Column, array_type: T.DataType) -> Column:
    """Merge an array of sparse structs into one map; a later value wins.

    A null or empty array, or one whose elements hold no value, gives null.
    ``map_zip_with`` keeps every key of both sides, so repeated keys never
    raise the duplicate-key error of ``map_concat``.
    """
    names = _fields(array_type)
    keys = F.array(*[F.lit(n) for n in names])
    empty = F.create_map().cast("map<string,string>")

    def to_map(s: Column) -> Column:
        vals = F.array(*[s.getField(n).cast("string") for n in names])
        return F.map_filter(F.map_from_arrays(keys, vals), lambda k, v: v.isNotNull())

    merged = F.aggregate(
        F.coalesce(col, F.array().cast(array_type)),
        empty,
        lambda acc, s: F.map_zip_with(acc, to_map(s), lambda k, a, b: F.coalesce(b, a)),
    )
    return F.when(F.size(merged) > 0, merged)
