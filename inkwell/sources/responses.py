"""Saved API responses of group lookups -> group entity rows.

A body is accepted when it is valid JSON, its ``result`` is ``ok`` and the
HTTP status is 200.  ``data`` holds one entity or an array of entities.
Bodies are parsed with ``from_json`` in permissive mode, so truncated JSON
marks the row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions.times import parse_instant

ENVELOPE = T.StructType([
    T.StructField("result", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

ENTITY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("attributes", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("updatedAt", T.StringType()),
    ])),
])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Adds ``env`` (the parsed envelope) and ``reason`` (null when accepted)."""
    env = F.from_json("body", ENVELOPE, {"mode": "PERMISSIVE",
                                         "columnNameOfCorruptRecord": "_corrupt"})
    df = responses.withColumn("env", env)
    reason = (F.when(F.col("env").isNull() | F.col("env._corrupt").isNotNull(), F.lit("unparseable body"))
               .when(F.col("http_status") != 200, F.concat(F.lit("http "), F.col("http_status").cast("string")))
               .when(F.coalesce(F.col("env.result"), F.lit("")) != "ok", F.lit("error result"))
               .when(F.col("env.data").isNull(), F.lit("no data")))
    return df.withColumn("reason", reason)


def unwrap_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(entities, rejects)``: one row per returned entity, and the rejected
    responses with status and reason."""
    parsed = parse_responses(responses)
    ok = parsed.where(F.col("reason").isNull())
    data = F.trim(F.col("env.data"))
    as_array = F.when(data.startswith("["), F.from_json(data, T.ArrayType(ENTITY))) \
                .otherwise(F.array(F.from_json(data, ENTITY)))
    ents = (ok.select("response_id", "requested_at", F.posexplode(as_array).alias("position", "e"))
              .where(F.col("e").isNotNull()))
    entities = ents.select(
        "response_id", F.col("position").cast("int").alias("position"),
        F.col("e.id").alias("group_id"), F.col("e.attributes.name").alias("name"),
        F.col("e.attributes.version").alias("version"),
        parse_instant(F.col("e.attributes.updatedAt")).alias("updated_at"),
        "requested_at")
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        "response_id", "url", "http_status", "reason", "requested_at")
    return entities, rejects
