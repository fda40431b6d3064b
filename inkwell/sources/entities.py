"""Entity and table readers with declared schemas.

``read_dump`` reads raw entities from the JSON lines that a crawl leaves;
``read_table`` reads parquet tables, CSV id lists and JSON record arrays, and ``load`` ``<root>/<name>.parquet``, with the declared schema when one exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.sources import schemas


def read_dump(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """``(entities, rejects)`` of the JSON lines at ``path``, one raw entity of ``kind`` on each.

    A line counts if it is a JSON object with a text ``id`` and an object
    ``attributes``; fields of another type than declared are null.  All other lines
    are rejects, with their ``line`` and a ``reason``, and never stop a job.
    """
    value = F.try_parse_json("line")
    field = lambda name: F.schema_of_variant(F.try_variant_get("value", name, "variant"))
    lines = spark.read.text(path).select(F.col("value").alias("line")).withColumn("value", value)
    reason = (F.when(F.col("value").isNull(), "not JSON")
              .when(F.coalesce(field("$.id"), F.lit("")) != "STRING", "no text id")
              .when(~F.coalesce(field("$.attributes"), F.lit("")).startswith("OBJECT"), "no attributes"))
    lines = lines.select("line", reason.alias("reason"))
    entities = lines.where("reason IS NULL").select(F.from_json("line", schemas.TABLES[kind]).alias("entity")).select("entity.*")
    return entities, lines.where("reason IS NOT NULL")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | str | None = None) -> DataFrame:
    """Read a parquet table, a CSV id list with a header, or a JSON record array."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "json":
        return reader.option("multiLine", True).json(path)
    return reader.format(fmt).load(path)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` with the declared schema of ``name`` if it has one."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLES.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def referenced_ids(chapters: DataFrame, relation: str = "scanlation_group") -> DataFrame:
    """Distinct non-null ids of one relationship type across raw chapters."""
    return (chapters
            .select(F.explode("relationships").alias("r"))
            .where((F.col("r.type") == relation) & F.col("r.id").isNotNull())
            .select(F.col("r.id").alias("id"))
            .distinct())
