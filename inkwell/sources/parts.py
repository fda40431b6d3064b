"""Tables that are replaced part by part.

Every part that is written keeps one row of nulls, so that a part which has lost
all of its rows is replaced too.  Writing the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_parts(rows: DataFrame, parts: DataFrame, path: str) -> None:
    """Replace those parts of the table at ``path`` that ``parts`` names in its only column.

    ``rows`` are all rows of these parts and have that column too.
    """
    name = parts.columns[0]
    blank = parts.distinct().select(*[F.col(name) if f.name == name else F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])
    (rows.unionByName(blank).repartition(name).write.mode("overwrite").partitionBy(name)
         .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_parts(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The table's rows; ``schema`` names the columns, first one that is never null, last the part."""
    rows = spark.read.schema(schema).parquet(path)
    return rows.where(F.col(rows.columns[0]).isNotNull())
