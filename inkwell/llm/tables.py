"""Helpers for jobs of several steps: stored intermediate tables and id filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.session import ship_package, work_dir

# Ids fall into this many codes; a set of codes is small enough to broadcast, whatever the input.
ID_CODES = 1 << 19


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared work folder and read them back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of a data folder."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _code(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(ID_CODES)).cast("int")


def split_by_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Divide ``rows`` into those whose id may be in ``ids`` and those whose id is not.

    ``ids`` are reduced to at most ``ID_CODES`` codes, which are broadcast, so
    the rows surely not named stay where they are and need no shuffle.  The
    first part can hold a few others; join it with ``ids`` to be exact.
    Null ids are never named.
    """
    name = "_" + max(rows.columns, key=len)  # longer than any column, so it hides none
    codes = F.broadcast(ids.select(_code(ids[key]).alias(name)).distinct())
    flagged = rows.withColumn(name, F.when(F.col(key).isNotNull(), _code(F.col(key))))
    return (flagged.join(codes, name, "left_semi").select(rows.columns),
            flagged.join(codes, name, "left_anti").select(rows.columns))
